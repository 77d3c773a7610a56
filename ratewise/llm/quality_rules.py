"""Quality rules: interpretable decision lists learned from labelled text statistics.

Every text gives a few statistics (length, share of symbols, repeated lines and windows of words).
Sequential covering learns an ordered list of rules from a bounded, labelled sample: a rule grows
by the threshold condition that best separates bad texts from good ones, is pruned on held-back
rows, and is kept only if nearly all held-back texts it catches are bad. The texts it covers are
then set aside for the next rule. The list is emitted as one Spark conditional expression.

Statistics and rules are Spark expressions without a shuffle. Defined results: null texts have no
words, so they fail the fixed minimum; repeated rows get equal results; without labelled rows of
both classes there are no rules, and only the fixed minimum decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Statistics that rules may use, as shares that don't grow with the text.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "characters_per_word": "word_chars / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # holds from the threshold on, else below it
    threshold: float


Rule = list[Condition]


def text_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_marks and n_repeat_words.

    n_repeat_words counts the words inside windows of five words that occur twice or more in the
    text. Windows are compared by a 64-bit hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*keep, body.alias("_text"), F.filter(F.split(body, SPACES), lambda w: w != "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.when(F.size("_words") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))
    rows = rows.select(*keep, F.size("_words").cast("bigint").alias("n_words"), F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
                       F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"), F.regexp_count("_text", F.lit("[!?]")).cast("bigint").alias("n_marks"),
                       lines.alias("_lines"), windows.alias("_windows"))
    # Equal windows are neighbours once sorted; their places, in order, then tell which words they cover.
    pairs = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select(*keep, "n_words", "word_chars", "n_symbols", "n_marks", F.size("_lines").cast("bigint").alias("n_lines"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
                       F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), pairs).alias("_pairs"))
    near = lambda i: F.get(F.col("_pairs"), i)["h"]
    twice = F.filter("_pairs", lambda p, i: F.coalesce(near(i - 1) == p["h"], F.lit(False)) | F.coalesce(near(i + 1) == p["h"], F.lit(False)))
    rows = rows.withColumn("_places", F.sort_array(F.transform(twice, lambda p: p["i"])))
    covered = F.aggregate("_places", F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).cast("bigint").alias("n")),
                          lambda acc, i: F.struct(i.alias("at"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["at"])).alias("n")), lambda acc: acc["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_pairs", "_places")


def _gain(bad: np.ndarray, good: np.ndarray, before: tuple[int, int]) -> np.ndarray:
    """Information gained by a condition that leaves these counts, weighted by the bad texts it keeps."""
    share = lambda b, g: np.log2((b + 1e-9) / np.maximum(b + g, 1e-9))
    return bad * (share(bad, good) - share(*before))


def grow_rule(x: np.ndarray, y: np.ndarray, names: list[str], cuts: int = 64) -> Rule:
    """Add the best threshold condition until no good text is left or nothing is gained."""
    rule: Rule = []
    while len(rule) < 4 and (y == 0).any() and (y == 1).any():
        best = (1e-6, None, None)
        for f, name in enumerate(names):
            edges = np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts)))
            edges = (edges[1:] + edges[:-1]) / 2
            over = x[:, f][:, None] >= edges
            for above, hit in ((True, over), (False, ~over)):
                gain = _gain(hit[y == 1].sum(0), hit[y == 0].sum(0), (int((y == 1).sum()), int((y == 0).sum())))
                if len(edges) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (float(gain[k]), Condition(name, above, float(edges[k])), hit[:, k])
        if best[1] is None:
            break
        rule.append(best[1])
        x, y = x[best[2]], y[best[2]]
    return rule


def covers(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for c in rule:
        value = x[:, names.index(c.feature)]
        hit &= (value >= c.threshold) if c.above else (value < c.threshold)
    return hit


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.95, least: int = 5, most: int = 12, seed: int = 3) -> list[Rule]:
    """Rules that mark bad texts, in order. Each is right for at least ``precision`` of ``least`` held-back texts."""
    part = np.random.default_rng(seed).permutation(len(x)) % 3 == 0
    grow, prune, found = (x[~part], bad[~part]), (x[part], bad[part]), []
    worth = lambda r: (lambda h: ((prune[1][h] == 1).sum() - 3 * (prune[1][h] == 0).sum(), -len(r)))(covers(r, prune[0], names))
    while len(found) < most and (grow[1] == 1).any():
        rule = grow_rule(*grow, names)
        if not rule:
            break
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)
        hit = covers(rule, prune[0], names)
        if hit.sum() < least or prune[1][hit].mean() < precision:
            break
        found.append(rule)
        grow, prune = [(a[~h], b[~h]) for (a, b), h in ((grow, covers(rule, grow[0], names)), (prune, hit))]
    return found


def fit_quality_rules(sample: DataFrame, text: str, quality: str) -> list[Rule]:
    """Learn from a bounded sample of texts whose ``quality`` is 1 (good) or 0 (bad)."""
    rows = text_statistics(sample.where(F.col(quality).isin(0, 1)), text, [quality]).select(quality, *[F.expr(e).alias(n) for n, e in FEATURES.items()]).collect()
    table = np.array(sorted(tuple(map(float, r)) for r in rows)).reshape(len(rows), len(FEATURES) + 1)
    return learn_rules(table[:, 1:], 1 - table[:, 0], list(FEATURES))


def verdict(rules: list[Rule]) -> Column:
    """False for texts that a rule marks as bad, else true."""
    decided = None
    for rule in rules:
        hit = F.lit(True)
        for c in rule:
            value = F.expr(FEATURES[c.feature])
            hit = hit & ((value >= c.threshold) if c.above else (value < c.threshold))
        decided = F.when(hit, False) if decided is None else decided.when(hit, False)
    return F.lit(True) if decided is None else decided.otherwise(True)


def judge_quality(docs: DataFrame, key: str, text: str, rules: list[Rule], min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """One row per document: its statistics, base_failed and kept.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them in
    repeated windows. Such texts are never kept; for the others the rules decide.
    """
    stats = text_statistics(docs.select(F.col(key).alias("_key"), F.col(text).alias("_body")), "_body", ["_key"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return stats.select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
