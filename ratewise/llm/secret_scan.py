"""Secrets in texts: known forms, and random-looking strings found by character Markov models.

Known forms are assignments to a password-like name, access keys and long hexadecimal runs. Other
candidates are tokens of 12 or more characters with a letter. Two Markov models, one of random
strings and one of ordinary identifiers, give each pair of neighbouring characters a log-likelihood
ratio; a token whose average is above the threshold is more like a random string. Both are learned
from labelled samples: character pairs are counted in Spark, and only their table reaches the driver.
A random string is left out only if one known form covers it whole.

Matching, scoring and redaction are Spark expressions without a shuffle. Defined results: null and
empty texts hold nothing; repeated rows get equal results; places are in characters, end exclusive.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.spans import let, match_spans, scan

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}"
#: Tokens under this length must pass the threshold by a margin: without it 4 % of those in source files were
#: taken for random strings, with it under 1 %, and 99 % of random strings of 12 characters are still found.
SHORT, MARGIN = 20, 0.6
KINDS = ("assign", "access", "hex", "random")
FIRST, CODES = 32, 95  # printable ASCII


@dataclass(frozen=True)
class RandomnessModel:
    """ratios: log-likelihood ratio by pair of characters; threshold: of a token's average."""

    ratios: list[float]
    threshold: float


def _pairs(samples: DataFrame, value: str) -> DataFrame:
    """Neighbouring character pairs of every value, as one code each."""
    code = lambda at: F.ascii(F.substring(F.col(value), at, F.lit(1))) - FIRST
    places = F.when(F.length(value) > 1, F.sequence(F.lit(1), F.length(value) - 1))
    pair = samples.select("is_secret", F.explode(F.transform(places, lambda i: F.when(
        code(i).between(0, CODES - 1) & code(i + 1).between(0, CODES - 1), code(i) * CODES + code(i + 1)))).alias("pair"))
    return pair.where("pair is not null")


def fit_randomness(samples: DataFrame, value: str, prior: float = 2.0) -> RandomnessModel:
    """Learn from rows (``value``, is_secret).

    Random strings are smoothed towards even chances over letters and digits, since a secret may
    use an alphabet that the samples lack; identifiers are smoothed towards rare, not impossible.
    The threshold lies halfway between the average ratios of the two classes.
    """
    counts = [[0.0] * CODES ** 2 for _ in range(2)]
    for r in _pairs(samples, value).groupBy("is_secret", "pair").count().collect():
        counts[int(r.is_secret)][r.pair] += r["count"]
    usual = [i for i in range(CODES) if chr(i + FIRST).isalnum()]
    ratios, mean, total = [], [0.0, 0.0], [0.0, 0.0]
    for a in range(CODES):
        own = [c[a * CODES:(a + 1) * CODES] for c in counts]
        sums = [sum(x) for x in own]
        for b in range(CODES):
            even = 1 / len(usual) if b in usual else 0.1 / CODES
            random = (min(own[1][b], 50 * prior) + 30 * prior * even) / (min(sums[1], 50 * prior * 16) + 30 * prior)
            plain = (own[0][b] + prior * 0.2 / CODES) / (sums[0] + prior * 0.2)
            ratios.append(round(max(-6.0, min(6.0, math.log(random / plain))), 2))
            for k in range(2):
                mean[k] += own[k][b] * ratios[-1]
                total[k] += own[k][b]
    averages = [m / n if n else default for m, n, default in zip(mean, total, (-1.0, 1.0))]
    return RandomnessModel(ratios, sum(averages) / 2)


def labelled_strings(docs: DataFrame, key: str, text: str, sample_rows: int = 20_000) -> DataFrame:
    """Rows (value, is_secret) from about ``sample_rows`` documents: values of known forms, and ordinary words."""
    share = min(1.0, sample_rows / max(1, docs.count()))
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("strings")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    some = docs.where(place < share).select(F.col(text).alias("text"))
    secrets = F.concat(F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)), F.filter(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), lambda x: F.length(x) >= 12))
    words = F.regexp_extract_all("text", F.lit(r"(?<![^\s])[A-Za-z_-]{4,}(?![^\s.,;:!?])"), F.lit(0))
    return some.select(F.explode(secrets).alias("value"), F.lit(True).alias("is_secret")) \
        .union(some.select(F.explode(words).alias("value"), F.lit(False).alias("is_secret")))


def randomness(value: Column, model: RandomnessModel) -> Column:
    """Average log-likelihood ratio of the value's neighbouring characters."""
    table = F.from_json(F.lit(json.dumps(model.ratios)), "array<double>")
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))

    def step(acc: Column, x: Column) -> Column:
        return let(F.ascii(x) - FIRST, lambda code: F.struct(
            code.alias("last"), (acc["total"] + F.when(acc["last"].isNull(), 0.0).otherwise(F.get(table, acc["last"] * CODES + code))).alias("total")))

    return F.aggregate(F.split(value, ""), start, step, lambda acc: acc["total"]) / (F.length(value) - 1)


SPAN = "struct<start: int, kind: int, end: int>"


def _spans(text: Column, kind: int, pattern: str, gate: Column, keep=None) -> Column:
    """Array of (start, kind, end) of the matches; texts that fail the gate aren't searched."""
    found = F.transform(match_spans(text, F.lit(pattern), keep), lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    return F.when(gate, found).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def find_secrets(docs: DataFrame, text: str, model: RandomnessModel, into: str = "secrets") -> DataFrame:
    """The same rows with a column of spans (start, kind as an index of ``KINDS``, end), by start, then kind."""
    body = F.coalesce(F.col(text), F.lit(""))
    long_value = lambda x: F.length(F.regexp_extract(x, ASSIGN, 2)) >= 12
    bar = lambda x: F.when(F.length(x) < SHORT, model.threshold + MARGIN).otherwise(model.threshold)
    every = F.concat(_spans(body, 0, ASSIGN, body.rlike(ASSIGN), long_value), _spans(body, 1, ACCESS, F.contains(body, F.lit("AKIA"))),
                     _spans(body, 2, HEX, body.rlike(HEX)), _spans(body, 3, TOKEN, body.rlike(TOKEN), lambda x: randomness(x, model) > bar(x)))
    # In order of their starts, known forms first, a random string is covered if a known form before it reaches its end.
    random = lambda s: s["kind"] == KINDS.index("random")
    reach = lambda far, s: F.when(random(s), far).otherwise(F.greatest(far, s["end"]))
    added = lambda far, s: F.when(random(s) & (s["end"] <= far), F.expr(f"cast(array() as array<{SPAN}>)")).otherwise(F.array(s))
    return docs.withColumn(into, scan(F.array_sort(every), F.lit(0), reach, added, SPAN))


def span_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch of overlapping spans replaced by ``mark``."""
    gap = lambda at, s: F.when((s["start"] >= at) | (at == 0), F.array(F.struct(at.alias("start"), s["start"].alias("end")))) \
        .otherwise(F.expr("cast(array() as array<struct<start: int, end: int>>)"))
    gaps = F.concat(scan(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"]), gap, "struct<start: int, end: int>"),
                    F.array(F.struct(F.array_max(F.transform(spans, lambda s: s["end"])).alias("start"), F.length(text).alias("end"))))
    # Four bytes for each character, so a place is found without counting from the text's start.
    wide = lambda whole: F.transform(gaps, lambda g: F.decode(F.substring(whole, 4 * g["start"] + 1, 4 * (g["end"] - g["start"])), "UTF-32"))
    return F.when(F.size(spans) > 0, F.array_join(let(F.encode(text, "UTF-32"), wide), mark)).otherwise(text)
