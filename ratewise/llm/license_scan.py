"""Licenses that texts name or grant, by ordered signature rules.

Each license gives three rules: a grant ("licensed under the ..."), an SPDX identifier line and the
bare name; further rules know sentences of the license texts and of the usual file headers, and
notices that name no license. A rule has a priority and keywords:
its regular expression runs only on texts that hold one of them, and no rule at all on texts
without any of a few stems that every rule needs. Where detections overlap, one that lies inside
another of the same or a better priority is dropped, so "version 2 of the GNU GPL" isn't also
reported as the GPL of any version.

Everything is one Spark expression per text, without a shuffle. Defined results: null and empty
texts have no words and no labels; repeated rows get equal results; labels are sorted and distinct.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.license_names import GRANT, LICENSES, NOTICES, WORDING
from ratewise.llm.spans import match_spans

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that always give their label, whatever the rules say.
PHRASES = {"apache license version 2": "apache-2", "cc by nc": "cc-by-nc", "under the mit license": "mit"}
#: Every rule needs one of these.
STEMS = ("licen", "lizen", "spdx", "rights", "rechte", "droits", "derechos", "domain", "copyright", "propriet", "unauthori", "commons", "cc", "gpl", "mulan", "perl",
         "permission", "redistribut", "software")
#: Confidence by priority: grants, wording of a license, identifiers, names.
CERTAINTY = (1.0, 0.95, 0.9, 0.7)


def _keywords(pattern: str) -> list[str]:
    """Plain stretches of which every match of the pattern holds at least one; the longest there are."""
    branches, best, run, i = [], [""], "", 0
    longer = lambda a, b: max(a, b, key=lambda words: min(map(len, words)))
    while i < len(pattern):
        c, i = pattern[i], i + 1
        if c not in "(|[{\\.?*+":
            run += c
            continue
        best, run = longer(best, [run[:-1] if c in "?*" else run]), ""  # a character before ? or * may be missing
        if c == "|":
            branches, best = branches + best, [""]
        elif c == "\\":
            i += 1
        elif c in "[{":
            i = pattern.index("]" if c == "[" else "}", i) + 1
        elif c == "(":
            start, depth = i, 1
            while depth:
                depth += (pattern[i] == "(") - (pattern[i] == ")")
                i += 1
            if pattern[i:i + 1] not in ("?", "*"):
                best = longer(best, _keywords(pattern[start:i - 1].removeprefix("?:")))
    return branches + longer(best, [run])


def rules() -> list[dict]:
    """All rules in order: priority (0 is best), label, keywords and pattern over blank-separated words."""
    found = []
    for label, name, spdx in LICENSES:
        found.append((0, label, f"{GRANT} (?:{name})", _keywords(name)))
        found.append((2, label, f"spdx license identifier {spdx}", [f"identifier {spdx}"]))
        found.append((3, label, name, _keywords(name)))
    found += [(1, label, sentence, _keywords(sentence)) for label, sentence in WORDING]
    found += [(3, label, notice, _keywords(notice)) for label, notice in NOTICES]
    return [{"priority": p, "label": label, "keywords": keys, "pattern": f"(?<![^ ])(?:{pattern})(?![^ ])"} for p, label, pattern, keys in found]


def detections(words: Column) -> Column:
    """(start, end, priority, label) of every rule's matches, before overlaps are resolved."""
    table = F.from_json(F.lit(json.dumps(rules())), "array<struct<priority: int, label: string, keywords: array<string>, pattern: string>>")
    fitting = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(words, k)))
    return F.flatten(F.transform(fitting, lambda r: F.transform(
        match_spans(words, r["pattern"]),
        lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("far"), r["priority"].alias("priority"), r["label"].alias("label")))))


def resolve(found: Column) -> Column:
    """Labels and best priority of the detections that lie in no other of the same or a better priority."""
    # In this order whatever holds a detection comes before it, so the farthest end so far decides.
    nothing = F.struct(*[F.lit(-1).alias(f"end{p}") for p in range(len(CERTAINTY))], F.expr("cast(array() as array<string>)").alias("labels"),
                       F.lit(len(CERTAINTY)).alias("best"))

    def step(acc: Column, x: Column) -> Column:
        end = -x["far"]
        held = F.greatest(*[F.when(x["priority"] >= p, acc[f"end{p}"]).otherwise(-1) for p in range(len(CERTAINTY))]) >= end
        fresh = ~held & ~F.array_contains(acc["labels"], x["label"])
        return F.struct(*[F.when(x["priority"] == p, F.greatest(acc[f"end{p}"], end)).otherwise(acc[f"end{p}"]).alias(f"end{p}") for p in range(len(CERTAINTY))],
                        F.when(fresh, F.concat(acc["labels"], F.array(x["label"]))).otherwise(acc["labels"]).alias("labels"),
                        F.when(held, acc["best"]).otherwise(F.least(acc["best"], x["priority"])).alias("best"))

    return F.aggregate(F.array_sort(found), nothing, step)


def scan_licenses(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: key, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places of ``PHRASES``; first_word and last_word are the first and the last of
    them, in words from 0. score is 0 without any label and 1 for a phrase or a grant.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    upper = "".join(map(chr, range(65, 91)))
    rows = docs.select(F.col(key).alias("key"), body.alias("text"), F.lower(body).alias("low"))
    gate = F.lit(False)
    for stem in STEMS:
        gate = gate | F.contains("low", F.lit(stem))
    rows = rows.select("key", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"),
                       F.when(gate, F.trim(F.regexp_replace(F.translate("text", upper, upper.lower()), BREAK, " "))).alias("words"))
    phrase = F.lit(f"(?<![^ ])(?:{'|'.join(PHRASES)})(?![^ ])")
    blanks = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    rows = rows.select("*", F.when(F.col("words").isNotNull(), F.regexp_extract_all("words", phrase, F.lit(0))).alias("places"),
                       F.when(F.col("words").rlike("|".join(PHRASES)), F.split("words", phrase, -1)).alias("between"),
                       F.when(F.col("words").isNotNull(), resolve(detections(F.col("words")))).alias("found"))
    base = F.sort_array(F.array_distinct(F.transform(F.coalesce("places", F.expr("cast(array() as array<string>)")), lambda p: F.create_map(
        *[F.lit(x) for pair in PHRASES.items() for x in pair])[p])))
    rows = rows.select("*", F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_base"), base.alias("base"))
    some = F.col("n_base") > 0
    last = F.col("n_words") - blanks(F.element_at("between", -1)) - blanks(F.element_at("places", -1)) - 1
    labels = F.array_sort(F.array_union("base", F.coalesce("found.labels", F.expr("cast(array() as array<string>)"))))
    score = F.when(some, 1.0).otherwise(F.coalesce(F.get(F.array(*map(F.lit, CERTAINTY)), F.col("found.best")), F.lit(0.0)))
    return rows.select(F.col("key").alias(key), "n_words", "n_base", F.when(some, blanks(F.get("between", F.lit(0)))).cast("bigint").alias("first_word"),
                       F.when(some, last).cast("bigint").alias("last_word"), F.array_join("base", ",").alias("base_labels"),
                       F.array_join(labels, ",").alias("labels"), score.alias("score"))
