"""Lines that many documents share, found on sorted line hashes and returned as keep bitmaps.

Every line with content gives a row: the hash of its key, its document and its place. The rows are
partitioned by ranges of (hash, document, place), sorted by them and written to the shared folder,
so the places of one line stand together in order, and a line that holds a large share of all
rows is spread over several files. Each task then streams over its sorted rows and reduces every run
of a hash to its first occurrence and its number of documents; only these are shuffled.

The result holds no text. A document that loses lines gets a bitmap with one bit for each line, in
words of 64 bits; documents that keep everything have none, and neither have the lines after the
last word that loses one. ``kept_text`` applies a bitmap to the text.

A line's key is the line without blanks at its ends, A-Z taken as a-z; lines without content are never
dropped. Two different keys are confused only if their 64-bit hashes are equal.

Defined results: a null or empty text is one empty line. Each row of the table counts as a document,
so repeated rows are documents that share all their lines; a null key is a key like any other. An
empty table gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import spread
from ratewise.session import new_output_dir

BLANKS = " \t\n\x0b\f\r"
WORD = 64


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row(text: Column) -> Column:
    """Tells rows that share a key apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_places(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line with content: hash, doc, row, line (its number) and fresh (the document's first of that hash)."""
    line_key = lambda x: F.translate(F.btrim(x, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)
    hashes = F.transform(lines_of(F.col(text)), lambda x: F.xxhash64(line_key(x)))
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("line"))))
    fresh = lambda all_lines: F.transform(all_lines, lambda x, i: F.struct(
        x["hash"].alias("hash"), x["line"].alias("line"), (~F.get(all_lines, i - 1)["hash"].eqNullSafe(x["hash"])).alias("fresh")))
    # An array of one array gives the sorted lines a name inside the function, so they are sorted once.
    entries = docs.select(F.col(key).alias("doc"), _row(F.col(text)).alias("row"), F.explode_outer(F.flatten(F.transform(F.array(ordered), fresh))).alias("e"))
    return entries.select("e.hash", "doc", "row", "e.line", "e.fresh").where(F.col("hash") != F.xxhash64(F.lit("")))


def keep_bitmaps(docs: DataFrame, key: str, text: str, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Rows (doc, row, n_dropped, keep) of the documents that lose lines.

    Lines whose key stands in at least ``min_docs`` documents are dropped, all of them or, with
    ``keep_first``, all but the first by document and place.
    """
    session = docs.sparkSession
    order = ["hash", "doc", "row", "line"]
    out = new_output_dir(session, "lines")
    line_places(docs, key, text).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(out)
    places = session.read.parquet(out)
    first = F.min(F.struct("doc", "row", "line")).alias("first")
    common = places.groupBy("hash").agg(F.count_if("fresh").alias("n_docs"), *[first] * keep_first).where(F.col("n_docs") >= min_docs)
    dropped = places.join(spread(common.drop("n_docs")), "hash")
    if keep_first:
        dropped = dropped.where(F.struct("doc", "row", "line") != F.col("first"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("line") % WORD)
    words = dropped.groupBy("doc", "row", F.floor(F.col("line") / WORD).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.groupBy("doc", "row").agg(F.sum(F.bit_count("bits")).alias("n_dropped"), F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
    whole = F.lit(-1).cast("bigint")  # all 64 lines are kept
    gap = lambda x, i: x["word"] - F.coalesce(F.get("words", i - 1)["word"], F.lit(-1)) - 1
    keep = F.flatten(F.transform("words", lambda x, i: F.concat(F.array_repeat(whole, gap(x, i)), F.array(F.bitwise_not(x["bits"])))))
    return found.select("doc", "row", "n_dropped", keep.alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines that a bitmap drops; a null bitmap keeps all."""
    kept = lambda x, i: F.coalesce(F.getbit(F.get(keep, F.floor(i / WORD).cast("int")), i % WORD), F.lit(1)) == 1
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(lines_of(text), kept), "\n"))


def with_keep_bitmaps(docs: DataFrame, key: str, text: str, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """The same rows with the columns n_dropped and keep (null if no line is dropped)."""
    found = keep_bitmaps(docs, key, text, min_docs, keep_first).select(F.col("doc").alias("_doc"), F.col("row").alias("_row"), "n_dropped", "keep").alias("found")
    own = docs.drop("n_dropped", "keep")
    matched = own.join(found, own[key].eqNullSafe(F.col("found._doc")) & (_row(own[text]) == F.col("found._row")), "left")
    return matched.select(*[own[c] for c in own.columns], F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"), "keep")
