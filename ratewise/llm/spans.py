"""Places of regular-expression matches, and running values over arrays, as plain Spark expressions.

All work grows in line with the text: an expression that is used inside a function of an array is
computed once and named (``let``), and results are put together in blocks, not by copying all of them for
each new one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, start: Column, forward: Callable[[Column, Column], Column], give: Callable[[Column, Column], Column], kind: str) -> Column:
    """What ``give(state, item)``, an array of ``kind``, returns for every item in order, as one array.

    The state begins as ``start`` and becomes ``forward(state, item)`` after each item.
    """
    none = F.expr(f"cast(array() as array<{kind}>)")

    def over(rows: Column) -> Column:
        step = lambda acc, x: F.struct(forward(acc["state"], x).alias("state"), F.concat(acc["out"], give(acc["state"], x)).alias("out"))
        # The last block's state is where the next one begins.
        block = lambda done, i: F.aggregate(F.slice(rows, i * BLOCK + 1, BLOCK), F.struct(F.element_at(done, -1)["state"].alias("state"), none.alias("out")), step)
        blocks = F.aggregate(F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / BLOCK).cast("int")), F.array(F.struct(start.alias("state"), none.alias("out"))),
                             lambda done, i: F.concat(done, F.array(block(done, i))))
        return F.when(F.size(rows) > 0, F.flatten(F.transform(blocks, lambda b: b["out"]))).otherwise(none)

    return let(items, over)


def match_spans(text: Column, pattern: Column, keep=None) -> Column:
    """Array of (start, end, value) of all matches, left to right, in characters, end exclusive.

    The text between matches and the matches themselves give the places by their lengths. ``keep``
    takes a match and may drop it.
    """
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    pairs = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("gap")))
    end = lambda at, x: at + x["gap"] + F.length(x["match"])

    def give(at: Column, x: Column) -> Column:
        span = F.array(F.struct((at + x["gap"]).alias("start"), end(at, x).alias("end"), x["match"].alias("value")))
        return span if keep is None else F.when(keep(x["match"]), span).otherwise(F.expr("cast(array() as array<struct<start: int, end: int, value: string>>)"))

    return scan(pairs, F.lit(0), end, give, "struct<start: int, end: int, value: string>")
