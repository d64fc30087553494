"""Expressions over arrays that stay linear for very long texts.

Spark's ``aggregate`` copies its array state at every step, so a running total
over n elements would copy n * n / 2 values. ``running`` works in blocks: totals
inside each block first, then the totals of whole blocks are carried over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
SPAN_TYPE = "array<struct<start:bigint,end:bigint,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, zero: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element, ``combine`` over all earlier ones (``zero`` for the first).

    ``values`` is an array of bigint; ``combine`` must be associative, with
    ``zero`` as its neutral element.
    """
    start = F.lit(zero).cast("bigint")

    def within(block: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(start.alias("total"), F.array().cast("array<bigint>").alias("before")),
            lambda s, x: F.struct(
                combine(s["total"], x).alias("total"),
                F.concat(s["before"], F.array(s["total"])).alias("before"),
            ),
        )

    def across(blocks: Column) -> Column:
        return F.aggregate(
            blocks,
            F.struct(start.alias("total"), F.array().cast("array<array<bigint>>").alias("parts")),
            lambda s, b: F.struct(
                combine(s["total"], b["total"]).alias("total"),
                F.concat(
                    s["parts"], F.array(F.transform(b["before"], lambda v: combine(s["total"], v)))
                ).alias("parts"),
            ),
            lambda s: F.flatten(s["parts"]),
        )

    count = F.ceil(F.size(values) / F.lit(BLOCK)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: within(F.slice(values, i * BLOCK + 1, BLOCK))
    )
    return F.when(F.size(values) > 0, across(blocks)).otherwise(F.array().cast("array<bigint>"))


def plus(a: Column, b: Column) -> Column:
    return a + b


def match_spans(
    text: Column, pattern: str | Column, value_group: int = 0, measure: Callable[[Column], Column] = F.length
) -> Column:
    """Every leftmost, non-overlapping match of ``pattern``: start, end (exclusive) and a group's text.

    Positions count code points, or whatever ``measure`` counts in a piece of text.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    hits = F.regexp_extract_all(text, regex, F.lit(0))
    values = hits if value_group == 0 else F.regexp_extract_all(text, regex, F.lit(value_group))
    gaps = F.slice(F.split(text, regex, -1), 1, F.size(hits))

    def spans(sizes: Column) -> Column:
        ends = F.transform(sizes, lambda s: s["gap"] + s["hit"])
        return F.zip_with(
            running(ends, 0, plus),
            sizes,
            lambda before, s: F.struct(
                (before + s["gap"]).alias("start"),
                (before + s["gap"] + s["hit"]).alias("end"),
                s["value"].alias("value"),
            ),
        )

    sizes = F.zip_with(
        gaps,
        F.arrays_zip(hits.alias("hit"), values.alias("value")),
        lambda gap, h: F.struct(
            measure(gap).cast("bigint").alias("gap"),
            measure(h["hit"]).cast("bigint").alias("hit"),
            h["value"].alias("value"),
        ),
    )
    return let(sizes, spans)


def uncovered(spans: Column, covers: Callable[[Column], Column]) -> Column:
    """Drop each span that lies inside an earlier one for which ``covers`` holds.

    ``spans`` must be sorted by start, and the wider first among equal starts.
    """

    def keep(items: Column) -> Column:
        reach = running(
            F.transform(items, lambda s: F.when(covers(s), s["end"]).otherwise(F.lit(-1).cast("bigint"))),
            -1,
            F.greatest,
        )
        flagged = F.zip_with(items, reach, lambda s, far: F.struct(s.alias("span"), (s["end"] > far).alias("keep")))
        return F.transform(F.filter(flagged, lambda x: x["keep"]), lambda x: x["span"])

    return let(spans, keep)
