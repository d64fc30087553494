"""Mix sources to target weights by weighted fair queueing.

Every source gets a target: a share of all words by weight, but never more than
``most_repeats`` times what it has; what capped sources leave is shared out
again by weight. Its documents queue in a shuffled order that depends only on
their content. A document's virtual finish time is the number of the source's
words up to its end, divided by the source's target. The queue repeats up to
``most_repeats`` times. Documents of all sources are then ordered by finish time
and taken until the total budget is reached, so every source stays close to its
share at any point of the order.

Running totals never put a source into one task: a source is dealt into ranges
of the shuffled order, their sums are added up first, and only then each range
is numbered by itself. All work is done by DataFrame operations.

Documents without words are never taken. A null source is a source of its own.
Repeated rows count as documents of their own. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_path
from marquee.sources.storage import overwrite

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_RANGES = 1024  # ranges of the shuffled order into which a source is dealt
SLOTS = 1 << 19  # slots per unit of finish time among which the cut is looked for


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Each target is the smaller of ``most_repeats * source_size`` and
    ``level * weight``, with the one level at which all targets add up to all
    words. Sources reach their cap in the order of size by weight.
    """
    size, weight = F.col("source_size").cast("double"), F.col("weight").cast("double")
    order = Window.orderBy(size / weight, F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    capped = most_repeats * F.coalesce(F.sum(size).over(before), F.lit(0.0))
    left = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum(size).over(whole) - capped) / left
    # The level is the one of the first source that stays below its cap.
    return (
        sources.withColumn("__level", F.when(level * weight <= most_repeats * size, level))
        .withColumn("__level", F.first("__level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least(most_repeats * size, F.coalesce("__level", F.lit(0.0)) * weight))
        .drop("__level")
    )


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights=rotating_weights,
    most_repeats: int = 3,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words taken, repeats counted).

    ``weights`` adds a ``weight`` to a DataFrame of one row per ``source``.
    Columns of the added names are replaced. ``taken`` is a multiple of ``size``.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    # Added names start with "q_", so that they meet no column of the documents.
    placed = docs.withColumns(
        {
            "q_queue": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
            "q_range": F.pmod(F.shiftrightunsigned(shuffled, 40), F.lit(SOURCE_RANGES)),
            "q_order": shuffled,
            "q_size": word_count(F.col(text)),
        }
    )
    narrow = overwrite(placed.select("q_queue", "q_range", "q_order", "q_size"), work_path(spark, "mix-sizes"))
    ranges = overwrite(_ranges(narrow, weights, most_repeats), work_path(spark, "mix-ranges"))
    cut = _cut(_queued(narrow, ranges), most_repeats)
    times = sum((F.when(_finish(n) <= F.col("q_cut"), 1).otherwise(0) for n in range(most_repeats)), F.lit(0))
    added = {
        "size": F.col("q_size"),
        "source_size": F.col("q_source_size"),
        "target": F.col("q_target"),
        "taken": (F.col("q_size") * times).cast("bigint"),
    }
    return (
        _queued(placed, ranges)
        .crossJoin(F.broadcast(cut))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *[c.alias(n) for n, c in added.items()])
    )


def _ranges(narrow: DataFrame, weights, most_repeats: int) -> DataFrame:
    """One row per source and range: words of earlier ranges, and the source's size and target."""
    sums = narrow.groupBy("q_queue", "q_range").agg(F.sum("q_size").alias("words"))
    sources = sums.groupBy("q_queue").agg(F.sum("words").alias("source_size"))
    sources = sources.withColumn("source", F.when(F.col("q_queue") != "", F.substring("q_queue", 2, 1 << 30)))
    targets = source_targets(weights(sources), most_repeats)
    earlier = Window.partitionBy("q_queue").orderBy("q_range").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sums.withColumn("q_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets, "q_queue")
        .select(
            "q_queue",
            "q_range",
            "q_before",
            F.col("source_size").alias("q_source_size"),
            F.col("target").alias("q_target"),
        )
    )


def _queued(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each document with ``q_words``: the words of its source up to and including it."""
    so_far = Window.partitionBy("q_queue", "q_range").orderBy("q_order", "q_size")
    return docs.join(ranges, ["q_queue", "q_range"]).withColumn(
        "q_words", F.col("q_before") + F.sum("q_size").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    )


def _finish(repeat: int) -> Column:
    """Virtual finish time of a document's n-th visit; null where there is nothing to take."""
    ends = F.col("q_source_size") * repeat + F.col("q_words")
    return F.when((F.col("q_size") > 0) & (F.col("q_target") > 0), ends / F.col("q_target"))


def _cut(queued: DataFrame, most_repeats: int) -> DataFrame:
    """The finish time at which the total budget is used up, as one row.

    Finish times are sorted into slots first; only the slot in which the budget
    ends is looked at document by document.
    """
    visits = (
        queued.select(
            F.col("q_size").alias("size"),
            F.explode(F.array(*[_finish(n) for n in range(most_repeats)])).alias("finish"),
        )
        .where("finish < 2")  # by 1 every source has had its target, but for a part of one document
        .withColumn("slot", F.floor(F.col("finish") * SLOTS))
    )
    slots = visits.groupBy("slot").agg(F.sum("size").alias("words"))  # at most 2 * SLOTS rows
    budget = queued.agg(F.sum("q_size").alias("budget"))
    last = (
        slots.withColumn("upto", F.sum("words").over(Window.orderBy("slot")))
        .crossJoin(F.broadcast(budget))
        .where("upto > budget")
        .agg(F.min(F.struct("slot", (F.col("upto") - F.col("words")).alias("before"), "budget")).alias("last"))
        .select(F.col("last.slot").alias("last_slot"), "last.before", "last.budget")
    )
    upto = F.col("before") + F.sum("size").over(Window.orderBy("finish"))
    within = visits.join(F.broadcast(last), F.col("slot") == F.col("last_slot")).select("finish", "budget", upto.alias("upto"))
    exact = within.where("upto <= budget").agg(F.max("finish").alias("exact"))
    opens = F.col("last_slot") / SLOTS
    # If nothing in the slot fits, the cut is the number just below the slot;
    # if there is no such slot, everything is taken.
    return exact.crossJoin(last).select(
        F.coalesce("exact", opens - opens * 2.0**-53, F.lit(2.0)).alias("q_cut")
    )
