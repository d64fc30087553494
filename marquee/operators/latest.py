"""Keeping the latest version of each record.

``latest_rows`` is ``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY ...) = 1``.
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so every
map task already drops all but one row per key: a key repeated in many files
(or one hot key) shrinks before it is sent over the network.

Few revenue rows repeat a key, so there the sort for that limit drops little and
spills once input splits are large. Revenue rows are therefore dealt out by day
first. All rows of a record, and all of a title's day, then lie in one partition,
so one shuffle serves both rankings and only the dealt rows are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.movie_json import file_elements

# Order that picks the surviving version of a revenue record: the newest file
# wins; equal file times fall back to the payload so the choice is repeatable.
REVENUE_VERSION_ORDER = (
    "source_modified_date",
    "revenue",
    "theaters",
    "distributor",
    "title",
    "source_name",
    "stg_created_date",
)
# Revenue rows that one task ranks in memory. A ranked row takes about a kilobyte.
ROWS_PER_TASK = 500_000
# Order that picks one row per (title, date) for the fact: the revenue order,
# then the greater id.
FACT_ROW_ORDER = REVENUE_VERSION_ORDER[:-1] + ("id", "stg_created_date")
# Order that picks the latest metadata element per requested title.
MOVIE_VERSION_ORDER = ("source_modified_date", "source_name", "position")


def latest_rows(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str | Column]) -> DataFrame:
    """The first row per ``keys`` when ordered by ``newest_first`` descending."""
    order = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in newest_first]
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def tasks_for(rows: DataFrame, others: int = 0) -> int:
    """How many tasks rank ``rows`` and so many ``others`` in memory; 0 where one for each core is enough.

    The usual number of shuffle partitions doesn't count. Spark merges them by their compressed
    size, as long as each core has one, into tasks whose rows no longer fit in memory.
    """
    needed = math.ceil((rows.count() + others) / ROWS_PER_TASK)
    return needed if needed > rows.sparkSession.sparkContext.defaultParallelism else 0


def latest_revenues(raw: DataFrame, tasks: int = 0) -> DataFrame:
    """One row per ``(id, date)`` of the raw revenue history: the newest version.

    ``raw`` may lack the last columns of the version order. They decide only between
    rows that are equal in all others. ``tasks``, if given, share the ranking.
    """
    dealt = raw.repartition(tasks, "date") if tasks else raw.repartition("date")
    return latest_rows(dealt, ["id", "date"], [c for c in REVENUE_VERSION_ORDER if c in raw.columns])


def advance_latest_revenues(latest: DataFrame, arrived: DataFrame) -> DataFrame:
    """The latest-revenue table after ``arrived`` raw rows, from the table before them.

    Only keys that received rows can change, so only their current rows are
    ranked again together with the new ones; every other row is kept as is.
    """
    keys = arrived.select("id", "date").distinct()
    touched = latest.join(keys, ["id", "date"], "left_semi")
    reranked = latest_revenues(touched.unionByName(arrived.select(*latest.columns)))
    kept = latest.join(keys, ["id", "date"], "left_anti")
    return kept.unionByName(reranked).select(*latest.columns)


def one_row_per_title_date(revenues: DataFrame) -> DataFrame:
    """One revenue row per ``(title, date)``; several feed ids may report one day."""
    return latest_rows(revenues, ["title", "date"], [c for c in FACT_ROW_ORDER if c in revenues.columns])


def usable_elements(elements: DataFrame) -> DataFrame:
    """Elements that answer a request: a string ``APICallTitle`` and no ``Response`` of False."""
    return elements.where(
        F.col("api_call_title").isNotNull()
        & (F.col("response_flag").isNull() | (F.col("response_flag") != F.lit("False")))
    )


def latest_movies(files: DataFrame) -> DataFrame:
    """Latest metadata per requested title (``movies_details``).

    Columns: ``title`` (the ``APICallTitle``), lineage of the chosen file,
    ``position`` and ``response`` (the element as a variant).
    """
    elements = usable_elements(file_elements(files))
    latest = latest_rows(elements, ["api_call_title"], MOVIE_VERSION_ORDER)
    return latest.select(
        F.col("api_call_title").alias("title"),
        "stg_created_date",
        "source_name",
        "source_modified_date",
        "position",
        F.col("element").alias("response"),
    )
