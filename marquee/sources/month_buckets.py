"""Tables stored by month and key bucket, so that a late correction rewrites little.

Corrections arrive years late, so one batch may touch most months. Each month is
therefore split by a hash of the key. A batch reads and replaces only the parts
(a month with one bucket) that its keys fall in. One bucket per month suits small
tables; for large ones, choose as many as make a part some hundred megabytes. The
number is stored with the table when it is first written and never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.storage import write_once

PARTS = ("month", "bucket")
PARTS_SCHEMA = "month date, bucket int"


def stored_buckets(spark: SparkSession, table: str, wanted: int) -> int:
    """The buckets per month of the table at path ``table``: ``wanted`` if it is new."""
    number = spark.range(1).select(F.lit(wanted).cast("int").alias("buckets"))
    return write_once(number, f"{table}_buckets").first()[0]


def with_parts(rows: DataFrame, date: str, key: str, buckets: int) -> DataFrame:
    """Add the columns ``PARTS``: the month of ``date`` and the bucket of ``key``."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    return rows.withColumns({"month": F.trunc(date, "month"), "bucket": bucket})


def part_sizes(rows: DataFrame) -> dict[str, int]:
    """The parts that ``rows`` fall in, with their rows: at most one entry per calendar month and bucket."""
    return dict(map(tuple, rows.groupBy(F.concat_ws("/", *PARTS)).count().collect()))


def touched_parts(table: DataFrame, rows: DataFrame | dict[str, int]) -> DataFrame:
    """Rows of ``table`` in the parts that ``rows`` (or their ``part_sizes``) fall in; the others are not read."""
    sizes = rows if isinstance(rows, dict) else part_sizes(rows)
    return table.where(F.concat_ws("/", *PARTS).isin(list(sizes)))
