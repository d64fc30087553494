"""Net changes of a backlog, and joins on keys that hold many rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.changes import DELETE, INSERT, change_feed
from marquee.operators.joins import spread_join

SCHEMA = "id string, value int"
VERSIONS = [
    {"same": 1, "moves": 1, "back": 1, "goes": 1},
    {"same": 1, "moves": 2, "back": 2, "goes": 2, "comes": 1, "visits": 1},
    {"same": 1, "moves": 3, "back": 1, "comes": 2},
    {"same": 1, "moves": 4, "back": 1, "comes": 2, "empty": None},
]
NET = [
    ("comes", 2, INSERT, False), ("empty", None, INSERT, False), ("goes", 1, DELETE, False),
    ("moves", 1, DELETE, True), ("moves", 4, INSERT, True),
]


def logged(spark, log):
    """Write the changes between the versions to ``log``, batch by batch."""
    tables = [spark.createDataFrame(list(version.items()), SCHEMA) for version in VERSIONS]
    for batch, (before, after) in enumerate(zip(tables, tables[1:]), 9):  # 9, 10, 11: not in the order of their names
        change_feed(before, after, ["id"]).write.parquet(f"{log}/batch={batch}")


def test_a_hot_key_is_spread_over_the_tasks(spark):
    title = F.when(F.col("id") % 10 == 0, "hot").otherwise(F.concat(F.lit("t"), F.col("id") % 1000))
    rows = spark.range(40_000).select(title.alias("title"), F.col("id").alias("day"))
    rows = rows.unionByName(spark.createDataFrame([(None, 1), ("hot", None), ("unknown", 1)], "title string, day bigint"))
    details = rows.select("title").where("title <> 'unknown'").distinct().withColumn("released", F.length("title"))
    joined = spread_join(rows, details.hint("merge"), "title", within="day")
    assert joined.columns == ["title", "day", "released"]
    assert joined.exceptAll(rows.join(details, "title")).isEmpty() and joined.count() == 40_001

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 8 and max(tasks) < 1.5 * sorted(tasks)[4]
