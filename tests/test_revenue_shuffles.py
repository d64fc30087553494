"""How often revenue rows are sent between tasks, and how many files keep them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.latest import latest_revenues, one_row_per_title_date

MONTHS = 24


@pytest.fixture
def uncoalesced(spark):
    """Small shuffles keep all their partitions, as large ones do."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def _rows(spark, file_day: int):
    """One row for each of 40 ids in every month."""
    modified = F.lit(dt.datetime(2020, 1, file_day)).cast("timestamp_ntz")
    return spark.range(40 * MONTHS).select(
        modified.alias("stg_created_date"),
        F.lit(f"file-{file_day}").alias("source_name"),
        modified.alias("source_modified_date"),
        F.concat(F.lit("id-"), F.col("id") % 40).alias("id"),
        F.add_months(F.lit(dt.date(2018, 1, 15)), (F.col("id") / 40).cast("int")).alias("date"),
        F.concat(F.lit("Title "), F.col("id") % 20).alias("title"),
        (F.col("id") + file_day).alias("revenue"),
        F.lit(1).cast("bigint").alias("theaters"),
        F.lit("Studio").alias("distributor"),
    )


def test_both_rankings_share_one_shuffle(spark):
    ranked = one_row_per_title_date(latest_revenues(_rows(spark, 1).unionByName(_rows(spark, 2))))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert ranked.count() == 20 * MONTHS
    assert {row[0] for row in ranked.select("source_name").distinct().collect()} == {"file-2"}
