"""Properties that keep large batches in memory, and small ones without needless tasks."""

from __future__ import annotations

from marquee.operators import latest
from marquee.sources import storage


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_rows_are_published_by_tasks_with_a_bounded_share(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "SMALL_PART", 10_000)
    path = str(tmp_path / "staged")
    spark.range(50_000).coalesce(1).write.parquet(path)
    usual = spark.read.parquet(path).rdd.getNumPartitions()
    parts = storage.read_in_small_parts(spark, path)
    assert parts.rdd.getNumPartitions() > usual
    assert parts.count() == 50_000


def test_a_table_that_is_not_there_yet_needs_no_task(spark, tmp_path):
    nothing = storage.read_or_empty(spark, str(tmp_path / "none"), "id bigint, response variant")
    assert nothing.columns == ["id", "response"] and nothing.count() == 0
    joined = spark.range(5).join(nothing, "id", "left_anti")
    assert "Join" not in plan_text(joined) and "ExistingRDD" not in plan_text(joined)
    assert joined.count() == 5


def test_ranking_tasks_do_not_depend_on_partitions_that_spark_merges(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 10)
    cores, key = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    try:
        assert latest.tasks_for(spark.range(10 * cores)) == 0
        assert latest.tasks_for(spark.range(10 * cores + 1)) == cores + 1
    finally:
        spark.conf.set(key, before)
