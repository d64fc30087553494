"""Reruns after an interruption or a change of the stored tables."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from marquee.sources.storage import read_or_empty

HEADER = "id,date,title,revenue,theaters,distributor"


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    spark.range(1).write.parquet(str(tmp_path / "stored"))
    with pytest.raises(AnalysisException):
        read_or_empty(spark, str(tmp_path / "stored"), "a int, a int")
