"""The command-line runner writes a job's result."""

from __future__ import annotations

from marquee.__main__ import main


def test_runner_writes_a_job_result(spark, small, tmp_path):
    out = tmp_path / "genres"
    main(["marts.genre_revenues", small, "--output", str(out)])
    written = spark.read.parquet(str(out))
    assert written.columns == ["genre", "total_revenue"]
    assert written.count() > 0
