"""Small helpers for the Parquet tables the warehouse persists."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# What Spark reports where no table has been written yet. Any other failure to
# read must stop the job: taking it for an empty table would lose stored rows.
NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
SMALL_PART = 8 << 20  # bytes


def _raise_unless_absent(error: AnalysisException) -> None:
    if error.getCondition() not in NOTHING_THERE:
        raise error


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """A frame of ``schema`` without rows.

    Spark knows from its plan that it is empty, so joins with it cost nothing and no
    task starts Python for it.
    """
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in StructType.fromDDL(schema)]
    return spark.range(1).where(F.lit(False)).select(*columns)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        _raise_unless_absent(error)
        return empty(spark, schema)


def read_in_small_parts(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table at ``path``, read by tasks that can each sort their rows in memory.

    A write by partition sorts its rows, which take some thirty times their size in Parquet.
    The setting is one of a session, so the table is read in a session of its own.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_PART)
    return session.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table.

    A write that failed before its commit leaves only a hidden temporary
    folder, which readers ignore, so it does not count.
    """
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        _raise_unless_absent(error)
        return False
    return True


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed table is already there; read it back.

    Used for a batch's intermediate results: when the batch is replayed
    after a failure, results already committed are reused instead of being
    recomputed from state the batch may already have changed.
    """
    spark = df.sparkSession
    if not exists(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Reading back cuts the lineage, so later steps depend on stored rows
    (for example persisted surrogate ids) rather than on recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace only the partitions of ``path`` (by ``columns``) that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def run_together(*steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run independent write steps as concurrent Spark jobs; return their results in order.

    Spark schedules jobs submitted from several threads side by side, so
    small writes that do not depend on each other share the cluster instead
    of waiting in line.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [future.result() for future in futures]
