"""Readers for the warehouse's staged input tables.

Each input is one Parquet table in a folder given by the caller:

* ``revenue_loads``   accepted rows of every revenue CSV file already loaded,
  with file lineage (append-only history).
* ``revenue_lines``   raw records of newly arrived revenue CSV files, one row per
  CSV record; record 1 of a file is its header.
* ``movie_responses`` landed movie-metadata JSON files, one row per file with
  its whole text.
* ``lookup_replies``  recorded replies of the metadata lookup service.

Readers select only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVENUE_LOADS = "revenue_loads"
REVENUE_LINES = "revenue_lines"
MOVIE_RESPONSES = "movie_responses"
LOOKUP_REPLIES = "lookup_replies"

REVENUE_COLUMNS = ["id", "date", "title", "revenue", "theaters", "distributor"]
LINEAGE_COLUMNS = ["stg_created_date", "source_name", "source_modified_date"]
RAW_REVENUE_COLUMNS = LINEAGE_COLUMNS + REVENUE_COLUMNS

RAW_REVENUE_SCHEMA = (
    "stg_created_date timestamp_ntz, source_name string, source_modified_date timestamp_ntz, "
    "id string, date date, title string, revenue bigint, theaters bigint, distributor string"
)
REVENUE_LINES_SCHEMA = (
    "source_name string, source_modified_date timestamp_ntz, record_number bigint, line string"
)
MOVIE_FILES_SCHEMA = (
    "stg_created_date timestamp_ntz, source_name string, source_modified_date timestamp_ntz, "
    "response string"
)
LOOKUP_REPLIES_SCHEMA = "request_title string, status int, body string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def revenue_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Staged raw revenue history (``raw_revenues_per_day``)."""
    return read_table(spark, folder, REVENUE_LOADS).select(*RAW_REVENUE_COLUMNS)


def revenue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records of revenue CSV files that arrived but are not loaded yet."""
    return read_table(spark, folder, REVENUE_LINES).select(
        "source_name", "source_modified_date", "record_number", "line"
    )


def movie_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed movie JSON files, one row per file with its whole text."""
    return read_table(spark, folder, MOVIE_RESPONSES).select(
        "stg_created_date", "source_name", "source_modified_date", "response"
    )


def lookup_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded replies of the metadata lookup service, one per requested title."""
    return read_table(spark, folder, LOOKUP_REPLIES).select("request_title", "status", "body")
