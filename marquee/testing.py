"""Comparing a Spark result with a DuckDB query over the same Parquet tables.

Used by the test suite to check jobs against independently written SQL.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

INPUT_TABLES = ("revenue_loads", "revenue_lines", "movie_responses", "lookup_replies")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with one view per input table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normal_rows(rows) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in row) for row in rows), key=repr)


def compare(df: DataFrame, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between ``df`` and the DuckDB rows of ``sql``; empty when equal."""
    columns, expected = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in columns] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} vs duckdb {columns}")
        return problems
    got = normal_rows(df.collect())
    want = normal_rows(expected)
    if got != want:
        missing = [r for r in want if r not in set(got)]
        extra = [r for r in got if r not in set(want)]
        problems.append(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}; "
            f"missing {missing[:limit]}; extra {extra[:limit]}"
        )
    return problems
