"""A late correction rewrites the parts of its keys and leaves the rest of the month alone."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from marquee.operators.latest import latest_movies, latest_revenues
from marquee.plans.warehouse import WarehouseStore, as_inserts, fact_view, full_load, refresh
from marquee.session import work_path
from marquee.sources.tables import MOVIE_FILES_SCHEMA, RAW_REVENUE_SCHEMA

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 1)
DAYS = [dt.date(2020, 5, 4), dt.date(2020, 6, 4)]


def parts(table: str) -> dict[str, set[str]]:
    """Names of the data files of each month and bucket."""
    found = {}
    for file in Path(table.removeprefix("file:")).glob("month=*/bucket=*/*.parquet"):
        found.setdefault(f"{file.parent.parent.name}/{file.parent.name}", set()).add(file.name)
    return found


def changed(before: dict, after: dict) -> list[str]:
    return [part for part in after if before.get(part) != after[part]]


def rows(spark, when, entries):
    return spark.createDataFrame([(when, "f.csv", when, i, day, f"Film {i}", sum_, 1, "A") for i, day, sum_ in entries], RAW_REVENUE_SCHEMA)


def test_the_fact_replaces_one_part(spark):
    answers = ",".join(f'{{"APICallTitle": "Film {i}"}}' for i in range(30))
    movies = latest_movies(spark.createDataFrame([(EARLY, "m.json", EARLY, f"[{answers}]")], MOVIE_FILES_SCHEMA))
    store = WarehouseStore(spark, work_path(spark, "bucket-test"), fact_buckets=4)
    first = rows(spark, EARLY, [(str(i), day, i) for i in range(30) for day in DAYS])
    full_load(store, first, movies, EARLY)
    before = parts(store.path("fact_revenues"))
    assert len(before) == 8

    correction = rows(spark, LATE, [("7", DAYS[0], 700)])
    latest = latest_revenues(first.unionByName(correction))
    refreshed = refresh(store, 2, latest, as_inserts(correction), as_inserts(movies.limit(0)), LATE)
    after = parts(store.path("fact_revenues"))
    assert after.keys() == before.keys() and len(changed(before, after)) == 1
    sums = {(r["title"], r["date"]): r["revenue"] for r in fact_view(refreshed).collect()}
    assert sums == {(f"Film {i}", day): i for i in range(30) for day in DAYS} | {("Film 7", DAYS[0]): 700}
