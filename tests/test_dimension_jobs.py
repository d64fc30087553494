"""Jobs that give out keys, on rows written by hand; each folder holds only the tables its jobs may read."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marquee.plans import batches, staging, star
from marquee.plans.warehouse import WarehouseStore, as_inserts, full_load, refresh
from marquee.sources.tables import LOOKUP_REPLIES_SCHEMA, MOVIE_FILES_SCHEMA, RAW_REVENUE_SCHEMA, table_path

EARLY, LATE = dt.datetime(2020, 5, 1), dt.datetime(2024, 5, 1)
FIRST, SECOND = dt.datetime(2021, 1, 1), dt.datetime(2026, 1, 15)
DAY, NEXT = dt.date(2020, 3, 1), dt.date(2020, 3, 2)


def answer(title, awards, released, **scores):
    """A metadata answer made up for the test."""
    ratings = [{"Source": source, "Value": value} for source, value in scores.items()]
    return {"APICallTitle": title, "Title": title.upper(), "Awards": awards, "Released": released, "Ratings": ratings}


FILES = [
    ("m1.json", EARLY, [answer("Ash", "1 win", "1 Feb 2019", Critics="80%"), answer("Elm", "N/A", "N/A")]),
    ("m2.json", LATE, [answer("Ash", "2 wins", "N/A", Press="3/4"), answer("Fir", "N/A", "3 Mar 2020")]),
]
REVENUES = [
    ("r1.csv", EARLY, "a", DAY, "Ash", 10, "Old Co"),
    ("r1.csv", EARLY, "b", DAY, "Oak", 20, "-"),
    ("r2.csv", LATE, "a", DAY, "Ash", 11, "New Co"),
    ("r2.csv", LATE, "c", NEXT, "Fir", 30, "New Co"),
    ("r2.csv", LATE, "d", NEXT, "Yew", 40, "-"),
]
# Replies made up for the test.
REPLIES = [("Oak", 200, json.dumps({"Title": "OAK", "Response": "True"})), ("Yew", 500, "busy")]


def put(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(str(folder), name))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    movies, revenues, both = (tmp_path_factory.mktemp(name) for name in ("movies", "revenues", "both"))
    for folder in (movies, both):
        rows = [(when, name, when, json.dumps(body)) for name, when, body in FILES]
        put(spark, folder, "movie_responses", rows, MOVIE_FILES_SCHEMA)
    for folder in (revenues, both):
        rows = [(r[1], *r[:6], 1, r[6]) for r in REVENUES]
        put(spark, folder, "revenue_loads", rows, RAW_REVENUE_SCHEMA)
    put(spark, both, "lookup_replies", REPLIES, LOOKUP_REPLIES_SCHEMA)
    return str(movies), str(revenues), str(both)


def numbered(frame, key):
    """The frame's ids by key, after checking that they are distinct and positive."""
    rows = frame.collect()
    ids = {row[key]: row["id"] for row in rows}
    assert len(rows) == len(ids) == len(set(ids.values())) and min(ids.values()) > 0
    return ids


def test_reviewers_need_only_metadata(spark, folders):
    ids = numbered(batches.merge_dim_reviewers(spark, folders[0]), "reviewer")
    assert set(ids) == {"IMDb", "Critics", "Press"} and max(ids, key=ids.get) == "Press"


def test_distributors_need_only_revenue(spark, folders):
    ids = numbered(batches.merge_dim_distributors(spark, folders[1]), "distributor")
    assert ids["Old Co"] < ids["New Co"] and len(ids) == 2


def test_movies_need_only_metadata(spark, folders):
    merged = batches.merge_dim_movies(spark, folders[0])
    ids = numbered(merged, "title")
    assert set(ids) == {"Ash", "Elm", "Fir"} and ids["Fir"] == 3
    got = {
        r["title"]: (r["awards"], r["release_date_id"], r["created_date"], r["updated_date"]) for r in merged.collect()
    }
    assert got == {
        "Ash": ("2 wins", None, FIRST, SECOND),
        "Elm": ("N/A", None, FIRST, FIRST),
        "Fir": ("N/A", dt.date(2020, 3, 3), SECOND, SECOND),
    }


def test_reviews_keep_withdrawn_scores(spark, folders):
    rows = batches.merge_dim_reviews(spark, folders[0]).collect()
    assert sorted(map(tuple, rows)) == [("Ash", "Critics", 80), ("Ash", "Press", 75)]


def test_title_ids_are_numbered_after_those_of_the_first_run(spark, folders):
    ids = numbered(star.surrogate_key_assign(spark, folders[0]), "title")
    assert set(ids) == {"Ash", "Elm", "Fir"} and ids["Fir"] == 3


def test_dates_of_both_runs(spark, folders):
    old, new = {DAY, dt.date(2019, 2, 1)}, {NEXT, dt.date(2020, 3, 3)}
    ids = numbered(batches.merge_dim_dates(spark, folders[2]), "date_value")
    assert set(ids) == old | new and {ids[day] for day in old} == {1, 2}
    # Built at once, only the current answers count: the first release date of Ash was withdrawn.
    assert set(numbered(staging.dim_dates_build(spark, folders[2]), "date_value")) == {DAY} | new


def test_revenue_and_review_keys(spark, folders):
    rows = {r["id"]: r for r in star.fact_key_lookup(spark, folders[2]).collect()}
    assert {key: (r["title"], r["revenue"], r["date_id"], r["has_distributor"]) for key, r in rows.items()} == {
        "a": ("Ash", 11, DAY, True),
        "c": ("Fir", 30, NEXT, True),
    }
    assert rows["a"]["distributor_id"] == rows["c"]["distributor_id"] and rows["a"]["movie_id"] != rows["c"]["movie_id"]
    scores = star.review_key_lookup(spark, folders[2]).collect()
    assert [tuple(r)[:3] for r in scores] == [("Ash", "Press", 75)]
    assert scores[0]["movie_id"] > 0 and scores[0]["reviewer_id"] > 0


def test_pending_revenue_stays_until_its_movie_arrives(spark, folders):
    rows = batches.pending_revenue_hold(spark, folders[2]).collect()
    assert sorted((r["id"], r["title"]) for r in rows) == [("b", "Oak"), ("d", "Yew")]


def test_a_batch_without_changes_writes_nothing(spark, folders, tmp_path):
    snap = staging.snapshot(spark, folders[2])
    store = WarehouseStore(spark, str(tmp_path / "warehouse"))
    full_load(store, snap.revenues, snap.movies, FIRST)
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")}
    nothing = (as_inserts(snap.revenues).limit(0), as_inserts(snap.movies).limit(0))
    for version in (2, 3):
        same = refresh(store, version, snap.revenues, *nothing, SECOND)
    assert {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*")} == files
    assert same.fact_revenues.count() == 2 and same.fact_changes.isEmpty()
    # The next batch with changes continues from the last tables written.
    changed = as_inserts(snap.revenues.where("id = 'a'"))
    after = refresh(store, 4, snap.revenues, changed, nothing[1], SECOND)
    assert after.dim_movies.count() == 3 and after.pending_revenues.count() == 2
