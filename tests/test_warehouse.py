"""Star-schema merges on two small hand-built batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.operators.latest import latest_movies, latest_revenues
from marquee.plans.warehouse import WarehouseStore, fact_view, full_load, movie_changes, refresh, revenue_changes
from marquee.session import work_path
from marquee.sources.tables import MOVIE_FILES_SCHEMA, RAW_REVENUE_SCHEMA

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)
RUN1 = dt.datetime(2024, 1, 2)
RUN2 = dt.datetime(2024, 2, 2)
D1 = dt.date(2023, 12, 1)
D2 = dt.date(2023, 12, 2)


def movie(title, awards, runtime, ratings, **extra):
    """A metadata answer made up for the test."""
    body = {
        "Title": title.upper(), "Year": "2023", "Rated": "PG", "Released": "1 Dec 2023", "Runtime": runtime,
        "Genre": "Drama, Comedy", "Director": "Dee", "Writer": "Wri", "Actors": "Ann, Bob", "Plot": "p",
        "Language": "English", "Country": "X", "Awards": awards, "Poster": "N/A", "Ratings": ratings,
        "imdbRating": "8.7", "imdbVotes": "1,234", "imdbID": "tt1", "Type": "movie", "DVD": "N/A",
        "BoxOffice": "$1,000", "Production": "N/A", "Response": "True", "APICallTitle": title,
    }
    body.update(extra)
    return body


def files(spark, rows):
    return spark.createDataFrame(
        [(when, name, when, json.dumps(objects)) for name, when, objects in rows], MOVIE_FILES_SCHEMA
    )


def revenues(spark, rows):
    return spark.createDataFrame(
        [(when, name, when, id_, day, title, revenue, 1, dist) for name, when, id_, day, title, revenue, dist in rows],
        RAW_REVENUE_SCHEMA,
    )


@pytest.fixture(scope="module")
def batches(spark):
    critics = {"Source": "Critics", "Value": "85%"}
    other = {"Source": "Internet Movie Database", "Value": "8.0/10"}
    first_files = files(spark, [("m1.json", T1, [movie("Alpha", "1 win", "100 min", [critics, other])])])
    second_files = first_files.unionByName(
        files(spark, [
            ("m2.json", T2, [movie("Alpha", "2 wins", "N/A", [other]), movie("Beta", "N/A", "90 min", [])]),
        ])
    )
    first_raw = revenues(spark, [
        ("r1.csv", T1, "id1", D1, "Alpha", 100, "-"),
        ("r1.csv", T1, "id2", D1, "Alpha", 50, "Old Co"),
        ("r1.csv", T1, "id3", D1, "Beta", 70, "Old Co"),
        ("r1.csv", T1, "id4", D2, "Alpha", 10, "Old Co"),
    ])
    second_raw = first_raw.unionByName(revenues(spark, [
        ("r2.csv", T2, "id1", D1, "Alpha Two", 120, "New Co"),
        ("r2.csv", T2, "id5", D2, "Beta", 5, "New Co"),
        ("r2.csv", T2, "id4", D2, "Alpha", 11, "Old Co"),
    ]))
    return first_raw, first_files, second_raw, second_files


@pytest.fixture(scope="module")
def merged(spark, batches):
    first_raw, first_files, second_raw, second_files = batches
    store = WarehouseStore(spark, work_path(spark, "warehouse-test"))
    r1, m1 = latest_revenues(first_raw), latest_movies(first_files)
    r2, m2 = latest_revenues(second_raw), latest_movies(second_files)
    wh1 = full_load(store, r1, m1, RUN1)
    first = {
        "fact": sorted(map(tuple, fact_view(wh1).collect())),
        "movies": {r["title"]: r.asDict() for r in wh1.dim_movies.collect()},
        "pending": sorted(r["id"] for r in wh1.pending_revenues.collect()),
    }
    wh2 = refresh(store, 2, r2, revenue_changes(r1, r2), movie_changes(m1, m2), RUN2)
    return store, first, wh2, (r2, revenue_changes(r1, r2), movie_changes(m1, m2))


def test_first_load_holds_unknown_movies_back(merged):
    _, first, _, _ = merged
    assert first["pending"] == ["id3"]
    # Two ids report Alpha on D1: one fact row, the larger revenue wins.
    assert first["fact"] == [("Alpha", D1, 100, 1, None), ("Alpha", D2, 10, 1, "Old Co")]


def test_second_batch_updates_movie_and_keeps_keys(merged):
    _, first, wh2, _ = merged
    movies = {r["title"]: r.asDict() for r in wh2.dim_movies.collect()}
    alpha = movies["Alpha"]
    assert alpha["awards"] == "2 wins"
    assert alpha["length_min"] is None
    assert alpha["id"] == first["movies"]["Alpha"]["id"]
    assert alpha["created_date"] == RUN1
    assert alpha["updated_date"] == RUN2
    assert movies["Beta"]["created_date"] == RUN2
    assert len({m["id"] for m in movies.values()}) == 2


def test_pending_revenue_is_released_and_titles_corrected_away_stay(merged):
    _, _, wh2, _ = merged
    fact = sorted(map(tuple, fact_view(wh2).collect()))
    assert fact == [
        # id1 moved to an unknown title; the old (Alpha, D1) row stays as it was.
        ("Alpha", D1, 100, 1, None),
        ("Alpha", D2, 11, 1, "Old Co"),
        ("Beta", D1, 70, 1, "Old Co"),
        ("Beta", D2, 5, 1, "New Co"),
    ]
    assert sorted(r["id"] for r in wh2.pending_revenues.collect()) == ["id1"]


def test_new_distributor_seen_twice_is_inserted_once(merged):
    _, _, wh2, _ = merged
    names = [r["distributor"] for r in wh2.dim_distributors.collect()]
    assert sorted(names) == ["New Co", "Old Co"]


def test_withdrawn_review_score_is_kept(merged):
    _, _, wh2, _ = merged
    reviewers = {r["id"]: r["reviewer"] for r in wh2.dim_movies_reviewers.collect()}
    movies = {r["id"]: r["title"] for r in wh2.dim_movies.collect()}
    scores = {
        (movies[r["movie_id"]], reviewers[r["reviewer_id"]]): r["score_percent"]
        for r in wh2.dim_reviews_results.collect()
    }
    assert scores[("Alpha", "Critics")] == 85
    assert scores[("Alpha", "Internet Movie Database")] == 80
    assert scores[("Alpha", "IMDb")] == 87
    assert "IMDb" in reviewers.values() and "Internet Movie Database" in reviewers.values()


def test_replaying_a_batch_changes_nothing(spark, merged):
    store, _, wh2, (r2, revenue_feed, movie_feed) = merged
    before = sorted(map(tuple, fact_view(wh2).collect()))
    ids_before = sorted(map(tuple, wh2.dim_movies.select("title", "id").collect()))
    again = refresh(store, 2, r2, revenue_feed, movie_feed, RUN2)
    assert sorted(map(tuple, fact_view(again).collect())) == before
    assert sorted(map(tuple, again.dim_movies.select("title", "id").collect())) == ids_before
    fact_ids = again.fact_revenues.select("id")
    assert fact_ids.count() == fact_ids.distinct().count()


def test_fact_is_partitioned_by_month(spark, merged):
    store, _, _, _ = merged
    months = spark.read.parquet(store.path("fact_revenues")).select(F.col("month")).distinct().collect()
    assert [r["month"] for r in months] == [dt.date(2023, 12, 1)]


def test_advancing_the_latest_table_equals_ranking_everything(batches):
    from marquee.operators.latest import advance_latest_revenues

    first_raw, _, second_raw, _ = batches
    arrived = second_raw.where(F.col("source_modified_date") >= F.lit(T2))
    advanced = advance_latest_revenues(latest_revenues(first_raw), arrived)
    assert sorted(map(tuple, advanced.collect())) == sorted(map(tuple, latest_revenues(second_raw).collect()))
