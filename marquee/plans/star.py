"""Jobs over a star schema built in full from the staged tables.

Each public job takes ``(spark, folder)`` and returns a lazy DataFrame; jobs
that build the warehouse write it below the shared work folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import UNKNOWN_DISTRIBUTOR, known_distributor
from marquee.operators.keys import assign_surrogate_keys
from marquee.operators.movies import review_scores
from marquee.operators.marts import union_all
from marquee.operators.latest import latest_movies
from marquee.plans.model import FIRST_RUN_AT, arrivals, snapshot
from marquee.plans.staging import observed_dates, reviewers_of
from marquee.plans.warehouse import MOVIE_DATE_KEYS, Warehouse, WarehouseStore, fact_view, full_load
from marquee.operators.movies import movie_dates
from marquee.session import work_path
from marquee.sources import tables
from marquee.sources.storage import overwrite


def build_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Full load of the staged tables into a fresh warehouse below the work folder."""
    snap = snapshot(spark, folder)
    store = WarehouseStore(spark, work_path(spark, "warehouse"))
    return full_load(store, snap.revenues, snap.movies, FIRST_RUN_AT)


def warehouse_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build every dimension and the daily fact from scratch; return the fact rows."""
    return fact_view(build_warehouse(spark, folder))


def surrogate_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """A stable positive integer id for every requested title with metadata.

    The ids of the first run's titles are stored before those that arrive later
    are numbered after them, and facts read the stored table.
    """
    root = work_path(spark, "title-keys")
    early, late = (latest_movies(files) for files in arrivals(tables.movie_files(spark, folder)))
    stored = overwrite(assign_surrogate_keys(early, ["title"]), f"{root}/v=1")
    return overwrite(assign_surrogate_keys(late, ["title"], stored), f"{root}/v=2")


def fact_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Current revenue rows of known movies with movie, distributor and date keys."""
    snap = snapshot(spark, folder)
    movie_ids = assign_surrogate_keys(snap.known_titles, ["title"]).withColumnRenamed("id", "movie_id")
    named = snap.revenues.select("distributor").where(F.col("distributor") != F.lit(UNKNOWN_DISTRIBUTOR))
    distributor_ids = assign_surrogate_keys(named, ["distributor"]).withColumnRenamed("id", "distributor_id")
    rows = snap.revenues.join(movie_ids, "title").join(distributor_ids, "distributor", "left")
    return rows.select(
        "id",
        "date",
        "title",
        "revenue",
        F.col("date").alias("date_id"),
        known_distributor("distributor").isNotNull().alias("has_distributor"),
        "movie_id",
        "distributor_id",
    )


def movie_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's release, home-video and year dates resolved against the date dimension."""
    snap = snapshot(spark, folder)
    dates = F.broadcast(observed_dates(snap).distinct())
    resolved = movie_dates(snap.movies)
    for column, key in MOVIE_DATE_KEYS:
        lookup = dates.select(F.col("date_value").alias(key))
        resolved = resolved.join(lookup, resolved[column] == lookup[key], "left").drop(column)
    return resolved.select("title", "release_date_id", "dvd_release_date_id", "start_year_date_id", "end_year_date_id")


def review_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every review score with the surrogate keys of its movie and reviewer."""
    snap = snapshot(spark, folder)
    movie_ids = assign_surrogate_keys(snap.known_titles, ["title"]).withColumnRenamed("id", "movie_id")
    reviewer_ids = assign_surrogate_keys(reviewers_of(snap.movies, spark), ["reviewer"]).withColumnRenamed(
        "id", "reviewer_id"
    )
    scores = review_scores(snap.movies)
    return scores.join(movie_ids, "title").join(reviewer_ids, "reviewer", "left").select(
        "title", "reviewer", "score_percent", "movie_id", "reviewer_id"
    )


def _unresolved(name: str, rows: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    keys = dimension.select(F.col(dimension.columns[0]).alias(key))
    missing = rows.where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("unresolved")).select(F.lit(name).alias("check_name"), "unresolved")


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact and review rows whose key does not resolve in its dimension (0 when sound)."""
    wh = build_warehouse(spark, folder)
    checks = [
        _unresolved("fact_movie", wh.fact_revenues, "movie_id", wh.dim_movies.select("id")),
        _unresolved("fact_distributor", wh.fact_revenues, "distributor_id", wh.dim_distributors.select("id")),
        _unresolved("fact_date", wh.fact_revenues, "date_id", wh.dim_dates.select("date_value")),
        _unresolved("review_movie", wh.dim_reviews_results, "movie_id", wh.dim_movies.select("id")),
        _unresolved("review_reviewer", wh.dim_reviews_results, "reviewer_id", wh.dim_movies_reviewers.select("id")),
    ]
    return union_all(checks)
