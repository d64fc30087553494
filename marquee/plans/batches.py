"""Jobs that apply a second batch to a warehouse built from a first one.

The first run sees the revenue rows and movie files whose file modification
time is before ``FIRST_RUN_CUTOFF`` and is stamped ``FIRST_RUN_AT``; the
second run sees everything and is stamped ``SECOND_RUN_AT``. Between them the
jobs derive the change feeds of the latest tables, merge those changes into
the persisted star schema, and report on the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.changes import new_images
from marquee.operators.marts import as_labelled, sum_mart, member_mart, title_mart, union_all
from marquee.operators.latest import latest_revenues, usable_elements
from marquee.operators.movies import movie_attributes
from marquee.plans.model import (
    FIRST_RUN_AT,
    FIRST_RUN_CUTOFF,
    SECOND_RUN_AT,
    Snapshot,
    arrivals,
    snapshot,
    staged,
    two_runs,
)
from marquee.sources.movie_json import file_elements
from marquee.plans.warehouse import (
    Warehouse,
    WarehouseStore,
    dates_of_movies,
    fact_view,
    full_load,
    merge_dates,
    merge_distributors,
    merge_movies,
    merge_reviewers,
    merge_reviews,
    movie_changes,
    refresh,
    revenue_changes,
)
from marquee.session import work_path
from marquee.sources import tables
from marquee.sources.storage import overwrite, run_together
from marquee.streaming.latest import LatestRevenueStore, apply_revenue_batch
from marquee.streaming.movies import LatestMovieStore, apply_movie_files

# Version of the tables that each run writes, and the time it is stamped with.
RUNS = {1: FIRST_RUN_AT, 2: SECOND_RUN_AT}


@dataclass
class TwoBatches:
    """The two runs over one folder and the change feeds between them.

    The latest tables of the two runs can differ only on keys that have rows
    from files of the second run, so each feed diffs just those keys instead
    of joining the two whole tables.
    """

    spark: SparkSession
    first: Snapshot
    second: Snapshot

    @cached_property
    def arrived_revenue_keys(self) -> DataFrame:
        arrived = self.second.raw_revenues.where(F.col("source_modified_date") >= cutoff_literal())
        return arrived.select("id", "date").distinct()

    @cached_property
    def arrived_titles(self) -> DataFrame:
        arrived = self.second.movie_files.where(F.col("source_modified_date") >= cutoff_literal())
        elements = usable_elements(file_elements(arrived))
        return elements.select(F.col("api_call_title").alias("title")).distinct()

    @cached_property
    def revenue_feed(self) -> DataFrame:
        return revenue_changes(self._touched_revenues(self.first), self._touched_revenues(self.second))

    def _touched_revenues(self, run: Snapshot) -> DataFrame:
        """The run's latest rows of the keys with arrived rows; only these are ranked."""
        return latest_revenues(run.raw_revenues.join(self.arrived_revenue_keys, ["id", "date"], "left_semi"))

    @cached_property
    def movie_feed(self) -> DataFrame:
        titles = self.arrived_titles
        return movie_changes(
            self.first.movies.join(titles, "title", "left_semi"),
            self.second.movies.join(titles, "title", "left_semi"),
        )


def cutoff_literal():
    return F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz")


@dataclass
class MergedWarehouse:
    store: WarehouseStore
    after_first: Warehouse
    after_second: Warehouse
    partials_before: DataFrame


def two_batches(spark: SparkSession, folder: str) -> TwoBatches:
    first, second = two_runs(spark, folder)
    return TwoBatches(spark, first, second)


def movie_partials(fact: DataFrame) -> DataFrame:
    """Per movie id: revenue sum and number of fact rows (the marts' partials)."""
    return fact.groupBy("movie_id").agg(
        F.sum("revenue").cast("bigint").alias("revenue"), F.count(F.lit(1)).alias("days")
    )


def merge_two_batches(spark: SparkSession, folder: str) -> MergedWarehouse:
    """Load the first batch, keep the per-movie partials, then merge the second batch."""
    store = WarehouseStore(spark, work_path(spark, "warehouse"))
    first, second = two_runs(spark, folder)
    runs = TwoBatches(spark, staged(first, f"{store.root}/_runs/1"), staged(second, f"{store.root}/_runs/2"))
    # The stored latest revenues give each batch's changes as they take in its rows.
    latest = LatestRevenueStore(f"{store.root}/_runs/latest-revenues")
    early, late = arrivals(second.raw_revenues)
    run_together(
        lambda: apply_revenue_batch(early, latest, 1), lambda: runs.first.movies, lambda: runs.second.movies
    )
    after_first = full_load(store, latest.current(spark), runs.first.movies, FIRST_RUN_AT)
    partials = overwrite(movie_partials(after_first.fact_revenues), f"{store.root}/_partials/v=1")
    revenue_feed = apply_revenue_batch(late, latest, 2)
    current = latest.current_by_month(spark)
    after_second = refresh(store, 2, current, revenue_feed, runs.movie_feed, SECOND_RUN_AT)
    return MergedWarehouse(store, after_first, after_second, partials)


def revenue_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes of the latest-revenue table from the first to the second run."""
    return two_batches(spark, folder).revenue_feed.select(
        "id", "date", "_action", "_is_update", "source_modified_date", "title", "revenue", "distributor"
    )


def revenue_change_images(spark: SparkSession, folder: str) -> DataFrame:
    """New images of revenue records inserted or updated by the second run."""
    return new_images(two_batches(spark, folder).revenue_feed).select(
        "id", "date", "title", "revenue", "theaters", "distributor", "_is_update"
    )


def movie_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes of the latest-movie table from the first to the second run."""
    return two_batches(spark, folder).movie_feed.select("title", "_action", "_is_update", "source_name")


def refresh_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a refresh must run: revenue or movie changes waiting (either suffices)."""
    runs = two_batches(spark, folder)
    revenue = new_images(runs.revenue_feed).agg(F.count(F.lit(1))).scalar()
    movies = new_images(runs.movie_feed).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        revenue.alias("revenue_changes"),
        movies.alias("movie_changes"),
        ((revenue > 0) | (movies > 0)).alias("run"),
    )


def revenue_images(spark: SparkSession, folder: str) -> list[DataFrame]:
    """New images of revenue records in the first and the second run; reads no metadata."""
    store = LatestRevenueStore(work_path(spark, "latest-revenues"))
    loads = enumerate(arrivals(tables.revenue_loads(spark, folder)), start=1)
    return [new_images(apply_revenue_batch(rows, store, load)) for load, rows in loads]


def movie_images(spark: SparkSession, folder: str) -> list[DataFrame]:
    """New images of movies in the first and the second run; reads no revenue."""
    store = LatestMovieStore(work_path(spark, "latest-movies"))
    loads = enumerate(arrivals(tables.movie_files(spark, folder)), start=1)
    return [new_images(apply_movie_files(spark, files, store, load)) for load, files in loads]


def merge_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension after the second run; first-run dates keep their ids."""
    store = WarehouseStore(spark, work_path(spark, "warehouse"))
    days = [rows.select(F.col("date").alias("date_value")) for rows in revenue_images(spark, folder)]
    movie_days = [dates_of_movies(movie_attributes(movies)) for movies in movie_images(spark, folder)]
    for version, now in RUNS.items():
        seen = days[version - 1].unionByName(movie_days[version - 1])
        dates = merge_dates(store, version, store.load(version - 1), seen, now)
    return dates.select("date_value", "id")


def merge_dim_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Distributor dimension after the second run; first-run distributors keep their ids."""
    store = WarehouseStore(spark, work_path(spark, "warehouse"))
    for (version, now), rows in zip(RUNS.items(), revenue_images(spark, folder)):
        distributors = merge_distributors(store, version, store.load(version - 1), rows, now)
    return distributors.select("distributor", "id")


def merge_dim_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer dimension after the second run; first-run reviewers keep their ids."""
    store = WarehouseStore(spark, work_path(spark, "warehouse"))
    for (version, now), movies in zip(RUNS.items(), movie_images(spark, folder)):
        reviewers = merge_reviewers(store, version, store.load(version - 1), movies, now)
    return reviewers.select("reviewer", "id")


def _merge_movie_run(store: WarehouseStore, version: int, movies: DataFrame) -> DataFrame:
    """Merge one run's movies, and the dates they refer to, into their dimensions."""
    prev, now = store.load(version - 1), RUNS[version]
    attributes = movie_attributes(movies, keep=("_is_update",))
    dates = merge_dates(store, version, prev, dates_of_movies(attributes), now)
    return merge_movies(store, version, prev, attributes, dates, now)


def merged_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie dimension after the second run."""
    store = WarehouseStore(spark, work_path(spark, "warehouse"))
    for version, movies in zip(RUNS, movie_images(spark, folder)):
        dimension = _merge_movie_run(store, version, movies)
    return dimension


def merge_dim_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movie dimension after the second run: attributes overwritten, ids and creation times kept."""
    return merged_movies(spark, folder).select(
        "title", "id", "full_title", "rated", "release_date_id", "length_min", "genre", "actors", "awards",
        "is_series", "boxoffice", "created_date", "updated_date",
    )


def audit_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Creation and last-update times of each movie row across the two runs."""
    return merged_movies(spark, folder).select("title", "created_date", "updated_date")


def merge_dim_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores after the second run, with scores a newer response dropped kept."""
    store = WarehouseStore(spark, work_path(spark, "warehouse"))
    for (version, now), images in zip(RUNS.items(), movie_images(spark, folder)):
        prev = store.load(version - 1)
        dim_movies = _merge_movie_run(store, version, images)
        dim_reviewers = merge_reviewers(store, version, prev, images, now)
        reviews = merge_reviews(store, version, prev, images, dim_movies, dim_reviewers, now)
    movies = dim_movies.select(F.col("id").alias("movie_id"), "title")
    reviewers = dim_reviewers.select(F.col("id").alias("reviewer_id"), "reviewer")
    return reviews.join(movies, "movie_id").join(reviewers, "reviewer_id").select("title", "reviewer", "score_percent")


def pending_revenue_hold(spark: SparkSession, folder: str) -> DataFrame:
    """Current revenue rows held back because their movie has no metadata yet.

    The first run stores its pending rows; the second moves those whose movie has
    arrived into the fact and keeps the rest.
    """
    pending = merge_two_batches(spark, folder).after_second.pending_revenues
    return pending.select("id", "date", "title", "revenue", "source_modified_date")


def merge_fact_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """The daily fact after the second run's revenue changes are merged by (movie, date)."""
    return fact_view(merge_two_batches(spark, folder).after_second)


def warehouse_batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the second batch to the whole star schema in dependency order; return the fact."""
    return fact_view(merge_two_batches(spark, folder).after_second)


def rebuild_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the incrementally merged fact differs from a full rebuild of the same data."""
    merged = merge_two_batches(spark, folder)
    incremental = fact_view(merged.after_second).select(
        "title", "date", F.col("revenue").alias("incremental_revenue")
    )
    rebuild = snapshot(spark, folder).fact_rows.select("title", "date", F.col("revenue").alias("rebuild_revenue"))
    both = incremental.join(rebuild, ["title", "date"], "full_outer")
    return both.where(~F.col("incremental_revenue").eqNullSafe(F.col("rebuild_revenue")))


def incremental_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Title, genre and rating marts kept current from per-movie partials.

    The first run's per-movie ``(revenue, days)`` partials are adjusted by the
    second run's signed fact changes (old values retracted, new ones added),
    then regrouped with the movies' current attributes, so neither a
    correction nor a movie update needs a scan of the fact.
    """
    merged = merge_two_batches(spark, folder)
    wh = merged.after_second
    deltas = wh.fact_changes.groupBy("movie_id").agg(
        F.sum(F.col("revenue") * F.col("sign")).alias("revenue"), F.sum("sign").alias("days")
    )
    partials = (
        merged.partials_before.unionByName(deltas)
        .groupBy("movie_id")
        .agg(F.sum("revenue").cast("bigint").alias("revenue"), F.sum("days").alias("days"))
        .where(F.col("days") > 0)
    )
    movies = wh.dim_movies.select(F.col("id").alias("movie_id"), "title", "genre", "rated")
    totals = partials.join(movies.select("movie_id", "title"), "movie_id").select("title", "revenue", "days")
    marts = [
        as_labelled(title_mart(totals), "title"),
        as_labelled(member_mart(totals, movies, "genre", "genre"), "genre"),
        as_labelled(sum_mart(totals, movies, F.col("rated"), "rated"), "rated"),
    ]
    return union_all(marts)
