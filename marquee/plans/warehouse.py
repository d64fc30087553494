"""The star schema and its batch refresh.

Tables (``Warehouse``):

* ``dim_dates``            observed dates (``date_value``);
* ``dim_distributors``     distributor names, without the unknown marker;
* ``dim_movies_reviewers`` review sources plus ``IMDb``;
* ``dim_movies``           one row per requested title with typed attributes;
* ``dim_reviews_results``  one score per (movie, reviewer);
* ``fact_revenues``        one row per (movie, date), stored by month and movie bucket;
* ``pending_revenues``     current revenue rows whose movie is not known yet.

``refresh`` applies one batch of revenue and movie changes in dependency order:
the three small dimensions, then movies, reviews and the fact. Dimensions are
written before the fact reads their ids. The fact merge recomputes only the
``(title, date)`` keys the batch touches, from the current latest-revenue
table, and rewrites only the parts of months those keys fall in. Revenue of
a movie without metadata waits in ``pending_revenues`` and is released once
the movie arrives. A full load is a refresh of an empty warehouse with every
row as an insert.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import UNKNOWN_DISTRIBUTOR, known_distributor
from marquee.operators.changes import INSERT, change_feed, new_images
from marquee.operators.latest import one_row_per_title_date, tasks_for
from marquee.operators.merge import AUDIT_COLUMNS, insert_new_members, upsert
from marquee.operators.movies import IMDB_REVIEWER, movie_attributes, review_scores
from marquee.sources.month_buckets import PARTS, PARTS_SCHEMA, stored_buckets, touched_parts, with_parts
from marquee.sources.storage import (
    exists,
    overwrite,
    overwrite_partitions,
    read_in_small_parts,
    read_or_empty,
    run_together,
    write_once,
)
from marquee.sources.tables import RAW_REVENUE_COLUMNS, RAW_REVENUE_SCHEMA

_AUDIT = "created_date timestamp_ntz, updated_date timestamp_ntz"
SCHEMAS = {
    "dim_dates": f"date_value date, id bigint, {_AUDIT}",
    "dim_distributors": f"distributor string, id bigint, {_AUDIT}",
    "dim_movies_reviewers": f"reviewer string, id bigint, {_AUDIT}",
    "dim_movies": (
        "title string, id bigint, full_title string, start_year_date_id date, end_year_date_id date, "
        "rated string, release_date_id date, length_min bigint, genre array<string>, "
        "directors array<string>, writers array<string>, actors array<string>, plot string, "
        "languages array<string>, countries array<string>, awards string, poster_url string, "
        f"imdb_id string, is_series boolean, dvd_release_date_id date, boxoffice bigint, production string, {_AUDIT}"
    ),
    "dim_reviews_results": f"movie_id bigint, reviewer_id bigint, id bigint, score_percent bigint, {_AUDIT}",
    "fact_revenues": (
        "movie_id bigint, date_id date, id bigint, distributor_id bigint, revenue bigint, "
        f"theaters_number bigint, {_AUDIT}, {PARTS_SCHEMA}"
    ),
    "pending_revenues": RAW_REVENUE_SCHEMA,
}
DIMENSIONS = ("dim_dates", "dim_distributors", "dim_movies_reviewers", "dim_movies", "dim_reviews_results")
# Date columns of a movie and the dimension keys they resolve to.
MOVIE_DATE_KEYS = (
    ("start_year_date", "start_year_date_id"),
    ("end_year_date", "end_year_date_id"),
    ("release_date", "release_date_id"),
    ("dvd_release_date", "dvd_release_date_id"),
)
FACT_CHANGES_SCHEMA = "movie_id bigint, date_id date, revenue bigint, sign int"
MOVIE_COMPARE = ["source_name", "position"]
# What the fact takes from a revenue row. Ids, file names and load times, which take most of the
# space, would only decide between rows that are equal in all of these.
FACT_FIGURES = ["title", "date", "source_modified_date", "revenue", "theaters", "distributor"]


@dataclass
class Warehouse:
    dim_dates: DataFrame
    dim_distributors: DataFrame
    dim_movies_reviewers: DataFrame
    dim_movies: DataFrame
    dim_reviews_results: DataFrame
    fact_revenues: DataFrame
    pending_revenues: DataFrame
    fact_changes: DataFrame | None = None


class WarehouseStore:
    """Persisted warehouse tables below ``root``.

    Dimensions and pending rows are written once per batch version
    (``<table>/v=<n>``), so a batch reads the previous version while it
    writes its own and a replay of batch ``n`` starts from the same state.
    The fact is one table stored by month and, below each month, by ``fact_buckets``
    buckets of movies; a batch stages the parts it rewrites under ``_staging/v=<n>``
    and then replaces just those. The number of buckets counts when the fact is new.
    """

    def __init__(self, spark: SparkSession, root: str, fact_buckets: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_buckets = fact_buckets

    def path(self, table: str, version: int | None = None) -> str:
        return f"{self.root}/{table}" if version is None else f"{self.root}/{table}/v={version}"

    def table(self, name: str, version: int) -> DataFrame:
        if name == "fact_revenues":
            return read_or_empty(self.spark, self.path(name), SCHEMAS[name])
        return read_or_empty(self.spark, self.path(name, version), SCHEMAS[name])

    def load(self, version: int) -> Warehouse:
        return Warehouse(**{name: self.table(name, version) for name in SCHEMAS})

    def newest_before(self, version: int) -> int:
        """The last version written before batch ``version``, 0 if none; a batch without changes wrote none."""
        written = (v for v in range(version - 1, 0, -1) if exists(self.spark, self.path("dim_dates", v)))
        return next(written, 0)

    def save(self, name: str, version: int, df: DataFrame) -> DataFrame:
        return overwrite(df, self.path(name, version))

    def stage(self, name: str, version: int, df: DataFrame) -> DataFrame:
        """Commit a batch's intermediate result once under ``_staging`` and read it back.

        A replayed batch reuses what its first attempt committed, for example
        the fact changes computed against the fact before it was replaced.
        """
        return write_once(df, self.staged(name, version))

    def staged(self, name: str, version: int) -> str:
        return f"{self.root}/_staging/{name}/v={version}"


def as_inserts(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as a new record (first load)."""
    return df.withColumn("_action", F.lit(INSERT)).withColumn("_is_update", F.lit(False))


def revenue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Net changes between two latest-revenue tables, keyed by ``(id, date)``."""
    return change_feed(before.select(*RAW_REVENUE_COLUMNS), after.select(*RAW_REVENUE_COLUMNS), ["id", "date"])


def movie_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Net changes between two latest-movie tables, keyed by requested title.

    A title changes when its chosen element comes from another file or
    position, or when the element's content differs.
    """
    return change_feed(
        before,
        after,
        ["title"],
        compare=MOVIE_COMPARE,
        fingerprint={"response": F.to_json("response")},
    )


def dates_of_movies(attributes: DataFrame) -> DataFrame:
    columns = [c for c, _ in MOVIE_DATE_KEYS]
    return attributes.select(F.explode(F.array(*columns)).alias("date_value"))


def _resolve_dates(attributes: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Replace each movie date by its dimension key (the date itself), NULL when unknown.

    The date dimension holds one row per calendar day observed, so its size
    is bounded by the calendar and it is broadcast.
    """
    known = F.broadcast(dim_dates.select("date_value"))
    resolved = attributes
    for column, key in MOVIE_DATE_KEYS:
        lookup = known.select(F.col("date_value").alias(key))
        resolved = resolved.join(lookup, resolved[column] == lookup[key], "left").drop(column)
    return resolved


def _scores_per_key(movies: DataFrame) -> DataFrame:
    """One score per (title, reviewer): the larger when a response lists a source twice."""
    return review_scores(movies).groupBy("title", "reviewer").agg(F.max("score_percent").alias("score_percent"))


def merge_dates(store: WarehouseStore, version: int, prev: Warehouse, days: DataFrame, now: dt.datetime) -> DataFrame:
    """Add the dates in ``date_value`` of ``days`` to the date dimension."""
    return store.save("dim_dates", version, insert_new_members(prev.dim_dates, days, "date_value", now))


def merge_distributors(
    store: WarehouseStore, version: int, prev: Warehouse, revenues: DataFrame, now: dt.datetime
) -> DataFrame:
    """Add the known distributors of ``revenues`` to the distributor dimension."""
    named = revenues.select("distributor").where(F.col("distributor") != F.lit(UNKNOWN_DISTRIBUTOR))
    return store.save(
        "dim_distributors", version, insert_new_members(prev.dim_distributors, named, "distributor", now)
    )


def merge_reviewers(
    store: WarehouseStore, version: int, prev: Warehouse, movies: DataFrame, now: dt.datetime
) -> DataFrame:
    """Add the review sources of ``movies`` and ``IMDb`` to the reviewer dimension."""
    imdb = store.spark.range(1).select(F.lit(IMDB_REVIEWER).alias("reviewer"))
    sources = review_scores(movies).select("reviewer").unionByName(imdb)
    return store.save(
        "dim_movies_reviewers", version, insert_new_members(prev.dim_movies_reviewers, sources, "reviewer", now)
    )


def merge_movies(
    store: WarehouseStore, version: int, prev: Warehouse, attributes: DataFrame, dim_dates: DataFrame, now: dt.datetime
) -> DataFrame:
    """Insert new titles into the movie dimension and overwrite the attributes of changed ones."""
    rows = _resolve_dates(attributes, dim_dates).drop("votes")
    merged = upsert(prev.dim_movies, rows, ["title"], now, update_when=F.col("_is_update"))
    return store.save("dim_movies", version, merged)


def merge_reviews(
    store: WarehouseStore,
    version: int,
    prev: Warehouse,
    movies: DataFrame,
    dim_movies: DataFrame,
    dim_reviewers: DataFrame,
    now: dt.datetime,
) -> DataFrame:
    """Upsert the review scores of ``movies``; scores that a newer answer no longer lists stay."""
    scores = (
        _scores_per_key(movies)
        .join(dim_movies.select("title", F.col("id").alias("movie_id")), "title")
        .join(dim_reviewers.select("reviewer", F.col("id").alias("reviewer_id")), "reviewer")
        .select("movie_id", "reviewer_id", "score_percent")
    )
    merged = upsert(prev.dim_reviews_results, scores, ["movie_id", "reviewer_id"], now)
    return store.save("dim_reviews_results", version, merged)


def refresh(
    store: WarehouseStore,
    version: int,
    current_revenues: DataFrame | None,
    revenue_feed: DataFrame,
    movie_feed: DataFrame,
    now: dt.datetime,
) -> Warehouse:
    """Apply one batch of changes and persist the tables as ``version``.

    ``current_revenues`` is the latest-revenue table after the batch; it is
    read only for the ``(title, date)`` keys the batch touches. ``None``
    means the feed's new images are the whole table (a first load). A batch
    without any change writes nothing and returns the tables as they are.
    """
    newest = store.newest_before(version)
    prev = store.load(newest)
    if newest and new_images(revenue_feed).isEmpty() and new_images(movie_feed).isEmpty():
        prev.fact_changes = store.spark.createDataFrame([], FACT_CHANGES_SCHEMA)
        return prev
    # The batch's new images feed every step below; staging them once keeps
    # the latest-table ranking and JSON parsing from running once per step.
    rev_new, mov_new = run_together(
        lambda: store.stage("revenue_images", version, new_images(revenue_feed).select(*RAW_REVENUE_COLUMNS)),
        lambda: store.stage("movie_images", version, new_images(movie_feed)),
    )
    attributes = movie_attributes(mov_new, keep=("_is_update",))

    dates = rev_new.select(F.col("date").alias("date_value")).unionByName(dates_of_movies(attributes))
    # The three small dimensions do not depend on each other.
    dim_dates, dim_distributors, dim_reviewers = run_together(
        lambda: merge_dates(store, version, prev, dates, now),
        lambda: merge_distributors(store, version, prev, rev_new, now),
        lambda: merge_reviewers(store, version, prev, mov_new, now),
    )
    dim_movies = merge_movies(store, version, prev, attributes, dim_dates, now)
    movie_keys = dim_movies.select("title", F.col("id").alias("movie_id"))
    # Revenue waiting for its movie, updated by this batch's new images.
    carried = prev.pending_revenues.join(rev_new.select("id", "date"), ["id", "date"], "left_anti").unionByName(rev_new)
    # The unknown titles are few next to the rows; stored, they are joined without sending the rows if small.
    seen = prev.pending_revenues.select("title").unionByName(rev_new.select("title")).distinct()
    unknown = store.stage("unknown_titles", version, seen.join(movie_keys, "title", "left_anti"))
    is_unknown = carried["title"].eqNullSafe(unknown["title"])
    dim_reviews, pending = run_together(
        lambda: merge_reviews(store, version, prev, mov_new, dim_movies, dim_reviewers, now),
        lambda: store.save("pending_revenues", version, carried.join(unknown, is_unknown, "left_semi")),
    )

    touched = carried.join(unknown, is_unknown, "left_anti").select("title", "date")
    if current_revenues is None:
        # Sent once; only the dealt rows are sorted. Rows of unknown titles drop out with the keys below.
        tasks = tasks_for(carried)
        current = carried.select(*FACT_FIGURES)
        current = current.repartition(tasks, "date") if tasks else current.repartition("date")
    elif "month" in current_revenues.columns:
        # A table partitioned by month is read only in the months touched.
        months = months_of(touched.select(F.trunc("date", "month").alias("month")))
        current = current_revenues.where(F.col("month").isin(months)).select(*FACT_FIGURES)
        current = current.join(touched, ["title", "date"], "left_semi")
    else:
        current = current_revenues.select(*FACT_FIGURES).join(touched, ["title", "date"], "left_semi")
    winners = one_row_per_title_date(current)
    distributor_keys = dim_distributors.select("distributor", F.col("id").alias("distributor_id"))
    fact_source = (
        winners.join(movie_keys, "title")
        .join(distributor_keys, "distributor", "left")
        .select(
            "movie_id",
            F.col("date").alias("date_id"),
            "distributor_id",
            "revenue",
            F.col("theaters").alias("theaters_number"),
        )
    )
    fact = _merge_fact(store, version, fact_source, now)
    return Warehouse(dim_dates, dim_distributors, dim_reviewers, dim_movies, dim_reviews, fact.fact_revenues,
                     pending, fact.fact_changes)


@dataclass
class _FactMerge:
    fact_revenues: DataFrame
    fact_changes: DataFrame


def months_of(frame: DataFrame) -> list:
    """The distinct values of a one-column frame of months, for partition pruning.

    At most one value per calendar month, so the list stays small whatever
    the data size.
    """
    return [row[0] for row in frame.distinct().collect()]


# Fact row ids combine the movie id with the day number of the date.
DAYS_PER_MOVIE = 1_000_000


def fact_row_id():
    """A fact row's id from its key: ``movie_id * 10^6 + days since 1900-01-01``.

    Unique and stable for a (movie, date) key, so new rows need no numbering
    pass and an update keeps the id.
    """
    days = F.datediff(F.col("date_id"), F.lit("1900-01-01").cast("date"))
    return (F.col("movie_id") * F.lit(DAYS_PER_MOVIE) + days).cast("bigint")


def _merge_fact(store: WarehouseStore, version: int, source: DataFrame, now: dt.datetime) -> _FactMerge:
    """Upsert ``source`` into the fact by (movie, date), rewriting only touched parts of months.

    A matched row is always overwritten; nothing is deleted. The merged
    parts and the signed before/after images of the touched keys are staged
    under the batch version first, so a replay reuses the same result.
    """
    staged = store.stage("fact_source", version, source)
    buckets = stored_buckets(store.spark, store.path("fact_revenues"), store.fact_buckets)
    placed = with_parts(staged, "date_id", "movie_id", buckets)
    target = touched_parts(store.table("fact_revenues", version), placed).drop(*PARTS)
    merged = upsert(target, staged, ["movie_id", "date_id"], now, id_from_keys=fact_row_id())
    merged = with_parts(merged, "date_id", "movie_id", buckets)

    keys = staged.select("movie_id", "date_id")
    before = target.join(keys, ["movie_id", "date_id"], "left_semi").select(
        "movie_id", "date_id", "revenue", F.lit(-1).alias("sign")
    )
    after = staged.select("movie_id", "date_id", "revenue", F.lit(1).alias("sign"))
    if exists(store.spark, store.path("fact_revenues")):
        # The merge reads the parts it replaces, so it is staged first.
        changes, _ = run_together(
            lambda: store.stage("fact_changes", version, before.unionByName(after)),
            lambda: store.stage("fact_parts", version, merged),
        )
        merged = read_in_small_parts(store.spark, store.staged("fact_parts", version))
    else:
        changes = store.stage("fact_changes", version, before.unionByName(after))
    overwrite_partitions(merged, store.path("fact_revenues"), *PARTS)
    return _FactMerge(store.table("fact_revenues", version), changes)


def full_load(store: WarehouseStore, revenues: DataFrame, movies: DataFrame, now: dt.datetime) -> Warehouse:
    """Build the warehouse from scratch as batch version 1."""
    return refresh(store, 1, None, as_inserts(revenues.select(*RAW_REVENUE_COLUMNS)), as_inserts(movies), now)


def fact_view(wh: Warehouse) -> DataFrame:
    """The fact with natural keys: title, date, revenue, theaters and distributor (NULL when unknown)."""
    movies = wh.dim_movies.select(F.col("id").alias("movie_id"), "title")
    distributors = wh.dim_distributors.select(F.col("id").alias("distributor_id"), "distributor")
    return (
        wh.fact_revenues.join(movies, "movie_id")
        .join(distributors, "distributor_id", "left")
        .select(
            "title",
            F.col("date_id").alias("date"),
            "revenue",
            F.col("theaters_number").alias("theaters"),
            known_distributor("distributor").alias("distributor"),
        )
    )


__all__ = [
    "AUDIT_COLUMNS",
    "DIMENSIONS",
    "Warehouse",
    "WarehouseStore",
    "as_inserts",
    "fact_view",
    "full_load",
    "movie_changes",
    "refresh",
    "revenue_changes",
]
