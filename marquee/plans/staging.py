"""Jobs over the staging layer: latest tables, metadata parsing and simple lists.

Each public job takes ``(spark, folder)``, where ``folder`` holds the staged
input tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import functions as mf
from marquee.functions import UNKNOWN_DISTRIBUTOR
from marquee.operators import movies as mv
from marquee.operators.keys import assign_surrogate_keys
from marquee.operators.latest import FACT_ROW_ORDER, MOVIE_VERSION_ORDER, latest_rows, usable_elements
from marquee.plans.model import Snapshot, arrivals, snapshot
from marquee.sources import tables
from marquee.sources.movie_json import LOADED, file_elements, parse_files, strict_string_field, string_field
from marquee.session import work_path
from marquee.sources.storage import overwrite, overwrite_partitions, read_or_empty
from marquee.streaming.latest import LatestRevenueStore, apply_revenue_batch
from marquee.streaming.movies import LatestMovieStore, apply_movie_files


def revenue_latest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every daily revenue record ``(id, date)``.

    The rows arrive in two loads. Each is folded into the stored table and leaves
    the net changes in the table's change log for the merges that follow.
    """
    store = LatestRevenueStore(work_path(spark, "latest-revenues"))
    for load, rows in enumerate(arrivals(tables.revenue_loads(spark, folder)), start=1):
        apply_revenue_batch(rows, store, load)
    return store.current(spark)


def movie_latest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Latest metadata response per requested title, with the chosen file's lineage.

    Like the revenue table, it is stored with a change log and kept current over two loads.
    """
    store = LatestMovieStore(work_path(spark, "latest-movies"))
    for load, files in enumerate(arrivals(tables.movie_files(spark, folder)), start=1):
        apply_movie_files(spark, files, store, load)
    return store.current(spark, load).select(
        "title", "source_name", "source_modified_date", string_field("response", "Title").alias("full_title")
    )


def movie_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty named metadata fields of each latest response, as text."""
    return mv.movie_fields(snapshot(spark, folder).movies)


def movie_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed movie record per requested title."""
    return snapshot(spark, folder).attributes


def release_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Release and home-video dates parsed from day-month-year text."""
    movies = snapshot(spark, folder).movies
    released = string_field("response", "Released")
    dvd = string_field("response", "DVD")
    return movies.select(
        "title",
        released.alias("released"),
        mf.parse_day_date(released).alias("release_date"),
        dvd.alias("dvd"),
        mf.parse_day_date(dvd).alias("dvd_release_date"),
    )


def year_range_parse(spark: SparkSession, folder: str) -> DataFrame:
    """``Year`` text parsed into start and end dates of the run."""
    movies = snapshot(spark, folder).movies
    year = string_field("response", "Year")
    start, end = mf.parse_year_range(year)
    return movies.select(
        "title", year.alias("year"), start.alias("start_year_date"), end.alias("end_year_date")
    )


def vote_count_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Vote count per latest movie, kept only for titles that are not series."""
    movies = snapshot(spark, folder).movies
    type_ = string_field("response", "Type")
    return movies.select(
        "title", type_.alias("type"), mf.parse_votes(string_field("response", "imdbVotes"), type_).alias("votes")
    )


def imdb_rating_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-point rating as an integer percent; titles without a numeric rating give no row."""
    movies = snapshot(spark, folder).movies
    scored = movies.select(
        "title", mf.rating_to_percent(string_field("response", "imdbRating")).alias("score_percent")
    )
    return scored.where(F.col("score_percent").isNotNull())


def review_score_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``Ratings`` entry with its score normalised to an integer percent (-1 if unusable)."""
    return mv.review_ratings(snapshot(spark, folder).movies)


def review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every review score per movie, ``Ratings`` entries plus the ``IMDb`` score."""
    return mv.review_scores(snapshot(spark, folder).movies)


def reviewers_of(movies: DataFrame, spark: SparkSession) -> DataFrame:
    """Distinct rating sources of ``movies`` plus the constant reviewer ``IMDb``."""
    sources = mv.review_ratings(movies).select(F.col("source").alias("reviewer")).where(F.col("reviewer").isNotNull())
    imdb = spark.range(1).select(F.lit(mv.IMDB_REVIEWER).alias("reviewer"))
    return sources.unionByName(imdb).distinct()


def reviewer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct review sources of the latest responses plus ``IMDb``."""
    return reviewers_of(snapshot(spark, folder).movies, spark)


def movie_list_members(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member of each latest movie's six list fields."""
    return mv.list_members(snapshot(spark, folder).movies)


def movie_file_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every valid landed JSON file."""
    elements = file_elements(tables.movie_files(spark, folder))
    return elements.select("source_name", "position", "api_call_title", "response_flag")


RAW_MOVIES_SCHEMA = (
    "stg_created_date timestamp_ntz, source_name string, source_modified_date timestamp_ntz, status string, "
    "response array<variant>, element_count bigint"
)


def load_movie_files(files: DataFrame, raw_table: str, load_id: str | None = None) -> DataFrame:
    """Append the files to the raw movie table; return all valid files loaded so far.

    The raw table keeps the lineage columns, the parsed array as ``response``
    and ``element_count``. A file that is no JSON array has neither, and its
    ``status`` says why. With ``load_id`` the files are written as that load's
    partition, replacing it when the load is repeated.
    """
    loaded = parse_files(files).select(
        "stg_created_date",
        "source_name",
        "source_modified_date",
        "status",
        F.col("elements").alias("response"),
        F.when(F.col("elements").isNotNull(), F.size("elements")).cast("bigint").alias("element_count"),
    )
    if load_id is None:
        loaded.write.mode("append").parquet(raw_table)
    else:
        overwrite_partitions(loaded.withColumn("load_id", F.lit(load_id)), raw_table, "load_id")
    return raw_movies(files.sparkSession, raw_table).where(F.col("status") == LOADED)


def raw_movies(spark: SparkSession, raw_table: str) -> DataFrame:
    """Every file the raw movie table knows, skipped ones included."""
    return read_or_empty(spark, raw_table, RAW_MOVIES_SCHEMA)


def movie_json_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed JSON files into a raw movie table and list what was loaded."""
    raw_table = work_path(spark, "raw_movies_details")
    loaded = load_movie_files(tables.movie_files(spark, folder), raw_table)
    return loaded.select("source_name", "source_modified_date", "element_count")


def metadata_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed metadata file and of its elements.

    A file is ``loaded``, ``not an array`` or ``not JSON``. Its elements are unusable
    (the service knew no answer, or no title was sent), current (the latest answer
    for their title) or superseded.
    """
    parsed = parse_files(tables.movie_files(spark, folder))
    named = parsed.select("source_name", "source_modified_date", "status", F.posexplode_outer("elements").alias("position", "element"))
    # The elements' flags are small; written once, they serve both counts below.
    flags = named.select(
        "source_name",
        "source_modified_date",
        "status",
        "position",
        strict_string_field("element", "APICallTitle").alias("api_call_title"),
        string_field("element", "Response").alias("response_flag"),
    )
    flags = overwrite(flags, work_path(spark, "metadata_elements"))
    usable = usable_elements(flags)
    latest = latest_rows(usable, ["api_call_title"], MOVIE_VERSION_ORDER).groupBy("source_name").agg(F.count("*").alias("current"))
    answered = usable.groupBy("source_name").agg(F.count("*").alias("usable"))
    files = flags.groupBy("source_name", "status").agg(F.count("position").alias("elements"))
    counted = files.join(answered, "source_name", "left").join(latest, "source_name", "left").fillna(0, ["usable", "current"])
    return counted.select(
        "source_name",
        "status",
        "elements",
        (F.col("elements") - F.col("usable")).alias("unusable"),
        "current",
        (F.col("usable") - F.col("current")).alias("superseded"),
    )


def distributors_of(revenues: DataFrame) -> DataFrame:
    """Distinct distributor names of current revenue, without the unknown marker."""
    named = revenues.select("distributor").where(F.col("distributor") != F.lit(UNKNOWN_DISTRIBUTOR))
    return named.distinct()


def distributor_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct known distributors in current revenue."""
    return distributors_of(snapshot(spark, folder).revenues)


def observed_dates(snap: Snapshot) -> DataFrame:
    """Every date seen in current revenue and in movie release, DVD and year fields.

    Every raw ``(id, date)`` keeps one current row, so the raw history has the
    same set of revenue days as the latest table and is read without ranking.
    """
    revenue_days = snap.raw_revenues.select(F.col("date").alias("date_value"))
    movie_days = mv.movie_dates(snap.movies).select(
        F.explode(
            F.array("release_date", "dvd_release_date", "start_year_date", "end_year_date")
        ).alias("date_value")
    )
    return revenue_days.unionByName(movie_days).where(F.col("date_value").isNotNull())


def dim_dates_build(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of every observed date with a surrogate id."""
    return assign_surrogate_keys(observed_dates(snapshot(spark, folder)), ["date_value"])


def missing_titles_of(snap: Snapshot) -> DataFrame:
    """Distinct current revenue titles without metadata (exact text match)."""
    return snap.revenues.select("title").distinct().join(snap.known_titles, "title", "left_anti")


def missing_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue titles that have no movie metadata yet and need a lookup."""
    return missing_titles_of(snapshot(spark, folder))


def limited_worklist(titles: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` titles in code-point order; ``None`` or 0 means all."""
    if not limit:
        return titles
    return titles.orderBy("title").limit(limit)


# Titles asked per enrichment run when a run is capped.
WORKLIST_LIMIT = 100


def fetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable, capped list of missing titles for one enrichment run."""
    return limited_worklist(missing_titles(spark, folder), WORKLIST_LIMIT)


def title_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """``(title, date)`` pairs reported by several revenue ids; the fact keeps one."""
    revenues = snapshot(spark, folder).revenues
    first = F.max_by(F.col("id"), F.struct(*[F.col(c) for c in FACT_ROW_ORDER]))
    grouped = revenues.groupBy("title", "date").agg(
        F.count(F.lit(1)).alias("ids"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        first.alias("kept_id"),
    )
    return grouped.where(F.col("ids") > 1)


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: current revenue, revenue in the fact, pending and collapsed revenue."""
    snap = snapshot(spark, folder)
    current = snap.figures.groupBy("title").agg(F.sum("revenue").cast("bigint").alias("current_revenue"))
    in_fact = snap.totals.select("title", F.col("revenue").alias("fact_revenue"))
    known = snap.known_titles.withColumn("_known", F.lit(True))
    joined = current.join(in_fact, "title", "left").join(known, "title", "left")
    fact_revenue = F.coalesce("fact_revenue", F.lit(0)).cast("bigint")
    pending = F.when(F.col("_known").isNull(), F.col("current_revenue")).otherwise(F.lit(0)).cast("bigint")
    return joined.select(
        "title",
        "current_revenue",
        fact_revenue.alias("fact_revenue"),
        pending.alias("pending_revenue"),
        (F.col("current_revenue") - fact_revenue - pending).alias("collapsed_revenue"),
    )
