"""Revenue marts, their published views and the rankings served from them.

Each public job takes ``(spark, folder)``, where ``folder`` holds the staged
input tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import marts as mo
from marquee.functions import known_distributor
from marquee.operators.joins import spread_join
from marquee.operators.movies import movie_dates
from marquee.plans.model import Snapshot, snapshot
from marquee.session import work_path

# Factors served as top-N rankings: factor name, mart, label column.
TOP_FACTORS = (
    ("genre", "genre_revenues"),
    ("actor", "actors_revenues"),
    ("country", "country_revenues"),
    ("director", "director_revenues"),
    ("writer", "writer_revenues"),
    ("title", "movies_revenues"),
)
# Factors served whole, in ranked order.
RANKED_FACTORS = (
    ("rated", "per_rated_revenues"),
    ("release_month", "per_month_revenues"),
    ("release_year", "per_year_revenues"),
)
# Short mart names used in the long (mart, label, total_revenue) layout.
MART_LABELS = (
    ("actor", "actors_revenues"),
    ("country", "country_revenues"),
    ("director", "director_revenues"),
    ("genre", "genre_revenues"),
    ("writer", "writer_revenues"),
    ("title", "movies_revenues"),
    ("rated", "per_rated_revenues"),
    ("release_month", "per_month_revenues"),
    ("release_year", "per_year_revenues"),
)
DEFAULT_TOP_N = 25
TOP_N_RANGE = (2, 50)


def marts_of(snap: Snapshot) -> dict[str, DataFrame]:
    return mo.all_marts(snap.totals, snap.attributes)


def _mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    snap = snapshot(spark, folder)
    return mo.marts_from_per_movie(mo.per_movie_table(snap.totals, snap.attributes))[name]


def actors_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per actor; each actor gets the full revenue of every movie listing them."""
    return _mart(spark, folder, "actors_revenues")


def country_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per country of production."""
    return _mart(spark, folder, "country_revenues")


def director_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per director."""
    return _mart(spark, folder, "director_revenues")


def genre_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per genre."""
    return _mart(spark, folder, "genre_revenues")


def writer_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per writer."""
    return _mart(spark, folder, "writer_revenues")


def movies_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per movie title."""
    return _mart(spark, folder, "movies_revenues")


def per_month_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily revenue by the calendar month of the movie's release, rounded."""
    return _mart(spark, folder, "per_month_revenues")


def per_year_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily revenue by the year of the movie's release, rounded."""
    return _mart(spark, folder, "per_year_revenues")


def per_rated_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per age rating; ``N/A`` and a missing rating are separate groups."""
    return _mart(spark, folder, "per_rated_revenues")


def long_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """All nine marts as ``(mart, label, total_revenue)`` rows."""
    return mo.union_all([mo.as_labelled(marts[name], short) for short, name in MART_LABELS])


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each mart under ``root`` and expose it as a view of the same name.

    Readers query the stable view name; the stored table behind it is
    replaced on every refresh.
    """
    published = {}
    for name, mart in marts.items():
        path = f"{root.rstrip('/')}/{name}"
        mart.write.mode("overwrite").parquet(path)
        view = spark.read.parquet(path)
        view.createOrReplaceTempView(name)
        published[name] = spark.table(name)
    return published


def revenue_marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the nine marts, store them and publish one view per mart.

    Returns every mart row as ``(mart, label, total_revenue)``, read back
    through the published views.
    """
    published = publish_marts(spark, marts_of(snapshot(spark, folder)), work_path(spark, "marts"))
    return long_marts(published)


def mart_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine marts as views and report each view's number of groups."""
    published = publish_marts(spark, marts_of(snapshot(spark, folder)), work_path(spark, "marts"))
    counts = [
        view.agg(F.count(F.lit(1)).alias("groups")).select(F.lit(name).alias("view_name"), "groups")
        for name, view in published.items()
    ]
    return mo.union_all(counts)


def top_factors(marts: dict[str, DataFrame], n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` labels of each ranked factor: ``(factor, rank, label, total_revenue)``."""
    low, high = TOP_N_RANGE
    if not low <= n <= high:
        raise ValueError(f"n must be between {low} and {high}, got {n}")
    labelled = mo.union_all(
        [mo.as_labelled(marts[name], factor).withColumnRenamed("mart", "factor") for factor, name in TOP_FACTORS]
    )
    return mo.top_labels(labelled, "factor", n).select("factor", "rank", "label", "total_revenue")


def top_factor_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The top 25 genres, actors, countries, directors, writers and titles by revenue."""
    return top_factors(marts_of(snapshot(spark, folder)), DEFAULT_TOP_N)


def ranked_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The whole rating, release-month and release-year marts in ranked order."""
    marts = marts_of(snapshot(spark, folder))
    labelled = mo.union_all(
        [mo.as_labelled(marts[name], factor).withColumnRenamed("mart", "factor") for factor, name in RANKED_FACTORS]
    )
    return mo.rank_labels(labelled, "factor").select("factor", "rank", "label", "total_revenue")


def distributor_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Total fact revenue per known distributor; rows of the unknown marker are left out."""
    fact = snapshot(spark, folder).fact_rows
    named = fact.select(known_distributor("distributor").alias("distributor"), "revenue").where(
        F.col("distributor").isNotNull()
    )
    return named.groupBy("distributor").agg(F.sum("revenue").cast("bigint").alias("total_revenue"))


def movie_revenue_star(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row of a known movie joined with the movie's release date."""
    snap = snapshot(spark, folder)
    releases = movie_dates(snap.movies).select("title", "release_date")
    # The join itself keeps known movies only, and one title may hold a large share of the rows.
    return spread_join(snap.title_date_rows, releases, "title", within="date", tasks=snap.ranking_tasks).select(
        "title",
        "date",
        "revenue",
        "theaters",
        known_distributor("distributor").alias("distributor"),
        "release_date",
    )


__all__ = [
    "actors_revenues",
    "country_revenues",
    "director_revenues",
    "genre_revenues",
    "writer_revenues",
    "movies_revenues",
    "per_month_revenues",
    "per_year_revenues",
    "per_rated_revenues",
    "revenue_marts_refresh",
    "mart_views",
    "top_factor_ranking",
    "ranked_factors",
    "movie_revenue_star",
    "distributor_revenues",
]
