"""Revenue marts and rankings over the fact and the movie dimension.

Every mart first sums the daily fact per movie (``movie_totals``), so the
fan-out of list fields (actors, genres, ...) and the join to movie attributes
happen on one row per movie instead of one row per day. The per-movie
partials ``(revenue, days)`` are also what incremental maintenance keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import functions as mf
from marquee.session import work_path
from marquee.sources.storage import overwrite

# Marts that credit each member of a list field with its movie's full revenue:
# mart name, list column of the movie dimension, label column of the mart.
MEMBER_MARTS = (
    ("actors_revenues", "actors", "actor"),
    ("country_revenues", "countries", "country"),
    ("director_revenues", "directors", "director"),
    ("genre_revenues", "genre", "genre"),
    ("writer_revenues", "writers", "writer"),
)


def movie_totals(fact: DataFrame, key: str = "title") -> DataFrame:
    """Per movie: ``revenue`` (sum of daily revenue) and ``days`` (fact rows)."""
    return fact.groupBy(key).agg(
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("days"),
    )


def per_movie_table(totals: DataFrame, movies: DataFrame, key: str = "title") -> DataFrame:
    """Per-movie totals joined once with the movie attributes every mart needs.

    One row per movie, so it stays small next to the fact. Callers that build
    several marts write it down first, so that all share one pass over the fact.
    """
    wanted = [key, *[column for _, column, _ in MEMBER_MARTS], "rated", "release_date"]
    return totals.join(movies.select(*[c for c in wanted if c in movies.columns]), key, "inner")


def _member(per_movie: DataFrame, list_column: str, label: str) -> DataFrame:
    members = per_movie.select(F.explode(list_column).alias(label), "revenue")
    return members.groupBy(label).agg(F.sum("revenue").cast("bigint").alias("total_revenue"))


def _sum_by(per_movie: DataFrame, label_expr: Column, label: str) -> DataFrame:
    return per_movie.groupBy(label_expr.alias(label)).agg(F.sum("revenue").cast("bigint").alias("total_revenue"))


def _mean_by(per_movie: DataFrame, label_expr: Column, label: str) -> DataFrame:
    grouped = per_movie.select(label_expr.alias(label), "revenue", "days").where(F.col(label).isNotNull())
    sums = grouped.groupBy(label).agg(F.sum("revenue").alias("_revenue"), F.sum("days").alias("_days"))
    return sums.select(label, mf.rounded_mean("_revenue", "_days").alias("total_revenue"))


def member_mart(totals: DataFrame, movies: DataFrame, list_column: str, label: str, key: str = "title") -> DataFrame:
    """Sum of movie revenue per list member; a member listed twice counts twice."""
    return _member(totals.join(movies.select(key, list_column), key, "inner"), list_column, label)


def sum_mart(totals: DataFrame, movies: DataFrame, label_expr: Column, label: str, key: str = "title") -> DataFrame:
    """Sum of movie revenue per label of the movie (NULL labels form one group)."""
    per_movie = totals.join(movies.select(key, label_expr.alias(label)), key, "inner")
    return _sum_by(per_movie, F.col(label), label)


def mean_mart(totals: DataFrame, movies: DataFrame, label_expr: Column, label: str, key: str = "title") -> DataFrame:
    """Mean daily revenue per label, rounded half away from zero; NULL labels drop out.

    The mean is over fact rows (days), computed exactly from the per-movie
    ``(revenue, days)`` partials.
    """
    per_movie = totals.join(movies.select(key, label_expr.alias(label)), key, "inner")
    return _mean_by(per_movie, F.col(label), label)


def title_mart(totals: DataFrame, key: str = "title") -> DataFrame:
    return totals.select(F.col(key).alias("title"), F.col("revenue").alias("total_revenue"))


def marts_from_per_movie(per_movie: DataFrame) -> dict[str, DataFrame]:
    """The nine marts by name from a ``per_movie_table``."""
    marts = {name: _member(per_movie, column, label) for name, column, label in MEMBER_MARTS}
    marts["movies_revenues"] = title_mart(per_movie)
    marts["per_month_revenues"] = _mean_by(per_movie, mf.month_label("release_date"), "release_month")
    marts["per_year_revenues"] = _mean_by(per_movie, F.year("release_date"), "release_year")
    marts["per_rated_revenues"] = _sum_by(per_movie, F.col("rated"), "rated")
    return marts


def all_marts(totals: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """The nine marts by name, from per-movie totals and movie attributes.

    ``movies`` needs ``title``, the five list columns, ``rated`` and
    ``release_date``. The joined per-movie table (one row per movie) is written
    to a folder of this call, so the marts share one pass over the fact and
    never see the tables of an earlier call.
    """
    per_movie = overwrite(per_movie_table(totals, movies), work_path(totals.sparkSession, "per_movie"))
    return marts_from_per_movie(per_movie)


def as_labelled(mart: DataFrame, name: str) -> DataFrame:
    """A mart as ``(mart, label, total_revenue)`` rows with a text label."""
    label = [c for c in mart.columns if c != "total_revenue"][0]
    return mart.select(
        F.lit(name).alias("mart"), F.col(label).cast("string").alias("label"), "total_revenue"
    )


def rank_labels(labelled: DataFrame, group: str) -> DataFrame:
    """Add ``rank`` per ``group``: revenue descending, then label ascending, NULL last."""
    window = Window.partitionBy(group).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("label").asc_nulls_last()
    )
    return labelled.withColumn("rank", F.row_number().over(window))


def top_labels(labelled: DataFrame, group: str, n: int) -> DataFrame:
    """Ranks 1 to ``n`` per group.

    ``rank <= n`` on ``row_number`` is planned as a partial group limit before
    the shuffle, so each task forwards at most ``n`` rows per group.
    """
    ranked = rank_labels(labelled, group)
    return ranked.where(F.col("rank") <= n)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
