"""Reports over current revenue that no mart answers.

Each public job takes ``(spark, folder)``, where ``folder`` holds the staged
input tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from marquee.operators import movies as mv
from marquee.plans.model import Snapshot, snapshot
from marquee.sources import tables


def box_office_chart(fact_rows: DataFrame) -> DataFrame:
    """Every movie's rank and takings on each day, and its takings up to that day.

    A title has one row a day, so neither window grows with the raw history.
    """
    by_day = Window.partitionBy("date").orderBy(F.col("revenue").desc(), "title")
    so_far = Window.partitionBy("title").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    to_date = fact_rows.select("date", "title", "revenue", F.sum("revenue").over(so_far).alias("revenue_to_date"))
    return to_date.select("date", F.row_number().over(by_day).alias("rank"), "title", "revenue", "revenue_to_date")


def daily_box_office_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The full box-office chart of every day, with running totals."""
    return box_office_chart(snapshot(spark, folder).fact_rows)


def restatements(raw: DataFrame) -> DataFrame:
    """Per month: revenue as first reported and as it stands after corrections.

    Revenue decides first between rows of equal file time, so the greatest
    (or earliest) pair of time and revenue is all that a record needs.
    """
    # ``~x`` turns the order of whole numbers around without overflow.
    records = raw.groupBy("id", "date").agg(
        F.max(F.struct("source_modified_date", "revenue"))["revenue"].alias("current"),
        F.bitwise_not(
            F.min(F.struct("source_modified_date", F.bitwise_not("revenue").alias("turned")))["turned"]
        ).alias("first"),
    )
    return records.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("current") != F.col("first")).alias("restated"),
        F.sum("first").alias("first_revenue"),
        F.sum("current").alias("current_revenue"),
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far later corrections moved each month's revenue from the first reports."""
    return restatements(tables.revenue_loads(spark, folder))


def score_revenues(snap: Snapshot) -> DataFrame:
    """Movies and their revenue by reviewer and score; unusable scores form the group -1."""
    scores = mv.review_scores(snap.movies).groupBy("title", "reviewer").agg(F.max("score_percent").alias("score_percent"))
    return (
        scores.join(snap.totals, "title")
        .groupBy("reviewer", F.col("score_percent").cast("bigint").alias("score_percent"))
        .agg(F.count(F.lit(1)).alias("movies"), F.sum("revenue").alias("total_revenue"))
    )


def review_score_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Whether well-reviewed movies earn more: revenue per reviewer and score."""
    return score_revenues(snapshot(spark, folder))


def spelling_key(title: str) -> str:
    """Equal for titles that differ only in case, Unicode composition or amount of white space."""
    upper = unicodedata.normalize("NFD", title).upper()
    return " ".join(unicodedata.normalize("NFD", upper).split())


@pandas_udf(StringType())
def spelling_keys(titles: pd.Series) -> pd.Series:
    return titles.map(spelling_key, na_action="ignore")


def respelled_titles(revenues: DataFrame, known_titles: DataFrame) -> DataFrame:
    """Held revenue by title, with each known movie whose title is a spelling of it.

    Revenue is summed per title first, so keys are made once per title.
    """
    by_title = revenues.groupBy("title").agg(F.count(F.lit(1)).alias("records"), F.sum("revenue").alias("held_revenue"))
    held = by_title.join(known_titles, "title", "left_anti").withColumn("spelling", spelling_keys("title"))
    known = known_titles.select(F.col("title").alias("movie_title"), spelling_keys("title").alias("spelling"))
    return held.join(known, "spelling").select("title", "movie_title", "records", "held_revenue")


def title_variant_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue held back only because the feed spells a known movie's title differently."""
    snap = snapshot(spark, folder)
    return respelled_titles(snap.revenues, snap.known_titles)
