"""Turning a raw metadata response into movie columns.

All work is one projection of built-in expressions over the latest-movie table
(one row per requested title), so it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import functions as mf
from marquee.sources.movie_json import ratings, string_field

# The twenty metadata fields read as text, with their output column names.
TEXT_FIELDS = (
    ("Title", "title_full"),
    ("Year", "year"),
    ("Rated", "rated"),
    ("Released", "released"),
    ("Runtime", "runtime"),
    ("Genre", "genre"),
    ("Director", "director"),
    ("Writer", "writer"),
    ("Actors", "actors"),
    ("Plot", "plot"),
    ("Language", "language"),
    ("Country", "country"),
    ("Awards", "awards"),
    ("Poster", "poster"),
    ("imdbVotes", "imdbvotes"),
    ("imdbID", "imdbid"),
    ("Type", "type"),
    ("DVD", "dvd"),
    ("BoxOffice", "boxoffice"),
    ("Production", "production"),
)

# List fields and the names of their parsed array columns.
LIST_FIELDS = (
    ("Genre", "genre"),
    ("Director", "directors"),
    ("Writer", "writers"),
    ("Actors", "actors"),
    ("Language", "languages"),
    ("Country", "countries"),
)

ATTRIBUTE_COLUMNS = (
    "title",
    "full_title",
    "start_year_date",
    "end_year_date",
    "rated",
    "release_date",
    "length_min",
    "genre",
    "directors",
    "writers",
    "actors",
    "plot",
    "languages",
    "countries",
    "awards",
    "poster_url",
    "imdb_id",
    "is_series",
    "dvd_release_date",
    "boxoffice",
    "production",
    "votes",
)


def movie_fields(movies: DataFrame) -> DataFrame:
    """The twenty named fields of each latest response as text (NULL when absent)."""
    return movies.select(
        "title", *[string_field("response", key).alias(name) for key, name in TEXT_FIELDS]
    )


def movie_attributes(movies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed movie record per requested title (plus the ``keep`` columns).

    Dates from ``Released``/``DVD`` and the ``Year`` range, runtime in minutes,
    the six list fields as arrays, the series flag, box office and vote count.
    ``N/A``, absent or unparsable values give NULL except in the verbatim text
    columns (rated, plot, awards, poster_url, imdb_id).
    """
    field = {key: string_field("response", key) for key, _ in TEXT_FIELDS}
    start_year, end_year = mf.parse_year_range(field["Year"])
    lists = {name: mf.split_list(field[key]).alias(name) for key, name in LIST_FIELDS}
    return movies.select(
        "title",
        *keep,
        mf.not_available_to_null(field["Title"]).alias("full_title"),
        start_year.alias("start_year_date"),
        end_year.alias("end_year_date"),
        field["Rated"].alias("rated"),
        mf.parse_day_date(field["Released"]).alias("release_date"),
        mf.parse_runtime(field["Runtime"]).alias("length_min"),
        lists["genre"],
        lists["directors"],
        lists["writers"],
        lists["actors"],
        field["Plot"].alias("plot"),
        lists["languages"],
        lists["countries"],
        field["Awards"].alias("awards"),
        field["Poster"].alias("poster_url"),
        field["imdbID"].alias("imdb_id"),
        mf.is_series(field["Type"]).alias("is_series"),
        mf.parse_day_date(field["DVD"]).alias("dvd_release_date"),
        mf.parse_money(field["BoxOffice"]).alias("boxoffice"),
        mf.not_available_to_null(field["Production"]).alias("production"),
        mf.parse_votes(field["imdbVotes"], field["Type"]).alias("votes"),
    )


def movie_dates(movies: DataFrame) -> DataFrame:
    """Release, home-video and year-range dates per requested title."""
    released = string_field("response", "Released")
    dvd = string_field("response", "DVD")
    start_year, end_year = mf.parse_year_range(string_field("response", "Year"))
    return movies.select(
        "title",
        mf.parse_day_date(released).alias("release_date"),
        mf.parse_day_date(dvd).alias("dvd_release_date"),
        start_year.alias("start_year_date"),
        end_year.alias("end_year_date"),
    )


def list_members(movies: DataFrame) -> DataFrame:
    """One row per member occurrence of the six list fields.

    Columns: ``title``, ``list_name`` (field name in lower case), ``position``
    (0-based) and ``member`` (as split, not trimmed, repeats kept).
    """
    lists = F.array(
        *[
            F.struct(F.lit(key.lower()).alias("list_name"), mf.split_list(string_field("response", key)).alias("members"))
            for key, _ in LIST_FIELDS
        ]
    )
    per_list = movies.select("title", F.explode(lists).alias("l")).select("title", "l.list_name", "l.members")
    return per_list.select("title", "list_name", F.posexplode("members").alias("position", "member"))


def review_ratings(movies: DataFrame) -> DataFrame:
    """One row per ``Ratings`` element: title, position, source, value and score_percent."""
    exploded = movies.select("title", F.posexplode(ratings("response")).alias("position", "r"))
    return exploded.select(
        "title",
        "position",
        F.col("r.Source").alias("source"),
        F.col("r.Value").alias("value"),
        mf.score_to_percent(F.col("r.Value")).alias("score_percent"),
    )


# Reviewer name given to the score derived from the ten-point rating.
IMDB_REVIEWER = "IMDb"


def review_scores(movies: DataFrame) -> DataFrame:
    """Every review score per title: one per ``Ratings`` element plus one for ``IMDb``.

    The ``IMDb`` score is the ten-point ``imdbRating`` times ten, rounded half
    away from zero, and exists only when the rating is a number. Sources are
    not unified with ``IMDb``.
    """
    from_ratings = review_ratings(movies).select(
        "title", F.col("source").alias("reviewer"), "score_percent"
    )
    imdb = movies.select(
        "title",
        F.lit(IMDB_REVIEWER).alias("reviewer"),
        mf.rating_to_percent(string_field("response", "imdbRating")).alias("score_percent"),
    ).where(F.col("score_percent").isNotNull())
    return from_ratings.unionByName(imdb)
