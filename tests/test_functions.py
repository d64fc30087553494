"""Column functions on small rows built here, including malformed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee import functions as mf


def _one(spark, expression, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expression(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05 May 2017", dt.date(2017, 5, 5)),
        ("5 May 2017", dt.date(2017, 5, 5)),
        ("N/A", None),
        (None, None),
        ("31 Feb 2017", None),
        ("2017-05-05", None),
        ("05 May 20170", None),
    ],
)
def test_parse_day_date(spark, text, expected):
    assert _one(spark, mf.parse_day_date, text) == expected


@pytest.mark.parametrize(
    "text, start, end",
    [
        ("2017", dt.date(2017, 1, 1), None),
        ("2011-2019", dt.date(2011, 1, 1), dt.date(2019, 1, 1)),
        ("2011–2019", dt.date(2011, 1, 1), dt.date(2019, 1, 1)),
        ("2019–", dt.date(2019, 1, 1), None),
        ("2011-", dt.date(2011, 1, 1), None),
        ("N/A", None, None),
        (None, None, None),
        ("20x1-2012", None, dt.date(2012, 1, 1)),
    ],
)
def test_parse_year_range(spark, text, start, end):
    df = spark.createDataFrame([(text,)], "v string")
    s, e = mf.parse_year_range(F.col("v"))
    row = df.select(s.alias("s"), e.alias("e")).first()
    assert (row["s"], row["e"]) == (start, end)


@pytest.mark.parametrize(
    "text, expected",
    [("142 min", 142), ("N/A", None), ("abc min", None), (None, None)],
)
def test_parse_runtime(spark, text, expected):
    assert _one(spark, mf.parse_runtime, text) == expected


@pytest.mark.parametrize("text, expected", [("$1,234,567", 1234567), ("N/A", None), ("$", None)])
def test_parse_money(spark, text, expected):
    assert _one(spark, mf.parse_money, text) == expected


@pytest.mark.parametrize(
    "votes, type_, expected",
    [("12,345", "movie", 12345), ("12,345", "series", None), ("12,345", None, None), ("N/A", "movie", None)],
)
def test_parse_votes_and_series_flag(spark, votes, type_, expected):
    df = spark.createDataFrame([(votes, type_)], "v string, t string")
    row = df.select(mf.parse_votes("v", "t").alias("votes"), mf.is_series("t").alias("series")).first()
    assert row["votes"] == expected
    assert row["series"] == (type_ != "movie")


@pytest.mark.parametrize(
    "text, expected",
    [("A, B", ["A", "B"]), ("A,B", ["A,B"]), ("N/A", None), (None, None), ("A, A", ["A", "A"])],
)
def test_split_list(spark, text, expected):
    assert _one(spark, mf.split_list, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("8.7", 87), ("7.45", 75), ("N/A", None), ("", None), ("10", 100), ("-0.05", -1)],
)
def test_rating_to_percent(spark, text, expected):
    assert _one(spark, mf.rating_to_percent, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("85%", 85),
        ("7.5/10", 75),
        ("74/100", 74),
        ("42", 42),
        ("8.7/10", 86),
        ("57/100", 56),
        ("1/0", -1),
        ("7.5%", -1),
        ("abc", -1),
        ("N/A", -1),
        ("", -1),
        (None, -1),
        ("99999999999999999999", -1),
    ],
)
def test_score_to_percent(spark, text, expected):
    assert _one(spark, mf.score_to_percent, text) == expected


@pytest.mark.parametrize(
    "total, count, expected",
    [(5, 2, 3), (-5, 2, -3), (4, 2, 2), (1, 3, 0), (2, 3, 1), (0, 1, 0), (4999996, 10000000, 0), (1, 0, None)],
)
def test_rounded_mean(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "s bigint, n bigint")
    assert df.select(mf.rounded_mean("s", "n").alias("r")).first()["r"] == expected
