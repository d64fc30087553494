"""Reports over current revenue: against SQL on whole tables, and on rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.plans import reports, reports_sql
from marquee.testing import compare

WITH_SQL = {
    "daily_box_office_chart": (reports.daily_box_office_chart, reports_sql.DAILY_BOX_OFFICE_CHART),
    "revenue_restatements": (reports.revenue_restatements, reports_sql.REVENUE_RESTATEMENTS),
    "review_score_revenues": (reports.review_score_revenues, reports_sql.REVIEW_SCORE_REVENUES),
}


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_reports_match_sql(spark, small, odd, name):
    job, sql = WITH_SQL[name]
    assert compare(job(spark, odd), odd, sql) == []
    assert compare(job(spark, small), small, sql) == []


def test_chart_ranks_ties_by_title_and_lets_totals_fall(spark):
    day, next_day = dt.date(2020, 1, 1), dt.date(2020, 1, 3)
    facts = spark.createDataFrame(
        [(day, "B", 5), (day, "A", 5), (day, "C", 9), (next_day, "A", -2)], "date date, title string, revenue long"
    )
    assert sorted(map(tuple, reports.box_office_chart(facts).collect())) == [
        (day, 1, "C", 9, 9),
        (day, 2, "A", 5, 5),
        (day, 3, "B", 5, 5),
        (next_day, 1, "A", -2, 3),
    ]


def test_restatements_compare_the_first_report_with_the_current_row(spark):
    early, late = dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)
    rows = [
        ("a", dt.date(2020, 1, 5), early, 10),
        ("a", dt.date(2020, 1, 5), early, 12),  # twice in the first file: the greater counts
        ("a", dt.date(2020, 1, 5), late, 7),
        ("b", dt.date(2020, 1, 31), early, 1),
        ("b", dt.date(2020, 1, 31), early, 1),
        ("a", dt.date(2020, 2, 1), late, -3),
    ]
    raw = spark.createDataFrame(rows, "id string, date date, source_modified_date timestamp_ntz, revenue long")
    assert sorted(map(tuple, reports.restatements(raw).collect())) == [
        (dt.date(2020, 1, 1), 2, 1, 13, 8),
        (dt.date(2020, 2, 1), 1, 0, -3, -3),
    ]


def test_respelled_titles_are_recovered(spark):
    held = ["the  Gro\u00dfe Fluss ", "Am\u00e9lie", "AM\u00c9LIE", "Amelie", "Known", "Known!"]
    revenues = spark.createDataFrame([(t, 2) for t in held] + [(held[0], 3)], "title string, revenue long")
    decomposed = "Ame\u0301lie"
    known = spark.createDataFrame([("The GROSSE Fluss",), (decomposed,), ("Known",), ("KNOWN",)], "title string")
    assert sorted(map(tuple, reports.respelled_titles(revenues, known).collect())) == sorted(
        [
            (held[0], "The GROSSE Fluss", 2, 5),
            (held[1], decomposed, 1, 2),
            (held[2], decomposed, 1, 2),
        ]
    )
