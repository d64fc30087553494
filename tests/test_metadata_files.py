"""Metadata files of every size and state."""

import datetime as dt

from pyspark.sql import functions as F

from marquee import functions as mf
from marquee.plans.staging import load_movie_files, metadata_reconciliation, raw_movies
from marquee.session import work_path
from marquee.sources import movie_json
from marquee.sources.tables import MOVIE_FILES_SCHEMA

DAY = dt.datetime(2020, 1, 1)
TEXTS = {
    "good": '[{"APICallTitle": "Alpha", "Ratings": [{"Source": "a,b", "Value": "]"}], "n": 1.50}, {"APICallTitle": "Beta \\u00e9", "Response": "False"}]',
    "empty array": " [ ] ",
    "cut": '[{"APICallTitle": "Alpha"',
    "object": '{"APICallTitle": "Alpha"}',
    "blank": "",
    "later": '[{"APICallTitle": "Alpha"}, {"Title": "nobody asked"}]',
}


def made_up_files(spark, texts):
    return spark.createDataFrame([(DAY, name, DAY, text) for name, text in texts.items()], MOVIE_FILES_SCHEMA)


def test_large_files_are_cut_into_the_same_elements(spark, monkeypatch):
    def found():
        rows = movie_json.parse_files(made_up_files(spark, TEXTS))
        return {r["source_name"]: (r["status"], r["texts"]) for r in rows.select(
            "source_name", "status", F.transform("elements", lambda e: F.to_json(e)).alias("texts")).collect()}

    whole = found()
    monkeypatch.setattr(movie_json, "WHOLE", 0)
    assert found() == whole
    assert {name for name, (status, _) in whole.items() if status == "loaded"} == {"good", "empty array", "later"}


def test_skipped_files_are_listed_with_their_reason(spark):
    table = work_path(spark, "raw")
    assert load_movie_files(made_up_files(spark, {"cut": TEXTS["cut"]}), table, "one").count() == 0
    assert load_movie_files(made_up_files(spark, TEXTS), table, "two").count() == 3
    skipped = raw_movies(spark, table).where("status <> 'loaded'").select("source_name", "status").distinct().collect()
    assert dict(map(tuple, skipped)) == {"cut": "not JSON", "blank": "not JSON", "object": "not an array"}


def test_every_element_is_accounted_for(spark, tmp_path):
    made_up_files(spark, TEXTS).write.parquet(str(tmp_path / "movie_responses.parquet"))
    found = {r["source_name"]: tuple(r)[1:] for r in metadata_reconciliation(spark, str(tmp_path)).collect()}
    assert found == {
        "good": ("loaded", 2, 1, 0, 1),
        "empty array": ("loaded", 0, 0, 0, 0),
        "cut": ("not JSON", 0, 0, 0, 0),
        "object": ("not an array", 0, 0, 0, 0),
        "blank": ("not JSON", 0, 0, 0, 0),
        "later": ("loaded", 2, 1, 1, 0),
    }


def test_scores_use_all_their_decimals(spark):
    rows = spark.createDataFrame([("0.9999999996/1", "7.4499999999999"), ("8.7/10", "7.45"), ("1/0", "N/A")], "score string, rating string")
    found = rows.select(mf.score_to_percent("score"), mf.rating_to_percent("rating")).collect()
    assert [tuple(r) for r in found] == [(99, 74), (86, 75), (-1, None)]
