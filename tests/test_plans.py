"""Physical plans: the properties the jobs rely on at scale."""

from __future__ import annotations

from marquee.operators import latest
from marquee.plans import marts, model, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_limit_each_group_before_the_shuffle(spark, small):
    snap = model.snapshot(spark, small)
    text = plan_text(snap.movies)
    assert "WindowGroupLimit" in text and "Partial" in text
    # Revenue rows seldom repeat a key: they are sent by day once, and not sorted before.
    _, *below = plan_text(snap.revenues).split("Exchange hashpartitioning(date")
    assert len(below) == 1 and "Sort" not in below[0]


def test_marts_run_without_python(spark, small):
    for job in (marts.genre_revenues, marts.per_month_revenues, marts.top_factor_ranking):
        text = plan_text(job(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "PythonUDF" not in text


def test_scan_prunes_columns_and_pushes_the_run_cutoff(spark, small):
    snap = model.snapshot(spark, small, model.FIRST_RUN_CUTOFF)
    text = plan_text(snap.raw_revenues.select("id", "date"))
    assert "PushedFilters: [IsNotNull(source_modified_date), LessThan(source_modified_date" in text
    assert "ReadSchema: struct<source_modified_date:timestamp_ntz,id:string,date:date>" in text


def test_movie_totals_aggregate_before_joining_attributes(spark, small):
    text = plan_text(marts.genre_revenues(spark, small))
    assert text.count("HashAggregate") >= 4


def test_figures_are_ranked_without_lineage_and_by_more_tasks_for_more_rows(spark, small, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 100)
    snap = model.snapshot(spark, small)
    tasks = -(-snap.raw_revenues.count() // 100)
    text = plan_text(snap.title_date_rows)
    assert "hashpartitioning(date#" in text and f", {tasks}), REPARTITION_BY_NUM" in text
    assert "source_name" not in text and "stg_created_date" not in text
    expected = latest.one_row_per_title_date(latest.latest_revenues(snap.raw_revenues))
    columns = snap.title_date_rows.columns
    assert sorted(map(tuple, snap.title_date_rows.collect())) == sorted(map(tuple, expected.select(*columns).collect()))


def test_the_fact_ranks_revenue_without_ids_and_file_names(spark, small, tmp_path, monkeypatch):
    ranked, rank = [], warehouse.one_row_per_title_date
    monkeypatch.setattr(warehouse, "one_row_per_title_date", lambda rows: ranked.append(rows.columns) or rank(rows))
    snap = model.snapshot(spark, small)
    store = warehouse.WarehouseStore(spark, str(tmp_path))
    loaded = warehouse.full_load(store, snap.revenues, snap.movies, model.FIRST_RUN_AT)
    assert loaded.fact_revenues.count() == snap.fact_rows.count()
    assert len(ranked) == 1 and not {"id", "source_name", "stg_created_date"} & set(ranked[0])
