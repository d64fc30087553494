"""The whole chain in one run: new CSV files, lookups, warehouse and marts.

A run loads the revenue files that no earlier run has loaded, asks the lookup
service for every title of the whole history that is still unknown, builds the
warehouse from all that is known by then and publishes the nine marts. A run
without new files does nothing and returns the warehouse of the last one.

Each run builds in a folder of its own and counts once its entry in ``runs`` is
written, so readers never see half a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_movies, latest_revenues, tasks_for
from marquee.plans.enrichment import OUTCOME_SCHEMA, EnrichmentStore, fetch_missing_metadata
from marquee.plans.loads import MANIFEST_SCHEMA, LoadTables, load_revenue_files, loaded_tables
from marquee.plans.marts import publish_marts
from marquee.plans.warehouse import Warehouse, WarehouseStore, full_load
from marquee.sources.landing import read_landed
from marquee.sources.storage import overwrite, read_or_empty
from marquee.sources.tables import RAW_REVENUE_COLUMNS
from marquee.streaming.ingest import utc_now
from marquee.streaming.warehouse import marts_from_warehouse

FILE = ["source_name", "source_modified_date"]


def finished_runs(spark: SparkSession, root: str) -> int:
    """How many runs below ``root`` have counted."""
    return read_or_empty(spark, f"{root}/runs", "run bigint").agg(F.max("run")).first()[0] or 0


def refresh_from_files(
    records: DataFrame, history: DataFrame, movie_files: DataFrame, service, root: str, workers: int
) -> Warehouse:
    """Run the chain once; returns the warehouse.

    ``records`` are the records of all arrived CSV files, ``history`` the raw revenue
    rows and ``movie_files`` the metadata files from before. Loaded files, rejected
    records, answers, warehouses and marts are kept below ``root``.
    """
    spark = records.sparkSession
    done = finished_runs(spark, root)
    run = done + 1
    loads, lookups = LoadTables.under(f"{root}/stg"), EnrichmentStore(f"{root}/enrichment")
    load_id = f"run-{run}"  # a run that was interrupted loads its files again under the same name
    seen = read_or_empty(spark, loads.manifest, MANIFEST_SCHEMA).where(F.col("load_id") != load_id)
    if done and records.join(seen, FILE, "left_anti").isEmpty():
        return WarehouseStore(spark, f"{root}/dwh/run={done}").load(1)

    load_revenue_files(records, loads, load_id=load_id)
    raw = history.select(*RAW_REVENUE_COLUMNS).unionByName(loaded_tables(spark, loads)[0])
    revenues = overwrite(latest_revenues(raw, tasks_for(raw)), f"{root}/revenues_per_day/run={run}")

    answered = read_or_empty(spark, lookups.outcomes, OUTCOME_SCHEMA).where((F.col("outcome") == "loaded") & (F.col("run") < run))
    for (earlier,) in answered.select("run").distinct().collect():  # one folder for each run
        movie_files = movie_files.unionByName(read_landed(spark, lookups.landing(earlier), utc_now()))
    fetch_missing_metadata(
        revenues, latest_movies(movie_files), service, lookups, movie_files,
        run=run, delta_load=False, faults_allowed=None, workers=workers,
    )
    movies = spark.read.parquet(lookups.latest_movies(run))

    warehouse = full_load(WarehouseStore(spark, f"{root}/dwh/run={run}"), revenues, movies, utc_now())
    publish_marts(spark, marts_from_warehouse(warehouse), f"{root}/out/run={run}")
    spark.range(1).select(F.lit(run).cast("bigint").alias("run")).write.mode("append").parquet(f"{root}/runs")
    return warehouse


def revenue_by_title(warehouse: Warehouse) -> DataFrame:
    """``title``, ``days`` and ``total_revenue`` of every movie in the fact."""
    totals = warehouse.fact_revenues.groupBy("movie_id").agg(
        F.count("*").alias("days"), F.sum("revenue").cast("bigint").alias("total_revenue")
    )
    movies = warehouse.dim_movies.select(F.col("id").alias("movie_id"), "title")
    return totals.join(movies, "movie_id").select("title", "days", "total_revenue")
