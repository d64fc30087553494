"""The warehouse's view of its staged inputs at one point in time.

``Snapshot`` bundles the derived tables every job starts from:

* ``revenues``   latest version of each daily revenue record ``(id, date)``;
* ``movies``     latest metadata response per requested title;
* ``fact_rows``  revenues of known movies, one row per ``(title, date)``;
* ``totals``     per-movie revenue and day count over ``fact_rows``;
* ``attributes`` typed movie records.

All members are lazy DataFrames; nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_movies, latest_revenues, one_row_per_title_date, tasks_for
from marquee.operators.marts import movie_totals
from marquee.operators.movies import movie_attributes
from marquee.sources import tables
from marquee.sources.storage import overwrite

# Files modified before this instant form the first of two warehouse runs in
# the two-run jobs (initial load, then everything that arrived since).
FIRST_RUN_CUTOFF = dt.datetime(2021, 1, 1)
# Wall-clock times at which the two runs are stamped in the audit columns.
FIRST_RUN_AT = dt.datetime(2021, 1, 1, 0, 0, 0)
SECOND_RUN_AT = dt.datetime(2026, 1, 15, 0, 0, 0)


@dataclass
class Snapshot:
    raw_revenues: DataFrame
    movie_files: DataFrame

    @cached_property
    def revenues(self) -> DataFrame:
        return latest_revenues(self.raw_revenues, self.ranking_tasks)

    @cached_property
    def movies(self) -> DataFrame:
        return latest_movies(self.movie_files)

    @cached_property
    def known_titles(self) -> DataFrame:
        return self.movies.select("title")

    @cached_property
    def figures(self) -> DataFrame:
        """``revenues`` without the file name and load time, which the figures don't need.

        They would take a third of the memory that the ranking needs.
        """
        raw = self.raw_revenues.drop("source_name", "stg_created_date")
        return latest_revenues(raw, self.ranking_tasks)

    @cached_property
    def ranking_tasks(self) -> int:
        return tasks_for(self.raw_revenues)

    @cached_property
    def title_date_rows(self) -> DataFrame:
        """Figures reduced to one row per ``(title, date)``, known movie or not."""
        return one_row_per_title_date(self.figures)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Rows that reach the fact: known movies only, one per ``(title, date)``."""
        return self.title_date_rows.join(self.known_titles, "title", "left_semi")

    @cached_property
    def totals(self) -> DataFrame:
        """Per known movie: ``revenue`` and ``days`` over the fact rows.

        Sums per title before the membership join, so the join sees one row
        per title instead of one per day.
        """
        return movie_totals(self.title_date_rows).join(self.known_titles, "title", "left_semi")

    @cached_property
    def attributes(self) -> DataFrame:
        return movie_attributes(self.movies)

    @cached_property
    def pending(self) -> DataFrame:
        """Current revenue rows whose title has no metadata yet."""
        return self.revenues.join(self.known_titles, "title", "left_anti")


@dataclass
class StagedSnapshot(Snapshot):
    """A snapshot whose latest tables were computed once and written to ``root``.

    Jobs that read the latest tables several times (change feeds, merges,
    recomputation of touched keys) then rank the raw history only once.
    """

    root: str = ""

    @cached_property
    def revenues(self) -> DataFrame:
        return overwrite(latest_revenues(self.raw_revenues, self.ranking_tasks), f"{self.root}/revenues_per_day")

    @cached_property
    def movies(self) -> DataFrame:
        return overwrite(latest_movies(self.movie_files), f"{self.root}/movies_details")


def staged(snap: Snapshot, root: str) -> StagedSnapshot:
    return StagedSnapshot(snap.raw_revenues, snap.movie_files, root)


def snapshot(spark: SparkSession, folder: str, before: dt.datetime | None = None) -> Snapshot:
    """Snapshot of the staged tables in ``folder``.

    With ``before``, only revenue rows and movie files whose file modification
    time is earlier count: the warehouse as a run at that time saw it.
    """
    raw = tables.revenue_loads(spark, folder)
    files = tables.movie_files(spark, folder)
    if before is not None:
        cutoff = F.lit(before).cast("timestamp_ntz")
        raw = raw.where(F.col("source_modified_date") < cutoff)
        files = files.where(F.col("source_modified_date") < cutoff)
    return Snapshot(raw, files)


def two_runs(spark: SparkSession, folder: str) -> tuple[Snapshot, Snapshot]:
    """The first run (files before ``FIRST_RUN_CUTOFF``) and the run over everything."""
    return snapshot(spark, folder, FIRST_RUN_CUTOFF), snapshot(spark, folder)


def arrivals(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` of files that the first run finds, and those that only arrive for the second."""
    modified, cutoff = F.col("source_modified_date"), F.lit(FIRST_RUN_CUTOFF).cast("timestamp_ntz")
    return rows.where(modified < cutoff), rows.where((modified >= cutoff) | modified.isNull())
