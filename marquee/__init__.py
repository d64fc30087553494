"""Box-office revenue warehouse on Spark.

The package loads daily revenue CSV records and movie metadata JSON files,
keeps the latest version of every record, merges changes into a star schema
(date, distributor, reviewer, movie and review dimensions plus a daily revenue
fact) and maintains nine revenue marts with top-N rankings, in batch or with
Structured Streaming.

Layout:

* ``functions``  column expressions (parsing of dates, lists, scores, amounts).
* ``sources``    readers for the staged tables, CSV records, JSON files and the
  metadata lookup service.
* ``operators``  reusable DataFrame -> DataFrame steps (latest row per key,
  change feeds, surrogate keys, merges, marts, rankings).
* ``plans``      the warehouse jobs composed from operators; every public job
  takes ``(spark, folder)`` where ``folder`` holds the input tables.
* ``streaming``  the same jobs driven by Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
