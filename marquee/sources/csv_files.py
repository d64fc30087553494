"""Reading revenue CSV files of any size into records.

Spark cuts a large file into byte ranges that tasks read side by side. Where a
range begins, nobody knows yet whether a quoted field is open, so a line break
may or may not end a record. Three steps settle that:

1. Each task numbers the records of its ranges for both cases, outside and
   inside of quotes, and the result is written to the shared folder.
2. Adding up the quotes and records of all earlier ranges of a file, one small
   row per range, tells which case holds and how many records came before.
3. Lines that are records by themselves stay where they are. Only the lines of
   records with quoted line breaks are brought together.

A newline inside a quoted field stays in its record, ``""`` is an escaped quote,
and a quote that is never closed runs to the end of the file, which then has to
fit into one text. Blank lines are not records; a trailing carriage return and
the line break that ends a file belong to no record. An empty file has no records.
The result has the shape of the staged ``revenue_lines`` table, so the same load
rules apply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import work_path
from marquee.sources.storage import overwrite

_LINE_SCHEMA = (
    "source_name string, source_modified_date timestamp_ntz, range_start bigint, position bigint, value string, "
    "odd_quotes boolean"
)
# Per line: whether a field opened in the same range is still open before it, and
# the number of records begun in the range up to it, for a range that begins
# outside of quotes and for one that begins inside.
_NUMBERED_SCHEMA = _LINE_SCHEMA + ", open_in_range boolean, if_outside bigint, if_inside bigint"


def csv_lines(reader, path: str) -> DataFrame:
    """Physical lines of the files below ``path`` with file, time and byte range; ``reader`` may be a stream reader."""
    lines = reader.format("text").option("recursiveFileLookup", True).option("lineSep", "\n").load(path)
    return lines.select(
        F.col("_metadata.file_path").alias("source_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("source_modified_date"),
        F.col("_metadata.file_block_start").alias("range_start"),
        "value",
    )


def _number_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the columns of ``_NUMBERED_SCHEMA`` to the lines of a task, which come in file order."""
    current, open_field, begun = None, 0, [0, 0]
    for batch in batches:
        size = batch.num_rows
        if not size:
            continue
        names, starts = batch.column("source_name"), batch.column("range_start")
        odd = batch.column("odd_quotes").to_numpy(zero_copy_only=False).astype(np.int64)
        value = batch.column("value")
        text = pc.invert(pc.or_(pc.equal(value, ""), pc.equal(value, "\r"))).to_numpy(zero_copy_only=False)
        other = pc.or_(pc.not_equal(names[1:], names[:-1]), pc.not_equal(starts[1:], starts[:-1]))
        edges = [0, *(np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1), size]

        opened, counts = np.empty(size, np.int64), np.empty((2, size), np.int64)
        for first, end in zip(edges, edges[1:]):
            here = (names[first].as_py(), starts[first].as_py())
            if here != current:
                current, open_field, begun = here, 0, [0, 0]
            after = open_field + np.cumsum(odd[first:end])
            opened[first:end] = (after - odd[first:end]) % 2
            open_field = int(after[-1] % 2)
            for inside in (0, 1):
                begins = text[first:end] & (opened[first:end] == inside)
                counts[inside, first:end] = begun[inside] + np.cumsum(begins)
                begun[inside] = int(counts[inside, end - 1])
        added = [pa.array(opened.astype(bool)), pa.array(counts[0]), pa.array(counts[1])]
        names_out = [*batch.schema.names, "open_in_range", "if_outside", "if_inside"]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names_out)


def _range_states(lines: DataFrame) -> DataFrame:
    """For each range after the first of its file: whether it begins inside quotes, and the records begun before it."""
    ranges = lines.groupBy("source_name", "range_start").agg(
        F.count_if("odd_quotes").alias("odd"), F.max("if_outside").alias("if_outside"), F.max("if_inside").alias("if_inside")
    )
    earlier = Window.partitionBy("source_name").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("begins_inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    return (
        ranges.withColumn("records_before", F.sum(begun).over(earlier))
        .where(F.col("records_before").isNotNull())
        .select("source_name", "range_start", "begins_inside", "records_before")
    )


def _without_return(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def records_of_lines(lines: DataFrame) -> DataFrame:
    """Records of the files whose ``csv_lines`` are given: ``source_name, source_modified_date, record_number, line``."""
    spark = lines.sparkSession
    folder = work_path(spark, "csv-lines")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    marked = lines.select(
        "source_name", "source_modified_date", "range_start",
        F.monotonically_increasing_id().alias("position"), "value", (quotes % 2 == 1).alias("odd_quotes"),
    )
    numbered = overwrite(marked.mapInArrow(_number_ranges, _NUMBERED_SCHEMA), f"{folder}/lines")
    # Written down, the size of this small table is known, and Spark need not move the lines to join it.
    states = overwrite(_range_states(numbered), f"{folder}/ranges")

    begins_inside = F.coalesce("begins_inside", F.lit(False))
    begun = F.when(begins_inside, F.col("if_inside")).otherwise(F.col("if_outside"))
    placed = numbered.join(states, ["source_name", "range_start"], "left").select(
        "source_name", "source_modified_date", "range_start", "position", "value",
        (F.coalesce("records_before", F.lit(0)) + begun).alias("record_number"),
        ((F.col("open_in_range") != begins_inside) | F.col("odd_quotes")).alias("is_part"),
    )
    whole = placed.where(~F.col("is_part")).select(
        "source_name", "source_modified_date", "record_number", _without_return(F.col("value")).alias("line")
    )
    parts = F.array_sort(F.collect_list(F.struct("range_start", "position", "value")))
    joined = placed.where("is_part").groupBy("source_name", "source_modified_date", "record_number").agg(
        _without_return(F.array_join(F.transform(parts, lambda part: part["value"]), "\n")).alias("line")
    )
    return whole.where(F.col("line") != "").unionByName(joined)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of every CSV file below ``path``: ``source_name, source_modified_date, record_number, line``.

    ``record_number`` is 1-based; record 1 is the header.
    """
    return records_of_lines(csv_lines(spark.read, path))
