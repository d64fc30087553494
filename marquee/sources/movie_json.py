"""Parsing landed movie-metadata JSON files.

A landed file holds one JSON array of objects, each the lookup service's
answer for one title plus ``APICallTitle``, the title that was sent. Files are
parsed into Spark's ``VARIANT`` type; a file whose text is not a JSON array
(truncated, invalid or another value) is skipped, never fatal, and listed with
the reason.

A variant has a greatest size. The array of a larger file is therefore cut into
the texts of its elements first, each of which becomes a variant of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import LINEAGE_COLUMNS

WHOLE = 64 << 20  # bytes of text up to which a file is parsed in one piece
LOADED, NOT_AN_ARRAY, NOT_JSON = "loaded", "not an array", "not JSON"


def parse_files(files: DataFrame) -> DataFrame:
    """One row per distinct file with its lineage, ``status`` and ``elements``.

    ``elements`` is ``array<variant>``, NULL unless the status is ``LOADED``.
    Repeated rows of one file (same ``source_name``) count once.
    """
    distinct_files = files.dropDuplicates(["source_name"])
    large = F.octet_length("response") > F.lit(WHOLE)
    sized = distinct_files.select(
        *LINEAGE_COLUMNS,
        F.when(large, F.col("response")).alias("large"),
        F.when(~large, F.try_parse_json("response")).alias("document"),
    )
    cut = F.transform(F.from_json("large", "array<string>"), lambda element: F.try_parse_json(element))
    other = F.col("document").isNotNull() | F.from_json("large", "map<string,string>").isNotNull()
    parsed = sized.withColumn("elements", F.coalesce(F.try_variant_get("document", "$", "array<variant>"), cut))
    status = F.when(F.col("elements").isNotNull(), LOADED).when(other, NOT_AN_ARRAY).otherwise(NOT_JSON)
    return parsed.select(*LINEAGE_COLUMNS, status.alias("status"), "elements")


def valid_files(files: DataFrame) -> DataFrame:
    """Files whose text is a JSON array, with ``element_count``."""
    return parse_files(files).where(F.col("elements").isNotNull()).select(
        *LINEAGE_COLUMNS, "elements", F.size("elements").cast("bigint").alias("element_count")
    )


def string_field(element: Column | str, key: str) -> Column:
    """Text of ``key`` in an object element; NULL when absent or not a string.

    Keys are case-sensitive. Numbers and booleans are rendered as text.
    """
    e = F.col(element) if isinstance(element, str) else element
    return F.try_variant_get(e, f"$.{key}", "string")


def strict_string_field(element: Column | str, key: str) -> Column:
    """Value of ``key`` only when it is a JSON string; NULL otherwise."""
    e = F.col(element) if isinstance(element, str) else element
    value = F.try_variant_get(e, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def ratings(element: Column | str) -> Column:
    """``Ratings`` as ``array<struct<Source string, Value string>>``; NULL when absent."""
    e = F.col(element) if isinstance(element, str) else element
    return F.try_variant_get(e, "$.Ratings", "array<struct<Source:string,Value:string>>")


def file_elements(files: DataFrame) -> DataFrame:
    """One row per element of every valid file.

    Columns: lineage, ``position`` (0-based), ``element`` (variant),
    ``api_call_title`` (the element's ``APICallTitle`` when it is a string) and
    ``response_flag`` (its ``Response`` text). Empty arrays give no rows.
    """
    exploded = valid_files(files).select(
        *LINEAGE_COLUMNS, F.posexplode("elements").alias("position", "element")
    )
    return exploded.select(
        *LINEAGE_COLUMNS,
        "position",
        "element",
        strict_string_field("element", "APICallTitle").alias("api_call_title"),
        string_field("element", "Response").alias("response_flag"),
    )
