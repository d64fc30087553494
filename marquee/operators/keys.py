"""Stable surrogate keys for dimension rows.

New natural keys get ids above the largest existing id; existing keys keep
theirs. Numbering is distributed: keys are hashed into buckets, numbered
inside each bucket, and shifted by the running count of the buckets before it
(the largest existing id acts as bucket -1). Only the per-bucket counts, one
row per bucket, are combined in one place, so no global window over the keys
is needed. The numbering is deterministic for a given set of new keys and
must be persisted before facts refer to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def new_surrogate_keys(
    fresh: DataFrame,
    keys: Sequence[str],
    existing_ids: DataFrame | None = None,
    id_col: str = "id",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``(keys..., id)`` for the distinct keys of ``fresh``, numbered after ``existing_ids``.

    ``fresh`` must hold only keys that have no id yet; ``existing_ids`` is a
    frame with column ``id_col`` of ids already given out.
    """
    keys = list(keys)
    bucketed = (
        fresh.select(*keys)
        .distinct()
        .withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    )
    numbered = bucketed.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    if existing_ids is not None:
        largest = existing_ids.agg(
            F.lit(-1).alias("_bucket"), F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_size")
        )
        sizes = sizes.unionByName(largest)
    # At most ``buckets + 1`` rows are ordered here.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        *keys, (F.col("_offset") + F.col("_n")).cast("bigint").alias(id_col)
    )


def assign_surrogate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    existing: DataFrame | None = None,
    id_col: str = "id",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``(keys..., id)`` for every distinct key of ``rows`` and of ``existing``.

    ``existing`` holds ``keys`` and ``id_col`` of keys numbered before; their
    ids are kept and new keys are numbered after the largest of them. Keys
    must not be NULL.
    """
    keys = list(keys)
    if existing is None:
        return new_surrogate_keys(rows, keys, None, id_col, buckets)
    kept = existing.select(*keys, id_col)
    fresh = rows.select(*keys).distinct().join(kept.select(*keys), keys, "left_anti")
    return kept.unionByName(new_surrogate_keys(fresh, keys, kept, id_col, buckets))
