"""Net changes between two versions of a keyed table.

A change row is an *image* of a record plus ``_action`` (``INSERT`` or
``DELETE``) and ``_is_update``. A new key gives one ``INSERT``; a removed key
one ``DELETE``; a key whose compared values differ gives a ``DELETE`` of the
old image and an ``INSERT`` of the new one, both flagged as an update. Equal
records give nothing. The diff is one full outer join on the key, so it
shuffles each side once by key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "INSERT"
DELETE = "DELETE"


def change_feed(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    fingerprint: dict[str, Column] | None = None,
) -> DataFrame:
    """Changes turning ``before`` into ``after``, as images with ``_action`` and ``_is_update``.

    ``compare`` lists the columns whose difference counts (default: all
    non-key columns). ``fingerprint`` maps extra comparison names to
    expressions for columns that cannot be compared directly, such as a
    variant rendered with ``to_json``.
    """
    keys = list(keys)
    columns = [c for c in after.columns]
    compare = list(compare) if compare is not None else [c for c in columns if c not in keys]
    fingerprint = fingerprint or {}

    def side(df: DataFrame, tag: str) -> DataFrame:
        image = F.struct(*[F.col(c) for c in columns]).alias(f"_{tag}")
        marks = [F.col(c).alias(f"_{tag}_{c}") for c in compare]
        prints = [expr.alias(f"_{tag}_fp_{name}") for name, expr in fingerprint.items()]
        return df.select(*keys, image, *marks, *prints, F.lit(True).alias(f"_{tag}_present"))

    joined = side(before, "old").join(side(after, "new"), keys, "full_outer")
    old_present = F.col("_old_present").isNotNull()
    new_present = F.col("_new_present").isNotNull()
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
    for name in fingerprint:
        differs = differs | ~F.col(f"_old_fp_{name}").eqNullSafe(F.col(f"_new_fp_{name}"))
    updated = old_present & new_present & differs

    def change(image: str, action: str, is_update: Column) -> Column:
        return F.struct(F.col(image).alias("image"), F.lit(action).alias("_action"), is_update.alias("_is_update"))

    events = F.array_compact(
        F.array(
            F.when(updated | (old_present & ~new_present), change("_old", DELETE, updated)),
            F.when(updated | (new_present & ~old_present), change("_new", INSERT, updated)),
        )
    )
    exploded = joined.select(F.explode(events).alias("_e"))
    return exploded.select(
        *[F.col(f"_e.image.{c}").alias(c) for c in columns], F.col("_e._action"), F.col("_e._is_update")
    )


def net_changes(
    changes: DataFrame,
    order: str,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    fingerprint: dict[str, Column] | None = None,
) -> DataFrame:
    """Fold the changes of several batches into one net change per key.

    ``order`` names the column holding the batch of a change. A key's record before
    its first change is compared with the record after its last one, as in
    ``change_feed``: a key that came and went, or that is back at its old values,
    gives nothing.
    """
    images = [c for c in changes.columns if c not in (order, "_is_update")]
    moment = F.struct(F.col(order), F.col("_action") == INSERT)  # in a batch, the old image goes before the new

    def side(pick: Callable[..., Column], action: str) -> DataFrame:
        ends = changes.groupBy(*keys).agg(pick(F.struct(*images), moment).alias("_end"))
        return ends.select("_end.*").where(F.col("_action") == action).drop("_action")

    return change_feed(side(F.min_by, DELETE), side(F.max_by, INSERT), keys, compare, fingerprint)


def new_images(changes: DataFrame) -> DataFrame:
    """The ``INSERT`` images of a change feed: new records and new versions of updated ones."""
    return changes.where(F.col("_action") == F.lit(INSERT))
