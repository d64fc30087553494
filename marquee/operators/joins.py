"""Joins that spread hot keys over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are spread over.
SPREAD = 16


def spread_join(
    rows: DataFrame, details: DataFrame, key: str, within: str, spread: int = SPREAD, tasks: int = 0
) -> DataFrame:
    """Inner join of ``rows`` with the one-row-per-key table ``details``, for keys that hold many rows.

    The rows of a key are dealt to ``spread`` parts by a hash of their column ``within``,
    and each row of ``details`` is copied to every part, so no task gets all rows of a
    hot key. NULL keys join nothing; rows with a NULL in ``within`` share one part.
    ``tasks``, if given, share the join.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(within), F.lit(spread)).cast("int"))
    if tasks:
        dealt = dealt.repartition(tasks, key, "__part")
    copied = details.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(copied, [key, "__part"]).drop("__part")
