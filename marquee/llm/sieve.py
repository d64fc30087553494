"""An array of bits that tells which 64-bit hashes a table may hold.

It lets every hash of the table pass and holds most others back, so a task can put
aside rows that a later exact join would drop anyway, before they are shuffled. Its
size is the same for any table (2 ** BITS bits, 16 MB): a very large table makes
it let more pass, but never changes a result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BITS = 27
RUN = 1 << 15  # 64-bit numbers that travel together


def sieve_of(table: DataFrame, column: str) -> np.ndarray:
    """The sieve of a column of hashes (long, without nulls)."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = np.zeros(RUN, np.int64)
        packed[rows["number"] % RUN] = rows["bits"]
        return pd.DataFrame({"run": [key[0]], "packed": [packed.tobytes()]})

    place = F.shiftrightunsigned(column, 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    marked = table.select(F.shiftright(place, 6).alias("number"), bit.alias("bit"))
    merged = marked.groupBy("number").agg(F.bit_or("bit").alias("bits"))
    merged = merged.withColumn("run", F.floor(F.col("number") / RUN))
    sieve = np.zeros(1 << (BITS - 6), np.uint64)
    for run, packed in merged.groupBy("run").applyInPandas(pack, "run long, packed binary").collect():
        sieve[run * RUN : (run + 1) * RUN] = np.frombuffer(packed, np.uint64)
    return sieve


def passes(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (unsigned) the table may hold."""
    place = hashes >> np.uint64(64 - BITS)
    return (sieve[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def may_hold(sieve: np.ndarray, hashes: Column) -> Column:
    """``passes`` for a column of hashes (long, without nulls)."""

    @pandas_udf("boolean")
    def sift(values: pd.Series) -> pd.Series:
        return pd.Series(passes(sieve, values.to_numpy(np.int64).view(np.uint64)))

    return sift(hashes)
