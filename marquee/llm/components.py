"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_path
from marquee.sources.storage import overwrite


def components(edges: DataFrame, low: str = "a", high: str = "b") -> DataFrame:
    """For each node that has an edge: ``node`` and ``root``, the smallest node it is connected to.

    Every step links the neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until each component is a star
    around its smallest node. A step only sends pairs of numbers, and writes its
    result to the shared folder, so a lost executor costs one step at most.
    """
    spark = edges.sparkSession

    def settled(step: DataFrame) -> tuple[DataFrame, tuple]:
        written = overwrite(step.where("a <> b").distinct(), work_path(spark, "links"))
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        return written, tuple(written.agg(F.count("*"), digest).first())

    links, state = settled(edges.select(F.greatest(low, high).alias("a"), F.least(low, high).alias("b")))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        # Now a > b in every link: join the smaller neighbours of each node to the smallest.
        least = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links, now = settled(smaller.union(least.select("a", F.col("to").alias("b"))))
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
