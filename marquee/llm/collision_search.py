"""Find nearest vectors by counting collisions on single random projections.

Vectors are projected onto random lines, one number for each line, and each line
keeps its numbers sorted. A query opens a window around its own number on every
line. Vectors that fall into the window on enough lines have collided often
enough to be verified by their exact inner product. If too few have, all windows
widen (virtual rehashing: no line is built again) and counting goes on with what
is new in them.

Queries and vectors are dealt into blocks of bounded size, and every pair of
blocks is searched by itself; the best of all blocks are merged. No block depends
on the label or the likeness of its vectors, so common vectors spread out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_path
from marquee.sources.storage import overwrite

LINES = 128  # random projections
LEAST_SHARE = 0.65  # of the lines on which a vector must collide to be verified
ENOUGH = 0.1  # share of a block that must have collided before windows stop widening
FIRST_WINDOW, WIDEN = 0.3, 1.2  # half window as a share of a block, and its growth
BLOCK_ROWS, FEWEST_BLOCKS = 50_000, 12


class SortedLines:
    """Vectors sorted along every random line; at most ``BLOCK_ROWS`` of them."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 17) -> None:
        norms = (vectors**2).sum(axis=1)
        self.vectors, self.radius = vectors, float(np.sqrt(norms.max(initial=0)))
        self.axes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, lines))
        # One more number makes all vectors equally long, so that the nearest by
        # distance is the one with the largest inner product.
        whole = np.column_stack([vectors, np.sqrt(np.maximum(self.radius**2 - norms, 0))])
        projected = whole @ self.axes
        order = np.argsort(projected, axis=0, kind="stable")
        self.sorted = np.take_along_axis(projected, order, axis=0).T.copy()
        # Where each vector stands on each line: a window is a range of these places.
        self.places = np.argsort(order, axis=0).T.astype(np.uint16).copy()

    def centres(self, queries: np.ndarray) -> np.ndarray:
        """Where each query would stand on each line, as (query, line)."""
        # A query is scaled to the length that all vectors have; this keeps their order.
        scaled = queries / np.linalg.norm(queries, axis=1, keepdims=True) * self.radius
        at = scaled @ self.axes[:-1]
        return np.column_stack([np.searchsorted(line, at[:, i]) for i, line in enumerate(self.sorted)])

    def candidates(self, centre: np.ndarray, k: int) -> np.ndarray:
        """Vectors that share a window with a query on enough lines."""
        lines, size = self.places.shape
        least, wanted = int(np.ceil(LEAST_SHARE * lines)), min(size, int(ENOUGH * size) + 2 * k)
        half = FIRST_WINDOW * size
        while True:
            low = np.maximum(centre - int(half), 0)
            width = np.minimum(centre + int(half), size) - low
            # Unsigned numbers wrap around, so one comparison checks both ends.
            inside = self.places - low.astype(np.uint16)[:, None] < np.minimum(width, 65_535).astype(np.uint16)[:, None]
            found = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= least)
            if len(found) >= wanted or half >= size:
                return found if half < size else np.arange(size)
            half *= WIDEN

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best for each query, but none with its own id: query, vector and score."""
        rows = []
        for n, (query, centre) in enumerate(zip(queries, self.centres(queries), strict=True)):
            found = self.candidates(centre, k)
            found = found[ids[found] != own[n]]
            scores = self.vectors[found] @ query
            if len(found) > k:
                close = scores >= np.partition(scores, -k)[-k]
                found, scores = found[close], scores[close]
            best = np.lexsort((ids[found], -scores))[:k]
            rows.append((np.full(len(best), n), found[best], scores[best]))
        return tuple(np.concatenate(column) for column in zip(*rows, strict=True))


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null, empty nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False)))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each query: ``query_id``, ``rank`` from 1, the ``key`` found and its ``score``.

    A query never finds the vectors that have its own key. Equal scores go by the
    smaller key. Rows whose vector is null, zero or not finite take no part, and
    only vectors of the same length meet.
    """
    spark = vectors.sparkSession
    parts = [
        overwrite(
            usable(rows, vector).where(F.col(key).isNotNull()).select(
                F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("width")
            ),
            work_path(spark, "vectors"),
        )
        for rows in (vectors, queries)
    ]
    counts = [part.count() for part in parts]
    blocks = [max(-(-n // BLOCK_ROWS), 1) for n in counts]
    blocks[0] = max(blocks[0], min(FEWEST_BLOCKS, -(-counts[0] // 1000), 1 << 10), 1)

    def dealt(rows: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        """Each row in its block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(blocks[own]))
        others = F.sequence(F.lit(0), F.lit(blocks[other] - 1))
        return rows.withColumn(names[0], block.cast("int")).withColumn(names[1], F.explode(others))

    def search(_, held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if len(held) and len(asked):
            ids, lines = held["id"].to_numpy(), SortedLines(np.stack(held["vector"].to_numpy()))
            own = asked["id"].to_numpy()
            query, found, scores = lines.search(np.stack(asked["vector"].to_numpy()), own, ids, k)
            return pd.DataFrame({"query_id": own[query], "id": ids[found], "score": scores})
        return pd.DataFrame({"query_id": [], "id": [], "score": []})

    grid = ["vector_block", "query_block", "width"]
    stored = dealt(parts[0], 0, 1, ("vector_block", "query_block")).groupBy(*grid)
    asking = dealt(parts[1].dropDuplicates(["id"]), 1, 0, ("query_block", "vector_block")).groupBy(*grid)
    found = stored.cogroup(asking).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
