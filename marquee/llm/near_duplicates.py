"""Group near-duplicate documents by weighted minimum hashing with darts.

A text is a set of word shingles, or, with ``weighted``, a bag in which a shingle
weighs as often as it occurs. Each shingle owns a region as wide as its weight.
Darts fall into every region at random places in time, fixed by hashes, so equal
regions of two texts receive equal darts. Every dart belongs to one coordinate of
the signature, which keeps the earliest. Two signatures agree at a coordinate with
the probability of the texts' (weighted) Jaccard similarity. A text needs about
as many darts as the signature is long, whatever the size of the text.

Signatures are cut into bands. Texts that share a band are compared exactly with
one leader of that band, not with each other, so a band that half of the corpus
shares costs one comparison a text. The text that shares most bands leads, as an
original does among its variants.

Some bands still hold texts of different groups after that. Two of these can only be
similar if they share one of their rarest shingles, and if enough shingles are left
behind it. Only such pairs are compared, so texts that share a long passage, or are
all variants of a lost original, cost few comparisons. Connected texts form a class.

Texts that have the same words are one text from the start. Texts shorter than a
shingle are one shingle. Texts without words are classes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.components import components
from marquee.llm.sieve import may_hold, sieve_of
from marquee.llm.texts import Hashes, mixed, slices
from marquee.session import work_path
from marquee.sources.storage import overwrite

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 6  # a pair at 0.8 shares a band with a chance above 0.999
UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(hashes: np.ndarray, weighted: bool = False, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the shingles of a text, given the hashes of its words.

    With ``weighted``, the n-th occurrence of a shingle counts as an element of
    its own, so that set similarity becomes weighted similarity.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes
    joined = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(joined)]
    found, times = np.unique(mixed(joined), return_counts=True)
    if weighted:
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found = np.unique(mixed(np.repeat(found, times) + nth.astype(np.uint64)))
    return found


def signatures(sets: list[np.ndarray], length: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of every coordinate, one row for each (non-empty) set.

    A dart is its time (upper half) and a part of its hash (lower half).
    """
    out = np.full((len(sets), length), UNSET)
    sizes = np.array([len(s) for s in sets])
    until = length * (np.log(length) + 2) / np.maximum(sizes, 1)
    open_rows = np.flatnonzero(sizes)
    while len(open_rows):  # again, for twice the time, where a coordinate has no dart yet
        region = np.concatenate([sets[i] for i in open_rows])
        row = np.repeat(open_rows, sizes[open_rows])
        time, nth = np.zeros(len(region)), 0
        while len(region):  # the next dart of every region that still has time left
            nth += 1
            dart = mixed(region + np.uint64(nth * 0xD1B54A32D192ED03 % 2**64))
            time -= np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            kept = time <= until[row]
            region, row, time, dart = region[kept], row[kept], time[kept], dart[kept]
            dart = mixed(dart)
            packed = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart >> np.uint64(32))
            place = row * length + ((dart & np.uint64(0xFFFFFFFF)) % np.uint64(length)).astype(np.int64)
            np.minimum.at(out.reshape(-1), place, packed)
        open_rows = open_rows[(out[open_rows] == UNSET).any(axis=1)]
        until[open_rows] *= 2
    return out


def band_keys(rows: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of each signature."""
    parts = rows.reshape(len(rows), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mixed(keys * np.uint64(31) + parts[:, :, i])
    return keys.view(np.int64)


def _signed(docs: DataFrame, key: str, text: str, weighted: bool) -> DataFrame:
    """Each document with ``node`` (a hash of its words), band keys and shingles."""

    @pandas_udf("node long, bands array<long>, elements binary")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = Hashes()
        for texts in batches:
            nodes: list[int | None] = []
            bands: list[np.ndarray] = []
            elements: list[bytes] = []
            for part in slices(texts, 1_000_000):
                words = [value.encode().split() for value in part]
                sets = [shingles(hashes.of(w), weighted) for w in words]
                bands.extend(band_keys(signatures(sets)))
                elements.extend((s >> np.uint64(32)).astype("<u4").tobytes() for s in sets)
                nodes.extend(np.uint64(xxhash.xxh3_64_intdigest(b" ".join(w))).view(np.int64) if w else None for w in words)
            yield pd.DataFrame({"node": pd.Series(nodes, dtype="Int64"), "bands": bands, "elements": elements})

    return docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), sign(F.col(text)).alias("signed")
    ).select("key", "text_hash", "signed.*")


def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Exact Jaccard similarity of two sorted sets of 32-bit hashes."""

    def compare(a: bytes, b: bytes) -> float:
        one, other = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        both = np.concatenate([one, other])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared / (len(both) - shared)

    return pd.Series([compare(a, b) for a, b in zip(left, right, strict=True)], dtype="float64")


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose shingles are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    size_a, size_b = F.length("of_a"), F.length("of_b")
    close = F.least(size_a, size_b) >= least * F.greatest(size_a, size_b)  # else they cannot be similar
    matched = pairs.join(other, "b").join(one, "a").where(close)
    return matched.where(pandas_udf(similarity, "double")("of_a", "of_b") >= least).select("a", "b")


def _led_pairs(members: DataFrame) -> DataFrame:
    """The leader of each band with every other text of it."""
    leaders = members.groupBy("band").agg(F.max("place").alias("leader"))
    others = members.join(leaders, "band").where("node <> leader.node")
    return others.select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct()


def _still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts (``node``, ``root``) of bands that hold more than one group."""
    placed = members.select("band", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(several, "band", "left_semi").select("node", "root").distinct()


def _rare_pairs(apart: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Texts of different groups that share a rare shingle and can still be similar.

    Each text orders its shingles from rare to common. Behind the first shingle that
    two similar texts share, both must have ``least / (1 + least)`` of the sum of
    their sizes left. Such a shingle is sought among those that a text has enough
    left behind. Members of the largest group around a shingle are not compared with
    each other.
    """

    @pandas_udf("array<long>")
    def listed(elements: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(e, "<u4").astype(np.int64) for e in elements])

    texts = apart.join(sets, "node").withColumn("size", F.length("elements") / 4)
    held = texts.select("node", "root", "size", F.explode(listed("elements")).alias("shingle"))
    times = held.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    by_rarity = Window.partitionBy("node").orderBy(F.desc("times"), "shingle")  # the last are the rarest
    ranked = held.join(times, "shingle").withColumn("left", F.row_number().over(by_rarity))
    # The partner has at least ``least`` of this text's shingles, and must fit the sum.
    rare = ranked.where(F.col("left") * (1 + least) >= least * (1 + least) * F.col("size") - 1e-6)
    rare = overwrite(rare.select("shingle", "node", "root", "size", "left"), work_path(apart.sparkSession, "rare"))

    groups = rare.groupBy("shingle", "root").agg(F.count("*").alias("members"))
    largest = groups.groupBy("shingle").agg(F.max(F.struct("members", "root")).alias("largest"), F.count("*").alias("groups"))
    sought = rare.join(largest.where("groups > 1"), "shingle").where("root <> largest.root")
    sought = sought.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "root", "size", "left")])
    enough = F.least("left", "left_a") * (1 + least) >= least * (F.col("size") + F.col("size_a")) - 1e-6
    pairs = sought.join(rare, "shingle").where((F.col("root") != F.col("root_a")) & enough)
    return pairs.select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    least: float = SIMILARITY,
    weighted: bool = False,
) -> DataFrame:
    """One row per document: ``key``, ``text_hash``, ``class_id``, ``class_size`` and ``first``.

    ``class_id`` is the smallest key of the class. ``first`` marks one document of
    each class; of repeated rows, each copy of it is marked.
    """
    spark = docs.sparkSession
    signed = overwrite(_signed(docs, key, text, weighted), work_path(spark, "signatures"))
    nodes = signed.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    common = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    reach = F.sum("size").over(Window.partitionBy("node"))  # over the bands of one text
    place = F.struct(reach.alias("reach"), F.xxhash64("node").alias("hash"), "node")
    members = banded.join(common, "band").select("band", "node", place.alias("place"))
    members = overwrite(members, work_path(spark, "bands"))
    # Only texts that share a band need their shingles; the others are put aside before the shuffle.
    sharing = members.select("node").distinct()
    compared = signed.where("node is not null").where(may_hold(sieve_of(sharing, "node"), F.col("node")))
    sets = compared.join(sharing, "node", "left_semi").groupBy("node").agg(F.first("elements").alias("elements"))
    sets = overwrite(sets, work_path(spark, "shingles"))

    roots = None
    links = overwrite(_verified(_led_pairs(members), sets, least), work_path(spark, "near"))
    if not links.isEmpty():
        roots = components(links)
    nobody = spark.createDataFrame([], "node long, root long")
    apart = overwrite(_still_apart(members, nobody if roots is None else roots), work_path(spark, "apart"))
    more = overwrite(_verified(_rare_pairs(apart, sets, least), sets, least), work_path(spark, "near"))
    if not more.isEmpty():
        roots = components(more if roots is None else more.union(roots.select("node", "root")))

    classes = signed.select("key", "text_hash", "node")
    if roots is not None:
        classes = classes.join(roots, "node", "left")
    else:
        classes = classes.withColumn("root", F.lit(None).cast("long"))
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    firsts = classes.where("root is not null").groupBy("root").agg(
        F.min(F.struct("key", "text_hash")).alias("head"), F.count("*").alias("class_size")
    )
    own = F.struct("key", "text_hash")
    return classes.join(firsts, "root", "left").select(
        F.col("key").alias(key),
        "text_hash",
        F.when(F.col("head").isNull(), F.col("key")).otherwise(F.col("head.key")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("head").isNull() | own.eqNullSafe(F.col("head"))).alias("first"),
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that come first in their class, each of them once.

    Rows whose key no duplicate has stay where they are; only the others are
    joined with their classes.
    """
    found = near_duplicates(docs, key, text, **options).groupBy(F.col(key).alias("__key"), F.col("text_hash").alias("__text"))
    found = found.agg(F.max("first").alias("first"), F.count("*").alias("times"))
    found = overwrite(found, work_path(docs.sparkSession, "first"))
    several = found.where("not first or times > 1").select(F.xxhash64("__key").alias("hash"))
    hashed = docs.withColumn("__text", F.xxhash64(text))
    hashed = hashed.withColumn("__several", may_hold(sieve_of(several, "hash"), F.xxhash64(key)))
    stays = found.where("first").select("__key", F.col("__text").alias("__hash"))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__text") == F.col("__hash"))
    unsure = hashed.where("__several").join(stays, same, "left_semi").dropDuplicates([key, "__text"])
    return hashed.where("not __several").select(*docs.columns).unionByName(unsure.select(*docs.columns))
