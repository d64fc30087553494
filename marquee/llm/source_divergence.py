"""Compare the vocabularies of sources with exact joint tables of count levels.

Each term's share of a source is a whole number that depends only on how often the
term occurs there (its count level) and on the size of the source. How far two
sources are apart is a sum over all terms, but equal pairs of levels add equal
amounts. So it is enough to know how many terms have one level in the first source
and another in the second.

All these joint tables come from one matrix product. Each pair of source and level
is a column that holds 1 for the terms with that level, level 0 included. The
columns multiplied by their transpose count the terms of every pair of levels of
every pair of sources. Terms are dealt over blocks, whose products add up. A block
multiplies a bounded slice of columns at a time, in single precision, which is
exact for these small whole numbers.

Texts, groups and sources that are null count as empty strings. Repeated rows count
each time. An empty table gives no rows; a source without terms is still compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vocabulary import Vocabulary
from marquee.session import work_path
from marquee.sources.storage import overwrite

LEAST_DOCS, TOP = 10, 10
UNIT = 1_000_000_000  # shares are counted in parts of this
AT_ONCE = 2_000_000  # words that a task counts together
BLOCK = 2048  # terms multiplied together, about
SLICE = 2048  # columns multiplied at a time
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
TO_TERMS = bytes.maketrans(NOT_LETTERS, b" " * len(NOT_LETTERS))
COUNTED = "grouping string, term string, source array<string>, times array<long>, docs array<long>"


def terms(text: str) -> list[bytes]:
    """Runs of letters A to Z, in lower case, and of characters beyond ASCII."""
    return text.encode().lower().translate(TO_TERMS).split()


def _counted(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by source, as tasks count them (``COUNTED``)."""

    def emit(held: dict[str, list], known: Vocabulary) -> Iterator[pa.RecordBatch]:
        words, most = known.words(), max(len(known), 1)
        for name, texts in held.items():
            sources = Vocabulary()
            origin = sources.numbers([source.encode() for source, _ in texts])
            if not sum(len(ids) for _, ids in texts):
                continue
            ids = np.concatenate([ids for _, ids in texts])
            doc = np.repeat(np.arange(len(texts)), [len(ids) for _, ids in texts])
            in_doc, times = np.unique(doc * most + ids, return_counts=True)
            key = in_doc % most * len(sources) + origin[in_doc // most]  # a term's sources are neighbours
            found, which = np.unique(key, return_inverse=True)
            occurrences = np.bincount(which, times).astype(np.int64)
            spread = np.bincount(which)
            begins = np.flatnonzero(np.diff(found // len(sources), prepend=-1))
            offsets = pa.array(np.append(begins, len(found)), pa.int32())
            batch = pa.RecordBatch.from_arrays(
                [
                    pa.repeat(name, len(begins)),
                    words.take(pa.array(found[begins] // len(sources))),
                    pa.ListArray.from_arrays(offsets, sources.words().take(pa.array(found % len(sources)))),
                    pa.ListArray.from_arrays(offsets, pa.array(occurrences)),
                    pa.ListArray.from_arrays(offsets, pa.array(spread)),
                ],
                names=["grouping", "term", "source", "times", "docs"],
            )
            yield from (batch.slice(i, 100_000) for i in range(0, len(begins), 100_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known, total = {}, Vocabulary(), 0
        for batch in batches:
            names, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name, source, value in zip(names, sources, batch.column(2), strict=True):
                ids = known.numbers(terms(value.as_py()))
                held.setdefault(name, []).append((source, ids))
                total += len(ids)
                if total >= AT_ONCE:
                    yield from emit(held, known)
                    held, known, total = {}, Vocabulary(), 0
        yield from emit(held, known)

    return docs.where("text <> ''").select("grouping", "source", "text").mapInArrow(count, COUNTED)


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """How often each source uses each term that at least ``least_docs`` documents of its group hold."""
    dealt = _counted(docs).repartition("grouping", "term")  # the one shuffle of the counts
    entry = F.explode(F.arrays_zip("source", "times", "docs")).alias("entry")
    single = dealt.select("grouping", "term", entry).select("grouping", "term", "entry.*")
    sums = single.groupBy("grouping", "term", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    in_group = F.sum("docs").over(Window.partitionBy("grouping", "term"))  # one row for each source
    return sums.withColumn("docs", in_group).where(F.col("docs") >= least_docs).drop("docs")


def share(times: Column, all_times: Column, all_terms: Column) -> Column:
    """``1 + floor(UNIT * (times + 2) / (all_times + 2 * all_terms))``, exact."""
    wide = [value.cast("decimal(20,0)") for value in (times, all_times, all_terms)]
    top = F.lit(UNIT).cast("decimal(10,0)") * (wide[0] + 2)
    return F.lit(1) + F.call_function("div", top, wide[1] + 2 * wide[2])


def distance(p: Column, q: Column) -> Column:
    """``floor((p - q) ** 2 / (p + q))`` of two shares."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _products(cells: pd.DataFrame) -> pd.DataFrame:
    """Summed distances of all pairs of sources over the terms of one block.

    ``cells`` has ``term``, ``source`` and ``share``, plus one row for each source
    with a null term, whose share is that of the terms the source does not use.
    """
    none = cells[cells["term"].isna()].sort_values("source")
    used = cells[cells["term"].notna()]
    names = none["source"].tolist()
    source = np.searchsorted(np.array(names, object), used["source"].to_numpy(object))
    term, count = pd.factorize(used["term"])[0], used["term"].nunique()
    # Columns: first level 0 of every source, then the levels that occur.
    levels = np.stack([source, used["share"].to_numpy(np.int64)])
    columns, level = np.unique(levels, axis=1, return_inverse=True)
    of_source = np.concatenate([np.arange(len(names)), columns[0]])
    shares = np.concatenate([none["share"].to_numpy(np.int64), columns[1]])
    level = level.ravel() + len(names)

    def ones(first: int) -> np.ndarray:
        """The indicators of the columns from ``first`` on, one row for each term."""
        matrix = np.zeros((count, min(SLICE, len(shares) - first)), np.float32)
        empty = max(min(len(names) - first, SLICE), 0)
        matrix[:, :empty] = 1
        absent = (source >= first) & (source < first + empty)
        matrix[term[absent], source[absent] - first] = 0
        inside = (level >= first) & (level < first + SLICE)
        matrix[term[inside], level[inside] - first] = 1
        return matrix

    total = np.zeros((len(names), len(names)), np.int64)
    for i in range(0, len(shares), SLICE):
        left = ones(i)
        for j in range(0, i + 1, SLICE):
            joint = left.T @ (left if i == j else ones(j))
            a, b = np.nonzero(joint)
            p, q = shares[i + a], shares[j + b]
            price = joint[a, b].astype(np.int64) * ((p - q) ** 2 // (p + q))
            np.add.at(total, (of_source[i + a], of_source[j + b]), price)
            if i != j:
                np.add.at(total, (of_source[j + b], of_source[i + a]), price)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    names = np.array(names, object)
    return pd.DataFrame({"source": names[a], "item": names[b], "value": total[a, b]})


def divergence(
    docs: DataFrame,
    text: str = "text",
    group: str = "lang",
    source: str = "source",
    least_docs: int = LEAST_DOCS,
    top: int = TOP,
) -> DataFrame:
    """How far the sources of each group are apart, and by which terms each stands out.

    Part ``pair`` lists every other source of the group with the summed distance
    over all kept terms. Part ``term`` lists the ``top`` terms that a source uses
    more than its group does. Columns: ``grouping``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``.
    """
    spark = docs.sparkSession
    filled = {name: F.coalesce(F.col(column).cast("string"), F.lit("")) for name, column in (("grouping", group), ("source", source), ("text", text))}
    read = docs.select(*[column.alias(name) for name, column in filled.items()])
    counts = overwrite(kept_terms(read, least_docs), work_path(spark, "term-counts"))
    of_group = counts.groupBy("grouping", "term").agg(F.sum("times").alias("times"))
    sizes = of_group.groupBy("grouping").agg(F.count("*").alias("terms"), F.sum("times").alias("group_times"))
    of_source = counts.groupBy("grouping", "source").agg(F.sum("times").alias("source_times"))
    sources = read.select("grouping", "source").distinct().join(sizes, "grouping", "left")
    sources = sources.join(of_source, ["grouping", "source"], "left").fillna(0)
    sources = overwrite(sources, work_path(spark, "sources"))  # one row for each source of each group

    shares = counts.join(sources, ["grouping", "source"]).withColumn("share", share(F.col("times"), F.col("source_times"), F.col("terms")))
    blocks = F.ceil(F.col("terms") / BLOCK)
    cells = shares.select("grouping", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term", "source", "share")
    unused = sources.where("terms > 0").select(
        "grouping",
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
        F.lit(None).cast("string").alias("term"),
        "source",
        share(F.lit(0), F.col("source_times"), F.col("terms")).alias("share"),
    )

    def multiply(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return _products(block).assign(grouping=key[0])

    products = cells.unionByName(unused).groupBy("grouping", "block").applyInPandas(
        multiply, "source string, item string, value long, grouping string"
    )
    apart = products.groupBy("grouping", "source", "item").agg(F.sum("value").alias("value"))
    others = sources.select("grouping", F.col("source").alias("item"))
    pairs = sources.select("grouping", "source").join(others, "grouping").where("source <> item")
    pairs = pairs.join(apart, ["grouping", "source", "item"], "left").fillna(0, ["value"])

    usual = of_group.join(sizes, "grouping").select(
        "grouping", "term", share(F.col("times"), F.col("group_times"), F.col("terms")).alias("usual")
    )
    above = shares.join(usual, ["grouping", "term"]).where("share > usual")
    above = above.select("grouping", "source", F.col("term").alias("item"), distance(F.col("share"), F.col("usual")).alias("value"))

    order = Window.partitionBy("grouping", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    standing_out = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    columns = ["grouping", "source", "part", "item", "value", "rank"]
    return ranked.select(*columns).unionByName(standing_out.withColumn("part", F.lit("term")).select(*columns))
