"""Find the phrases of a corpus with stripes of next words.

Every prefix has a stripe, which counts the words that follow it. Tasks count
stripes over the texts they read; stripes of the same prefix are then added up
word by word. The sum gives all that a phrase is judged by: how often the prefix
occurs at all, how often each longer phrase occurs, and the most frequent phrase
that contains a shorter one.

Prefixes grow by one word at a time. A phrase can only be frequent if both phrases
one word shorter are, so texts are read again for the next length with a sieve
of the frequent phrases, which lets some others pass that the exact counts remove
later, but holds none of them back.

Long stripes are dealt by the next word over several parts, so no prefix, however
common, has to fit into one task.

Null and empty texts have no words. A null group counts as ``und``. Repeated rows
count each time. An empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.sieve import passes, sieve_of
from marquee.llm.vocabulary import Vocabulary, joined_hashes
from marquee.session import work_path
from marquee.sources.storage import overwrite

LEAST, LONGEST, KEPT = 10, 3, 2000
UNKNOWN = "und"
PARTS = 8  # that a stripe is dealt over
AT_ONCE = 2_000_000  # words that a task counts together
END = b"\n"  # stands after every piece of a text; no word can be equal to it
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
STRIPES = "grouping string, prefix string, part int, next array<string>, times array<long>"


def pieces(text: str) -> list[bytes]:
    """The words of a text in lower case (A to Z only), with ``END`` after each piece."""
    coded = text.encode().lower().translate(BREAKS).replace(END, b" \n ")
    return [*filter(None, coded.split(b" ")), END]


def _stripes_of(
    ids: np.ndarray, size: int, known: Vocabulary, hashes: np.ndarray, sieve: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count what follows each phrase of ``size`` words.

    Returns, sorted by prefix and part, a place where each longer phrase stands
    and how often it occurs; and where in these each stripe begins, with its part.
    """
    part = (hashes % np.uint64(PARTS)).astype(np.int64)
    by_part = np.empty(len(part), np.int64)  # new numbers, under which a part's words are neighbours
    by_part[np.argsort(part, kind="stable")] = np.arange(len(part))
    columns = [ids[i : len(ids) - size + i] for i in range(size + 1)]
    whole = np.logical_and.reduce([column != known[END] for column in columns[: size + (size > 1)]])
    at = np.flatnonzero(whole)
    if sieve is not None:
        for shift in (0, 1):
            at = at[passes(sieve, joined_hashes([hashes[columns[shift + i][at]] for i in range(size)]))]
    code = columns[0][at]
    for column in columns[1:size]:
        code = np.unique(code * len(known) + column[at], return_inverse=True)[1]
    following = columns[size][at]
    found, first, times = np.unique(code * len(known) + by_part[following], return_index=True, return_counts=True)
    stripe = found // len(known) * PARTS + part[following[first]]
    begins = np.flatnonzero(np.diff(stripe, prepend=-1))
    return at[first], times, begins, stripe[begins] % PARTS


def stripes(docs: DataFrame, text: str, group: str, size: int, sieve: np.ndarray | None = None) -> DataFrame:
    """What tasks count in the texts they read: columns ``STRIPES``, not added up yet."""

    def counted(held: dict[str, list[np.ndarray]], known: Vocabulary) -> Iterator[pa.RecordBatch]:
        words, hashes = known.words(), known.hashes()
        for name, arrays in held.items():
            ids = np.concatenate(arrays)
            at, times, begins, parts = _stripes_of(ids, size, known, hashes, sieve)
            for i in range(0, len(begins), 100_000):
                rows = slice(i, i + 100_000)
                low = begins[i]
                high = begins[i + 100_000] if i + 100_000 < len(begins) else len(at)
                offsets = pa.array(np.append(begins[rows], high) - low, pa.int32())
                prefix = [words.take(pa.array(ids[at[begins[rows]] + n])) for n in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(name, len(begins[rows])),
                        pc.binary_join_element_wise(*prefix, " ") if size > 1 else prefix[0],
                        pa.array(parts[rows], pa.int32()),
                        pa.ListArray.from_arrays(offsets, words.take(pa.array(ids[at[low:high] + size]))),
                        pa.ListArray.from_arrays(offsets, pa.array(times[low:high], pa.int64())),
                    ],
                    names=["grouping", "prefix", "part", "next", "times"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known, total = {}, Vocabulary({END: 0}), 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = known.numbers(pieces(value.as_py()))
                held.setdefault(name, []).append(ids)
                total += len(ids)
                if total >= AT_ONCE:
                    yield from counted(held, known)
                    held, known, total = {}, Vocabulary({END: 0}), 0
        yield from counted(held, known)

    name = F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("grouping")
    return docs.where(F.col(text).isNotNull()).select(name, F.col(text).alias("text")).mapInArrow(count, STRIPES)


def added_up(counted: DataFrame, least: int) -> DataFrame:
    """Stripes of the same prefix, added word by word: ``grouping``, ``prefix``, ``next``, ``times``.

    Only next words with at least ``least`` occurrences stay. Rows without a next
    word hold the total of one part of a prefix, over all that follows it.
    """
    dealt = counted.repartition("grouping", "prefix", "part")  # the one shuffle; both sums below keep to it
    keys = ["grouping", "prefix", "part"]
    entry = F.explode(F.arrays_zip("next", "times")).alias("entry")
    single = dealt.select(*keys, entry).select(*keys, "entry.next", "entry.times")
    sums = single.groupBy(*keys, "next").agg(F.sum("times").alias("times"))
    frequent = (F.col("times") >= least) & (F.col("next") != END.decode())
    nothing = F.lit(None).cast("string")
    both = F.explode(F.when(frequent, F.array("next", nothing)).otherwise(F.array(nothing))).alias("next")
    return sums.select(*keys, both, "times").groupBy(*keys, "next").agg(F.sum("times").alias("times")).drop("part")


def phrase_hashes(phrases: DataFrame) -> DataFrame:
    """``joined_hashes`` of the words of every phrase (all of the same length), as ``hash``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = Vocabulary()
            rows = np.array([known.numbers(phrase.encode().split(b" ")) for phrase in batch.column(0).to_pylist()])
            hashes = known.hashes()
            found = joined_hashes([hashes[column] for column in rows.T]) if len(rows) else hashes
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["hash"])

    return phrases.select("phrase").mapInArrow(hashed, "hash long")


def frequent_phrases(
    docs: DataFrame, text: str = "text", group: str = "lang", least: int = LEAST, longest: int = LONGEST
) -> tuple[DataFrame, DataFrame]:
    """All phrases with at least ``least`` occurrences in their group, and the words of each group.

    The first table has ``grouping``, ``phrase``, ``size`` (words) and ``times``.
    The second has ``grouping`` and ``n``.
    """
    spark = docs.sparkSession
    joined = F.concat_ws(" ", "prefix", "next").alias("phrase")
    known, sieve = [], None
    for size in range(1, longest):
        sums = overwrite(added_up(stripes(docs, text, group, size, sieve), least), work_path(spark, "stripes"))
        if size == 1:
            words = sums.where("next is null").groupBy("grouping", F.col("prefix").alias("phrase"))
            words = overwrite(words.agg(F.sum("times").alias("times")), work_path(spark, "words"))
            totals = words.groupBy("grouping").agg(F.sum("times").alias("n"))
            known.append(words.where(F.col("times") >= least).withColumn("size", F.lit(1)))
        longer = sums.where("next is not null").select("grouping", joined, "times", F.lit(size + 1).alias("size"))
        known.append(longer)
        if size + 1 < longest:
            sieve = sieve_of(phrase_hashes(longer), "hash")
    phrases = known[0]
    for frame in known[1:]:
        phrases = phrases.unionByName(frame)
    return phrases, totals


def cohesion(together: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * together ** 2 / (left * right))``, exact for counts of up to 15 digits."""
    wide = [count.cast("decimal(15,0)") for count in (together, left, right)]
    top = F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[0])
    return F.call_function("div", top, wide[1] * wide[2])


def collocations(
    docs: DataFrame,
    text: str = "text",
    group: str = "lang",
    least: int = LEAST,
    longest: int = LONGEST,
    kept: int = KEPT,
) -> DataFrame:
    """The ``kept`` phrases of each group whose words belong together most.

    A phrase of two words or more is cut in two where its parts hold together
    least; ``left_times`` and ``right_times`` are the occurrences of the parts. A
    phrase that mostly occurs inside one longer frequent phrase is left out.

    Columns: ``grouping``, ``rank``, ``phrase``, ``times``, ``left_times``,
    ``right_times``, ``n`` and ``score``.
    """
    phrases, totals = frequent_phrases(docs, text, group, least, longest)
    several = phrases.where("size > 1")
    words = F.split("phrase", " ")
    shorter = F.array(
        F.array_join(F.slice(words, 1, F.col("size") - 1), " "), F.array_join(F.slice(words, 2, F.col("size") - 1), " ")
    )
    inside = several.where("size > 2").select("grouping", F.explode(shorter).alias("phrase"), "times")
    inside = inside.groupBy("grouping", "phrase").agg(F.max("times").alias("longer"))
    free = several.join(inside, ["grouping", "phrase"], "left").where("longer is null or 100 * longer < 50 * times")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = free.select("grouping", "phrase", "times", "size", cut)
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " "))
    lefts = phrases.select("grouping", F.col("phrase").alias("left"), F.col("times").alias("left_times"))
    rights = phrases.select("grouping", F.col("phrase").alias("right"), F.col("times").alias("right_times"))
    scored = cuts.join(lefts, ["grouping", "left"]).join(rights, ["grouping", "right"])
    score = cohesion(F.col("times"), F.col("left_times"), F.col("right_times"))
    weakest = scored.groupBy("grouping", "phrase", "times").agg(
        F.min(F.struct(score.alias("score"), "cut", "left_times", "right_times")).alias("weakest")
    )
    best = Window.partitionBy("grouping").orderBy(F.desc("weakest.score"), F.desc("times"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kept)
    return ranked.join(totals, "grouping").select(
        "grouping", "rank", "phrase", "times", "weakest.left_times", "weakest.right_times", "n", "weakest.score"
    )
