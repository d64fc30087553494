"""Keep documents whose n-grams look like trusted text rather than the raw corpus.

Single tokens and pairs of tokens are hashed into a fixed number of buckets.
Two multinomials are counted over the buckets: one over trusted documents, one
over the whole corpus. A document's score is the mean log-likelihood ratio of its
n-grams, so long and short documents compare. Every document above a fixed
threshold stays; nothing is drawn at random.

Plain measures of each text (length, symbols, repeated lines and words) come from
the same pass over it, and texts that are too short or mostly repeat themselves
fail whatever their score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.texts import Hashes, mixed, slices

BUCKETS = 1 << 16
THRESHOLD = -0.5  # least mean log-likelihood ratio of a document that stays
LEAST_WORDS, MOST_REPEATED = 50, 0.5
TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
SPACE, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def ngram_buckets(text: str, hashes: Hashes) -> np.ndarray:
    """The bucket of every token and every pair of neighbouring tokens."""
    tokens = hashes.of(TOKEN.findall(text.lower().encode()))
    pairs = mixed(tokens[:-1] * np.uint64(3) + tokens[1:])
    return (np.concatenate([tokens, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, text: str = "text", trusted: str = "trusted") -> np.ndarray:
    """Log-likelihood ratio of each bucket: trusted documents against all of them.

    Tasks count what they read and return one row per bucket, so the result is
    as small for any corpus. Without trusted documents all ratios are 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, raw, good = Hashes(), np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value, is_trusted in zip(batch[text], batch[trusted], strict=True):
                if value:
                    seen = np.bincount(ngram_buckets(value, hashes), minlength=BUCKETS)
                    raw += seen
                    if is_trusted:
                        good += seen
        found = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": found, "raw": raw[found], "good": good[found]})

    counted = docs.select(text, trusted).mapInPandas(count, "bucket int, raw long, good long")
    sums = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[sums["bucket"]], good[sums["bucket"]] = sums["raw"], sums["good"]
    if not good.any():
        return np.zeros(BUCKETS)
    # Each count grows by the mean of its corpus, so small and large ones compare.
    return np.log(good / good.mean() + 1) - np.log(raw / raw.mean() + 1)


def measure(text: str, ratios: np.ndarray, hashes: Hashes) -> tuple[int, int, int, int, int, float]:
    """The values of ``MEASURES`` for one text."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    buckets = ngram_buckets(text, hashes)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        float(ratios[buckets].mean()) if len(buckets) else 0.0,
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of three words that occurs twice or more."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def judge(docs: DataFrame, ratios: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the measures of each text, ``base_failed`` and ``kept``.

    A null text counts as empty, and fails. Columns of these names are replaced.
    """

    @pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = Hashes()
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([measure(value, ratios, hashes) for part in slices(texts) for value in part], columns=names)

    found = "__measures"
    added = {name: F.col(f"{found}.{name}") for name in (field.split()[0] for field in MEASURES.split(", "))}
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        docs.withColumn(found, measured(F.col(text)))
        .withColumns(added)
        .drop(found)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
    )
