"""Score texts for toxicity with a learned lexicon of weighted words.

Texts are folded first: look-alike letters of other scripts, digits that stand for
letters, accents and invisible characters all become plain letters. The lexicon
holds beginnings of words, so it also knows inflected and newly coined forms, and
an automaton finds all of them in one pass over a text. A text's evidence is the sum
of the weights found, for its length. Exception phrases, in which a word is
harmless, hide what is found inside them.

Everything is learned from labelled documents: tasks count in how many toxic and
clean documents each word beginning occurs; those that lean clearly towards toxic
ones enter the lexicon. Phrases around them that stay clean become exceptions. A
logistic curve then turns evidence into a probability.

Null and empty texts have no evidence and score like a clean text. Without labels of
both classes the lexicon is empty. Repeated rows count each time.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.session import work_path
from marquee.sources.storage import overwrite

MOST_LABELLED = 20_000  # labelled documents of each class that are read for learning
MOST_TERMS = 20_000  # of the lexicon, and of the exceptions
SHORTEST, LONGEST = 3, 10  # letters of a word beginning
LEAST_TOXIC, LEAST_CLEAN = 3, 3  # documents behind a word beginning, and behind an exception
WORD = re.compile(r"[^\W\d_]+")

# Digits and signs that are read as letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "ӏ": "l", "һ": "h",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x", "γ": "y", "ω": "w", "ı": "i", "ł": "l", "ø": "o", "đ": "d", "ɡ": "g",
}
# Characters without width, and accents that stand apart from their letter.
UNSEEN = ["­", "​", "‌", "‍", "⁠", "﻿", *map(chr, range(0x300, 0x370))]
FOLDS = str.maketrans({**SUBSTITUTES, **HOMOGLYPHS, **dict.fromkeys(UNSEEN)})


def folded(text: str | None) -> list[str]:
    """The words of a text in plain small letters."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return WORD.findall(text.translate(FOLDS))


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that excuse them, and the curve from evidence to probability."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 0.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds word beginnings after a space, and exceptions between spaces."""
        found = ahocorasick.Automaton()
        for start, weight in self.weights.items():
            found.add_word(f" {start}", (len(start) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found

    def hits(self, words: list[str], automaton: ahocorasick.Automaton) -> dict[int, float]:
        """The greatest weight found at each word, by its place in the joined text, outside of exceptions."""
        if not words or not len(automaton):
            return {}
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        for start, end in excused:
            for place in [p for p in found if start <= p < end]:
                del found[place]
        return found

    def evidence(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """The weights found for each thousand words, on a logarithmic scale."""
        words = folded(text)
        return float(np.log1p(1000 * sum(self.hits(words, automaton).values()) / (len(words) + 50)))


def _sample(labelled: DataFrame, text: str, label: str) -> DataFrame:
    """The labelled texts, written down, as learning reads them several times."""
    known = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    return overwrite(known, work_path(labelled.sparkSession, "labelled"))


def _document_counts(sample: DataFrame, items) -> DataFrame:
    """In how many toxic and clean documents each of ``items(text)`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}

        def rows() -> pa.RecordBatch:
            names = list(seen[0].keys() | seen[1].keys())
            columns = [pa.array(names, pa.string()), *(pa.array([seen[c][n] for n in names], pa.int64()) for c in (1, 0))]
            return pa.RecordBatch.from_arrays(columns, names=["item", "toxic", "clean"])

        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                seen[toxic].update(items(value.as_py()))
                if len(seen[0]) + len(seen[1]) > 500_000:
                    yield rows()
                    seen = {0: Counter(), 1: Counter()}
        yield rows()

    counted = sample.select("text", "toxic").mapInArrow(count, "item string, toxic long, clean long")
    return counted.groupBy("item").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def word_beginnings(text: str | None) -> set[str]:
    """The first letters of each word, of every length that the lexicon may hold."""
    return {word[:n] for word in set(folded(text)) for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def chosen(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Weights of the word beginnings that tell toxic documents from clean ones.

    ``counts`` has one row for each beginning (``item``): its numbers of ``toxic`` and
    ``clean`` documents, out of as many in all, and how much these tell (``gain``).
    Where one beginning contains another, only the more telling one stays; of
    equals, the longer.
    """
    weight = np.log((counts["toxic"] + 0.5) / (toxic + 1)) - np.log((counts["clean"] + 0.5) / (clean + 1))
    weights = dict(zip(counts["item"], weight, strict=True))
    gains = dict(zip(counts["item"], counts["gain"].round(6), strict=True))
    result: dict[str, float] = {}
    begun: set[str] = set()  # everything that a chosen one begins with
    for item in sorted(weights, key=lambda i: (-gains[i], -len(i), i)):
        parts = {item[:n] for n in range(SHORTEST, len(item) + 1)}
        if item not in begun and not parts & result.keys():
            result[item] = float(weights[item])
            begun |= parts
    return result


def fitted_curve(evidence: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve with the least loss, slightly held towards zero."""
    rows, held = np.stack([evidence, np.ones(len(evidence))]), np.diag([1e-2, 1e-4])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ rows, -30, 30)))
        slope = rows @ (times * (toxic - chance)) - held @ curve
        step = np.linalg.solve((rows * (times * chance * (1 - chance))) @ rows.T + held, slope)
        curve += np.clip(step, -2, 2)
    return float(curve[0]), float(curve[1])


def learn(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Lexicon:
    """The lexicon that tells labelled documents apart.

    Rows whose ``label`` is neither 0 nor 1 are not used. ``labelled`` should hold
    ``MOST_LABELLED`` documents of each class at most.
    """
    sample = _sample(labelled, text, label)
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 1) / (toxic + clean + 2)
        return Lexicon({}, offset=float(np.log(share / (1 - share))) if sizes else -3.0)

    counts = _document_counts(sample, word_beginnings)
    tested = counts.count()
    # How much likelier the counts are if toxic documents use the word more: a test among so many must be strict.
    share = toxic / (toxic + clean)
    both = F.col("toxic") + F.col("clean")
    gain = F.col("toxic") * F.log(F.col("toxic") / both / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both / (1 - share))
    ).otherwise(0)
    leaning = counts.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") > share * both))
    telling = leaning.withColumn("gain", gain).where(F.col("gain") > float(np.log(tested + 1)))
    telling = telling.orderBy(F.desc("gain"), "item").limit(MOST_TERMS)
    lexicon = Lexicon(chosen(telling.toPandas(), toxic, clean))

    def surroundings(value: str | None) -> set[str]:
        """Each word found, with the word before or behind it."""
        words = folded(value)
        begins = np.cumsum([0, *(len(word) + 1 for word in words)])
        near = set()
        for place in lexicon.hits(words, automaton()):
            i = int(np.searchsorted(begins, place))
            near.update(" ".join(words[j : j + 2]) for j in (i - 1, i) if 0 <= j < len(words) - 1)
        return near

    built: list[ahocorasick.Automaton] = []

    def automaton() -> ahocorasick.Automaton:
        """Built once in each worker."""
        if not built:
            built.append(lexicon.automaton())
        return built[0]

    around = _document_counts(sample, surroundings).where((F.col("clean") >= LEAST_CLEAN) & (F.col("clean") > 20 * F.col("toxic")))
    exceptions = [row["item"] for row in around.orderBy(F.desc("clean"), "item").limit(MOST_TERMS).collect()]
    lexicon = Lexicon(lexicon.weights, exceptions)

    measured = with_evidence(sample, lexicon, "text", "evidence").groupBy(F.round("evidence", 2).alias("evidence"), "toxic").count()
    points = measured.toPandas()  # at most a few thousand different values
    slope, offset = fitted_curve(*(points[name].to_numpy(float) for name in ("evidence", "toxic", "count")))
    return Lexicon(lexicon.weights, exceptions, slope, offset)


def with_evidence(docs: DataFrame, lexicon: Lexicon, text: str, into: str) -> DataFrame:
    """``docs`` with the evidence of each whole text."""

    @pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([lexicon.evidence(value, automaton) for value in texts], dtype="float64")

    return docs.withColumn(into, measure(F.col(text)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic (column ``into`` is replaced)."""
    log_odds = F.lit(lexicon.slope) * F.col(into) + F.lit(lexicon.offset)
    return with_evidence(docs, lexicon, text, into).withColumn(into, 1 / (1 + F.exp(-log_odds)))
