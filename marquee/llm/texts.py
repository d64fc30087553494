"""Helpers for the operators that read text in Python, batch by batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What str.split() would also split on, words keep: they end at ASCII white space only.
MOST_KEPT = 400_000


def slices(texts: Iterable[str | None], most_chars: int = 2_000_000) -> Iterator[list[str]]:
    """``texts`` in order, null as empty, in lists of about ``most_chars`` characters.

    Bounds the memory of array work; a longer text gets a list of its own.
    """
    held, chars = [], 0
    for text in texts:
        text = text or ""
        if held and chars + len(text) > most_chars:
            yield held
            held, chars = [], 0
        held.append(text)
        chars += len(text)
    if held:
        yield held


class Hashes(dict):
    """64-bit hashes of byte strings, kept for words that come again.

    The same on every machine and in every run. Emptied when it grows too
    large, so memory stays bounded whatever the vocabulary.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def held_out(key: str) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def passages(docs: DataFrame, text: str, chars: int, count: int, keep: list[str]) -> DataFrame:
    """``count`` passages of up to ``chars`` characters from each text, as column ``passage``.

    Their places are spread over the whole text by a hash of it, so that a
    bounded sample of documents also has a bounded size.
    """
    room = F.greatest(F.length(text) - chars + 1, F.lit(1))
    starts = [F.pmod(F.xxhash64(F.col(text), F.lit(i)), room) + 1 for i in range(count)]
    cut = F.array_distinct(F.array(*[F.substring(F.col(text), start.cast("int"), chars) for start in starts]))
    return docs.select(*keep, F.explode(cut).alias("passage"))
