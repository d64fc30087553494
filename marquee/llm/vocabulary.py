"""Words as consecutive numbers, so that tasks count them in arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from marquee.llm.texts import mixed


class Vocabulary(dict):
    """Numbers the words (bytes) of one task in the order in which they arrive."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def words(self) -> pa.Array:
        """The words in the order of their numbers."""
        return pa.array(list(self), pa.binary()).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))


def joined_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of words, given the hashes of the first words, the second ones, ..."""
    total = hashes[0]
    for following in hashes[1:]:
        total = mixed(total * np.uint64(3) + following)
    return mixed(total)
