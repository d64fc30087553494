"""Pack tokenized documents into training sequences by sum-of-squares placement.

A document longer than a sequence fills whole ones first; its rest is placed
online. Open sequences are grouped by fill level, and a level array counts them.
A piece of n tokens goes to the level that leaves the smallest sum of squared
counts, which keeps the open sequences varied, so that later pieces find a gap
that fits exactly. Only a level's count matters, so a placement costs the same
however many sequences are open.

When a task has read its documents, the pieces in its open sequences are laid end
to end and cut where a sequence is full. What remains is less than one sequence;
it is cut into sequences whose lengths are powers of two and need no padding.

Each task packs the documents it reads, without a shuffle and without knowing of
other tasks. A task that runs again gives the same sequences.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marquee.llm.texts import slices

SEQUENCE = 2048
END_OF_TEXT = 1
# How the vocabulary's byte-level merges split a text before they apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a ``tokenizer.json`` file, with its special tokens.

    Gives the ids that the ``tokenizers`` library gives, several times as fast.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {
        bytes(to_byte[c] for c in token): number
        for token, number in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TokenIds:
    """Token ids of texts, as unsigned 32-bit little-endian numbers."""

    def __init__(self, path: str) -> None:
        self.path, self.fast = path, load_tokenizer(path)

    def __call__(self, text: str) -> np.ndarray:
        try:
            ids = self.fast.encode(text, allowed_special="all")
        except ValueError:  # white space so long that the splitting pattern gives up
            ids = Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4")


class Packer:
    """Places pieces of documents; hands out each sequence once it is full.

    A piece is (document, start, ids); a finished sequence is a list of them.
    """

    def __init__(self, size: int = SEQUENCE) -> None:
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)  # open sequences by fill level
        self.open: dict[int, list[list]] = {}

    def level_for(self, length: int) -> int:
        """The level that a piece should join, 0 for a new sequence.

        Moving a sequence from level h to level h + n changes the sum of squared
        counts by 2 * (counts[h + n] - counts[h]) + 2. A full sequence is no
        longer counted, and a new one leaves no level behind.
        """
        room = self.size - length
        change = 2 * (self.counts[length : self.size + 1] - self.counts[: room + 1]) + 2
        change[room] -= 1  # leaves the array for good
        change[0] = 2 * self.counts[length] + 1 if length < self.size else 0
        usable = self.counts[: room + 1] > 0
        usable[0] = True
        return int(np.where(usable, change, np.iinfo(np.int64).max).argmin())

    def add(self, document, ids: np.ndarray) -> Iterator[list]:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [(document, start, ids[start : start + self.size])]
        length = len(ids) - whole
        if length == 0:
            return
        level = self.level_for(length)
        sequence = self.open[level].pop() if level else []
        if level:
            self.counts[level] -= 1
        sequence.append((document, whole, ids[whole:]))
        if level + length == self.size:
            yield sequence
        else:
            self.counts[level + length] += 1
            self.open.setdefault(level + length, []).append(sequence)

    def close(self) -> Iterator[list]:
        """Everything that is still open, in full sequences and a few short ones."""
        # Fullest first: most sequences then only take a little from the emptiest ones.
        rest = [s for level in sorted(self.open, reverse=True) for s in self.open[level]]
        left = int(sum(level * len(group) for level, group in self.open.items()))
        self.open, self.counts[:] = {}, 0
        pieces = iter([piece for sequence in rest for piece in sequence])
        held, sequence, filled = None, [], 0
        while left:
            target = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            while filled < target:
                document, start, ids = held or next(pieces)
                cut = min(len(ids), target - filled)
                sequence.append((document, start, ids[:cut]))
                held = (document, start + cut, ids[cut:]) if cut < len(ids) else None
                filled += cut
            yield sequence
            left -= target
            sequence, filled = [], 0


def pack(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id", size: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document: where it starts, its token ids and its place in a sequence.

    ``ids`` holds unsigned 32-bit little-endian numbers. Each document ends with
    the id 1; a null text counts as empty, so it has that id alone. The key is
    passed through, and may be null or repeat. The tokenizer file must be
    readable where tasks run.
    """
    kind = dict(docs.dtypes)[key]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token_ids, packer = TokenIds(tokenizer_path), Packer(size)
        next_id = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40

        def rows(sequences: Iterable[list]) -> Iterator[tuple]:
            nonlocal next_id
            for sequence in sequences:
                offset = 0
                for (name, tokens), start, ids in sequence:
                    yield name, start, len(ids), ids.tobytes(), tokens, next_id, offset
                    offset += len(ids)
                next_id += 1

        columns = [key, *(field.split()[0] for field in PIECES.split(", "))]
        for batch in batches:
            names = iter(batch[key].tolist())
            for part in slices(batch[text]):
                found: list[tuple] = []
                for value in part:
                    ids = np.concatenate([token_ids(value), np.array([END_OF_TEXT], "<u4")])
                    found.extend(rows(packer.add((next(names), len(ids)), ids)))
                yield pd.DataFrame(found, columns=columns)
        yield pd.DataFrame(list(rows(packer.close())), columns=columns)

    return docs.select(key, text).mapInPandas(packed, f"`{key}` {kind}, {PIECES}")
