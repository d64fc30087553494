"""Judge text quality with a small convolutional network over bytes.

The network reads UTF-8 bytes, so it needs no vocabulary and no language. A
document is covered by overlapping chunks. In each chunk, learned filters slide
over the bytes and keep their strongest response; a weighted sum of these gives
the chunk's evidence. The mean over all chunks becomes one probability.

Learning takes a bounded sample of labelled documents (``most_labelled`` of each
class, a few passages of each) and runs in numpy. Scoring runs in the tasks that
read the documents, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.texts import passages, slices

CHUNK = 512  # bytes that are pooled together
STRIDE = 448  # so that neighbours share 64 bytes
STEP = 4  # bytes between two places of a filter, which covers two steps
BYTE_SIZE, FILTERS = 8, 32
MOST_LABELLED = 2000


def chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all chunks (rows of ``CHUNK``) and the number of chunks of each text.

    The last chunk of a text ends with it. Short texts are padded with zeros;
    an empty one still has one chunk.
    """
    coded = [text.encode() for text in texts]
    sizes = np.array([len(c) for c in coded])
    buffer = np.frombuffer(b"".join(c.ljust(CHUNK, b"\0") for c in coded), np.uint8)
    room = np.maximum(sizes, CHUNK)
    counts = -(-(room - CHUNK) // STRIDE) + 1
    first = np.cumsum(room) - room
    which = np.repeat(np.arange(len(coded)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = first[which] + np.minimum(nth * STRIDE, room[which] - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(buffer, CHUNK)[starts], counts


@dataclass
class ByteNetwork:
    """Weights: byte vectors, filters (first and second step), their votes, and biases."""

    vectors: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    votes: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 11) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        wide = STEP * BYTE_SIZE
        return cls(
            draw.normal(0, 1, (256, BYTE_SIZE)).astype(np.float32),
            draw.normal(0, (2 * wide) ** -0.5, (2, wide, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            draw.normal(0, 0.1, FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        )

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Steps of each chunk as vectors, and every filter's response at every place."""
        steps = self.vectors[rows].reshape(len(rows), CHUNK // STEP, STEP * BYTE_SIZE)
        return steps, (steps @ self.filters[0])[:, :-1] + (steps @ self.filters[1])[:, 1:]

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each chunk."""
        out = np.empty(len(rows), np.float32)
        for i in range(0, len(rows), 128):
            pooled = self.respond(rows[i : i + 128])[1].max(axis=1) + self.shift
            out[i : i + 128] = np.maximum(pooled, 0) @ self.votes + self.bias
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good."""
        rows, counts = chunks(texts)
        starts = np.cumsum(counts) - counts
        mean = np.add.reduceat(self.evidence(rows).astype(np.float64), starts) / counts
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))

    def gradients(self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Of the weighted log loss, in the order of the fields."""
        steps, response = self.respond(rows)
        at = response.argmax(axis=1)
        pooled = np.take_along_axis(response, at[:, None], 1)[:, 0] + self.shift
        active = np.maximum(pooled, 0)
        error = ((1 / (1 + np.exp(-np.clip(active @ self.votes + self.bias, -30, 30))) - labels) * weights).astype(np.float32)
        back = error[:, None] * self.votes * (pooled > 0)
        chunk = np.arange(len(rows))[:, None]
        to_filters = np.stack([np.einsum("mf,mfk->kf", back, steps[chunk, at + i], optimize=True) for i in (0, 1)])
        to_vectors = np.zeros_like(self.vectors)
        for i in (0, 1):
            seen = rows.reshape(len(rows), -1, STEP)[chunk, at + i]
            np.add.at(to_vectors, seen, (back[:, :, None] * self.filters[i].T).reshape(*seen.shape, BYTE_SIZE))
        return [to_vectors, to_filters, back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]


def learn(texts: list[str], labels: list[int], rounds: int = 600, batch: int = 192, seed: int = 5) -> ByteNetwork:
    """Fit a network to passages labelled 1 (good) or 0; both classes weigh the same."""
    network = ByteNetwork.fresh()
    if len(set(labels)) < 2:
        share = (sum(labels) + 1) / (len(labels) + 2)
        network.votes[:] = 0
        network.bias[:] = np.log(share / (1 - share))
        return network
    draw = np.random.default_rng(seed)
    rows, counts = chunks(texts)
    label = np.repeat(np.asarray(labels, np.float32), counts)
    classes = [np.flatnonzero(label == c) for c in (0, 1)]
    fields = [network.vectors, network.filters, network.shift, network.votes, network.bias]
    first, second = [np.zeros_like(f) for f in fields], [np.zeros_like(f) for f in fields]
    for n in range(1, rounds + 1):
        pick = np.concatenate([draw.choice(c, batch // 2) for c in classes])
        rate = 0.01 * (1 - n / (rounds + 1)) + 0.0005
        even = np.full(len(pick), 1 / len(pick), np.float32)
        # Half of the passages are cut short, as short texts must be judged too.
        kept = np.where(draw.random(len(pick)) < 0.5, CHUNK, draw.integers(16, CHUNK, len(pick)))
        seen = np.where(np.arange(CHUNK) < kept[:, None], rows[pick], 0)
        for field, step, m, v in zip(fields, network.gradients(seen, label[pick], even), first, second, strict=True):
            m += 0.1 * (step - m)
            v += 0.01 * (step * step - v)
            field -= rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-6)
    return network


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "label",
    good_share: float = 0.5,
    most_labelled: int = MOST_LABELLED,
) -> ByteNetwork:
    """Fit a network to labelled documents.

    ``labelled`` should hold about ``most_labelled`` documents of each class at
    most; eight short passages of each are brought together for learning. As
    both classes weigh the same there, ``good_share`` says how common good
    documents are outside the sample; it decides where a text shows little.
    """
    taken = passages(labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()), text, CHUNK, 8, [label])
    sample = taken.orderBy(F.xxhash64("passage"), "passage").limit(16 * most_labelled).toPandas()
    network = learn(sample["passage"].tolist(), sample[label].astype(int).tolist())
    share = min(max(good_share, 0.01), 0.99)
    network.bias += np.log(share / (1 - share))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good (column ``into`` is replaced).

    A null text counts as empty. Every byte of every text is read.
    """

    @pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [network.score(part) for part in slices(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn(into, scored(F.col(text)))
