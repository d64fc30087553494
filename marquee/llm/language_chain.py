"""Label the language of every word with a linear-chain conditional random field.

A word speaks for a language by its beginning and end, the short letter groups
in it, and by itself (its place in a hashed lexicon). Learned transitions say how
likely a text stays in a language from one word to the next, so mixed-language
text gets a label for each word, and ambiguous words follow their neighbours.
Forward-backward gives each word's probability of each language.

Texts are labelled in chains of up to ``CHAIN`` words that cover all of them. The
model learns from a bounded sample of passages with a known language. As these
hold one language each, training chains join parts of several of them, which
shows the model how languages change within a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marquee.llm.texts import MOST_KEPT, mixed, passages, slices

WIDTH = 24  # letters; longer runs of letters count as several words
WORD = re.compile(r"[^\W\d_]{1,24}")
BUCKETS = 1 << 15
CHAIN = 64
PASSAGE, PASSAGES_EACH = 400, 2  # characters, and passages taken from a sampled document
MOST_SAMPLED = 600  # documents of each language that the model learns from
UNKNOWN = "und"


def features(words: list[str]) -> np.ndarray:
    """Hashed features of each word, one row each: affixes, letter groups and the word itself.

    Bucket 0 fills the places of letter groups that a shorter word does not have.
    """
    letters = np.array(words, f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH).astype(np.uint64)
    sizes = np.char.str_len(np.array(words, f"U{WIDTH}"))
    edged = np.zeros((len(words), WIDTH + 2), np.uint64)
    edged[:, 1:-1] = letters
    pairs = mixed(edged[:, :-1] * np.uint64(1 << 21) + edged[:, 1:])
    triples = mixed(pairs[:, :-1] + edged[:, 2:] * np.uint64(7))
    row = np.arange(len(words))
    last, whole = np.maximum(sizes - 1, 0), np.zeros(len(words), np.uint64)
    for column in range(WIDTH):
        whole = mixed(whole * np.uint64(31) + letters[:, column])
    fixed = np.stack([pairs[:, 0], triples[:, 0], pairs[row, sizes], triples[row, last], whole], axis=1)
    kinds = mixed(np.arange(1, fixed.shape[1] + 1, dtype=np.uint64))
    fixed = mixed(fixed ^ kinds) % np.uint64(BUCKETS - 1) + np.uint64(1)
    used = max(int(sizes.max(initial=1)) - 1, 1)
    inner = triples[:, :used] % np.uint64(BUCKETS - 1) + np.uint64(1)
    inner[np.arange(used) >= np.maximum(sizes - 1, 1)[:, None]] = 0
    return np.concatenate([fixed, inner], axis=1).astype(np.int32)


class Lexicon(dict):
    """Numbers words as they appear and keeps their scores, so that each is scored once."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        self.scores: np.ndarray | None = None

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@dataclass
class LanguageChain:
    """Languages, feature weights (bucket by language) and transition weights."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, lexicon: Lexicon) -> np.ndarray:
        """How much each word of the lexicon speaks for each language."""
        new, size = lexicon.new, len(self.languages)
        parts = [np.zeros((0, size), np.float32) if lexicon.scores is None else lexicon.scores]
        parts += [self.weights[features(new[i : i + 5000])].sum(axis=1) for i in range(0, len(new), 5000)]
        lexicon.scores, lexicon.new = np.concatenate(parts), []
        return lexicon.scores

    def posteriors(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each word's language, and of each pair of neighbours summed over all chains.

        ``scores`` is (chain, word, language); ``real`` is False behind a chain's end.
        """
        local = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2).copy()
        step, length = np.exp(self.moves), local.shape[0]
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            now = (ahead[t - 1] @ step) * local[t]
            ahead[t] = now / now.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(step)
        for t in range(length - 2, -1, -1):
            later = local[t + 1] * back[t + 1]
            before = later @ step.T
            both = real[:, t + 1]
            joint = (ahead[t] * before).sum(axis=1)
            pairs += step * ((ahead[t] / joint[:, None])[both].T @ later[both])
            back[t] = np.where(both[:, None], before / before.sum(axis=1, keepdims=True), 1)
        found = ahead * back
        return (found / found.sum(axis=2, keepdims=True)).transpose(1, 0, 2), pairs

    def label(self, texts: list[str], lexicon: Lexicon | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each language for every word, and the number of words of each text.

        A ``lexicon`` handed in again saves scoring its words once more.
        """
        lexicon = Lexicon() if lexicon is None else lexicon
        found = [lexicon.numbers(WORD.findall(text.lower())) for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        if not counts.sum():
            return np.zeros((0, len(self.languages))), counts
        ids, scores = np.concatenate(found), self.emissions(lexicon)
        chains = -(-counts // CHAIN)
        nth = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = np.repeat((np.cumsum(chains) - chains) * CHAIN, counts) + nth
        laid = np.full(chains.sum() * CHAIN, -1, np.int64)
        laid[place] = ids
        out = np.empty((len(laid), len(self.languages)), np.float32)
        for i in range(0, len(laid), 2048 * CHAIN):
            part = laid[i : i + 2048 * CHAIN].reshape(-1, CHAIN)
            real = part >= 0
            out[i : i + 2048 * CHAIN] = self.posteriors(
                np.where(real[:, :, None], scores[part], 0), real
            )[0].reshape(-1, len(self.languages))
        return out[place], counts

    def predict(self, texts: list[str], lexicon: Lexicon | None = None) -> tuple[list[str], np.ndarray]:
        """Each text's main language and its share of the words; ``und`` and 0 without letters or known languages."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares, counts = self.label(texts, lexicon)
        sums = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(counts)
        if len(filled):
            starts = (np.cumsum(counts) - counts)[filled]
            sums[filled] = np.add.reduceat(shares.astype(np.float64), starts) / counts[filled, None]
        lettered = np.array([any(map(str.isalpha, text)) for text in texts], bool)  # words may be number signs only
        sums[~lettered] = 0
        best = sums.argmax(axis=1)
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best, lettered & (counts > 0), strict=True)]
        return names, np.clip(sums[np.arange(len(texts)), best], 0, 1)


def learn(texts: list[str], languages: list[str], rounds: int = 250, batch: int = 96, seed: int = 3) -> LanguageChain:
    """Fit a chain to passages that hold one language each."""
    names = sorted(set(languages))
    model = LanguageChain(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names),) * 2, np.float32))
    lexicon = Lexicon()
    parts = [lexicon.numbers(WORD.findall(text.lower())) for text in texts]
    of = [[p for p, lang in zip(parts, languages, strict=True) if lang == name and len(p)] for name in names]
    spoken = [i for i, group in enumerate(of) if group]
    if not spoken:
        return model
    table = features(lexicon.new)
    draw = np.random.default_rng(seed)
    squares, move_squares = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    for _ in range(rounds):
        ids, truth = np.empty((batch, CHAIN), np.int64), np.empty((batch, CHAIN), np.int64)
        for row in range(batch):
            at = 0
            while at < CHAIN:
                language = int(draw.choice(spoken))
                group = of[language]
                part = group[draw.integers(len(group))]
                size = min(int(draw.integers(8, CHAIN)), CHAIN - at, len(part))
                start = draw.integers(len(part) - size + 1)
                ids[row, at : at + size] = part[start : start + size]
                truth[row, at : at + size] = language
                at += size
        seen = table[ids]
        found, pairs = model.posteriors(model.weights[seen].sum(axis=2), np.ones(ids.shape, bool))
        error = found - np.eye(len(names), dtype=np.float32)[truth]
        slope = np.zeros_like(model.weights)
        flat = seen.reshape(-1, seen.shape[2])
        for k in range(len(names)):
            each = np.repeat(error[:, :, k].ravel(), flat.shape[1])
            slope[:, k] = np.bincount(flat.ravel(), weights=each, minlength=BUCKETS) / batch
        slope += 1e-4 * model.weights
        slope[0] = 0
        moved = np.zeros_like(model.moves)
        np.add.at(moved, (truth[:, :-1], truth[:, 1:]), 1)
        move_slope = (pairs - moved) / batch
        squares += slope**2
        move_squares += move_slope**2
        model.weights -= 0.2 * slope / np.sqrt(squares)
        model.moves -= 0.1 * move_slope / np.sqrt(move_squares)
    return model


def train(labelled: DataFrame, text: str = "text", language: str = "lang", most_sampled: int = MOST_SAMPLED) -> LanguageChain:
    """Fit a chain to up to ``most_sampled`` different texts of each known language.

    Those with the lowest hashes are chosen, and two passages of each are brought
    together for learning. Copies of a text count once.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        text, language, F.xxhash64(text).alias("__hash")
    )
    place = F.row_number().over(Window.partitionBy(language).orderBy("__hash"))
    chosen = usable.select(language, "__hash").distinct().withColumn("__place", place).where(F.col("__place") <= most_sampled)
    # Small enough to broadcast whatever the input: most_sampled rows of each language.
    drawn = usable.join(F.broadcast(chosen.drop("__place")), [language, "__hash"])
    sample = passages(drawn, text, PASSAGE, PASSAGES_EACH, [language, "__hash"]).distinct().toPandas()
    sample = sample.sort_values([language, "passage"])
    return learn(sample["passage"].tolist(), sample[language].tolist())


def identify(docs: DataFrame, model: LanguageChain, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of words in that language.

    ``und`` marks texts that are null or hold no letter. Columns of these names are replaced.
    """

    @pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon()
        for texts in batches:
            names, scores = [], []
            for part in slices(texts):
                lexicon = lexicon if len(lexicon) < MOST_KEPT else Lexicon()
                found = model.predict(part, lexicon)
                names.extend(found[0])
                scores.extend(found[1])
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype="str"), "score": pd.Series(scores, dtype="float64")})

    found = "__language"
    return (
        docs.withColumn(found, identified(F.col(text)))
        .withColumns({name: F.col(f"{found}.{name}") for name in ("lang_pred", "score")})
        .drop(found)
    )
