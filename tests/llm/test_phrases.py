"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

from marquee.llm import phrase_stripes


def plain_collocations(rows, least, kept):
    """The same result by counting all phrases in dictionaries."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        inside = Counter()
        for phrase, times in seen.items():
            if len(phrase) == 3 and times >= least:
                for part in (phrase[:2], phrase[1:]):
                    inside[part] = max(inside[part], times)
        scored = []
        for phrase, times in seen.items():
            if len(phrase) > 1 and times >= least and 100 * inside[phrase] < 50 * times:
                cuts = [(seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1_000_000 * times**2 // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -times, " ".join(phrase).encode(), left, right))
        for rank, (score, times, phrase, left, right) in enumerate(sorted(scored)[:kept], 1):
            found.append((lang, rank, phrase.decode(), -times, left, right, totals[lang], -score))
    return sorted(found)


def texts(draw):
    common = ["the", "Of", "river", "bank", "New", "York", "é", " x", "a\x00b", "日本"]
    for i in range(300):
        words = draw.choices(common, weights=range(10, 0, -1), k=draw.randint(0, 40))
        marks = draw.choices([" ", "  ", "\t", ", ", ".", "\n", "\r\n"], weights=[20, 2, 1, 2, 1, 1, 1], k=len(words))
        yield draw.choice(["en", "en", "de", None]), "".join(w + m for w, m in zip(words, marks)) + "new york city " * (i % 3)


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrase_stripes, "AT_ONCE", 500)  # so that stripes of several chunks are added up
    rows = [*texts(random.Random(3)), ("en", None), ("en", ""), ("fr", ",.;"), ("en", "deep sea " * 5000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, next int")
    found = phrase_stripes.collocations(docs, kept=40).collect()
    want = plain_collocations(rows, 10, 40)
    assert len(want) > 60
    assert sorted(map(tuple, found)) == want


def test_odd_tables_have_phrases_or_none(spark, odd_texts):
    assert phrase_stripes.collocations(odd_texts.limit(0), group="source").count() == 0
    rows = [(r["source"], r["text"]) for r in odd_texts.collect()]
    found = phrase_stripes.collocations(odd_texts, group="source", least=6).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 6, 2000)
