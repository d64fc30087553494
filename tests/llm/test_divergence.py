"""The comparison of sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

from marquee.llm import source_divergence


def plain_divergence(rows, least_docs, top):
    """The same result, term by term for every pair of sources."""
    docs, times = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for group, source, text in rows:
        found = [t.lower() if t.isascii() else re.sub("[A-Z]", lambda m: m.group().lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        docs[group or ""].update(set(found))
        times[group or ""][source or ""].update(found)

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    result = []
    for group, sources in times.items():
        kept = [t for t, n in docs[group].items() if n >= least_docs]
        whole = sum(sources.values(), Counter())

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // size for t in kept}

        of_source, usual = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for name, p in of_source.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), s.encode()) for s, q in of_source.items() if s != name]
            above = [(-apart(p[t], usual[t]), t.encode()) for t in kept if sources[name][t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                result += [(group, name, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(result)


def test_equals_term_by_term(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "AT_ONCE", 400)
    monkeypatch.setattr(source_divergence, "BLOCK", 16)
    monkeypatch.setattr(source_divergence, "SLICE", 7)  # so that levels are multiplied in many slices
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "aBcdeé" for b in "xYz漢"] + ["Ökonomie", "the"]
    rows = [
        (draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s2", "s3", "", None]),
         draw.choice([" ", "-", "7"]).join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randint(0, 60))))
        for _ in range(400)
    ]
    rows += [("en", "silent", None), ("fr", "s1", "few words"), ("fr", "s2", ""), ("it", "s1", "")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, value int")
    found = source_divergence.divergence(docs, top=4).collect()
    assert sorted(map(tuple, found)) == plain_divergence(rows, 10, 4)


def test_odd_tables(spark, odd_texts):
    rows = [(str(r["size"]) if r["size"] else None, r["source"], r["text"]) for r in odd_texts.collect()]
    found = source_divergence.divergence(odd_texts, group="size", least_docs=2).collect()
    assert sorted(map(tuple, found)) == plain_divergence(rows, 2, 10)
    assert source_divergence.divergence(odd_texts.limit(0), group="size").count() == 0
