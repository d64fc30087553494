"""Learned operators on made-up languages and junk: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from marquee.llm import byte_network, jobs, language_chain, ngram_rules
from marquee.llm.texts import Hashes

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["eux", "oi", "ç", "que"]}


def text_of(draw, language, words):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def chain():
    draw = random.Random(1)
    texts = [(text_of(draw, lang, 60), lang) for lang in SYLLABLES for _ in range(40)]
    return language_chain.learn([t for t, _ in texts], [lang for _, lang in texts], rounds=80)


def test_languages_of_whole_texts_and_of_mixed_ones(chain):
    draw = random.Random(2)
    truth = [lang for lang in SYLLABLES for _ in range(30)]
    names, scores = chain.predict([text_of(draw, lang, 30) for lang in truth])
    assert names == truth and (scores > 0.8).all()
    shares, counts = chain.label([text_of(draw, "aa", 100) + " " + text_of(draw, "bb", 100)])
    found = [chain.languages[i] for i in shares.argmax(axis=1)]
    assert counts.tolist() == [200]
    assert np.mean([a == b for a, b in zip(found, ["aa"] * 100 + ["bb"] * 100, strict=True)]) > 0.97


def test_posteriors_equal_a_sum_over_all_labellings(chain):
    scores = np.random.default_rng(0).normal(size=(1, 4, 3)).astype(np.float32)
    found, _ = chain.posteriors(scores, np.ones((1, 4), bool))
    total, expected = 0.0, np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(chain.moves[a, b] for a, b in zip(path, path[1:], strict=False)))
        total += weight
        for t, k in enumerate(path):
            expected[t, k] += weight
    assert np.allclose(found[0], expected / total, atol=1e-4)


def test_languages_of_odd_rows(spark, odd_texts, chain):
    rows = language_chain.identify(odd_texts, chain).collect()
    assert len(rows) == odd_texts.count()
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in rows)
    assert language_chain.identify(odd_texts.limit(0), chain).count() == 0


def test_network_tells_junk_from_prose_and_takes_odd_rows(spark, odd_texts):
    draw = random.Random(3)

    def good(n):
        return text_of(draw, draw.choice(list(SYLLABLES)), n)

    def junk(n):
        return " ".join(w + draw.choice(["###", "$$$"]) for w in good(n).split())

    texts = [good(60) for _ in range(150)] + [junk(60) for _ in range(150)]
    network = byte_network.learn(texts, [1] * 150 + [0] * 150, rounds=120)
    assert (network.score([good(n) for n in (20, 100, 900)]) > 0.7).all()
    assert (network.score([junk(n) for n in (20, 100, 900)]) < 0.3).all()
    scores = [r["score"] for r in byte_network.score_quality(odd_texts, network).collect()]
    assert len(scores) == odd_texts.count() and all(0 <= s <= 1 for s in scores)


def test_chunks_cover_every_byte():
    for size in (0, 1, 511, 512, 513, 960, 961, 5000):
        text = "".join(chr(33 + i % 90) for i in range(size))
        rows, counts = byte_network.chunks(["ab", text])
        last = rows[1:]
        assert counts[1] == len(last) and bytes(last[0]).rstrip(b"\0") == text.encode()[:512]
        assert size <= 512 or bytes(last[-1]) == text.encode()[-512:]


def test_ngram_rules_keep_text_like_the_trusted_one(spark, odd_texts):
    draw = random.Random(5)
    words = {True: [f"good{n}" for n in range(14)], False: [f"raw{n}" for n in range(14)]}
    rows = [(i, " ".join(draw.choices(words[i % 4 > 0], k=80)), i % 4 > 0 and i < 40) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean")
    kept = {r["doc_id"]: r["kept"] for r in ngram_rules.judge(docs, ngram_rules.log_ratios(docs)).collect()}
    assert kept == {i: i % 4 > 0 for i, _, _ in rows}
    odd = ngram_rules.judge(odd_texts, np.zeros(ngram_rules.BUCKETS)).collect()
    assert len(odd) == odd_texts.count() and all(r["base_failed"] == (r["n_words"] < 50 or r["n_repeat_words"] * 2 > r["n_words"]) for r in odd)


def test_plain_measures_of_a_text():
    zero = np.zeros(ngram_rules.BUCKETS)
    found = ngram_rules.measure("a b c a b c d\n x #\n x #\n\n", zero, Hashes())
    # 11 words; "a b c" and "c a b"-like windows: the first six words stand in a repeated one
    assert found[:5] == (11, 13, 2, 1, 6)


def test_all_documents_labelled_good_are_trusted(spark, tmp_path):
    ids = spark.range(21_000).withColumnRenamed("id", "doc_id")
    ids.selectExpr("doc_id", "concat('w', doc_id) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    ids.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    # Where all text is trusted, no n-gram speaks for or against a document.
    assert jobs.quality_rules(spark, str(tmp_path)).where("log_ratio != 0").count() == 0


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(language_chain, "learn", lambda texts, languages: (texts, languages))
    docs = spark.createDataFrame([(f"text {i % 5}", "aa") for i in range(2000)] + [("other", "bb")], "text string, lang string")
    texts, languages = language_chain.train(docs, most_sampled=3)
    assert languages == ["aa"] * 3 + ["bb"] and len(set(texts)) == 4
