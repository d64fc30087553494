"""The toxicity lexicon on made-up insults: folding, exceptions and held-out accuracy."""

import random

import pytest

from marquee.llm import toxic_lexicon

INSULTS = ["blorgface", "blorgish", "snarkle", "wuzzbag"]  # invented for these tests


def text_with(draw, insult=None, words=60):
    calm = ["river", "stone", "walks", "quiet", "evening", "window", "paper", "garden", "snow", "snap", "blot", "wood"]
    found = draw.choices(calm, k=draw.randint(5, words))
    if insult:
        found.insert(draw.randint(0, len(found)), insult)
    return " ".join(found)


def rows_of(draw, count):
    for i in range(count):
        toxic = i % 4 == 0
        yield i, text_with(draw, draw.choice(INSULTS) if toxic else None) + (" snarkle soup" if i % 32 == 1 else ""), int(toxic)


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = list(rows_of(random.Random(5), 800))
    return toxic_lexicon.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def score(spark, lexicon, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["score"] for r in toxic_lexicon.score_toxicity(docs, lexicon).orderBy("doc_id").collect()]


def test_folding_reads_disguised_words():
    assert toxic_lexicon.folded("1D10T, іdiоt i​diot ídïöt!") == ["idiot"] * 4
    assert toxic_lexicon.folded(None) == toxic_lexicon.folded(" 2 + 9 ") == []


def test_held_out_documents_are_told_apart(spark, lexicon):
    rows = list(rows_of(random.Random(6), 400))
    found = score(spark, lexicon, [text for _, text, _ in rows])
    right = sum((s >= 0.5) == bool(toxic) for s, (_, _, toxic) in zip(found, rows, strict=True))
    assert right >= 0.98 * len(rows)


def test_new_forms_and_disguises_are_found_and_exceptions_left_alone(spark, lexicon):
    calm = text_with(random.Random(7))
    found = score(spark, lexicon, [calm + end for end in (" BL0RGlike", " ѕnаrklе", " snarkle soup", " snarkle soup snarkle", "")])
    assert [s >= 0.5 for s in found] == [True, True, False, True, False]
    assert found[2] == found[4]


def test_odd_rows_and_missing_labels(spark, lexicon, odd_texts):
    found = toxic_lexicon.score_toxicity(odd_texts.withColumn("score", odd_texts.size), lexicon)
    assert found.columns == [*odd_texts.columns, "score"]
    assert all(0 <= r["score"] < 0.5 for r in found.collect())
    assert toxic_lexicon.score_toxicity(odd_texts.limit(0), lexicon).count() == 0
    for size in (0, 1, None):
        labelled = odd_texts.selectExpr("text", f"cast({'null' if size is None else size} as int) as toxic")
        empty = toxic_lexicon.learn(labelled)
        assert empty.weights == {} and all(0 <= s <= 1 for s in score(spark, empty, ["any text", None]))
