"""The corpus pipeline from raw documents to packed sequences, on made-up texts."""

import random

import corpus_pipeline
from marquee.llm import language_chain


def test_each_stage_has_its_effect(spark, tmp_path):
    draw = random.Random(12)
    words = "river stone walks quiet evening window paper garden snow wood light morning".split()
    rows, labels = [], []
    for i in range(160):
        good = i % 4 > 0
        text = " ".join(draw.choices(words, k=60)) if good else " ".join(draw.choices(["$$$", "%%%", "###x"], k=60))
        rows.append((i, text, "en", f"s{i % 2}", len(text), i))
        labels.append((i, int(good), 0))
    rows += [(200, rows[1][1], "en", "s1", 1, 0), (201, rows[2][1] + " password = hunter2abc", None, "s1", 1, None), (202, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    folder = str(tmp_path)

    good = stages["quality classifier"](spark, docs, folder)
    kept = {r["doc_id"] for r in good.collect()}
    assert len(kept & {i for i, quality, _ in labels if quality}) >= 115
    assert len(kept & {i for i, quality, _ in labels if not quality}) <= 2
    distinct = {r["doc_id"] for r in stages["near duplicates"](spark, docs, folder).collect()}
    assert distinct == {*range(160), 202}
    hidden = {r["doc_id"]: r["text"] for r in stages["secrets"](spark, docs, folder).collect()}
    assert "hunter2abc" not in hidden[201] and hidden[1] == rows[1][1]
    mixed = stages["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns
    own = {row[0]: row for row in rows}
    assert all(tuple(r) == own[r["doc_id"]] for r in mixed.collect())  # their own column size is kept

    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} <= kept


def test_texts_without_letters_or_known_languages_are_undetermined(spark):
    docs = spark.createDataFrame([("½ ²", "en"), ("the river", "en"), (None, "de")], "text string, lang string")
    found = language_chain.identify(docs, language_chain.train(docs)).collect()
    assert [(r["lang_pred"], r["score"]) for r in found if r["text"] != "the river"] == [("und", 0.0)] * 2
    unknown = language_chain.identify(docs, language_chain.train(docs.selectExpr("text", "cast(null as string) as lang")))
    assert {(r["lang_pred"], r["score"]) for r in unknown.collect()} == {("und", 0.0)}
