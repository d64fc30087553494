"""The operators applied to whole tables of a folder, with compact results.

Every job takes ``(spark, folder)``, reads ``<table>.parquet`` in that folder
and reports one row per document, page, piece or search hit. Texts, spans and
token ids are reduced to counts and digests; the operators themselves return
them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    byte_network,
    collision_search,
    language_chain,
    license_scan,
    mixing,
    near_duplicates,
    ngram_rules,
    packing,
    phrase_stripes,
    secret_scan,
    source_divergence,
    toxic_lexicon,
    url_templates,
)
from marquee.llm.texts import held_out
from marquee.sources.tables import read_table

DOCUMENTS = "documents"
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
GOOD = 0.7  # least probability at which a document counts as good


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOCUMENTS)


def _count(items: Column) -> Column:
    return F.size(items).cast("bigint")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by kind, as code-point spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return _count(F.filter("secrets", lambda s: s["kind"] == kind))

    fixed = F.filter("secrets", lambda s: s["rank"] < 3)
    return secret_scan.scan_secrets(documents(spark, folder)).select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names, and where the named phrases stand."""
    labels = F.create_map(*[F.lit(x) for phrase, label in license_scan.NAMED_PHRASES for x in (phrase, label)])
    named = F.transform("phrases", lambda p: labels[p["value"]])
    starts = F.transform("phrases", lambda p: p["start"])
    noticed = F.transform("notices", lambda n: n["label"])
    return license_scan.scan_licences(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _count(F.col("phrases")).alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noticed)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["confidence"])), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources takes, to rotating weights."""
    return mixing.mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_network(spark: SparkSession, folder: str) -> byte_network.ByteNetwork:
    """A network fitted to labelled documents, none of them from the held-out quarter."""
    most = byte_network.MOST_LABELLED
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id")).select("doc_id", F.col("quality").alias("label"))
    of_class = [labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    # Small enough to broadcast whatever the input: 2 * most rows.
    chosen = F.broadcast(of_class[0].union(of_class[1]))
    labelled = documents(spark, folder).select("doc_id", "text").join(chosen, "doc_id")
    good_share = labels.agg(F.avg("label")).first()[0]
    return byte_network.train(labelled, good_share=0.5 if good_share is None else good_share)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labelled ones."""
    network = quality_network(spark, folder)
    scored = byte_network.score_quality(documents(spark, folder).select("doc_id", "text"), network)
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay by their n-grams and plain measures.

    Trusted text are all documents labelled as good.
    """
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    trusted = good.withColumn("trusted", F.lit(True))
    texts = documents(spark, folder).select("doc_id", "text")
    # A merge join behaves alike whatever the number of labels.
    ratios = ngram_rules.log_ratios(texts.join(trusted.hint("merge"), "doc_id", "left"))
    return ngram_rules.judge(texts, ratios).drop("text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from documents outside the held-out quarter."""
    known = documents(spark, folder).where(~held_out("doc_id")).select("text", "lang")
    model = language_chain.train(known)
    found = language_chain.identify(documents(spark, folder).select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def sequences(docs: DataFrame) -> DataFrame:
    """Pieces of documents in training sequences, with a checksum in place of the token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into training sequences of 2048 tokens."""
    return sequences(documents(spark, folder))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and whether it is kept."""
    found = near_duplicates.near_duplicates(documents(spark, folder))
    return found.select("doc_id", "class_id", "class_size", F.col("first").alias("kept"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return collision_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages may be used, by rules and by templates of their addresses."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).drop("url")


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms each stands out by."""
    found = source_divergence.divergence(documents(spark, folder))
    return found.withColumnRenamed("grouping", "lang")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = phrase_stripes.collocations(documents(spark, folder))
    counts = [F.col("times").alias("a"), F.col("left_times").alias("l"), F.col("right_times").alias("r")]
    return found.select(F.col("grouping").alias("lang"), F.col("rank").cast("bigint"), "phrase", *counts, "n", "score")


def toxicity_lexicon(spark: SparkSession, folder: str) -> toxic_lexicon.Lexicon:
    """A lexicon learned from labelled documents outside the held-out fifth."""
    most = toxic_lexicon.MOST_LABELLED
    labels = read_table(spark, folder, "labels").where(~held_out_fifth("doc_id")).select("doc_id", "toxic")
    of_class = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    # Small enough to broadcast whatever the input: 2 * most rows.
    labelled = documents(spark, folder).select("doc_id", "text").join(F.broadcast(of_class[0].union(of_class[1])), "doc_id")
    return toxic_lexicon.learn(labelled)


def held_out_fifth(key: str) -> Column:
    """True for the fifth of documents that the toxicity lexicon does not learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from labelled ones."""
    lexicon = toxicity_lexicon(spark, folder)
    scored = toxic_lexicon.score_toxicity(documents(spark, folder).select("doc_id", "text"), lexicon)
    return scored.select(
        "doc_id",
        held_out_fifth("doc_id").alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
