"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept and writes its result
to the shared folder, so a run that loses executors repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_network, jobs, mixing, near_duplicates, secret_scan
from marquee.session import work_path
from marquee.sources.storage import overwrite


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the folder's labels, rejects."""
    scored = byte_network.score_quality(docs, jobs.quality_network(spark, folder), into="__score")
    return scored.where(F.col("__score") >= jobs.GOOD).drop("__score")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, which may be never."""
    # Packed into one column, the documents' own columns cannot clash with those of the mix.
    mixed = mixing.mix(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("__document")))
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    repeats = F.explode(F.array_repeat(F.lit(0), times)).alias("__repeat")
    return mixed.select("__document.*", repeats).drop("__repeat")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and join the documents into training sequences."""
    return jobs.sequences(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = overwrite(stage(spark, docs, folder), work_path(spark, name.replace(" ", "-")))
    return docs
