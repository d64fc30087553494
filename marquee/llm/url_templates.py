"""Judge web addresses by hand-written rules and by templates learned from them.

Rules name a host and the start of a path; the longest one that fits decides. Other
addresses are judged by their template. For every host, the paths form a tree of
segments. Going down the tree, a labelled branch stays apart only if the share of
good addresses below it differs significantly from that of its labelled siblings;
the others merge into one wildcard. A branch without labels always stays apart, so
bad siblings never speak for it. A template is rejected if its smoothed share of
good addresses is low; without labels it is accepted. The tree is followed as deep as
bad addresses and others still share a template.

An address is labelled bad if it contains a word of ``BAD_WORDS``, and else as the
rules judge it. One that neither speaks of has no label but counts as good in the
shares, as it was looked at and nothing was found. Callers may bring their own
labels; addresses without one are then unknown and count for nothing. Trees are built by grouping and
joining counts, one level at a time, so neither a large host nor a deep path meets
in one task.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import work_path
from marquee.sources.storage import overwrite

DIFFERENT = 3.0  # standard errors by which a branch must differ from its siblings
NUMBER, MERGED = "#", "*"  # stand for a number or id, and for branches that do not differ
PRIOR, SMOOTHING = 0.6, 5.0  # expected share of good addresses, and how many addresses it is worth
LEAST_PURITY = 0.5
# Words that mark unwanted sites, as they stand in addresses.
BAD_WORDS = (
    "adult bet bets betting casino cialis cracked escort gambling jackpot keygen loan loans lottery payday pill pills "
    "phishing malware poker porn replica sex slots spam torrent viagra warez xxx"
).split()
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(of_host: Column, of_path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null.

    ``rules`` are pairs of a verdict and a host with the start of a path.
    """
    chosen = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, start = rule.split("/", 1)
        fits = ((of_host == name) | of_host.endswith(f".{name}")) & of_path.startswith(f"/{start}")
        chosen = chosen.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
    return chosen


def segments(of_path: Column) -> Column:
    """All segments, with ``NUMBER`` for numbers and ids."""
    parts = F.filter(F.split(of_path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike(r"\d{3,}|^\d+(\.\w+)?$|^[0-9a-fA-F-]{8,}$|^\*$"), F.lit(NUMBER)).otherwise(s))


def build_templates(shapes: DataFrame) -> DataFrame:
    """Add ``template`` to one row per host and ``shape``.

    ``good`` and ``bad`` count its labels, ``clean`` the addresses that count as good
    without one, and ``pages`` all addresses.
    """
    spark = shapes.sparkSession
    tree, settled = shapes.withColumn("template", F.lit("")), []
    for level in count():
        # Only where bad addresses lie beside others can a further segment tell them apart.
        bad, longest = F.sum("bad"), F.max(F.size("shape"))
        mixed = tree.groupBy("host", "template").agg(((bad > 0) & (bad < F.sum("pages")) & (longest > level)).alias("mixed"))
        tree = overwrite(tree.join(mixed, ["host", "template"]), work_path(spark, "url-level"))
        rest = F.repeat(F.lit(f"/{MERGED}"), F.greatest(F.size("shape") - level, F.lit(0)))
        settled.append(tree.where("not mixed").drop("mixed").withColumn("template", F.concat("template", rest)))
        tree = tree.where("mixed").drop("mixed").withColumn("segment", F.get("shape", F.lit(level)))
        if tree.isEmpty():
            return overwrite(reduce(DataFrame.unionByName, settled, tree.drop("segment")), work_path(spark, "url-templates"))
        branches = tree.where("segment is not null").groupBy("host", "template", "segment").agg(
            (F.sum("good") + F.sum("bad") > 0).alias("labelled"),
            (F.sum("good") + F.sum("clean")).alias("good"),
            F.sum("bad").alias("bad"),
        )
        parents = branches.where("labelled").groupBy("host", "template").agg(
            F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")
        )
        here, there = F.col("good") + F.col("bad"), F.col("all_good") + F.col("all_bad") - F.col("good") - F.col("bad")
        pooled = (F.col("all_good") + 1) / (F.col("all_good") + F.col("all_bad") + 2)
        gap = F.abs(F.try_divide("good", here) - F.try_divide(F.col("all_good") - F.col("good"), there))
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), here) + F.try_divide(F.lit(1), there)))
        apart = (
            branches.join(parents, ["host", "template"], "left")
            .where(~F.col("labelled") | ((there > 0) & (gap > DIFFERENT * error)))
            .select("host", "template", "segment", F.lit(True).alias("apart"))
        )
        name = F.when(F.col("segment").isNull(), "").when(F.col("apart"), F.concat(F.lit("/"), "segment")).otherwise(f"/{MERGED}")
        tree = (
            tree.join(apart, ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", name))
            .drop("apart", "segment")
        )


def purity(tree: DataFrame) -> DataFrame:
    """The smoothed share of good addresses of each host and template."""
    good, bad = F.sum("good") + F.sum("clean"), F.sum("bad")
    return tree.groupBy("host", "template").agg(((good + SMOOTHING * PRIOR) / (good + bad + SMOOTHING)).alias("purity"))


def has_bad_word(url: Column) -> Column:
    return url.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(BAD_WORDS)})(?![a-z])")


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", label: Column | None = None
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``label`` says which addresses are known to be good (true) or bad (false);
    by default bad words and the rules' verdicts do, and all others count as good. A null address, or one without ``://``,
    has an empty host and path and is judged like any other template. Columns of
    the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "template", "purity")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    parts = pages.select(
        *kept,
        (F.when(has_bad_word(F.col(url)), F.lit(False)) if label is None else label).alias("__label"),
        host(F.col(url)).alias("host"),
        path(F.col(url)).alias("path"),
    )
    ruled = parts.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "__shape", segments(F.col("path"))
    )
    good = F.coalesce("__label", F.col("__rule.verdict") == ALLOW)
    shapes = ruled.groupBy("host", F.col("__shape").alias("shape")).agg(
        F.count_if(good).alias("good"),
        F.count_if(~good).alias("bad"),
        F.count_if(good.isNull() & F.lit(label is None)).alias("clean"),
        F.count("*").alias("pages"),
    )
    tree = build_templates(shapes)
    judged = tree.join(purity(tree), ["host", "template"]).select(
        F.col("host").alias("__host"), F.col("shape").alias("__of"), "template", "purity"
    )
    same = (F.col("host") == F.col("__host")) & (F.col("__shape") == F.col("__of"))
    learned = F.when(F.col("purity") >= LEAST_PURITY, ALLOW).otherwise(BLOCK)
    return ruled.join(judged, same, "left").select(
        *kept,
        "host",
        "path",
        F.col("__rule.rule").alias("rule"),
        F.coalesce(F.col("__rule.verdict"), learned).alias("verdict"),
        "template",
        "purity",
    )
