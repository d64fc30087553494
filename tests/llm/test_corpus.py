"""Mixing, packing, near duplicates, vector search and URL templates against brute force."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import collision_search, mixing, near_duplicates, packing, url_templates
from marquee.llm.components import components


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_targets_share_out_what_capped_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, "d": 500}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(mixing.rotating_weights(sources)).collect()}
    # a and c are capped at three times their size; b and d share the rest 2 to 1
    left = 1530 - 30 - 60
    assert found == pytest.approx({"a": 30, "c": 60, "b": left * 2 / 3, "d": left / 3})


def test_mix_comes_near_its_targets_and_takes_odd_rows(spark, odd_texts):
    draw = random.Random(1)
    rows = [(i, " ".join(["w"] * draw.randint(1, 40)), "big" if i % 3 else f"s{i % 7}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).toPandas()
    by_source = found.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 80).all()
    assert (found["taken"] <= 3 * found["size"]).all()
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert found.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()
    assert mixing.mix(odd_texts).count() == odd_texts.count()
    assert mixing.mix(odd_texts.limit(0)).count() == 0


def test_every_token_is_packed_once_without_padding(spark, odd_texts, tokenizer_path):
    plain = Tokenizer.from_file(tokenizer_path)
    pieces = packing.pack(odd_texts, tokenizer_path).toPandas()
    texts = [r["text"] or "" for r in odd_texts.collect()]
    assert pieces["length"].sum() == sum(len(plain.encode(t, add_special_tokens=False).ids) + 1 for t in texts)
    only = pieces[pieces["doc_id"] == 6].sort_values("start")
    ids = np.frombuffer(b"".join(only["ids"]), "<u4").tolist()
    assert ids == plain.encode(texts[6], add_special_tokens=False).ids + [1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        length = int(sequence["length"].sum())
        assert length & (length - 1) == 0 and length <= packing.SEQUENCE
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()


def test_placement_minimises_the_sum_of_squares():
    draw, packer = random.Random(2), packing.Packer(64)
    for _ in range(500):
        length = draw.randint(1, 63)
        costs = {}
        for level in [0, *np.flatnonzero(packer.counts)]:
            if level + length <= 64:
                after = packer.counts.copy()
                after[level] -= level > 0
                after[level + length] += level + length < 64
                costs[int(level)] = int((after**2).sum())
        assert costs[packer.level_for(length)] == min(costs.values())
        list(packer.add("d", np.arange(length)))


def near_texts(draw):
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(40):
        base = draw.choices(words, k=draw.randint(30, 300))
        texts.append(base)
        for _ in range(draw.randint(0, 4)):
            copy = list(base)
            for _ in range(draw.randint(0, 5)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(copy)
    return [" ".join(t) for t in texts] + ["one two", "one  two", "one three", "", None]


@pytest.mark.parametrize("weighted", [False, True])
def test_classes_equal_all_pairs(spark, weighted):
    texts = near_texts(random.Random(7))
    sets = []
    for text in texts:
        words, seen = (text or "").split(), defaultdict(int)
        items = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        for item in items:
            seen[item] += 1
        sets.append({(item, n) for item, times in seen.items() for n in range(times if weighted else 1)})
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, weighted=weighted).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(root))
    assert sum(r["first"] for r in found) == len(set(root))


def test_variants_that_only_resemble_their_original_join_it(spark):
    draw = random.Random(4)
    original = [f"w{draw.randrange(10**6)}" for _ in range(60)]
    # One changed word touches 5 of 56 shingles: 0.84 to the original, 0.70 between two variants.
    variants = [[f"v{i}" if at == 5 + i % 50 else w for at, w in enumerate(original)] for i in range(300)]
    apart = [[f"{w}x{i}" for w in original] for i in range(5)]
    rows = [(i, " ".join(words)) for i, words in enumerate(variants + [original] + apart)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict.fromkeys(range(301), 0) | {i: i for i in range(301, 306)}


def test_one_row_of_each_class_stays(spark, odd_texts):
    kept = near_duplicates.drop_near_duplicates(odd_texts)
    assert kept.columns == odd_texts.columns
    # Document 6 only adds two words to document 4; those without words all stay.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5]
    assert near_duplicates.drop_near_duplicates(odd_texts.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(1)
    pools = [draw.integers(0, 2**63, 500).astype(np.uint64) for _ in range(60)]
    one = near_duplicates.signatures([np.unique(p[:400]) for p in pools])
    other = near_duplicates.signatures([np.unique(p[100:]) for p in pools])
    assert (one == other).mean() == pytest.approx(300 / 500, abs=0.02)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 60)] + [(7, 100), (100, 8)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {i: 50 for i in range(50, 60)} | {7: 7, 100: 7, 8: 7}


def test_search_finds_nearly_all_neighbours(spark):
    draw = np.random.default_rng(3)
    values = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, size=(3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collision_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = values @ values[query]
        scores[query] = -np.inf
        assert group.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        assert np.allclose(group["score"], scores[group["vec_id"]])
        hits += len(set(group["vec_id"]) & set(np.argsort(-scores)[:10]))
    assert hits / 300 >= 0.9
    few = collision_search.nearest(vectors.limit(3), vectors.limit(1), k=10).count()
    assert few == 2
    assert collision_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    rules = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/")]
    rows = [
        ("https://A.com/x?q#f", "a.com", "/x", "com/", "allow"),
        ("http://m.shop.com/en/1", "m.shop.com", "/en/1", "shop.com/en/", "block"),
        ("http://www.shop.com/en/1", "www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        ("http://notshop.com", "notshop.com", "", None, "allow"),
        ("http://free-casino.org/a/77", "free-casino.org", "/a/77", None, "block"),
        ("http://calm.org/a/77", "calm.org", "/a/77", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    more = [(f"http://free-casino.org/a/{i}",) for i in range(20)]
    pages = spark.createDataFrame([(r[0],) for r in rows] + more, "url string")
    found = {r["url"]: tuple(r)[1:5] for r in url_templates.judge_urls(pages, rules).collect()}
    assert {r[0]: found[r[0]] for r in rows} == {r[0]: r[1:] for r in rows}


def test_branches_that_differ_stay_apart_and_numbers_merge(spark):
    from pyspark.sql import functions as F

    rows = [(f"http://s.org/news/{i}", True) for i in range(60)] + [(f"http://s.org/ads/{i}", False) for i in range(60)]
    pages = spark.createDataFrame(rows + [("http://s.org/ads/999", None)], "url string, good boolean")
    found = url_templates.judge_urls(pages, [], label=F.col("good")).collect()
    assert {(r["template"], r["verdict"]) for r in found} == {("/news/*", "allow"), ("/ads/*", "block")}


def test_clean_pages_stay_allowed_beside_bad_ones_on_hosts_of_any_size(spark):
    rules = [("block", "net/es/"), ("block", "net/fr/")]
    for names in (5, 40):
        clean = [f"http://big.net/part{chr(97 + i % 26)}{i // 26}/{i}" for i in range(names)]
        clean += [f"http://town.org/topic{chr(97 + i % 26)}{i // 26}" for i in range(names)]
        clean += [f"http://town.org/12{i}00" for i in range(3)] + [f"http://blog.org/9{i:03}-cats" for i in range(names)]
        bad = [f"http://big.net/{part}/{i}" for part in ("es", "fr") for i in range(9)]
        bad += ["http://town.org/loans", "http://town.org/slots"]
        mixed = ["http://blog.org/9998-loans", "http://blog.org/9999-slots"]
        pages = spark.createDataFrame([(u,) for u in clean + bad + mixed], "url string")
        found = {r["url"]: r["verdict"] for r in url_templates.judge_urls(pages, rules).collect()}
        assert {u for u in clean if found[u] != "allow"} == set()
        assert {u for u in bad if found[u] != "block"} == set()


def test_sections_deep_in_a_path_are_told_apart(spark):
    deep = "http://deep.org/2024/05/12/en/world"
    rows = [(f"{deep}/news/{i}", "allow") for i in range(9)] + [(f"{deep}/casino/{i}", "block") for i in range(2)]
    pages = spark.createDataFrame(rows, "url string, expected string")
    assert url_templates.judge_urls(pages, []).where("verdict != expected").count() == 0
