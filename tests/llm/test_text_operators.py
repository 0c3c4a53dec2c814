"""The text operators against brute force, library results and exact round trips.

All texts, labels and URLs here are invented for the tests, some of them odd on
purpose.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (
    byte_bpe, decontamination, exact_dedup, language_id, licences, ngram_join, samples, sharding, token_counts, toxicity, url_rules,
)
from starloom.llm.components import components
from starloom.llm.jobs import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS = "doc_id long, text string, host string, node long, size int, rule string"
WORDS = [a + b for a in "ba ke lo mi nu pa re so ti zu".split() for b in "ra ne lo mi tu sa ge po li du".split()]


def documents(spark, rows):
    """Documents with more columns, named like columns the operators make."""
    return spark.createDataFrame([(i, t, "h", 1, 2, "r") for i, t in rows], DOCUMENTS)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    base = sentence(rng, 60)
    near = [" ".join(["changed", *base.split()[1:]]), base + " more words", base.upper()]
    small = ["a b c d e f g h", "a b c d e f g h i", "one two", "one  two", "One\tTwo", "x"]
    texts = [None, "", " \n", base, base, *near, *small, "ÉTÉ été", "été été", "word " * 30_000, "y" * 50_000]
    return [*enumerate(texts), (3, base), (None, base), (None, "only here")]


def links(rows, similar=(80, 100)):
    """Components by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().replace(b"\t", b" ").replace(b"\n", b" ").split(b" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sets, 2):
        shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if union and similar[1] * shared >= similar[0] * union:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_duplicates_equal_all_pairs(spark, odd_rows):
    rng = random.Random(8)
    rows = [(i, t) for i, t in odd_rows if i is not None]
    rows = list(dict(rows).items())
    for group in range(6):
        words = sentence(rng, rng.randrange(8, 90)).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows) + 100, " ".join(copy)))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(spark, rows)).collect()}
    assert found == links(rows)


def test_near_duplicates_with_pivots_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRS_PER_ENTRY", 0)
    rng = random.Random(9)
    words = sentence(rng, 70).split()
    rows = []
    for i in range(50):
        copy = list(words)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        rows.append((i, " ".join(copy)))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(spark, rows)).collect()}
    assert found == links(rows)


def test_texts_with_a_common_passage_are_told_apart_before_their_sets_are_compared(spark, monkeypatch):
    compared = []
    linked = ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, sets: compared.append(pairs.count()) or linked(pairs, sets))
    rng = random.Random(10)
    passage = sentence(rng, 600)
    rows = [(i, f"{passage} {sentence(rng, 150)}") for i in range(40)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(spark, rows)).collect()}
    assert found == links(rows)
    assert sum(compared) < len(rows)


def test_near_duplicates_of_long_texts_equal_all_pairs(spark):
    rng = random.Random(11)
    words = sentence(rng, 3_000).split()
    rows = [(i, " ".join(words[: 3_000 - 10 * i] + sentence(rng, 60 * i).split())) for i in range(14)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(spark, rows)).collect()}
    assert found == links(rows)


def test_counting_shingles_holds_them_once(monkeypatch):
    rng = np.random.default_rng(5)
    common = np.arange(100, dtype=np.uint64)
    monkeypatch.setattr(ngram_join, "COUNTED_SHINGLES", 2_000_000)
    monkeypatch.setattr(ngram_join, "shingle_sets", lambda texts: [np.concatenate([common, rng.integers(1_000, 2**63, 49_900, dtype=np.uint64)])])
    batches = (pa.record_batch({"text": ["a text"]}) for _ in range(60))
    pa.array(common)  # loads what Arrow needs for arrays, which is not to be measured
    tracemalloc.start()
    try:
        counts = Counter()
        for found in ngram_join._count_frequent(batches):
            counts.update(dict(zip(found["shingle"].to_pylist(), found["n"].to_pylist(), strict=True)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts == dict.fromkeys(range(100), 60)
    assert peak < 1.5 * 8 * 2_000_000


def _direct_memory(spark) -> int:
    jvm = spark._jvm
    pools = jvm.java.lang.management.ManagementFactory.getPlatformMXBeans(jvm.java.lang.Class.forName("java.lang.management.BufferPoolMXBean"))
    return sum(p.getMemoryUsed() for p in pools if p.getName() == "direct")


def test_reading_texts_keeps_no_buffer_of_a_whole_column(spark, tmp_path):
    # Random digits made up for the test, so that the column stays large when it is compressed.
    text = F.expr("array_join(transform(sequence(1, 120), i -> sha2(string(id * 100000 + i), 256)), '')")
    texts = spark.range(5_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    texts.coalesce(1).write.parquet(str(tmp_path / "texts"))
    stored = spark.read.parquet(str(tmp_path / "texts"))
    before = _direct_memory(spark)
    assert exact_dedup.exact_copies(stored).count() == 5_000
    assert _direct_memory(spark) - before < 12_000_000


def test_signatures_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 2**63, rng.integers(1, 400), dtype=np.uint64) * np.uint64(2)) for _ in range(2))
        b = np.union1d(a[rng.random(len(a)) < 0.9], b[: rng.integers(0, 40)])
        bits = sum(int(x).bit_count() for x in (ngram_join.signature(a) ^ ngram_join.signature(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(1, 2)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 1: 1, 2: 1}


def test_exact_copies_equal_a_grouping(spark, odd_rows):
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, keep, len(ids), keep is None or i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_copies(documents(spark, odd_rows)).collect())) == expected


def test_the_cuckoo_index_grows_and_forgets():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 2**63, (5000, 4), dtype=np.uint64)
    index = exact_dedup.CuckooIndex(buckets=4)
    for part in np.array_split(np.arange(5000), 7):
        index.add(digests[part], part.astype(np.int64), np.ones(len(part), np.int64))
    index.add(digests[:100], np.full(100, 9000), np.ones(100, np.int64))
    assert (index.find(digests) >= 0).all()
    index.remove(digests[:200], np.ones(200, np.int64))
    found = index.find(digests)
    assert (found[:100] >= 0).all() and (found[100:200] < 0).all() and (found[200:] >= 0).all()
    assert (index.keep[found[:100]] == 9000).all()


def test_token_counts_and_byte_pairs_equal_the_libraries(spark, odd_rows):
    import tiktoken
    from tokenizers import Tokenizer

    rng = random.Random(2)
    alphabet = "ab sS'trevlmd  \n\t1٣é!?.\u3000\xa0\x1cЖ中😀"
    rows = [*odd_rows, *((1000 + i, "".join(rng.choice(alphabet) for _ in range(30))) for i in range(3000)), (999, "a <|endoftext|> b")]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    counted = token_counts.token_counts(documents(spark, rows), tokenizer_file("byte_bpe_50k.json"))
    expected = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows)
    assert Counter(map(tuple, counted.collect())) == expected

    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, rows), ranks_path), ranks_path).collect()
    found = Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist()), bytes(r["decoded"])) for r in decoded)
    assert found == Counter((i, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    in_one_pass = byte_bpe.round_trips(documents(spark, rows), ranks_path).collect()
    assert Counter((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in in_one_pass) == Counter(
        (r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in decoded)


def test_pieces_do_not_depend_on_the_scan_window():
    rng = random.Random(3)
    for _ in range(3_000):
        text = "".join(rng.choice(["'", "r", "e", "l", "s", " ", "  ", "\n", "é", "1", "!", "中"]) for _ in range(rng.randrange(30)))
        pieces = [piece for window in byte_bpe.split_pieces(text, rng.randrange(1, 9)) for piece in window]
        assert pieces == regex.findall(PATTERN, text)


def test_the_longest_fitting_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/x", "block"), (None, "/", "block")]
    urls = ["http://a.com/", "https://WWW.shop.com/en/1?q", "http://m.shop.com/en/", "http://shop.com", "http://xshop.com/en/", "http://b.net/x#t",
            "http://b.net/y", "shop.com/en/", None, "", "http://com/", "http://shop.com:80/en/", "x://?q"] * 3
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rows = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if h and (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert (r["rule"], r["verdict"]) == (rule, verdict), r


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark):
    rows = [(i, "t") for i in range(4000)] + [(None, None)] * 3 + [(5, "t")] * 50
    placed = sharding.shard_documents(documents(spark, rows), sharding.site(8), sharding.site(9)).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 8 and 300 < sum(r["grown_shard"] == 8 for r in placed) < 600


def test_edited_passages_are_found(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, rng.randrange(15, 50))) for i in range(60)] + [(60, None), (61, "too short")]
    rows = []
    for i, text in items[:60]:
        words = text.split()
        for _ in range(len(words) // 8):
            words[rng.randrange(len(words))] = "other"
        rows.append((i, " ".join([sentence(rng, 30), *words, sentence(rng, 30)])))
    rows += [(100 + i, sentence(rng, 200)) for i in range(50)] + [(None, None), (200, "")]
    found = decontamination.benchmark_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} <= set(range(60))
    assert sum(r["doc_id"] == r["item_id"] for r in found) >= 57


@pytest.mark.parametrize("size", [5, 6, 7, 8, 12, 20])
def test_nine_in_ten_edited_passages_of_any_length_are_found(size):
    rng = random.Random(size)
    passages = [[f"w{rng.randrange(10**6)}" for _ in range(size)] for _ in range(200)]
    index = decontamination.PassageIndex(list(range(200)), [" ".join(p) for p in passages])
    texts = []
    for passage in passages:
        words = list(passage)
        for _ in range(size // 5):
            at, kind = rng.randrange(len(words)), rng.randrange(3)
            words[at : at + (kind != 0)] = [] if kind == 1 else ["other"]
        texts.append(" ".join(["before", "it", *words, "after", "it"]))
    assert len({item for text, item, _, _ in index.search(texts) if text == item}) >= 180


def test_passages_without_spaces_are_found():
    index = decontamination.PassageIndex([1], ["今天天气很好我们去公园"])
    assert index.search(["他说今天天气很好我们去公园吧", "明天下雨"]) == [(0, 1, 0, 11)]


def test_toxic_texts_are_learnt_from_labels():
    rng = random.Random(4)
    texts = [sentence(rng, 40) + (f" grumbl{rng.choice(WORDS)}" * 2 if i % 8 == 0 else "") for i in range(1200)]
    model = toxicity.fit(texts, [int(i % 8 == 0) for i in range(1200)])
    assert model.score(sentence(rng, 30) + " grumblxyz grumblers") >= 0.7
    assert max(model.score(sentence(rng, 50)) for _ in range(50)) < 0.7 and model.score("") < 0.7
    assert toxicity.fit([], []).score("you idiot") >= 0.7


def test_languages_are_learnt_and_texts_without_letters_are_undetermined():
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["über", "straße", "nicht"] if i % 2 else ["été", "leçon", "pour"]) for _ in range(60)) for i in range(200)]
    network = language_id.fit(texts, ["de" if i % 2 else "fr" for i in range(200)])
    found = network.identify(["Nicht über Straße nicht", "Pour été leçon pour", "12 %%", None, ""])
    assert [f[0] for f in found] == ["de", "fr", "und", "und", "und"] and all(0 <= f[1] <= 1 for f in found)


def test_licence_notices_are_found(spark):
    model = licences.LicenceModel([sentence(random.Random(i), 20) for i in range(200)])
    text = "Some text.\nReleased under the MIT License.\nmore\nThis work is licensed under the GNU General Public License, version 3."
    found = licences.licence_notices(documents(spark, [(1, text), (2, "pale words"), (3, None), (4, "")]), model).collect()
    assert [(r["doc_id"], r["paragraph"], r["licence"]) for r in found] == [(1, 1, "mit"), (1, 3, "gpl")]


def test_wrapped_licence_notices_are_judged_whole():
    model = licences.LicenceModel([sentence(random.Random(i), 20) for i in range(200)])
    gpl = ("This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public License as published by")
    mit = "Permission is hereby granted, free of\ncharge, to any person\nobtaining a copy of this software"
    text = f"pale words\n{gpl}\n\nReleased under the MIT License.\nLicensed under CC BY 4.0.\n\n{mit}"
    assert [(n[0], n[1], n[4]) for n in model.notices(text)] == [
        (1, "gpl", gpl), (4, "mit", "Released under the MIT License."), (5, "cc-by", "Licensed under CC BY 4.0."), (7, "mit", mit)]


def test_short_licence_notices_are_found():
    model = licences.LicenceModel([sentence(random.Random(i), 20) for i in range(200)])
    notices = {
        "CC BY 4.0": "cc-by", "(c) 2020 Ann. CC BY 4.0": "cc-by", "CC BY-NC-SA 4.0": "unknown", "GNU GPL v3": "gpl", "LGPL-2.1": "unknown",
        "MIT": "mit", "License: MIT": "mit", "BSD": "bsd", "BSD-3-Clause": "bsd", "Apache-2.0": "apache-2.0", "Available as CC BY 4.0": "cc-by",
        "mit": "none", "We met at MIT": "none", "cc: Bob": "none",
    }
    assert {text: model.classify(text)[0] for text in notices} == notices


def test_long_runs_of_signs_are_no_notice():
    assert licences._short_notice("©" * 100_000 + " x") is None
    assert licences._short_notice("©" * 100_000 + " MIT") == "mit"


def test_numerals_are_no_letters():
    assert not language_id.has_letter("½ ² Ⅷ 12")
    assert language_id.has_letter("½ é")


def test_rows_without_ids_are_sampled(spark):
    rows = spark.range(20_000).selectExpr("cast(NULL AS long) AS doc_id", "concat('text ', id) AS text", "'en' AS lang")
    assert 800 < samples.bounded_sample(rows, 1_000).count() < 1_200
    assert 800 < samples.bounded_sample_by(rows, 1_000, "lang").count() < 1_200


def test_samples_keep_their_size_on_large_tables(spark):
    rows = spark.range(400_000_000).withColumnRenamed("id", "doc_id")
    assert 200 < samples.bounded_sample(rows, 300).count() < 400


def test_rare_languages_are_learnt_on_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 50)
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'some words' AS text", "if(id % 2000 = 0, 'is', 'en') AS lang")
    assert language_id.learn(rows).languages == ["en", "is"]


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    ranks, spec = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json")
    results = [
        token_counts.token_counts(none, spec), byte_bpe.encode_documents(none, ranks), exact_dedup.exact_copies(none),
        ngram_join.near_duplicates(none), sharding.shard_documents(none, sharding.site(8), sharding.site(9)),
        decontamination.benchmark_leaks(none, spark.createDataFrame([], "item_id long, text string")),
        toxicity.score_documents(none, toxicity.fit([], [])), language_id.identify_languages(none, language_id.fit([], [])),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_the_pipeline_keeps_one_clean_document_of_each_group(spark, sf0001):
    kept = corpus_pipeline.run(spark, sf0001)
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    total = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    assert len(ids) == len(set(ids)) and 0.5 * total < len(ids) < total


def test_the_pipeline_drops_rows_and_not_ids(spark, scratch):
    # Texts, labels and the benchmark passage are made up for this test.
    rng = random.Random(12)
    clean = [sentence(rng, 60) for _ in range(8)]
    passage, toxic = sentence(rng, 30), "you idiot, you idiot"
    near = [clean[3] + " more", clean[3] + " less"]
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def kept(stage, rows):
        return Counter((r["doc_id"], r["text"]) for r in stage(spark, documents(spark, rows), scratch).collect())

    shared_id = [(7, clean[0]), (None, clean[1])]
    assert kept(corpus_pipeline.drop_toxic, [*shared_id, (7, toxic), (None, toxic)]) == Counter(shared_id)
    leak = f"{clean[4]} {passage} {clean[5]}"
    assert kept(corpus_pipeline.drop_benchmark_leaks, [*shared_id, (7, leak), (None, leak)]) == Counter(shared_id)
    copies = [(7, clean[2]), (9, clean[2]), (9, clean[2]), (None, clean[2]), (None, clean[6]), (None, clean[6])]
    assert kept(corpus_pipeline.drop_copies, [*shared_id, *copies]) == Counter([*shared_id, (9, clean[2]), (None, clean[6])])
    alike = [(None, clean[3]), (7, near[0]), (5, near[1]), (5, near[1]), (None, clean[6]), (None, clean[6])]
    assert kept(corpus_pipeline.drop_near_duplicates, [*shared_id, *alike]) == Counter([*shared_id, (5, near[1]), (None, clean[6])])
