"""Ranked search against scores of all documents. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [a + b for a in ["ba", "Ke", "é", "中", "9", "x"] for b in ["ra", "NE", "lo", "", "7"]]


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in word) for word in TERM.findall(text or "")]


def best_of_all(documents, items, top):
    counted = [(i, Counter(terms(text))) for i, text in documents]
    n = sum(bool(c) for _, c in counted)
    length = sum(c.total() for _, c in counted)
    held = Counter(word for _, c in counted for word in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 100 - 25 + (25 * c.total() * n) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * ((1_000_000_000 * c[w]) // (1000 * c[w] + 12 * m))
                for w in terms(text) if c[w])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        rows += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:top], 1)]
    return rows


def tables(spark, documents, items):
    return (
        spark.createDataFrame([(i, t, 1, "s") for i, t in documents], "doc_id long, text string, item long, score string"),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id long"),
    )


@pytest.mark.parametrize("sizes", [(1_000_000, 2_000, 1_000_000), (500, 10, 20)])
def test_results_equal_scores_of_all_documents(spark, monkeypatch, sizes):
    for name, size in zip(["BLOCK_POSTINGS", "LEAF_POSTINGS", "BLOCK_TERMS"], sizes, strict=True):
        monkeypatch.setattr(ranked_search, name, size)
    rng = random.Random(7)
    documents = [(i, rng.choice([" ", ", ", "\x7f"]).join(rng.choice(WORDS) for _ in range(rng.randrange(60)))) for i in range(400)]
    documents += [(1000 + i, "same ba words KE") for i in range(60)] + [(3, "twice éra"), (3, "twice éra"), (None, "éra 9"), (None, None), (5000, "éra " * 50_000)]
    items = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 12)))) for i in range(15)]
    items += [(20, "Same same ba"), (21, None), (22, ""), (23, "unheard"), (24, "éra"), (None, "twice")]
    found = ranked_search.ranked_documents(*tables(spark, documents, items), top=20).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, best_of_all(documents, items, 20)))


def test_range_maxima_prune_intervals():
    rng = np.random.default_rng(2)
    impacts = rng.integers(1, 1000, 4000)
    impacts[77] = 10_000
    lists = ranked_search.PostingLists(np.repeat([0, 1], 2000), np.tile(np.arange(2000), 2), impacts, 2, 2000)
    found, scores = lists.search(np.array([0, 1]), np.array([3, 2]), 1, 1)
    assert (found.tolist(), scores.tolist()) == ([77], [30_000 + 2 * int(impacts[2077])])


def test_empty_tables_give_no_rows(spark):
    documents, items = [(1, "ba ra")], [(1, "ba")]
    for a, b in ((documents, []), ([], items), ([], [])):
        assert ranked_search.ranked_documents(*tables(spark, a, b)).collect() == []
