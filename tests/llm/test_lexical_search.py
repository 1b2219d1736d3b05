"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from funnelkit.llm import lexical_search

SCHEMA = "doc_id long, text string, item_id long, score long"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs: list[tuple], items: dict[int | None, str], limit: int) -> list[tuple]:
    found = [(i, terms(text)) for i, text, *_ in docs]
    found = [(i, t) for i, t in found if t]
    n, total = len(found), sum(len(t) for _, t in found)
    df = Counter(w for _, t in found for w in set(t))
    result = []
    for item, text in items.items():
        scored = []
        for i, words in found:
            tf, m = Counter(words), 75 + 25 * len(words) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 12 * m))
                        for w in terms(text) if w in tf)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        result += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = [f"{rng.choice('aébcd')}w{i}" for i in range(400)]
    text = lambda n: rng.choice(" ,\n_").join(rng.choice(words[:rng.choice([20, 400])]).upper() for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80)), 1, 2) for i in range(900)]
    docs += [(i, docs[7][1], 1, 2) for i in range(900, 960)]  # copies tie
    docs += [(2000, text(40_000), 1, 2), (2001, None, 1, 2), (2002, "", 1, 2), (2003, "...", 1, 2), docs[5], docs[5], (None, docs[7][1], None, None)]
    items = {i: text(rng.randrange(1, 60)) for i in range(25)} | {30: docs[7][1], 31: "nowhere", 32: "", 33: "bw1 bw1 BW1", None: docs[8][1]}
    return docs, items


@pytest.mark.parametrize("terms_at_once, cells", [(20_000, 6_000_000), (100, 20_000)])
def test_best_documents(spark, corpus, monkeypatch, terms_at_once, cells):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", cells)
    docs, items = corpus
    queries = spark.createDataFrame([(i, t, "x") for i, t in items.items()] + [(3, items[3], "x")], "item_id long, text string, doc_id string")
    got = lexical_search.top_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), queries)
    assert sorted(map(tuple, got.collect()), key=str) == score_all(docs, items, 20)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "word", 1, 1)], SCHEMA)
    assert lexical_search.top_documents(none, one).count() == 0
    assert lexical_search.top_documents(one, none).count() == 0
    assert [tuple(r) for r in lexical_search.top_documents(one, one).collect()] == score_all([(1, "word")], {1: "word"}, 20)


def test_far_subtrees_are_skipped():
    rng = np.random.default_rng(2)
    vectors = np.zeros((1024, 64))
    for i in range(1024):  # sixteen subjects with terms of their own
        vectors[i, (i % 16) * 4:(i % 16) * 4 + 4] = rng.integers(50, 100, 4)
    tree = lexical_search.BallTree(vectors)
    query = np.zeros((1, 64))
    query[0, 8:12] = 1
    bounds, best = tree.bounds(query), lexical_search.Best(5)
    visited = lexical_search.search_tree(tree, vectors, list(range(1024)), bounds[0], np.arange(8, 12), np.ones(4, np.int64), best)
    assert sorted(s for s, _ in best.found()) == sorted((vectors @ query[0]).astype(int))[-5:]
    assert visited <= 8 and len(tree.groups) - tree.leaves == 64
    for node, group in enumerate(tree.groups):
        assert (vectors[group] @ query[0] <= bounds[0, node]).all()
