"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from visitlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(docs, items, k=20):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf,tree", [(256, 10**6), (3, 400)])
def test_search_equals_brute_force(spark, monkeypatch, leaf, tree):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "TREE_TERMS", tree)
    rng = random.Random(leaf)
    word = lambda: f"W{int(rng.paretovariate(0.6)) % 300}é"
    docs = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 40])))) for i in range(300)]
    # Copies, ties, and odd texts.
    docs += [(1000 + i, docs[7][1]) for i in range(60)] + [(2000, None), (2001, "... !"), (2002, "w1é " * 5000)]
    items = [(f"q{i}", ", ".join(word() for _ in range(rng.choice([1, 3, 30])))) for i in range(30)] + [("null", None), ("none", "unknown"), ("copy", docs[7][1])]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, item int").repartition(4)
    got = lexical_search.search(frame, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(tuple(r) for r in got.collect()) == brute_force(docs, items)


def test_items_are_searched_in_blocks_and_empty_tables_find_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 2)
    docs, items = [(1, "a b"), (2, "b c"), (3, "d")], [(i, t) for i, t in enumerate(["a", "b", "c d", "d d"])]
    frame, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in lexical_search.search(frame, asked).collect()) == brute_force(docs, items)
    nameless = lexical_search.search(frame.union(frame.selectExpr("CAST(NULL AS long)", "text")), asked.where("item_id = 0"))
    assert [(r["rank"], r["doc_id"]) for r in nameless.orderBy("rank").collect()] == [(1, 1), (2, None)]
    assert lexical_search.search(frame.where("false"), asked).count() == 0
    assert lexical_search.search(frame, asked.where("false")).count() == 0
