"""Ranked search against scores of every document. All texts are made up for the tests."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pumpsight.llm import ranked_search
from pumpsight.llm.ranked_search import build_index, measure, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, item_id long, score double"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counts = [(d, Counter(terms(t))) for d, t, *_ in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for d, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in words if t in c)
            if score:
                scored.append((-score, -(2**63) if d is None else d, d))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scored, key=lambda x: x[:2])[:k])]
    return sorted(out, key=str)


def found(spark, docs, items, k=50):
    docs, items = spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    corpus = measure(docs)
    return sorted((tuple(r) for r in search(build_index(docs, corpus), corpus, items, k).collect()), key=str)


@pytest.fixture(scope="module")
def docs():
    draw = np.random.default_rng(5)
    text = lambda n: " ".join(f"T{int(x)}" for x in draw.zipf(1.3, n) % 3000)
    rows = [(i, text(int(draw.integers(1, 300))), i, 0.5) for i in range(400)]
    rows += [(1000 + i, rows[7][1], None, None) for i in range(90)]
    rows += [(2000, None, 1, None), (2001, "", 1, None), (2002, " .,;-_\n", 1, None), (2003, "Été-42_été ÉTÉ", 1, None), (2004, text(30_000), 1, None)]
    return [*rows, rows[3], (None, rows[7][1], None, None)]


def items(docs):
    return [(1, docs[7][1]), (2, docs[20][1]), (2, "t1 T1 t2"), (3, "été 42"), (4, None), (5, "unknownword"), (None, docs[30][1]), (6, " ".join(d[1] or "" for d in docs[:50]))]


def test_equals_brute_force(spark, docs, monkeypatch):
    assert found(spark, docs, items(docs)) == brute_force(docs, items(docs), 50)
    # Many small blocks, few splits at a time, several slices of items.
    monkeypatch.setattr(ranked_search, "GRID_BYTES", 2000)
    monkeypatch.setattr(ranked_search, "SPLITS", 3)
    monkeypatch.setattr(ranked_search, "SLICE_TERMS", 400)
    monkeypatch.setattr(ranked_search, "DESCENT_TERMS", 50)
    assert found(spark, docs, items(docs), 7) == brute_force(docs, items(docs), 7)


def test_nothing_to_find(spark, docs):
    assert found(spark, [], items(docs)) == []
    assert found(spark, [(1, None, None, None), (2, "", None, None)], items(docs)) == []
    assert found(spark, docs[:5], []) == []
