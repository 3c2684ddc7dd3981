"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dugout.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked_by_scoring_all(documents, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in documents]
    counts = [(key, count) for key, count in counts if count]
    held, lengths = Counter(t for _, count in counts for t in count), [sum(count.values()) for _, count in counts]
    found = []
    for item in dict(queries):
        asked = {t for name, text in queries if name == item for t in terms(text)}
        scored = []
        for (key, count), length in zip(counts, lengths):
            m = 100 - 50 + 50 * length * len(counts) // sum(lengths)
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 20 * m))
                for t in asked if t in count
            )
            if score > 0:
                scored.append((-score, -(2**63) if key is None else key, key))
        found += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda s: s[:2])[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_documents", [8192, 37])
def test_results_equal_those_of_scoring_every_document(spark, monkeypatch, block_documents):
    monkeypatch.setattr(ranked_search, "FIRST_BLOCKS", 2)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 5)
    draw = random.Random(block_documents)
    words = ["Été", "it's", "x1", *(f"w{n}" for n in range(120))]
    weights = [1 / (n + 1) for n in range(len(words))]
    documents = [(n, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 30, 200])))) for n in range(600)]
    documents += [(3, documents[3][1]), (None, "w5, W6"), (601, None), (602, ""), (603, "?!"), *((700 + n, "w90 w91") for n in range(60))]
    queries = [(n, " ".join(draw.sample(words, draw.choice([1, 3, 12, 40])))) for n in range(12)]
    queries += [(4, "w90 w91"), (20, None), (21, "unseen"), (None, "W7 w90 w7"), (22, "w91, w90")]
    df = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as block", "'x' as term").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string").selectExpr("*", "1 as query")
    index = ranked_search.build_index(df, block_documents=block_documents)
    found = [(r.item_id, r["rank"], r.doc_id, r.score) for r in ranked_search.search(index, items, k=10).collect()]
    assert sorted(found, key=str) == ranked_by_scoring_all(documents, queries, 10)
    assert ranked_search.search(index, items.limit(0)).count() == 0
    assert ranked_search.search(ranked_search.build_index(df.limit(0)), items).count() == 0


def test_pairs_that_never_meet_tighten_the_bound():
    bounds = {("a", None): 5, ("b", None): 4, ("c", None): 3, ("a", "b"): 0, ("b", "c"): 6}
    assert ranked_search.combine(["a", "b", "c", "d"], bounds) == [(3, ["c"]), (5, ["a", "b"])]
