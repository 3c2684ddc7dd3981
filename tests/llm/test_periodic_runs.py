"""Repeated phrases against a search that compares every pair of places. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dugout.llm.periodic_runs import WORDS_AT_ONCE, find_runs, with_runs


def runs_by_comparing(words, min_length, min_repeats):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_length, min_repeats", [(2, 2), (6, 3), (6, 4)])
def test_runs_are_those_found_by_comparing_all_places(min_length, min_repeats):
    draw = random.Random(min_length + min_repeats)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(45))]
        if draw.random() < 0.5 and words:
            phrase = words[: draw.randrange(1, 7)]
            words[5:30] = (phrase * 30)[:25]
        found = find_runs(np.array(words, np.int64), min_length, min_repeats)
        assert list(map(tuple, found.tolist())) == runs_by_comparing(words, min_length, min_repeats)


def test_texts_keep_their_runs_apart(spark):
    phrase, filler = "buy one now ", " ".join(f"w{n}" for n in range(WORDS_AT_ONCE // 2))
    rows = [
        (1, "see " + phrase * 5 + "or never"), (1, phrase * 2), (2, phrase * 2), (None, None), (3, ""), (4, " \n\t"),
        (5, "ha " * 6 + "é\u00a0 x"), (6, filler + " no" * 9), (7, filler), (8, "no " * 5),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as runs", "1 as collapsed").coalesce(1)
    out = with_runs(df)
    assert out.columns == [*df.columns, "repetition"]
    found = [(r.doc_id, [tuple(x) for x in r.repetition.runs], r.repetition.collapsed) for r in out.collect()]
    assert found == [
        (1, [(1, 15, 3)], "see buy one now or never"), (1, [], "buy one now buy one now"), (2, [], "buy one now buy one now"),
        (None, [], ""), (3, [], ""), (4, [], ""), (5, [(0, 6, 1)], "ha é\u00a0 x"),
        (6, [(WORDS_AT_ONCE // 2, 9, 1)], filler + " no"), (7, [], filler), (8, [], "no no no no no"),
    ]
    assert with_runs(df.limit(0)).count() == 0
