"""Benchmark items in documents, against a plain comparison with every window. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from dugout.llm.decontamination import find_items


def shingle_counts(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def best_window(words, item):
    """The highest weighted similarity of an item with any window of its length, cut at the text's ends."""
    wanted, best = shingle_counts(item), 0.0
    for start in range(5 - len(item), len(words) - 4):
        window = shingle_counts(words[max(start, 0) : start + len(item)])
        common = (window & wanted).total()
        best = max(best, common / (window.total() + wanted.total() - common))
    return best


def test_altered_items_are_found_as_by_comparing_every_window(spark):
    draw = random.Random(11)
    vocabulary = [f"w{n}" for n in range(400)]
    items = [[draw.choice(vocabulary) for _ in range(draw.choice([16, 40, 60, 90]))] for _ in range(40)]
    documents = []
    for n in range(160):
        item = list(items[n % 40])
        for _ in range(n // 40):
            place = draw.randrange(len(item))
            item[place : place + 1] = draw.choice([[], ["new"], [item[place], "more"]])
        if n % 3 == 0:  # other words at the end cost the fewest shingles for each word
            tail = len(item) // 10
            item[len(item) - tail :] = [draw.choice(vocabulary) for _ in range(tail)]
        around = [[draw.choice(vocabulary) for _ in range(draw.randrange(60))] for _ in range(2)]
        documents.append(around[0] + item + around[1])
    found = find_items(
        spark.createDataFrame([(n, " ".join(d)) for n, d in enumerate(documents)], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string"),
    )
    found = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    expected = {(n, n % 40) for n, d in enumerate(documents) if best_window(d, items[n % 40]) >= 0.8}
    assert len(expected) > 60 and set(found) <= expected
    assert len(found) >= 0.98 * len(expected)
