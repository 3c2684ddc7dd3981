"""Near-duplicates, benchmark items, mixing and licences over small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dugout.llm import decontamination, licenses, mixing, near_duplicates

WORDS = [f"w{n}" for n in range(400)]


def text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_bucket_links_connect_what_brute_force_connects():
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(40)]
    fps = {c ^ sum(1 << b for b in set(draw.choices(range(64), k=draw.randrange(6)))) for c in centres for _ in range(30)}
    fps = np.array(sorted(fps), np.uint64)
    close = [(i, i + 1 + j) for i in range(len(fps)) for j in np.flatnonzero(np.bitwise_count(fps[i + 1 :] ^ fps[i]) <= 4)]
    expected = groups_of(range(len(fps)), close)
    place = {int(f): i for i, f in enumerate(fps)}
    small = near_duplicates.link_small(fps, np.arange(len(fps))[::-1].copy(), 4)
    for found in (small, near_duplicates.link_large(fps, 4)):
        links = [(place[int(x)], place[int(y)]) for a, b in found for x, y in zip(a, b)]
        assert groups_of(range(len(fps)), links) == expected


def test_near_duplicate_groups_over_odd_rows(spark):
    base = text(1, 300)
    rows = [(7, base), (3, base.upper()), (9, base + " one"), (5, text(2, 300)), (1, None), (2, "  "), (4, ""), (None, base), (6, "short"), (6, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as fp")
    found = near_duplicates.near_duplicate_groups(df).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(7, 3), (3, 3), (9, 3), (None, 3), (5, 5), (1, 1), (2, 1), (4, 1), (6, 6)}
    assert near_duplicates.near_duplicate_groups(df.limit(0)).count() == 0


def test_every_group_keeps_one_row_whatever_its_ids(spark):
    base, alone, twin = text(1, 300), text(2, 300), text(3, 300)
    rows = [(7, base), (3, base.upper()), (None, base), (None, alone), (5, twin), (5, twin), (5, text(4, 300)), (None, None), (8, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(df)
    expected = [(3, base.upper()), (None, alone), (5, twin), (5, text(4, 300)), (8, "")]
    assert kept.columns == df.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_a_leak_removes_its_own_row_only(spark):
    item, clean, other = text(10, 60), text(12, 80), text(13, 80)
    df = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, other)], "doc_id long, text string")
    kept = decontamination.drop_leaks(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, clean), (1, other)], key=str)


def test_benchmark_items_are_found_with_small_changes_only(spark):
    item, other = text(10, 60).split(), text(11, 60)
    changed, rewritten = item.copy(), item.copy()
    changed[30] = "new"
    rewritten[5:60:8] = ["new"] * 7
    docs = {
        1: f"{text(20, 90)} {' '.join(item).upper()}. {text(21, 50)}", 2: " ".join(changed), 3: text(22, 500),
        4: " ".join(rewritten), 5: None, 6: "", 7: "two words", 8: "some two words more than five",
    }
    df = spark.createDataFrame([*docs.items(), (1, docs[1])], "doc_id long, text string").selectExpr("*", "1 as h", "2 as windows")
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, other), (3, None), (4, "Two, words!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word) for r in decontamination.find_items(df, items).collect()}
    assert found == {(1, 1): (1.0, 90), (2, 1): (round(51 / 61, 3), 0), (7, 4): (1.0, 0)}
    kept = decontamination.without_items(df, decontamination.find_items(df, items))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 8]
    assert decontamination.find_items(df.limit(0), items).count() == decontamination.find_items(df, items.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [20_000, 60])
def test_mix_meets_targets_and_limits(spark, block_rows):
    draw = random.Random(5)
    rows = [(n, draw.choice(["a", "a", "a", "b", None]), draw.choice([0, 5, draw.randrange(1, 900)])) for n in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first = mixing.mix_sources(sizes, [3, 1, 2], block_rows=block_rows).collect()
    again = mixing.mix_sources(sizes.repartition(7), [3, 1, 2], block_rows=block_rows).collect()
    assert sorted(first, key=str) == sorted(again, key=str) and len(first) == len(rows)
    assert {r.copies for r in first} <= {0, 1, 2}
    targets = {r.source: r.target for r in first}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[2] for r in rows))
    for source, target in targets.items():
        assert sum(r.size * r.copies for r in first if r.source == source) == pytest.approx(target, rel=0.01)


def test_targets_reshare_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 100), (3, "c", 90)], "doc_id long, source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2.0).collect()}
    # 300 words: a is full at 20, the other 280 are split 1 to 2, and c is full at 180, which leaves 100 for b.
    assert found == pytest.approx({"a": 20, "b": 100, "c": 180})
    assert mixing.mix_sources(sizes.limit(0)).count() == 0


def test_licence_notices_are_named_and_confirmed(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    docs = [(n, f"{text(n, 30)}\n{text(n + 500, 12)}") for n in range(60)]
    docs += [(100, f"{text(1, 9)}\n{notice}"), (101, "Released under the MIT License."), (102, None), (103, ""), (104, "All rights reserved.")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as line", "2 as pair")
    found = {(r.doc_id, r.paragraph, r.family, r.confirmed) for r in licenses.find_notices(df).collect()}
    assert found == {(100, 1, "apache-2.0", True), (101, 0, "mit", True), (104, 0, "all-rights-reserved", True)}


def test_a_frequent_notice_in_other_words_is_listed(spark):
    footer = "This page is licensed under a Creative Commons Attribution License."
    docs = [(n, f"{text(n, 30)}\n{text(n + 500, 12)}" + f"\n{footer}" * (n % 3 == 0)) for n in range(90)]
    docs += [(100, "Released under the MIT License.")]
    found = licenses.find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph) for r in found} == {(n, 2) for n in range(0, 90, 3)} | {(100, 0)}


def test_notices_are_confirmed_for_their_own_version_only(spark):
    docs = [(n, text(n, 30)) for n in range(60)]
    work, library = "This work is licensed under the GNU General Public License", "This library is licensed under the GNU Lesser General Public License"
    docs += [(100, f"{work}, version 2."), (101, f"{work}, version 3."), (102, f"{library}, version 2.1."), (103, f"{library}, version 3.0."), (104, f"{work}, version 1.")]
    found = licenses.find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.family) for r in found if r.confirmed} == {(100, "gpl-2.0"), (101, "gpl-3.0"), (102, "lgpl-2.1"), (103, "lgpl-3.0")}
    assert len(found) == 5


def test_wrapped_notices_are_confirmed_once(spark):
    headers = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.",
        "bsd-3-clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
        "gpl-3.0": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or",
    }
    docs = [(n, text(n, 30)) for n in range(60)]
    docs += [(100 + n, f"{text(n, 20)}\n\n{header}\n\n{text(n, 9)}") for n, header in enumerate(headers.values())]
    found = licenses.find_notices(spark.createDataFrame(docs, "doc_id long, text string")).where("confirmed").collect()
    assert {(r.doc_id - 100, r.family) for r in found} == set(enumerate(headers)) and len(found) == len(headers)


def test_filters_keep_columns_of_any_name(spark):
    item = text(10, 60)
    df = spark.createDataFrame([(1, text(1, 80)), (2, text(1, 80)), (3, item)], "doc_id long, text string").selectExpr(
        "*", "doc_id as _row", "'a' as _fp", "'b' as _content", "'c' as _text", "'d' as document", "'e' as _id")
    rows = {r.doc_id: tuple(r) for r in df.collect()}
    assert {r.doc_id: tuple(r) for r in near_duplicates.keep_one_of_each(df).collect()} == {1: rows[1], 3: rows[3]}
    kept = decontamination.drop_leaks(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == df.columns and {r.doc_id: tuple(r) for r in kept.collect()} == {1: rows[1], 2: rows[2]}
    for empty in (near_duplicates.keep_one_of_each(df.limit(0)), decontamination.drop_leaks(df.limit(0), df.selectExpr("doc_id as item_id", "text"))):
        assert empty.count() == 0 and empty.columns == df.columns


def test_the_copy_of_the_documents_is_packed_tightly(spark):
    df = spark.createDataFrame([(1, text(1, 80)), (2, text(2, 80))], "doc_id long, text string")
    copies = [f for f in near_duplicates.keep_one_of_each(df).inputFiles() if "numbered-documents" in f]
    assert copies and all(f.endswith(".zstd.parquet") for f in copies)
