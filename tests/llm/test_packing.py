"""Packed sequences: exact round trip, no gaps, and close to the least possible number."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dugout.llm.packing import BLOCK_ROWS, exact_patterns, join_sequences, pack, plan_packing, token_pieces


def test_patterns_fill_a_sequence_exactly():
    patterns = exact_patterns(12, np.ones(13, bool), 4)
    found = {tuple(sorted([a] * i + [b] * j)) for a, i, b, j in patterns.tolist()}
    expected = set()

    def extend(chosen, left):
        if not left:
            expected.add(tuple(chosen))
        elif len(chosen) < 4:
            for length in range(chosen[-1] if chosen else 1, left + 1):
                extend([*chosen, length], left - length)

    extend([], 12)
    assert found == {p for p in expected if len(set(p)) <= 2} and len(found) == len(patterns)


@pytest.mark.parametrize("documents, longest", [(1, 5), (40, 64), (3000, 64), (60_000, 64), (60_000, 40), (60_000, 9)])
def test_plans_place_every_document_once_without_gaps(documents, longest):
    draw, capacity = np.random.default_rng(documents + longest), 64
    lengths = np.sort(draw.integers(1, longest + 1, documents))
    counts = np.bincount(lengths, minlength=capacity + 1)
    plan = plan_packing(counts, capacity)
    sequence, offset = plan.places(lengths, np.arange(documents) - np.searchsorted(lengths, lengths))
    order = np.lexsort((offset, sequence))
    sequence, offset, ends = sequence[order], offset[order], (offset + lengths)[order]
    begins = np.concatenate([[True], sequence[1:] != sequence[:-1]])
    assert (offset[begins] == 0).all() and (offset[~begins] == ends[:-1][~begins[1:]]).all() and ends.max() <= capacity
    least = max(-(-lengths.sum() // capacity), (2 * lengths > capacity).sum())  # few documents may need one or two more
    assert begins.sum() == plan.sequences <= 1.01 * least + 2


def test_documents_come_back_from_their_sequences(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["home", "run", "Café", "<|endoftext|>", "x1"], k=draw.choice([3, 40, 200]))) for _ in range(80)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id"), (90, None), (91, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as number", "'x' as ids").repartition(3)
    packed = pack(token_pieces(df, capacity=128), capacity=128)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted((-1 if key is None else key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for key, text in rows)
    found = {(r.number, r.piece): r for r in packed.collect()}
    sequences = {r.sequence_id: r for r in join_sequences(packed).collect()}
    documents, pieces = [], sorted(found.values(), key=lambda r: r.number)
    for r in pieces:
        whole = np.frombuffer(sequences[r.sequence_id].ids, "<u4")
        assert len(whole) <= 128 and r.doc_id in sequences[r.sequence_id].doc_ids
        ids = whole[r.offset : r.offset + r.length].tolist()
        if r.piece == 0:
            documents.append((-1 if r.doc_id is None else r.doc_id, []))
        assert len(documents[-1][1]) == r.start
        documents[-1][1].extend(ids)
    assert sorted(documents) == expected
    assert pack(token_pieces(df.limit(0), capacity=128), capacity=128).count() == 0


def test_a_frequent_length_is_numbered_in_blocks(spark):
    rows = spark.range(3 * BLOCK_ROWS).selectExpr("id as number", "if(id % 10 = 0, 3, 5) as length")
    found = pack(rows, capacity=10).toPandas()
    assert len(found) == 3 * BLOCK_ROWS and not found.duplicated(["sequence_id", "offset"]).any()
    assert found.groupby("sequence_id")["length"].sum().max() <= 10
