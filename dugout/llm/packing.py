"""Packing tokenised documents into sequences of one length, with as few sequences as possible.

Only the lengths matter for that, and a sequence of ``capacity`` tokens knows no more than ``capacity`` of them. So the table is
counted by length, and the counts are divided over *patterns*: choices of a few lengths that fill a sequence exactly. How often to
use each pattern is a least-squares fit to the counts, without negative numbers. The fit is rounded to whole sequences, and
what rounding leaves over is packed longest first into the fullest sequence with room. The plan's size depends on the capacity
alone, not on the number of documents. Each document then finds its place from its number among those of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.token_files import encoder
from dugout.sources.sinks import cut_lineage

PIECES = "number long, doc_id long, piece int, start long, length int, ids binary"
#: Pieces of one length are numbered in blocks of about this many rows.
BLOCK_ROWS = 50_000


def exact_patterns(capacity: int, present: np.ndarray, most_documents: int) -> np.ndarray:
    """All patterns of one or two lengths that add up to ``capacity``, with up to ``most_documents`` documents.

    Rows are (length, times, other length, other times). Only lengths that are ``present`` are used. A pattern of one length
    names it twice, the second time with zero documents.
    """
    found = []
    for times in range(1, most_documents + 1):
        lengths = np.arange(1, capacity // times + 1)
        rest = capacity - times * lengths
        alone = lengths[rest == 0]
        found.append(np.stack([alone, np.full_like(alone, times), alone, np.zeros_like(alone)], axis=1))
        for others in range(1, min(times, most_documents - times) + 1):
            fits = (rest > 0) & (rest % others == 0)
            pair = np.stack([lengths[fits], np.full(fits.sum(), times), rest[fits] // others, np.full(fits.sum(), others)], axis=1)
            found.append(pair[pair[:, 0] < pair[:, 2]] if times == others else pair[pair[:, 0] != pair[:, 2]])
    patterns = np.concatenate(found)
    return patterns[present[patterns[:, 0]] & present[patterns[:, 2]]]


def fit_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = 2000) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the counts by length (accelerated projected gradient).

    A missing long document costs more than a short one, since short ones fit in anywhere later.
    """
    lengths, times = patterns[:, [0, 2]].ravel(), patterns[:, [1, 3]].ravel().astype(float)
    weight = np.sqrt(np.arange(len(counts)) / len(counts))

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, np.repeat(x, 2) * times, len(counts))

    def back(error: np.ndarray) -> np.ndarray:
        return (error[lengths] * times).reshape(-1, 2).sum(axis=1)

    x = np.ones(len(patterns))
    for _ in range(50):  # the largest curvature bounds the step
        x = back(weight**2 * used(x))
        top = np.linalg.norm(x)
        x /= top
    x, ahead, momentum = np.zeros(len(patterns)), np.zeros(len(patterns)), 1.0
    for _ in range(steps):
        moved = np.maximum(0, ahead - back(weight**2 * (used(ahead) - counts)) / (1.05 * top))
        if ((ahead - moved) * (moved - x)).sum() > 0:
            momentum = 1.0
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = moved + (momentum - 1) / following * (moved - x), moved, following
    return x


def pack_leftovers(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Pack documents given by their number per length, longest first into the fullest sequence with room.

    Yields contents (length and times, in order) with the number of sequences that have them. Sequences alike stay together.
    """
    rooms: list[list[tuple[list[tuple[int, int]], int]]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room < capacity and not rooms[room]:
                room += 1
            content, alike = rooms[room].pop() if rooms[room] else ([], left)
            times = min(room // length, left)
            filled = min(alike, left // times)
            if filled < alike and content:
                rooms[room].append((content, alike - filled))
            rooms[room - times * length].append(([*content, (length, times)], filled))
            left -= times * filled
    for group in rooms:
        yield from group


@dataclass
class Plan:
    """Places for all documents of a table, by length and number.

    Documents ``first[k]`` to ``first[k + 1]`` in the order of length and number go to sequences from ``sequence[k]`` on, ``times[k]``
    of them to each, from ``offset[k]`` on in steps of their length.
    """

    before: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with these lengths and numbers, counted from 0 within a length."""
        position = self.before[lengths] + numbers
        k = np.searchsorted(self.first, position, side="right") - 1
        turn, within = np.divmod(position - self.first[k], self.times[k])
        return self.sequence[k] + turn, self.offset[k] + within * lengths


def plan_packing(counts: np.ndarray, capacity: int, most_documents: tuple[int, ...] = (2, 4, 16)) -> Plan:
    """Plan sequences for ``counts[n]`` documents of each length ``n`` up to ``capacity``.

    Patterns with many documents use up short ones that long ones may need. So the fit is made once for each entry of
    ``most_documents``, and the plan with the fewest sequences counts.
    """
    plans = [plan_patterns(np.asarray(counts, np.int64), capacity, most) for most in most_documents]
    return min(plans, key=lambda plan: plan.sequences)


def plan_patterns(counts: np.ndarray, capacity: int, most_documents: int) -> Plan:
    """The plan from patterns of up to ``most_documents`` documents, and leftovers packed one by one."""
    patterns = exact_patterns(capacity, counts > 0, most_documents)
    left, uses = counts.copy(), []
    if len(patterns):
        x = fit_counts(patterns, counts.astype(float))
        # Whole sequences first, then one more of each pattern while documents last, largest remainder first.
        for amounts, order in ((np.floor(x), np.argsort(-x, kind="stable")), (np.ceil(x % 1), np.argsort(-(x % 1), kind="stable"))):
            for p in order[amounts[order] > 0]:
                a, i, b, j = patterns[p].tolist()
                use = int(min(amounts[p], left[a] // i, left[b] // j if j else amounts[p]))
                if use:
                    left[a] -= use * i
                    left[b] -= use * j
                    uses.append(([(a, i), (b, j)] if j else [(a, i)], use))
    uses.extend(pack_leftovers(left, capacity))

    rows, sequence = [], 0
    for content, alike in uses:
        offset = 0
        for length, times in content:
            rows.append((length, sequence, times, offset, alike))
            offset += length * times
        sequence += alike
    rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
    first = np.concatenate([[0], np.cumsum(rows[:, 2] * rows[:, 4])])[:-1]
    return Plan(np.cumsum(counts) - counts, first, rows[:, 1], rows[:, 2], rows[:, 3], sequence)


def token_pieces(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's token ids with ``end_id`` behind them, cut into pieces of ``capacity`` ids; the last may be shorter.

    Returns ``number`` (different for every row), ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before it), ``length``
    and ``ids`` as little-endian 32-bit numbers. NULL and empty texts have the end id only. ``tokenizer_file`` defaults to the
    word tokenizer in the folder that ``TOKENIZER_DIR`` names. The pieces are written once to shared storage.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as source:
        tokenizer_json = source.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer_json), TaskContext.get().partitionId() << 40
        names = ["number", "doc_id", "piece", "start", "length", "ids"]
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0), batch.column(1)):
                ids = encode(body.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((number, key.as_py(), piece, at // 4, len(part) // 4, part))
                    number += 1
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return cut_lineage(rows.mapInArrow(cut, PIECES), "token-pieces")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of a table with ``number`` and ``length`` its ``sequence_id`` and ``offset``.

    ``number`` tells rows apart. Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Lengths lie
    between 1 and ``capacity``; other columns stay as they are. An empty table stays empty.
    """
    lengths = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()  # at most one row per possible length
    counts = np.zeros(capacity + 1, np.int64)
    for row in lengths:
        if not 1 <= row["length"] <= capacity:
            raise ValueError(f"a piece of {row['length']} tokens does not fit into {capacity}")
        counts[row["length"]] = row["n"]
    plan = plan_packing(counts, capacity)

    # A length that very many rows share is numbered in blocks, each block from the number of rows before it.
    shares = F.expr(f"element_at(array({', '.join(map(str, counts // BLOCK_ROWS + 1))}), length + 1)")
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64("number"), shares))
    sizes = blocked.groupBy("length", "_block").agg(F.count("*").alias("_rows"))
    so_far = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_block", F.coalesce(F.sum("_rows").over(so_far), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("length", "_block").orderBy("number"))
    numbered = blocked.join(starts, ["length", "_block"]).withColumn("_place", F.col("_before") + place - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    found = numbered.withColumn("_at", placed(F.col("length").cast("long"), "_place"))
    return found.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.expr("aggregate(parts, X'', (all, p) -> concat(all, p.ids))").alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
