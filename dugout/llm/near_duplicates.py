"""Near-duplicate documents by SimHash fingerprints, compared with bit-sliced arithmetic.

A fingerprint has a bit for each majority among the hashes of a text's shingles, so similar texts differ in few bits. If two
fingerprints differ in at most ``r`` bits and are cut into ``r + 2`` bands, at least two bands are equal. So fingerprints meet
in one bucket per pair of bands, and every pair within the radius meets at least once.

Inside a bucket the fingerprints are stored vertically: one bit plane holds the same bit of 64 fingerprints in each machine
word. Comparing then takes a few word operations per plane, which add the differing bits of 64 pairs at once into counters
that are themselves bit planes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.components import component_roots
from dugout.llm.kept import forget
from dugout.llm.skew import join_facts, with_key_facts
from dugout.sources.sinks import cut_lineage

BITS, SEED = 64, 42
SHINGLES_AT_ONCE = 1 << 16
#: Buckets up to this size are compared together, all at one distance in the sorted order; larger ones one by one.
SMALL_BUCKET = 64
QUERIES_AT_ONCE = 256
LANES_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 1 << 18
FULL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text: A-Z in lower case, words between ASCII white space, shingles hashed with XXH64 (seed 42).

    Repeated shingles count each time. A text with fewer words has one shingle of all its words; one without words has
    fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), SHINGLES_AT_ONCE):
        pieces = slice(first, first + SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[pieces], ends[pieces])]
        by_byte = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(by_byte, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id and fingerprint (as a signed 64-bit number)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fp long")


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Store fingerprints vertically: row ``b`` holds bit ``b`` of all of them, 64 to a word."""
    lanes = np.zeros(-(-len(fingerprints) // 64) * 64, np.uint64)
    lanes[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def pack_lanes(flags: np.ndarray, words: int) -> np.ndarray:
    """One bit per flag, 64 to a word."""
    packed = np.zeros(words * 8, np.uint8)
    bits = np.packbits(flags, bitorder="little")
    packed[: len(bits)] = bits
    return packed.view(np.uint64)


def lanes_within(difference: Callable[[int], np.ndarray], asked: np.ndarray, radius: int) -> np.ndarray:
    """Which of the asked lanes differ in at most ``radius`` bits.

    ``difference(b)`` gives the lanes that differ in bit ``b``. Each plane is added to the counters with carries saved as
    planes. A lane that runs over the counters or the radius is out, and the work ends once all lanes are.
    """
    counters, out = [np.zeros_like(asked) for _ in range(radius.bit_length())], ~asked
    for plane in range(BITS):
        carry = difference(plane)
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        out |= carry
        if plane % 8 == 7:
            above, equal = np.zeros_like(out), np.full_like(out, FULL)
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    above |= equal & counters[i]
                    equal &= ~counters[i]
            out |= above
            if (out == FULL).all():
                break
    return ~out


def set_lanes(words: np.ndarray) -> np.ndarray:
    """The numbers of the lanes that are set."""
    return np.flatnonzero(np.unpackbits(np.ascontiguousarray(words).view(np.uint8), bitorder="little"))


def link_small(fps: np.ndarray, left: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links inside many small buckets that lie one after the other; ``left`` counts the rows after each in its bucket."""
    planes = np.pad(to_planes(fps), ((0, 0), (0, 2)))
    words = planes.shape[1] - 2
    for distance in range(1, int(left.max(initial=0)) + 1):
        skip, shift = np.uint64(distance % 64), np.uint64(-distance % 64)
        at = distance // 64
        asked = pack_lanes(left >= distance, words)
        busy = np.flatnonzero(asked)

        def difference(plane: int) -> np.ndarray:
            row = planes[plane]
            moved = row[busy + at] >> skip | row[busy + at + 1] << shift if skip else row[busy + at]
            return row[busy] ^ moved

        close = np.zeros(words, np.uint64)
        close[busy] = lanes_within(difference, asked[busy], radius)
        first = set_lanes(close)
        yield fps[first], fps[first + distance]


def link_large(fps: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each group of a large bucket to one member: a search outward from one fingerprint at a time.

    Fingerprints already reached are no longer compared, so a dense group of near copies costs little more than its size.
    """
    waiting = fps
    while len(waiting) > 1:
        root, edge, waiting = waiting[0], waiting[:1], waiting[1:]
        while len(edge) and len(waiting):
            queries, edge, reached = edge[:QUERIES_AT_ONCE], edge[QUERIES_AT_ONCE:], []
            for start in range(0, len(waiting), LANES_AT_ONCE):
                block = waiting[start : start + LANES_AT_ONCE]
                planes = to_planes(block)
                asked = np.repeat(pack_lanes(np.ones(len(block), bool), planes.shape[1])[None], len(queries), axis=0)

                def difference(plane: int) -> np.ndarray:
                    bit = (queries >> np.uint64(plane) & np.uint64(1)) * FULL
                    return planes[plane][None] ^ bit[:, None]

                reached.append(start + set_lanes(np.bitwise_or.reduce(lanes_within(difference, asked, radius), axis=0)))
            near = np.concatenate(reached)
            if len(near):
                yield np.full(len(near), root), waiting[near]
                edge = np.concatenate([edge, waiting[near]])
                waiting = np.delete(waiting, near)


def bucket_links(keys: np.ndarray, fps: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of all buckets in rows sorted by key."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    left = np.repeat(starts + sizes, sizes) - np.arange(len(keys)) - 1
    of = np.repeat(sizes, sizes)
    small = (of > 1) & (of <= SMALL_BUCKET)
    yield from link_small(fps[small], left[small], radius)
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        yield from link_large(fps[start : start + size], radius)


def band_keys(fp: str, radius: int) -> Column:
    """The buckets of a fingerprint: for each pair of its ``radius + 2`` bands, the pair's number and both bands' bits."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    bands = [f"(shiftrightunsigned({fp}, {a}) & {(1 << (b - a)) - 1}L)" for a, b in zip(edges, edges[1:])]
    pairs = [f"xxhash64({n}, {x}, {y})" for n, (x, y) in enumerate(combinations(bands, 2))]
    return F.expr(f"array({', '.join(pairs)})")


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits, from a table of distinct ``fp``.

    Buckets keep a spanning set of links only, never all pairs of a group.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            fps = np.concatenate([fps, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys) >= ROWS_AT_ONCE and keys[0] != keys[-1]:
                whole = int(np.searchsorted(keys, keys[-1]))
                yield from found(keys[:whole], fps[:whole])
                keys, fps = keys[whole:], fps[whole:]
        if len(keys):
            yield from found(keys, fps)

    def found(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a, b in bucket_links(keys, fps, radius):
            if len(a):
                columns = [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (a, b)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    keyed = fingerprints.select(F.explode(band_keys("fp", radius)).alias("key"), "fp")
    return keyed.repartition("key").sortWithinPartitions("key", "fp").mapInArrow(link, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fp`` and ``component_id``, the smallest id it can reach.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and groups are all that links connect.
    Equal fingerprints are compared once. NULL and empty texts have fingerprint zero and are linked like any other. A row
    with a NULL id belongs to a group but never names it. Repeated rows stay; other columns are ignored.
    """
    hashed = cut_lineage(with_fingerprints(documents, shingle_words, doc_id, text), "fingerprints")
    nodes = cut_lineage(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = component_roots(fingerprint_links(nodes.select("fp"), radius)).withColumnRenamed("node", "fp")
    members = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    grouped = with_key_facts(members, "root", {"component_id": ("min", F.col("first"))}, ["fp"])
    return join_facts(hashed, grouped.select("fp", "component_id"), "fp", ["doc_id"])


def keep_one_of_each(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents with one row left of each group of near-duplicates, grouped as in :func:`near_duplicate_groups`.

    The row with the smallest id stays; rows with a NULL id come last. Rows that share an id are told apart by their text
    and then by a row number, so every group keeps exactly one row. The documents are written once with these keys, packed tightly
    since the copy is as large as the input, and their own columns may have any names. An empty table stays empty.
    """

    @F.pandas_udf("long")
    def fingerprints(texts):
        import pandas as pd

        forget()
        return pd.Series(np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    body = F.col(text).cast("string")
    keys = {"_fp": fingerprints(body), "_content": F.xxhash64(body), "_row": F.monotonically_increasing_id()}
    keys |= {"_id": F.col(doc_id), "document": F.struct("*")}
    rows = cut_lineage(documents.select(*[value.alias(name) for name, value in keys.items()]), "numbered-documents", codec="zstd")
    order = F.struct(F.col("_id").isNull().alias("unnamed"), "_id", "_content", "_row")
    nodes = cut_lineage(rows.groupBy(F.col("_fp").alias("fp")).agg(F.min(order).alias("first")), "fingerprints")
    roots = component_roots(fingerprint_links(nodes.select("fp"), radius)).withColumnRenamed("node", "fp")
    members = nodes.join(roots, "fp", "left").groupBy(F.coalesce("root", "fp").alias("root")).agg(F.min("first").alias("first"))
    return rows.join(members.select("first._row"), "_row", "left_semi").select("document.*")
