"""Ranked search: the best documents for each of many queries, without scoring documents that cannot be among them.

Documents lie in blocks. The index has a row per block and term with the places and counts of the documents that hold the term.
A term's impact is what it adds to a document's score. For every block two kinds of bounds are worked out before any query
runs: the greatest impact of each term, and for pairs of terms that queries name together the greatest sum of both impacts in
one document that holds both. Rare terms seldom meet, so such a pair's bound is often far below the sum of its two maxima.

A query then joins its terms in a block into disjoint pairs where that tightens the bound most. The pairs and single terms with
the smallest bounds, as many as cannot reach the score to beat, are set aside: documents that hold only those are skipped. The rest
are scored, with the terms set aside added only to documents that may still get there. The score to beat comes from a few blocks
searched first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.decontamination import small_side
from dugout.sources.sinks import cut_lineage

#: A block of the index ends with the document that brings it to this many terms.
BLOCK_TERMS = 4_000_000
#: So many blocks are searched first, and so many queries at a time.
FIRST_BLOCKS, QUERIES_AT_ONCE = 8, 2000
NO_ID = -(2**63)
INDEX = "block long, term string, docs array<long>, counts array<int>"
#: Bytes that part terms become spaces, and A-Z lower case. Terms are runs of ASCII letters, digits and all other characters.
SIGNS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(SIGNS).split()


def index_block(block: int, ids: list[int], words: list[int], lengths: list[int], known: dict[bytes, int]) -> pa.RecordBatch:
    """The index rows of a block: the empty term lists all its documents and their lengths, the others their places and counts."""
    docs = np.repeat(np.arange(len(ids)), lengths)
    pairs, counts = np.unique(np.array(words, np.int64) * len(ids) + docs, return_counts=True)
    terms, places = np.divmod(pairs, max(1, len(ids)))
    ends = np.concatenate([[0, len(ids)], len(ids) + np.searchsorted(terms, np.arange(1, len(known) + 1))]).astype(np.int32)
    columns = [
        pa.array(np.full(len(known) + 1, block)),
        pa.array(["", *(term.decode() for term in known)], pa.string()),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.array(ids, np.int64), places]))),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([lengths, counts]).astype(np.int32))),
    ]
    return pa.RecordBatch.from_arrays(columns, ["block", "term", "docs", "counts"])


def build_index(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", block_documents: int = 8192) -> DataFrame:
    """Index every document with at least one term, in blocks of up to ``block_documents``, and write the index to shared storage.

    Documents may share an id or have none. Other columns are ignored. An empty table gives an empty index.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, words, lengths, known = [], [], [], {}
        for batch in batches:
            for key, body in zip(batch.column(0), batch.column(1)):
                terms = terms_of(body.as_py())
                if not terms:
                    continue
                ids.append(NO_ID if key.as_py() is None else key.as_py())
                words.extend([known.setdefault(term, len(known)) for term in terms])
                lengths.append(len(terms))
                if len(ids) >= block_documents or len(words) >= BLOCK_TERMS:
                    yield index_block(block, ids, words, lengths, known)
                    block, ids, words, lengths, known = block + 1, [], [], [], {}
        if ids:
            yield index_block(block, ids, words, lengths, known)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return cut_lineage(rows.mapInArrow(indexed, INDEX), "search-index")


class Block:
    """The lists of one block: impacts of the terms that queries ask for."""

    def __init__(self, rows: pd.DataFrame, weights: dict[str, int], documents: int, terms: int):
        lists = dict(zip(rows["term"], zip(rows["docs"], rows["counts"])))
        self.ids, lengths = lists.pop("")
        norm = 50 + 50 * lengths.astype(np.int64) * documents // terms
        self.lists = {}
        for term, (docs, counts) in lists.items():
            counts = counts.astype(np.int64)
            self.lists[term] = docs, weights[term] * (10**9 * counts // (1000 * counts + 20 * norm[docs]))

    def bounds(self, pairs: dict[str, list[str]]) -> Iterator[tuple[str, str | None, int]]:
        """The greatest impact of each term, and the greatest sum of each pair in a document that holds both (0 without one)."""
        both = np.zeros(len(self.ids), np.int64)
        for term, (docs, impacts) in self.lists.items():
            yield term, None, int(impacts.max())
            both[docs] = impacts + 1
            for other in pairs.get(term, ()):
                if other in self.lists:
                    others, more = self.lists[other]
                    met = both[others]
                    yield term, other, int(np.where(met > 0, met - 1 + more, 0).max())
            both[docs] = 0

    def search(self, terms: list[str], bounds: dict[tuple[str, str | None], int], least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` best documents with at least the score ``least`` (1 or more), best first."""
        groups = combine(terms, bounds)
        reach = np.cumsum([bound for bound, _ in groups])
        aside = int(np.searchsorted(reach, least))  # these together stay below the score to beat
        if aside == len(groups):
            return self.ids[:0], self.ids[:0]
        scores = np.zeros(len(self.ids), np.int64)
        for _, members in groups[aside:]:
            for term in members:
                docs, impacts = self.lists[term]
                scores[docs] += impacts
        left = np.flatnonzero(scores + (reach[aside - 1] if aside else 0) >= least)
        for place in range(aside - 1, -1, -1):
            for term in groups[place][1]:
                docs, impacts = self.lists[term]
                at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                scores[left] += np.where(docs[at] == left, impacts[at], 0)
            left = left[scores[left] + (reach[place - 1] if place else 0) >= least]
        best = left[np.lexsort((self.ids[left], -scores[left]))[:k]]
        return self.ids[best], scores[best]


def combine(terms: list[str], bounds: dict[tuple[str, str | None], int]) -> list[tuple[int, list[str]]]:
    """Divide a query's terms into pairs and single terms, each with a bound on what it adds to any document, smallest first.

    A document with only one term of a pair gets no more than the greater of the two maxima.
    """
    alone = {term: bounds[term, None] for term in terms if (term, None) in bounds}
    savings = []
    for pair in zip(terms, terms[1:]):
        if pair in bounds:
            a, b = alone[pair[0]], alone[pair[1]]
            bound = max(a, b, bounds[pair])
            savings.append((bound - a - b, bound, pair))
    groups = []
    for _, bound, pair in sorted(savings):
        if pair[0] in alone and pair[1] in alone:
            groups.append((bound, list(pair)))
            del alone[pair[0]], alone[pair[1]]
    groups.extend((bound, [term]) for term, bound in alone.items())
    return sorted(groups)


def search(index: DataFrame, queries: DataFrame, k: int = 50, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score sums ``w * (10**9 * tf div (1000 * tf + 20 * m))`` over the query's different terms. ``w`` is
    ``floor(1000 * ln((2 N + 2) / (2 df + 1)))`` for ``df`` of ``N`` documents, and ``m`` is 50 plus 50 times the document's
    length by the mean length. Documents with score 0 are left out, equal scores come by ascending id. Queries that share an id
    count as one with the terms of all. Queries without terms, and searches in an empty index, give no rows.
    """
    split = F.arrow_udf(lambda texts: pa.array([sorted({w.decode() for w in terms_of(t.as_py())}) for t in texts], pa.list_(pa.string())), "array<string>")
    asked = queries.select(F.col(item_id).alias("item_id"), F.explode(split(F.col(text).cast("string"))).alias("term")).distinct()
    asked = cut_lineage(asked, "query-terms")
    parts = -(-asked.select("item_id").distinct().count() // QUERIES_AT_ONCE)
    totals = index.where("term = ''").agg(F.sum(F.size("docs")), F.sum(F.expr("aggregate(counts, 0L, (n, c) -> n + c)"))).first()
    results = [_search_part(index, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == n), k, *totals) for n in range(parts) if totals[0]]
    if not results:
        return asked.selectExpr("item_id", "1 as rank", "0L as doc_id", "0L as score").where("false")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search_part(index: DataFrame, asked: DataFrame, k: int, documents: int, terms: int) -> DataFrame:
    """The results of a bounded number of queries."""
    lists = index.join(small_side(asked.select("term").distinct()), "term")
    held = {r["term"]: r["n"] for r in lists.groupBy("term").agg(F.sum(F.size("docs")).alias("n")).collect()}
    weights = {term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in held.items()}
    items: dict = {}
    for row in asked.collect():
        if row["term"] in weights:
            items.setdefault(row["item_id"], []).append(row["term"])
    pairs: dict[str, list[str]] = {}
    for chosen in items.values():  # rare terms next to each other
        chosen.sort(key=lambda term: (-weights[term], term))
        for a, b in zip(chosen, chosen[1:]):
            if b not in pairs.setdefault(a, []):
                pairs[a].append(b)
    names = list(items)
    blocks = index.where("term = ''").unionByName(lists.select(*index.columns))

    def bounded(rows: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(Block(rows, weights, documents, terms).bounds(pairs), columns=["term", "other", "bound"])
        found.insert(0, "block", rows["block"].iloc[0])
        return found

    bounds = blocks.groupBy("block").applyInPandas(bounded, "block long, term string, other string, bound long")
    bounds = cut_lineage(bounds, "search-bounds")

    def best(least: dict[int, int]):
        def searched(rows: pd.DataFrame, limits: pd.DataFrame) -> pd.DataFrame:
            block, found = Block(rows, weights, documents, terms), []
            known = dict(zip(zip(limits["term"], limits["other"].where(limits["other"].notna(), None)), limits["bound"].tolist()))
            for number, name in enumerate(names):
                ids, scores = block.search(items[name], known, least.get(number, 1), k)
                found.append(pd.DataFrame({"query": number, "doc_id": ids, "score": scores}))
            return pd.concat(found)

        return searched

    def top(blocks: DataFrame, bounds: DataFrame, least: dict[int, int]) -> DataFrame:
        found = blocks.groupBy("block").cogroup(bounds.groupBy("block")).applyInPandas(best(least), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = [r["block"] for r in index.where("term = ''").select("block").orderBy(F.xxhash64("block")).limit(FIRST_BLOCKS).collect()]
    some = top(blocks.where(F.col("block").isin(first)), bounds.where(F.col("block").isin(first)), {})
    least = {r["query"]: r["score"] for r in some.where(F.col("rank") == k).collect()}
    ranked = cut_lineage(top(blocks, bounds, least), "search-results")
    listed = asked.sparkSession.createDataFrame(list(enumerate(names)), f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(F.broadcast(listed), "query").select("item_id", "rank", doc_id, "score")
