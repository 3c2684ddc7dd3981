"""Stretches of a text that repeat a phrase many times in a row.

A run is a stretch of consecutive words that repeats with a period and that no neighbouring word extends. Every run ends in a
*branching* square: two equal phrases in a row after which the repetition breaks. Those squares are found from a suffix array
of the words. Suffixes with ``d`` common first words form an interval of the array. A branching square of period ``d`` has its
two halves ``d`` words apart in two different children of such an interval. So it is enough to take the suffixes of all
children but the largest, and to look up whether the suffix ``d`` words before or after lies in the same interval. This takes
``n log n`` steps and no tree. Each square found is then rotated to the left as far as the repetition reaches.

Texts are handled many at a time: words are numbered afresh for every text, so no repetition crosses from one text to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are searched together until they have this many words. A longer text is searched alone.
WORDS_AT_ONCE = 200_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Suffixes:
    """A sorted list of suffixes, and for each power of two the order of the suffixes by that many words."""

    order: np.ndarray
    ranks: list[np.ndarray]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first words the suffixes at ``a`` and ``b`` have in common. No suffix may be paired with itself."""
        shared, tops, level = np.zeros(len(a), np.int64), [], np.arange(len(a))
        for rank in self.ranks:
            level = level[rank[a[level]] == rank[b[level]]]
            if not len(level):
                break
            tops.append(level)
        for power in reversed(range(len(tops))):
            level = tops[power]
            at, to = a[level] + shared[level], b[level] + shared[level]
            shared[level] += (self.ranks[power][at] == self.ranks[power][to]).astype(np.int64) << power
        return shared

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b`` are the same, for ``a`` before ``b``."""
        shared = np.zeros(len(a), np.int64)
        for power in reversed(range(len(self.ranks))):
            rank, at = self.ranks[power], a - shared - (1 << power)
            same = (at >= 0) & (rank[np.maximum(at, 0)] == rank[np.maximum(at + b - a, 0)])
            shared += same.astype(np.int64) << power
        return shared


def sort_suffixes(words: np.ndarray) -> Suffixes:
    """Sort the suffixes of a sequence of word numbers by prefix doubling. Suffixes already told apart are left alone."""
    count = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    slots = np.arange(count)
    ranks, rank, left, keys = [], np.full(count + 1, -1, np.int64), order, ordered
    while len(left):
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(new, len(keys)))
        rank = rank.copy()
        rank[left] = np.repeat(slots[new], sizes)
        order[slots] = left
        ranks.append(rank)
        open_groups = np.repeat(sizes > 1, sizes)
        left, slots = left[open_groups], slots[open_groups]
        following = rank[np.minimum(left + (1 << (len(ranks) - 1)), count)]
        keys = rank[left] * (count + 1) + following + 1
        place = np.argsort(keys, kind="stable")
        left, keys = left[place], keys[place]
    return Suffixes(order, ranks)


def nearest_not_above(lcp: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
    """For each place the nearest one before (``step`` -1) or after it (1) whose value is not greater."""
    near = np.arange(len(lcp)) + step
    active = places
    while len(active):
        active = active[lcp[near[active]] > lcp[active]]
        near[active] = near[near[active]]
    return near


def follow(near: np.ndarray, lcp: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place the last one reached by going on to the nearest place as long as the value stays the same."""
    last = np.arange(len(lcp))
    same = places[lcp[near[places]] == lcp[places]]
    last[same] = near[same]
    while len(same):
        further = last[last[same]]
        moved = further != last[same]
        last[same] = further
        same = same[moved]
    return last


def branching_squares(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods of all squares after which the repetition breaks."""
    order, count = suffixes.order, len(suffixes.order)
    place = np.append(suffixes.ranks[-1][:count], -1)
    # lcp[k] belongs to the border between the suffixes in slots k - 1 and k. Where it is 0, an interval of level 1 ends.
    lcp = np.zeros(count + 1, np.int64)
    alike = 1 + np.flatnonzero(suffixes.ranks[0][order[1:]] == suffixes.ranks[0][order[:-1]])
    lcp[alike] = suffixes.common(order[alike - 1], order[alike])
    before, after = nearest_not_above(lcp, alike, -1), nearest_not_above(lcp, alike, 1)
    first, last = follow(before, lcp, alike), follow(after, lcp, alike)
    # Children of an interval: one to the right of each of its borders, and one to the left of its first border.
    heads = alike[first[alike] == alike]
    begin, end = np.concatenate([alike, before[heads]]), np.concatenate([after[alike], heads])
    border = np.concatenate([alike, heads])
    owner = first[border]
    size = (end - begin) * (count + 1) + begin
    largest = np.zeros(count + 1, np.int64)
    np.maximum.at(largest, owner, size)
    small = size != largest[owner]
    begin, end, border, owner = begin[small], end[small], border[small], owner[small]

    widths = end - begin
    child = np.repeat(np.arange(len(widths)), widths)
    slot = np.arange(len(child)) - np.repeat(np.cumsum(widths) - widths, widths) + begin[child]
    start, period = order[slot], lcp[border][child]
    low, high = before[owner][child], after[last[owner]][child]
    found = []
    for other in (start + period, start - period):
        at = place[np.clip(other, -1, count)]
        inside = (other >= 0) & (at >= low) & (at < high) & ((at < begin[child]) | (at >= end[child]))
        found.append((np.minimum(start, other)[inside], period[inside]))
    squares = np.unique(np.stack([np.concatenate(part) for part in zip(*found)]), axis=1)
    return squares[0], squares[1]


def find_runs(words: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Runs in a sequence of word numbers: rows of start, length and smallest period, in order.

    A run has at least ``min_length`` words and ``min_repeats`` periods (two or more).
    """
    if len(words) < 2:
        return np.empty((0, 3), np.int64)
    suffixes = sort_suffixes(words)
    start, period = branching_squares(suffixes)
    reach = suffixes.common_before(start, start + period)
    runs = np.stack([start - reach, 2 * period + reach, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_repeats * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the period repeats as well, over the same words.
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: of each run its first period stays."""
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]


def search_texts(texts: pa.Array, min_length: int, min_repeats: int) -> pa.Array:
    """Runs and collapsed text of each text."""
    run_counts, runs, collapsed = [0], [np.empty((0, 3), np.int64)], []
    waiting: list[list[bytes]] = []
    numbers: list[int] = []
    known = 0

    def flush() -> None:
        ends = np.cumsum([len(words) for words in waiting])
        found = find_runs(np.array(numbers, np.int64), min_length, min_repeats)
        borders = np.searchsorted(found[:, 0], np.concatenate([[0], ends]))
        for words, end, a, b in zip(waiting, ends, borders[:-1], borders[1:]):
            own = found[a:b] - [end - len(words), 0, 0]
            run_counts.append(len(own))
            runs.append(own)
            collapsed.append(b" ".join(collapse(words, own) if len(own) else words).decode())

    for text in texts:
        words = (text.as_py() or "").encode("utf-8", "replace").split()
        if waiting and len(numbers) + len(words) > WORDS_AT_ONCE:
            flush()
            waiting, numbers, known = [], [], 0
        seen: dict[bytes, int] = {}
        numbers.extend([seen.setdefault(word, known + len(seen)) for word in words])
        known += len(seen)
        waiting.append(words)
    flush()
    table = np.concatenate(runs)
    items = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], fields=list(RUN))
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(run_counts), pa.int32()), items)
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])


def with_runs(
    documents: DataFrame, text: str = "text", into: str = "repetition", min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add a struct of each text's ``runs`` (``start``, ``length`` and smallest ``period`` in words) and ``collapsed`` text.

    Words lie between ASCII white space and are numbered from 0. The collapsed text keeps each run's first period only, with
    its words joined by one space. NULL and empty texts have no runs and an empty collapsed text. Rows and other columns stay
    as they are; a column named as ``into`` is replaced. An empty table stays empty.
    """

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def searched(texts: pa.Array) -> pa.Array:
        return search_texts(texts, min_length, min_repeats)

    return documents.withColumn(into, searched(F.col(text).cast("string")))
