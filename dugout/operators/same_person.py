"""People who were entered under two player ids.

Entries that agree on enough to be worth a look are compared field by field. How much an agreement says is learned from the entries
themselves: expectation maximisation splits the pairs into those of one person and those of two, by how often each field agrees,
nearly agrees or differs in either kind.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.sources.sinks import cut_lineage

#: Fields that are compared, with the difference up to which two numbers nearly agree. Texts nearly agree at one edit. First and
#: last games are left out, since a split career has two of each.
TEXTS = ["first_name", "last_name", "given_name", "birth_country", "birth_state", "birth_city", "bats_hand", "throw_hand"]
NUMBERS = {"birth_year": 1, "weight_lbs": 5, "height_inches": 1}
NAMES = ["first_name", "last_name", "given_name", "birth_city"]
KEYS = ["first_name_and_start", "first_name_and_end", "last_name_and_build"]
MISSING, DIFFERENT, NEAR, EQUAL = range(4)
#: Pairs that a task compares at once.
PAIRS_AT_ONCE = 500_000
#: Chances of different, near and equal fields that are expected before any pair is seen, and how many pairs they count for.
ONE_PERSON, TWO_PEOPLE, PRIOR_PAIRS = (0.04, 0.06, 0.9), (0.8, 0.1, 0.1), 10.0

ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)] if unicodedata.decomposition(chr(c))[:1] not in ("", "<")}


def plain(name: str) -> Column:
    """The text in lower case, without accents and outer white space; NULL when nothing is left."""
    letters = F.translate(F.regexp_replace(F.col(name), r"\p{M}", ""), "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.nullif(F.lower(F.btrim(letters, F.lit(" \t\n\x0b\f\r"))), F.lit(""))


def keyed_entries(people: DataFrame) -> DataFrame:
    """Entries with plain texts and the keys they are met by; a key with a missing part is NULL.

    A pair worth comparing shares its birth year and first name beside the start or the end of the last name, or its birth year and
    last name beside height and weight. So one misspelt name never hides a pair, and each key holds few entries.
    """
    entries = people.select("player_id", *[plain(t).alias(t) for t in TEXTS], *NUMBERS)
    last = F.col("last_name")
    keys = [
        ("first_name", F.substring(last, 1, 2)),
        ("first_name", F.substring(last, -2, 2)),
        ("last_name", F.concat_ws("/", "height_inches", F.when(F.col("height_inches").isNotNull(), F.col("weight_lbs")))),
    ]
    # A hash of NULL fields would pair strangers, so a key with one is no key.
    keys = [F.when(F.col(name).isNotNull() & F.col("birth_year").isNotNull() & (F.length(part) > 1), F.xxhash64(F.lit(n), "birth_year", name, part)) for n, (name, part) in enumerate(keys)]
    return entries.select("*", *[key.alias(KEYS[n]) for n, key in enumerate(keys)])


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one letter put in, left out or changed turns one of two different texts into the other."""
    a, b = sorted((a, b), key=len)
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


def text_levels(column: pa.ChunkedArray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The comparison of a text column's rows, given as two arrays of row numbers."""
    coded = column.combine_chunks().dictionary_encode()
    codes, texts = coded.indices.fill_null(-1).to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    lengths = np.array([len(t) for t in texts] + [0])[codes]
    # One edit adds at most one letter to those that occur and takes at most one away, which tells most texts apart.
    letters = np.array([sum(1 << n for n in {ord(c) % 64 for c in t}) for t in texts] + [0], np.uint64)[codes]

    def levels(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = codes[a], codes[b]
        found = np.where(x == y, EQUAL, DIFFERENT).astype(np.int32)
        found[(x < 0) | (y < 0)] = MISSING
        maybe = np.flatnonzero((found == DIFFERENT) & (np.bitwise_count(letters[a] ^ letters[b]) <= 2))
        maybe = maybe[(lengths[a[maybe]] > 2) & (np.abs(lengths[a[maybe]] - lengths[b[maybe]]) <= 1)]
        both, place = np.unique(x[maybe].astype(np.int64) * len(texts) + y[maybe], return_inverse=True)
        near = np.array([one_edit_apart(texts[n // len(texts)], texts[n % len(texts)]) for n in both.tolist()], bool)
        found[maybe[near[place]]] = NEAR
        return found

    return levels


def number_levels(column: pa.ChunkedArray, near: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """The comparison of a number column's rows, given as two arrays of row numbers."""
    values = column.cast(pa.float64()).to_numpy()

    def levels(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = np.abs(values[a] - values[b])
        return np.select([np.isnan(apart), apart == 0, apart <= near], [MISSING, EQUAL, NEAR], DIFFERENT).astype(np.int32)

    return levels


def compared_pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers and levels of the pairs within each key of rows in order of key and id; the levels are base-4 digits of one number."""
    key, number = rows["key"].to_numpy(), rows["key_number"].to_numpy()
    ids = rows["player_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    earlier = [rows[k].fill_null(0).to_numpy() for k in KEYS[:-1]]
    fields = [text_levels(rows[t]) for t in TEXTS] + [number_levels(rows[n], near) for n, near in NUMBERS.items()]
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
    row = np.arange(len(key))
    later = ends[np.searchsorted(ends, row, "right")] - row - 1
    parts = np.flatnonzero(np.diff(np.cumsum(later) // PAIRS_AT_ONCE)) + 1
    for part in np.split(row, parts):
        a = np.repeat(part, later[part])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later[part]) - later[part], later[part])
        # A pair that shares several keys is met by the first of them.
        new = ids[a] != ids[b]
        for n, keys in enumerate(earlier):
            new &= (number[a] <= n) | (keys[a] != keys[b]) | (keys[a] == 0)
        a, b = a[new], b[new]
        levels = np.zeros(len(a), np.int32)
        for field in fields:
            levels = levels * 4 + field(a, b)
        yield a, b, levels


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of key, cut only between keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch["key"].to_numpy()
        if not len(key):
            continue
        first = int(np.searchsorted(key, key[-1]))
        if held and (first or held[-1]["key"][-1].as_py() != key[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, first)])
            held = []
        elif first:
            yield pa.Table.from_batches([batch.slice(0, first)])
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)


def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs have which levels."""
    for rows in whole_keys(batches):
        for _, _, levels in compared_pairs(rows):
            counts = pd.Series(levels).value_counts(sort=False)
            yield pa.RecordBatch.from_arrays([pa.array(counts.index.to_numpy(np.int32)), pa.array(counts.to_numpy(np.int64))], ["levels", "pairs"])


def pairs_with(judged: np.ndarray, chances: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The search for the pairs that have one of the ``judged`` levels, given in ascending order with their chances."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(4 ** (len(TEXTS) + len(NUMBERS)), bool)
        wanted[judged] = True
        for rows in whole_keys(batches):
            ids = rows["player_id"]
            for a, b, levels in compared_pairs(rows):
                found = wanted[levels]
                chance = chances[np.searchsorted(judged, levels[found])]
                columns = [ids.take(pa.array(a[found])).combine_chunks(), ids.take(pa.array(b[found])).combine_chunks(), pa.array(chance)]
                yield pa.RecordBatch.from_arrays(columns, ["player_id_a", "player_id_b", "match_probability"])

    return search


def one_person_chance(levels: np.ndarray, pairs: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that pairs with these levels are one person; ``pairs`` counts the pairs of each row. A missing field is neutral."""
    seen = np.stack([levels == level for level in (DIFFERENT, NEAR, EQUAL)], axis=2).astype(float)
    prior = np.array([TWO_PEOPLE, ONE_PERSON])
    chances, share = np.repeat(prior[:, None], levels.shape[1], axis=1), 0.05
    one = np.zeros(len(pairs))
    for _ in range(rounds):
        two_log, one_log = (np.einsum("pfl,fl->p", seen, np.log(c)) for c in chances)
        before, one = one, 1 / (1 + np.exp(np.clip(two_log - one_log + np.log((1 - share) / share), -700, 700)))
        if np.abs(one - before).max(initial=0) < 1e-9:
            break
        weights = np.stack([pairs * (1 - one), pairs * one])
        counts = np.einsum("kp,pfl->kfl", weights, seen) + PRIOR_PAIRS * prior[:, None]
        chances = counts / counts.sum(axis=2, keepdims=True)
        share = (weights[1].sum() + 1) / (pairs.sum() + 20)
    return one


def same_person_candidates(people: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of ids that are more likely one person than two: ``player_id_a`` (the smaller), ``player_id_b``, ``match_probability``.

    Ids play no part in the judgement. The model is fitted on the number of pairs per combination of levels, of which there
    are few however many people there are.
    """
    entries = cut_lineage(keyed_entries(people), "entries")
    keys = ", ".join(f"{n}, {key}" for n, key in enumerate(KEYS))
    keyed = entries.select("*", F.expr(f"stack({len(KEYS)}, {keys}) as (key_number, key)")).where("key is not null")
    keyed = keyed.repartition("key").sortWithinPartitions("key", "player_id")
    counts = keyed.mapInArrow(count_levels, "levels int, pairs long")
    patterns = counts.groupBy("levels").agg(F.sum("pairs").alias("pairs")).orderBy("levels").toPandas()
    numbers, fields = patterns["levels"].to_numpy(int), len(TEXTS) + len(NUMBERS)
    chance = one_person_chance(numbers[:, None] // 4 ** np.arange(fields)[::-1] % 4, patterns["pairs"].to_numpy(float))
    likely = chance > least
    return keyed.mapInArrow(pairs_with(numbers[likely], chance[likely]), "player_id_a string, player_id_b string, match_probability double")
