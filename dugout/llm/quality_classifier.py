"""A quality classifier for graded ratings: one weight vector over hashed text, and ordered thresholds between grades.

Ratings such as poor, fair and good have an order but no distances. The cumulative-link (proportional odds) model places
each text on one scale and puts a threshold between neighbouring grades, so ``P(grade > k) = sigmoid(place - threshold_k)``.
All grades share the weights. This gives the expected grade for ranking and tail probabilities for selection.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.training import SparseRows, descend, labelled_sample, sigmoid

BUCKETS = 1 << 18
KNOWN_WORDS = 300_000
RATING = "struct<expected_grade:double,tail:array<double>>"


def shape(word: str) -> str:
    """The form of a word: runs of capitals, small letters and digits become one sign each, other signs stay single."""
    out = []
    for c in word:
        kind = "9" if c.isdigit() else ("a" if c.islower() or not c.isupper() else "A") if c.isalpha() else c
        if not out or out[-1] != kind:
            out.append(kind)
    return "".join(out)


@lru_cache(KNOWN_WORDS)
def word_buckets(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself in lower case, its form and its length."""
    parts = [f"w {word.lower()}", f"s {shape(word)}", f"n {min(len(word), 20)}"]
    return tuple(zlib.crc32(part.encode("utf-8", "replace")) % (BUCKETS - 2) + 2 for part in parts)


def text_counts(text: str) -> tuple[Counter, int, int]:
    """How often each word occurs, how many words repeat the one before, and the number of words."""
    words = re.split(r"[ \t-\r]+", text.strip(" \t\n\v\f\r")) if text and not text.isspace() else []
    return Counter(words), sum(map(str.__eq__, words, words[1:])), len(words)


@dataclass
class OrdinalModel:
    """Weights over text features, and increasing thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, places: np.ndarray) -> np.ndarray:
        """For each place on the scale, the probability of a grade above each threshold."""
        return sigmoid(places[:, None] - self.thresholds[None, :])

    def places(self, batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        """Where each text stands: the mean weight of its words' features. A text without words stands at bucket 1."""
        known: dict[str, float] = {}
        for texts in batches:
            places = []
            for text in texts:
                counts, repeats, words = text_counts(text or "")
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for word in [w for w in counts if w not in known]:
                    known[word] = float(sum(self.weights[b] for b in word_buckets.__wrapped__(word)))
                total = self.weights[0] * repeats + sum(known[word] * n for word, n in sorted(counts.items()))
                places.append(total / words if words else self.weights[1])
            yield np.array(places, float)


def text_row(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of one text with their shares of its words."""
    counts, repeats, words = text_counts(text)
    if not words:
        return np.array([1]), np.array([1.0])
    values: Counter = Counter({0: repeats})
    for word, n in counts.items():
        for bucket in word_buckets(word):
            values[bucket] += n
    return np.fromiter(values, np.int64), np.fromiter(values.values(), float) / words


def fit_ordinal(rows: SparseRows, grades: np.ndarray, weight: np.ndarray, levels: int, steps: int = 150) -> OrdinalModel:
    """Maximum likelihood of the proportional odds model with a small penalty on the weights.

    The gaps between thresholds are fitted as logarithms, which keeps the thresholds in order.
    """
    weight = weight / weight.sum()
    above = np.array([(weight * (grades > k)).sum() for k in range(levels - 1)]).clip(1e-3, 1 - 1e-3)
    first = np.log((1 - above) / above)
    gaps = np.log(np.maximum(np.diff(first), 0.05))

    def thresholds(x: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([x[BUCKETS : BUCKETS + 1], np.exp(x[BUCKETS + 1 :])]))

    def gradient(x: np.ndarray) -> np.ndarray:
        edges = np.concatenate([[-np.inf], thresholds(x), [np.inf]])
        place = rows.dot(x[:BUCKETS])
        low, high = sigmoid(edges[grades] - place), sigmoid(edges[grades + 1] - place)
        chance = np.maximum(high - low, 1e-12)
        at_low, at_high = low * (1 - low) / chance * weight, high * (1 - high) / chance * weight
        slope = rows.back(at_high - at_low, BUCKETS) + 1e-6 * x[:BUCKETS]
        by_edge = np.bincount(grades, at_low, levels)[1:] - np.bincount(grades, at_high, levels)[:-1]
        later = np.cumsum(by_edge[::-1])[::-1]
        return np.concatenate([slope, later[:1], later[1:] * np.exp(x[BUCKETS + 1 :])])

    x = descend(gradient, np.concatenate([np.zeros(BUCKETS), first[:1], gaps]), steps, rate=0.1)
    return OrdinalModel(x[:BUCKETS], thresholds(x))


def fit(
    documents: DataFrame,
    ratings: DataFrame,
    grade: Column,
    levels: int,
    per_grade: int = 2500,
    doc_id: str = "doc_id",
    text: str = "text",
) -> OrdinalModel:
    """Learn from at most about ``per_grade`` rated texts of each grade, weighted back to their share of all ratings.

    Grades run from 0 to ``levels - 1``; a NULL grade and rows of the held-out fold are left out. A grade without examples
    gets almost no probability. Without any examples all texts stand at the same place.
    """
    sample = labelled_sample(documents, ratings, grade.cast("int"), per_grade, doc_id, text)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [text_row(t) for t in frame["text"]]
            numbers, shares = [n.tobytes() for n, _ in rows], [v.tobytes() for _, v in rows]
            yield pd.DataFrame({"n": numbers, "v": shares, "label": frame["label"], "weight": frame["weight"]})

    rows = sample.mapInPandas(features, "n binary, v binary, label int, weight double").toPandas()
    if rows.empty:
        return OrdinalModel(np.zeros(BUCKETS), np.arange(levels - 1, dtype=float))
    matrix = SparseRows([np.frombuffer(n, np.int64) for n in rows["n"]], [np.frombuffer(v, float) for v in rows["v"]])
    return fit_ordinal(matrix, rows["label"].to_numpy(int), rows["weight"].to_numpy(float), levels)


def with_quality(documents: DataFrame, model: OrdinalModel, text: str = "text", into: str = "rating") -> DataFrame:
    """Add each text's expected grade, and for each grade above 0 the probability of that grade or a better one.

    NULL texts, empty texts and texts of white space get the rating learned for texts without words. Rows and other columns
    stay as they are; a column named as ``into`` is replaced.
    """
    return documents.withColumn(into, F.pandas_udf(_rater(model), RATING)(F.col(text).cast("string")))


def _rater(model: OrdinalModel):
    small = OrdinalModel(model.weights.astype(np.float32), model.thresholds)

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for places in small.places(batches):
            tails = small.tails(places)
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail": list(tails)})

    return rate
