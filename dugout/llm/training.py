"""Bounded samples of labelled documents, and the sparse rows that text models are fitted on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_STEPS = 1 << 30


def is_held_out(doc_id: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that no model may learn from: the CRC-32 of its id as text decides."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % folds == 0, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: Column, per_class: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Texts with their ``label``, about ``per_class`` rows of each class at most, and the ``weight`` each row stands for.

    Rows are chosen by the hash of their id, so every run picks the same ones. Labels that are NULL or belong to the
    held-out fold are left out. Only the chosen ids, whose number is bounded, are sent to the scan of the documents.
    """
    usable = labels.select(F.col(doc_id).alias("_id"), label.alias("label")).where(
        F.col("label").isNotNull() & F.col("_id").isNotNull() & ~is_held_out("_id")
    )
    shares = {r["label"]: min(1.0, per_class / r["count"]) for r in usable.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("_id"), F.lit(HASH_STEPS))
    chosen = usable.where(F.lit(False))
    for value, share in sorted(shares.items()):
        rows = usable.where((F.col("label") == F.lit(value)) & (place < F.lit(int(share * HASH_STEPS))))
        chosen = chosen.withColumn("weight", F.lit(1.0)) if "weight" not in chosen.columns else chosen
        chosen = chosen.unionByName(rows.withColumn("weight", F.lit(1.0 / share)))
    if "weight" not in chosen.columns:
        chosen = chosen.withColumn("weight", F.lit(1.0))
    texts = documents.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label", "weight")


class SparseRows:
    """Rows of feature numbers and values, for products with dense vectors."""

    def __init__(self, numbers: list[np.ndarray], values: list[np.ndarray] | None = None):
        self.count = len(numbers)
        self.numbers = np.concatenate([np.empty(0, np.int64), *numbers])
        self.values = None if values is None else np.concatenate([np.empty(0), *values])
        self.rows = np.repeat(np.arange(self.count), [len(n) for n in numbers])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each row's features."""
        terms = weights[self.numbers] if self.values is None else weights[self.numbers] * self.values
        return np.bincount(self.rows, terms, self.count)

    def back(self, per_row: np.ndarray, features: int) -> np.ndarray:
        """The sum over rows of each feature times its row's number: the gradient of :meth:`dot`."""
        terms = per_row[self.rows] if self.values is None else per_row[self.rows] * self.values
        return np.bincount(self.numbers, terms, features)


def descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise a smooth function from its gradient, with a step size per coordinate (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
