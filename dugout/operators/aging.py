"""How performance changes with age."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``x'ax / 2 - b'x``, for a symmetric ``a`` without negative eigenvalues.

    Unknowns are freed one by one, where the sum still falls; those that would turn negative go back to zero.
    """
    x, free = np.zeros(len(b)), np.zeros(len(b), bool)
    small = 1e-10 * max(1.0, np.abs(b).max(initial=0))
    while True:
        slope = np.where(free, -np.inf, b - a @ x)
        if slope.max(initial=-np.inf) <= small:
            return x
        free[slope.argmax()] = True
        while True:
            target = np.zeros(len(b))
            target[free] = np.linalg.lstsq(a[np.ix_(free, free)], b[free], rcond=1e-12)[0]
            falling = free & (target <= 0)
            if not falling.any():
                x = target
                break
            step = (x[falling] / np.maximum(x[falling] - target[falling], 1e-300)).min()
            x = x + min(step, 1.0) * (target - x)
            free &= x > 1e-12 * max(1.0, x.max())
            x[~free] = 0


def peaked_curve(a: np.ndarray, b: np.ndarray, peaks: np.ndarray) -> np.ndarray:
    """The curve ``c`` with the least ``c'ac / 2 - b'c`` that rises to one of the peaks and falls after it; 0 at the peak."""
    best, ages = (np.inf, np.zeros(len(b))), np.arange(len(b))
    for peak in peaks:
        steps = np.delete(ages, peak)
        # A step down from one age to the next one away from the peak lowers every age from there on.
        lowers = -np.where(steps < peak, ages[:, None] <= steps, ages[:, None] >= steps).astype(float)
        curve = lowers @ non_negative_fit(lowers.T @ a @ lowers, lowers.T @ b)
        best = min(best, (curve @ a @ curve / 2 - b @ curve, curve), key=lambda found: found[0])
    return best[1]


def aging_curve(seasons: DataFrame, peak_share: float = 0.01) -> DataFrame:
    """Per player type and age: the number of seasons and the ``level`` of performance, 0 at the peak and negative elsewhere.

    ``seasons`` has ``player_id``, ``player_type``, ``age`` and ``percentile``. A season is fitted by least squares as a part of its
    player plus the curve, so it does not matter which players still play at an age. Players with a single season say nothing about
    ageing and are left out. The peak is the age with the best fit among those with at least ``peak_share`` of the seasons.

    With the players' parts solved for, the fit depends on one number per pair of ages, and those are summed by Spark.
    """
    player = ["player_type", "player_id"]
    seasons = seasons.where("age is not null and percentile is not null")
    ages = seasons.groupBy(*player, "age").agg(F.count("*").alias("n"), F.sum("percentile").alias("total"))
    careers = ages.groupBy(*player).agg(
        F.collect_list(F.struct("age", "n", "total")).alias("ages"), F.sum("n").alias("rows"), (F.sum("total") / F.sum("n")).alias("mean")
    ).where("rows > 1")
    one = careers.select("player_type", "ages", "rows", "mean", F.explode("ages").alias("x"))
    pairs = one.select("player_type", "x", "rows", "mean", F.explode("ages").alias("y"))
    same = F.col("x.age") == F.col("y.age")
    sums = pairs.groupBy("player_type", F.col("x.age").alias("age"), F.col("y.age").alias("other")).agg(
        F.sum(F.when(same, F.col("x.n")).otherwise(0)).alias("seasons"),
        F.sum(F.when(same, F.col("x.n")).otherwise(0) - F.col("x.n") * F.col("y.n") / F.col("rows")).alias("weight"),
        F.sum(F.when(same, F.col("x.total") - F.col("x.n") * F.col("mean")).otherwise(0.0)).alias("gain"),
    ).toPandas()
    rows = []
    for player_type, part in sums.groupby("player_type"):
        own = part[part["age"] == part["other"]].sort_values("age")
        ages, counts = own["age"].to_numpy(), own["seasons"].to_numpy()
        weights = np.zeros((len(ages), len(ages)))
        weights[np.searchsorted(ages, part["age"]), np.searchsorted(ages, part["other"])] = part["weight"]
        curve = peaked_curve(weights, own["gain"].to_numpy(float), np.flatnonzero(counts >= peak_share * counts.sum()))
        rows += [(player_type, int(age), int(n), min(0.0, float(level))) for age, n, level in zip(ages, counts, curve)]
    return seasons.sparkSession.createDataFrame(rows, "player_type string, age bigint, seasons bigint, level double")
