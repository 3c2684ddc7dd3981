"""Franchise histories divided into phases of steady health."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this many places are equal, so that the order of a sum never decides.
PLACES = 6


def best_cuts(values: np.ndarray, phase_cost: float) -> list[int]:
    """Where to begin new phases: the starts after the first that make the total cost least.

    The cost is the sum of squared distances from the mean of each phase, plus ``phase_cost`` per phase. At equal cost fewer
    phases win, then earlier cuts. The best cutting of the first ``n`` values extends the best one of fewer values.
    """
    values = values - values.mean()
    total, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, len(values) + 1):
        start = np.arange(end)
        spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        best.append(min(
            (round(best[s][0] + max(0.0, spread[s]) + phase_cost, PLACES), best[s][1] + 1, [*best[s][2], s]) for s in start.tolist()
        ))
    return best[-1][2][1:]


def franchise_phases(health: DataFrame, phase_cost: float = 3000.0) -> DataFrame:
    """One row per phase of each franchise: its first and last season, the number of seasons and their mean health.

    Seasons without a score are skipped and several rows of one season count as their mean. A franchise has one value per season
    by then, so its history fits into one task at any size of the tables.
    """
    seasons = health.where(F.col("health_score").isNotNull()).groupBy("franchise_id", "year_id").agg(F.avg("health_score").alias("health"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year_id")
        starts = [0, *best_cuts(rows["health"].to_numpy(float), phase_cost)]
        phases = [rows.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pd.DataFrame({
            "franchise_id": rows["franchise_id"].iloc[0],
            "start_year": [int(p["year_id"].iloc[0]) for p in phases],
            "end_year": [int(p["year_id"].iloc[-1]) for p in phases],
            "seasons": [len(p) for p in phases],
            "mean_health": [p["health"].mean() for p in phases],
        })

    return seasons.groupBy("franchise_id").applyInPandas(
        cut, "franchise_id string, start_year bigint, end_year bigint, seasons bigint, mean_health double"
    )
