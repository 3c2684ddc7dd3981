"""The most similar careers, found exactly without comparing every career with every other.

Careers are points in a space of a few measures. A tree of median splits, taken from a sample, cuts the space into cells of about
equal size. Each career first finds its nearest neighbours in its own cell. Their distance bounds how far a nearer one can lie, so
the career then visits only the cells that this radius reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions import labels
from dugout.functions.numeric import sdiv
from dugout.sources.sinks import cut_lineage

PLACE = ["m0", "m1", "m2", "m3"]
#: The tree aims at this many careers a cell, and is built from about so many sampled careers a cell.
CELL_ROWS, SAMPLE_PER_CELL, MOST_CELLS = 2000, 32, 8192
PAIRS_AT_ONCE = 4_000_000
#: Equal values whose sums were rounded differently spread by less than this.
NO_SPREAD = 1e-12


def career_measures(seasons: DataFrame) -> DataFrame:
    """One row per career: ``player_id``, ``player_type`` and four measures relative to the player's own seasons and peers.

    Batters have on-base percentage, slugging, and home runs and walks per at-bat; pitchers have ERA, WHIP, and strikeouts and
    walks per nine innings. Each is the mean distance from the season's mean for the type, in standard deviations over all
    careers. A measure that is equal for all careers counts as 0, and careers without one of the measures are left out.
    """
    batter = [F.col("obp"), F.col("slg"), sdiv("home_runs", "at_bats"), sdiv("walks", "at_bats")]
    pitcher = [F.col(c) for c in ("era_calculated", "whip", "k_per_9", "bb_per_9")]
    is_batter = F.col("player_type") == labels.BATTER
    rows = seasons.select("player_id", "player_type", "year_id", *[F.when(is_batter, b).otherwise(p).alias(m) for m, b, p in zip(PLACE, batter, pitcher)])
    levels = rows.groupBy("player_type", "year_id").agg(*[F.avg(m).alias(f"_{m}") for m in PLACE])
    careers = rows.join(levels, ["player_type", "year_id"]).groupBy("player_id", "player_type").agg(
        *[F.avg(F.col(m) - F.col(f"_{m}")).alias(m) for m in PLACE]
    ).dropna(subset=PLACE)
    spreads = careers.groupBy("player_type").agg(*[F.stddev_pop(m).alias(f"_{m}") for m in PLACE])
    return careers.join(F.broadcast(spreads), "player_type").select(  # one row per player type
        "player_id", "player_type", *[F.when(F.col(f"_{m}") > NO_SPREAD, F.col(m) / F.col(f"_{m}")).otherwise(0.0).alias(m) for m in PLACE]
    )


@dataclass
class Cells:
    """A complete binary tree of splits. ``lows`` and ``highs`` bound each of its nodes; the last level are the cells."""

    axes: np.ndarray
    limits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @property
    def low(self) -> np.ndarray:
        return self.lows[len(self.axes) :]

    @property
    def high(self) -> np.ndarray:
        return self.highs[len(self.axes) :]

    @classmethod
    def build(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Split at the median of the widest axis, ``depth`` times over."""
        axes, limits = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
        low = np.full((2 ** (depth + 1) - 1, sample.shape[1]), -np.inf)
        high, held = -low, {0: sample}
        for node in range(2**depth - 1):
            points = held.pop(node)
            axes[node] = axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
            limits[node] = limit = float(np.median(points[:, axis])) if len(points) else 0.0
            for child, part in ((2 * node + 1, points[:, axis] <= limit), (2 * node + 2, points[:, axis] > limit)):
                low[child], high[child], held[child] = low[node], high[node], points[part]
            high[2 * node + 1, axis] = low[2 * node + 2, axis] = limit
        return cls(axes, limits, low, high)

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's cell."""
        node = np.zeros(len(points), int)
        while len(self.axes) and node[0] < len(self.axes):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.limits[node])
        return node - len(self.axes)

    def reached(self, point: np.ndarray, radius: float) -> np.ndarray:
        """The cells that have a place within the radius."""
        return self.reached_by_all(point[None], np.array([radius]))[1]

    def reached_by_all(self, points: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point's place and a cell that it reaches within its radius, by point.

        All points descend the tree together and leave the branches that lie too far away, so the work grows with the cells that
        are reached and not with all cells.
        """
        who, node = np.arange(len(points)), np.zeros(len(points), int)
        while len(node) and node[0] < len(self.axes):
            who, node = np.repeat(who, 2), (2 * node[:, None] + [1, 2]).ravel()
            away = np.maximum(0, np.maximum(self.lows[node] - points[who], points[who] - self.highs[node]))
            near = (away**2).sum(axis=1) <= radii[who] ** 2 * (1 + 1e-9)
            who, node = who[near], node[near]
        return who, node - len(self.axes)


def nearest(points: np.ndarray, others: np.ndarray, k: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of points with the places and distances of their ``k`` nearest others, nearest first."""
    step = max(1, PAIRS_AT_ONCE // max(1, len(others)))
    for start in range(0, len(points), step):
        block = points[start : start + step]
        distance = np.sqrt(sum((block[:, [a]] - others[:, a]) ** 2 for a in range(points.shape[1])))
        near = np.argpartition(distance, min(k, len(others)) - 1, axis=1)[:, :k]
        found = np.take_along_axis(distance, near, axis=1)
        order = np.argsort(found, axis=1, kind="stable")
        yield slice(start, start + len(block)), np.take_along_axis(near, order, axis=1), np.take_along_axis(found, order, axis=1)


def similar_careers(careers: DataFrame, k: int = 10, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Each career's ``k`` nearest other careers of its type: ``player_id``, ``player_type``, ``similar_player_id``, ``distance``.

    Expects one row per player and type, as from :func:`career_measures`. Where careers tie for the last place, any may be listed.
    """
    careers = cut_lineage(careers, "career-measures")
    sizes = {r["player_type"]: r["count"] for r in careers.groupBy("player_type").count().collect()}
    trees = {}
    for player_type, count in sorted(sizes.items()):
        depth = max(0, int(np.ceil(np.log2(min(MOST_CELLS, count / cell_rows)))))
        rows = careers.where(F.col("player_type") == player_type).select(*PLACE)
        share = min(1.0, SAMPLE_PER_CELL * 2**depth / count)
        sample = rows.sample(share, seed=7).toPandas() if depth else pd.DataFrame(columns=PLACE, dtype=float)
        trees[player_type] = Cells.build(sample.to_numpy(float), depth)

    @F.pandas_udf("int")
    def cell_of(player_type: pd.Series, *place: pd.Series) -> pd.Series:
        points, found = np.stack([p.to_numpy(float) for p in place], axis=1), np.zeros(len(player_type), int)
        for name in player_type.unique():
            own = (player_type == name).to_numpy()
            found[own] = trees[name].cell(points[own])
        return pd.Series(found)

    placed = cut_lineage(careers.withColumn("cell", cell_of("player_type", *PLACE)), "career-cells")

    def search_home(rows: pd.DataFrame) -> pd.DataFrame:
        """Nearest careers of the same cell, and a visit to each other cell that may hold a nearer one."""
        points, ids = rows[PLACE].to_numpy(float), rows["player_id"].to_numpy()
        player_type, home = rows["player_type"].iloc[0], int(rows["cell"].iloc[0])
        out = []
        for block, near, distance in nearest(points, points, k + 1):
            own = near == np.arange(block.start, block.stop)[:, None]
            own[~own.any(axis=1), -1] = True  # among more than k equal careers, the career itself may be missing
            near, distance = (a[~own].reshape(len(a), -1) for a in (near, distance))
            radius = distance[:, -1] if near.shape[1] == k else np.full(len(near), np.inf)
            who, cells = trees[player_type].reached_by_all(points[block], radius)
            who, cells = who[cells != home], cells[cells != home]
            out.append(pd.DataFrame({
                "player_id": ids[block], "player_type": player_type, **dict(zip(PLACE, points[block].T)), "radius": radius,
                "visits": np.split(cells, np.searchsorted(who, np.arange(1, len(near)))), "similar": list(ids[near]), "distances": list(distance),
            }))
        return pd.concat(out)

    schema = "player_id string, player_type string, m0 double, m1 double, m2 double, m3 double, radius double"
    home = placed.groupBy("player_type", "cell").applyInPandas(search_home, f"{schema}, visits array<int>, similar array<string>, distances array<double>")
    home = cut_lineage(home, "career-neighbours")

    def search_visited(visitors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Careers of a cell that lie within the radius of those visiting it."""
        names, types, ids = (t.to_numpy(object) for t in (visitors["player_id"], visitors["player_type"], rows["player_id"]))
        found = [(names[:0], types[:0], ids[:0], np.empty(0))]
        if len(visitors) and len(rows):
            radius = visitors["radius"].to_numpy()[:, None]
            for block, near, distance in nearest(visitors[PLACE].to_numpy(float), rows[PLACE].to_numpy(float), k):
                i, j = np.nonzero(distance <= radius[block])
                found.append((names[block][i], types[block][i], ids[near[i, j]], distance[i, j]))
        columns = ["player_id", "player_type", "similar_player_id", "distance"]
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(columns, zip(*found))})

    pair = "player_id string, player_type string, similar_player_id string, distance double"
    visitors = home.select("player_id", "player_type", *PLACE, "radius", F.explode("visits").alias("cell"))
    away = visitors.groupBy("player_type", "cell").cogroup(placed.groupBy("player_type", "cell")).applyInPandas(search_visited, pair)
    own = home.select("player_id", "player_type", F.explode(F.arrays_zip("similar", "distances")).alias("s")).select(
        "player_id", "player_type", F.col("s.similar").alias("similar_player_id"), F.col("s.distances").alias("distance")
    )
    order = Window.partitionBy("player_id", "player_type").orderBy("distance", "similar_player_id")
    return own.unionByName(away).withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")
