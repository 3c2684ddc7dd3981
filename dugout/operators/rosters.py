"""The strongest roster that a payroll can buy.

The cheapest way to reach each strength is built up player by player, as in a knapsack: strengths are counted in small units, and
the table holds the least total salary for every number of players and units. One such table for pitchers and one for batters answer
every budget of a season.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions import labels

PITCHERS, BATTERS = 13, 13
#: Batters that a roster needs at each position; the others may play anywhere.
LINEUP = {"C": 1, "1B": 1, "2B": 1, "3B": 1, "SS": 1, "OF": 3}
#: Shares of the greatest strength that may be lost: to leaving out players with near equals, and to counting in units.
EQUAL_SHARE, UNIT_SHARE = 0.001, 0.0035
FIRST_UNIT = 0.15


def flag(packed: np.ndarray, shape: tuple[int, ...], place: tuple[int, ...]) -> bool:
    """One flag of an array stored eight flags to a byte."""
    index = int(np.ravel_multi_index(place, shape))
    return bool(packed[index >> 3] >> (7 - (index & 7)) & 1)


def cheapest(groups: list[tuple[int, list[tuple[int, int, int]]]], size: int, cells: int, limit: int) -> tuple[np.ndarray, Callable[[int], list[int]]]:
    """The least cost of ``size`` players for each total of units below ``cells``, and a function that lists those players.

    A group is the number of players that it must give at least, and its players as (row, cost, units). Totals that cannot be
    reached within the cost limit have a cost above it.
    """
    never = limit + 1
    best = np.full((size + 1, cells), never, np.int32 if 2 * never < 2**31 else np.int64)
    best[0, 0] = 0
    steps = []
    for need, players in groups:
        state = np.full((need + 1, size + 1, cells), never, best.dtype)
        state[0] = best
        for row, cost, units in players:
            if units >= cells:
                continue
            before = state[:, :-1, : cells - units] + best.dtype.type(cost)
            offer = np.full_like(before, never)
            offer[1:] = before[:-1]
            beyond = before[-1] < offer[-1]
            offer[-1] = np.where(beyond, before[-1], offer[-1])
            after = state[:, 1:, units:]
            taken = offer < after
            np.copyto(after, offer, where=taken)
            steps.append((need, row, units, taken.shape, np.packbits(taken), np.packbits(beyond)))
        steps.append((need, None, 0, (), best, best))
        best = state[need]

    def members(total: int) -> list[int]:
        chosen, left, given = [], size, 0
        for need, row, units, shape, taken, beyond in reversed(steps):
            if row is None:
                given = need
            elif left and total >= units and flag(taken, shape, (given, left - 1, total - units)):
                given -= not (given == need and flag(beyond, shape[1:], (left - 1, total - units)))
                chosen.append(row)
                left, total = left - 1, total - units
        return chosen

    return best[size], members


def undominated(pool: pd.DataFrame, pitchers: int, batters: int, lineup: dict[str, int]) -> pd.DataFrame:
    """The players that matter: at their position, too few others match their strength at no higher salary.

    A roster has room for only so many players of one position. If as many others match a player, one of them is free to replace
    them. Players listed as pitcher and as batter may be taken already, so they replace nobody.
    """
    spare, kept = batters - sum(lineup.values()), []
    one_way = ~pool["player_id"].duplicated(keep=False)
    for (kind, place), group in pool.sort_values(["salary", "percentile", "player_id"], ascending=[True, False, True]).groupby(["player_type", "place"]):
        room = pitchers if kind == labels.PITCHER else spare + lineup.get(place, 0)
        strongest: list[float] = []
        for row, percentile in zip(group.index, group["percentile"]):
            full = len(strongest) >= room
            if full and (not room or percentile <= strongest[0]):
                continue
            kept.append(row)
            if one_way[row]:
                (heapq.heappushpop if full else heapq.heappush)(strongest, percentile)
    return pool.loc[kept]


def best_rosters(
    pool: pd.DataFrame, budgets: Sequence[int], pitchers: int, batters: int, lineup: dict[str, int],
    unit: float = FIRST_UNIT, most: float = math.inf,
) -> dict[int, list[int]]:
    """For each budget that allows a roster, the rows of one within ``UNIT_SHARE`` of the greatest strength.

    ``most`` bounds that strength. A budget whose strength is too small for the unit is solved again with a finer one. A player
    listed as pitcher and as batter may be chosen twice; then the better of the rosters without either row counts.
    """
    size = pitchers + batters
    percentile, salary = pool["percentile"].to_numpy(float), pool["salary"].to_numpy(np.int64)
    units = np.floor(percentile / unit + 1e-9).astype(np.int64)
    pitching, place = (pool["player_type"] == labels.PITCHER).to_numpy(), pool["place"].to_numpy()

    def table(need: dict[str, int], of: np.ndarray, count: int) -> tuple[np.ndarray, Callable[[int], list[int]]]:
        top = min(count * int(units[of].max(initial=0)), int(min(most / unit, 2**40)))
        groups = [(n, [(int(i), int(salary[i]), int(units[i])) for i in np.flatnonzero(of & (place == p))]) for p, n in need.items()]
        return cheapest(groups, count, top + 1, max(budgets))

    arms, arm_rows = table({"": 0}, pitching, pitchers)
    bats, bat_rows = table({**lineup, "": 0}, ~pitching, batters)
    at_least = np.minimum.accumulate(bats[::-1])[::-1]
    found: dict[int, list[int]] = {}
    for budget in budgets:
        bat = np.where(arms <= budget, np.searchsorted(at_least, budget - arms, side="right") - 1, -1)
        if bat.max() < 0:
            continue
        arm = int(np.where(bat >= 0, np.arange(len(arms)) + bat, -1).argmax())
        rows = arm_rows(arm) + bat_rows(int(bat[arm]))
        strength = percentile[rows].sum()
        least = percentile[percentile > 0].min(initial=math.inf)
        if size * unit > UNIT_SHARE * strength and not (strength == 0 and unit <= least):
            found |= best_rosters(pool, [budget], pitchers, batters, lineup, unit / 4, strength + size * unit)
            continue
        names = pool["player_id"].iloc[rows]
        twice = names[names.duplicated()]
        if len(twice):
            both = np.flatnonzero((pool["player_id"] == twice.iloc[0]).to_numpy())
            rows = []
            for barred in both:
                others = np.delete(np.arange(len(pool)), barred)
                part = best_rosters(pool.iloc[others], [budget], pitchers, batters, lineup, unit, most)
                rows = max(rows, others[part.get(budget, [])].tolist(), key=lambda r: (len(r), percentile[r].sum()))
            if not rows:
                continue
        found[budget] = rows
    return found


def best_roster_for_budget(
    candidates: DataFrame, budgets_millions: Sequence[int], pitchers: int = PITCHERS, batters: int = BATTERS, lineup: dict[str, int] = LINEUP,
) -> DataFrame:
    """The strongest roster of each season for each budget: one row per rostered player, none where no roster is possible.

    Candidates are paid seasons with ``year_id``, ``player_id``, ``player_type``, ``primary_position``, ``salary`` and
    ``percentile``; repeated ones count once, at the highest salary. Strength is the sum of percentiles and reaches 99.5 % of the
    greatest possible. Of players with nearly equal percentiles at one position, only as many of the cheapest as a roster holds can
    matter. The others are left out before a season is gathered, so its task stays small however many players there are.
    """
    size, dollars = pitchers + batters, {b * 1_000_000: b for b in sorted(budgets_millions)}
    key = ["year_id", "player_id", "player_type"]
    place = F.when((F.col("player_type") == labels.BATTER) & F.col("primary_position").isin(*lineup), F.col("primary_position")).otherwise("")
    level = F.when(F.col("percentile") > 0, F.floor(F.ln("percentile") / math.log1p(EQUAL_SHARE)))
    equals = Window.partitionBy("year_id", "player_type", "place", "level").orderBy("salary", F.desc("percentile"), "player_id")
    pool = (
        candidates.where(f"salary > 0 and percentile is not null and player_type in ('{labels.PITCHER}', '{labels.BATTER}')")
        .groupBy(*key).agg(F.max(F.struct("salary", "percentile", "primary_position")).alias("c")).select(*key, "c.*")
        .where(F.col("salary") <= max(dollars))
        .withColumns({"place": place, "level": level})
        .withColumn("nth", F.row_number().over(equals)).where(F.col("nth") <= size).drop("level", "nth")
    )

    def choose(season: pd.DataFrame) -> pd.DataFrame:
        season = undominated(season.reset_index(drop=True), pitchers, batters, lineup).sort_values(["player_type", "player_id"]).reset_index(drop=True)
        found, parts, best = best_rosters(season, list(dollars), pitchers, batters, lineup), [], []
        for budget in sorted(found):
            best = max(best, found[budget], key=lambda rows: season["percentile"].iloc[rows].sum())
            parts.append(season.iloc[best].assign(budget_millions=dollars[budget]))
        return pd.concat(parts)[columns] if parts else pd.DataFrame(columns=columns)

    schema = (
        "year_id bigint, budget_millions bigint, player_id string, player_type string, primary_position string, "
        "salary bigint, percentile double"
    )
    columns = [field.split()[0] for field in schema.split(", ")]
    # Seasons are few and small but take long, so they are spread over all tasks and not merged by size.
    tasks = int(pool.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pool.repartition(tasks, "year_id").groupBy("year_id").applyInPandas(choose, schema)
