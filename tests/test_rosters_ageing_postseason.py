"""Rosters within a budget, the ageing curve and postseason strength, against plain versions over small made-up tables."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from builders import models_of, team_season
from dugout.operators.aging import aging_curve
from dugout.operators.postseason import postseason_strength
from dugout.operators.rosters import best_roster_for_budget

CANDIDATE = "year_id long, player_id string, player_type string, primary_position string, salary long, percentile double"


def strongest_of_all(rows, budget, pitchers, batters, lineup):
    """The greatest strength over every choice of players, or None."""
    sides = [[r for r in rows if r[2] == kind and r[4] > 0] for kind in ("Pitcher", "Batter")]
    best = None
    for arms in itertools.combinations(sides[0], pitchers):
        for bats in itertools.combinations(sides[1], batters):
            chosen = arms + bats
            if len({r[1] for r in chosen}) < len(chosen) or sum(r[4] for r in chosen) > budget:
                continue
            if all(sum(r[3] == place for r in bats) >= n for place, n in lineup.items()):
                best = max(best or 0.0, sum(r[5] for r in chosen))
    return best


def test_rosters_are_as_strong_as_the_best_of_all(spark):
    draw, lineup = random.Random(4), {"C": 1, "OF": 2}
    rows = []
    for year in range(2000, 2020):
        scale = 0.001 if year == 2003 else 1.0  # strengths far below the first unit
        for n in range(15):
            kind = "Pitcher" if n < 6 else "Batter"
            name = f"p{draw.randrange(6) if n % 5 == 0 else n}"  # some play both ways
            if not any(r[:3] == (year, name, kind) for r in rows):
                place = draw.choice(["C", "OF", "OF", "1B", None])
                rows.append((year, name, kind, place, draw.randrange(0, 9) * 400_000, scale * draw.choice([0, 20, 50, 99.9, draw.uniform(0, 100)])))
    repeats = [(*r[:4], r[4] // 2, r[5]) for r in rows[::7]]
    table = spark.createDataFrame(rows + repeats + [(2000, "x", "Batter", "C", 1, None)], CANDIDATE)
    found: dict = {}
    for r in best_roster_for_budget(table, [2, 5, 8, 30], pitchers=2, batters=4, lineup=lineup).collect():
        assert tuple(r[i] for i in (0, 2, 3, 4, 5, 6)) in rows
        found.setdefault((r.year_id, r.budget_millions), []).append(r)
    solved = 0
    for year, budget in itertools.product(range(2000, 2020), [2, 5, 8, 30]):
        best = strongest_of_all([r for r in rows if r[0] == year], budget * 10**6, 2, 4, lineup)
        roster = found.get((year, budget), [])
        assert (best is None) == (not roster)
        if roster:
            solved += 1
            assert len({r.player_id for r in roster}) == 6 and sum(r.salary for r in roster) <= budget * 10**6
            assert sum(r.player_type == "Pitcher" for r in roster) == 2
            assert all(sum(r.primary_position == p and r.player_type == "Batter" for r in roster) >= n for p, n in lineup.items())
            assert sum(r.percentile for r in roster) >= 0.995 * best
    assert solved > 15
    assert best_roster_for_budget(table.limit(0), [10]).count() == 0


def test_ageing_curve_is_recovered_though_the_weak_stop_early(spark):
    shape = {21: -9.0, 22: -5.0, 23: -5.0, 24: 0.0, 25: -2.0, 26: -2.0, 27: -30.0}
    rows = []
    for n in range(60):
        last = 22 + n % 6  # better players last longer
        rows += [(f"p{n}", "Batter", age, 40.0 + 5 * (n % 6) + shape[age]) for age in range(21 + n % 2, last + 1)]
    lone = [("once", "Batter", 50, 99.0), ("p0", "Pitcher", 30, 10.0), ("p1", "Batter", None, 1.0)]
    schema = "player_id string, player_type string, age long, percentile double"
    found = {(r.player_type, r.age): (r.seasons, r.level) for r in aging_curve(spark.createDataFrame(rows + lone, schema)).collect()}
    careers = {name for name, *_ in rows if sum(r[0] == name for r in rows) > 1}
    assert {key[1]: n for key, (n, _) in found.items()} == {a: sum(r[2] == a and r[0] in careers for r in rows) for a in shape}
    assert {key[1]: level for key, (_, level) in found.items()} == pytest.approx(shape, abs=1e-6)
    assert aging_curve(spark.createDataFrame([], schema)).count() == 0


def test_no_other_ageing_curve_fits_better(spark):
    draw = np.random.default_rng(6)
    rows = [(f"p{n}", "Batter", int(a), float(draw.uniform(0, 100))) for n in range(12) for a in draw.choice(np.arange(20, 25), 3, replace=False)]
    level = {r.age: r.level for r in aging_curve(spark.createDataFrame(rows, "player_id string, player_type string, age long, percentile double")).collect()}

    def misfit(curve):
        left = {}
        for name, _, age, value in rows:
            left.setdefault(name, []).append(value - curve[age])
        return sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in left.values())

    assert max(level.values()) == 0
    for _ in range(3000):
        peak, steps = draw.integers(20, 25), np.abs(draw.normal(scale=draw.choice([0.3, 5, 30]), size=5))
        other = {a: level[a] if draw.random() < 0.5 else -steps[: abs(a - peak)].sum() for a in level}
        ordered = [other[a] for a in sorted(other)]
        top = int(np.argmax(ordered))
        if ordered[: top + 1] == sorted(ordered[: top + 1]) and ordered[top:] == sorted(ordered[top:], reverse=True):
            assert misfit(other) >= misfit(level) - 1e-6


def test_wins_equal_the_chances_to_win(spark):
    def series(year, winner, loser, wins, losses, **extra):
        return {"yearID": year, "round": "WS", "teamIDwinner": winner, "teamIDloser": loser, "wins": wins, "losses": losses, "ties": 1, **extra}

    played = [series(2000, "A", "B", 4, 1), series(2001, "B", "C", 4, 3), series(2002, "D", "A", 4, 0), series(1990, "A", "B", 4, 2), series(2001, "A", "X", 4, 0)]
    teams = [team_season(t, y, franchise=f"F{t}") for t in "ABCD" for y in (1990, 2000, 2001, 2002)]
    m = models_of(spark, series_post=played + played[:2], teams=teams + teams[:3])
    found = {}
    for r in postseason_strength(m.stg_series_post, m.stg_teams).collect():
        found.setdefault(r.baseball_era, {})[r.franchise_id] = r
    games = sorted(tuple((r.games_won, r.games_lost) for _, r in sorted(era.items())) for era in found.values())
    assert games == [((4, 2), (2, 4)), ((4, 5), (5, 7), (3, 4), (4, 0))]
    for era in found.values():
        first = len(era) == 2
        for name, own in era.items():
            expected = 2 * own.strength / (own.strength + 1)
            for s in [p for p in played[:4] if (p["yearID"] == 1990) == first]:
                sides = [f"F{s['teamIDwinner']}", f"F{s['teamIDloser']}"]
                if name in sides:
                    other = era[sides[1 - sides.index(name)]].strength
                    expected += (s["wins"] + s["losses"]) * own.strength / (own.strength + other)
            assert expected == pytest.approx(own.games_won + 1, rel=1e-7)
    assert postseason_strength(m.stg_series_post.limit(0), m.stg_teams).count() == 0
