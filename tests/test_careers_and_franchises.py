"""Similar careers, payroll effect, franchise phases and career lengths, against plain versions over small made-up tables."""

from __future__ import annotations

import itertools
import random

import duckdb
import numpy as np
import pytest

from builders import models_of, person, team_season
from dugout.operators.career_length import CAREER_SURVIVAL_SQL, career_survival
from dugout.operators.phases import best_cuts, franchise_phases
from dugout.operators.similar_careers import PLACE, Cells, career_measures, similar_careers


@pytest.mark.parametrize("cell_rows", [2000, 12])
def test_similar_careers_are_the_nearest_of_all(spark, cell_rows):
    draw = np.random.default_rng(3)
    points = {(f"p{n}", kind): draw.normal(size=4).round(1 if n % 3 else 0) for kind, size in (("Batter", 400), ("Pitcher", 60), ("Other", 4)) for n in range(size)}
    rows = [(*key, *map(float, point)) for key, point in points.items()]
    careers = spark.createDataFrame(rows, f"player_id string, player_type string, {', '.join(f'{m} double' for m in PLACE)}")
    found = {}
    for r in similar_careers(careers, k=10, cell_rows=cell_rows).collect():
        assert r.similar_player_id != r.player_id
        assert r.distance == pytest.approx(np.linalg.norm(points[r.player_id, r.player_type] - points[r.similar_player_id, r.player_type]))
        found.setdefault((r.player_id, r.player_type), {})[r.similar_player_id] = r.distance
    for (name, kind), point in points.items():
        others = sorted(np.linalg.norm(point - p) for (n, k), p in points.items() if k == kind and n != name)[:10]
        assert sorted(found[name, kind].values()) == pytest.approx(others)
    assert similar_careers(careers.limit(0)).count() == 0


def test_cells_cover_the_space_without_overlap():
    points = np.random.default_rng(1).normal(size=(500, 4))
    cells = Cells.build(points, 4)
    for point, cell in zip(points, cells.cell(points)):
        assert (cells.low[cell] <= point).all() and (point <= cells.high[cell]).all() and cell in cells.reached(point, 0.0)
        near = set(cells.cell(points[np.linalg.norm(points - point, axis=1) < 0.5]))
        assert near <= set(cells.reached(point, 0.5))


def test_points_that_descend_together_reach_the_cells_near_each():
    points = np.random.default_rng(2).normal(size=(300, 4))
    cells, radii = Cells.build(points, 5), np.linspace(0, 1.5, 300)
    who, found = cells.reached_by_all(points, radii)
    assert (np.diff(who) >= 0).all()
    for i, (point, radius) in enumerate(zip(points, radii)):
        away = np.maximum(0, np.maximum(cells.low - point, point - cells.high))
        assert found[who == i].tolist() == np.flatnonzero(np.linalg.norm(away, axis=1) <= radius * (1 + 1e-9)).tolist()


def test_career_measures_compare_with_the_season(spark):
    seasons = [("a", 1990, 0.3, 0.5, 10), ("a", 1991, 0.4, 0.5, 0), ("b", 1990, 0.2, 0.3, 0), ("c", 1991, 0.2, 0.5, 0), ("d", 1991, None, 0.5, 0)]
    df = spark.createDataFrame(seasons, "player_id string, year_id long, obp double, slg double, home_runs long").selectExpr(
        "*", "'Batter' as player_type", "100L as at_bats", "5L as walks", *[f"cast(null as double) as {c}" for c in ("era_calculated", "whip", "k_per_9", "bb_per_9")])
    found = {r.player_id: tuple(r)[2:] for r in career_measures(df).collect()}
    obp = np.array([(0.05 + 0.1) / 2, -0.05, -0.1])
    slg = np.array([0.1 / 2, -0.1, 0])
    homers = np.array([0.05 / 2, -0.05, 0])
    expected = np.stack([obp / obp.std(), slg / slg.std(), homers / homers.std(), np.zeros(3)], axis=1)
    assert sorted(found) == ["a", "b", "c"] and np.array([found[p] for p in "abc"]) == pytest.approx(expected)


def pay_tables(spark, rows):
    teams = spark.createDataFrame([(f, f, y, w) for f, y, _, w in rows], "franchise_id string, team_id string, year_id long, win_pct double")
    return teams, spark.createDataFrame([(f, y, p) for f, y, p, _ in rows], "team_id string, year_id long, total_team_payroll long")


def test_cuts_are_the_cheapest_of_all():
    draw = random.Random(5)

    def cost(values, cuts):
        parts = np.split(np.array(values), cuts)
        return round(sum(((p - p.mean()) ** 2).sum() + 300 for p in parts), 6)

    for _ in range(150):
        values = [float(draw.choice([0, 10, 20, 50])) for _ in range(draw.randrange(1, 10))]
        every = [list(c) for n in range(len(values)) for c in itertools.combinations(range(1, len(values)), n)]
        assert best_cuts(np.array(values), 300.0) == min(every, key=lambda c: (cost(values, c), len(c), c))


def test_phases_skip_missing_seasons_and_average_repeats(spark):
    scores = [("A", 1990, 10.0), ("A", 1991, 20.0), ("A", 1991, 40.0), ("A", 1993, None), ("A", 1994, 95.0), ("A", 1995, 95.0), ("A", 1996, 95.0), ("B", 1990, 5.0), ("C", 1990, None)]
    found = franchise_phases(spark.createDataFrame(scores, "franchise_id string, year_id long, health_score double"))
    assert {tuple(r) for r in found.collect()} == {("A", 1990, 1991, 2, 20.0), ("A", 1994, 1996, 3, 95.0), ("B", 1990, 1990, 1, 5.0)}


def test_career_survival_equals_its_sql(spark):
    from datetime import date

    draw = random.Random(8)
    people = []
    for n in range(150):
        first = draw.randrange(1980, 2000)
        last = first + draw.choice([-1, 0, 0, 1, 3, 7, 15])
        people.append(person(f"p{n}", debut=date(first, 5, 1), finalGame=date(last, 9, 1), birthCountry=draw.choice(["USA", "usa", "Cuba", None])))
    people.append(person("never"))
    fielding = [{"playerID": f"p{n}", "yearID": 1990, "teamID": "A", "lgID": "AL", "stint": 1, "POS": draw.choice(["P", "C"]), "G": 5} for n in range(100)]
    m = models_of(spark, people=people, fielding=fielding, teams=[team_season("A", 2001)])
    found = {tuple(r)[:5]: r.survival for r in career_survival(m.dim_players, m.stg_teams).collect()}
    database = duckdb.connect()
    for name in ("dim_players", "stg_teams"):
        database.register(name, m.model(name).toArrow())
    expected = {tuple(r[:5]): r[5] for r in database.sql(CAREER_SURVIVAL_SQL).fetchall()}
    assert found == pytest.approx(expected) and len(found) > 30
