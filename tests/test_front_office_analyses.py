"""Hand-worked cases for the team, payroll and health analyses, over small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from builders import models_of, team_season
from dugout.operators import franchise_health, payroll_analytics, team_analytics

TEAMS = """team_id string, year_id long, franchise_id string, win_pct double, era double, runs_per_game double, run_differential long,
    made_postseason boolean"""
PAID = """player_id string, year_id long, team_id string, player_type string, salary long, efficiency_score double, at_bats long,
    innings_pitched double, debut_year long, birth_country string"""


def test_win_drivers_correlate_per_era_and_overall(spark):
    rows = [("old", 0.4, 5.0, 600, -100), ("old", 0.5, 4.0, 700, 0), ("old", 0.6, 3.0, 800, 100), ("new", 0.7, 4.5, 650, 50), ("new", None, 1.0, 1, 1)]
    teams = spark.createDataFrame(rows, "baseball_era string, win_pct double, era double, runs_scored long, run_differential long")
    found = {r[0]: tuple(r)[1:] for r in team_analytics.win_driver_correlations(teams).collect()}
    full = np.array([r[1:] for r in rows[:4]], float)
    assert found["old"] == (3, pytest.approx(-1), pytest.approx(1), pytest.approx(1))
    assert found["new"] == (2, None, None, None)
    assert found[None] == (5, *[pytest.approx(np.corrcoef(full[:, 0], full[:, i])[0, 1]) for i in (1, 2, 3)])


def test_postseason_rates_by_profile_and_quartile(spark):
    profiles = spark.createDataFrame([("p", True, 0.6), ("p", True, 0.5), ("p", False, None), ("q", False, 0.3)], "team_profile string, made_postseason boolean, win_pct double")
    found = {r[0]: tuple(r)[1:] for r in team_analytics.postseason_rate_by_profile(profiles).collect()}
    assert found == {"p": (3, pytest.approx(2 / 3), pytest.approx(0.55)), "q": (1, 0.0, 0.3)}
    # Five clubs with ERAs 1 to 5 one year and four with 11 to 14 the next: quartiles of 2, 1, 1, 1 and 1, 1, 1, 1.
    eras = [(2000, f"T{n}", float(n), n <= 2) for n in range(1, 6)] + [(2001, f"T{n}", 10.0 + n, n == 2) for n in range(1, 5)] + [(2000, "T9", None, True)]
    ranked = team_analytics.postseason_rate_by_era_quartile(spark.createDataFrame(eras, "year_id long, team_id string, era double, made_postseason boolean"))
    assert {tuple(r) for r in ranked.collect()} == {(1, 3, 2 / 3), (2, 2, 0.5), (3, 2, 0.0), (4, 2, 0.0)}


def test_marginal_wins_follow_the_slopes(spark):
    rows = [(e, r, 0.8 - 0.1 * e + 0.05 * r) for e in (3.0, 5.0) for r in (4.0, 5.0)] + [(None, 9.0, 0.9)]
    found = team_analytics.marginal_wins(spark.createDataFrame(rows, "era double, runs_per_game double, win_pct double")).first()
    assert tuple(found) == (4, pytest.approx(-0.1), pytest.approx(0.05), pytest.approx(8.1), pytest.approx(4.05))


def team_rows(spark):
    """Club A is the better one in 2010 and club B in 2011; in 2005 club B was better."""
    def pair(year, better, worse):
        return [(better, year, better, 0.6, 3.0, 5.0, 100, True), (worse, year, worse, 0.4, 5.0, 4.0, -100, False)]

    return spark.createDataFrame([*pair(2005, "B", "A"), *pair(2010, "A", "B")], TEAMS), spark.createDataFrame([*pair(2010, "A", "B"), *pair(2011, "B", "A")], TEAMS)


def test_value_franchises_are_healthy_and_cheap(spark):
    teams, _ = team_rows(spark)
    pay = spark.createDataFrame([("A", 2010, 50), ("B", 2010, 150), ("A", 2005, 900), ("B", 2005, 1)], "team_id string, year_id long, total_team_payroll long")
    assert [tuple(r) for r in franchise_health.value_franchises(teams, pay).collect()] == [("A", 100.0, 50.0)]


def test_payroll_correlates_with_winning_per_season(spark):
    teams = spark.createDataFrame([(t, y, t, w) for t, y, w in [("A", 2000, 0.4), ("B", 2000, 0.6), ("A", 2001, 0.5), ("B", 2001, 0.3), ("C", 2001, 0.9)]],
                                  "team_id string, year_id long, franchise_id string, win_pct double")
    pay = spark.createDataFrame([("A", 2000, 10), ("B", 2000, 20), ("A", 2001, 10), ("B", 2001, 30)], "team_id string, year_id long, total_team_payroll long")
    found = {r[0]: (r[1], r[2]) for r in team_analytics.payroll_win_correlation(pay, teams).collect()}
    overall = np.corrcoef([10, 20, 10, 30], [0.4, 0.6, 0.5, 0.3])[0, 1]
    assert found == {2000: (2, pytest.approx(1)), 2001: (2, pytest.approx(-1)), None: (4, pytest.approx(overall))}


def paid(player, year=2000, team="A", kind="Batter", salary=100, score=1.0, at_bats=None, innings=None, debut=None, country="USA"):
    return (player, year, team, kind, salary, score, at_bats, innings, debut, country)


def test_best_scores_and_countries(spark):
    rows = [paid("a", score=2.0, salary=10), paid("c", score=3.0, salary=30), paid("b", score=2.0, salary=50), paid("d", score=None), paid("e", score=1.0)]
    top = payroll_analytics.top_efficiency(spark.createDataFrame(rows, PAID), k=2).orderBy("rank").collect()
    assert [(r["rank"], r.player_id, r.efficiency_score, r.top_mean_salary) for r in top] == [(1, "c", 3.0, 20.0), (2, "a", 2.0, 20.0)]
    rows = [paid("a", score=1.0), paid("a", year=2001, score=2.0), paid("b", score=6.0), paid("c", country="usa"), *[paid("d", year=y, country="Cuba") for y in range(3)]]
    found = payroll_analytics.country_efficiency(spark.createDataFrame(rows, PAID), min_players=2).collect()
    assert [(r.birth_country, r.players, r.player_seasons, r.mean_efficiency) for r in found] == [("USA", 2, 3, 3.0)]


def young_and_old():
    return [
        paid("a", at_bats=300, debut=1998), paid("b", at_bats=100, debut=1997), paid("c", at_bats=100),
        paid("p", kind="Pitcher", innings=50.5, debut=2000), paid("q", kind="Pitcher", innings=101.0, debut=1990),
    ]


def test_young_players_share_of_play(spark):
    found = payroll_analytics.pre_arbitration_share(spark.createDataFrame(young_and_old(), PAID)).collect()
    assert [tuple(r) for r in found] == [("A", 2000, 0.6, pytest.approx(1 / 3))]


def test_scorecard_joins_all_measures(spark):
    _, teams = team_rows(spark)
    pay = spark.createDataFrame([(p, 2010, *rest) for p, _, *rest in young_and_old()], PAID)
    found = {(r.team_id, r.year_id): tuple(r)[2:] for r in franchise_health.executive_scorecard(teams, pay).collect()}
    assert found["A", 2010] == ("A", 3.0, 100, 1.0, None, 1, 0.0, 0.0)  # no debut lies within three seasons of 2010
    assert found["A", 2011] == ("A", 5.0, -100, None, -100.0, 1, None, None)
    assert found["B", 2011] == ("B", 3.0, 100, None, 100.0, 1, None, None) and len(found) == 4


def test_the_team_fact_begins_in_1985(spark):
    m = models_of(spark, teams=[team_season("A", year) for year in (1984, 1985)])
    assert [r.year_id for r in m.fct_team_performance.collect()] == [1985]
