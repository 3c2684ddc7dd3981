"""Staged models column by column, and every label of each classifier at its edges."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from builders import models_of
from dugout.functions import labels, metrics

# Raw values by source column, and the staged row they must give, in the order of the staged columns.
STAGED = {
    "stg_people": (
        dict(playerID="p1", nameFirst="Ann", nameLast="Lee", birthYear=1950, debut=date(1970, 4, 1), bats="L", throws="R"),
        dict(player_id="p1", first_name="Ann", last_name="Lee", birth_year=1950, mlb_debut_date=date(1970, 4, 1)),
    ),
    "stg_teams": (
        dict(teamID="T", yearID=1990, lgID="AL", divID="E", franchID="F", W=1, L=2, G=3, DivWin="Y", WCWin="N", LgWin="a",
             WSWin="b", R=4, AB=5, H=6, HR=7, BB=8, SO=9, RA=10, ER=11, ERA=1.5, CG=12, SHO=13, SV=14, IPouts=15, HA=16,
             HRA=17, BBA=18, SOA=19, name="Club", park="Park"),
        dict(team_id="T", year_id=1990, league_id="AL", division_id="E", franchise_id="F", wins=1, losses=2, games_played=3,
             division_winner="Y", wild_card_winner="N", league_winner="a", world_series_winner="b", runs_scored=4, at_bats=5,
             hits=6, home_runs=7, walks=8, strikeouts=9, runs_allowed=10, earned_runs=11, era=1.5, complete_games=12,
             shutouts=13, saves=14, ip_outs=15, hits_allowed=16, hr_allowed=17, walks_allowed=18, strikeouts_by_pitchers=19,
             team_name="Club", park_name="Park"),
    ),
    "stg_batting": (
        dict(playerID="p", yearID=1990, teamID="T", lgID="AL", stint=1, G=2, AB=3, R=4, H=5, X2B=6, X3B=7, HR=8, RBI=9, SB=10,
             CS=11, BB=12, SO=13, IBB=14, HBP=15, SH=16, SF=17, GIDP=18),
        dict(player_id="p", year_id=1990, team_id="T", league_id="AL", stint=1, games=2, at_bats=3, runs=4, hits=5, doubles=6,
             triples=7, home_runs=8, rbi=9, stolen_bases=10, caught_stealing=11, walks=12, strikeouts=13,
             intentional_walks=14, hit_by_pitch=15, sacrifice_hits=16, sacrifice_flies=17, grounded_into_dp=18),
    ),
    "stg_pitching": (
        dict(playerID="p", yearID=1990, teamID="T", lgID="AL", stint=1, W=2, L=3, G=4, GS=5, CG=6, SHO=7, SV=8, IPouts=9, H=10,
             ER=11, HR=12, BB=13, SO=14, ERA=2.5, IBB=15, WP=16, HBP=17, BK=18, BFP=19, GF=20, R=21),
        dict(player_id="p", year_id=1990, team_id="T", league_id="AL", stint=1, wins=2, losses=3, games=4, games_started=5,
             complete_games=6, shutouts=7, saves=8, ip_outs=9, hits_allowed=10, earned_runs=11, hr_allowed=12, walks=13,
             strikeouts=14, era=2.5, intentional_walks=15, wild_pitches=16, hit_batters=17, balks=18, batters_faced=19,
             games_finished=20, runs_allowed=21),
    ),
    "stg_fielding": (
        dict(playerID="p", yearID=1990, teamID="T", lgID="AL", POS="ss", stint=1, G=2, GS=3, InnOuts=4, PO=5, A=6, E=7, DP=8, ZR=0.5),
        dict(player_id="p", year_id=1990, team_id="T", league_id="AL", position="ss", stint=1, games=2, games_started=3,
             inn_outs=4, putouts=5, assists=6, errors=7, double_plays=8, zone_rating=0.5),
    ),
    "stg_salaries": (
        dict(playerID="p", yearID=1990, teamID="T", lgID="AL", salary=0),
        dict(player_id="p", year_id=1990, team_id="T", league_id="AL", salary=0),
    ),
    "stg_series_post": (
        dict(yearID=1990, round="WS", teamIDwinner="A", lgIDwinner="AL", teamIDloser="B", lgIDloser="NL", wins=4, losses=2, ties=1),
        dict(year_id=1990, series_round="WS", winning_team_id="A", winning_league_id="AL", losing_team_id="B",
             losing_league_id="NL", winner_wins=4, winner_losses=2, ties=1),
    ),
}


@pytest.mark.parametrize("model", STAGED)
def test_staged_columns_and_dropped_rows(spark, model):
    raw, expected = STAGED[model]
    keyless = {column: None for column in raw}
    models = models_of(spark, **{model.removeprefix("stg_"): [raw, raw, keyless]})
    rows = [row.asDict() for row in models.model(model).collect()]
    assert len(rows) == 2
    assert {name: rows[0][name] for name in expected} == expected
    if model != "stg_people":
        assert list(rows[0]) == list(expected)


LABELS = [
    (labels.team_era, [(2010, "Modern"), (2009, "Contemporary"), (1989, "Expansion"), (1968, "Historical")]),
    (labels.baseball_era, [(1919, "Dead Ball Era"), (1920, "Live Ball Era"), (1942, "Integration Era"), (1961, "Expansion Era"),
                            (1977, "Free Agency Era"), (1994, "Steroid Era"), (2005, "Modern Era")]),
    (labels.win_tier, [(0.6, "Elite (90+ wins pace)"), (0.54, "Contender (85+ wins pace)"), (0.48, "Fringe (75+ wins pace)"),
                            (0.479, "Rebuilding (under 75 wins pace)")]),
    (labels.salary_tier, [(10_000_000, "Max Contract (10M+)"), (5_000_000, "High Salary (5-10M)"), (1_000_000, "Mid Salary (1-5M)"),
                               (999_999, "League Minimum (under 1M)")]),
]


@pytest.mark.parametrize("label, cases", LABELS, ids=["team_era", "baseball_era", "win_tier", "salary_tier"])
def test_labels_at_their_edges(spark, label, cases):
    rows = spark.createDataFrame([(float(x), name) for x, name in cases], "x double, name string").withColumn("found", label("x"))
    assert all(r.found == r.name for r in rows.collect())


def test_roles_and_profiles(spark):
    roles = spark.createDataFrame([(10, 10), (9, 10), (9, 9)], "gs int, sv int").select(labels.pitcher_role("gs", "sv"))
    assert [r[0] for r in roles.collect()] == ["Starter", "Closer", "Reliever"]
    seasons = spark.createDataFrame([(3.8, 750), (3.8, 749), (3.9, 750), (3.9, 749)], "era double, runs int")
    assert [r[0] for r in seasons.select(labels.team_profile("era", "runs")).collect()] == [
        "Elite Pitching + Elite Offense", "Elite Pitching + Average Offense", "Average Pitching + Elite Offense",
        "Average Pitching + Average Offense",
    ]


def test_debut_year_and_salary_in_millions(spark):
    row = spark.range(1).select(F.lit(date(1984, 9, 2)).alias("mlb_debut_date"), F.lit(2_345_678).alias("salary"))
    assert tuple(row.select(metrics.debut_year(), metrics.salary_millions()).first()) == (1984, 2.346)
