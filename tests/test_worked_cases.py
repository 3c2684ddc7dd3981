"""Hand-worked cases: small made-up seasons whose expected values were worked out from the formulas,
covering the edges a comparison with another engine would share a misreading of."""

from __future__ import annotations

import pytest

from builders import batting_line, models_of, person, pitching_line, team_season
from dugout.operators import  quality


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_traded_batter_rolls_up_to_one_season(spark):
    m = models_of(
        spark,
        people=[person("trader01")],
        batting=[
            batting_line("trader01", 2001, "NYA", "AL", 1, AB=300, H=90, X2B=20, X3B=2, HR=10, BB=30, HBP=3, SF=2),
            batting_line("trader01", 2001, "ATL", "NL", 2, AB=200, H=60, X2B=10, X3B=1, HR=10, BB=20),
        ],
        salaries=[{"playerID": "trader01", "yearID": 2001, "teamID": "NYA", "lgID": "AL", "salary": 2_000_000}],
    )
    row = one(m.int_player_batting_enriched)
    # The alphabetically greatest team and league, chosen independently.
    assert (row.team_id, row.league_id) == ("NYA", "NL")
    assert (row.obp, row.slg, row.ops, row.ops_tier) == (0.366, 0.492, 0.858, "Above Average")
    assert one(m.int_player_salary_performance).ops_per_million == 0.429


def test_pay_from_the_other_club_finds_no_season(spark):
    m = models_of(
        spark,
        batting=[
            batting_line("trader01", 2001, "NYA", "AL", 1, AB=300, H=90),
            batting_line("trader01", 2001, "ATL", "NL", 2, AB=200, H=60),
        ],
        salaries=[{"playerID": "trader01", "yearID": 2001, "teamID": "ATL", "salary": 2_000_000}],
    )
    assert m.int_player_salary_performance.count() == 0


def test_season_without_at_bats(spark):
    row = one(models_of(spark, batting=[batting_line("zero01", 1990, "BOS")]).int_player_batting_enriched)
    assert (row.obp, row.slg, row.ops, row.ops_tier) == (None, None, 0.0, "Insufficient AB")


def test_ops_tier_compares_the_unrounded_sum(spark):
    row = one(models_of(spark, batting=[batting_line("edge01", 1990, "BOS", AB=100, H=30, HR=10)])
              .int_player_batting_enriched)
    # 0.3 + 0.6 is just under 0.9 in binary, so the tier is not Elite although OPS shows 0.9.
    assert (row.obp, row.slg, row.ops, row.ops_tier) == (0.3, 0.6, 0.9, "Above Average")


def test_rounding_of_a_stored_tie(spark):
    m = models_of(spark, teams=[team_season("BOS", 1990, G=40, R=23, RA=20)])
    assert one(m.int_team_season_performance).runs_per_game == 0.57


def test_starting_pitcher_rates_and_pay(spark):
    line = pitching_line("ace01", 2005, "NYA", IPouts=600, ER=70, SO=180, BB=50, H=170, GS=30, SV=10)
    m = models_of(
        spark,
        pitching=[line],
        salaries=[{"playerID": "ace01", "yearID": 2005, "teamID": "NYA", "salary": 500_000}],
    )
    row = one(m.int_player_pitching_enriched)
    assert (row.innings_pitched, row.era_calculated, row.k_per_9, row.bb_per_9) == (200.0, 3.15, 8.1, 2.25)
    assert (row.whip, row.k_bb_ratio, row.pitching_efficiency_proxy) == (1.1, 3.6, 11.4286)
    assert (row.pitcher_role, row.era_tier) == ("Starter", "Above Average")
    assert one(m.fct_payroll_efficiency).efficiency_score == 0.1587
    rich = models_of(
        spark,
        pitching=[line],
        salaries=[{"playerID": "ace01", "yearID": 2005, "teamID": "NYA", "salary": 10_000_000}],
    )
    # The pitcher score is pay over ERA, so it rises with salary.
    assert one(rich.fct_payroll_efficiency).efficiency_score == 3.1746


@pytest.mark.parametrize(
    "outs, innings, qualified, tier",
    [(89, 29.7, False, "Insufficient IP"), (90, 30.0, True, "Insufficient IP"),
     (149, 49.7, True, "Insufficient IP"), (150, 50.0, True, "Below Average")],
)
def test_innings_edges(spark, outs, innings, qualified, tier):
    m = models_of(spark, pitching=[pitching_line("arm01", 2000, "SEA", IPouts=outs, ER=outs)])
    row = one(m.int_player_pitching_enriched)
    assert (row.innings_pitched, row.era_tier) == (innings, tier)
    assert (m.fct_player_value.count() == 1) == qualified


def test_season_without_outs_is_dropped(spark):
    m = models_of(spark, pitching=[pitching_line("arm01", 2000, "SEA", IPouts=0, ER=3)])
    assert m.int_player_pitching_enriched.count() == 0


def test_zero_denominators_give_null(spark):
    m = models_of(
        spark,
        pitching=[
            pitching_line("nowalk", 2000, "SEA", IPouts=300, ER=30, SO=50, BB=0),
            pitching_line("norun", 2000, "SEA", IPouts=300, ER=0, SO=50, BB=10),
        ],
        batting=[batting_line("unpaid", 2000, "SEA", AB=400, H=100)],
        salaries=[
            {"playerID": "norun", "yearID": 2000, "teamID": "SEA", "salary": 1_000_000},
            {"playerID": "unpaid", "yearID": 2000, "teamID": "SEA", "salary": 0},
        ],
    )
    rows = {r.player_id: r for r in m.int_player_pitching_enriched.collect()}
    assert (rows["nowalk"].k_bb_ratio, rows["nowalk"].pitching_efficiency_proxy) == (None, None)
    assert rows["norun"].pitching_efficiency_proxy is None
    pay = {r.player_id: r for r in m.fct_payroll_efficiency.collect()}
    assert (pay["norun"].era_per_million, pay["norun"].efficiency_score) == (0.0, None)
    assert (pay["unpaid"].ops_per_million, pay["unpaid"].efficiency_score) == (None, None)


def _fielding(pid, pos, games, year=2000, stint=1):
    return {"playerID": pid, "yearID": year, "teamID": "BOS", "lgID": "AL", "POS": pos, "stint": stint, "G": games}


def test_outfield_positions_merge_before_ranking(spark):
    m = models_of(spark, people=[person("fly01")],
                  fielding=[_fielding("fly01", "LF", 40), _fielding("fly01", "RF", 40), _fielding("fly01", "1B", 60)])
    row = one(m.dim_players)
    assert (row.primary_position, row.games_at_primary_position) == ("OF", 80)


def test_position_tie_goes_to_the_smaller_name(spark):
    m = models_of(spark, people=[person("util01")],
                  fielding=[_fielding("util01", "SS", 50), _fielding("util01", "2B", 50)])
    assert one(m.dim_players).primary_position == "2B"


def test_sparse_player(spark):
    m = models_of(spark, people=[{"playerID": "doe01", "nameLast": "Doe"}])
    row = one(m.dim_players)
    assert (row.primary_position, row.games_at_primary_position) == ("Unknown", None)
    assert (row.full_name, row.debut_year) == (" Doe", None)


def test_team_edges(spark):
    m = models_of(spark, teams=[team_season("NYA", 1994, W=97, L=64, G=162, R=750, RA=650, ERA=3.80)])
    row = one(m.fct_team_performance)
    assert (row.win_pct, row.runs_per_game, row.runs_allowed_per_game) == (0.602, 4.63, 4.01)
    assert (row.team_profile, row.baseball_era) == ("Elite Pitching + Elite Offense", "Steroid Era")
    assert one(m.dim_teams).team_era == "Contemporary"


def test_null_inputs_take_the_last_label(spark):
    m = models_of(spark, teams=[team_season("NUL", 2000, W=0, L=0, R=800, ERA=None)])
    row = one(m.fct_team_performance)
    assert row.win_pct is None
    assert (row.team_profile, row.win_tier) == ("Average Pitching + Average Offense", "Rebuilding (under 75 wins pace)")
    checks = quality.run_checks(m.fct_team_performance, quality.DECLARED_CHECKS[9]).collect()
    failing = sorted(r.column_name for r in checks if r.failures > 0)
    assert failing == ["era", "win_pct"]


def test_postseason_flags(spark):
    m = models_of(
        spark,
        teams=[team_season(t, 2000) for t in ["AAA", "BBB", "CCC", "DDD"]],
        series_post=[
            {"yearID": 2000, "round": "ALCS", "teamIDwinner": "AAA", "lgIDwinner": "AL", "teamIDloser": "BBB",
             "lgIDloser": "AL", "wins": 4, "losses": 2, "ties": 0},
            {"yearID": 2000, "round": "WS", "teamIDwinner": "AAA", "lgIDwinner": "AL", "teamIDloser": "CCC",
             "lgIDloser": "NL", "wins": 4, "losses": 1, "ties": 0},
        ],
    )
    flags = {r.team_id: (r.made_postseason, r.won_world_series) for r in m.int_team_season_performance.collect()}
    assert flags == {"AAA": (True, True), "BBB": (True, False), "CCC": (True, False), "DDD": (False, False)}
