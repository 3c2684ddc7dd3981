"""Hand-worked cases for the analyses: small made-up franchise histories whose answers were worked out
by reading the definitions, independent of any other statement of them."""

from __future__ import annotations

from builders import models_of, team_season
from dugout.operators import franchise_health as fh
from dugout.operators import team_analytics as ta


def _series(year, winner, loser, round_="WS"):
    return {"yearID": year, "round": round_, "teamIDwinner": winner, "lgIDwinner": "AL", "teamIDloser": loser,
            "lgIDloser": "NL", "wins": 4, "losses": 1, "ties": 0}


def test_rolling_postseason_counts_distinct_years_and_skips_gaps(spark):
    seasons = [team_season("FFF", y, "F") for y in (1990, 1991, 1993, 1995, 1996)]
    series = [_series(1990, "FFF", "ZZZ"), _series(1993, "FFF", "ZZZ"), _series(1996, "FFF", "ZZZ")]
    m = models_of(spark, teams=seasons, series_post=series)
    got = {r.year_id: r.appearances_5yr for r in fh.rolling_postseason(m.fct_team_performance).collect()}
    assert got == {1990: 1, 1991: 1, 1993: 2, 1995: 1, 1996: 2}


def test_deterioration_streaks(spark):
    def season(year, wins, losses, scored):
        return team_season("DET", year, "D", W=wins, L=losses, R=scored, RA=600)

    rows = [season(2000, 90, 72, 700), season(2001, 90, 72, 680), season(2002, 90, 72, 660),
            season(2002, 90, 72, 660), season(2003, 90, 72, 670), season(2004, 90, 72, 650),
            season(2005, 80, 82, 610)]
    m = models_of(spark, teams=rows)
    got = sorted(tuple(r) for r in fh.deterioration_streaks(m.fct_team_performance).collect())
    assert got == [("D", 2001, 2002, 2), ("D", 2004, 2004, 1)]


def _two_clubs(year, a_better):
    strong = {"W": 95, "L": 67, "R": 800, "RA": 600, "ERA": 3.2}
    weak = {"W": 67, "L": 95, "R": 600, "RA": 800, "ERA": 5.0}
    return [team_season("AAA", year, "A", **(strong if a_better else weak)),
            team_season("BBB", year, "B", **(weak if a_better else strong))]


def test_health_scores_windows_and_trajectory(spark):
    rows = _two_clubs(2000, True) + _two_clubs(2001, True) + _two_clubs(2002, False) + _two_clubs(2003, True)
    series = [_series(y, "AAA" if y != 2002 else "BBB", "CCC") for y in (2000, 2001, 2002, 2003)]
    m = models_of(spark, teams=rows, series_post=series)
    scores = {(r.franchise_id, r.year_id): r.health_score for r in fh.health_score(m.fct_team_performance).collect()}
    assert scores[("A", 2000)] == 100.0 and scores[("B", 2000)] == 0.0 and scores[("A", 2002)] == 0.0
    windows = sorted(tuple(r) for r in fh.competitive_windows(m.fct_team_performance).collect())
    assert windows == [("A", 2000, 2001, 2), ("A", 2003, 2003, 1), ("B", 2002, 2002, 1)]
    labels = {(r.franchise_id, r.year_id): (r.health_change, r.trajectory)
              for r in fh.health_trajectory(m.fct_team_performance).collect()}
    # A falls from 100 to 0 with a losing record in 2002: falling but not winning, so steady.
    assert labels[("A", 2002)] == (-100.0, "steady")
    # B rises from 0 to 100 with a winning record: rising but not losing, so steady.
    assert labels[("B", 2002)] == (100.0, "steady")
    assert labels[("B", 2003)] == (-100.0, "steady")


def test_trajectory_labels_at_risk_and_rebuilding(spark):
    rows = [
        team_season("AAA", 2000, "A", W=95, L=67, R=800, RA=600, ERA=3.2),
        team_season("BBB", 2000, "B", W=70, L=92, R=600, RA=800, ERA=5.0),
        # In 2001 A keeps a winning record but falls behind B on ERA and scoring; B improves yet stays under .500.
        team_season("AAA", 2001, "A", W=85, L=77, R=650, RA=700, ERA=4.5),
        team_season("BBB", 2001, "B", W=80, L=82, R=700, RA=650, ERA=4.0),
    ]
    m = models_of(spark, teams=rows)
    labels = {r.franchise_id: r.trajectory for r in fh.health_trajectory(m.fct_team_performance).collect()}
    assert labels == {"A": "at_risk", "B": "rebuilding"}


def test_low_payroll_overachievers_ignore_ties(spark):
    payrolls = spark.createDataFrame(
        [("LOW", 2000, 50_000_000), ("HI1", 2000, 150_000_000), ("HI2", 2000, 120_000_000),
         ("HI3", 2000, 110_000_000), ("MID", 2000, 80_000_000), ("LOW", 2001, 50_000_000)],
        "team_id string, year_id bigint, total_team_payroll bigint",
    )
    teams = spark.createDataFrame(
        [("LOW", 2000, "L", 0.550), ("HI1", 2000, "H1", 0.500), ("HI2", 2000, "H2", 0.550),
         ("HI3", 2000, "H3", 0.600), ("MID", 2000, "M", 0.400), ("LOW", 2001, "L", 0.700)],
        "team_id string, year_id bigint, franchise_id string, win_pct double",
    )
    got = [tuple(r) for r in ta.low_payroll_overachievers(payrolls, teams).collect()]
    # Only HI1 finished below LOW; HI2 tied, and 2001 has no big payroll to beat.
    assert got == [("LOW", 2000, 50_000_000, 0.55, 1)]


def test_next_season_regression_multiplies_repeated_pairs(spark):
    teams = spark.createDataFrame(
        [("F", 2000, 50, 0.600), ("F", 2001, 0, 0.500), ("F", 2001, 0, 0.500),
         ("G", 2000, -20, 0.450), ("G", 2001, 10, 0.520), ("G", 2003, 10, 0.900)],
        "franchise_id string, year_id bigint, run_differential bigint, win_pct double",
    )
    got = {(r.rd_sign, r.record_sign): (r.pairs, round(r.mean_next_change, 9))
           for r in ta.next_season_regression(teams).collect()}
    # F's 2001 rows and G's 2001 row have no next season, so they form no pairs.
    assert got == {(1, 1): (2, -0.1), (-1, -1): (1, 0.07)}
