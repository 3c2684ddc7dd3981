"""Team-season models: postseason flags, team performance, the team dimension and the team fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import labels, metrics

WORLD_SERIES = "WS"


def postseason_participants(series: DataFrame) -> DataFrame:
    """Distinct (year_id, team_id) of every winner and loser of any series; NULL ids left out.

    One scan: each series row is turned into its two teams and deduplicated.
    """
    teams = F.explode(F.array(F.col("winning_team_id"), F.col("losing_team_id")))
    return (
        series.select(F.col("year_id"), teams.alias("team_id"))
        .where(F.col("team_id").isNotNull())
        .distinct()
    )


def champions(series: DataFrame) -> DataFrame:
    """Distinct (year_id, team_id) of the winners of World Series rows."""
    return (
        series.where((F.col("series_round") == WORLD_SERIES) & F.col("winning_team_id").isNotNull())
        .select("year_id", F.col("winning_team_id").alias("team_id"))
        .distinct()
    )


def postseason_flags(series: DataFrame) -> DataFrame:
    """One row per postseason team season with ``won_world_series``; both flags from a single aggregation.

    Deduplicating before the join keeps the join from fanning out team rows.
    """
    won_ws = F.col("series_round") == WORLD_SERIES
    sides = F.explode(
        F.array(
            F.struct(F.col("winning_team_id").alias("team_id"), F.coalesce(won_ws, F.lit(False)).alias("won")),
            F.struct(F.col("losing_team_id").alias("team_id"), F.lit(False).alias("won")),
        )
    )
    return (
        series.select("year_id", sides.alias("side"))
        .select("year_id", "side.team_id", "side.won")
        .where(F.col("team_id").isNotNull())
        .groupBy("year_id", "team_id")
        .agg(F.max("won").alias("won_world_series"))
        .withColumn("made_postseason", F.lit(True))
    )


def flag_postseason(teams: DataFrame, series: DataFrame) -> DataFrame:
    """Add ``made_postseason`` and ``won_world_series`` to team seasons; false when absent."""
    flags = postseason_flags(series)
    return teams.join(flags, ["team_id", "year_id"], "left").withColumns(
        {
            "made_postseason": F.coalesce("made_postseason", F.lit(False)),
            "won_world_series": F.coalesce("won_world_series", F.lit(False)),
        }
    )


def int_team_season_performance(teams: DataFrame, series: DataFrame) -> DataFrame:
    """Team seasons of every year with win percentage, run rates, run differential,
    postseason flags and historical era; one row per staged team row."""
    t = flag_postseason(teams, series)
    return t.select(
        "team_id", "year_id", "league_id", "division_id", "franchise_id", "team_name",
        "wins", "losses", "games_played",
        metrics.win_pct().alias("win_pct"),
        "runs_scored", "at_bats", "hits", "home_runs", "walks", "strikeouts",
        "runs_allowed", "era", "saves", "hits_allowed", "hr_allowed", "walks_allowed", "strikeouts_by_pitchers",
        metrics.run_differential().alias("run_differential"),
        metrics.runs_per_game("runs_scored").alias("runs_per_game"),
        metrics.runs_per_game("runs_allowed").alias("runs_allowed_per_game"),
        "made_postseason", "won_world_series",
        labels.baseball_era("year_id").alias("baseball_era"),
    )


def dim_teams(teams: DataFrame) -> DataFrame:
    """Team-season dimension for every year, with a coarse era label."""
    return teams.select(
        "team_id", "year_id", "league_id", "division_id", "franchise_id", "team_name", "park_name",
        labels.team_era("year_id").alias("team_era"),
    )


def season_scope(df: DataFrame, first: int = 1985) -> DataFrame:
    """Seasons from ``first`` on, with no upper bound; the filter reaches the scan."""
    return df.where(F.col("year_id") >= first)


def fct_team_performance(team_seasons: DataFrame, first_season: int = 1985,
                         era_cut: float = 3.80, runs_cut: int = 750) -> DataFrame:
    """Team performance from ``first_season`` on, with pitching-offense profile and win-pace tier."""
    t = season_scope(team_seasons, first_season)
    return t.select(
        "team_id", "year_id", "league_id", "division_id", "franchise_id", "team_name", "baseball_era",
        "wins", "losses", "games_played", "win_pct", "runs_scored", "home_runs", "walks", "strikeouts",
        "runs_per_game", "runs_allowed", "era", "saves", "walks_allowed", "strikeouts_by_pitchers",
        "runs_allowed_per_game", "run_differential", "made_postseason", "won_world_series",
        labels.team_profile("era", "runs_scored", era_cut, runs_cut).alias("team_profile"),
        labels.win_tier("win_pct").alias("win_tier"),
    )
