"""Team analyses over the team-performance fact: what drives winning and how payroll relates to it.

The team fact has one row per club and season, so these jobs stay small no
matter how large the player tables grow; they still avoid pairing rows within
a group, pre-aggregating both sides of every self-join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import exact_mean, pop_corr, pop_slope


def _share(flag: str) -> F.Column:
    """Aggregate: fraction of rows whose boolean ``flag`` is true."""
    return F.count_if(F.col(flag)) / F.count(F.lit(1))


def win_driver_correlations(teams: DataFrame) -> DataFrame:
    """Correlation of ERA, runs scored and run differential with win percentage,
    per historical era and overall (the overall row has a NULL era)."""
    return teams.rollup("baseball_era").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        pop_corr("era", "win_pct").alias("corr_era"),
        pop_corr("runs_scored", "win_pct").alias("corr_runs_scored"),
        pop_corr("run_differential", "win_pct").alias("corr_run_differential"),
    )


def postseason_rate_by_profile(teams: DataFrame) -> DataFrame:
    """Team seasons, postseason rate and mean win percentage per pitching-offense profile."""
    return teams.groupBy("team_profile").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        _share("made_postseason").alias("postseason_rate"),
        exact_mean("win_pct", 3).alias("mean_win_pct"),
    )


def postseason_rate_by_era_quartile(teams: DataFrame) -> DataFrame:
    """Postseason rate by ERA quartile, quartiles cut within each season (lowest ERAs are quartile 1).

    Seasons are the window partitions, so each task ranks one season's clubs.
    """
    order = Window.partitionBy("year_id").orderBy(F.col("era").asc(), F.col("team_id").asc_nulls_last())
    return (
        teams.where(F.col("era").isNotNull())
        .withColumn("era_quartile", F.ntile(4).over(order).cast("bigint"))
        .groupBy("era_quartile")
        .agg(F.count(F.lit(1)).alias("team_seasons"), _share("made_postseason").alias("postseason_rate"))
    )


def marginal_wins(teams: DataFrame, delta: float = 0.5, games: int = 162) -> DataFrame:
    """Wins per ``games`` associated with ``delta`` less ERA, beside ``delta`` more runs per game,
    from least-squares slopes of win percentage."""
    rows = teams.where(F.col("era").isNotNull() & F.col("runs_per_game").isNotNull() & F.col("win_pct").isNotNull())
    slopes = rows.agg(
        F.count(F.lit(1)).alias("team_seasons"),
        pop_slope("win_pct", "era").alias("slope_era"),
        pop_slope("win_pct", "runs_per_game").alias("slope_runs_per_game"),
    )
    return slopes.select(
        "team_seasons", "slope_era", "slope_runs_per_game",
        (F.lit(-delta) * F.col("slope_era") * games).alias("wins_from_lower_era"),
        (F.lit(delta) * F.col("slope_runs_per_game") * games).alias("wins_from_more_runs"),
    )


def next_season_regression(teams: DataFrame) -> DataFrame:
    """Mean next-season change in win percentage, by the signs of run differential and of record above .500.

    Every (season, next season) pair of a franchise counts, repeated rows
    multiplying pairs. Both seasons are first reduced to counts and exact sums per
    franchise season, so the join never materialises the pairs themselves.
    """
    this = (
        teams.where(F.col("run_differential").isNotNull() & F.col("win_pct").isNotNull())
        .select(
            "franchise_id",
            (F.col("year_id") + 1).alias("next_year"),
            F.signum("run_differential").cast("bigint").alias("rd_sign"),
            F.signum(F.col("win_pct") - F.lit(0.5)).cast("bigint").alias("record_sign"),
            F.col("win_pct").cast("decimal(38,3)").alias("win"),
        )
        .groupBy("franchise_id", "next_year", "rd_sign", "record_sign")
        .agg(F.count(F.lit(1)).alias("n_this"), F.sum("win").alias("sum_this"))
    )
    nxt = (
        teams.where(F.col("win_pct").isNotNull())
        .groupBy("franchise_id", F.col("year_id").alias("next_year"))
        .agg(F.count(F.lit(1)).alias("n_next"), F.sum(F.col("win_pct").cast("decimal(38,3)")).alias("sum_next"))
    )
    pairs = this.join(nxt, ["franchise_id", "next_year"], "inner")
    change = F.col("n_this") * F.col("sum_next") - F.col("n_next") * F.col("sum_this")
    return (
        pairs.groupBy("rd_sign", "record_sign")
        .agg(F.sum(F.col("n_this") * F.col("n_next")).alias("pairs"), F.sum(change).alias("total_change"))
        .select("rd_sign", "record_sign", "pairs",
                (F.col("total_change").cast("double") / F.col("pairs")).alias("mean_next_change"))
    )


def payroll_with_performance(payrolls: DataFrame, teams: DataFrame) -> DataFrame:
    """Every pair of a team-payroll row and a team-performance row of the same team season."""
    return payrolls.select("team_id", "year_id", "total_team_payroll").join(
        teams.select("team_id", "year_id", "franchise_id", "win_pct"), ["team_id", "year_id"], "inner"
    )


def payroll_win_correlation(payrolls: DataFrame, teams: DataFrame) -> DataFrame:
    """Correlation of team payroll with win percentage per season, plus an overall row with a NULL season."""
    return payroll_with_performance(payrolls, teams).rollup("year_id").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        pop_corr("total_team_payroll", "win_pct").alias("corr_payroll_win_pct"),
    )


def low_payroll_overachievers(payrolls: DataFrame, teams: DataFrame,
                              low: int = 60_000_000, high: int = 100_000_000) -> DataFrame:
    """Low-payroll team seasons that finished ahead of at least one big-payroll team of the same season.

    ``teams_outperformed`` counts the season's big-payroll rows with a strictly
    lower win percentage: a running count of big-payroll rows up to each win
    percentage, less those tied with it, so no pair of clubs is ever formed.
    """
    rows = (
        payroll_with_performance(payrolls, teams)
        .where(F.col("win_pct").isNotNull())
        .withColumn("_high", (F.col("total_team_payroll") >= high).cast("bigint"))
    )
    upto = Window.partitionBy("year_id").orderBy("win_pct").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tied = Window.partitionBy("year_id", "win_pct")
    beaten = F.sum("_high").over(upto) - F.sum("_high").over(tied)
    return (
        rows.withColumn("teams_outperformed", beaten)
        .where((F.col("total_team_payroll") < low) & (F.col("teams_outperformed") > 0))
        .select("team_id", "year_id", "total_team_payroll", "win_pct", "teams_outperformed")
    )
