"""Franchise health: a 0-100 score per team season and the monitoring views built on it.

The score averages postseason presence with within-season percent ranks of win
percentage, ERA (low is good) and scoring, equally weighted by default. Runs of
consecutive seasons are found with the gaps-and-islands method: within a
franchise, ``year - row_number()`` is constant along an unbroken run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.numeric import exact_mean, pop_corr
from dugout.operators import payroll_analytics
from dugout.operators.team_analytics import payroll_with_performance

# Default weights of the health components: postseason presence, win percentage, ERA and scoring.
EQUAL_WEIGHTS = (1.0, 1.0, 1.0, 1.0)


def _percent_rank(value: str, higher_is_better: bool) -> F.Column:
    """Within the season: rows with a strictly worse value over (rows - 1), among rows with a value;
    0 for a lone row and NULL when the value is NULL."""
    order = F.col(value).asc() if higher_is_better else F.col(value).desc()
    season = Window.partitionBy("year_id", F.col(value).isNull()).orderBy(order)
    return F.when(F.col(value).isNotNull(), F.percent_rank().over(season))


def with_health(teams: DataFrame, weights: tuple[float, float, float, float] = EQUAL_WEIGHTS) -> DataFrame:
    """Team rows with ``pr_win_pct``, ``pr_era``, ``pr_runs`` and ``health_score`` added; repeats kept and ranked."""
    scored = teams.withColumns(
        {
            "pr_win_pct": _percent_rank("win_pct", True),
            "pr_era": _percent_rank("era", False),
            "pr_runs": _percent_rank("runs_per_game", True),
        }
    )
    w_post, w_win, w_era, w_runs = weights
    postseason = F.when(F.col("made_postseason"), F.lit(1.0)).when(~F.col("made_postseason"), F.lit(0.0))
    if weights == EQUAL_WEIGHTS:
        total = postseason + F.col("pr_win_pct") + F.col("pr_era") + F.col("pr_runs")
        score = F.lit(100) * total / F.lit(4)
    else:
        total = (postseason * w_post + F.col("pr_win_pct") * w_win + F.col("pr_era") * w_era
                 + F.col("pr_runs") * w_runs)
        score = F.lit(100) * total / F.lit(sum(weights))
    return scored.withColumn("health_score", score)


def settled(value: str | F.Column) -> F.Column:
    """A score as decisions compare it: to nine places, so that the order of a sum never decides."""
    return F.round(F.col(value) if isinstance(value, str) else value, 9)


def health_score(teams: DataFrame, weights: tuple[float, float, float, float] = EQUAL_WEIGHTS) -> DataFrame:
    """Composite 0-100 health score per team season, with its component ranks."""
    return with_health(teams, weights).select(
        "team_id", "year_id", "franchise_id", "win_pct", "made_postseason",
        "pr_win_pct", "pr_era", "pr_runs", "health_score",
    )


def _in_period(df: DataFrame, first: int, last: int) -> DataFrame:
    return df.where(F.col("year_id").between(first, last))


def franchise_health_ranking(teams: DataFrame, first: int = 2006, last: int = 2016) -> DataFrame:
    """Franchises ranked by mean health over the period; ties share a rank.

    The ranking window runs over one row per franchise, after the aggregation.
    """
    per_franchise = (
        _in_period(health_score(teams), first, last)
        .where(F.col("health_score").isNotNull())
        .groupBy("franchise_id")
        .agg(F.count(F.lit(1)).alias("seasons"), F.avg("health_score").alias("mean_health"))
    )
    return per_franchise.withColumn(
        "health_rank", F.rank().over(Window.orderBy(settled("mean_health").desc())).cast("bigint")
    )


def value_franchises(teams: DataFrame, payrolls: DataFrame, first: int = 2006, last: int = 2016) -> DataFrame:
    """Franchises with above-average health and below-average payroll over the period.

    Both means are taken per franchise first; the league averages are then a
    window over those few rows.
    """
    health = (
        _in_period(health_score(teams), first, last)
        .where(F.col("health_score").isNotNull())
        .groupBy("franchise_id")
        .agg(F.avg("health_score").alias("mean_health"))
    )
    pay = (
        _in_period(payroll_with_performance(payrolls, teams), first, last)
        .groupBy("franchise_id")
        .agg((F.sum("total_team_payroll") / F.count("total_team_payroll")).alias("mean_payroll"))
        .where(F.col("mean_payroll").isNotNull())
    )
    every = Window.partitionBy()
    return (
        health.join(pay, "franchise_id", "inner")
        .withColumns({"_health_avg": F.avg("mean_health").over(every), "_payroll_avg": F.avg("mean_payroll").over(every)})
        .where((settled("mean_health") > settled("_health_avg")) & (settled("mean_payroll") < settled("_payroll_avg")))
        .select("franchise_id", "mean_health", "mean_payroll")
    )


TRAJECTORY_REBUILDING, TRAJECTORY_AT_RISK, TRAJECTORY_STEADY = "rebuilding", "at_risk", "steady"


def health_trajectory(teams: DataFrame) -> DataFrame:
    """Year-on-year health change per franchise, one row per (season, next season) pair.

    Rising with a losing record is ``rebuilding``; falling with a winning record is ``at_risk``.
    """
    scored = health_score(teams).where(F.col("health_score").isNotNull())
    before = scored.select("franchise_id", (F.col("year_id") + 1).alias("year_id"),
                           F.col("health_score").alias("_before"))
    change = F.col("health_score") - F.col("_before")
    label = (
        F.when((settled("health_change") > 0) & (F.col("win_pct") < 0.5), TRAJECTORY_REBUILDING)
        .when((settled("health_change") < 0) & (F.col("win_pct") > 0.5), TRAJECTORY_AT_RISK)
        .otherwise(TRAJECTORY_STEADY)
    )
    return (
        scored.join(before, ["franchise_id", "year_id"], "inner")
        .withColumn("health_change", change)
        .select("franchise_id", "team_id", "year_id", "win_pct", "health_change", label.alias("trajectory"))
    )


def consecutive_runs(seasons: DataFrame, key: str = "franchise_id", year: str = "year_id") -> DataFrame:
    """Maximal runs of consecutive years per key: start_year, end_year and seasons.

    Repeated (key, year) rows count once.
    """
    distinct = seasons.select(key, year).distinct()
    island = F.col(year) - F.row_number().over(Window.partitionBy(key).orderBy(year))
    return (
        distinct.withColumn("_island", island)
        .groupBy(key, "_island")
        .agg(F.min(year).alias("start_year"), F.max(year).alias("end_year"))
        .select(key, "start_year", "end_year", (F.col("end_year") - F.col("start_year") + 1).alias("seasons"))
    )


def deterioration_streaks(teams: DataFrame, min_win_pct: float = 0.540) -> DataFrame:
    """Runs of consecutive seasons in which a franchise kept a high win percentage while its run
    differential fell below the previous season's.

    The previous season is reduced to its largest run differential per franchise
    first, so repeated rows never pair up.
    """
    previous = (
        teams.where(F.col("run_differential").isNotNull())
        .groupBy("franchise_id", (F.col("year_id") + 1).alias("year_id"))
        .agg(F.max("run_differential").alias("_previous"))
    )
    falling = (
        teams.where(F.col("win_pct") >= min_win_pct)
        .join(previous, ["franchise_id", "year_id"], "inner")
        .where(F.col("run_differential") < F.col("_previous"))
    )
    return consecutive_runs(falling)


def competitive_windows(teams: DataFrame, min_health: float = 60.0) -> DataFrame:
    """Start, end and length of each run of consecutive seasons with health at least ``min_health``."""
    return consecutive_runs(health_score(teams).where(settled("health_score") >= min_health))


def competitive_window_length_by_health(teams: DataFrame, min_health: float = 60.0) -> DataFrame:
    """Per franchise: mean health over its scored seasons beside the number, mean length and longest
    length of its competitive windows, to test whether healthy franchises keep their windows open longer.

    Both sides are reduced to one row per franchise before they are joined.
    """
    scored = health_score(teams).where(F.col("health_score").isNotNull())
    health = scored.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("scored_seasons"), F.avg("health_score").alias("mean_health")
    )
    windows = consecutive_runs(scored.where(settled("health_score") >= min_health)).groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("windows"),
        (F.sum("seasons") / F.count(F.lit(1))).alias("mean_window_seasons"),
        F.max("seasons").alias("longest_window"),
    )
    return health.join(windows, "franchise_id", "left").select(
        "franchise_id", "scored_seasons", "mean_health",
        F.coalesce("windows", F.lit(0)).alias("windows"), "mean_window_seasons", "longest_window",
    )


def payroll_trend_correlation(teams: DataFrame, salaries: DataFrame) -> DataFrame:
    """How far added spending moves results: correlations of the year-on-year payroll change with the changes
    in win percentage and health, per era of the later season and overall (NULL era)."""
    payroll = salaries.groupBy("team_id", "year_id").agg(F.sum("salary").alias("payroll"))
    seasons = (
        with_health(teams)
        .select("franchise_id", "team_id", "year_id", "baseball_era", "win_pct", "health_score")
        .dropDuplicates(["franchise_id", "team_id", "year_id"])
        .join(payroll, ["team_id", "year_id"])
    )
    measures = ["payroll", "win_pct", "health_score"]
    before = seasons.select("franchise_id", (F.col("year_id") + 1).alias("year_id"), *[F.col(m).alias(f"_{m}") for m in measures])
    changes = seasons.join(before, ["franchise_id", "year_id"]).select(
        "baseball_era", *[(F.col(m) - F.col(f"_{m}")).cast("double").alias(m) for m in measures]
    )
    per_era = changes.groupBy("baseball_era")
    found = [
        F.count(F.lit(1)).alias("pairs"),
        pop_corr("payroll", "win_pct").alias("corr_win_pct"),
        pop_corr("payroll", "health_score").alias("corr_health"),
    ]
    overall = changes.agg(*found).select(F.lit(None).cast("string").alias("baseball_era"), "pairs", "corr_win_pct", "corr_health")
    return per_era.agg(*found).unionByName(overall)


def franchise_payroll_trend(teams: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per franchise season: full payroll and its change from the previous season, beside the changes in
    win percentage and health score, for spotting spending that does not move results.

    Each franchise season is first reduced to one row (repeated rows count once), so
    the previous season is a plain equi-join on ``year_id - 1``; a missing previous
    season gives NULL changes.
    """
    payroll = salaries.groupBy("team_id", "year_id").agg(F.sum("salary").alias("total_payroll"))
    seasons = (
        with_health(teams)
        .join(payroll, ["team_id", "year_id"], "inner")
        .groupBy("franchise_id", "year_id")
        .agg(F.max("total_payroll").alias("total_payroll"), F.max("win_pct").alias("win_pct"),
             F.max("health_score").alias("health_score"))
    )
    before = seasons.select(
        "franchise_id", (F.col("year_id") + 1).alias("year_id"), F.col("total_payroll").alias("_payroll_before"),
        F.col("win_pct").alias("_win_before"), F.col("health_score").alias("_health_before"),
    )
    return seasons.join(before, ["franchise_id", "year_id"], "left").select(
        "franchise_id", "year_id", "total_payroll",
        (F.col("total_payroll") - F.col("_payroll_before")).alias("payroll_change"),
        (F.col("win_pct") - F.col("_win_before")).alias("win_pct_change"),
        (F.col("health_score") - F.col("_health_before")).alias("health_change"),
    )


def rolling_postseason(teams: DataFrame, years: int = 5) -> DataFrame:
    """Postseason appearances per franchise over the trailing ``years`` seasons, the current one included.

    A range frame over the season number, so missing seasons count as no appearance.
    """
    seasons = teams.groupBy("franchise_id", "year_id").agg(
        F.max(F.col("made_postseason").cast("bigint")).alias("_made")
    )
    trailing = Window.partitionBy("franchise_id").orderBy("year_id").rangeBetween(-(years - 1), 0)
    return seasons.select(
        "franchise_id", "year_id", F.sum("_made").over(trailing).cast("bigint").alias("appearances_5yr")
    )


def executive_scorecard(teams: DataFrame, payroll: DataFrame) -> DataFrame:
    """The six executive measures per team season: ERA, run differential, mean efficiency score,
    change in health, recent postseasons and young-player shares.

    Every measure is first reduced to one row per team season or franchise season,
    so the left joins keep exactly one row per team-fact row.
    """
    scored = with_health(teams)
    pay = payroll.groupBy("team_id", "year_id").agg(
        exact_mean("efficiency_score", 4).alias("mean_efficiency"), *payroll_analytics.young_share_aggregates()
    )
    previous = scored.groupBy("franchise_id", (F.col("year_id") + 1).alias("year_id")).agg(
        F.max("health_score").alias("_previous_health")
    )
    recent = rolling_postseason(teams)
    return (
        scored.join(pay, ["team_id", "year_id"], "left")
        .join(previous, ["franchise_id", "year_id"], "left")
        .join(recent, ["franchise_id", "year_id"], "left")
        .select(
            "team_id", "year_id", "franchise_id", "era", "run_differential", "mean_efficiency",
            (F.col("health_score") - F.col("_previous_health")).alias("health_change"),
            "appearances_5yr", "young_ab_share", "young_ip_share",
        )
    )
