"""Published team totals against the sums of the players' lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Team column: players' column.
BATTING_MEASURES = {
    "runs_scored": "runs", "at_bats": "at_bats", "hits": "hits", "home_runs": "home_runs", "walks": "walks", "strikeouts": "strikeouts",
}
PITCHING_MEASURES = {
    "wins": "wins", "losses": "losses", "saves": "saves", "ip_outs": "ip_outs", "runs_allowed": "runs_allowed",
    "hits_allowed": "hits_allowed", "hr_allowed": "hr_allowed", "walks_allowed": "walks", "strikeouts_by_pitchers": "strikeouts",
}
TEAM_SEASON = ["team_id", "year_id"]


def line_sums(lines: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Per team season and measure: the sum over all lines, the sum with equal lines counted once, and the lines without a value.

    Equal lines are first counted, so one pass over the lines gives both sums.
    """
    counted = lines.where("team_id is not null").groupBy(*lines.columns).agg(F.count("*").alias("_copies"))
    sums = [
        F.struct(
            F.lit(name).alias("measure"),
            F.sum(F.col(column) * F.col("_copies")).alias("player_sum"),
            F.sum(column).alias("distinct_sum"),
            F.sum(F.when(F.col(column).isNull(), F.col("_copies")).otherwise(0)).alias("missing_values"),
        )
        for name, column in measures.items()
    ]
    return counted.groupBy(*TEAM_SEASON).agg(F.array(*sums).alias("sums")).select(*TEAM_SEASON, F.inline("sums"))


def team_totals_check(teams: DataFrame, batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """One row per team season and measure: the team's figure, both sums over its players' lines, and how far they are apart.

    ``player_sum`` above ``distinct_sum`` tells of repeated lines, a ``difference`` of missing or restated ones. Sums ignore NULLs
    and are NULL without any value.
    """
    names = [*BATTING_MEASURES, *PITCHING_MEASURES]
    totals = teams.groupBy(*TEAM_SEASON).agg(*[F.max(name).alias(name) for name in names])
    published = totals.unpivot(TEAM_SEASON, names, "measure", "team_value")
    sums = line_sums(batting, BATTING_MEASURES).unionByName(line_sums(pitching, PITCHING_MEASURES))
    return published.join(sums, [*TEAM_SEASON, "measure"], "left").select(
        *TEAM_SEASON, "measure", "team_value", "player_sum", "distinct_sum",
        F.coalesce("missing_values", F.lit(0)).alias("missing_values"),
        (F.col("distinct_sum") - F.col("team_value")).alias("difference"),
    )
