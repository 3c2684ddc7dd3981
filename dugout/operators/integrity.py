"""Checks of the staged tables as a whole: one row per key, and players and teams that exist."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.joins import union_all

GRAINS = {
    "stg_teams": ["team_id", "year_id"],
    "stg_batting": ["player_id", "team_id", "year_id", "stint"],
    "stg_pitching": ["player_id", "team_id", "year_id", "stint"],
    "stg_fielding": ["player_id", "year_id", "stint", "position"],
    "stg_salaries": ["player_id", "team_id", "year_id"],
    "stg_series_post": ["year_id", "series_round"],
}
PLAYER = (["player_id"], "stg_people", ["player_id"])
TEAM = (["team_id", "year_id"], "stg_teams", ["team_id", "year_id"])
LINKS = {
    "stg_batting": [PLAYER, TEAM],
    "stg_pitching": [PLAYER, TEAM],
    "stg_fielding": [PLAYER, TEAM],
    "stg_salaries": [PLAYER, TEAM],
    "stg_series_post": [
        (["winning_team_id", "year_id"], "stg_teams", ["team_id", "year_id"]),
        (["losing_team_id", "year_id"], "stg_teams", ["team_id", "year_id"]),
    ],
}


def grain_check(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keys on more than one row, the rows that share them, and the keys whose rows differ in some column.

    Equal rows are merged before the keys are compared, so a key with very many copies costs one row per task.
    NULL counts as a value of its own.
    """
    different = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_rows"))
    keys = different.groupBy(*key).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_different"))
    return keys.agg(
        F.count_if(F.col("_rows") > 1).alias("bad_keys"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).alias("bad_rows"),
        F.count_if(F.col("_different") > 1).alias("conflicting_keys"),
    )


def link_check(rows: DataFrame, key: list[str], target: DataFrame, target_key: list[str]) -> DataFrame:
    """Keys that the target table lacks, and the rows with them. A key with a NULL in it is never found."""
    known = target.select(*[F.col(there).alias(here) for here, there in zip(key, target_key)])
    lost = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).join(known, key, "left_anti")
    return lost.agg(
        F.count(F.lit(1)).alias("bad_keys"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("bad_rows"),
        F.lit(None).cast("bigint").alias("conflicting_keys"),
    )


def grain_and_link_report(staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: how many keys repeat or lead nowhere, and how many rows they touch."""

    def named(check: DataFrame, model: str, kind: str, key: list[str]) -> DataFrame:
        return check.select(F.lit(model).alias("model"), F.lit(kind).alias("check_name"), F.lit(",".join(key)).alias("key_columns"), "*")

    grains = [named(grain_check(staged[model], key), model, "grain", key) for model, key in GRAINS.items()]
    links = [
        named(link_check(staged[model], key, staged[target], target_key), model, "link", key)
        for model, checks in LINKS.items()
        for key, target, target_key in checks
    ]
    return union_all(grains + links)
