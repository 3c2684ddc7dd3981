"""Staging models: rename the raw columns, cast to declared types and drop rows that lack a key.

Staging never trims, recases or deduplicates: repeated and restated lines flow
on to the models that roll them up. Every function is a lazy projection and
filter, so the filter and the column list reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dugout.sources.schemas import REQUIRED_COLUMNS, STAGED_COLUMNS, STAGED_SOURCE, raw_type


def stage(raw: DataFrame, model: str) -> DataFrame:
    """Apply one staging model to its raw table: one filter and one projection, each a single expression list."""
    table = STAGED_SOURCE[model]
    keep = " AND ".join(f"`{c}` IS NOT NULL" for c in REQUIRED_COLUMNS[model])
    cols = [f"CAST(`{src}` AS {raw_type(table, src).simpleString()}) AS `{dst}`" for src, dst in STAGED_COLUMNS[model]]
    return raw.where(keep).selectExpr(*cols)


def stg_people(raw: DataFrame) -> DataFrame:
    """One row per person with a player id."""
    return stage(raw, "stg_people")


def stg_teams(raw: DataFrame) -> DataFrame:
    """Team seasons with a team id and season."""
    return stage(raw, "stg_teams")


def stg_batting(raw: DataFrame) -> DataFrame:
    """Batting stint lines with a player id and season."""
    return stage(raw, "stg_batting")


def stg_pitching(raw: DataFrame) -> DataFrame:
    """Pitching stint lines with a player id and season."""
    return stage(raw, "stg_pitching")


def stg_fielding(raw: DataFrame) -> DataFrame:
    """Fielding lines with a player id, season and position."""
    return stage(raw, "stg_fielding")


def stg_salaries(raw: DataFrame) -> DataFrame:
    """Salary lines with a player id, season and salary; a zero salary is kept."""
    return stage(raw, "stg_salaries")


def stg_series_post(raw: DataFrame) -> DataFrame:
    """Postseason series results with a season."""
    return stage(raw, "stg_series_post")
