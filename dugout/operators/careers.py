"""Players of all eras compared by their standing among the qualified players of their own seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions import labels
from dugout.operators.players import qualified_batters, qualified_pitchers


def qualified_values(batters: DataFrame, pitchers: DataFrame) -> DataFrame:
    """Qualified seasons with the value that ranks them, where known: OPS for batters, the efficiency proxy for pitchers."""
    key = ["player_id", "year_id"]
    return (
        qualified_batters(batters).select(*key, F.lit(labels.BATTER).alias("player_type"), F.col("ops").alias("value"))
        .unionByName(qualified_pitchers(pitchers).select(
            *key, F.lit(labels.PITCHER).alias("player_type"), F.col("pitching_efficiency_proxy").alias("value")))
    )


def season_values(batters: DataFrame, pitchers: DataFrame) -> DataFrame:
    """Qualified seasons that have a value to rank them by."""
    return qualified_values(batters, pitchers).where(F.col("value").isNotNull())


def with_percentiles(values: DataFrame) -> DataFrame:
    """Each season's ``percentile``: the share of the season's other players of its type with a strictly lower value.

    A season's overall level does not matter. Seasons are ordered by their distinct values with row counts, not row by row.
    """
    season = ["year_id", "player_type"]
    counts = values.groupBy(*season, "value").agg(F.count(F.lit(1)).alias("_rows"))
    lower = Window.partitionBy(*season).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    others = F.sum("_rows").over(Window.partitionBy(*season)) - 1
    standing = counts.select(
        *season, "value",
        F.coalesce(F.try_divide(100.0 * F.coalesce(F.sum("_rows").over(lower), F.lit(0)), others), F.lit(0.0)).alias("percentile"),
    )
    return values.join(standing, [*season, "value"])


def career_comparison(values: DataFrame) -> DataFrame:
    """Per player and type: seasons, their span, and the mean and best percentile within a season."""
    return with_percentiles(values).groupBy("player_id", "player_type").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.min("year_id").alias("first_year"),
        F.max("year_id").alias("last_year"),
        F.avg("percentile").alias("mean_percentile"),
        F.max("percentile").alias("best_percentile"),
    )
