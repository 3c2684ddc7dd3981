"""Next season's performance, forecast from past seasons only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weight of a season relative to the one after it, and the weight of an average season that every player starts with.
MEMORY, START = 0.7, 1.0


def next_season_forecast(seasons: DataFrame, first_year: int = 2006) -> DataFrame:
    """Each season's ``value``, the same player's value in the next season (``actual``), and its ``forecast``.

    ``seasons`` has one row per ``player_id``, ``player_type`` and ``year_id``. A player's form is the mean distance of their values
    from the typical value of each season, recent seasons first. The forecast is the season's typical value plus the share of
    that form which has lasted into the next season so far. That share is fitted anew each season, on pairs of seasons that were
    complete by then, so later lines never change a forecast.
    """
    player = Window.partitionBy("player_type", "player_id").orderBy("year_id")
    so_far = player.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = Window.partitionBy("player_type").orderBy("year_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    typical = seasons.groupBy("player_type", "year_id").agg(F.percentile("value", F.lit(0.5)).alias("typical"))
    typical = typical.withColumn("typical", F.coalesce(F.last("typical", ignorenulls=True).over(history), F.lit(0.0)))
    away = F.col("value") - F.col("typical")
    # Weights grow with the year instead of fading, which leaves every weighted mean the same.
    weight = F.when(F.col("value").isNotNull(), F.pow(F.lit(1 / MEMORY), F.col("year_id") - F.min("year_id").over(so_far)))
    now = F.pow(F.lit(1 / MEMORY), F.col("year_id") - F.min("year_id").over(so_far))
    follows = F.lead("year_id").over(player) == F.col("year_id") + 1
    known = (
        seasons.join(typical, ["player_type", "year_id"]).withColumns({"away": away, "weight": weight, "now": now})
        .withColumn("form", F.coalesce(F.sum(F.col("away") * F.col("weight")).over(so_far), F.lit(0.0))
                    / (F.coalesce(F.sum("weight").over(so_far), F.lit(0.0)) + START * F.col("now")))
        .withColumns({"actual": F.when(follows, F.lead("value").over(player)), "next_away": F.when(follows, F.lead("away").over(player))})
    )
    pairs = known.where("next_away is not null").groupBy("player_type", (F.col("year_id") + 1).alias("year_id")).agg(
        F.sum(F.col("form") * F.col("next_away")).alias("xy"), F.sum(F.col("form") * F.col("form")).alias("xx")
    )
    lasting = typical.join(pairs, ["player_type", "year_id"], "left").select(
        "player_type", "year_id", F.coalesce(F.try_divide(F.sum("xy").over(history), F.sum("xx").over(history)), F.lit(0.0)).alias("lasting")
    )
    return known.where(F.col("year_id") >= first_year).join(lasting, ["player_type", "year_id"]).select(
        "player_id", "player_type", "year_id", "value", "actual", (F.col("typical") + F.col("lasting") * F.col("form")).alias("forecast")
    )
