"""A warning, one season ahead, of teams that will win less."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.sources.sinks import cut_lineage

MEASURES = ["era", "run_differential", "mean_efficiency", "health_change", "appearances_5yr", "young_ab_share", "young_ip_share"]


def season_pairs(scorecard: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per team season with its measures relative to the season, and whether the franchise won less the next year.

    Each measure is its distance from the season's mean in standard deviations, so that eras compare. A missing
    measure counts as the mean.
    """
    wins = teams.where(F.col("win_pct").isNotNull())
    results = wins.groupBy("team_id", "year_id").agg(F.max("franchise_id").alias("franchise_id"), F.max("win_pct").alias("win_pct"))
    later = wins.groupBy("franchise_id", (F.col("year_id") - 1).alias("year_id")).agg(F.max("win_pct").alias("_next"))
    rows = results.join(
        scorecard.groupBy("team_id", "year_id").agg(*[F.max(F.col(m).cast("double")).alias(m) for m in MEASURES]), ["team_id", "year_id"]
    )
    levels = rows.groupBy("year_id").agg(
        *[F.avg(m).alias(f"_mean_{m}") for m in MEASURES], *[F.stddev_pop(m).alias(f"_spread_{m}") for m in MEASURES]
    )
    relative = [
        F.coalesce(F.try_divide(F.col(m) - F.col(f"_mean_{m}"), F.col(f"_spread_{m}")), F.lit(0.0)).alias(m) for m in MEASURES
    ]
    return rows.join(levels, "year_id").join(later, ["franchise_id", "year_id"], "left").select(
        "team_id", "year_id", (F.col("_next") < F.col("win_pct")).alias("declined"), *relative
    )


def decline_warning(scorecard: DataFrame, teams: DataFrame, first_year: int = 2006) -> DataFrame:
    """The chance that each team season from ``first_year`` on is followed by a lower win percentage.

    A logistic regression learns from pairs of seasons that ended before ``first_year``, so no later result
    reaches a probability. Without past pairs of both outcomes every chance is one half. Chances have twelve decimals,
    since later ones change with the order in which rows are added up.
    """
    pairs = cut_lineage(season_pairs(scorecard, teams), "season-pairs")
    past = pairs.where((F.col("year_id") < first_year - 1) & F.col("declined").isNotNull())
    chance = F.lit(0.5)
    if past.select("declined").distinct().count() == 2:
        rows = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(past.withColumn("label", F.col("declined").cast("double")))
        model = LogisticRegression(regParam=0.01).fit(rows)
        signal = sum((F.col(m) * float(w) for m, w in zip(MEASURES, model.coefficients)), F.lit(float(model.intercept)))
        chance = F.round(1 / (1 + F.exp(-signal)), 12)
    return pairs.where(F.col("year_id") >= first_year).select("team_id", "year_id", "declined", chance.alias("decline_probability"))
