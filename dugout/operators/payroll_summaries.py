"""Distinct paid players and typical pay for any range of seasons, from small stored summaries.

A season's summary holds exact counts and sums beside two sketches: one of the players paid and one of the distribution of
salaries. Sketches of several seasons merge into the sketch of all their lines, so no range needs the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct players: 2^14 registers, a standard error below 1 %.
PLAYER_REGISTERS_LOG2 = 14
#: Quantiles: ranks are off by about 0.4 % or less.
QUANTILE_SIZE = 800


def summarise_seasons(salaries: DataFrame) -> DataFrame:
    """One row per season: number of salary lines, their sum, and the sketches of players and salaries."""
    return salaries.groupBy("year_id").agg(
        F.count("*").alias("salary_lines"),
        F.sum("salary").alias("total_salary"),
        F.hll_sketch_agg("player_id", PLAYER_REGISTERS_LOG2).alias("players"),
        F.kll_sketch_agg_bigint("salary", QUANTILE_SIZE).alias("salaries"),
    )


def store_summaries(salaries: DataFrame, location: str) -> DataFrame:
    """Store the summaries of the seasons in ``salaries`` under ``location`` and return all that are stored there.

    Each season has its own partition. A season given again replaces its summary, and the files of all others stay as they are.
    """
    rows = summarise_seasons(salaries).repartition("year_id")
    rows.write.partitionBy("year_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
    return read_summaries(salaries.sparkSession, location)


def read_summaries(spark: SparkSession, location: str) -> DataFrame:
    """The stored summaries, one row per season."""
    schema = "salary_lines bigint, total_salary bigint, players binary, salaries binary, year_id bigint"
    return spark.read.schema(schema).parquet(location)


def payroll_by_range(summaries: DataFrame) -> DataFrame:
    """For every first and last season: salary lines and total (exact), distinct players, median and 90th percentile of salary.

    The seasons of all ranges are joined by comparison. There is one small row per season, so this stays small.
    """
    first, last = (summaries.select(F.col("year_id").alias(name)) for name in ("first_year", "last_year"))
    ranges = first.join(last, F.expr("first_year <= last_year")).join(summaries, F.expr("year_id between first_year and last_year"))
    merged = ranges.groupBy("first_year", "last_year").agg(
        F.sum("salary_lines").alias("salary_lines"),
        F.sum("total_salary").alias("total_salary"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players"),
        F.kll_merge_agg_bigint("salaries").alias("_salaries"),
    )
    quantiles = {name: F.kll_sketch_get_quantile_bigint("_salaries", F.lit(q)).cast("double") for name, q in (("median_salary", 0.5), ("p90_salary", 0.9))}
    return merged.withColumns(quantiles).drop("_salaries")
