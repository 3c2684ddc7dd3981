"""Whole-warehouse plans: build and publish the five marts, and the end-to-end refresh.

Every step replaces whole tables, so rerunning after a stop at any point
rebuilds from the raw tables and ends with the same tables and reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import payroll, players, quality
from dugout.operators.joins import union_all
from dugout.plans.models import MART_MODELS, Models
from dugout.sources.raw import load_sources
from dugout.sources.sinks import cut_lineage, publish_table


def build_marts(models: Models, location: str, database: str | None = None) -> tuple[DataFrame, Models]:
    """Stage, derive and publish the five marts under ``location``.

    Staged and intermediate models are exposed as views. The player dimension is
    written first and read back for the two player facts. The batting and pitching
    seasons are rolled up once, for the player-value fact; the paid seasons are
    taken from that fact as written.

    Returns ``(model, row_count)`` of the tables as read back, and the models
    with their marts replaced by the written tables.
    """
    models.publish_views()
    written: dict[str, DataFrame] = {}
    written["dim_teams"] = publish_table(models.dim_teams, "dim_teams", location, database)
    written["dim_players"] = publish_table(models.dim_players, "dim_players", location, database)
    written["fct_team_performance"] = publish_table(
        models.fct_team_performance, "fct_team_performance", location, database
    )
    values = players.fct_player_value(
        models.int_player_batting_enriched, models.int_player_pitching_enriched, written["dim_players"]
    )
    written["fct_player_value"] = publish_table(values, "fct_player_value", location, database)
    paid = cut_lineage(payroll.paid_seasons_of_fact(models.stg_salaries, written["fct_player_value"]), "paid-seasons")
    written["fct_payroll_efficiency"] = publish_table(
        payroll.fct_payroll_efficiency(paid, written["dim_players"]), "fct_payroll_efficiency", location, database
    )
    report = union_all(
        [written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
         for name in MART_MODELS],
    )
    return report, models.with_marts(written)


def warehouse_refresh(spark: SparkSession, source_folder: str, location: str,
                      manifest: Mapping[str, str] | None = None, namespace: str = "raw") -> DataFrame:
    """Load the raw files, rebuild and publish the marts, run every declared check and summarise each mart.

    Returns ``(model, row_count, failed_checks)`` per mart. The check report is
    kept as the ``quality_report`` table; failing checks are counted, never raised.
    """
    load_sources(spark, source_folder, manifest, namespace, location)
    counts, built = build_marts(Models.from_catalog(spark, namespace), location)
    report = publish_table(quality.quality_report(built), "quality_report", location)
    failed = report.groupBy("model").agg(F.count_if(F.col("status") == "fail").alias("failed_checks"))
    return (
        counts.join(failed, "model", "left")
        .select("model", "row_count", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"))
    )
