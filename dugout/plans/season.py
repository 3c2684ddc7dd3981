"""Marts kept up to date season by season: a delivery rewrites only the partitions it affects.

The four season marts are partitioned by ``year_id`` and the player dimension by ``debut_year``. A delivered season brings its
own partitions. It can also change older ones, since a player's primary position covers the whole career: the players who
fielded in the season are looked up, and only partitions that show another position for one of them are computed again.

Every rewritten partition is computed whole from the raw tables, never from its own earlier rows. A partition that a stopped run
left missing is computed as well. So a run can start again at any point and ends with the same marts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions import metrics
from dugout.operators import payroll
from dugout.operators.joins import union_all
from dugout.plans.models import Models
from dugout.sources.raw import RawTables
from dugout.sources.sinks import cut_lineage

#: The column each mart is partitioned by.
PARTITIONED_BY = {
    "dim_teams": "year_id", "dim_players": "debut_year", "fct_team_performance": "year_id", "fct_player_value": "year_id",
    "fct_payroll_efficiency": "year_id",
}


def before_season(models: Models, season: int | None) -> Models:
    """The same tables without the rows of ``season`` and later; people have no season and stay."""

    def earlier(table: str) -> DataFrame:
        rows = models.raw[table]
        return rows if table == "people" else rows.where((F.col("yearID") < F.lit(season)) | F.col("yearID").isNull())

    return Models(RawTables(earlier))


def of_seasons(models: Models, seasons: Iterable[int]) -> Models:
    """The same tables with the rows of some seasons only; people have no season and stay."""
    chosen = _among("yearID", seasons)
    return Models(RawTables(lambda table: models.raw[table] if table == "people" else models.raw[table].where(chosen)))


def _paid_from(models: Models, values: DataFrame) -> Models:
    """The same models with the paid seasons taken from a written player-value fact, so no season is rolled up twice."""
    paid = payroll.paid_seasons_of_fact(models.stg_salaries, values)
    return models.with_marts({"dim_players": models.dim_players, "fct_player_value": values, "int_player_salary_performance": paid})


def write_season_marts(models: Models, location: str) -> None:
    """Build the five marts whole, each partitioned for later deliveries, under ``location``.

    An empty table beside each mart keeps its columns, which an empty partitioned table would lose. Marts that build on others
    read them as written.
    """
    spark = models.raw["people"].sparkSession
    for name, column in PARTITIONED_BY.items():
        mart = models.model(name)
        mart.limit(0).write.mode("overwrite").parquet(f"{location}/columns/{name}")
        mart.repartition(column).write.partitionBy(column).mode("overwrite").parquet(f"{location}/{name}")
        if name == "dim_players":
            models = models.with_marts({name: read_season_mart(spark, location, name)})
        elif name == "fct_player_value":
            models = _paid_from(models, read_season_mart(spark, location, name))


def read_season_mart(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A mart written by :func:`write_season_marts`, with its columns in the model's order."""
    columns = spark.read.parquet(f"{location}/columns/{name}").schema
    return spark.read.schema(columns).parquet(f"{location}/{name}").select(*columns.names)


def _among(expression: str, values: Iterable[int | None]) -> Column:
    """Whether the SQL expression has one of the values, NULL included."""
    values = set(values)
    listed = ", ".join(map(str, sorted(v for v in values if v is not None))) or "null"
    return F.expr(f"coalesce({expression} in ({listed}), {str(None in values).lower()})")


def _values(rows: DataFrame, column: str | Column) -> set[int | None]:
    """The different values of a column with one value per season."""
    return {r[0] for r in rows.select(column).distinct().collect()}


def partition_changes(before: DataFrame, after: DataFrame, partition: str) -> DataFrame:
    """Rows before and after, added and removed, per partition; whole rows compare, with repeats counted."""
    sides = before.select("*", F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select("*", F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    rows = sides.groupBy(*after.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    more = F.col("_after") - F.col("_before")
    return rows.groupBy(partition).agg(
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("rows_removed"),
    )


def replace_partitions(spark: SparkSession, location: str, name: str, rows: DataFrame, values: set[int | None]) -> DataFrame:
    """Replace the partitions ``values`` of a mart by ``rows`` and report every partition's changes.

    Partitions whose rows stay the same are not written. The report is one row per partition of the mart.
    """
    column = PARTITIONED_BY[name]
    mart = read_season_mart(spark, location, name)
    rows = cut_lineage(rows, f"new-{name}")
    inside = _among(column, values)
    same = mart.where(~inside).groupBy(column).agg(F.count("*").alias("rows_before"))
    same = same.selectExpr(column, "rows_before", "rows_before as rows_after", "0L as rows_added", "0L as rows_removed")
    report = cut_lineage(partition_changes(mart.where(inside), rows, column).unionByName(same), f"changes-{name}")
    changed = _values(report.where("rows_added + rows_removed > 0"), column)
    if changed:
        new = rows.where(_among(column, changed)).repartition(column)
        new.write.partitionBy(column).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{location}/{name}")
    return report


def apply_delivery(models: Models, seasons: Iterable[int], location: str) -> DataFrame:
    """Bring the marts under ``location`` up to date after the rows of ``seasons`` arrived, and report what changed.

    ``models`` are over the raw tables with the new rows. Returns ``model``, ``year_id`` and the rows before, after, added and
    removed, for every season of every mart; the player dimension has one row without a season. Applying a delivery again
    changes nothing. A delivery adds rows to the raw tables; it does not take back earlier ones.
    """
    spark, seasons = models.raw["people"].sparkSession, set(seasons)
    reports = {}

    def present(name: str) -> set[int | None]:
        return _values(read_season_mart(spark, location, name), PARTITIONED_BY[name])

    # Player dimension: players who fielded in the season, with all others of their debut years.
    debut = metrics.debut_year()
    fielders = cut_lineage(of_seasons(models, seasons).stg_fielding.select("player_id").distinct(), "season-fielders")
    touched = _values(models.stg_people.join(fielders, "player_id", "left_semi"), debut)
    touched |= _values(models.stg_people, debut) - present("dim_players")
    people = models.raw["people"].where(_among("year(debut)", touched))
    careers = Models(RawTables(lambda t: people if t == "people" else models.raw[t].join(people.select("playerID"), "playerID", "left_semi")))
    reports["dim_players"] = replace_partitions(spark, location, "dim_players", careers.dim_players, touched)
    players = read_season_mart(spark, location, "dim_players")

    team_years = _values(models.stg_teams, "year_id")
    for name in ("dim_teams", "fct_team_performance"):
        missing = team_years - present(name)
        reports[name] = replace_partitions(spark, location, name, of_seasons(models, seasons | missing).model(name), seasons | missing)

    moved = players.join(fielders, "player_id", "left_semi").select("player_id", F.col("primary_position").alias("_position"))
    moved = cut_lineage(moved, "season-positions")
    played = _values(models.stg_batting.select("year_id").union(models.stg_pitching.select("year_id")), "year_id")
    paid = _values(models.stg_salaries, "year_id")
    stale = {}
    for name, expected in {"fct_player_value": played, "fct_payroll_efficiency": paid}.items():
        mart = read_season_mart(spark, location, name)
        outdated = mart.join(moved, "player_id").where("primary_position <> _position")
        stale[name] = seasons | _values(outdated, "year_id") | (expected - present(name))
    affected = of_seasons(models, set().union(*stale.values()))
    # Few of all people played in these seasons. Only they are shuffled to the joins.
    active = cut_lineage(affected.stg_batting.select("player_id").union(affected.stg_pitching.select("player_id")).distinct(), "season-players")
    people = models.raw["people"].join(active, F.col("playerID") == F.col("player_id"), "left_semi")
    affected = Models(RawTables(lambda t, raw=affected.raw: people if t == "people" else raw[t]))
    affected = affected.with_marts({"dim_players": players.join(active, "player_id", "left_semi")})
    affected = _paid_from(affected, cut_lineage(affected.fct_player_value, "season-values"))
    for name, years in stale.items():
        reports[name] = replace_partitions(spark, location, name, affected.model(name).where(_among("year_id", years)), years)

    counts = [F.sum(c).alias(c) for c in ("rows_before", "rows_after", "rows_added", "rows_removed")]
    return union_all([
        reports[name].groupBy((F.col("year_id") if column == "year_id" else F.lit(None)).cast("bigint").alias("year_id"))
        .agg(*counts).select(F.lit(name).alias("model"), "*")
        for name, column in PARTITIONED_BY.items()
    ])
