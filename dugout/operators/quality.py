"""Declared column checks over the staged models and the marts.

Three kinds of check, each counting failures instead of raising:

* ``not_null``: rows where the column is NULL;
* ``unique``: distinct non-null values that occur more than once;
* ``accepted_values``: distinct non-null values outside a list (exact, case-sensitive).

The ``not_null`` and ``accepted_values`` checks of a model share one aggregation
pass, in which only values outside their lists survive into the distinct count;
each ``unique`` check groups its column and keeps the repeated values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions import labels
from dugout.functions.sqltext import sql_string
from dugout.operators.joins import union_all

NOT_NULL, UNIQUE, ACCEPTED_VALUES = "not_null", "unique", "accepted_values"


@dataclass(frozen=True)
class ModelChecks:
    """The checks declared on one model."""

    model: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted_values: dict[str, list[str]] = field(default_factory=dict)

    def count(self) -> int:
        return len(self.not_null) + len(self.unique) + len(self.accepted_values)


# The declared checks: 18 on staged models and 26 on marts.
DECLARED_CHECKS = [
    ModelChecks("stg_people", not_null=["player_id"], unique=["player_id"]),
    ModelChecks("stg_teams", not_null=["team_id", "year_id", "wins"]),
    ModelChecks("stg_batting", not_null=["player_id", "year_id", "stint"]),
    ModelChecks("stg_pitching", not_null=["player_id", "year_id"]),
    ModelChecks("stg_fielding", not_null=["player_id", "year_id", "position"]),
    ModelChecks("stg_salaries", not_null=["player_id", "year_id", "salary"]),
    ModelChecks("stg_series_post", not_null=["year_id", "series_round"]),
    ModelChecks(
        "dim_players",
        not_null=["player_id", "last_name", "primary_position"],
        unique=["player_id"],
        accepted_values={"primary_position": labels.ACCEPTED_POSITIONS},
    ),
    ModelChecks(
        "dim_teams",
        not_null=["team_id", "year_id", "team_name"],
        accepted_values={"team_era": [label for _, label in labels.TEAM_ERAS] + [labels.OLDEST_TEAM_ERA]},
    ),
    ModelChecks(
        "fct_team_performance",
        not_null=["team_id", "year_id", "win_pct", "era", "made_postseason"],
        accepted_values={
            "team_profile": labels.TEAM_PROFILES,
            "win_tier": [label for _, label in labels.WIN_TIERS] + [labels.LOWEST_WIN_TIER],
        },
    ),
    ModelChecks(
        "fct_player_value",
        not_null=["player_id", "year_id", "player_type"],
        accepted_values={"player_type": [labels.BATTER, labels.PITCHER]},
    ),
    ModelChecks(
        "fct_payroll_efficiency",
        not_null=["player_id", "year_id", "salary", "player_type"],
        accepted_values={
            "player_type": [labels.BATTER, labels.PITCHER],
            "salary_tier": [label for _, label in labels.SALARY_TIERS] + [labels.LOWEST_SALARY_TIER],
        },
    ),
]


def _rows(model: str, check: str, failures: DataFrame, column: str | None = None) -> DataFrame:
    """Tag a failure count (a ``column_name``/``failures`` frame, or one ``failures`` row) with model and check."""
    if column is not None:
        failures = failures.select(F.lit(column).alias("column_name"), F.col("failures"))
    return failures.select(
        F.lit(model).alias("model"), "column_name", F.lit(check).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, failures)``: NULL rows per column, all columns in one aggregation pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "failures")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One ``failures`` row: distinct non-null values that occur more than once."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("failures"))


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """One ``failures`` row: distinct non-null values outside ``values``; only those values are shuffled."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(values)).select(column).distinct()
    return bad.agg(F.count(F.lit(1)).alias("failures"))


def _column_checks(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """The ``not_null`` and ``accepted_values`` checks of a model in one aggregation pass over it.

    A value outside its list is kept and every other value becomes NULL before
    the distinct count, so partial aggregation leaves only the bad values to shuffle.
    """
    aggs, cells = [], []
    for column in checks.not_null:
        aggs.append(f"count_if(`{column}` IS NULL)")
        cells.append((NOT_NULL, column))
    for column, values in checks.accepted_values.items():
        listed = ", ".join(sql_string(v) for v in values)
        aggs.append(f"count(DISTINCT CASE WHEN `{column}` IS NOT NULL AND `{column}` NOT IN ({listed}) THEN `{column}` END)")
        cells.append((ACCEPTED_VALUES, column))
    # One aggregate row with a count per check, turned into one row per check by ``stack``.
    counts = df.selectExpr(*[f"{agg} AS `_check{i}`" for i, agg in enumerate(aggs)])
    stacked = ", ".join(f"{sql_string(kind)}, {sql_string(column)}, `_check{i}`" for i, (kind, column) in enumerate(cells))
    return counts.selectExpr(
        f"{sql_string(checks.model)} AS model",
        f"stack({len(cells)}, {stacked}) AS (check_name, column_name, failures)",
    ).selectExpr("model", "column_name", "check_name", "CAST(failures AS BIGINT) AS failures")


def run_checks(df: DataFrame, checks: ModelChecks) -> DataFrame:
    """Every check declared on one model: ``(model, column_name, check_name, failures)``."""
    parts = []
    if checks.not_null or checks.accepted_values:
        parts.append(_column_checks(df, checks))
    for column in checks.unique:
        parts.append(_rows(checks.model, UNIQUE, check_unique(df, column), column))
    return union_all(parts)


def quality_report(models, checks: list[ModelChecks] = DECLARED_CHECKS) -> DataFrame:
    """Run the declared checks over the models and report ``(model, column_name, check_name, failures, status)``.

    ``models`` is anything with a ``model(name)`` method returning the model's
    DataFrame, such as :class:`dugout.plans.models.Models` or its copy whose marts
    are the written tables. A failing check is reported, not raised.
    """
    report = union_all([run_checks(models.model(c.model), c) for c in checks])
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
