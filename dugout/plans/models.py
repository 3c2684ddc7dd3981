"""The model graph as lazily composed DataFrames.

``Models`` wires the staging, intermediate and mart functions together from a
set of raw tables. Each attribute is built once per instance. All are logical
plans that run with an action, except ``paid_seasons`` and the payroll fact built
on it, which write shared intermediate tables when they are first used.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import payroll, players, staging, teams
from dugout.sources.raw import read_raw_catalog, read_raw_folder
from dugout.sources.sinks import cut_lineage, publish_view

STAGED_MODELS = ["stg_people", "stg_teams", "stg_batting", "stg_pitching", "stg_fielding", "stg_salaries",
                 "stg_series_post"]
INTERMEDIATE_MODELS = ["int_team_season_performance", "int_player_batting_enriched",
                       "int_player_pitching_enriched", "int_player_salary_performance"]
MART_MODELS = ["dim_teams", "dim_players", "fct_team_performance", "fct_player_value", "fct_payroll_efficiency"]


class Models:
    """Staged, intermediate and mart models over one set of raw tables."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Models":
        """Models over the raw Parquet tables of a folder (``<folder>/<table>.parquet``)."""
        return cls(read_raw_folder(spark, folder))

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str = "raw") -> "Models":
        """Models over raw tables held in a catalog namespace."""
        return cls(read_raw_catalog(spark, namespace))

    # staging
    @cached_property
    def stg_people(self) -> DataFrame:
        return staging.stg_people(self.raw["people"])

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.raw["teams"])

    @cached_property
    def stg_batting(self) -> DataFrame:
        return staging.stg_batting(self.raw["batting"])

    @cached_property
    def stg_pitching(self) -> DataFrame:
        return staging.stg_pitching(self.raw["pitching"])

    @cached_property
    def stg_fielding(self) -> DataFrame:
        return staging.stg_fielding(self.raw["fielding"])

    @cached_property
    def stg_salaries(self) -> DataFrame:
        return staging.stg_salaries(self.raw["salaries"])

    @cached_property
    def stg_series_post(self) -> DataFrame:
        return staging.stg_series_post(self.raw["series_post"])

    # intermediate
    @cached_property
    def int_team_season_performance(self) -> DataFrame:
        return teams.int_team_season_performance(self.stg_teams, self.stg_series_post)

    @cached_property
    def int_player_batting_enriched(self) -> DataFrame:
        return players.int_player_batting_enriched(self.stg_batting, self.stg_people)

    @cached_property
    def int_player_pitching_enriched(self) -> DataFrame:
        return players.int_player_pitching_enriched(self.stg_pitching, self.stg_people)

    @cached_property
    def int_player_salary_performance(self) -> DataFrame:
        return payroll.int_player_salary_performance(
            self.stg_salaries, self.int_player_batting_enriched, self.int_player_pitching_enriched
        )

    # marts
    @cached_property
    def dim_teams(self) -> DataFrame:
        return teams.dim_teams(self.stg_teams)

    @cached_property
    def dim_players(self) -> DataFrame:
        return players.dim_players(self.stg_people, self.stg_fielding)

    @cached_property
    def fct_team_performance(self) -> DataFrame:
        return teams.fct_team_performance(self.int_team_season_performance)

    @cached_property
    def fct_player_value(self) -> DataFrame:
        return players.fct_player_value(
            self.int_player_batting_enriched, self.int_player_pitching_enriched, self.dim_players
        )

    @cached_property
    def paid_seasons(self) -> DataFrame:
        """The paid-season model materialised once in the shared checkpoint folder.

        The payroll fact reads it twice, for its rows and for the team totals, and
        the two reads prune different columns, so Spark could not share the work;
        reading one copy keeps the batting and pitching roll-ups to a single pass.
        """
        return cut_lineage(self.int_player_salary_performance)

    @cached_property
    def fct_payroll_efficiency(self) -> DataFrame:
        return payroll.fct_payroll_efficiency(self.paid_seasons, self.dim_players)

    @cached_property
    def scored_seasons(self) -> DataFrame:
        """Paid seasons with efficiency score and salary tier, as one lazy plan without the fact's other columns."""
        return payroll.scored_seasons(self.int_player_salary_performance)

    @cached_property
    def scored_seasons_with_debut(self) -> DataFrame:
        return payroll.payroll_with_debut(self.scored_seasons, self.stg_people)

    @cached_property
    def scored_seasons_with_position(self) -> DataFrame:
        return payroll.payroll_with_player(self.scored_seasons, self.dim_players)

    def sharing_player_models(self) -> "Models":
        """A copy that reads the season models and the player dimension from tables written once."""
        names = ["int_player_batting_enriched", "int_player_pitching_enriched", "dim_players"]
        return self.with_marts({name: cut_lineage(self.model(name), name) for name in names})

    @cached_property
    def team_payroll(self) -> DataFrame:
        """Payroll over paid, qualified seasons (two-way seasons counted twice).

        Read once, the paid seasons need no copy; the copy is used when it already exists.
        """
        return payroll.team_payroll(self.__dict__.get("paid_seasons", self.int_player_salary_performance))

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def publish_views(self, names=tuple(STAGED_MODELS + INTERMEDIATE_MODELS)) -> None:
        """Expose the staged and intermediate models to SQL under their names, storing nothing."""
        for name in names:
            publish_view(self.model(name), name)

    def with_marts(self, marts: dict[str, DataFrame]) -> "Models":
        """A copy whose marts are the given DataFrames (for example tables read back after a write)."""
        other = Models(self.raw)
        for name in STAGED_MODELS + INTERMEDIATE_MODELS:
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        other.__dict__.update(marts)
        return other
