"""Runnable jobs: each takes a Spark session and the folder that holds the raw Parquet tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Model jobs also publish what their model publishes: staged and intermediate
models become SQL views; marts are written as tables in the session's warehouse,
where the next run replaces them, and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import (aging, career_length, careers, decline, forecast, franchise_health, integrity, payroll, payroll_analytics,
                              payroll_effect as effect, payroll_summaries as summaries, phases, players, postseason, quality, rosters,
                              similar_careers, team_analytics, team_totals, teams)
from dugout.plans.build import build_marts as build_all_marts
from dugout.plans.models import STAGED_MODELS, Models
from dugout.plans.season import apply_delivery, before_season, write_season_marts
from dugout.sources.deliveries import load_file_texts
from dugout.sources.sinks import fresh_folder, publish_table, publish_view, warehouse_folder
from dugout.streaming.stint_rollup import run_stint_rollup


def _models(spark: SparkSession, folder: str) -> Models:
    return Models.from_folder(spark, folder)


def _view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return publish_view(_models(spark, folder).model(name), name)


def _mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return publish_table(_models(spark, folder).model(name), name, location=warehouse_folder(spark, "marts"))


# staged models, exposed as views
def stg_people(spark: SparkSession, folder: str) -> DataFrame:
    """People with a player id, columns renamed and typed."""
    return _view(spark, folder, "stg_people")


def stg_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team seasons with a team id and season, all 31 columns renamed and typed."""
    return _view(spark, folder, "stg_teams")


def stg_batting(spark: SparkSession, folder: str) -> DataFrame:
    """Batting stint lines with a player id and season; repeated lines stay."""
    return _view(spark, folder, "stg_batting")


def stg_pitching(spark: SparkSession, folder: str) -> DataFrame:
    """Pitching stint lines with a player id and season; repeated lines stay."""
    return _view(spark, folder, "stg_pitching")


def stg_fielding(spark: SparkSession, folder: str) -> DataFrame:
    """Fielding lines with a player id, season and position."""
    return _view(spark, folder, "stg_fielding")


def stg_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Salary lines with a player id, season and salary; zero salaries stay."""
    return _view(spark, folder, "stg_salaries")


def stg_series_post(spark: SparkSession, folder: str) -> DataFrame:
    """Postseason series results with a season."""
    return _view(spark, folder, "stg_series_post")


# intermediate models, exposed as views
def int_team_season_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Every team season with win percentage, run rates, run differential, postseason flags and era."""
    return _view(spark, folder, "int_team_season_performance")


def int_player_batting_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Batting seasons (stints rolled up) with on-base, slugging, OPS and tier, and biography."""
    return _view(spark, folder, "int_player_batting_enriched")


def int_player_pitching_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Pitching seasons with outs, with rate statistics, efficiency proxy, role, ERA tier and biography."""
    return _view(spark, folder, "int_player_pitching_enriched")


def int_player_salary_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Salaries matched to qualified batting and pitching seasons, with performance per million dollars."""
    return _view(spark, folder, "int_player_salary_performance")


# marts, written as tables
def dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The team-season dimension, written as the ``dim_teams`` table."""
    return _mart(spark, folder, "dim_teams")


def dim_players(spark: SparkSession, folder: str) -> DataFrame:
    """The player dimension with primary position, written as the ``dim_players`` table."""
    return _mart(spark, folder, "dim_players")


def fct_team_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Team performance from 1985 with profile and win-pace tier, written as ``fct_team_performance``."""
    return _mart(spark, folder, "fct_team_performance")


def fct_player_value(spark: SparkSession, folder: str) -> DataFrame:
    """Qualified batter and pitcher seasons with position and handedness, written as ``fct_player_value``."""
    return _mart(spark, folder, "fct_player_value")


def fct_payroll_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return on pay per paid season, written as ``fct_payroll_efficiency``."""
    return _mart(spark, folder, "fct_payroll_efficiency")


# building blocks
def batting_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Batting stint lines rolled up to one row per player season."""
    return players.batting_seasons(_models(spark, folder).stg_batting)


def pitching_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Pitching stint lines rolled up to one row per player season."""
    return players.pitching_seasons(_models(spark, folder).stg_pitching)


def games_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Career games per player and position, outfield positions merged."""
    return players.games_by_position(_models(spark, folder).stg_fielding)


def champions(spark: SparkSession, folder: str) -> DataFrame:
    """World Series winners per season."""
    return teams.champions(_models(spark, folder).stg_series_post)


def postseason_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Team seasons that played any postseason series."""
    return teams.postseason_participants(_models(spark, folder).stg_series_post)


def team_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll per team season over paid, qualified seasons (the payroll fact's totals)."""
    return _models(spark, folder).team_payroll


def team_payroll_full(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll per team season over every staged salary line."""
    return payroll.team_payroll(_models(spark, folder).stg_salaries)


# team analyses
def win_driver_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How ERA, scoring and run differential track win percentage, per era and overall."""
    return team_analytics.win_driver_correlations(_models(spark, folder).fct_team_performance)


def postseason_rate_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Whether elite pitching or elite offense reaches the postseason more often."""
    return team_analytics.postseason_rate_by_profile(_models(spark, folder).fct_team_performance)


def postseason_rate_by_era_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Postseason rate by within-season ERA quartile."""
    return team_analytics.postseason_rate_by_era_quartile(_models(spark, folder).fct_team_performance)


def marginal_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Wins bought by half a run less ERA, beside half a run more scoring."""
    return team_analytics.marginal_wins(_models(spark, folder).fct_team_performance)


def next_season_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Next-season change in win percentage by run differential and record, to show regression to form."""
    return team_analytics.next_season_regression(_models(spark, folder).fct_team_performance)


def payroll_win_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How team payroll tracks win percentage, per season and overall."""
    m = _models(spark, folder)
    return team_analytics.payroll_win_correlation(m.team_payroll, m.fct_team_performance)


def low_payroll_overachievers(spark: SparkSession, folder: str) -> DataFrame:
    """Low-payroll team seasons that beat big-payroll teams of the same season."""
    m = _models(spark, folder)
    return team_analytics.low_payroll_overachievers(m.team_payroll, m.fct_team_performance)


# payroll analyses
def top_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best efficiency scores and their mean salary."""
    return payroll_analytics.top_efficiency(_models(spark, folder).scored_seasons)


def top_efficiency_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best efficiency scores per player type and each type's mean salary."""
    return payroll_analytics.top_efficiency_by_type(_models(spark, folder).scored_seasons)


def position_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Salary, efficiency and payroll share per primary position, to find overpriced positions."""
    return payroll_analytics.position_efficiency(_models(spark, folder).scored_seasons_with_position)


def position_efficiency_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Salary, efficiency and payroll share per primary position within each player type."""
    return payroll_analytics.position_efficiency_by_type(_models(spark, folder).scored_seasons_with_position)


def country_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean efficiency per birth country with enough players, for scouting allocation."""
    return payroll_analytics.country_efficiency(_models(spark, folder).scored_seasons)


def country_efficiency_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean efficiency per birth country and player type with enough players."""
    return payroll_analytics.country_efficiency_by_type(_models(spark, folder).scored_seasons)


def pre_arbitration_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per team season, the at-bat and innings shares of players early in their careers."""
    return payroll_analytics.pre_arbitration_share(_models(spark, folder).scored_seasons_with_debut)


# franchise health
def health_score(spark: SparkSession, folder: str) -> DataFrame:
    """Composite 0-100 health score per team season."""
    return franchise_health.health_score(_models(spark, folder).fct_team_performance)


def franchise_health_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Franchises ranked by mean health over 2006 to 2016."""
    return franchise_health.franchise_health_ranking(_models(spark, folder).fct_team_performance)


def value_franchises(spark: SparkSession, folder: str) -> DataFrame:
    """Franchises healthier than average on a below-average payroll over 2006 to 2016."""
    m = _models(spark, folder)
    return franchise_health.value_franchises(m.fct_team_performance, m.team_payroll)


def health_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year health change labelled rebuilding, at risk or steady."""
    return franchise_health.health_trajectory(_models(spark, folder).fct_team_performance)


def deterioration_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of winning seasons with a falling run differential, an early warning of decline."""
    return franchise_health.deterioration_streaks(_models(spark, folder).fct_team_performance)


def competitive_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive healthy seasons per franchise."""
    return franchise_health.competitive_windows(_models(spark, folder).fct_team_performance)


def rolling_postseason(spark: SparkSession, folder: str) -> DataFrame:
    """Postseason appearances per franchise in the trailing five seasons."""
    return franchise_health.rolling_postseason(_models(spark, folder).fct_team_performance)


def executive_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The six measures a front office should watch, per team season."""
    m = _models(spark, folder)
    return franchise_health.executive_scorecard(m.fct_team_performance, m.scored_seasons_with_debut)


# data checks
def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 44 declared column checks over staged models and marts, with failures and status."""
    return quality.quality_report(_models(spark, folder).sharing_player_models())


# whole-warehouse runs
def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build every model from the raw tables and publish the five marts in the warehouse."""
    report, _ = build_all_marts(_models(spark, folder), warehouse_folder(spark, "marts"))
    return report


def streaming_stint_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's batting lines through the season roll-up until every line has arrived."""
    run = fresh_folder(spark, "stint-rollup")
    return run_stint_rollup(spark, f"{folder}/batting.parquet*", f"{run}/totals", f"{run}/checkpoint")


def efficiency_by_salary_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Value bought at each salary tier, per player type."""
    return payroll_analytics.efficiency_by_salary_tier(_models(spark, folder).scored_seasons)


def payroll_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per team season, the payroll share of the four best-paid lines beside the season's results."""
    m = _models(spark, folder)
    return payroll_analytics.payroll_concentration(m.stg_salaries, m.fct_team_performance)


def competitive_window_length_by_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per franchise, mean health beside the number and length of its competitive windows."""
    return franchise_health.competitive_window_length_by_health(_models(spark, folder).fct_team_performance)


def payroll_per_win(spark: SparkSession, folder: str) -> DataFrame:
    """Per team season, full payroll per win and the season's rank by cost per win."""
    m = _models(spark, folder)
    return payroll_analytics.payroll_per_win(m.stg_salaries, m.fct_team_performance)


def franchise_payroll_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per franchise season, the change in full payroll beside the changes in win percentage and health."""
    m = _models(spark, folder)
    return franchise_health.franchise_payroll_trend(m.fct_team_performance, m.stg_salaries)


def payroll_trend_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How far a change in payroll goes with changes in winning and in health, per era and overall."""
    m = _models(spark, folder)
    return franchise_health.payroll_trend_correlation(m.fct_team_performance, m.stg_salaries)


def payroll_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Salary dollars per season that reach the payroll fact, and those that do not, by reason."""
    m = _models(spark, folder)
    return payroll.payroll_coverage(m.stg_salaries, players.batting_rates(m.stg_batting), players.pitching_rates(m.stg_pitching),
                                    m.stg_batting, m.stg_pitching)


def value_per_dollar(spark: SparkSession, folder: str) -> DataFrame:
    """Paid seasons ranked by performance per dollar, batters and pitchers apart."""
    return payroll_analytics.value_per_dollar(_models(spark, folder).scored_seasons_with_debut)


def pitching_or_hitting_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the wins that go with more pay for pitchers beside more pay for batters."""
    m = _models(spark, folder)
    return payroll_analytics.pitching_or_hitting_payroll(m.int_player_salary_performance, m.fct_team_performance)


def contract_market_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each paid season's salary beside what the market paid that year for equal performance."""
    m = _models(spark, folder)
    return payroll_analytics.contract_market_price(m.scored_seasons_with_position)


def career_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Players of all eras by their standing among the qualified players of their own seasons."""
    m = _models(spark, folder)
    return careers.career_comparison(careers.season_values(players.batting_rates(m.stg_batting), players.pitching_rates(m.stg_pitching)))


def grain_and_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that repeat in the staged tables, and players and teams that they name but nobody declares."""
    m = _models(spark, folder)
    return integrity.grain_and_link_report({name: m.model(name) for name in STAGED_MODELS})


def decline_warning(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each team wins less the next season, learned from seasons up to 2005."""
    m = _models(spark, folder)
    teams_fact = m.fct_team_performance
    return decline.decline_warning(franchise_health.executive_scorecard(teams_fact, m.scored_seasons_with_debut), teams_fact)


def apply_new_season(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the latest season to marts built without it, and report what changed in each mart and season."""
    m = _models(spark, folder)
    latest, location = m.stg_teams.agg(F.max("year_id")).first()[0], warehouse_folder(spark, "marts-by-season")
    write_season_marts(before_season(m, latest), location)
    return apply_delivery(m, [latest], location)


def load_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered CSV texts of ``source_files`` into raw tables and profile every loaded column."""
    files = spark.read.parquet(f"{folder}/source_files.parquet")
    return load_file_texts(files, "published", warehouse_folder(spark, "published"))


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar careers of every player, batters and pitchers apart."""
    m = _models(spark, folder)
    seasons = players.stack_player_seasons(m.int_player_batting_enriched, m.int_player_pitching_enriched)
    return similar_careers.similar_careers(similar_careers.career_measures(seasons), k=10)


def payroll_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What payroll adds to winning beyond franchise and season, and which franchises win more than their pay explains."""
    m = _models(spark, folder)
    return effect.payroll_effect(m.fct_team_performance, payroll.team_payroll(m.stg_salaries))


def franchise_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Each franchise's history cut where its level of health changes for good."""
    return phases.franchise_phases(franchise_health.health_score(_models(spark, folder).fct_team_performance))


def career_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long careers last, by primary position and by birth country."""
    m = _models(spark, folder)
    return career_length.career_survival(m.dim_players, m.stg_teams)


def best_roster_for_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest 26-player roster of each season for payrolls of 10 to 150 million dollars."""
    m = _models(spark, folder)
    standing = careers.with_percentiles(careers.season_values(players.batting_rates(m.stg_batting), players.pitching_rates(m.stg_pitching)))
    paid = m.scored_seasons_with_position.select("player_id", "year_id", "player_type", "primary_position", "salary")
    return rosters.best_roster_for_budget(paid.join(standing, ["player_id", "year_id", "player_type"]), range(10, 151, 10))


def aging_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How batters and pitchers change with age, whoever still plays at that age."""
    m = _models(spark, folder)
    standing = careers.with_percentiles(careers.season_values(players.batting_rates(m.stg_batting), players.pitching_rates(m.stg_pitching)))
    born = m.stg_people.select("player_id", "birth_year")
    return aging.aging_curve(standing.join(born, "player_id").withColumn("age", F.col("year_id") - F.col("birth_year")))


def postseason_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Franchises per era rated by whom they beat in the postseason."""
    m = _models(spark, folder)
    return postseason.postseason_strength(m.stg_series_post, m.stg_teams)


def payroll_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct paid players and typical pay for every range of seasons, from one stored summary per season."""
    stored = summaries.store_summaries(_models(spark, folder).stg_salaries, fresh_folder(spark, "payroll-summaries"))
    return summaries.payroll_by_range(stored)


def team_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's published season totals beside the sums of its players' lines."""
    m = _models(spark, folder)
    return team_totals.team_totals_check(m.stg_teams, m.stg_batting, m.stg_pitching)


def next_season_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How each player will perform next season, forecast from past seasons only."""
    m = _models(spark, folder)
    return forecast.next_season_forecast(careers.qualified_values(players.batting_rates(m.stg_batting), players.pitching_rates(m.stg_pitching)))
