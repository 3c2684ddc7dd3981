"""Data checks on failing inputs, the CSV loader, the streaming roll-up across restarts,
invariants of the models and properties of their physical plans."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import models_of, person
from dugout.operators import quality, teams
from dugout.plans import jobs
from dugout.plans.models import Models
from dugout.sources.raw import load_sources, read_raw_folder
from dugout.sources.schemas import RAW_COLUMNS
from dugout.streaming.stint_rollup import compact_season_totals, current_season_totals, run_stint_rollup
from support import data_dir


def _failures(report):
    return {(r.model, r.column_name, r.check_name): r.failures for r in report.collect()}


def test_declared_checks_number_44():
    assert sum(c.count() for c in quality.DECLARED_CHECKS) == 44
    assert sum(c.count() for c in quality.DECLARED_CHECKS if c.model.startswith("stg_")) == 18


def test_each_kind_of_check_fails_on_bad_input(spark):
    fielding = [{"playerID": "dh01", "yearID": 2000, "teamID": "BOS", "lgID": "AL", "POS": "DH", "stint": 1, "G": 9}]
    m = models_of(spark, people=[person("dh01"), person("dh01"), {"playerID": "anon01"}], fielding=fielding)
    failures = _failures(quality.quality_report(m))
    assert len(failures) == 44
    assert failures[("stg_people", "player_id", "unique")] == 1
    assert failures[("dim_players", "player_id", "unique")] == 1
    assert failures[("dim_players", "primary_position", "accepted_values")] == 1
    assert failures[("dim_players", "last_name", "not_null")] == 1
    assert failures[("stg_people", "player_id", "not_null")] == 0


def test_report_on_clean_rows_passes(spark):
    m = models_of(spark, people=[person("ok01")])
    report = quality.quality_report(m).collect()
    assert {r.status for r in report} == {"pass"}


def _write(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def _header(table: str, *first: str) -> str:
    """A header line with all columns of a raw table, the given ones first."""
    return ",".join([*first, *(c for c, _ in RAW_COLUMNS[table] if c not in first)]) + "\n"


def test_loader_binds_by_header_replaces_tables_and_skips_missing_files(spark):
    folder = tempfile.mkdtemp(prefix="dugout-load-")
    # Made-up source files: columns deliberately out of declared order, and a league code 'NA'.
    _write(f"{folder}/teams.csv",
           _header("teams", "yearID", "teamID", "lgID", "W", "L", "name", "ERA")
           + "1871,BS1,NA,20,10,Boston Red Stockings,3.55\n1872,BS1,NA,39,8,,\n")
    _write(f"{folder}/people.csv", _header("people", "nameLast", "playerID") + " Doe ,doe01\nRoe,roe01\n")
    namespace, location = "raw_load_test", tempfile.mkdtemp(prefix="dugout-raw-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.range(3).selectExpr("cast(id as string) as playerID").write.mode("overwrite").saveAsTable(
        f"{namespace}.salaries")
    manifest = {"teams": "teams.csv", "people": "people.csv", "salaries": "salaries.csv"}

    first = {r.table_name: (r.status, r.row_count) for r in load_sources(spark, folder, manifest, namespace, location).collect()}
    assert first == {"teams": ("loaded", 2), "people": ("loaded", 2), "salaries": ("missing", None)}
    assert spark.table(f"{namespace}.salaries").count() == 3

    loaded = spark.table(f"{namespace}.teams").orderBy("yearID").collect()
    assert (loaded[0].teamID, loaded[0].lgID, loaded[0].W, loaded[0].ERA) == ("BS1", "NA", 20, 3.55)
    # An empty field is NULL, and so are the fields that a short record leaves out.
    assert (loaded[1].ERA, loaded[1].name) == (None, None)
    names = {r.playerID: r.nameLast for r in spark.table(f"{namespace}.people").collect()}
    assert names == {"doe01": " Doe ", "roe01": "Roe"}

    again = {r.table_name: (r.status, r.row_count) for r in load_sources(spark, folder, manifest, namespace, location).collect()}
    assert again == first


def test_streaming_rollup_survives_a_restart(spark):
    small = data_dir("sf0.001")
    staging = tempfile.mkdtemp(prefix="dugout-lines-")
    spark.read.parquet(f"{small}/batting.parquet").repartition(3).write.mode("overwrite").parquet(staging)
    parts = sorted(glob.glob(f"{staging}/part-*.parquet"))
    source, run = tempfile.mkdtemp(prefix="dugout-source-"), tempfile.mkdtemp(prefix="dugout-run-")
    out, checkpoint = os.path.join(run, "totals"), os.path.join(run, "checkpoint")

    shutil.copy(parts[0], source)
    first = run_stint_rollup(spark, source, out, checkpoint)
    before = first.collect()
    # Folding the first batches into a snapshot changes nothing a reader sees.
    assert compact_season_totals(spark, out) is not None
    assert glob.glob(f"{out}/snapshot_log/through=*/*.parquet")
    assert sorted(current_season_totals(spark, out).collect()) == sorted(before)
    for part in parts[1:]:
        shutil.copy(part, source)
    totals = run_stint_rollup(spark, source, out, checkpoint)
    expected = jobs.batting_seasons(spark, small)
    assert totals.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(totals.select(*expected.columns)).count() == 0

    # A rerun with nothing new counts nothing twice.
    rerun = run_stint_rollup(spark, source, out, checkpoint)
    assert rerun.select(*expected.columns).exceptAll(expected).count() == 0
    compact_season_totals(spark, out)
    compacted = current_season_totals(spark, out).select(*expected.columns)
    assert compacted.exceptAll(expected).count() == 0 and expected.exceptAll(compacted).count() == 0


@pytest.fixture(scope="module")
def medium(spark):
    return Models.from_folder(spark, data_dir("sf0.01"))


def test_model_keys_are_unique(medium):
    for df, key in [
        (medium.int_player_batting_enriched, ["player_id", "year_id"]),
        (medium.int_player_pitching_enriched, ["player_id", "year_id"]),
        (medium.dim_players, ["player_id"]),
        (medium.fct_player_value, ["player_id", "year_id", "player_type"]),
    ]:
        assert df.groupBy(*key).count().where("count > 1").count() == 0


def test_left_joins_keep_every_row(medium):
    assert medium.int_team_season_performance.count() == medium.stg_teams.count()
    assert medium.dim_players.count() == medium.stg_people.count()
    assert medium.fct_payroll_efficiency.count() == medium.int_player_salary_performance.count()


def test_every_champion_made_the_postseason(medium):
    champs = teams.champions(medium.stg_series_post)
    assert champs.exceptAll(teams.postseason_participants(medium.stg_series_post)).count() == 0


def test_payroll_shares_sum_to_a_hundred(medium):
    sums = (medium.fct_payroll_efficiency.where(F.col("total_team_payroll") > 0)
            .groupBy("team_id", "year_id").agg(F.sum("pct_of_team_payroll").alias("s")))
    assert sums.where(F.abs(F.col("s") - 100) > 0.5).count() == 0


def test_repartitioned_input_gives_the_same_fact(spark, medium):
    raw = read_raw_folder(spark, data_dir("sf0.01"))
    shuffled = Models({name: raw[name].repartition(7) for name in raw})
    a, b = medium.fct_payroll_efficiency, shuffled.fct_payroll_efficiency
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


@pytest.mark.parametrize("name", ["fct_payroll_efficiency", "executive_scorecard", "top_efficiency_by_type",
                                  "country_efficiency", "dim_players", "low_payroll_overachievers"])
def test_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_team_totals_are_not_a_window_over_the_fact(spark):
    plan = _plan(Models.from_folder(spark, data_dir("sf0.001")).fct_payroll_efficiency)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("[player_id#" in line.split("]", 1)[1] for line in windows)


def test_per_type_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(jobs.top_efficiency_by_type(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_command_line_runs_a_job(spark):
    from dugout.__main__ import main

    out = tempfile.mkdtemp(prefix="dugout-cli-")
    assert main(["job", "postseason_rate_by_profile", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(f"{out}/postseason_rate_by_profile")
    expected = jobs.postseason_rate_by_profile(spark, data_dir("sf0.001"))
    assert sorted(written.collect()) == sorted(expected.collect())


def test_csv_stream_matches_batch_and_rejects_reordered_columns(spark):
    small = data_dir("sf0.001")
    lines = spark.read.parquet(f"{small}/batting.parquet")
    run = tempfile.mkdtemp(prefix="dugout-csv-stream-")
    lines.write.option("header", True).csv(f"{run}/in-order")
    totals = run_stint_rollup(spark, f"{run}/in-order", f"{run}/out1", f"{run}/ck1", fmt="csv")
    expected = jobs.batting_seasons(spark, small)
    assert totals.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(totals.select(*expected.columns)).count() == 0

    swapped = ["yearID", "playerID"] + [c for c in lines.columns if c not in ("yearID", "playerID")]
    lines.select(*swapped).write.option("header", True).csv(f"{run}/swapped")
    with pytest.raises(Exception):
        run_stint_rollup(spark, f"{run}/swapped", f"{run}/out2", f"{run}/ck2", fmt="csv")
