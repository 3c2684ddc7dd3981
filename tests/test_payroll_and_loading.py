"""Hand-worked cases for payroll analyses, health decisions, publishing and loading."""

from __future__ import annotations

import pytest

from builders import models_of, team_season
from dugout.operators import franchise_health, payroll_analytics
from dugout.plans import jobs
from dugout.plans.build import build_marts
from dugout.sources.raw import LoadError, load_sources, read_csv
from dugout.sources.schemas import RAW_COLUMNS
from dugout.sources.sinks import fresh_folder, warehouse_folder
from support import data_dir


def pay(player: str, team: str, salary: int, year: int = 2000) -> dict:
    return {"playerID": player, "yearID": year, "teamID": team, "lgID": "AL", "salary": salary}


def csv_file(tmp_path, header: list[str], *records: str) -> None:
    (tmp_path / "batting.csv").write_text(",".join(header) + "\n" + "".join(records), newline="")


def test_loader_keeps_every_value(spark, tmp_path):
    people = [c for c, _ in RAW_COLUMNS["people"]]
    values = {"playerID": "p1", "nameFirst": '"Albert ""Bud"", Jr."', "nameLast": '"Two\nLines"', "birthYear": "1952.0", "birthState": "NA"}
    (tmp_path / "people.csv").write_text(",".join(people) + "\r\n" + ",".join(values.get(c, "") for c in people), newline="")
    batting = [c.removeprefix("X") for c, _ in RAW_COLUMNS["batting"]][::-1]
    csv_file(tmp_path, batting, ",".join({"playerID": "p1", "2B": "7", "3B": "3.0"}.get(c, "") for c in batting) + "\n")
    manifest = {"people": "people.csv", "batting": "batting.csv"}
    place = fresh_folder(spark, "load-test")
    assert [r.row_count for r in load_sources(spark, str(tmp_path), manifest, "load_test", place).collect()] == [1, 1]
    row = spark.table("load_test.people").first()
    assert (row.nameFirst, row.nameLast, row.birthYear, row.birthState) == ('Albert "Bud", Jr.', "Two\nLines", 1952, "NA")
    assert tuple(spark.table("load_test.batting").select("X2B", "X3B").first()) == (7, 3)

    csv_file(tmp_path, batting, ",".join("7.5" if c == "2B" else "" for c in batting) + "\n")
    with pytest.raises(LoadError, match="X2B holds '7.5'"):
        load_sources(spark, str(tmp_path), manifest, "load_test", place)
    csv_file(tmp_path, batting[1:], "," * (len(batting) - 2) + "\n")
    with pytest.raises(LoadError, match="no column"):
        load_sources(spark, str(tmp_path), manifest, "load_test", place)
    assert spark.table("load_test.batting").first().X2B == 7


def test_only_columns_with_other_number_forms_take_the_longer_parsing(spark, tmp_path, capsys):
    header = [name for name, _ in RAW_COLUMNS["batting"]]
    csv_file(tmp_path, header, *[",".join({"playerID": "a", "H": hits, "AB": ""}.get(c, "4") for c in header) + "\n" for hits in ("12.0", "3")])
    lines = read_csv(spark, str(tmp_path / "batting.csv"), "batting")
    assert sorted((r.H, r.AB, r.G, r.yearID) for r in lines.collect()) == [(3, None, 4, 4), (12, None, 4, 4)]
    capsys.readouterr()
    lines.drop("H").explain()
    assert "decimal" not in capsys.readouterr().out


def test_value_ranks_count_the_better_rows(spark):
    columns = "player_type string, player_id string, year_id long, team_id string, salary long, ops_per_million double, era_calculated double, debut_year long"
    rows = [("Batter", f"b{n}", 2000, "A", 10, float(n % 7) / 3, None, 1998) for n in range(40)]
    rows += [("Pitcher", "cheap", 2000, "A", 1_000_000, None, 2.0, None), ("Pitcher", "dear", 2000, "A", 4_000_000, None, 2.0, 1997),
             ("Pitcher", "free", 2000, "A", 0, None, 2.0, 1999)]
    found = payroll_analytics.value_per_dollar(spark.createDataFrame(rows, columns)).collect()
    batters = [r for r in found if r.player_type == "Batter"]
    assert len(batters) == 40 and all(r.value_rank == 1 + sum(o.value_score > r.value_score for o in batters) and r.young for r in batters)
    assert {(r.player_id, r.value_rank, r.value_score, r.young) for r in found if r.player_type == "Pitcher"} == {
        ("cheap", 1, 0.5, False), ("dear", 2, 0.125, False)
    }


def test_very_large_payrolls_and_repeated_team_rows(spark):
    rows = [("C", 60_000_000_000_000_000, 1.0), ("C", 60_000_000_000_000_000, 1.0), ("P", 40_000_000_000_000_000, 2.0)]
    paid = spark.createDataFrame(rows, "primary_position string, salary long, efficiency_score double")
    shares = {r.primary_position: r.payroll_share_pct for r in payroll_analytics.position_efficiency(paid).collect()}
    assert shares == pytest.approx({"C": 75.0, "P": 25.0})
    models = models_of(spark, teams=[team_season("A", 2000, W=50), team_season("A", 2000, W=50), team_season("B", 2000, W=10)],
                       salaries=[pay("p", "A", 100), pay("q", "B", 100)])
    costs = payroll_analytics.payroll_per_win(models.stg_salaries, models.fct_team_performance).collect()
    assert sorted((r.team_id, r.payroll_per_win, r.cost_rank) for r in costs) == [("A", 2.0, 1), ("B", 10.0, 2)]
    assert payroll_analytics.payroll_concentration(models.stg_salaries, models.fct_team_performance).count() == 2


def test_residue_of_rounding_decides_nothing(spark, monkeypatch):
    score = 100 / 3
    rows = [("F", "F", 1994, 0.6, score), ("F", "F", 1995, 0.6, score - 7e-15), ("G", "G", 2010, 0.5, 37.5), ("H", "H", 2010, 0.5, 37.49999999999999)]
    scored = spark.createDataFrame(rows, "franchise_id string, team_id string, year_id long, win_pct double, health_score double")
    monkeypatch.setattr(franchise_health, "health_score", lambda teams: teams)
    assert [r.trajectory for r in franchise_health.health_trajectory(scored).collect()] == ["steady"]
    assert [r.health_rank for r in franchise_health.franchise_health_ranking(scored).collect()] == [1, 1]


def test_payroll_analyses_plan_without_fielding_or_jobs(spark):
    spark.sparkContext.setJobGroup("plans", "no job may start")
    for job in (jobs.top_efficiency, jobs.top_efficiency_by_type, jobs.country_efficiency, jobs.country_efficiency_by_type,
                jobs.pre_arbitration_share, jobs.efficiency_by_salary_tier, jobs.executive_scorecard):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "InnOuts" not in plan and "POS#" not in plan
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_marts_last_and_are_replaced_and_views_have_names(spark):
    folder, place = data_dir("sf0.001"), warehouse_folder(spark, "marts-test")
    first, _ = build_marts(jobs._models(spark, folder), place)
    counts = sorted(map(tuple, first.collect()))
    again, _ = build_marts(jobs._models(spark, folder), place)
    assert sorted(map(tuple, again.collect())) == counts
    assert spark.read.parquet(f"{place}/dim_teams").count() == dict(counts)["dim_teams"]
    assert spark.table("stg_teams").count() > 0 and spark.table("int_team_season_performance").count() > 0


def test_streaming_rollup_reads_a_file_and_a_folder(spark):
    source, folder = data_dir("sf0.001"), fresh_folder(spark, "tables")
    spark.read.parquet(f"{source}/batting.parquet").repartition(2).write.parquet(f"{folder}/batting.parquet")
    expected = sorted(map(str, jobs.batting_seasons(spark, source).collect()))
    for place in (source, folder):
        assert sorted(map(str, jobs.streaming_stint_rollup(spark, place).collect())) == expected
