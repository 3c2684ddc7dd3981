"""Hand-worked cases for market prices, careers, key checks, decline warnings and season deliveries."""

from __future__ import annotations

import pytest

from builders import batting_line, models_of, person, team_season
from dugout.operators import careers, decline, integrity, payroll_analytics
from dugout.plans import models as model_graph, season
from dugout.plans.models import MART_MODELS, STAGED_MODELS
from dugout.plans.season import apply_delivery, before_season, read_season_mart, replace_partitions, write_season_marts
from dugout.sources.deliveries import load_file_texts
from dugout.sources.raw import LoadError
from dugout.sources.schemas import RAW_COLUMNS
from dugout.sources.sinks import fresh_folder

PAID = "player_id string, year_id long, team_id string, player_type string, primary_position string, ops_tier string, era_tier string, salary long"


def test_market_price_is_the_median_of_equal_performers(spark):
    rows = [("a", 2000, "A", "Batter", "C", "Elite", None, 1), ("b", 2000, "B", "Batter", "1B", "Elite", None, 4),
            ("c", 2000, "B", "Batter", "C", "Average", None, 0), ("d", 2000, "B", "Pitcher", "P", None, "Elite", 7),
            ("e", 2000, "B", "Batter", None, None, None, 9), ("b", 2000, "B", "Batter", "1B", "Elite", None, 4)]
    found = payroll_analytics.contract_market_price(spark.createDataFrame(rows[:5], PAID))
    assert {r.player_id: (r.peers, r.market_salary, r.premium) for r in found.collect()} == {
        "a": (2, 2.5, -1.5), "b": (2, 2.5, 1.5), "c": (1, 0.0, 0.0), "d": (1, 7.0, 0.0), "e": (1, 9.0, 0.0)
    }
    repeated = payroll_analytics.contract_market_price(spark.createDataFrame(rows, PAID)).where("player_id = 'b'")
    assert [(r.peers, r.market_salary) for r in repeated.collect()] == [(3, 4.0)] * 2


def test_wins_per_million_come_from_one_fit(spark):
    millions = {"A": (1, 1), "B": (2, 1), "C": (1, 3), "D": (4, 2)}
    paid = [(t, 2000, kind, pay * 1_000_000) for t, both in millions.items() for kind, pay in zip(("Pitcher", "Batter"), both)]
    flat = [(t, 2001, kind, 1_000_000 * n) for n, t in enumerate("ABC", 1) for kind in ("Pitcher", "Batter")]
    teams = [(t, 2000, 0.3 + 0.02 * p + 0.05 * h) for t, (p, h) in millions.items()] + [(t, 2001, 0.5) for t in "ABC"]
    teams += teams[:2]
    found = payroll_analytics.pitching_or_hitting_payroll(
        spark.createDataFrame(paid + flat, "team_id string, year_id long, player_type string, salary long"),
        spark.createDataFrame(teams, "team_id string, year_id long, win_pct double"),
    )
    fitted, unsettled = sorted(found.collect())
    assert fitted[:2] == (2000, 4) and fitted[2] == pytest.approx((1 / 2 + 2 / 3 + 1 / 4 + 2 / 3) / 4)
    assert fitted[3:] == pytest.approx((162 * 0.02, 162 * 0.05))
    assert unsettled == (2001, 3, 0.5, None, None)


def test_career_percentiles_ignore_the_level_of_a_season(spark):
    values = [("a", 1900, 1.0), ("b", 1900, 2.0), ("c", 1900, 2.0), ("a", 2000, 90.0), ("b", 2000, 50.0), ("d", 2001, 5.0)]
    rows = spark.createDataFrame([(p, y, "Batter", v) for p, y, v in values], "player_id string, year_id long, player_type string, value double")
    assert {r[0]: tuple(r[2:]) for r in careers.career_comparison(rows).collect()} == {
        "a": (2, 1900, 2000, 50.0, 100.0), "b": (2, 1900, 2000, 25.0, 50.0), "c": (1, 1900, 1900, 50.0, 50.0), "d": (1, 2001, 2001, 0.0, 0.0)
    }


def test_key_checks_tell_copies_from_conflicts(spark):
    lines = [batting_line("a", 2000, "A"), batting_line("a", 2000, "A"), batting_line("b", 2000, "A", H=1), batting_line("b", 2000, "A", H=None),
             batting_line("lost", 2000, "a"), batting_line("a", 2001, "A")]
    models = models_of(spark, people=[person("a"), person("b")], teams=[team_season("A", 2000)], batting=lines)
    report = integrity.grain_and_link_report({name: models.model(name) for name in STAGED_MODELS}).collect()
    found = {(r.model, r.key_columns): tuple(r[3:]) for r in report}
    assert len(report) == 16
    assert found.pop(("stg_batting", "player_id,team_id,year_id,stint")) == (2, 4, 1)
    assert found.pop(("stg_batting", "player_id")) == (1, 1, None)
    assert found.pop(("stg_batting", "team_id,year_id")) == (2, 2, None)
    assert {counts[:2] for counts in found.values()} == {(0, 0)}


def test_decline_chances_do_not_depend_on_later_results(spark):
    def chances(last: float) -> dict:
        wins = [(f"T{n}", year, f"T{n}", 0.4 + 0.2 * ((n + year) % 2) if year < 2007 else last) for n in range(6) for year in range(2000, 2008)]
        teams = spark.createDataFrame(wins, "team_id string, year_id long, franchise_id string, win_pct double")
        card = teams.selectExpr("team_id", "year_id", "if(year_id < 2007, win_pct, 0.5) as run_differential",
                                *[f"cast(null as double) as {m}" for m in decline.MEASURES if m != "run_differential"])
        return {(r.team_id, r.year_id): (r.declined, r.decline_probability) for r in decline.decline_warning(card, teams).collect()}

    low, high = chances(0.0), chances(1.0)
    assert len(low) == 12 and {k: v[1] for k, v in low.items()} == {k: v[1] for k, v in high.items()}
    assert (low["T0", 2006][0], high["T0", 2006][0], low["T0", 2007][0]) == (True, False, None)
    assert low["T1", 2006][1] > 0.5 > low["T0", 2006][1] or low["T0", 2006][1] > 0.5 > low["T1", 2006][1]


def test_season_marts_need_no_copy_of_all_player_seasons(spark, monkeypatch):
    written, copy = [], model_graph.cut_lineage
    monkeypatch.setattr(model_graph, "cut_lineage", lambda df, *purpose: written.append(df.columns) or copy(df, *purpose))
    models = models_of(spark, people=[person("a")], teams=[team_season("A", 2000)], batting=[batting_line("a", 2000, "A", AB=200)],
                       salaries=[{"playerID": "a", "yearID": 2000, "teamID": "A", "salary": 5}])
    location = fresh_folder(spark, "marts")
    write_season_marts(models, location)
    assert len(written) == 1 and "salary" in written[0]
    assert [read_season_mart(spark, location, name).count() for name in MART_MODELS] == [1] * 5


def test_a_delivery_corrects_older_seasons_and_can_be_repeated(spark, monkeypatch):
    def fielded(year: int, position: str, games: int) -> dict:
        return {"playerID": "a", "yearID": year, "teamID": "A", "lgID": "AL", "stint": 1, "POS": position, "G": games}

    models = models_of(
        spark, people=[person("a")], teams=[team_season("A", 2000), team_season("A", 2001)],
        batting=[batting_line("a", 2000, "A", AB=200), batting_line("a", 2001, "A", AB=200)],
        fielding=[fielded(2000, "C", 10), fielded(2001, "1B", 50)],
    )
    location, stopped = fresh_folder(spark, "marts"), fresh_folder(spark, "marts")
    for place in (location, stopped):
        write_season_marts(before_season(models, 2001), place)
    unchanged = {
        ("dim_teams", 2000, 1, 1, 0, 0), ("dim_teams", 2001, 1, 1, 0, 0), ("dim_players", None, 1, 1, 0, 0),
        ("fct_team_performance", 2000, 1, 1, 0, 0), ("fct_team_performance", 2001, 1, 1, 0, 0),
        ("fct_player_value", 2000, 1, 1, 0, 0), ("fct_player_value", 2001, 1, 1, 0, 0),
    }
    assert {tuple(r) for r in apply_delivery(models, [2001], location).collect()} == {
        ("dim_teams", 2000, 1, 1, 0, 0), ("dim_teams", 2001, 0, 1, 1, 0), ("dim_players", None, 1, 1, 1, 1),
        ("fct_team_performance", 2000, 1, 1, 0, 0), ("fct_team_performance", 2001, 0, 1, 1, 0),
        ("fct_player_value", 2000, 1, 1, 1, 1), ("fct_player_value", 2001, 0, 1, 1, 0),
    }
    assert {tuple(r) for r in apply_delivery(models, [2001], location).collect()} == unchanged

    def stop_at_facts(spark, location, name, rows, values):
        if name == "fct_player_value":
            raise InterruptedError
        return replace_partitions(spark, location, name, rows, values)

    monkeypatch.setattr(season, "replace_partitions", stop_at_facts)
    with pytest.raises(InterruptedError):
        apply_delivery(models, [2001], stopped)
    monkeypatch.undo()
    apply_delivery(models, [2001], stopped)
    for name in MART_MODELS:
        found, whole = (read_season_mart(spark, place, name) for place in (stopped, location))
        assert found.exceptAll(whole).count() == whole.exceptAll(found).count() == 0
        built = models.model(name).select(*whole.columns)
        assert whole.exceptAll(built).count() == built.exceptAll(whole).count() == 0


def test_delivered_texts_load_whole_or_not_at_all(spark):
    # Made-up delivery: the second file orders its columns differently and ends its records with CR LF.
    columns = [c for c, _ in RAW_COLUMNS["people"]]

    def text(names: list[str], end: str, *people: dict) -> str:
        return end.join([",".join(names), *[",".join(p.get(c, "") for c in names) for p in people]])

    one = text(columns, "\n", {"playerID": "p1", "nameFirst": '"Al ""Bud"", Jr."', "nameLast": '"Two\nLines"', "birthYear": "1952.0", "debut": "1970-04-01"})
    two = text(["extra", *columns[::-1]], "\r\n", {"playerID": "p2", "nameFirst": " NA", "birthYear": "1953"}, {"playerID": "p2", "birthYear": "1953"})

    def load(*texts: str) -> dict:
        files = spark.createDataFrame([("people", t) for t in texts], "table_name string, content string")
        return {r.column_name: tuple(r[2:]) for r in load_file_texts(files, "delivery_test", place).collect()}

    place = fresh_folder(spark, "delivery-test")
    for _ in range(2):
        found = load(one, two)
        assert found["playerID"] == (3, 3, 2, None, 6)
        assert found["birthYear"] == (3, 3, 2, 1952 + 2 * 1953, None)
        assert found["nameFirst"] == (3, 2, 2, None, len('Al "Bud", Jr.') + 3)
        assert found["nameLast"] == (3, 1, 1, None, 9)
        assert found["debut"] == (3, 1, 1, None, None)
    for damaged, complaint in [(one.replace("1952.0", "195x"), "birthYear holds '195x'"), (one.replace("1952.0", "   "), "birthYear holds '   '"),
                               (one.replace("birthYear", "born"), "no column birthYear"),
                               (one + ",1", "fields under")]:
        with pytest.raises(LoadError, match=complaint):
            load(two, damaged)
    assert spark.table("delivery_test.people").count() == 3
