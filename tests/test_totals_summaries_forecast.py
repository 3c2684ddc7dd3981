"""Team totals, payroll summaries, forecasts and double entries, against plain versions over small made-up tables."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from builders import batting_line, models_of, person, pitching_line, team_season
from dugout.operators import same_person
from dugout.operators.forecast import next_season_forecast
from dugout.operators.payroll_summaries import payroll_by_range, store_summaries
from dugout.operators.same_person import same_person_candidates
from dugout.operators.team_totals import team_totals_check
from dugout.sources.sinks import cut_lineage


def test_team_totals_tell_repeated_missing_and_restated_lines(spark):
    lines = [batting_line("a", 2000, "T", H=10, SO=None), batting_line("b", 2000, "T", H=5, SO=3), batting_line("b", 2000, "t", H=99)]
    m = models_of(
        spark, batting=[*lines, lines[0], lines[0]], pitching=[pitching_line("c", 2000, "T", BB=4), pitching_line("c", 2001, "T", SO=None)],
        teams=[team_season("T", 2000, H=20, SO=3, BBA=4)] * 2 + [team_season("T", 2001), team_season("U", 2000, H=1)],
    )
    rows = team_totals_check(m.stg_teams, m.stg_batting, m.stg_pitching).collect()
    found = {(r.team_id, r.year_id, r.measure): tuple(r)[3:] for r in rows}
    assert len(rows) == len(found) == 3 * 15
    assert found["T", 2000, "hits"] == (20, 35, 15, 0, -5)
    assert found["T", 2000, "strikeouts"] == (3, 3, 3, 3, 0)
    assert found["T", 2000, "walks_allowed"] == (4, 4, 4, 0, 0)
    assert found["T", 2001, "strikeouts_by_pitchers"] == (None, None, None, 1, None)
    assert found["U", 2000, "hits"] == (1, None, None, 0, None)


def test_summaries_answer_every_range(spark, tmp_path):
    draw = random.Random(1)
    rows = [(y, f"p{draw.randrange(3000)}", int(draw.lognormvariate(13, 1)) * (draw.random() > 0.02)) for y in (1990, 1991, 1994, 1995) for _ in range(4000)]
    rows += rows[:50]
    table = spark.createDataFrame(rows, "year_id long, player_id string, salary long")

    def files():
        return {os.path.join(at, name) for at, _, names in os.walk(tmp_path) for name in names if name.endswith(".parquet")}

    store_summaries(table.where("year_id < 1995"), str(tmp_path))
    before = {name: os.stat(name).st_mtime_ns for name in files()}
    stored = store_summaries(table.where("year_id = 1995"), str(tmp_path))
    assert {name: os.stat(name).st_mtime_ns for name in before} == before and len(files()) == 4

    found = payroll_by_range(stored).collect()
    assert len(found) == 10
    for r in found:
        inside = [row for row in rows if r.first_year <= row[0] <= r.last_year]
        assert (r.salary_lines, r.total_salary) == (len(inside), sum(row[2] for row in inside))
        assert r.players == pytest.approx(len({row[1] for row in inside}), rel=0.05)
        for share, value in ((0.5, r.median_salary), (0.9, r.p90_salary)):
            assert sum(row[2] < value for row in inside) <= (share + 0.02) * len(inside)
            assert sum(row[2] <= value for row in inside) >= (share - 0.02) * len(inside)


def test_forecasts_learn_from_the_past_alone(spark):
    draw = random.Random(3)
    skill = {f"p{n}": draw.gauss(0, 0.05) for n in range(80)}
    rows = [(p, "Batter", y, None if draw.random() < 0.05 else 0.7 + s + draw.gauss(0, 0.05)) for p, s in skill.items() for y in range(2000, 2012) if draw.random() < 0.8]
    rows += [("new", "Pitcher", 2006, None), ("new", "Pitcher", 2008, 4.0)]
    table = spark.createDataFrame(rows, "player_id string, player_type string, year_id long, value double")
    found = {(r.player_id, r.year_id): r for r in next_season_forecast(table).collect()}
    values = {(p, y): v for p, _, y, v in rows}
    assert set(found) == {key for key in values if key[1] >= 2006}
    assert all(r.forecast is not None and r.actual == values.get((r.player_id, r.year_id + 1)) for r in found.values())
    judged = [r for r in found.values() if None not in (r.value, r.actual)]
    assert sum(abs(r.actual - r.forecast) for r in judged) < 0.85 * sum(abs(r.actual - r.value) for r in judged)
    for r in next_season_forecast(table.where("year_id <= 2008")).collect():
        assert r.forecast == pytest.approx(found[r.player_id, r.year_id].forecast, abs=1e-12)


def test_double_entries_are_found_whatever_their_ids(spark):
    # All people and their second entries are made up for the test.
    draw = random.Random(7)

    def name(*lengths):
        return "".join(draw.choice("bdfglmnrst") + draw.choice("aeiou") for _ in range(draw.choice(lengths))).title()

    firsts = [name(2, 3) for _ in range(15)]
    people = [
        person(f"p{n}", nameFirst=draw.choice(firsts), nameLast=name(3, 4), nameGiven=name(4), birthYear=1900 + n % 20, birthCity=name(3), birthCountry=draw.choice(["USA", "Cuba"]),
               weight=draw.randrange(160, 230), height=draw.randrange(68, 77), bats=draw.choice("LR"), throws=draw.choice("LR"))
        for n in range(600)
    ]
    first, second, third = people[0], people[1], people[2]
    twice = [
        {**first, "playerID": "x0", "nameLast": f"  {first['nameLast'].upper()} ", "nameGiven": None},
        {**second, "playerID": "a1", "nameLast": second["nameLast"].replace("a", "á").replace("e", "é").replace("o", "ö"), "birthCity": None},
        {**third, "playerID": "x2", "nameFirst": third["nameFirst"][:-1], "nameGiven": None},
    ]
    nobody = [{"playerID": f"n{n}"} for n in range(5)]
    m = models_of(spark, people=people + twice + nobody)
    found = {(r.player_id_a, r.player_id_b): r.match_probability for r in same_person_candidates(m.stg_people).collect()}
    assert set(found) == {("p0", "x0"), ("a1", "p1"), ("p2", "x2")}
    assert all(0.5 < p <= 1 for p in found.values())
    assert same_person_candidates(m.stg_people.limit(0)).count() == 0


def test_namesakes_are_compared_without_storing_their_pairs(spark, monkeypatch):
    # All people are made up for the test.
    stored = []

    def copy(df, purpose):
        written = cut_lineage(df, purpose)
        stored.append(written.count())
        return written

    monkeypatch.setattr(same_person, "cut_lineage", copy)
    people = [person(f"p{n:03}", nameFirst="Ana", nameLast=f"Mo{n}", birthYear=1950, birthCity=f"City {n * n}", weight=150 + n % 90, height=66 + n % 11) for n in range(200)]
    found = same_person.same_person_candidates(models_of(spark, people=people + [{**people[7], "playerID": "x"}]).stg_people).collect()
    assert ("p007", "x") in {(r.player_id_a, r.player_id_b) for r in found}
    assert sum(stored) <= 201


def test_every_pair_of_a_key_is_compared_once(monkeypatch):
    monkeypatch.setattr(same_person, "PAIRS_AT_ONCE", 7)
    draw = random.Random(3)
    texts = ["ab", "abc", "abd", "bc", "abcd", "xabc", "acb", "añc", None]
    rows = [{"key": n // 9, "key_number": n // 18 % 2, "player_id": f"{n % 9 // 2 if n < 9 else n:03}", "first_name_and_start": draw.choice([None, 1, 2]), "first_name_and_end": None,
             **{t: draw.choice(texts) for t in same_person.TEXTS}, **{f: draw.choice([None, 1, 2, 4, 9]) for f in same_person.NUMBERS}} for n in range(60)]
    types = {"key": pa.int64(), "key_number": pa.int32(), "player_id": pa.string(), **dict.fromkeys(same_person.KEYS[:2], pa.int64()),
             **dict.fromkeys(same_person.TEXTS, pa.string()), **dict.fromkeys(same_person.NUMBERS, pa.int64())}
    batches = pa.Table.from_pylist(rows, pa.schema(types.items())).to_batches(max_chunksize=4)

    def edits(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))

    def level(x, y, near):
        return 0 if x is None or y is None else 3 if x == y else 2 if near(x, y) else 1

    expected = Counter()
    for a, b in combinations(rows, 2):
        met_before = a["key_number"] > 0 and a["first_name_and_start"] is not None and a["first_name_and_start"] == b["first_name_and_start"]
        if a["key"] == b["key"] and a["player_id"] != b["player_id"] and not met_before:
            digits = [level(a[t], b[t], lambda x, y: len(x) > 2 and edits(x, y) == 1) for t in same_person.TEXTS]
            digits += [level(a[f], b[f], lambda x, y, d=d: abs(x - y) <= d) for f, d in same_person.NUMBERS.items()]
            expected[int("".join(map(str, digits)), 4)] += 1
    found = Counter()
    for batch in same_person.count_levels(iter(batches)):
        found.update(dict(zip(batch["levels"].to_pylist(), batch["pairs"].to_pylist())))
    assert found == expected
