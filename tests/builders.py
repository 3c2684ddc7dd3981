"""Small raw tables built by the tests themselves: rows are given as dicts and every column a row
leaves out is NULL, so a case spells out only what it is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.plans.models import Models
from dugout.sources.schemas import RAW_TABLES, raw_schema


def raw_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = raw_schema(table)
    names = schema.fieldNames()
    unknown = {k for row in rows for k in row} - set(names)
    assert not unknown, f"not columns of {table}: {unknown}"
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def models_of(spark: SparkSession, **tables: list[dict]) -> Models:
    """Models over the given raw rows; tables not given are empty."""
    return Models({t: raw_frame(spark, t, tables.get(t, [])) for t in RAW_TABLES})


def person(pid: str, **extra) -> dict:
    return {"playerID": pid, "nameFirst": "Test", "nameLast": pid.title(), **extra}


def batting_line(pid: str, year: int, team: str, league: str = "AL", stint: int = 1, **counts) -> dict:
    row = {"playerID": pid, "yearID": year, "teamID": team, "lgID": league, "stint": stint}
    defaults = {"G": 100, "AB": 0, "R": 0, "H": 0, "X2B": 0, "X3B": 0, "HR": 0, "RBI": 0, "SB": 0, "BB": 0, "SO": 0}
    row.update(defaults)
    row.update(counts)
    return row


def pitching_line(pid: str, year: int, team: str, league: str = "AL", stint: int = 1, **counts) -> dict:
    row = {"playerID": pid, "yearID": year, "teamID": team, "lgID": league, "stint": stint}
    defaults = {"W": 0, "L": 0, "G": 30, "GS": 0, "SV": 0, "IPouts": 0, "H": 0, "ER": 0, "HR": 0, "BB": 0,
                "SO": 0, "R": 0}
    row.update(defaults)
    row.update(counts)
    return row


def team_season(team: str, year: int, franchise: str | None = None, **stats) -> dict:
    row = {"teamID": team, "yearID": year, "lgID": "AL", "franchID": franchise or team, "name": f"Club {team}",
           "park": "Park", "W": 81, "L": 81, "G": 162, "R": 700, "RA": 700, "ERA": 4.0}
    row.update(stats)
    return row
