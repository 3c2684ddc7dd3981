"""Declared schemas of the seven raw season-level tables and of their staged models.

Raw files are read by column *name* and cast to these types, so a file with
extra, missing-type or reordered columns still yields the same table.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType, StructField, StructType

S, L, D, DT = StringType(), LongType(), DoubleType(), DateType()

# Raw columns of each source table, in file order, with declared types.
RAW_COLUMNS: dict[str, list[tuple[str, DataType]]] = {
    "people": [
        ("playerID", S), ("nameFirst", S), ("nameLast", S), ("nameGiven", S), ("birthYear", L),
        ("birthCountry", S), ("birthState", S), ("birthCity", S), ("debut", DT), ("finalGame", DT),
        ("weight", L), ("height", L), ("bats", S), ("throws", S),
    ],
    "teams": [
        ("teamID", S), ("yearID", L), ("lgID", S), ("divID", S), ("franchID", S), ("W", L), ("L", L),
        ("G", L), ("DivWin", S), ("WCWin", S), ("LgWin", S), ("WSWin", S), ("R", L), ("AB", L), ("H", L),
        ("HR", L), ("BB", L), ("SO", L), ("RA", L), ("ER", L), ("ERA", D), ("CG", L), ("SHO", L),
        ("SV", L), ("IPouts", L), ("HA", L), ("HRA", L), ("BBA", L), ("SOA", L), ("name", S), ("park", S),
        ("Rank", L), ("attendance", L),
    ],
    "series_post": [
        ("yearID", L), ("round", S), ("teamIDwinner", S), ("lgIDwinner", S), ("teamIDloser", S),
        ("lgIDloser", S), ("wins", L), ("losses", L), ("ties", L),
    ],
    "batting": [
        ("playerID", S), ("yearID", L), ("teamID", S), ("lgID", S), ("stint", L), ("G", L), ("AB", L),
        ("R", L), ("H", L), ("X2B", L), ("X3B", L), ("HR", L), ("RBI", L), ("SB", L), ("CS", L), ("BB", L),
        ("SO", L), ("IBB", L), ("HBP", L), ("SH", L), ("SF", L), ("GIDP", L),
    ],
    "pitching": [
        ("playerID", S), ("yearID", L), ("teamID", S), ("lgID", S), ("stint", L), ("W", L), ("L", L),
        ("G", L), ("GS", L), ("CG", L), ("SHO", L), ("SV", L), ("IPouts", L), ("H", L), ("ER", L),
        ("HR", L), ("BB", L), ("SO", L), ("ERA", D), ("IBB", L), ("WP", L), ("HBP", L), ("BK", L),
        ("BFP", L), ("GF", L), ("R", L),
    ],
    "fielding": [
        ("playerID", S), ("yearID", L), ("teamID", S), ("lgID", S), ("POS", S), ("stint", L), ("G", L),
        ("GS", L), ("InnOuts", L), ("PO", L), ("A", L), ("E", L), ("DP", L), ("ZR", D),
    ],
    "salaries": [("playerID", S), ("yearID", L), ("teamID", S), ("lgID", S), ("salary", L)],
}

RAW_TABLES = list(RAW_COLUMNS)

# Staged models: raw column -> staged column, in staged order, plus the raw columns a row may not lack.
STAGED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stg_people": [
        ("playerID", "player_id"), ("nameFirst", "first_name"), ("nameLast", "last_name"),
        ("nameGiven", "given_name"), ("birthYear", "birth_year"), ("birthCountry", "birth_country"),
        ("birthState", "birth_state"), ("birthCity", "birth_city"), ("debut", "mlb_debut_date"),
        ("finalGame", "final_game_date"), ("weight", "weight_lbs"), ("height", "height_inches"),
        ("bats", "bats_hand"), ("throws", "throw_hand"),
    ],
    "stg_teams": [
        ("teamID", "team_id"), ("yearID", "year_id"), ("lgID", "league_id"), ("divID", "division_id"),
        ("franchID", "franchise_id"), ("W", "wins"), ("L", "losses"), ("G", "games_played"),
        ("DivWin", "division_winner"), ("WCWin", "wild_card_winner"), ("LgWin", "league_winner"),
        ("WSWin", "world_series_winner"), ("R", "runs_scored"), ("AB", "at_bats"), ("H", "hits"),
        ("HR", "home_runs"), ("BB", "walks"), ("SO", "strikeouts"), ("RA", "runs_allowed"),
        ("ER", "earned_runs"), ("ERA", "era"), ("CG", "complete_games"), ("SHO", "shutouts"),
        ("SV", "saves"), ("IPouts", "ip_outs"), ("HA", "hits_allowed"), ("HRA", "hr_allowed"),
        ("BBA", "walks_allowed"), ("SOA", "strikeouts_by_pitchers"), ("name", "team_name"),
        ("park", "park_name"),
    ],
    "stg_batting": [
        ("playerID", "player_id"), ("yearID", "year_id"), ("teamID", "team_id"), ("lgID", "league_id"),
        ("stint", "stint"), ("G", "games"), ("AB", "at_bats"), ("R", "runs"), ("H", "hits"),
        ("X2B", "doubles"), ("X3B", "triples"), ("HR", "home_runs"), ("RBI", "rbi"),
        ("SB", "stolen_bases"), ("CS", "caught_stealing"), ("BB", "walks"), ("SO", "strikeouts"),
        ("IBB", "intentional_walks"), ("HBP", "hit_by_pitch"), ("SH", "sacrifice_hits"),
        ("SF", "sacrifice_flies"), ("GIDP", "grounded_into_dp"),
    ],
    "stg_pitching": [
        ("playerID", "player_id"), ("yearID", "year_id"), ("teamID", "team_id"), ("lgID", "league_id"),
        ("stint", "stint"), ("W", "wins"), ("L", "losses"), ("G", "games"), ("GS", "games_started"),
        ("CG", "complete_games"), ("SHO", "shutouts"), ("SV", "saves"), ("IPouts", "ip_outs"),
        ("H", "hits_allowed"), ("ER", "earned_runs"), ("HR", "hr_allowed"), ("BB", "walks"),
        ("SO", "strikeouts"), ("ERA", "era"), ("IBB", "intentional_walks"), ("WP", "wild_pitches"),
        ("HBP", "hit_batters"), ("BK", "balks"), ("BFP", "batters_faced"), ("GF", "games_finished"),
        ("R", "runs_allowed"),
    ],
    "stg_fielding": [
        ("playerID", "player_id"), ("yearID", "year_id"), ("teamID", "team_id"), ("lgID", "league_id"),
        ("POS", "position"), ("stint", "stint"), ("G", "games"), ("GS", "games_started"),
        ("InnOuts", "inn_outs"), ("PO", "putouts"), ("A", "assists"), ("E", "errors"),
        ("DP", "double_plays"), ("ZR", "zone_rating"),
    ],
    "stg_salaries": [
        ("playerID", "player_id"), ("yearID", "year_id"), ("teamID", "team_id"), ("lgID", "league_id"),
        ("salary", "salary"),
    ],
    "stg_series_post": [
        ("yearID", "year_id"), ("round", "series_round"), ("teamIDwinner", "winning_team_id"),
        ("lgIDwinner", "winning_league_id"), ("teamIDloser", "losing_team_id"),
        ("lgIDloser", "losing_league_id"), ("wins", "winner_wins"), ("losses", "winner_losses"),
        ("ties", "ties"),
    ],
}

# Raw columns whose NULL drops a row in staging.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "stg_people": ["playerID"],
    "stg_teams": ["teamID", "yearID"],
    "stg_batting": ["playerID", "yearID"],
    "stg_pitching": ["playerID", "yearID"],
    "stg_fielding": ["playerID", "yearID", "POS"],
    "stg_salaries": ["playerID", "yearID", "salary"],
    "stg_series_post": ["yearID"],
}

# The raw table each staged model reads.
STAGED_SOURCE = {f"stg_{name}": name for name in RAW_TABLES}


def raw_schema(table: str) -> StructType:
    """The declared schema of a raw table, every column nullable."""
    return StructType([StructField(name, dtype, True) for name, dtype in RAW_COLUMNS[table]])


def raw_type(table: str, column: str) -> DataType:
    return dict(RAW_COLUMNS[table])[column]
