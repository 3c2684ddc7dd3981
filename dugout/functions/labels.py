"""Classifiers that turn a season's numbers into report labels.

Each is a ``CASE WHEN`` chain whose first matching branch wins. A comparison
with NULL never matches, so a NULL input falls through to the final label.
The label texts are the published vocabulary of the marts and their checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.functions.sqltext import sql_string

# Historical eras by season: (first season after the era, label), then the label for every later season.
BASEBALL_ERAS = [
    (1920, "Dead Ball Era"),
    (1942, "Live Ball Era"),
    (1961, "Integration Era"),
    (1977, "Expansion Era"),
    (1994, "Free Agency Era"),
    (2005, "Steroid Era"),
]
LATEST_BASEBALL_ERA = "Modern Era"

# Coarse team-dimension eras: (first season, label), newest first, then the label for older seasons.
TEAM_ERAS = [(2010, "Modern"), (1990, "Contemporary"), (1969, "Expansion")]
OLDEST_TEAM_ERA = "Historical"

# Pitching-offense profiles of a team season, strong pitching meaning a low ERA.
PROFILE_ELITE_BOTH = "Elite Pitching + Elite Offense"
PROFILE_ELITE_PITCHING = "Elite Pitching + Average Offense"
PROFILE_ELITE_OFFENSE = "Average Pitching + Elite Offense"
PROFILE_AVERAGE = "Average Pitching + Average Offense"
TEAM_PROFILES = [PROFILE_ELITE_BOTH, PROFILE_ELITE_PITCHING, PROFILE_ELITE_OFFENSE, PROFILE_AVERAGE]

# Win-pace tiers: (lowest win percentage, label), then the label below every cut.
WIN_TIERS = [
    (0.600, "Elite (90+ wins pace)"),
    (0.540, "Contender (85+ wins pace)"),
    (0.480, "Fringe (75+ wins pace)"),
]
LOWEST_WIN_TIER = "Rebuilding (under 75 wins pace)"

# Batting tiers on OPS: (lowest OPS, label), after the at-bat minimum.
OPS_TIERS = [(0.9, "Elite"), (0.8, "Above Average"), (0.7, "Average")]
LOWEST_OPS_TIER = "Below Average"
SHORT_BATTING_SEASON = "Insufficient AB"

# Pitching tiers on ERA: (highest ERA, label), after the innings minimum.
ERA_TIERS = [(3.00, "Elite"), (3.75, "Above Average"), (4.50, "Average")]
HIGHEST_ERA_TIER = "Below Average"
SHORT_PITCHING_SEASON = "Insufficient IP"

# Pitcher roles by games started and saves.
ROLE_STARTER, ROLE_CLOSER, ROLE_RELIEVER = "Starter", "Closer", "Reliever"

# Salary tiers: (lowest salary in dollars, label), then the label below every cut.
SALARY_TIERS = [
    (10_000_000, "Max Contract (10M+)"),
    (5_000_000, "High Salary (5-10M)"),
    (1_000_000, "Mid Salary (1-5M)"),
]
LOWEST_SALARY_TIER = "League Minimum (under 1M)"

# Fielding positions merged into one outfield position, and the label for a player who never fielded.
OUTFIELD_POSITIONS = ["LF", "CF", "RF"]
OUTFIELD = "OF"
UNKNOWN_POSITION = "Unknown"
# Positions a primary position may take.
ACCEPTED_POSITIONS = ["P", "C", "1B", "2B", "3B", "SS", "OF", "Unknown", "PH", "PR"]

# Player types of the stacked player facts.
BATTER, PITCHER = "Batter", "Pitcher"


def _name(column: str) -> str:
    if not isinstance(column, str):
        raise TypeError("label classifiers take column names")
    return f"`{column}`"


def _number(value) -> str:
    """A numeric SQL literal: doubles carry the D suffix, since a bare decimal point would make a DECIMAL."""
    return f"{float(value)!r}D" if isinstance(value, float) else str(int(value))


def _case(branches: list[tuple[str, str]], otherwise: str) -> Column:
    """One ``CASE WHEN`` expression, built from SQL text so the whole chain is a single expression."""
    body = " ".join(f"WHEN {condition} THEN {sql_string(label)}" for condition, label in branches)
    return F.expr(f"CASE {body} ELSE {sql_string(otherwise)} END")


def baseball_era(year: str) -> Column:
    return _case([(f"{_name(year)} < {bound}", label) for bound, label in BASEBALL_ERAS], LATEST_BASEBALL_ERA)


def team_era(year: str) -> Column:
    return _case([(f"{_name(year)} >= {first}", label) for first, label in TEAM_ERAS], OLDEST_TEAM_ERA)


def team_profile(era: str, runs_scored: str, era_cut: float = 3.80, runs_cut: int = 750) -> Column:
    """One chain over both halves, so a NULL ERA or run total lands on the average profile."""
    low_era, high_era = f"{_name(era)} <= {_number(era_cut)}", f"{_name(era)} > {_number(era_cut)}"
    many, few = f"{_name(runs_scored)} >= {_number(runs_cut)}", f"{_name(runs_scored)} < {_number(runs_cut)}"
    return _case(
        [(f"{low_era} AND {many}", PROFILE_ELITE_BOTH), (f"{low_era} AND {few}", PROFILE_ELITE_PITCHING),
         (f"{high_era} AND {many}", PROFILE_ELITE_OFFENSE)],
        PROFILE_AVERAGE,
    )


def win_tier(win_pct: str) -> Column:
    return _case([(f"{_name(win_pct)} >= {_number(low)}", label) for low, label in WIN_TIERS], LOWEST_WIN_TIER)


def ops_tier(at_bats: str, unrounded_ops: str, min_at_bats: int = 100) -> Column:
    """Tier on the OPS sum before its final rounding, so 0.3 + 0.6 (just under 0.9) is not Elite."""
    branches = [(f"{_name(at_bats)} < {_number(min_at_bats)}", SHORT_BATTING_SEASON)]
    branches += [(f"{_name(unrounded_ops)} >= {_number(low)}", label) for low, label in OPS_TIERS]
    return _case(branches, LOWEST_OPS_TIER)


def pitcher_role(games_started: str, saves: str) -> Column:
    return _case([(f"{_name(games_started)} >= 10", ROLE_STARTER), (f"{_name(saves)} >= 10", ROLE_CLOSER)],
                 ROLE_RELIEVER)


def era_tier(innings_pitched: str, era_calculated: str, min_innings: int = 50) -> Column:
    branches = [(f"{_name(innings_pitched)} < {_number(min_innings)}", SHORT_PITCHING_SEASON)]
    branches += [(f"{_name(era_calculated)} <= {_number(high)}", label) for high, label in ERA_TIERS]
    return _case(branches, HIGHEST_ERA_TIER)


def salary_tier(salary: str) -> Column:
    return _case([(f"{_name(salary)} >= {_number(low)}", label) for low, label in SALARY_TIERS], LOWEST_SALARY_TIER)


def normalize_position(position: str) -> Column:
    """Merge the three outfield positions; every other value, lower case included, stays as it is."""
    listed = ", ".join(sql_string(p) for p in OUTFIELD_POSITIONS)
    return F.expr(f"CASE WHEN {_name(position)} IN ({listed}) THEN {sql_string(OUTFIELD)} ELSE {_name(position)} END")
