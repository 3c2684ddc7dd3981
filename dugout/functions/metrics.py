"""Season metrics as column expressions.

Each function takes column names (or Columns) and returns one native
expression. Rounded inputs feed later formulas in the order written here, so a
rounding tie lands the same way every time. Every ratio divides safely: a zero
or NULL denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.functions.numeric import _col, rnd, sdiv

MILLION = 1_000_000


def innings(ip_outs="ip_outs") -> Column:
    """Unrounded innings: outs / 3."""
    return _col(ip_outs) / F.lit(3)


def pay_in_millions(salary="salary") -> Column:
    """Unrounded salary in millions of dollars."""
    return _col(salary) / F.lit(MILLION)


# team seasons
def win_pct(wins="wins", losses="losses") -> Column:
    """Wins over decisions (wins plus losses), to three places."""
    return rnd(sdiv(wins, _col(wins) + _col(losses)), 3)


def run_differential(scored="runs_scored", allowed="runs_allowed") -> Column:
    return _col(scored) - _col(allowed)


def runs_per_game(runs="runs_scored", games="games_played") -> Column:
    """Runs per game played, to two places; also used for runs allowed."""
    return rnd(sdiv(runs, games), 2)


# batting seasons
def obp(hits="hits", walks="walks", hbp="hit_by_pitch", at_bats="at_bats", sf="sacrifice_flies") -> Column:
    """On-base percentage to three places; only hit-by-pitch and sacrifice flies count as 0 when missing."""
    hbp, sf = F.coalesce(_col(hbp), F.lit(0)), F.coalesce(_col(sf), F.lit(0))
    return rnd(sdiv(_col(hits) + _col(walks) + hbp, _col(at_bats) + _col(walks) + hbp + sf), 3)


def slg(hits="hits", doubles="doubles", triples="triples", home_runs="home_runs", at_bats="at_bats") -> Column:
    """Slugging: total bases over at-bats, to three places; any missing count gives NULL."""
    total_bases = _col(hits) + _col(doubles) + 2 * _col(triples) + 3 * _col(home_runs)
    return rnd(sdiv(total_bases, at_bats), 3)


def ops_unrounded(obp_col="obp", slg_col="slg") -> Column:
    """On-base plus slugging from the rounded parts, before its own rounding; never NULL."""
    return F.coalesce(_col(obp_col), F.lit(0.0)) + F.coalesce(_col(slg_col), F.lit(0.0))


def ops(obp_col="obp", slg_col="slg") -> Column:
    return rnd(ops_unrounded(obp_col, slg_col), 3)


# pitching seasons
def innings_pitched(ip_outs="ip_outs") -> Column:
    """Innings to one place, so thirds show as .3 and .7."""
    return rnd(innings(ip_outs), 1)


def per_nine(count, ip_outs="ip_outs") -> Column:
    """A count per nine innings, to two places (ERA from earned runs, K/9, BB/9)."""
    return rnd(sdiv(count, innings(ip_outs)) * 9, 2)


def era_calculated(earned_runs="earned_runs", ip_outs="ip_outs") -> Column:
    """ERA from earned runs and outs; the source's own ERA column is not used."""
    return per_nine(earned_runs, ip_outs)


def whip(walks="walks", hits_allowed="hits_allowed", ip_outs="ip_outs") -> Column:
    return rnd(sdiv(_col(walks) + _col(hits_allowed), innings(ip_outs)), 3)


def k_bb_ratio(strikeouts="strikeouts", walks="walks") -> Column:
    return rnd(sdiv(strikeouts, walks), 2)


def pitching_efficiency_proxy(k9="k_per_9", bb9="bb_per_9", era="era_calculated") -> Column:
    """(K/9 over BB/9) times (1 over ERA) times 10, to four places; NULL without walks or with a zero ERA."""
    return rnd(sdiv(k9, bb9) * sdiv(F.lit(1), era) * 10, 4)


# paid seasons
def ops_per_million(ops_col="ops", salary="salary") -> Column:
    return rnd(sdiv(ops_col, pay_in_millions(salary)), 4)


def era_per_million(era="era_calculated", salary="salary") -> Column:
    return rnd(sdiv(era, pay_in_millions(salary)), 4)


def salary_millions(salary="salary") -> Column:
    return rnd(pay_in_millions(salary), 3)


def payroll_millions(total="total_team_payroll") -> Column:
    return rnd(pay_in_millions(total), 2)


def pct_of_team_payroll(salary="salary", total="total_team_payroll") -> Column:
    return rnd(sdiv(salary, total) * 100, 2)


def efficiency_score(player_type="player_type", ops_per_million_col="ops_per_million",
                     era_per_million_col="era_per_million", batter: str = "Batter", pitcher: str = "Pitcher") -> Column:
    """OPS per million for batters; for pitchers 1 over ERA per million, which is pay over ERA; else NULL."""
    kind = _col(player_type)
    return (
        F.when(kind == batter, _col(ops_per_million_col))
        .when(kind == pitcher, rnd(sdiv(F.lit(1), era_per_million_col), 4))
    )


# people
def full_name(first="first_name", last="last_name") -> Column:
    """First name, a space and last name; a missing part is empty and the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def debut_year(debut="mlb_debut_date") -> Column:
    return F.year(_col(debut)).cast("bigint")
