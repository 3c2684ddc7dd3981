"""Payroll analyses over the payroll-efficiency fact: where pay returns the most.

The fact grows with the player tables, so every job here is a grouped
aggregation with map-side partial aggregation, or a top-k that keeps only k
rows per task before anything is shuffled.

Batter scores are OPS per million dollars and pitcher scores are pay divided by
ERA, so the two are not on one scale; the ``*_by_type`` variants keep them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions import labels
from dugout.functions.numeric import exact_mean, rnd, sdiv


def _ranked(scored: DataFrame, k: int, partition: list[str], ties: list[str]) -> DataFrame:
    """Top ``k`` rows by efficiency score per partition, numbered from 1, with their mean salary."""
    order = [F.col("efficiency_score").desc()] + [F.col(c).asc_nulls_last() for c in ties]
    ranking = Window.partitionBy(*partition).orderBy(*order)
    group = Window.partitionBy(*partition)
    top = scored.withColumn("rank", F.row_number().over(ranking).cast("bigint")).where(F.col("rank") <= k)
    return top.withColumn(
        "top_mean_salary", F.sum("salary").over(group) / F.count(F.lit(1)).over(group)
    )


def top_efficiency(payroll: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best efficiency scores, batters and pitchers compared as they are, with their mean salary.

    ``orderBy().limit()`` is a distributed top-k: each task keeps its own best
    ``k`` rows and only those reach the single final task that numbers them.
    """
    ties = ["player_id", "year_id", "player_type", "team_id", "salary"]
    order = [F.col("efficiency_score").desc()] + [F.col(c).asc_nulls_last() for c in ties]
    best = (
        payroll.where(F.col("efficiency_score").isNotNull())
        .select("player_id", "year_id", "team_id", "player_type", "efficiency_score", "salary")
        .orderBy(*order)
        .limit(k)
    )
    return _ranked(best, k, [], ties).select(
        "rank", "player_id", "year_id", "team_id", "player_type", "efficiency_score", "salary", "top_mean_salary"
    )


def top_efficiency_by_type(payroll: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best efficiency scores within each player type, with each type's mean salary.

    The rank filter lets Spark keep only ``k`` rows per type in every task before
    the shuffle by type, so two partitions never hold the whole fact.
    """
    ties = ["player_id", "year_id", "team_id", "salary"]
    scored = payroll.where(F.col("efficiency_score").isNotNull()).select(
        "player_type", "player_id", "year_id", "team_id", "efficiency_score", "salary"
    )
    return _ranked(scored, k, ["player_type"], ties).select(
        "player_type", "rank", "player_id", "year_id", "team_id", "efficiency_score", "salary", "top_mean_salary"
    )


def _position_summary(payroll: DataFrame, keys: list[str], share_within: list[str]) -> DataFrame:
    grouped = payroll.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("player_seasons"),
        F.sum(F.col("salary").cast("decimal(28,0)")).alias("_salary"),
        exact_mean("efficiency_score", 4).alias("mean_efficiency"),
    )
    whole = Window.partitionBy(*share_within)
    return grouped.select(
        *keys, "player_seasons",
        (F.col("_salary").cast("double") / F.col("player_seasons")).alias("mean_salary"),
        "mean_efficiency",
        sdiv(F.col("_salary").cast("double") * 100, F.sum("_salary").over(whole).cast("double")).alias("payroll_share_pct"),
    )


def position_efficiency(payroll: DataFrame) -> DataFrame:
    """Mean salary, mean efficiency score and share of all payroll per primary position (NULL its own group).

    The share's denominator is a window over the handful of position rows left
    after the aggregation, not over the fact.
    """
    return _position_summary(payroll, ["primary_position"], [])


def position_efficiency_by_type(payroll: DataFrame) -> DataFrame:
    """As ``position_efficiency`` but per player type, shares taken within the type's payroll."""
    return _position_summary(payroll, ["player_type", "primary_position"], ["player_type"])


def _country_summary(payroll: DataFrame, keys: list[str], min_players: int) -> DataFrame:
    return (
        payroll.where(F.col("birth_country").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_distinct("player_id").alias("players"),
            F.count(F.lit(1)).alias("player_seasons"),
            exact_mean("efficiency_score", 4).alias("mean_efficiency"),
        )
        .where(F.col("players") >= min_players)
    )


def country_efficiency(payroll: DataFrame, min_players: int = 50) -> DataFrame:
    """Mean efficiency score per birth country (exact text) with at least ``min_players`` distinct players."""
    return _country_summary(payroll, ["birth_country"], min_players)


def country_efficiency_by_type(payroll: DataFrame, min_players: int = 50) -> DataFrame:
    """Mean efficiency score per birth country and player type with at least ``min_players`` players."""
    return _country_summary(payroll, ["birth_country", "player_type"], min_players)


def efficiency_by_salary_tier(payroll: DataFrame) -> DataFrame:
    """Value bought at each salary tier, per player type: seasons, distinct players, mean salary,
    mean efficiency score, and the mean OPS (batters) or ERA (pitchers) behind it.

    Shows whether league-minimum contracts really carry the best returns.
    """
    return payroll.groupBy("player_type", "salary_tier").agg(
        F.count(F.lit(1)).alias("player_seasons"),
        F.count_distinct("player_id").alias("players"),
        (F.sum("salary") / F.count(F.lit(1))).alias("mean_salary"),
        exact_mean("efficiency_score", 4).alias("mean_efficiency"),
        exact_mean("ops", 3).alias("mean_ops"),
        exact_mean("era_calculated", 2).alias("mean_era"),
    )


def _one_row_per_season(teams: DataFrame, *columns: str) -> DataFrame:
    """The team fact with repeated rows of a team season counted once."""
    return teams.select("team_id", "year_id", *columns).dropDuplicates(["team_id", "year_id"])


def payroll_concentration(salaries: DataFrame, teams: DataFrame, top_n: int = 4) -> DataFrame:
    """Per team season, the share of the full payroll paid to its ``top_n`` best-paid salary lines,
    beside the season's win percentage and postseason flag.

    Tests the roster strategy of paying a few proven contributors and filling the
    rest cheaply. The rank filter keeps only ``top_n`` lines per team season in each
    task before the shuffle, and the full payroll is a partial aggregation, so a
    team season with very many lines never lands whole in one task.
    """
    best_paid = Window.partitionBy("team_id", "year_id").orderBy(F.col("salary").desc(), F.col("player_id"))
    top = (
        salaries.withColumn("_rank", F.row_number().over(best_paid))
        .where(F.col("_rank") <= top_n)
        .groupBy("team_id", "year_id")
        .agg(F.sum("salary").alias("top_payroll"))
    )
    full = salaries.groupBy("team_id", "year_id").agg(F.sum("salary").alias("total_payroll"))
    return (
        full.join(top, ["team_id", "year_id"], "inner")
        .join(_one_row_per_season(teams, "win_pct", "made_postseason"), ["team_id", "year_id"], "inner")
        .select(
            "team_id", "year_id", "total_payroll", "top_payroll",
            sdiv("top_payroll", "total_payroll").alias("top_share"),
            "win_pct", "made_postseason",
        )
    )


def payroll_per_win(salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team season: full payroll, wins, dollars per win and the season's rank by cost per win
    (1 is the cheapest wins), the plain cost-of-winning view beside the per-player scores.

    The payroll is a partial aggregation per team season; the ranking window runs
    over one season's clubs, after that aggregation.
    """
    full = salaries.groupBy("team_id", "year_id").agg(F.sum("salary").alias("total_payroll"))
    rows = full.join(_one_row_per_season(teams, "wins"), ["team_id", "year_id"], "inner").withColumn(
        "payroll_per_win", sdiv("total_payroll", "wins")
    )
    season = Window.partitionBy("year_id", F.col("payroll_per_win").isNull()).orderBy("payroll_per_win")
    return rows.select(
        "team_id", "year_id", "total_payroll", "wins", "payroll_per_win",
        F.when(F.col("payroll_per_win").isNotNull(), F.rank().over(season)).cast("bigint").alias("cost_rank"),
    )


def value_per_dollar(paid: DataFrame, young_seasons: int = 3) -> DataFrame:
    """Paid seasons ranked within their player type by performance per dollar.

    The efficiency score of a pitcher rises with pay. Here a pitcher scores ``1 / (ERA x millions paid)``,
    so for both types a lower salary at equal performance gives a better rank. Ties share a rank. A rank
    counts the better rows: rows are counted per score, scores are ordered in ranges over all tasks, and
    only one subtotal per range is added up in one place.
    """
    pitcher_score = rnd(sdiv(F.lit(1.0), F.col("era_calculated") * F.col("salary") / 1_000_000), 4)
    young = F.coalesce(F.col("year_id") - F.col("debut_year") < young_seasons, F.lit(False))
    scored = paid.select(
        "player_type", "player_id", "year_id", "team_id", "salary",
        F.when(F.col("player_type") == labels.BATTER, F.col("ops_per_million")).otherwise(pitcher_score).alias("value_score"),
        young.alias("young"),
    ).where(F.col("value_score").isNotNull())
    better = Window.partitionBy("player_type", "_range").orderBy(F.col("value_score").desc())
    counts = scored.groupBy("player_type", "value_score").count().withColumn("_range", F.floor(F.log2("value_score") * 8))
    counts = counts.withColumn("_range", F.coalesce("_range", F.lit(-100_000)))
    ranges = counts.groupBy("player_type", "_range").agg(F.sum("count").alias("_rows"))
    before = Window.partitionBy("player_type").orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("player_type", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum("count").over(better.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = counts.withColumn("_inside", inside).join(ranges, ["player_type", "_range"]).select(
        "player_type", "value_score", (1 + F.col("_before") + F.col("_inside")).alias("value_rank")
    )
    return scored.join(ranks, ["player_type", "value_score"]).select(
        "player_type", "value_rank", "player_id", "year_id", "team_id", "salary", "value_score", "young"
    )


def pre_arbitration_share(payroll: DataFrame, seasons: int = 3) -> DataFrame:
    """Per team season, the shares of at-bats and innings from players within ``seasons`` of their debut.

    A proxy for pre-arbitration service, since there is no service-time column.
    Innings are summed exactly as decimals, so the share does not depend on row order.
    """
    return payroll.groupBy("team_id", "year_id").agg(*young_share_aggregates(seasons))


def young_share_aggregates(seasons: int = 3) -> list[F.Column]:
    """Aggregates ``young_ab_share`` and ``young_ip_share`` over a team season's paid rows."""
    young = F.col("debut_year").isNotNull() & ((F.col("year_id") - F.col("debut_year")) < seasons)
    batter = F.col("player_type") == labels.BATTER
    pitcher = F.col("player_type") == labels.PITCHER
    innings = F.col("innings_pitched").cast("decimal(38,1)")
    return [
        sdiv(
            F.coalesce(F.sum(F.when(batter & young, F.col("at_bats"))), F.lit(0)),
            F.sum(F.when(batter, F.col("at_bats"))),
        ).alias("young_ab_share"),
        sdiv(
            F.coalesce(F.sum(F.when(pitcher & young, innings)), F.lit(0)).cast("double"),
            F.sum(F.when(pitcher, innings)).cast("double"),
        ).alias("young_ip_share"),
    ]


def pitching_or_hitting_payroll(paid: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season: wins that go with a million dollars more for pitchers, beside a million more for batters.

    Both come from one least-squares fit of win percentage on the two payrolls, solved from their variances and
    covariances, and are NULL where the season's teams do not settle them.
    """

    def millions(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("player_type") == kind, F.col("salary"))), F.lit(0)) / 1_000_000

    pay = paid.groupBy("team_id", "year_id").agg(millions(labels.PITCHER).alias("_pitching"), millions(labels.BATTER).alias("_hitting"))
    results = teams.groupBy("team_id", "year_id").agg(F.max("win_pct").alias("win_pct")).where(F.col("win_pct").isNotNull())
    moments = pay.join(results, ["team_id", "year_id"]).groupBy("year_id").agg(
        F.count(F.lit(1)).alias("team_seasons"),
        F.avg(sdiv("_pitching", F.col("_pitching") + F.col("_hitting"))).alias("mean_pitching_share"),
        F.var_pop("_pitching").alias("_pp"),
        F.var_pop("_hitting").alias("_hh"),
        F.covar_pop("_pitching", "_hitting").alias("_ph"),
        F.covar_pop("_pitching", "win_pct").alias("_pw"),
        F.covar_pop("_hitting", "win_pct").alias("_hw"),
    )
    spread = F.col("_pp") * F.col("_hh") - F.col("_ph") * F.col("_ph")
    settled = (F.col("team_seasons") >= 3) & (spread > 1e-12 * F.col("_pp") * F.col("_hh"))
    pitching = F.col("_pw") * F.col("_hh") - F.col("_hw") * F.col("_ph")
    hitting = F.col("_hw") * F.col("_pp") - F.col("_pw") * F.col("_ph")
    return moments.select(
        "year_id", "team_seasons", "mean_pitching_share",
        F.when(settled, 162 * sdiv(pitching, spread)).alias("wins_per_million_pitching"),
        F.when(settled, 162 * sdiv(hitting, spread)).alias("wins_per_million_hitting"),
    )


def contract_market_price(paid: DataFrame) -> DataFrame:
    """Each paid season beside the median pay of that year's players of the same type and performance tier.

    Positions share a market, so a premium paid for a position shows. The medians are exact and come from
    counts per salary, merged before the shuffle.
    """
    tier = F.when(F.col("player_type") == labels.BATTER, F.col("ops_tier")).otherwise(F.col("era_tier"))
    rows = paid.withColumn("performance_tier", tier)
    market = rows.groupBy("year_id", "player_type", F.col("performance_tier").alias("_tier")).agg(
        F.count(F.lit(1)).alias("peers"), F.median("salary").alias("market_salary")
    )
    return (
        rows.join(market, ["year_id", "player_type"]).where(F.col("performance_tier").eqNullSafe(F.col("_tier")))
        .select(
            "player_id", "year_id", "team_id", "player_type", "primary_position", "performance_tier", "salary", "peers",
            "market_salary", (F.col("salary") - F.col("market_salary")).alias("premium"),
        )
    )
