"""How long careers last, with careers still running counted properly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The same result in SQL, over the player dimension and the staged teams.
CAREER_SURVIVAL_SQL = """
WITH careers AS (
    SELECT primary_position, birth_country, year(final_game_date) - debut_year + 1 AS seasons,
        year(final_game_date) < (SELECT max(year_id) FROM stg_teams) AS ended
    FROM dim_players WHERE debut_year IS NOT NULL AND final_game_date IS NOT NULL
), members AS (
    SELECT 'primary_position' AS group_type, primary_position AS group_value, seasons, ended FROM careers WHERE seasons >= 1
    UNION ALL
    SELECT 'birth_country', birth_country, seasons, ended FROM careers WHERE seasons >= 1 AND birth_country IS NOT NULL
), lengths AS (
    SELECT group_type, group_value, unnest(generate_series(1, longest)) AS seasons
    FROM (SELECT group_type, group_value, max(seasons) AS longest FROM members GROUP BY ALL)
), counted AS (
    SELECT l.group_type, l.group_value, l.seasons, count(*) AS players,
        count(*) FILTER (m.seasons = l.seasons AND m.ended) AS ended
    FROM lengths l JOIN members m ON m.group_type = l.group_type AND m.group_value = l.group_value AND m.seasons >= l.seasons
    GROUP BY ALL
)
SELECT group_type, group_value, seasons, players, ended,
    product(1 - ended / players) OVER (PARTITION BY group_type, group_value ORDER BY seasons) AS survival
FROM counted
"""


def career_survival(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Per primary position and per birth country: the share of careers that last longer than each number of seasons.

    The share of careers that end after exactly so many seasons is taken among those that lasted at least that long, and the
    shares that go on are multiplied (Kaplan-Meier). A career whose last game lies in the latest team season is still running:
    it counts up to its length so far, but not as ended. Careers are counted by length first, so everything after that is small.
    """
    latest = teams.agg(F.max("year_id").alias("_latest"))
    length = F.year("final_game_date") - F.col("debut_year") + 1
    careers = players.where("debut_year is not null and final_game_date is not null").crossJoin(F.broadcast(latest)).select(
        F.explode(F.array(*[
            F.struct(F.lit(group).alias("group_type"), F.col(group).alias("group_value")) for group in ("primary_position", "birth_country")
        ])).alias("g"),
        length.cast("bigint").alias("seasons"),
        F.coalesce(F.year("final_game_date") < F.col("_latest"), F.lit(True)).alias("_ended"),
    )
    counts = careers.where("seasons >= 1 and g.group_value is not null").groupBy("g.group_type", "g.group_value", "seasons").agg(
        F.count("*").alias("_careers"), F.count_if("_ended").alias("ended")
    )
    group = ["group_type", "group_value"]
    every = counts.groupBy(*group).agg(F.max("seasons").alias("_most")).select(*group, F.explode(F.expr("sequence(1L, _most)")).alias("seasons"))
    filled = every.join(counts, [*group, "seasons"], "left").fillna(0, ["_careers", "ended"])
    longer = Window.partitionBy(*group).orderBy(F.desc("seasons")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(*group).orderBy("seasons").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = filled.withColumn("players", F.sum("_careers").over(longer))
    shares = F.collect_list(1 - F.col("ended") / F.col("players")).over(so_far)
    return at_risk.select(*group, "seasons", "players", "ended", F.aggregate(shares, F.lit(1.0), lambda all_, s: all_ * s).alias("survival"))
