"""Per-key aggregates for every row, where one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How partial results of an aggregate combine.
MERGES = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}


def with_key_facts(
    rows: DataFrame, key: str, facts: dict[str, tuple[str, Column]], spread_by: list[str], salts: int = 64
) -> DataFrame:
    """Add aggregates over each key's rows to every row of the key.

    ``facts`` maps a new column to its aggregate (``min``, ``max``, ``sum`` or ``count``) and input. The rows of a key are
    spread over up to ``salts`` sub-keys by the hash of the ``spread_by`` columns. Each sub-key is aggregated first, then
    each key, and the result returns to the sub-keys that exist. So no task handles a hot key alone, in the aggregation or
    in the join. ``rows`` is evaluated twice. Rows with a NULL key get NULL facts.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))
    partial = salted.where(F.col(key).isNotNull()).groupBy(key, "_salt").agg(
        *[getattr(F, how)(column).alias(name) for name, (how, column) in facts.items()]
    )
    per_key = partial.groupBy(key).agg(
        *[MERGES[how](name).alias(name) for name, (how, _) in facts.items()], F.collect_set("_salt").alias("_salts")
    )
    back = per_key.select(key, *facts, F.explode("_salts").alias("_salt"))
    return salted.join(back, [key, "_salt"], "left").drop("_salt")


def join_facts(rows: DataFrame, facts: DataFrame, key: str, spread_by: list[str], salts: int = 64) -> DataFrame:
    """Left-join a table with one row per key, where one key may hold a large share of ``rows``.

    As in :func:`with_key_facts`, a key's rows are spread over sub-keys. Each fact goes to the sub-keys that exist.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))
    needed = salted.select(key, "_salt").distinct().groupBy(key).agg(F.collect_set("_salt").alias("_salts"))
    back = needed.join(facts, key).withColumn("_salt", F.explode("_salts")).drop("_salts")
    return salted.join(back, [key, "_salt"], "left").drop("_salt")
