"""The rounding helper against an exact reference: the double ``x * 10^n`` rounded half away from zero,
computed with Python decimals, then divided back; over many integer ratios like the ones the metrics form."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from dugout.functions.numeric import rnd, sdiv


def _reference(numerator: int, denominator: int, places: int):
    if denominator == 0:
        return None
    scaled = (numerator / denominator) * float(10**places)
    return float(Decimal(scaled).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / float(10**places)


def test_rnd_matches_exact_half_away_from_zero(spark):
    pairs = [(a, b) for a in range(-40, 241, 3) for b in range(0, 64, 1)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = df.select("a", "b", *[rnd(sdiv("a", "b"), n).alias(f"r{n}") for n in (1, 2, 3, 4)]).collect()
    for row in got:
        for n in (1, 2, 3, 4):
            assert row[f"r{n}"] == _reference(row.a, row.b, n), (row.a, row.b, n)


def test_stored_tie_rounds_down(spark):
    # 23/40 is stored just below 0.575, so it rounds to 0.57; rounding the decimal text would give 0.58.
    row = spark.range(1).select(rnd(F.lit(23) / F.lit(40), 2).alias("r")).first()
    assert row.r == 0.57
