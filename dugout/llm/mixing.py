"""Mixing sources to target weights with balanced sampling (the cube method).

Every source gets a target in words. A document is then taken a whole number of times for sure, plus once more with a chance
that brings its source to the target. Drawing those chances one by one would miss the target by luck. The cube method moves
the chances of a few documents at a time, along directions that change neither the expected number of documents nor of
words, until each is 0 or 1. Only the last two documents of a source have to give up the balance.
"""

from __future__ import annotations

import random
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.sources.sinks import cut_lineage

#: Documents whose chances are settled in one group. A larger source is settled in parts, whose open rests are pooled.
BLOCK_ROWS = 20_000
NEAR = 1e-9
#: Documents of a source that may change sides at the very end.
LAST_CHANGES = 4


def text_words(text: str = "text") -> Column:
    """The number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.expr(f"regexp_count(`{text}`, '[^\\\\x20\\\\x09-\\\\x0D]+')"), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """Each source's rows, size, and target: ``budget`` times all sizes, shared by weight.

    Sources take the weights in turn, in code point order, with NULL last. No target exceeds ``most`` times its source's
    size; what is cut off goes to the other sources by weight. That is a common level per unit of weight: sources are
    ordered by the level at which they reach their limit, and those before the final level are full.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rows = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    all_sizes = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(budget))
    rows = rows.withColumn("level", (all_sizes - full) / others).withColumn("place", F.row_number().over(by_limit))
    holds = F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.struct("place", "level"))
    level = F.min(holds).over(Window.partitionBy())["level"]
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.withColumn("target", target).select("source", "source_size", "rows", "target")


def settle(chances: list[float], sizes: list[int], seed: int, last: bool) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and the expected size as long as three are open.

    Documents are passed from the largest to the smallest, so that the rest is small. With ``last`` the final two are settled
    by keeping the expected size alone and the final one is rounded. A few documents whose sizes make up for the rounding
    then change sides.
    """
    first, chances, draw, open_rows = chances, list(chances), random.Random(seed), []

    def move(rows: list[int], direction: list[float]) -> None:
        steps = [((1 - chances[i]) / d if d > 0 else chances[i] / -d, chances[i] / d if d > 0 else (1 - chances[i]) / -d)
                 for i, d in zip(rows, direction) if d]
        up, down = min(s[0] for s in steps), min(s[1] for s in steps)
        step = up if draw.random() * (up + down) < down else -down
        for i, d in zip(rows, direction):
            chances[i] += step * d
            chances[i] = 0.0 if chances[i] < NEAR else 1.0 if chances[i] > 1 - NEAR else chances[i]

    for row in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if not 0 < chances[row] < 1:
            continue
        open_rows.append(row)
        if len(open_rows) == 3:
            a, b, c = (sizes[i] for i in open_rows)
            move(open_rows, [b - c, c - a, a - b] if a != b or b != c else [1, -1, 0])
            open_rows = [i for i in open_rows if 0 < chances[i] < 1]
    if last and len(open_rows) == 2:
        a, b = (sizes[i] for i in open_rows)
        move(open_rows, [b, -a] if a or b else [1, -1])
        open_rows = [i for i in open_rows if 0 < chances[i] < 1]
    if last:
        for row in open_rows:
            chances[row] = float(chances[row] >= 0.5)
        over = sum((now - before) * size for now, before, size in zip(chances, first, sizes))
        movable = [i for i, chance in enumerate(first) if 0 < chance < 1]
        for _ in range(LAST_CHANGES if movable else 0):
            row = min(movable, key=lambda i: abs(over + (1 - 2 * chances[i]) * sizes[i]))
            changed = over + (1 - 2 * chances[row]) * sizes[row]
            if abs(changed) >= abs(over):
                break
            over, chances[row] = changed, 1 - chances[row]
    return chances


def mix_sources(
    sizes: DataFrame,
    weights: list[float] | None = None,
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How many times the mix takes each document: ``sizes`` (``doc_id``, ``source``, ``size``) with the source's size and
    target, and ``copies``.

    No document is taken more than ``most`` times, rounded up. The choice follows from the ids and the seed alone, so reruns
    agree. Rows that repeat an id within a source are chosen together. Documents without words count as size 0 and may be
    taken any number of times up to the limit. An empty table gives an empty mix. ``sizes`` is read several times.
    """
    targets = cut_lineage(source_targets(sizes, weights or [3.0, 1.0, 2.0], budget, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.count("*").alias("repeats"))
    rows = units.alias("u").join(targets.alias("t"), F.expr("u.source <=> t.source")).select(
        "doc_id", "u.source", "size", "repeats", "source_size", "target",
        F.floor(rate + NEAR).alias("sure"),
        F.greatest(rate - F.floor(rate + NEAR), F.lit(0.0)).alias("chance"),
        F.ceil(F.col("rows") / block_rows).cast("long").alias("blocks"),
    )

    def settle_block(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        name = f"{seed} {frame['source'].iloc[0]} {frame['block'].iloc[0]} {frame['blocks'].iloc[0]}"
        last = bool(frame["blocks"].iloc[0] == 1)
        chances = settle(frame["chance"].tolist(), frame["size"].tolist(), zlib.crc32(name.encode()), last)
        return frame.assign(chance=chances)

    pending, settled = rows, []
    most_blocks = targets.agg(F.max(F.ceil(F.col("rows") / block_rows))).first()[0] or 1
    while True:
        placed = pending.withColumn("block", F.expr(f"pmod(xxhash64(doc_id, {seed}L), blocks)"))
        done = cut_lineage(placed.groupBy("source", "block").applyInPandas(settle_block, placed.schema), "mix").drop("block")
        if most_blocks == 1:
            settled.append(done)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~is_open))
        pending = done.where(is_open).withColumn("blocks", F.ceil(F.col("blocks") * 2 / block_rows).cast("long"))
        most_blocks = -(-2 * most_blocks // block_rows)
    mixed = settled[0]
    for part in settled[1:]:
        mixed = mixed.unionByName(part)
    copies = (F.col("sure") + F.col("chance")).cast("int")
    return mixed.select("doc_id", "source", "size", "repeats", "source_size", "target", copies.alias("copies"))


def take_copies(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, with its own columns."""
    copies = mix.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    joined = documents.join(copies, F.expr("doc_id <=> _id and source <=> _source"))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[documents[c] for c in documents.columns])
