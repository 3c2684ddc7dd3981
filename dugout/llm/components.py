"""Connected components of a graph given as links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.skew import with_key_facts
from dugout.sources.sinks import cut_lineage


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: rows (``node``, ``root``) from rows (``a``, ``b``).

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest one, then ties its
    smaller neighbours and itself to the smallest. The number of links never grows, each round is a few shuffles, and a
    node with very many links is spread over tasks. Each round's links are written to shared storage. Roots have no row.
    """
    current = cut_lineage(_downhill(links), "links")
    state = _state(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = with_key_facts(both, "a", {"least": ("min", F.col("b"))}, ["b"])
        large = near.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        current = cut_lineage(_downhill(large), "links")
        near = with_key_facts(current, "a", {"least": ("min", F.col("b"))}, ["b"])
        small = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        current = cut_lineage(_downhill(small), "links")
        before, state = state, _state(current)
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downhill(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, to see whether a round changed it."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first())
