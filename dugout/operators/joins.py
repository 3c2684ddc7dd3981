"""Combining many DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL (by column name) of many frames, combined pairwise.

    Every union re-checks the whole plan beneath it, so a left-deep chain of n
    unions costs time quadratic in n while planning; a balanced tree keeps it near
    n log n. The rows are the same either way.
    """
    frames = list(frames)
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]
