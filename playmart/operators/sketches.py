"""Frequency sketches and reproducible sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, keys: Sequence[str], support: float, error: float) -> DataFrame:
    """Items holding at least ``support`` of all rows, found in one pass with
    bounded memory by Spark's frequent-items sketch.

    The result holds every item with at least ``support * N`` rows and none
    with fewer than ``(support - error) * N``; ``estimate`` is the sketch's
    count, within half of ``error * N`` of the true one.  Keys must be text and
    not NULL.
    """
    tracked = math.ceil(5 / error)
    most = min(tracked, math.ceil(2 / (support - error / 2)))
    item = F.to_json(F.struct(*keys))
    found = df.select(item.alias("item")).agg(
        F.expr(f"approx_top_k(item, {most}, {tracked})").alias("items"), F.count(F.lit(1)).alias("total")
    )
    schema = ", ".join(f"`{k}` STRING" for k in keys)
    return (
        found.select("total", F.explode("items").alias("found"))
        .where(F.col("found.count") >= (support - error / 2) * F.col("total"))
        .select(F.from_json("found.item", schema).alias("key"), F.col("found.count").cast("double").alias("estimate"), "total")
        .select("key.*", "estimate", "total")
    )


def hash_unit(key: Column, seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a key and a seed."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """All rows of the keys chosen with probability ``fraction``; the choice
    depends only on the key and the seed, not on the data layout."""
    return df.where(hash_unit(F.col(key), seed) < F.lit(fraction))
