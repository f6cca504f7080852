"""Key-based merges of a batch into a stored table.

All three merges are one shuffle on the key followed by an aggregation with
``min_by`` / ``max_by`` over an order struct.  They never rank rows with a
window, so a hot key is pre-aggregated on the map side instead of being
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _phase(df: DataFrame, phase: int, order: Column | None) -> DataFrame:
    seq = order if order is not None else F.lit(None)
    return df.withColumn("_o", F.struct(F.lit(phase).alias("phase"), seq.alias("seq")))


def _tagged(target: DataFrame, batch: DataFrame, cols: Sequence[str], order: Column) -> DataFrame:
    """Stored rows (phase 0) followed by batch rows (phase 1, in ``order``)."""
    b = _phase(batch.select(*cols, order.alias("_ord")), 1, F.col("_ord")).drop("_ord")
    seq_type = b.schema["_o"].dataType["seq"].dataType
    t = _phase(target.select(*cols), 0, F.lit(None).cast(seq_type))
    return t.unionByName(b)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The first row per key by ``order``."""
    cols = [c for c in df.columns]
    return (
        df.withColumn("_o", order)
        .groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.col("_o")).alias("_r"))
        .select("_r.*")
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The last row per key by ``order``."""
    cols = [c for c in df.columns]
    return (
        df.withColumn("_o", order)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col("_o")).alias("_r"))
        .select("_r.*")
    )


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Insert batch rows whose key the target lacks; on conflict the stored row
    wins, and among batch rows the first by ``order`` wins."""
    cols = target.columns
    first = first_per_key(batch.select(*cols, order.alias("_ord")), keys, F.col("_ord")).drop("_ord")
    new = first.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*cols))


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    order: Column,
) -> DataFrame:
    """On conflict update only ``update`` columns (last batch row wins); the
    other columns keep their first value (stored row, else first batch row)."""
    cols = target.columns
    kept = [c for c in cols if c not in keys and c not in update]
    both = _tagged(target, batch, cols, order)
    aggs = []
    if kept:
        aggs.append(F.min_by(F.struct(*kept), F.col("_o")).alias("_k"))
    aggs.append(F.max_by(F.struct(*update), F.col("_o")).alias("_u"))
    merged = both.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"_k.{c}").alias(c) for c in kept] + [
        F.col(f"_u.{c}").alias(c) for c in update
    ]
    return merged.select(*out).select(*cols)


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Last write wins per key: the last batch row by ``order``, else the stored row."""
    cols = target.columns
    values = [c for c in cols if c not in keys]
    merged = _tagged(target, batch, cols, order).groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("_o")).alias("_v")
    )
    return merged.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*cols)
