"""Top-k with ties, without a single-task global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def top_k_with_ties(df: DataFrame, k: int, value: str, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most ``k``, where rank = 1 + the number of rows
    with a larger ``value``; ties at the edge are all kept.

    The k-th largest value is found with a bounded top-k (each task keeps k
    rows), rows at or above it are kept, and ranks come from a running count
    over the distinct values above the cut -- at most k of them, so the rank
    table is small by construction and is broadcast.  The input is
    checkpointed first, so its upstream plan runs once.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    # The input (one row per ranked item) is read twice: fix it once.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    cut = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    row = cut.agg(F.min(value).alias("m")).first()
    if row is None or row["m"] is None:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    kept = df.where(F.col(value) >= F.lit(row["m"]))
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = per_value.select(
        value,
        (
            F.lit(1)
            + F.coalesce(
                F.sum("_n").over(
                    Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        )
        .cast("int")
        .alias(rank_col),
    )
    return kept.join(F.broadcast(ranks), value)


def top_k_per_group(
    df: DataFrame, k: int, group: Sequence[str], value: str, rank_col: str = "rank"
) -> DataFrame:
    """Per group, rows with rank (1 + rows of the group with a larger value) at most k.

    ``rank() <= k`` lets Spark apply a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)
