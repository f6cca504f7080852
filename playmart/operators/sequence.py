"""The next row of a key's time-ordered sequence, without one task per key.

A window over all rows of a key sends a hot key to a single task.  Here the
window runs over (key, time bucket) groups; the last row of a bucket takes
its successor from a small table holding the first row of each (key,
bucket), where a per-key window sees one row per non-empty bucket -- a count
bounded by the time span, not by the key's number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: str,
    carry: Sequence[str] = (),
    bucket_ms: int = 3_600_000,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<c>`` for ``time_ms``, ``tiebreak`` and each ``carry`` column:
    the values of the following row of the same ``key`` in (time, tiebreak)
    order, NULL for the key's last row.  ``time_ms`` and ``tiebreak`` must
    not be NULL and should identify rows within a key.
    """
    cols = [time_ms, tiebreak, *carry]
    bucketed = df.withColumn("_bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms)))
    w = Window.partitionBy(key, "_bucket").orderBy(time_ms, tiebreak)
    local = bucketed.select(
        "*", *[F.lead(c).over(w).alias(f"_l_{c}") for c in cols]
    )
    firsts = bucketed.groupBy(key, "_bucket").agg(F.min(F.struct(*cols)).alias("_first"))
    following = firsts.select(
        key, "_bucket", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_follow")
    )
    joined = local.join(following, [key, "_bucket"])
    last_in_bucket = F.col(f"_l_{tiebreak}").isNull()
    out = joined
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}", F.when(last_in_bucket, F.col(f"_follow.{c}")).otherwise(F.col(f"_l_{c}"))
        )
    return out.drop("_bucket", "_follow", *[f"_l_{c}" for c in cols])


def with_previous(
    df: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: str,
    carry: Sequence[str] = (),
    bucket_ms: int = 3_600_000,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the values of the preceding
    row of the same key in (time, tiebreak) order.  ``time_ms`` and
    ``tiebreak`` must be numeric; the scan runs forward over their negation."""
    flipped = df.withColumn("_rt", -F.col(time_ms)).withColumn("_rk", -F.col(tiebreak))
    out = with_next(flipped, key, "_rt", "_rk", carry, bucket_ms, prefix="_p_")
    for c in carry:
        out = out.withColumnRenamed(f"_p_{c}", f"{prefix}{c}")
    return out.drop("_rt", "_rk", "_p__rt", "_p__rk")


def carry_forward_start(
    df: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: str,
    is_start: str,
    bucket_ms: int = 3_600_000,
    out: str = "segment_start",
) -> DataFrame:
    """For each row, the time of the latest row at or before it (same key, in
    (time, tiebreak) order) whose ``is_start`` flag is set.

    A segmented scan in two levels: a running maximum inside each (key,
    bucket), and for rows before a bucket's first start, the latest start
    of earlier buckets from a per-key window over one row per bucket.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms)))
    start_time = F.when(F.col(is_start), F.col(time_ms))
    w = (
        Window.partitionBy(key, "_bucket")
        .orderBy(time_ms, tiebreak)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = bucketed.withColumn("_local", F.max(start_time).over(w))
    per_bucket = bucketed.groupBy(key, "_bucket").agg(F.max(start_time).alias("_last"))
    carried = per_bucket.select(
        key,
        "_bucket",
        F.max("_last")
        .over(Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    return (
        local.join(carried, [key, "_bucket"])
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_before")))
        .drop("_bucket", "_local", "_before")
    )
