"""Runs of equal values in per-key sequences (slowly changing periods).

A window over all rows of a key would put a hot key -- one listener with a
large share of the log -- into one task.  Runs are found in two passes
instead: first inside small (key, time bucket) groups, which keeps only the
rows where the value changes inside a bucket plus each bucket's first row;
then over those few rows per key, which are bounded by the number of buckets
in the time span, not by the key's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_starts(
    df: DataFrame,
    key: str,
    time_ms: str,
    tiebreak: str,
    value: str,
    bucket_ms: int = 60_000,
) -> DataFrame:
    """Rows that start a run of equal ``value`` per ``key``, ordered by
    (``time_ms``, ``tiebreak``), with the start of the next run.

    Returns key, value, ``start_ms``, ``start_tiebreak``, ``next_start_ms``
    (NULL for the key's last run), ``is_current`` and ``prev_<value>``,
    the value of the previous run (NULL for the key's first run).  ``value`` must not be
    NULL.
    """
    order = [F.col(time_ms), F.col(tiebreak)]
    bucketed = df.select(key, time_ms, tiebreak, value).withColumn(
        "_bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms))
    )
    w1 = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = bucketed.withColumn("_prev", F.lag(value).over(w1)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(value))
    )
    w2 = Window.partitionBy(key).orderBy(*order)
    starts = local.withColumn("_prev", F.lag(value).over(w2)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(value))
    )
    w3 = Window.partitionBy(key).orderBy(*order)
    return starts.select(
        key,
        value,
        F.col("_prev").alias(f"prev_{value}"),
        F.col(time_ms).alias("start_ms"),
        F.col(tiebreak).alias("start_tiebreak"),
        F.lead(time_ms).over(w3).alias("next_start_ms"),
        F.lead(tiebreak).over(w3).isNull().alias("is_current"),
    )
