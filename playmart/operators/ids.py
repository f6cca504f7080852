"""Surrogate keys: dense sequential ids and unique sparse ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def unique_id(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique, sparse 64-bit id per row (no shuffle, no ordering)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def sequential_id(
    df: DataFrame,
    order: Sequence[str],
    start: int = 1,
    name: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a global sort task.

    Rows are range-partitioned on ``order`` and sorted inside each range; the
    position inside a range comes from the per-task record counter.  The
    ranges are written once (a reliable checkpoint, so every later use sees
    the same split), their sizes are counted, and a running sum over that
    one-row-per-range table gives each range's offset.  Only the range table,
    a few numbers per task, is joined by broadcast; no task ever holds more
    than its own range.  ``order`` must identify rows uniquely for the ids to
    be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = [F.col(c) for c in order]
    # Without an explicit count, adaptive execution merges neighbouring
    # ranges to a measured size; merged ranges stay in order.
    split = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged = (
        split
        .sortWithinPartitions(*cols)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.col("_range").cast("long") * F.lit(1 << 33),
        )
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.lit(start) + F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )


def offset_ids(df: DataFrame, name: str, after: int) -> DataFrame:
    """Unique ids continuing after ``after`` (an append to a table with ids)."""
    return df.withColumn(name, F.lit(after + 1) + F.monotonically_increasing_id())
