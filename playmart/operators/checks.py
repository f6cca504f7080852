"""Constraint checks that run before a load writes anything."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """A required column holds NULLs, or a key repeats where it must not."""


def null_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count, failed.

    A single aggregation pass counts every column; the one-row result is
    unpivoted into rows.
    """
    agg = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
    ).withColumn("failed", F.col("null_count") > 0)


def required_null_report(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Null counts of required columns over several tables."""
    parts = [null_counts(df, cols, name) for name, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_not_null(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Fail when a required column holds a NULL; the report is a few rows."""
    failed = required_null_report(tables).where("failed").collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name}={r.null_count}" for r in failed)
        raise ConstraintError(f"NULL in required columns: {detail}")


def key_report(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Key values held by more than one row, plus one row for NULL keys.

    Returns table_name, the key columns and ``rows``.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.max(null_key).alias("_null"))
    repeated = counted.where(~F.col("_null") & (F.col("rows") > 1)).drop("_null")
    nulls = (
        counted.where(F.col("_null"))
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows").isNotNull())
        .select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys], "rows")
    )
    return repeated.unionByName(nulls).select(F.lit(table_name).alias("table_name"), *keys, "rows")


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Fail when a key repeats or is NULL (enforced primary key)."""
    bad = key_report(df, keys, table_name).limit(5).collect()
    if bad:
        raise ConstraintError(f"key {tuple(keys)} of {table_name} not unique or NULL: {bad}")


def load_counts(spark: SparkSession, inputs: Mapping[str, tuple[DataFrame, object]]) -> DataFrame:
    """Files found, records read and records kept per input.

    ``inputs`` maps a source name to (rows with ``source_file``, kept
    condition as a Column).  Each input is one aggregation pass.
    """
    parts = []
    for name, (df, kept) in inputs.items():
        parts.append(
            df.agg(
                F.count_distinct("source_file").alias("files"),
                F.count(F.lit(1)).alias("records"),
                F.count_if(kept).alias("kept"),
            ).select(F.lit(name).alias("source"), "files", "records", "kept")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
