"""Readers for the stored input tables (one Parquet table per input).

All readers take the folder that holds the tables as an argument and apply
the explicit schema of :mod:`playmart.schemas`, so column pruning and filter
pushdown reach the Parquet scan and no pass is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def stored_order() -> Column:
    """Position of a row in stored order: (Parquet file, row index in file).

    ``_metadata.row_index`` is the row's index inside its Parquet file, so the
    value does not depend on how the scan is split into tasks.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw event CSV rows with an ``_order`` column: file, then stored position."""
    df = read_table(spark, root, "event_csv_rows")
    return df.withColumn("_order", F.struct(F.col("source_file"), stored_order().alias("pos")))
