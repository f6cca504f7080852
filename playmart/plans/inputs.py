"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.text import coerce
from playmart.sources.tables import read_csv_rows, read_table


def listen_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_log")


def song_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_records")


def csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw event CSV rows with ``_order`` (file, stored position)."""
    return read_csv_rows(spark, root)


def prior(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, f"prior_{name}")


def load_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_manifest")


def song_loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_loads")


def user_number(col: str = "userId") -> Column:
    """The listener id as a whole number; empty text is NULL, other text that
    is not a number fails the job."""
    return coerce(F.col(col), col, T.LongType(), empty_as_null=True)
