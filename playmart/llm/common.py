"""Text expressions and working tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import fresh_path

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rows of a narrow table that may be sent whole to every executor (some tens of MB).
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def labels(spark: SparkSession, tables: str) -> DataFrame:
    """The labels table of a folder of tables."""
    return spark.read.parquet(f"{tables}/labels.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then read a table that outlives lost executors, instead of
    computing its rows again.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow table for broadcast if it has at most ``rows`` rows;
    a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it
    inside a higher-order function."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def text_key(text: Column) -> Column:
    """A hash that tells apart the texts of rows that repeat a doc_id."""
    return F.xxhash64(text)


def join_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``found`` (doc_id, text_key, ...) to the documents it speaks of.

    The document is in the struct column ``row``, so that no column of ``docs``
    can clash with one of ``found``.
    """
    found = found.withColumnsRenamed({"doc_id": "_found_id", "text_key": "_found_key"})
    same = F.col("row.doc_id").eqNullSafe(F.col("_found_id")) & (text_key(F.col("row.text")) == F.col("_found_key"))
    return docs.select(F.struct("*").alias("row")).join(found, same, how)
