"""Turn raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables), ``docs`` being what the stage
before it kept and ``tables`` the folder of input tables.  All stages but the
last return the columns of the documents table, whichever it has.

Missing and empty texts fail the quality rules and go in the first stage.  Rows
that repeat a doc_id are told apart by their texts; repeated rows go with the near
duplicates.  An empty table passes all stages and gives no sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.common import documents, labels, stored
from playmart.llm.jobs import default_vocabulary
from playmart.llm.mixing import mixed
from playmart.llm.near_duplicates import keep_one_per_group
from playmart.llm.packing import pack_documents
from playmart.llm.quality_rules import keep_good
from playmart.llm.repeated_lines import drop_common_lines


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    return keep_good(docs, labels(spark, tables))


def own_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the lines that ten or more documents share."""
    return drop_common_lines(docs).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in training order."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut and pack the documents into training sequences, numbered in the order ``docs`` was written in."""
    return pack_documents(docs, default_vocabulary(), in_order=True)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each),
    ("source mix", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before wrote."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
