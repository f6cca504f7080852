"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    alignment,
    exact_duplicates,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    phrases,
    quality_rules,
    quality_score,
    repeated_lines,
    secrets,
    toxicity,
    whitening,
)
from playmart.llm.common import documents, held_out, labels
from playmart.llm.spans import span_columns


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, tables))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays for each text, and how many share it."""
    return exact_duplicates.exact_duplicate_groups(documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the training mix takes, in training order."""
    plan = mixing.mix_plan(documents(spark, tables))
    return (
        plan.withColumn("position", F.get("copies", F.lit(0))["position"])
        .orderBy("position", "doc_id")
        .select("doc_id", "size", "source_size", "target", "taken", "position")
    )


def common_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    cleaned = repeated_lines.drop_common_lines(documents(spark, tables))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.judge(documents(spark, tables), labels(spark, tables)).drop("text_key")


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, tables)
    model = toxicity.learn_toxicity(docs, labels(spark, tables))
    return _scored(docs, toxicity.toxicity(F.col("text"), model), 0.7)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = documents(spark, tables)
    model = quality_score.learn_quality(docs, labels(spark, tables))
    return _scored(docs, quality_score.quality(F.col("text"), model), 0.5)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(documents(spark, tables))
    return found.select("doc_id", *span_columns(personal_data.KINDS))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secrets.find_secrets(documents(spark, tables))
    return found.select("doc_id", *span_columns(secrets.KINDS))


def packed_sequences(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """The pieces of documents in each training sequence of up to 2,048 tokens.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    return packing.pack_documents(documents(spark, tables), vocabulary or default_vocabulary())


def default_vocabulary(file: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in each document.

    Reads byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    return alignment.aligned_tokens(documents(spark, tables), default_vocabulary(), default_vocabulary("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """A fingerprint of each document that shows how much text two of them share."""
    return phrases.compared_with_next(documents(spark, tables))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings' coordinates on 32 uncorrelated components of equal variance."""
    return whitening.whitened(spark.read.parquet(f"{tables}/embeddings.parquet"))
