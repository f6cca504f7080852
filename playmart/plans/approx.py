"""Cheap estimates and samples of the log: sketches instead of exact passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import utc_date
from playmart.operators.filters import filter_plays, nonempty_user
from playmart.operators.sketches import heavy_hitters, sample_by_key
from playmart.plans import inputs


def approx_daily_listeners_from(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct listeners per UTC day and over the whole span
    (``rsd`` 1% keeps every estimate well inside 5%)."""
    active = log.where(nonempty_user() & F.col("ts").isNotNull()).select("userId", utc_date("ts").alias("day"))
    return active.rollup("day").agg(F.approx_count_distinct("userId", rsd).cast("double").alias("listeners"))


def approx_length_quantiles_from(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of played length per level, rank
    error at most 1/``accuracy`` of the count (0.01% by default)."""
    plays = filter_plays(log).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q")).select(
        "level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_heavy_songs_from(log: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    plays = filter_plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    found = heavy_hitters(plays, ["song", "artist"], support, error)
    return found.select("song", "artist", F.col("estimate").alias("plays_estimate"))


def sample_sessions_from(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return sample_by_key(log, "sessionId", fraction, seed).select("ingest_seq", "sessionId", "ts", "page", "userId")


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per UTC day and over the whole span (HyperLogLog)."""
    return approx_daily_listeners_from(inputs.listen_log(spark, root))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of played length per level."""
    return approx_length_quantiles_from(inputs.listen_log(spark, root))


def approx_heavy_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs with at least 0.1% of all plays, found with bounded-memory summaries."""
    return approx_heavy_songs_from(inputs.listen_log(spark, root))


def sample_sessions(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every log row of a reproducible hash-chosen sample of sessions."""
    return sample_sessions_from(inputs.listen_log(spark, root), fraction, seed)
