"""Jobs about who may use an account and who may see the log: accounts used more
than once at a time, and a copy of the log for outside analysts."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.filters import nonempty_user
from playmart.plans import inputs
from playmart.session import fresh_path

DAY_MS = 86_400_000


def overlaps(spans: DataFrame, key: str, block_ms: int = DAY_MS) -> DataFrame:
    """How many spans of a key are open together, and for how long.

    ``spans`` has ``key``, ``first_ms`` and ``last_ms``, both moments included.
    Returns one row per key: spans, peak (the highest number open at one moment),
    peak_ms (the first such moment) and shared_ms (the time with two or more open).

    Openings and closings are summed within blocks of time, and then over the
    blocks, so that a key with very many spans is spread over many tasks.
    """
    point = lambda at, opens, closes: F.struct(F.col(at).alias("at"), F.lit(opens).alias("opens"), F.lit(closes).alias("closes"))
    points = (
        spans.select(key, F.inline(F.array(point("first_ms", 1, 0), point("last_ms", 0, 1))))
        .groupBy(key, "at").agg(F.sum("opens").alias("opens"), F.sum("closes").alias("closes"))
        .withColumn("block", F.floor(F.col("at") / block_ms))
    )
    by_block = Window.partitionBy(key).orderBy("block")
    blocks = points.groupBy(key, "block").agg(F.sum(F.col("opens") - F.col("closes")).alias("net"), F.min("at").alias("first")).select(
        key, "block", (F.sum("net").over(by_block) - F.col("net")).alias("before"), F.lead("first").over(by_block).alias("next_first")
    )
    within = Window.partitionBy(key, "block").orderBy("at")
    # A span is still open at the moment it closes.
    after = F.col("before") + F.sum(F.col("opens") - F.col("closes")).over(within)
    steps = points.join(blocks, [key, "block"]).select(
        key, "at", "opens", after.alias("after"), (after + F.col("closes")).alias("open"),
        F.coalesce(F.lead("at").over(within), "next_first").alias("until"),
    )
    return steps.groupBy(key).agg(
        F.sum("opens").alias("spans"),
        F.max(F.struct("open", (-F.col("at")).alias("minus"))).alias("peak"),
        F.sum(F.when(F.col("after") >= 2, F.col("until") - F.col("at")).otherwise(0)).alias("shared_ms"),
    ).select(key, "spans", F.col("peak.open").alias("peak"), (-F.col("peak.minus")).alias("peak_ms"), "shared_ms")


def shared_accounts_from(log: DataFrame) -> DataFrame:
    sessions = (
        log.where(nonempty_user()).groupBy("userId", "sessionId")
        .agg(F.min("ts").alias("first_ms"), F.max("ts").alias("last_ms"))
        .withColumn("user_id", inputs.user_number())
    )
    return overlaps(sessions, "user_id").where("peak > 1").select(
        "user_id", F.col("spans").alias("sessions"), "peak", F.timestamp_millis("peak_ms").alias("peak_at"), "shared_ms"
    )


def shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Listeners whose sessions overlap: how many ran together, when first, and for how long."""
    return shared_accounts_from(inputs.listen_log(spark, root))


def pseudonym(value: Column, kind: str, secret: str) -> Column:
    """A keyed digest: the same for equal values, and not to be worked out without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\0{kind}\0"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{secret}\0"), inner), 256)


def published_log_from(log: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """The log without names: pseudonyms for listeners and sessions, and gender and
    region only where at least ``k`` listeners share both."""
    rows = log.withColumn("region", F.trim(F.substring_index("location", ",", -1)))
    listeners = rows.where(nonempty_user()).select("gender", "region", "userId").distinct()
    common = listeners.groupBy(F.col("gender").alias("_gender"), F.col("region").alias("_region")).count().where(F.col("count") >= k)
    shown = rows.join(common, F.col("gender").eqNullSafe(F.col("_gender")) & F.col("region").eqNullSafe(F.col("_region")), "left")
    only_common = lambda name: F.when(F.col("count").isNotNull(), F.col(name)).alias(name)
    return shown.select(
        "ingest_seq",
        F.when(nonempty_user(), pseudonym(F.col("userId"), "listener", secret)).alias("listener"),
        pseudonym(F.col("sessionId"), "session", secret).alias("session"),
        "ts", "page", "level", "song", "artist", "length", only_common("gender"), only_common("region"),
    )


def publish_log(spark: SparkSession, root: str, secret: str | None = None, k: int = 5, target: str | None = None) -> DataFrame:
    """Write a copy of the log for outside analysts that names no listener.

    With the same ``secret``, ids keep their pseudonyms in later copies.  Without
    one, a new one is drawn and forgotten.
    """
    path = target or fresh_path(spark, "published-log")
    copy = published_log_from(inputs.listen_log(spark, root), secret or secrets.token_hex(32), k)
    copy.write.mode("errorifexists").parquet(path)
    return spark.read.schema(copy.schema).parquet(path)
