"""Every version of each song's metadata, as load runs delivered it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.plans import inputs
from playmart.session import fresh_path
from playmart.sources.store import TableSet

VALUES = ["title", "artist_id", "year", "duration"]
HISTORY = "song_id string, title string, artist_id string, year long, duration double, valid_from timestamp, valid_to timestamp"


def deliveries(loads: DataFrame, records: DataFrame) -> DataFrame:
    """What each load run says of each song: its record with the highest load position."""
    runs = loads.select("source_file", "loaded_at").distinct()
    return (
        records.select("source_file", "ingest_seq", "song_id", *VALUES).join(runs, "source_file")
        .groupBy("song_id", "loaded_at").agg(F.max_by(F.struct(*VALUES), "ingest_seq").alias("_v"))
        .select("song_id", "_v.*", F.col("loaded_at").alias("valid_from"))
    )


def extend_history(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Add deliveries, none older than the history, to the versions kept so far.

    A version begins where a delivery differs from the one before it; songs that
    are not delivered keep their version.
    """
    latest = history.where("valid_to is null").select("song_id", *VALUES, "valid_from", F.lit(0).alias("_new"))
    points = latest.unionByName(delivered.withColumn("_new", F.lit(1))).withColumn("_v", F.struct(*VALUES))
    # A song has one row per load run here.
    in_time = Window.partitionBy("song_id").orderBy("valid_from", "_new")
    changed = points.withColumn("_last", F.lag("_v").over(in_time)).where(F.col("_last").isNull() | ~F.col("_v").eqNullSafe(F.col("_last")))
    versions = changed.withColumn("valid_to", F.lead("valid_from").over(in_time))
    return history.where("valid_to is not null").unionByName(versions.select(*history.columns))


def add_loads(store: TableSet, loads: DataFrame, records: DataFrame) -> DataFrame:
    """Bring the stored history up to date with more load runs; returns it as stored."""
    stored = store.read("song_history") if store.exists() else store.spark.createDataFrame([], HISTORY)
    store.publish({"song_history": extend_history(stored, deliveries(loads, records))})
    return store.read("song_history")


def catalogue_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store every version of each song's metadata, with the time it was valid."""
    store = TableSet(spark, target or fresh_path(spark, "song-history"))
    return add_loads(store, inputs.song_loads(spark, root), inputs.song_records(spark, root))
