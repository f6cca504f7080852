"""Matching plays to the song catalogue.

Every join here is an equi-join on exact values; NULL never matches.  No side
is forced to broadcast: the catalogue grows with the data, so the choice is
left to adaptive execution, which broadcasts a side only after measuring its
shuffle output under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
otherwise keeps the sort-merge join (splitting a hot song's partition with
the skew-join rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_song_artist(songs: DataFrame, artists: DataFrame, name_col: str = "name") -> DataFrame:
    """Inner join of songs and artists on artist_id: the lookup catalogue."""
    return songs.join(
        artists.select("artist_id", F.col(name_col).alias("artist_name")), "artist_id"
    ).select("song_id", "title", "artist_id", "artist_name", "duration")


def catalogue_matches(catalogue: DataFrame) -> DataFrame:
    """Catalogue reduced to one row per match key (title, artist_name,
    duration): the lowest song_id, its artist_id and the candidate count."""
    return (
        catalogue.where(
            F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
        )
        .groupBy("title", "artist_name", "duration")
        .agg(
            F.min(F.struct("song_id", "artist_id")).alias("_best"),
            F.count(F.lit(1)).alias("candidates"),
        )
        .select(
            "title", "artist_name", "duration",
            F.col("_best.song_id").alias("song_id"),
            F.col("_best.artist_id").alias("artist_id"),
            "candidates",
        )
    )


def match_plays_left(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Exactly one row per play: the matching catalogue row with the lowest
    song_id, or NULL ids (and 0 candidates) on a miss."""
    m = catalogue_matches(catalogue)
    joined = plays.join(
        m,
        (plays["song"] == m["title"]) & (plays["artist"] == m["artist_name"]) & (plays["length"] == m["duration"]),
        "left",
    )
    return joined.drop("title", "artist_name", "duration").withColumn(
        "candidates", F.coalesce(F.col("candidates"), F.lit(0)).cast("long")
    )


def match_plays_strict(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Every (play, song record) pair equal on artist name, title and duration,
    keeping pairs whose song and artist ids are set."""
    s = songs.select(
        F.col("artist_name").alias("_artist_name"),
        F.col("title").alias("_title"),
        F.col("duration").alias("_duration"),
        "song_id",
        "artist_id",
    ).where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    return plays.join(
        s,
        (plays["artist"] == s["_artist_name"]) & (plays["song"] == s["_title"]) & (plays["length"] == s["_duration"]),
        "inner",
    ).drop("_artist_name", "_title", "_duration")


def match_song_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join on title and duration, ignoring the artist."""
    s = songs.select("song_id", F.col("title").alias("_title"), F.col("duration").alias("_duration"))
    return plays.join(s, (plays["song"] == s["_title"]) & (plays["length"] == s["_duration"])).drop(
        "_title", "_duration"
    )


def match_artist_name(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Inner join on the artist name alone; namesakes multiply."""
    a = artists.select("artist_id", F.col("artist_name").alias("_artist_name"))
    return plays.join(a, plays["artist"] == a["_artist_name"]).drop("_artist_name")


def attach_calendar(plays: DataFrame, time: DataFrame) -> DataFrame:
    """USING join on start_time that adds year and month."""
    return plays.join(time.select("start_time", "year", "month"), ["start_time"])
