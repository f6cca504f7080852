"""Data-quality reports over the raw inputs and the incremental star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.text import simple_lower
from playmart.functions.time import utc_date
from playmart.operators.checks import load_counts as _load_counts
from playmart.operators.filters import event_hashes, filter_plays, nonempty_user
from playmart.operators.graph import connected_components, group_edges
from playmart.operators.matching import match_plays_left
from playmart.plans import incremental, inputs, lake, warehouse


def log_profile_from(log: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings and exact distinct values.

    Each column is scanned alone and counted by value first, so a common value
    is combined before the shuffle and no row is copied once per column.
    """

    def profile(name: str) -> DataFrame:
        by_value = log.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
        text = isinstance(log.schema[name].dataType, T.StringType)
        return by_value.agg(
            F.lit(name).alias("column_name"),
            rows(F.lit(True)).alias("rows"),
            rows(F.col("value").isNull()).alias("nulls"),
            rows(F.col("value") == "" if text else F.lit(False)).alias("empties"),
            F.count("value").alias("distinct_values"),
        )

    return reduce(DataFrame.unionByName, map(profile, log.columns))


def replayed_events_from(log: DataFrame) -> DataFrame:
    groups = log.groupBy("sessionId", "itemInSession", "ts", *event_hashes()).agg(
        F.min("ingest_seq").alias("first_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )
    return groups.where(F.col("copies") > 1).select("first_seq", "copies", "files", "sessionId", "itemInSession", "ts")


def late_events_from(log: DataFrame) -> DataFrame:
    file_day = F.try_to_date(F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2}-\d{2})", 1))
    lateness = F.datediff(file_day, utc_date("ts"))
    return (
        log.select("source_file", lateness.alias("days_late"))
        .where(F.col("days_late") >= 1)
        .groupBy("source_file", "days_late")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def song_conflicts_from(records: DataFrame) -> DataFrame:
    songs = (
        records.where(F.col("song_id").isNotNull())
        .groupBy(F.col("song_id").alias("id"))
        .agg(
            F.count_distinct(F.struct("title", "artist_id", "year", "duration")).alias("variants"),
            F.count(F.lit(1)).alias("records"),
        )
        .select(F.lit("song").alias("kind"), "id", "variants", "records")
    )
    artists = (
        records.where(F.col("artist_id").isNotNull())
        .groupBy(F.col("artist_id").alias("id"))
        .agg(
            F.count_distinct(
                F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
            ).alias("variants"),
            F.count(F.lit(1)).alias("records"),
        )
        .select(F.lit("artist").alias("kind"), "id", "variants", "records")
    )
    return songs.unionByName(artists).where(F.col("variants") > 1)


def namesake_artists_from(records: DataFrame) -> DataFrame:
    named = records.where(F.col("artist_name").isNotNull() & F.col("artist_id").isNotNull())
    return (
        named.groupBy("artist_name")
        .agg(F.count_distinct("artist_id").alias("artist_ids"), F.count(F.lit(1)).alias("records"))
        .where(F.col("artist_ids") >= 2)
    )


def duplicate_recordings_from(records: DataFrame) -> DataFrame:
    rec = ["title", "artist_id", "duration"]
    ids = (
        records.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()
                      & F.col("artist_id").isNotNull() & F.col("duration").isNotNull())
        .select("song_id", *rec)
        .distinct()
    )
    groups = (
        ids.groupBy(*rec)
        .agg(F.count(F.lit(1)).alias("_ids"), F.min("song_id").alias("canonical_id"))
        .where(F.col("_ids") >= 2)
    )
    return ids.join(groups, rec).select("song_id", "canonical_id", *rec)


def artist_identity_groups_from(records: DataFrame) -> DataFrame:
    """Connected components of artist ids linked by a shared name or song id."""
    nodes = records.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id")).distinct()
    edges = group_edges(records, "artist_id", "artist_name").unionByName(
        group_edges(records, "artist_id", "song_id")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist_id"), F.col("label").alias("group_id"), "group_size"
    )


def star_orphans_from(star: dict[str, DataFrame]) -> DataFrame:
    fact = star["songplays"]
    parts = []
    for kind, col, dim in (("user", "user_id", "users"), ("song", "song_id", "songs"), ("artist", "artist_id", "artists")):
        keys = star[dim].select(F.col(col).alias("_k")).distinct().withColumn("_found", F.lit(True))
        joined = fact.select(col).join(keys, F.col(col) == F.col("_k"), "left")
        parts.append(
            joined.agg(
                F.count_if(F.col(col).isNotNull() & F.col("_found").isNull()).alias("orphans"),
                F.count_if(F.col(col).isNull()).alias("nulls"),
            ).select(F.lit(kind).alias("kind"), "orphans", "nulls")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _normal(c):
    """Text compared without surrounding spaces and letter case."""
    return simple_lower(F.trim(c))


def repair_song_matches_from(log: DataFrame, records: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Second, tolerant match for plays that miss the records exactly:
    same title and artist after trimming spaces and lower-casing, and a
    duration within ``tolerance`` seconds; the closest candidate wins."""
    song = ["song", "artist", "length"]
    exact = records.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")
    ).dropna().distinct()
    misses = filter_plays(log).select("ingest_seq", *song).join(exact, song, "left_anti")

    # Each recording is looked up once, however often it was played or delivered,
    # and only among records whose duration falls in its or a neighbouring bucket.
    bucket = lambda seconds: F.floor(seconds / (2 * tolerance))
    cands = records.select(
        _normal(F.col("title")).alias("_t"), _normal(F.col("artist_name")).alias("_a"),
        "duration", "song_id", "artist_id",
    ).dropna(subset=["_t", "_a", "duration"]).distinct().withColumn(
        "_b", F.explode(F.array(*(bucket(F.col("duration")) + step for step in (-1, 0, 1))))
    )
    probe = misses.select(*song).dropna().distinct().select(
        *song, _normal(F.col("song")).alias("_t"), _normal(F.col("artist")).alias("_a"), bucket(F.col("length")).alias("_b")
    )
    gap = F.abs(F.col("duration") - F.col("length"))
    found = (
        probe.join(cands, ["_t", "_a", "_b"]).withColumn("gap", gap).where(F.col("gap") <= F.lit(tolerance))
        .groupBy(*song).agg(F.min(F.struct("gap", "song_id", "artist_id")).alias("_b"))
    )
    best = misses.join(found, song)
    return best.select("ingest_seq", "_b.song_id", "_b.artist_id", "_b.gap")


def star_reconciliation_from(log: DataFrame, records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per session: its plays, and its rows in the fact of each star.

    The facts are counted before they are built: no ids are given, and the
    lake's repeated rows are summed instead of being expanded.
    """
    session = F.col("sessionId").alias("session_id")
    listener = F.coalesce(nonempty_user(), F.lit(False))
    plays = match_plays_left(filter_plays(log), catalogue).groupBy(session).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(listener).alias("incremental_rows"),
        F.count_if(listener & F.col("song_id").isNotNull()).alias("matched_rows"),
    )
    warehouse_rows = warehouse.matched_plays_from(
        warehouse.staged_events_from(log), warehouse.staged_songs_from(records)
    ).groupBy("session_id").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    lake_rows = lake.matched_plays_from(
        log, lake.lake_songs_from(records), lake.lake_artists_from(records), lake.lake_time_from(log)
    ).groupBy("session_id").agg(F.sum("copies").alias("lake_rows"))
    return (
        plays.join(warehouse_rows, "session_id", "left").join(lake_rows, "session_id", "left")
        .fillna(0, ["warehouse_rows", "lake_rows"])
    )


def catalogue_growth_from(loads: DataFrame, records: DataFrame) -> DataFrame:
    """Per load run: its files, the song and artist ids no earlier run had, and
    how many ids are known after it."""
    first_load = loads.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    loaded = records.select("source_file", "song_id", "artist_id").join(first_load, "source_file")
    out = loads.groupBy("loaded_at").agg(F.count_distinct("source_file").alias("files"))
    for key, new in (("song_id", "new_songs"), ("artist_id", "new_artists")):
        first_seen = loaded.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("loaded_at").alias("loaded_at"))
        out = out.join(first_seen.groupBy("loaded_at").agg(F.count(F.lit(1)).alias(new)), "loaded_at", "left")
    # One row per load run, so a single running sum is enough.
    so_far = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.fillna(0, ["new_songs", "new_artists"]).select(
        "loaded_at", "files", "new_songs", "new_artists",
        F.sum("new_songs").over(so_far).alias("songs"), F.sum("new_artists").over(so_far).alias("artists"),
    )


# ---- jobs -------------------------------------------------------------------

def log_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, empty strings and distinct values of each log column."""
    return log_profile_from(inputs.listen_log(spark, root))


def replayed_events(spark: SparkSession, root: str) -> DataFrame:
    """Groups of log records delivered more than once."""
    return replayed_events_from(inputs.listen_log(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Log records filed after their event date, per file and days late."""
    return late_events_from(inputs.listen_log(spark, root))


def song_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song and artist ids whose records disagree."""
    return song_conflicts_from(inputs.song_records(spark, root))


def namesake_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist names carried by more than one artist id."""
    return namesake_artists_from(inputs.song_records(spark, root))


def duplicate_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Song ids sharing one recording (title, artist id, duration)."""
    return duplicate_recordings_from(inputs.song_records(spark, root))


def artist_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids grouped transitively through shared names or song ids."""
    return artist_identity_groups_from(inputs.song_records(spark, root))


def repair_song_matches(spark: SparkSession, root: str) -> DataFrame:
    """A tolerant second match for plays that miss the song records exactly."""
    return repair_song_matches_from(inputs.listen_log(spark, root), inputs.song_records(spark, root))


def _incremental_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    songs = incremental.incremental_songs(spark, root)
    artists = incremental.incremental_artists(spark, root)
    log = inputs.listen_log(spark, root)
    return {
        "songs": songs,
        "artists": artists,
        "users": incremental.incremental_users_from(log, inputs.prior(spark, root, "users")),
        "songplays": incremental.matched_plays_from(log, songs, artists),
    }


def star_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the incremental star whose user, song or artist is missing."""
    return star_orphans_from(_incremental_star(spark, root))


def song_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Plays by release decade of the matched song (NULL for unmatched plays)."""
    star = _incremental_star(spark, root)
    fact = star["songplays"].select("song_id")
    songs = star["songs"].select("song_id", "year")
    joined = fact.join(songs, "song_id", "left")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return joined.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song_id").alias("songs")
    )


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files, records and kept records per raw input."""
    records = inputs.song_records(spark, root)
    firsts = incremental.first_record_per_file_from(records).select("ingest_seq").withColumn("_first", F.lit(True))
    rec = records.join(firsts, "ingest_seq", "left")
    return _load_counts(
        spark,
        {
            "song_records": (rec, F.col("_first").isNotNull()),
            "listen_log": (inputs.listen_log(spark, root), F.col("page") == F.lit("NextSong")),
            "event_csv_rows": (
                inputs.csv_rows(spark, root),
                F.col("artist").isNotNull() & (F.col("artist") != F.lit("")),
            ),
        },
    )


def star_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the incremental, warehouse and lake facts per session, beside its plays."""
    return star_reconciliation_from(
        inputs.listen_log(spark, root), inputs.song_records(spark, root), incremental.song_catalogue(spark, root)
    )


def catalogue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Songs and artists that each load run of song files brought first."""
    return catalogue_growth_from(inputs.song_loads(spark, root), inputs.song_records(spark, root))
