"""The incremental star: songs and artists merged insert-or-ignore, users
upserted (names as first seen, level as last loaded), one calendar row and
one numbered fact row per play, matched to the catalogue where possible.

Songs are merged before any log row, so plays match songs from the same run.
A load checks the required columns of all five tables before it writes, and
publishes them together, so a failed check changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.time import calendar_parts, time_of_day, utc_date, weekday_monday0
from playmart.operators.checks import require_not_null, require_unique
from playmart.operators.filters import filter_not_null, filter_plays, nonempty_user
from playmart.operators.ids import sequential_id
from playmart.operators.matching import join_song_artist, match_plays_left
from playmart.operators.merge import insert_ignore, upsert_columns
from playmart.plans import inputs
from playmart.schemas import INCREMENTAL_STAR
from playmart.session import ensure_checkpoint_dir, fresh_path, register_views, run_concurrently
from playmart.sources.store import TableSet
from playmart.sources.writers import reset_tables

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]


def first_record_per_file_from(records: DataFrame) -> DataFrame:
    """The record with the lowest ``ingest_seq`` of each ``source_file``."""
    cols = records.columns
    rest = [c for c in cols if c != "ingest_seq"]
    return (
        records.groupBy("source_file")
        .agg(F.min(F.struct("ingest_seq", *[c for c in rest if c != "source_file"])).alias("_r"))
        .select("source_file", "_r.*")
        .select(*cols)
    )


def incremental_songs_from(records: DataFrame, stored: DataFrame) -> DataFrame:
    loaded = filter_not_null(first_record_per_file_from(records), SONG_COLUMNS)
    batch = loaded.select(*SONG_COLUMNS[:3], F.col("year").cast("int").alias("year"), "duration", "ingest_seq")
    target = stored.select(*SONG_COLUMNS[:3], F.col("year").cast("int").alias("year"), "duration")
    return insert_ignore(target, batch, ["song_id"], F.col("ingest_seq"))


def incremental_artists_from(records: DataFrame, stored: DataFrame) -> DataFrame:
    loaded = filter_not_null(first_record_per_file_from(records), ["artist_id", "artist_name"])
    batch = loaded.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "ingest_seq",
    )
    return insert_ignore(stored.select(*ARTIST_COLUMNS), batch, ["artist_id"], F.col("ingest_seq"))


def _listener_plays(log: DataFrame) -> DataFrame:
    return filter_plays(log).where(nonempty_user())


def incremental_users_from(log: DataFrame, stored: DataFrame) -> DataFrame:
    plays = filter_not_null(_listener_plays(log), ["firstName", "lastName", "gender", "level"])
    batch = plays.select(
        inputs.user_number().alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ingest_seq",
    )
    return upsert_columns(stored.select(*USER_COLUMNS), batch, ["user_id"], ["level"], F.col("ingest_seq"))


def incremental_time_from(log: DataFrame) -> DataFrame:
    plays = filter_plays(log).where(F.col("ts").isNotNull())
    parts = calendar_parts("ts")
    return plays.select(
        time_of_day("ts").alias("start_time"),
        *[parts[c].alias(c) for c in ("hour", "day", "week", "month", "year")],
        weekday_monday0(utc_date("ts")).alias("weekday"),
    )


def matched_plays_from(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The fact's rows before they are numbered."""
    matched = match_plays_left(_listener_plays(log), join_song_artist(songs, artists))
    return matched.select(
        "ingest_seq",
        time_of_day("ts").alias("start_time"),
        inputs.user_number().alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def incremental_songplays_from(
    log: DataFrame, songs: DataFrame, artists: DataFrame, start: int = 1
) -> DataFrame:
    rows = matched_plays_from(log, songs, artists)
    return sequential_id(rows, ["ingest_seq"], start, "songplay_id").select(*SONGPLAY_COLUMNS)


def play_match_report_from(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    matched = match_plays_left(filter_plays(log), join_song_artist(songs, artists))
    return matched.select("ingest_seq", "candidates", "song_id")


STAR_TABLES = ("songs", "artists", "users", "time", "songplays")

#: Tables that a load only adds rows to.
GROWING = ("time", "songplays", "loaded_files")


def write_star(
    records: DataFrame,
    log: DataFrame,
    stored: dict[str, DataFrame],
    target: TableSet,
    next_songplay_id: int = 1,
) -> str:
    """Merge song records, then log records, into stored star tables and publish them.

    The dimensions are written whole; of calendar, facts and the names of the
    loaded log files only the new rows are, beside what ``target`` already
    holds.  NULLs in required columns fail the load before it writes a file;
    keys that the stored dimensions repeat, while its files are still invisible
    to readers.  The file names become visible together with the rows they brought.
    """
    check_inputs(log, stored)
    version, folder = target.begin()

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return target.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    songs, artists, users = run_concurrently([
        lambda: written("songs", incremental_songs_from(records, stored["songs"])),
        lambda: written("artists", incremental_artists_from(records, stored["artists"])),
        lambda: written("users", incremental_users_from(log, stored["users"])),
    ])
    run_concurrently([
        lambda: written("time", incremental_time_from(log)),
        lambda: written("songplays", incremental_songplays_from(log, songs, artists, next_songplay_id)),
        lambda: written("loaded_files", log.select("source_file").distinct()),
    ])
    for name, df, key in (("songs", songs, "song_id"), ("artists", artists, "artist_id"), ("users", users, "user_id")):
        require_unique(df, [key], name)
    target.commit(version, {name: [*target.folders(name), f"{folder}/{name}"] for name in GROWING})
    return version


def check_inputs(log: DataFrame, stored: dict[str, DataFrame]) -> None:
    """Fail when a load would put a NULL in a required column.

    Records and plays without a value that songs, artists, users or calendar
    require are passed over, so only the stored dimensions and the facts' own
    columns can bring one.
    """
    plays = _listener_plays(log).select(
        F.col("ts").alias("start_time"), inputs.user_number().alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), F.col("userAgent").alias("user_agent"),
    )
    checked = {name: (df, INCREMENTAL_STAR[name].required) for name, df in stored.items()}
    require_not_null(checked | {"songplays": (plays, plays.columns)})


def reset_star(spark: SparkSession, database: str) -> DataFrame:
    """Drop the star's tables in ``database`` and create them anew, empty and typed;
    SQL then finds them by name.  See :func:`playmart.sources.writers.reset_tables`."""
    report = reset_tables(spark, database, {name: INCREMENTAL_STAR[name] for name in STAR_TABLES})
    register_views({name: spark.table(f"`{database}`.`{name}`") for name in STAR_TABLES})
    return report


def empty_stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Stored dimensions from the given prior tables."""
    return {
        "songs": inputs.prior(spark, root, "songs"),
        "artists": inputs.prior(spark, root, "artists"),
        "users": inputs.prior(spark, root, "users"),
    }


def table_counts(target: TableSet, names) -> DataFrame:
    spark = target.spark
    parts = [
        target.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs -------------------------------------------------------------------

def first_record_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Keep only the first record of each song file."""
    return first_record_per_file_from(inputs.song_records(spark, root))


def incremental_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension after merging the first record of each song file into the stored songs."""
    return incremental_songs_from(inputs.song_records(spark, root), inputs.prior(spark, root, "songs"))


def incremental_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists dimension after merging the first record of each song file into the stored artists."""
    return incremental_artists_from(inputs.song_records(spark, root), inputs.prior(spark, root, "artists"))


def incremental_users(spark: SparkSession, root: str) -> DataFrame:
    """Users dimension after merging plays: names as first seen, level as last loaded."""
    return incremental_users_from(inputs.listen_log(spark, root), inputs.prior(spark, root, "users"))


def incremental_time(spark: SparkSession, root: str) -> DataFrame:
    """One calendar row per play, time of day as text, Monday as weekday 0."""
    return incremental_time_from(inputs.listen_log(spark, root))


def song_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each song of the merged songs dimension with its artist's name."""
    return join_song_artist(incremental_songs(spark, root), incremental_artists(spark, root))


def incremental_songplays(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Every listener play numbered in load order, matched to the catalogue where possible."""
    return incremental_songplays_from(
        inputs.listen_log(spark, root), incremental_songs(spark, root), incremental_artists(spark, root), start
    )


def find_song(
    spark: SparkSession,
    root: str,
    title: str | None = "Velvet Lantern (Radio Edit)",
    artist_name: str | None = "The Hollow Orbit",
    duration: float | None = 215.74322,
) -> DataFrame:
    """Song and artist ids of every catalogue row equal to the three values."""
    records, songs = inputs.song_records(spark, root), inputs.prior(spark, root, "songs")
    # A song's title can come from any of its records, so all rows of the song
    # ids that ever had this title are merged, and no others.
    titled = records.select("song_id", "title").union(songs.select("song_id", "title")).where(F.col("title") == F.lit(title))
    firsts = first_record_per_file_from(records)
    merged = incremental_songs_from(
        firsts.join(titled.select("song_id").distinct(), "song_id", "left_semi"),
        songs.join(titled.select("song_id").distinct(), "song_id", "left_semi"),
    )
    owners = merged.select("artist_id").distinct()
    artists = incremental_artists_from(
        firsts.join(owners, "artist_id", "left_semi"), inputs.prior(spark, root, "artists").join(owners, "artist_id", "left_semi")
    )
    cat = join_song_artist(merged, artists)
    cond = (
        (F.col("title") == F.lit(title).cast("string"))
        & (F.col("artist_name") == F.lit(artist_name).cast("string"))
        & (F.col("duration") == F.lit(duration).cast("double"))
    )
    return cat.where(cond).select("song_id", "artist_id")


def play_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Per play: how many catalogue rows match it and the chosen song_id."""
    return play_match_report_from(
        inputs.listen_log(spark, root), incremental_songs(spark, root), incremental_artists(spark, root)
    )


def incremental_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge all song records, then the whole log, into the stored star and
    publish the five tables; returns the row count of each written table."""
    store = TableSet(spark, target or fresh_path(spark, "incremental-star"))
    write_star(inputs.song_records(spark, root), inputs.listen_log(spark, root), empty_stored(spark, root), store)
    register_views({name: store.read(name) for name in STAR_TABLES})
    return table_counts(store, STAR_TABLES)


def resume_load(
    spark: SparkSession,
    root: str,
    manifest_path: str,
    star_root: str,
) -> DataFrame:
    """One run of a restartable incremental load.

    Loads the log files that the manifest at ``manifest_path`` does not mark
    ``done`` into the star at ``star_root`` (starting from the given prior
    dimensions on the first run), publishes the star, then appends a
    ``done`` row per loaded file.  Returns per log file whether it was
    loaded and its row count.  A run with nothing to load writes nothing.
    """
    log = inputs.listen_log(spark, root)
    store = TableSet(spark, star_root)
    done = spark.read.parquet(manifest_path).where(F.col("status") == "done").select("source_file")
    if store.exists():  # also what a run loaded that ended before it wrote to the manifest
        done = done.union(store.read("loaded_files"))
    files = log.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    ensure_checkpoint_dir(spark)
    # Fixed before the manifest changes: a checkpoint is never recomputed.
    status = files.join(done.distinct().withColumn("_done", F.lit(True)), "source_file", "left").select(
        "source_file", F.col("_done").isNull().alias("loaded"), "rows"
    ).checkpoint(eager=True)
    to_load = status.where("loaded").select("source_file")
    if to_load.limit(1).count() == 0:
        return status
    stored, next_id = empty_stored(spark, root), 1
    if store.exists():
        stored = {n: store.read(n) for n in ("songs", "artists", "users")}
        next_id = (store.read("songplays").agg(F.max("songplay_id").alias("m")).first()["m"] or 0) + 1
    write_star(inputs.song_records(spark, root), log.join(to_load, "source_file", "left_semi"), stored, store, next_id)
    to_load.select(
        "source_file", F.lit("done").alias("status"), F.current_timestamp().alias("loaded_at")
    ).write.mode("append").parquet(manifest_path)
    return status


def incremental_restart(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Resume an interrupted load from the stored manifest; see :func:`resume_load`.

    The stored manifest is copied into a working folder first, so the input
    folder is never written.
    """
    base = work or fresh_path(spark, "incremental-restart")
    manifest_path = f"{base}/load_manifest"
    inputs.load_manifest(spark, root).write.mode("errorifexists").parquet(manifest_path)
    result = resume_load(spark, root, manifest_path, f"{base}/star")
    return result.select("source_file", "loaded", "rows")
