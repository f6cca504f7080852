"""The warehouse star: stage every record with fixed types, then fill the
star by set-based inserts that read staging only.

Dimensions are whole-row distinct (a key may repeat; keys are declared, not
enforced, and repeats are reported), time has one row per distinct second,
and the fact keeps matched plays only, made distinct after cutting time to
whole seconds.  Re-running without a reset appends everything again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.text import coerce, truncate_bytes
from playmart.functions.time import (
    calendar_parts,
    epoch_ms_to_second,
    utc_date,
    utc_text,
    weekday_sunday0,
)
from playmart.operators.checks import key_report, required_null_report
from playmart.operators.filters import filter_plays
from playmart.operators.ids import offset_ids
from playmart.operators.matching import match_plays_strict
from playmart.plans import inputs
from playmart.schemas import LOG_JSON, SONG_JSON, STAGING_EVENTS, STAGING_SONGS, WAREHOUSE_STAR
from playmart.session import fresh_path, register_views, run_concurrently
from playmart.sources.files import scan_json_objects
from playmart.sources.json_lines import bad_lines, load_json_auto, load_json_mapped
from playmart.sources.writers import append_counted

STAR_ORDER = ["users", "songs", "artists", "time", "songplays"]
FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]

LOADS = "table_name string, row_count long, nulls map<string, long>"


def staged_events_from(log: DataFrame, fail_on_null_session: bool = True) -> DataFrame:
    """Every log record typed into staging columns (snake_case)."""
    session = F.col("sessionId")
    if fail_on_null_session:
        session = F.when(session.isNull(), F.raise_error(F.lit("staging: NULL session_id"))).otherwise(session)
    return log.select(
        "artist",
        "auth",
        F.col("firstName").alias("first_name"),
        "gender",
        F.col("itemInSession").cast("int").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        "length",
        "level",
        "location",
        "method",
        "page",
        F.col("registration").cast("long").alias("registration"),
        session.cast("long").alias("session_id"),
        "song",
        F.col("status").cast("int").alias("status"),
        F.col("ts").cast("long").alias("ts"),
        F.col("userAgent").alias("user_agent"),
        coerce(F.col("userId"), "userId", T.LongType(), empty_as_null=True).alias("user_id"),
    )


def staged_songs_from(records: DataFrame, width: int = 256) -> DataFrame:
    """Every song record typed into staging columns, text cut to ``width`` bytes."""
    cols = []
    for f in STAGING_SONGS.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = truncate_bytes(c, width)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return records.select(*cols)


def warehouse_users_from(staged_events: DataFrame) -> DataFrame:
    return filter_plays(staged_events).select("user_id", "first_name", "last_name", "gender", "level").distinct()


def warehouse_songs_from(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def warehouse_artists_from(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    ).distinct()


def warehouse_time_from(staged_events: DataFrame) -> DataFrame:
    seconds = (
        filter_plays(staged_events)
        .where(F.col("ts").isNotNull())
        .select(((F.col("ts") - F.col("ts") % 1000) / 1000).cast("long").alias("_s"))
        .distinct()
    )
    ms = F.col("_s") * 1000
    parts = calendar_parts(ms)
    return seconds.select(
        F.timestamp_seconds("_s").alias("start_time"),
        *[parts[c].alias(c) for c in ("hour", "day", "week", "month", "year")],
        weekday_sunday0(utc_date(ms)).alias("weekday"),
    )


def matched_plays_from(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """The fact's rows before they are numbered."""
    plays = filter_plays(staged_events)
    # Repeated records and plays add nothing to a distinct fact; joined as they are, they
    # would multiply each other. It is enough to make the records distinct: repeated plays
    # meet in the join, whose tasks drop them before the rows move again.
    plays = plays.select("artist", "song", "length", "ts", "user_id", "level", "session_id", "location", "user_agent")
    songs = staged_songs.select("artist_name", "title", "duration", "song_id", "artist_id").distinct()
    matched = match_plays_strict(plays, songs)
    return matched.select(
        epoch_ms_to_second("ts").alias("start_time"),
        "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
    ).distinct()


def warehouse_songplays_from(staged_events: DataFrame, staged_songs: DataFrame, first_id: int = 0) -> DataFrame:
    facts = matched_plays_from(staged_events, staged_songs)
    return offset_ids(facts, "songplay_id", first_id - 1).select("songplay_id", *FACT_COLUMNS)


def warehouse_star_from(staged_events: DataFrame, staged_songs: DataFrame, first_id: int = 0) -> dict[str, DataFrame]:
    return {
        "users": warehouse_users_from(staged_events),
        "songs": warehouse_songs_from(staged_songs),
        "artists": warehouse_artists_from(staged_songs),
        "time": warehouse_time_from(staged_events),
        "songplays": warehouse_songplays_from(staged_events, staged_songs, first_id),
    }


def key_report_from(star: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL declared keys of users, songs, artists and time."""
    parts = []
    for name, key in (("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"), ("time", "start_time")):
        df = star[name]
        if name == "time":
            df = df.withColumn("_key", utc_text(F.unix_millis("start_time")))
        else:
            df = df.withColumn("_key", F.col(key).cast("string"))
        parts.append(key_report(df.select("_key"), ["_key"], name).withColumnRenamed("_key", "key_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_null_counts_from(star: dict[str, DataFrame], staged_events: DataFrame) -> DataFrame:
    tables = {n: (star[n], WAREHOUSE_STAR[n].required) for n in ("songplays", "users", "songs", "artists", "time")}
    tables["staging_events"] = (staged_events, ("session_id",))
    return required_null_report(tables)


# ---- jobs -------------------------------------------------------------------

def staged_events(spark: SparkSession, root: str) -> DataFrame:
    """Every log record typed into the staging columns; a NULL session id fails."""
    return staged_events_from(inputs.listen_log(spark, root))


def staged_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every song record typed into the staging columns, text cut to 256 bytes."""
    return staged_songs_from(inputs.song_records(spark, root))


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return warehouse_star_from(staged_events(spark, root), staged_songs(spark, root))


def warehouse_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listener rows of staged plays."""
    return warehouse_users_from(staged_events(spark, root))


def warehouse_songs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct song rows of the staged records."""
    return warehouse_songs_from(staged_songs(spark, root))


def warehouse_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist rows of the staged records."""
    return warehouse_artists_from(staged_songs(spark, root))


def warehouse_time(spark: SparkSession, root: str) -> DataFrame:
    """One calendar row per distinct whole second of a play, Sunday as weekday 0."""
    return warehouse_time_from(staged_events(spark, root))


def warehouse_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Staged plays matched to staged songs, distinct after cutting time to seconds."""
    return warehouse_songplays_from(staged_events(spark, root), staged_songs(spark, root))


def warehouse_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL declared keys; reported, never fatal."""
    return key_report_from(_star(spark, root))


def required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per required column of the warehouse star and staged session ids."""
    staged = staged_events_from(inputs.listen_log(spark, root), fail_on_null_session=False)
    star = warehouse_star_from(staged, staged_songs(spark, root))
    return required_null_counts_from(star, staged)


def monthly_artist_plays_from(star: dict[str, DataFrame]) -> DataFrame:
    """Plays and listeners per artist per month over the star's own joins."""
    fact = star["songplays"].select("songplay_id", "start_time", "user_id", "artist_id")
    joined = fact.join(star["artists"].select("artist_id", "artist_name"), "artist_id").join(
        star["time"].select("start_time", "year", "month"), "start_time"
    )
    return joined.groupBy("year", "month", "artist_name").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def monthly_artist_plays(spark: SparkSession, root: str) -> DataFrame:
    """Star query: plays and listeners per artist per month."""
    return monthly_artist_plays_from(_star(spark, root))


def preview_rows_from(star: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to ``n`` rows of each table, each rendered as one line of text."""
    parts = []
    for name in ("songplays", "users", "songs", "artists", "time"):
        df = star[name]
        text = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in df.columns])
        parts.append(df.limit(n).select(F.lit(name).alias("table_name"), text.alias("row_text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Up to five rows of each warehouse star table, as text."""
    return preview_rows_from(_star(spark, root))


class WarehouseFolder:
    """Staging and star tables of one warehouse, each a Parquet folder that
    loads append to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several tables at once, and note in ``loads`` what each received,
        also when another one fails."""
        done = []

        def one(name: str) -> None:
            required = ("session_id",) if name == "staging_events" else WAREHOUSE_STAR[name].required if name in WAREHOUSE_STAR else ()
            done.append((name, *append_counted(tables[name], self.path(name), required)))

        try:
            run_concurrently([partial(one, name) for name in tables])
        finally:
            if done:
                self.spark.createDataFrame(done, LOADS).coalesce(1).write.mode("append").parquet(self.path("loads"))

    def loads(self) -> DataFrame:
        """Per table and append: row_count, and the NULLs in each required column."""
        return self.spark.read.schema(LOADS).parquet(self.path("loads"))

    def counts(self) -> DataFrame:
        return self.loads().groupBy("table_name").agg(F.sum("row_count").alias("row_count"))


def load_warehouse(log: DataFrame, records: DataFrame, folder: WarehouseFolder) -> DataFrame:
    """Stage log and song records (appending), then append the five star tables read
    from all of staging.  A NULL staged session_id fails the staging write,
    before any star table is touched.  Repeated declared keys are written to
    ``key_report`` and do not fail the load.  Returns the rows of each table, which
    are counted while they are written."""
    folder.append({"staging_events": staged_events_from(log), "staging_songs": staged_songs_from(records)})
    events = folder.read("staging_events")
    songs = folder.read("staging_songs")
    first_id = 0
    if folder.has("songplays"):
        top = folder.read("songplays").agg(F.max("songplay_id").alias("m")).first()["m"]
        first_id = 0 if top is None else top + 1
    star = warehouse_star_from(events, songs, first_id)
    # The five inserts read staging only, so they run as concurrent jobs.
    folder.append(star)
    key_report_from({n: folder.read(n) for n in STAR_ORDER}).withColumn(
        "run", F.lit(uuid.uuid4().hex)
    ).write.mode("append").parquet(folder.path("key_report"))
    return folder.counts()


def warehouse_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stage the log and song records into empty tables and fill the star."""
    folder = WarehouseFolder(spark, target or fresh_path(spark, "warehouse"))
    return load_warehouse(inputs.listen_log(spark, root), inputs.song_records(spark, root), folder)


def load_json_folders(spark: SparkSession, log_folder: str, song_folder: str, target: str | None = None) -> DataFrame:
    """Fill an empty warehouse from folder trees of JSON-lines files.

    Takes every ``.json`` file at any depth.  A line that is not a JSON object,
    or a value that does not fit its column, fails before a star table is
    written.  The star tables are then views under their own names.
    """
    folder = WarehouseFolder(spark, target or fresh_path(spark, "warehouse-json"))
    counts = load_warehouse(
        scan_json_objects(spark, log_folder, LOG_JSON), scan_json_objects(spark, song_folder, SONG_JSON), folder
    )
    register_views({name: folder.read(name) for name in STAR_ORDER})
    return counts


def stage_mapped_events(lines: DataFrame, paths: Sequence[str], target: str | None = None) -> DataFrame:
    """Stage log lines of any layout: ``paths`` says where each events column lies.

    A line that is no JSON object, a value that does not fit its column and a
    missing session id fail the job before anything is stored.
    """
    spark = lines.sparkSession
    path = target or fresh_path(spark, "staged-events")
    load_json_mapped(lines, paths, STAGING_EVENTS, required=["session_id"]).write.mode("errorifexists").parquet(path)
    return spark.read.schema(STAGING_EVENTS).parquet(path)


def stage_song_delivery(lines: DataFrame, target: str | None = None) -> DataFrame:
    """Stage a delivery of song lines if every line is sound; returns the bad ones.

    Bad lines are stored in ``errors`` below ``target``, and nothing else then is;
    otherwise the songs are in ``staging_songs``.
    """
    spark = lines.sparkSession
    base = target or fresh_path(spark, "song-delivery")
    found = bad_lines(lines, STAGING_SONGS)
    found.write.mode("errorifexists").parquet(f"{base}/errors")
    errors = spark.read.schema(found.schema).parquet(f"{base}/errors")
    if errors.isEmpty():
        load_json_auto(lines, STAGING_SONGS).write.mode("errorifexists").parquet(f"{base}/staging_songs")
    return errors


def warehouse_rerun_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the warehouse load twice without a reset; every table doubles."""
    folder = WarehouseFolder(spark, target or fresh_path(spark, "warehouse-rerun"))
    log, records = inputs.listen_log(spark, root), inputs.song_records(spark, root)
    load_warehouse(log, records, folder)
    return load_warehouse(log, records, folder)
