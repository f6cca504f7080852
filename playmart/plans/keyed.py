"""The keyed profile: consolidate raw event CSV rows into a quoted extract,
then load three lookup tables laid out by their lookup keys.

Each lookup table keeps one row per key, the last write winning in extract
order (file, then row).  Tables are bucketed on the partition key and sorted
by the clustering columns, so a lookup reads one bucket in key order.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.text import coerce, is_decimal_number, is_whole_number
from playmart.operators.filters import filter_nonempty
from playmart.operators.merge import last_per_key, upsert_rows
from playmart.plans import inputs
from playmart.schemas import EVENT_CSV_ROWS, EVENT_EXTRACT, EXTRACT_COLUMNS
from playmart.session import create_database, fresh_path, run_concurrently
from playmart.sources.files import scan_csv_dir
from playmart.sources.writers import write_keyed, write_quoted_csv

#: Lookup tables: name -> (columns as (source field, name, type), partition key, clustering).
LOOKUPS = {
    "music_app_history": (
        [("sessionId", "session_id", T.LongType()), ("itemInSession", "item_in_session", T.IntegerType()),
         ("artist", "artist_name", T.StringType()), ("song", "song_title", T.StringType()),
         ("length", "song_length", T.FloatType())],
        ["session_id"], ["item_in_session"],
    ),
    "user_session": (
        [("userId", "user_id", T.LongType()), ("sessionId", "session_id", T.LongType()),
         ("itemInSession", "item_in_session", T.IntegerType()), ("artist", "artist_name", T.StringType()),
         ("song", "song_title", T.StringType()), ("firstName", "first_name", T.StringType()),
         ("lastName", "last_name", T.StringType())],
        ["user_id"], ["session_id", "item_in_session"],
    ),
    "user_song": (
        [("song", "song_title", T.StringType()), ("userId", "user_id", T.LongType()),
         ("firstName", "first_name", T.StringType()), ("lastName", "last_name", T.StringType())],
        ["song_title"], ["user_id"],
    ),
}


def extract_rows_from(csv_rows: DataFrame) -> DataFrame:
    """Rows with an artist (spaces count), the eleven extract fields as text,
    plus ``_order``."""
    return filter_nonempty(csv_rows, "artist").select(*EXTRACT_COLUMNS, "_order")


def write_extract(rows: DataFrame, path: str) -> str:
    """Write the extract in extract order: rows are range-partitioned and
    sorted on ``_order``, so part files follow each other in that order."""
    laid = rows.repartitionByRange("_order").sortWithinPartitions("_order").select(*EXTRACT_COLUMNS)
    return write_quoted_csv(laid, path)


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The extract as text fields, with ``_order`` restored from the numbers in
    the part-file names and the line position (files with quoted line breaks are
    read whole, by one task each, so the per-task counter follows the lines)."""
    number = lambda pattern: F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).cast("long")
    return scan_csv_dir(spark, path, EVENT_EXTRACT).withColumn("_order", F.struct(
        number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), F.monotonically_increasing_id().alias("line")
    ))


def _in_file_order(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_order",
        F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line")),
    )


def lookup_table_from(extract: DataFrame, name: str) -> DataFrame:
    """One lookup table: fields converted (a bad field fails the job), then the
    last row per key in extract order."""
    fields, key, clustering = LOOKUPS[name]
    typed = extract.select(
        *[coerce(F.col(src), src, t).alias(dst) for src, dst, t in fields], "_order"
    )
    cols = [dst for _, dst, _ in fields]
    return last_per_key(typed, key + clustering, F.col("_order")).select(*cols)


def keyed_session_items_from(extract: DataFrame) -> DataFrame:
    return lookup_table_from(extract, "music_app_history")


def keyed_user_sessions_from(extract: DataFrame) -> DataFrame:
    return lookup_table_from(extract, "user_session")


def keyed_song_listeners_from(extract: DataFrame) -> DataFrame:
    return lookup_table_from(extract, "user_song")


def store_lookup(df: DataFrame, name: str, base: str, database: str | None = None) -> str:
    """Write a lookup table bucketed and sorted by its keys; returns its name."""
    spark = df.sparkSession
    _, key, clustering = LOOKUPS[name]
    db = database or f"keyed_{uuid.uuid4().hex[:10]}"
    create_database(spark, db)
    table = f"`{db}`.`{name}`"
    write_keyed(df, table, f"{base}/{name}", key, clustering)
    return table


def clustered_read(spark: SparkSession, table: str, key: dict) -> DataFrame:
    """Rows of a lookup table whose key columns equal ``key``, in clustering order.

    The equality on the bucketing column lets Spark read a single bucket.
    """
    df = spark.table(table)
    name = next(n for n, (_, k, _) in LOOKUPS.items() if table.rstrip("`").endswith(n))
    _, partition_key, clustering = LOOKUPS[name]
    cond = F.lit(True)
    for col, value in key.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.where(cond).orderBy(*[c for c in partition_key + clustering if c not in key])


def song_at_from(table: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    return table.where(
        (F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item_in_session))
    ).select("artist_name", "song_title", F.col("song_length").cast("double").alias("song_length"))


def session_playlist_from(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    return (
        table.where((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
        .select("item_in_session", "artist_name", "song_title", "first_name", "last_name")
        .orderBy("item_in_session")
    )


def song_listeners_from(table: DataFrame, song_title: str) -> DataFrame:
    return (
        table.where(F.col("song_title") == F.lit(song_title))
        .select("user_id", "first_name", "last_name")
        .orderBy("user_id")
    )


def row_numbers(rows: DataFrame, csv_rows: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Add ``row_no``, each row's 1-based position within its source file in
    stored order, to ``rows`` (a subset of ``csv_rows`` carrying ``_order``).

    Source files may be interleaved.  Rows are counted per source file in
    blocks of stored rows; a position is the count in earlier blocks plus the
    rank within the block, which is only computed for blocks that hold ``rows``.
    """
    pos = F.col("_order.pos")
    block = ["source_file", "_pf", "_block"]
    place = lambda df: df.withColumn("_pf", pos["file"]).withColumn("_block", F.floor(pos["row"] / block_rows))
    placed = place(csv_rows.select("source_file", "_order"))
    earlier = Window.partitionBy("source_file").orderBy("_pf", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    wanted = place(rows)
    ranked = placed.join(wanted.select(*block).distinct(), block, "left_semi").select(
        *block, pos["row"].alias("_row"), F.row_number().over(Window.partitionBy(*block).orderBy(pos["row"])).alias("_rank")
    )
    return (
        wanted.withColumn("_row", pos["row"]).join(ranked, [*block, "_row"]).join(before, block)
        .withColumn("row_no", (F.col("_before") + F.col("_rank")).cast("long"))
        .drop("_pf", "_block", "_row", "_rank", "_before")
    )


def _convertible() -> dict[str, Column]:
    """Whether each numeric field is a number that fits its column in the lookup tables."""
    whole = lambda name, kind: is_whole_number(F.col(name)) & F.col(name).try_cast(kind).isNotNull()
    return {
        "itemInSession": whole("itemInSession", "int"),
        "length": is_decimal_number(F.col("length")),
        "sessionId": whole("sessionId", "long"),
        "userId": whole("userId", "long"),
    }


def csv_type_errors_from(csv_rows: DataFrame) -> DataFrame:
    """One row per bad numeric field of rows with an artist, with the row's
    position in its file (see :func:`row_numbers`)."""
    rows = filter_nonempty(csv_rows, "artist")
    bad = F.array(*[
        F.when(~ok, F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))) for name, ok in _convertible().items()
    ])
    flagged = rows.select("source_file", "_order", F.explode(F.array_compact(bad)).alias("_bad"))
    return row_numbers(flagged, csv_rows).select("source_file", "row_no", "_bad.field", "_bad.value")


def good_rows_from(csv_rows: DataFrame) -> DataFrame:
    """Rows with an artist whose numeric fields all convert."""
    return filter_nonempty(csv_rows, "artist").where(reduce(and_, _convertible().values()))


# ---- jobs -------------------------------------------------------------------

def _extract(spark: SparkSession, root: str, base: str) -> DataFrame:
    path = write_extract(extract_rows_from(inputs.csv_rows(spark, root)), f"{base}/event_extract")
    return read_extract(spark, path)


def event_extract(spark: SparkSession, root: str) -> DataFrame:
    """The quoted CSV extract, written and read back."""
    return _extract(spark, root, fresh_path(spark, "keyed")).select(*EXTRACT_COLUMNS)


def _lookup_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    base = fresh_path(spark, "keyed")
    table = store_lookup(lookup_table_from(_extract(spark, root, base), name), name, base)
    return spark.table(table)


def keyed_session_items(spark: SparkSession, root: str) -> DataFrame:
    """The session-items lookup table, laid out by session."""
    return _lookup_job(spark, root, "music_app_history")


def keyed_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The user-sessions lookup table, laid out by user."""
    return _lookup_job(spark, root, "user_session")


def keyed_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The song-listeners lookup table, laid out by song title."""
    return _lookup_job(spark, root, "user_song")


def load_lookups(extract: DataFrame, base: str) -> dict[str, str]:
    """Write the three lookup tables below ``base``; returns their catalog names."""
    db = f"keyed_{uuid.uuid4().hex[:10]}"
    create_database(extract.sparkSession, db)
    tables = run_concurrently([
        (lambda n: lambda: store_lookup(lookup_table_from(extract, n), n, base, db))(name) for name in LOOKUPS
    ])
    return dict(zip(LOOKUPS, tables))


def load_csv_rows(csv_rows: DataFrame, base: str) -> DataFrame:
    """Write the extract and the lookup tables of raw rows (with ``_order``)
    below ``base``; returns their row counts."""
    spark = csv_rows.sparkSession
    extract = read_extract(spark, write_extract(extract_rows_from(csv_rows), f"{base}/event_extract"))
    tables = {"event_extract": extract} | {n: spark.table(t) for n, t in load_lookups(extract, base).items()}
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def keyed_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the extract and the three lookup tables; returns their row counts."""
    return load_csv_rows(inputs.csv_rows(spark, root), target or fresh_path(spark, "keyed"))


def load_csv_folder(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The keyed load from a folder tree of raw event CSV files.

    The first line of each file is dropped, whatever it says, and fields are
    taken by position.  Where the last write wins, files count in the order of
    their paths and rows in line order.
    """
    fields = T.StructType([f for f in EVENT_CSV_ROWS.fields if f.name != "source_file"])
    return load_csv_rows(_in_file_order(scan_csv_dir(spark, folder, fields)), target or fresh_path(spark, "keyed-csv"))


def first_artist_key(spark: SparkSession, root: str) -> tuple[int, int]:
    """(sessionId, itemInSession) of the first raw CSV row that has an artist."""
    row = (
        filter_nonempty(inputs.csv_rows(spark, root), "artist")
        .orderBy("_order")
        .select("sessionId", "itemInSession")
        .first()
    )
    return int(row["sessionId"]), int(row["itemInSession"])


def stored_lookup(spark: SparkSession, root: str, name: str) -> str:
    """The catalogue name of a lookup table for the raw rows as they are now.

    The first lookup lays the table out; later ones find it in the catalogue, as
    long as the input files keep their names, sizes and times.
    """
    files = inputs.csv_rows(spark, root).select("_order.pos.file", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).alias("state")).first()["state"]
    database = f"lookups_{hashlib.sha256(f'{root} {state}'.encode()).hexdigest()[:16]}"
    table = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(table):
        base = fresh_path(spark, "lookups")
        store_lookup(lookup_table_from(_extract(spark, root, base), name), name, base, database)
    return table


def song_at(
    spark: SparkSession, root: str, session_id: int | None = None, item_in_session: int | None = None, table: str | None = None
) -> DataFrame:
    """Artist, title and length played at one position of one session.

    ``table`` names the session-items table to read; see :func:`stored_lookup` for the default.
    """
    if session_id is None or item_in_session is None:
        session_id, item_in_session = first_artist_key(spark, root)
    return song_at_from(spark.table(table or stored_lookup(spark, root, "music_app_history")), session_id, item_in_session)


def session_playlist(
    spark: SparkSession, root: str, user_id: int = 7, session_id: int | None = None, table: str | None = None
) -> DataFrame:
    """What one user played in one session, in item order (by default the
    user's first session).

    ``table`` names the user-sessions table to read; see :func:`stored_lookup` for the default.
    """
    rows = spark.table(table or stored_lookup(spark, root, "user_session"))
    if session_id is None:
        session_id = rows.where(F.col("user_id") == F.lit(user_id)).agg(F.min("session_id").alias("s")).first()["s"]
    return session_playlist_from(rows, user_id, -1 if session_id is None else session_id)


def song_listeners(
    spark: SparkSession, root: str, song_title: str = "Velvet Lantern (Radio Edit)", table: str | None = None
) -> DataFrame:
    """Names of every listener of one song title, one row per user id, in id order.

    ``table`` names the song-listeners table to read; see :func:`stored_lookup` for the default.
    """
    return song_listeners_from(spark.table(table or stored_lookup(spark, root, "user_song")), song_title)


def _file_date():
    return F.try_to_date(F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2}-\d{2})", 1))


def upsert_session_items(spark: SparkSession, root: str, split_date: str = "2018-12-15") -> DataFrame:
    """Merge the rows of files dated from ``split_date`` on into the
    session-items table built from the earlier files, last write winning."""
    rows = extract_rows_from(inputs.csv_rows(spark, root))
    early = rows.where(_file_date() < F.lit(split_date).cast("date"))
    late = rows.where(~(_file_date() < F.lit(split_date).cast("date")) | _file_date().isNull())
    stored = keyed_session_items_from(early)
    fields, key, clustering = LOOKUPS["music_app_history"]
    batch = late.select(*[coerce(F.col(s), s, t).alias(d) for s, d, t in fields], "_order")
    return upsert_rows(stored, batch, key + clustering, F.col("_order"))


def csv_type_errors(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarantine rows whose numeric fields do not convert and load the rest.

    Bad fields go to a quarantine table; the good rows go through the normal
    keyed load.  Returns the quarantine table as written.
    """
    base = target or fresh_path(spark, "keyed-quarantine")
    rows = inputs.csv_rows(spark, root)
    csv_type_errors_from(rows).write.mode("errorifexists").parquet(f"{base}/quarantine")
    load_csv_rows(good_rows_from(rows), base)
    return spark.read.parquet(f"{base}/quarantine")
