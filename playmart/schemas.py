"""Explicit schemas of the raw inputs, stored tables and star outputs.

Every reader passes one of these schemas so no job pays for, or depends on,
schema inference, and a column whose type drifts fails loudly instead of
turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def ddl(spec: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` text (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


_schema = ddl


#: Song metadata records, one JSON object per song file (``song_data``).
SONG_RECORDS = _schema(
    "ingest_seq BIGINT, source_file STRING, num_songs BIGINT, artist_id STRING, "
    "artist_latitude DOUBLE, artist_longitude DOUBLE, artist_location STRING, "
    "artist_name STRING, song_id STRING, title STRING, duration DOUBLE, year BIGINT"
)

#: The listening log, one JSON object per event (``log_data``).
LISTEN_LOG = _schema(
    "ingest_seq BIGINT, source_file STRING, artist STRING, auth STRING, "
    "firstName STRING, gender STRING, itemInSession BIGINT, lastName STRING, "
    "length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, "
    "userAgent STRING, userId STRING"
)

#: Columns of a log record that describe the event itself.  Two records equal
#: on all of them are deliveries of one event (a replay).
LOG_EVENT_COLUMNS = [
    f.name for f in LISTEN_LOG.fields if f.name not in ("ingest_seq", "source_file")
]

#: Raw event CSV rows, every field kept as text, in file order.
EVENT_CSV_ROWS = _schema(
    "source_file STRING, artist STRING, auth STRING, firstName STRING, gender STRING, "
    "itemInSession STRING, lastName STRING, length STRING, level STRING, "
    "location STRING, method STRING, page STRING, registration STRING, "
    "sessionId STRING, song STRING, status STRING, ts STRING, userId STRING"
)

#: The eleven fields of the consolidated event extract, in header order.
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]
EVENT_EXTRACT = T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS])

PRIOR_USERS = _schema(
    "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"
)
PRIOR_SONGS = _schema(
    "song_id STRING, title STRING, artist_id STRING, year BIGINT, duration DOUBLE"
)
PRIOR_ARTISTS = _schema(
    "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"
)
LOAD_MANIFEST = _schema("source_file STRING, status STRING, loaded_at TIMESTAMP")
SONG_LOADS = _schema("load_seq BIGINT, source_file STRING, loaded_at TIMESTAMP")

#: Schema of each named input table.
INPUT_SCHEMAS = {
    "song_records": SONG_RECORDS,
    "listen_log": LISTEN_LOG,
    "event_csv_rows": EVENT_CSV_ROWS,
    "prior_users": PRIOR_USERS,
    "prior_songs": PRIOR_SONGS,
    "prior_artists": PRIOR_ARTISTS,
    "load_manifest": LOAD_MANIFEST,
    "song_loads": SONG_LOADS,
}

#: Raw JSON field types of a song file, as the song loader reads them.
SONG_JSON = _schema(
    "num_songs BIGINT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DOUBLE, year BIGINT"
)

#: Raw JSON field types of a log file.
LOG_JSON = T.StructType([f for f in LISTEN_LOG.fields if f.name not in ("ingest_seq", "source_file")])


@dataclass(frozen=True)
class TableSpec:
    """What a loader checks before writing a table."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    options: dict = field(default_factory=dict)


# Star of the incremental profile: keys enforced, required columns checked.
INCREMENTAL_STAR = {
    "songs": TableSpec(
        "songs",
        _schema("song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"),
        required=("song_id", "title", "artist_id", "year", "duration"),
        key=("song_id",),
    ),
    "artists": TableSpec(
        "artists",
        _schema("artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE"),
        required=("artist_id", "name"),
        key=("artist_id",),
    ),
    "users": TableSpec(
        "users",
        _schema("user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"),
        required=("user_id", "first_name", "last_name", "gender", "level"),
        key=("user_id",),
    ),
    "time": TableSpec(
        "time",
        _schema("start_time STRING, hour INT, day INT, week INT, month INT, year INT, weekday INT"),
        required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    ),
    "songplays": TableSpec(
        "songplays",
        _schema(
            "songplay_id BIGINT, start_time STRING, user_id BIGINT, level STRING, song_id STRING, "
            "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING"
        ),
        required=("songplay_id", "start_time", "user_id", "level", "session_id", "user_agent"),
        key=("songplay_id",),
    ),
}

# Star of the warehouse profile: keys declared, not enforced.
WAREHOUSE_STAR = {
    "songplays": TableSpec(
        "songplays",
        _schema(
            "songplay_id BIGINT, start_time TIMESTAMP, user_id BIGINT, level STRING, song_id STRING, "
            "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING"
        ),
        required=("songplay_id", "start_time", "user_id", "song_id", "artist_id"),
        key=("songplay_id",),
    ),
    "users": TableSpec(
        "users",
        _schema("user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"),
        required=("user_id",),
        key=("user_id",),
    ),
    "songs": TableSpec(
        "songs",
        _schema("song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE"),
        required=("song_id", "artist_id"),
        key=("song_id",),
    ),
    "artists": TableSpec(
        "artists",
        _schema(
            "artist_id STRING, artist_name STRING, artist_location STRING, "
            "artist_latitude DOUBLE, artist_longitude DOUBLE"
        ),
        required=("artist_id", "artist_name"),
        key=("artist_id",),
    ),
    "time": TableSpec(
        "time",
        _schema("start_time TIMESTAMP, hour INT, day INT, week INT, month INT, year INT, weekday INT"),
        required=("start_time",),
        key=("start_time",),
    ),
}

#: Staging tables of the warehouse profile.
STAGING_EVENTS = _schema(
    "artist STRING, auth STRING, first_name STRING, gender STRING, item_in_session INT, "
    "last_name STRING, length DOUBLE, level STRING, location STRING, method STRING, "
    "page STRING, registration BIGINT, session_id BIGINT, song STRING, status INT, "
    "ts BIGINT, user_agent STRING, user_id BIGINT"
)
STAGING_SONGS = _schema(
    "num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
    "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
    "duration DOUBLE, year INT"
)
