"""A tiny hand-made input set whose rows tell the load profiles apart.

All names, ids and values are made up for the tests.  Five song records
(one per song file) and seven log events: a plain play, a play in the same
second, a name and level change, a near miss on duration, a second write to
one (session, item) key, a non-play, and an old play loaded last whose song
belongs to another artist.
"""

from __future__ import annotations

import os

from playmart.schemas import (
    EVENT_CSV_ROWS, LISTEN_LOG, LOAD_MANIFEST, PRIOR_ARTISTS, PRIOR_SONGS, PRIOR_USERS, SONG_RECORDS,
)

SONGS = [
    # seq, song_id, title, artist_id, artist_name, artist_location, year, duration
    (1, "S1", "Alpha", "A1", "Echo", "Oslo", 2001, 200.5),
    (2, "S2", "Beta", "A1", "Echo", "Bergen", 0, 180.25),
    (3, "S3", "Gamma", "A2", "Echo", "", 1999, 99.12345),
    (4, "S1", "Alpha", "A1", "Echo", "Oslo", 2002, 200.5),
    (5, "S4", 'Delta, "Live"', "A3", "Søl", None, 2010, 300.0),
]

EVENTS = [
    # seq, ts, page, userId, firstName, level, sessionId, itemInSession, artist, song, length
    (1, 1546214399100, "NextSong", "10", "Ann", "free", 182, 0, "Echo", "Alpha", 200.5),
    (2, 1546214399900, "NextSong", "10", "Ann", "free", 182, 1, "Echo", "Alpha", 200.5),
    (3, 1546214400100, "NextSong", "10", "Anna", "paid", 182, 2, "Søl", 'Delta, "Live"', 300.0),
    (4, 1546214400100, "NextSong", "7", "Bo", "paid", 338, 4, "Echo", "Beta", 180.26),
    (5, 1546214460000, "NextSong", "7", "Bo", "free", 338, 4, "Echo", "Gamma", 99.12345),
    (6, 1546214470000, "Home", "", None, "free", 400, 0, None, None, None),
    (7, 1546214300000, "NextSong", "7", "Bo", "paid", 339, 0, "Søl", "Alpha", 200.5),
]


def song_rows():
    return [
        (seq, f"song_data/A/B/C/TR{seq}.json", 1, aid, 1.5, 2.5, loc, name, sid, title, dur, year)
        for seq, sid, title, aid, name, loc, year, dur in SONGS
    ]


def log_rows():
    out = []
    for seq, ts, page, uid, first, level, sid, item, artist, song, length in EVENTS:
        play = page == "NextSong"
        out.append((
            seq, "log_data/2018/12/2018-12-31-events-000.json", artist, "Logged In" if uid else "Logged Out",
            first, "F" if first else None, item, "Last" if first else None, length, level,
            "Town, ST" if first else None, "PUT" if play else "GET", page,
            1500000000000.0 if first else None, sid, song, 200, ts, "Agent/1" if first else None, uid,
        ))
    return out


def _text(v) -> str:
    return "" if v is None else str(v)


def csv_rows():
    out = []
    for seq, ts, page, uid, first, level, sid, item, artist, song, length in EVENTS:
        out.append((
            "event_data/2018-12-31-events.csv", _text(artist), "Logged In", _text(first), "F" if first else "",
            str(item), "Last" if first else "", _text(length), level, "Town, ST" if first else "",
            "PUT", page, "1500000000000" if first else "", str(sid), _text(song), "200", str(ts), uid,
        ))
    return out


def write_tables(spark, folder: str) -> str:
    """Write the golden inputs as one Parquet table each below ``folder``."""
    tables = {
        "song_records": (song_rows(), SONG_RECORDS),
        "listen_log": (log_rows(), LISTEN_LOG),
        "event_csv_rows": (csv_rows(), EVENT_CSV_ROWS),
        "prior_users": ([], PRIOR_USERS),
        "prior_songs": ([], PRIOR_SONGS),
        "prior_artists": ([], PRIOR_ARTISTS),
        "load_manifest": ([], LOAD_MANIFEST),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
