"""The four profiles on the golden rows: counts and values that tell them apart."""

import datetime as dt

import pytest

import golden
from playmart.plans import incremental, keyed, warehouse


@pytest.fixture(scope="module")
def root(spark):
    from playmart.session import fresh_path

    return golden.write_tables(spark, fresh_path(spark, "golden"))


def counts(result):
    return {r["table_name"]: r["row_count"] for r in result.collect()}


def test_incremental_star(spark, root):
    got = counts(incremental.incremental_load(spark, root))
    assert got == {"songs": 4, "artists": 3, "users": 2, "time": 6, "songplays": 6}
    users = {r.user_id: (r.first_name, r.level) for r in incremental.incremental_users(spark, root).collect()}
    assert users == {10: ("Ann", "paid"), 7: ("Bo", "paid")}
    plays = {r.songplay_id: r for r in incremental.incremental_songplays(spark, root).collect()}
    assert sorted(plays) == [1, 2, 3, 4, 5, 6]
    # events 4 (near miss) and 7 (wrong artist) are the 4th and 6th plays in load order
    assert plays[4].song_id is None and plays[6].song_id is None
    assert plays[1].song_id == "S1" and plays[1].start_time == "23:59:59.100"
    artists = {r.artist_id: r.location for r in incremental.incremental_artists(spark, root).collect()}
    assert artists == {"A1": "Oslo", "A2": "", "A3": None}


def test_incremental_calendar(spark, root):
    rows = incremental.incremental_time(spark, root).collect()
    by_time = {r.start_time: r for r in rows}
    sunday = by_time["23:59:59.900"]
    assert (sunday.week, sunday.weekday, sunday.year) == (52, 6, 2018)
    monday = by_time["00:00:00.100"]
    assert (monday.week, monday.weekday, monday.year, monday.day) == (1, 0, 2018, 31)


def test_warehouse_star(spark, root):
    got = counts(warehouse.warehouse_load(spark, root))
    assert got == {
        "staging_events": 7, "staging_songs": 5,
        "users": 4, "songs": 5, "artists": 4, "time": 4, "songplays": 3,
    }
    cal = {r.start_time: r.weekday for r in warehouse.warehouse_time(spark, root).collect()}
    assert cal[dt.datetime(2018, 12, 30, 23, 59, 59)] == 0
    assert cal[dt.datetime(2018, 12, 31, 0, 0, 0)] == 1
    report = warehouse.warehouse_key_report(spark, root).collect()
    assert {(r.table_name, r.key_value) for r in report if r.table_name == "users"} == {("users", "7"), ("users", "10")}


def test_warehouse_rerun_doubles(spark, root):
    got = counts(warehouse.warehouse_rerun_append(spark, root))
    assert got == {
        "staging_events": 14, "staging_songs": 10,
        "users": 8, "songs": 10, "artists": 8, "time": 8, "songplays": 6,
    }


def test_keyed_tables(spark, root):
    got = counts(keyed.keyed_load(spark, root))
    assert got == {"event_extract": 6, "music_app_history": 5, "user_session": 5, "user_song": 5}
    at = keyed.song_at(spark, root, 338, 4).collect()
    assert [(r.artist_name, r.song_title) for r in at] == [("Echo", "Gamma")]
    assert at[0].song_length == pytest.approx(99.12345123291016, abs=0)
    playlist = keyed.session_playlist(spark, root, 10, 182).collect()
    assert [r.song_title for r in playlist] == ["Alpha", "Alpha", 'Delta, "Live"']
    listeners = keyed.song_listeners(spark, root, "Alpha").collect()
    assert [r.first_name for r in listeners] == ["Bo", "Ann"]


def test_extract_round_trip_keeps_text(spark, root):
    rows = keyed.event_extract(spark, root).collect()
    assert sorted(r.song for r in rows) == sorted(["Alpha", "Alpha", 'Delta, "Live"', "Beta", "Gamma", "Alpha"])
