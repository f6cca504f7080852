"""The published log, overlapping sessions and the song history on small rows made up for the tests."""

from datetime import datetime

from playmart.plans import history, sharing
from playmart.sources.store import TableSet

LOG = """ingest_seq long, userId string, sessionId long, ts long, page string, level string, song string, artist string,
         length double, gender string, location string"""


def test_published_log_names_no_listener(spark):
    rows = [(i, str(i % 6), 100 + i % 6, i, "Home", "free", None, None, None, "F", "Town,  MA ") for i in range(12)]
    rows += [(20, "7", 7, 1, "Home", "free", None, None, None, "M", "Town, MA"), (21, "", 8, 1, "Home", "free", None, None, None, None, None)]
    log = spark.createDataFrame(rows, LOG)
    read = lambda secret, k: {r.ingest_seq: r for r in sharing.published_log_from(log, secret, k).collect()}
    one, again, other = read("a", 6), read("a", 7), read("b", 6)
    assert len(one) == 14 and one[0].listener == one[6].listener != one[1].listener and one[21].listener is None
    assert (one[0].gender, one[0].region) == ("F", "MA") and (one[20].gender, one[20].region) == (None, None) == (again[0].gender, again[0].region)
    assert one[0].listener == again[0].listener != other[0].listener and one[20].listener != one[20].session
    assert not {"userId", "sessionId", "location"} & set(one[0].asDict())


def test_overlaps_across_blocks_of_time(spark):
    rows = [(1, 10, 20), (1, 15, 30), (2, 10, 20), (2, 20, 30), (3, 5, 5), (3, 6, 9), (4, 0, 100), (4, 10, 90), (4, 50, 50), (4, 200, 300)]
    spans = spark.createDataFrame(rows, "user_id long, first_ms long, last_ms long")
    want = [(1, 2, 2, 15, 5), (2, 2, 2, 20, 0), (3, 2, 1, 5, 0), (4, 4, 3, 50, 80)]
    for block in (7, 1000):
        assert sorted(map(tuple, sharing.overlaps(spans, "user_id", block).collect())) == want


def test_history_grows_run_by_run(spark, scratch):
    day = lambda n: datetime(2018, 11, n)
    records = spark.createDataFrame(
        [("a", 1, "S1", "one", "A", 0, 1.0), ("b", 2, "S1", "two", "A", None, 1.0), ("b", 3, "S2", "x", "A", 0, 1.0)],
        "source_file string, ingest_seq long, song_id string, title string, artist_id string, year long, duration double",
    )
    runs = [("a", day(1)), ("b", day(2)), ("b", day(3)), ("a", day(4))]
    loads = lambda rows: spark.createDataFrame(rows, "source_file string, loaded_at timestamp")
    whole = history.add_loads(TableSet(spark, f"{scratch}/whole"), loads(runs), records)
    store = TableSet(spark, f"{scratch}/steps")
    for run in [runs[0], runs[0], *runs[1:], runs[-1]]:
        steps = history.add_loads(store, loads([run]), records)
    got = sorted((r.song_id, r.valid_from, r.title, r.valid_to) for r in whole.collect())
    assert got == sorted((r.song_id, r.valid_from, r.title, r.valid_to) for r in steps.collect())
    assert got == [("S1", day(1), "one", day(2)), ("S1", day(2), "two", day(4)), ("S1", day(4), "one", None), ("S2", day(2), "x", None)]
