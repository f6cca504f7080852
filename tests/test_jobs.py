"""Job behaviour that a SQL statement cannot state: order, failures, restarts, bounds."""

from collections import Counter

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart.operators.checks import ConstraintError
from playmart.plans import approx, incremental, keyed, warehouse
from playmart.schemas import EVENT_CSV_ROWS, LISTEN_LOG
from playmart.sources.tables import read_table
from support import tables_dir


def _last_write(folder, key_cols, value_cols, where="artist <> ''"):
    """Brute force: last row per key in file-then-row order, via DuckDB row numbers."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT {', '.join(key_cols + value_cols)} FROM read_parquet('{folder}/event_csv_rows.parquet', "
        f"file_row_number = true) WHERE {where} ORDER BY source_file, file_row_number"
    ).fetchall()
    last = {}
    for r in rows:
        last[tuple(r[: len(key_cols)])] = tuple(r[len(key_cols):])
    return last


def test_session_items_last_write_wins_at_scale(spark):
    folder = tables_dir("sf0.1")
    expect = _last_write(folder, ["sessionId", "itemInSession"], ["artist", "song", "length"])
    got = keyed.keyed_session_items(spark, folder).collect()
    assert len(got) == len(expect)
    for r in got:
        artist, song, length = expect[(str(r.session_id), str(r.item_in_session))]
        assert (r.artist_name, r.song_title) == (artist, song)
        assert abs(r.song_length - float(length)) <= abs(float(length)) * 1e-6


def test_upsert_equals_full_load(spark):
    folder = tables_dir("sf0.1")
    merged = keyed.upsert_session_items(spark, folder)
    full = keyed.keyed_session_items(spark, folder)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_lookups_are_ordered(spark):
    folder = tables_dir("sf0.01")
    playlist = [r.item_in_session for r in keyed.session_playlist(spark, folder).collect()]
    assert playlist and playlist == sorted(playlist)
    users = [r.user_id for r in keyed.song_listeners(spark, folder).collect()]
    assert users and users == sorted(users) and len(users) == len(set(users))


def _write_rows(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_csv_quarantine_and_strict_load(spark, scratch):
    # made-up raw rows: the third has a non-numeric session id, the fourth an empty user id
    good = ["f.csv", "X", "Logged In", "Al", "F", "0", "L", "1.5", "free", "T, ST", "PUT", "NextSong", "1", "11", "S",
            "200", "1000", "5"]
    bad_session = list(good)
    bad_session[13] = "1x"
    bad_user = list(good)
    bad_user[17] = ""
    no_artist = list(good)
    no_artist[1] = ""
    no_artist[13] = "zz"
    rows = [tuple(good), tuple(no_artist), tuple(bad_session), tuple(bad_user)]
    _write_rows(spark, scratch, "event_csv_rows", rows, EVENT_CSV_ROWS)
    errors = keyed.csv_type_errors(spark, scratch).collect()
    assert sorted((r.row_no, r.field, r.value) for r in errors) == [(3, "sessionId", "1x"), (4, "userId", "")]
    with pytest.raises(PySparkException):
        keyed.keyed_user_sessions(spark, scratch).collect()


def _log_row(seq, session, user="5", agent="A"):
    return (seq, "log_data/2018/11/2018-11-02-events-000.json", "X", "Logged In", "Al", "F", 0, "L", 1.5, "free",
            "T, ST", "PUT", "NextSong", 1.0, session, "S", 200, 1541116898747, agent, user)


def test_staging_fails_on_null_session(spark, scratch):
    _write_rows(spark, scratch, "listen_log", [_log_row(1, 7), _log_row(2, None)], LISTEN_LOG)
    with pytest.raises(PySparkException):
        warehouse.staged_events(spark, scratch).collect()
    counts = {(r.table_name, r.column_name): r.null_count for r in warehouse.staged_events_from(
        spark.read.parquet(f"{scratch}/listen_log.parquet"), fail_on_null_session=False
    ).select("session_id").agg(F.count_if(F.col("session_id").isNull()).alias("n")).select(
        F.lit("staging_events").alias("table_name"), F.lit("session_id").alias("column_name"), F.col("n").alias("null_count")
    ).collect()}
    assert counts == {("staging_events", "session_id"): 1}


def test_incremental_load_refuses_null_required_and_writes_nothing(spark, scratch):
    from playmart.sources.store import TableSet

    target = f"{scratch}/star"
    with pytest.raises(ConstraintError):
        incremental.incremental_load(spark, tables_dir("odd"), target)
    assert TableSet(spark, target).current() is None
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    assert not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def test_restart_second_run_is_a_no_op(spark, scratch):
    folder = tables_dir("sf0.01")
    spark.read.parquet(f"{folder}/load_manifest.parquet").write.parquet(f"{scratch}/manifest")
    first = incremental.resume_load(spark, folder, f"{scratch}/manifest", f"{scratch}/star")
    loaded = {r.source_file for r in first.collect() if r.loaded}
    assert loaded
    from playmart.sources.store import TableSet

    store = TableSet(spark, f"{scratch}/star")
    version = store.current()
    plays = store.read("songplays").count()
    second = incremental.resume_load(spark, folder, f"{scratch}/manifest", f"{scratch}/star")
    assert not any(r.loaded for r in second.collect())
    assert store.current() == version and store.read("songplays").count() == plays
    # the star holds exactly the listener plays of the loaded files
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    expect = log.where("page = 'NextSong' AND userId <> ''").where(F.col("source_file").isin(list(loaded))).count()
    assert plays == expect


def test_estimates_within_their_bounds(spark):
    folder = tables_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    exact_days = {
        r.day: r.n for r in log.where("userId <> ''").groupBy(
            F.to_date(F.timestamp_millis("ts")).alias("day")).agg(F.count_distinct("userId").alias("n")).collect()
    }
    exact_days[None] = log.where("userId <> ''").select("userId").distinct().count()
    est = {r.day: r.listeners for r in approx.approx_daily_listeners(spark, folder).collect()}
    assert set(est) == set(exact_days)
    for d, n in exact_days.items():
        assert abs(est[d] - n) <= 0.05 * n
    plays = log.where("page = 'NextSong' AND length IS NOT NULL")
    for r in approx.approx_length_quantiles(spark, folder).collect():
        lengths = sorted(x.length for x in plays.where(F.col("level") == r.level).select("length").collect())
        n = len(lengths)
        assert r.plays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = lengths[max(0, int((q - 0.01) * n) - 1)]
            hi = lengths[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi
    songs = Counter(
        (x.song, x.artist) for x in log.where("page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL")
        .select("song", "artist").collect()
    )
    total = sum(songs.values())
    heavy = {(r.song, r.artist): r.plays_estimate for r in approx.approx_heavy_songs(spark, folder).collect()}
    for key, c in songs.items():
        if c >= 0.001 * total:
            assert key in heavy
    for key, e in heavy.items():
        assert songs[key] >= 0.0005 * total and abs(songs[key] - e) <= 0.0005 * total


def test_sample_keeps_whole_sessions(spark):
    folder = tables_dir("sf0.01")
    sample = approx.sample_sessions(spark, folder)
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    chosen = sample.select("sessionId").distinct()
    assert log.join(chosen, "sessionId", "left_semi").count() == sample.count()
    sessions = log.select("sessionId").distinct().count()
    k = chosen.count()
    assert abs(k - 0.01 * sessions) <= 5 * (sessions * 0.01 * 0.99) ** 0.5


def test_artist_groups_equal_union_find(spark):
    from collections import defaultdict

    from playmart.plans import quality

    folder = tables_dir("sf0.01")
    rows = duckdb.connect().execute(
        f"SELECT artist_id, artist_name, song_id FROM '{folder}/song_records.parquet' WHERE artist_id IS NOT NULL"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(set)
    for aid, name, sid in rows:
        find(aid)
        if name is not None:
            by_link[("n", name)].add(aid)
        if sid is not None:
            by_link[("s", sid)].add(aid)
    for ids in by_link.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for aid in parent:
        members[find(aid)].append(aid)
    expect = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.artist_id: (r.group_id, r.group_size) for r in quality.artist_identity_groups(spark, folder).collect()}
    assert got == expect
    assert any(size > 1 for _, size in got.values())


def _fact_rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_warehouse_fact_equals_distinct_matches(spark):
    folder = tables_dir("sf0.01")
    cols = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    sql = f"""
      SELECT DISTINCT make_timestamp((p.ts // 1000) * 1000000), CAST(nullif(p.userId, '') AS BIGINT), p.level,
             s.song_id, s.artist_id, p.sessionId, p.location, p.userAgent
      FROM '{folder}/listen_log.parquet' p JOIN '{folder}/song_records.parquet' s
        ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
      WHERE p.page = 'NextSong' AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
        -- staged song text is cut to 256 bytes, so longer values cannot match a play
        AND octet_length(encode(s.title)) <= 256 AND octet_length(encode(s.artist_name)) <= 256
        AND octet_length(encode(s.song_id)) <= 256 AND octet_length(encode(s.artist_id)) <= 256"""
    expect = Counter(duckdb.connect().execute("SET TimeZone='UTC'; " + sql).fetchall())
    fact = warehouse.warehouse_songplays(spark, folder)
    assert _fact_rows(fact, cols) == expect
    ids = [r.songplay_id for r in fact.select("songplay_id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 0


def test_skipped_plays_equal_per_session_scan(spark):
    from collections import defaultdict

    from playmart.plans import activity

    folder = tables_dir("sf0.01")
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT * EXCLUDE (ingest_seq, source_file) FROM '{folder}/listen_log.parquet' "
        "WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL"
    ).fetchdf()
    per_session = defaultdict(list)
    for r in rows.itertuples():
        per_session[r.sessionId].append((r.ts, r.itemInSession, r.song, r.artist, r.length))
    stats = defaultdict(lambda: [0, 0, 0])
    for plays in per_session.values():
        plays.sort(key=lambda p: (p[0], p[1], p[2], p[3], -1e300 if p[4] != p[4] else p[4]))
        for i, (ts, _, song, artist, length) in enumerate(plays):
            s = stats[(song, artist)]
            s[0] += 1
            if i + 1 < len(plays) and length == length:
                s[1] += 1
                if plays[i + 1][0] - ts < length * 500.0:
                    s[2] += 1
    got = {(r.song, r.artist): [r.plays, r.judged, r.skips] for r in activity.skipped_plays(spark, folder).collect()}
    assert got == {k: v for k, v in stats.items()}
    assert sum(v[2] for v in got.values()) > 0


def test_row_numbers_follow_stored_order(spark):
    from pyspark.sql import Window

    folder = tables_dir("sf0.01")
    rows = keyed.inputs.csv_rows(spark, folder)
    got = keyed.row_numbers(rows, rows).select("_order", "row_no")
    expect = rows.select("_order", F.row_number().over(Window.partitionBy("source_file").orderBy("_order")).alias("row_no"))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def _copy_tables(spark, scratch, *names):
    """The smallest tables in a new folder, for a test that changes them."""
    for name in names:
        read_table(spark, tables_dir("sf0.001"), name).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_a_crash_after_the_star_is_published_loads_nothing_twice(spark, scratch, monkeypatch):
    from playmart.plans import incremental
    from playmart.sources.store import TableSet

    folder = tables_dir("sf0.001")
    read_table(spark, folder, "load_manifest").write.parquet(f"{scratch}/manifest")
    commit = TableSet.commit

    def commit_then_stop(self, *args):
        commit(self, *args)
        raise KeyboardInterrupt

    monkeypatch.setattr(TableSet, "commit", commit_then_stop)
    with pytest.raises(KeyboardInterrupt):
        incremental.resume_load(spark, folder, f"{scratch}/manifest", f"{scratch}/star")
    monkeypatch.undo()
    star = TableSet(spark, f"{scratch}/star")
    facts, folders = star.read("songplays").count(), star.folders("songplays")
    incremental.resume_load(spark, folder, f"{scratch}/manifest", f"{scratch}/star")
    assert facts and star.read("songplays").count() == facts and star.folders("songplays") == folders


def test_null_session_ids_are_counted_not_fatal(spark, scratch):
    from playmart.plans import warehouse

    folder = _copy_tables(spark, f"{scratch}/in", "song_records")
    log = read_table(spark, tables_dir("sf0.001"), "listen_log")
    log.withColumn("sessionId", F.when(F.col("ingest_seq") % 50 != 0, F.col("sessionId"))).write.parquet(f"{folder}/listen_log.parquet")
    missing = log.where("ingest_seq % 50 = 0").count()
    rows = {(r.table_name, r.column_name): (r.null_count, r.failed) for r in warehouse.required_null_counts(spark, folder).collect()}
    assert missing and rows["staging_events", "session_id"] == (missing, True)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_warehouse_counts_rows_and_nulls_while_writing(spark, scratch, tables):
    root = tables_dir(tables)
    log, songs = read_table(spark, root, "listen_log"), read_table(spark, root, "song_records")
    folder = warehouse.WarehouseFolder(spark, scratch)
    for run in (1, 2):
        counts = {r.table_name: r.row_count for r in warehouse.load_warehouse(log, songs, folder).collect()}
        assert counts == {name: folder.read(name).count() for name in ["staging_events", "staging_songs", *warehouse.STAR_ORDER]}
        assert counts["staging_events"] == run * log.count()
    nulls = {(r.table_name, c): n for r in folder.loads().collect() for c, n in r.nulls.items()}
    expected = warehouse.required_null_counts(spark, root).collect()
    assert nulls == {(r.table_name, r.column_name): r.null_count for r in expected}


def test_warehouse_loads_empty_tables(spark, scratch):
    root = tables_dir("sf0.001")
    log, songs = (read_table(spark, root, name).where("false") for name in ("listen_log", "song_records"))
    counts = warehouse.load_warehouse(log, songs, warehouse.WarehouseFolder(spark, scratch)).collect()
    assert len(counts) == 7 and all(r.row_count == 0 for r in counts)


def test_warehouse_notes_what_was_appended_when_another_table_fails(spark, scratch):
    root = tables_dir("sf0.001")
    log, songs = read_table(spark, root, "listen_log"), read_table(spark, root, "song_records")
    folder = warehouse.WarehouseFolder(spark, scratch)
    with pytest.raises(PySparkException):
        warehouse.load_warehouse(log.withColumn("sessionId", F.lit(None).cast("long")), songs, folder)
    assert [(r.table_name, r.row_count) for r in folder.counts().collect()] == [("staging_songs", songs.count())]
    assert not folder.has("users")


def test_plays_move_once_to_the_warehouse_match(spark):
    root = tables_dir("sf0.001")
    matched = warehouse.matched_plays_from(warehouse.staged_events(spark, root), warehouse.staged_songs(spark, root))
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2  # the records before the join, the fact after it
