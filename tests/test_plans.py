"""Physical plans: no Python in the hot path, no products, filters and columns
pushed into scans, bucket pruning on keyed lookups, and table resets."""

import uuid

import pytest

from playmart.operators.filters import concat_batches, preview
from playmart.plans import activity, incremental, keyed, warehouse
from playmart.schemas import INCREMENTAL_STAR
from playmart.sources.writers import reset_tables
from support import tables_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    activity.top_songs, activity.daily_activity, activity.user_summary, activity.user_level_history,
    activity.rolling_active_listeners, warehouse.warehouse_songplays, incremental.play_match_report,
])
def test_no_python_and_no_products(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_play_filter_and_columns_reach_the_scan(spark):
    df = activity.plays_by_hour(spark, tables_dir("sf0.01"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in text


def test_narrow_report_reads_few_columns(spark):
    df = warehouse.warehouse_time(spark, tables_dir("sf0.01"))
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "userAgent" not in scan and "location" not in scan


def test_keyed_lookup_prunes_buckets(spark):
    from playmart.session import fresh_path

    folder = tables_dir("sf0.01")
    base = fresh_path(spark, "keyed")
    extract = keyed.read_extract(spark, keyed.write_extract(
        keyed.extract_rows_from(keyed.inputs.csv_rows(spark, folder)), f"{base}/extract"))
    table = keyed.store_lookup(keyed.keyed_user_sessions_from(extract), "user_session", base)

    # Spark gives several small files to a scan task, so one bucket means one task.
    assert spark.table(table).rdd.getNumPartitions() > 1
    assert spark.table(table).where("user_id = 7").rdd.getNumPartitions() == 1
    items = [(r.session_id, r.item_in_session) for r in keyed.clustered_read(spark, table, {"user_id": 7}).collect()]
    assert items and items == sorted(items)


def test_reset_tables_is_idempotent(spark):
    database = f"star_reset_{uuid.uuid4().hex[:8]}"
    reports = []
    for turn in range(3):
        reports.append([tuple(r) for r in reset_tables(spark, database, INCREMENTAL_STAR).collect()])
        assert all(spark.table(f"{database}.{name}").count() == 0 for name in INCREMENTAL_STAR)
        if turn == 0:
            song = spark.createDataFrame([("S1", "T", "A1", 2000, 1.0)], INCREMENTAL_STAR["songs"].schema)
            song.union(song).write.insertInto(f"{database}.songs")
            assert spark.table(f"{database}.songs").count() == 2
    assert reports[0] == reports[2] and {r[5] for r in reports[0]} == {0}
    assert {r[0]: r[5] for r in reports[1]} == dict.fromkeys(INCREMENTAL_STAR, 0) | {"songs": 2}
    assert [r[2:5] for r in reports[0] if r[0] == "artists"] == [
        ("artist_id", "string", True), ("name", "string", True), ("location", "string", False),
        ("latitude", "double", False), ("longitude", "double", False),
    ]


def test_a_lookup_reads_a_small_share_of_its_table(spark):
    folder = tables_dir("sf0.1")
    table = keyed.stored_lookup(spark, folder, "music_app_history")
    assert table == keyed.stored_lookup(spark, folder, "music_app_history")
    one = spark.table(table).first()
    df = keyed.song_at(spark, folder, one.session_id, one.item_in_session)
    assert [r.artist_name for r in df.collect()] == [one.artist_name]
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert "Scan parquet" in scan.nodeName()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 0.3 * spark.table(table).count()


def test_concat_and_preview(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "y")], "id int, w string")
    both = concat_batches(a, b)
    assert both.count() == 3 and both.columns == ["k", "v"]
    assert [r.k for r in preview(both, 2, ["k"]).collect()] == [1, 1]


def test_databases_live_in_the_shared_folder(spark):
    from playmart.session import checkpoint_root, create_database

    create_database(spark, "placement_test")
    rows = {r[0]: r[1] for r in spark.sql("DESCRIBE DATABASE placement_test").collect()}
    root = checkpoint_root(spark).split(":", 1)[-1]
    assert root in rows["Location"]
