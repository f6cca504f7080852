"""Readers and writers through real files."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from playmart.schemas import EVENT_EXTRACT, ddl
from playmart.sources.json_lines import bad_lines, field_report, load_json_auto, load_json_mapped, scan_lines
from playmart.sources.store import TableSet
from playmart.sources.writers import write_partitioned, write_quoted_csv, write_small_partitions


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def lines(spark, scratch, name, text):
    if not scratch.startswith("/"):
        pytest.skip("needs a local scratch folder")
    _write(f"{scratch}/{name}/a.json", text)
    return scan_lines(spark, f"{scratch}/{name}")


def test_json_staging_by_path(spark, scratch):
    schema = ddl("user_id BIGINT, ts BIGINT, status INT, name STRING")
    paths = ["$.who.u", "$.n", "$.s", "$.who['full name']"]
    good = lines(spark, scratch, "good", '{"who": {"u": "12", "full name": "A b"}, "n": 1.540919166796E12, "x": 5}\n\n{"who": {"u": "", "U": "7"}, "n": 7, "s": 200.0}\n')
    assert sorted(map(tuple, load_json_mapped(good, paths, schema).collect()), key=str) == [(12, 1540919166796, None, "A b"), (None, 7, 200, None)]
    with pytest.raises(ValueError):
        load_json_mapped(good, paths[:3], schema)
    # Made-up broken lines: each alone fails the load.
    bad = ["{broken", "12", "[1]", '{"s": 12.7}', '{"s": 3000000000}', '{"n": "x"}', '{"n": 1} {"n": 2}', '{"n": 1}, {"n": 2}', '{"n": true}']
    for i, line in enumerate(bad):
        with pytest.raises((PySparkException, Py4JJavaError)):
            load_json_mapped(lines(spark, scratch, f"bad{i}", '{"n": 1}\n' + line), paths, schema).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_json_mapped(good, paths, schema, required=["status"]).collect()


def test_json_staging_by_name_and_its_errors(spark, scratch):
    schema = ddl("song_id STRING, title STRING, year INT, duration DOUBLE")
    good = lines(spark, scratch, "songs", '{"title": "%s", "extra": 1}\n{"song_id": "S9", "year": null}\n' % ("€" * 100))
    rows = sorted(load_json_auto(good, schema).collect(), key=lambda r: r.song_id or "")
    assert len(rows[0].title) == 85 and rows[1].title is None and bad_lines(good, schema).isEmpty()
    text = '{"song_id": "S1"}\n\n{"song_id": "S2", "year": 12.7, "duration": "x"}\n{broken\n{"duration": 1e3}\n{"duration": "long"}'
    found = bad_lines(lines(spark, scratch, "bad", text), schema).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.column_name, r.line) for r in found] == [
        ("a.json", 3, "year", text.split("\n")[2]), ("a.json", 4, None, "{broken"), ("a.json", 6, "duration", '{"duration": "long"}'),
    ]


def test_field_report(spark, scratch):
    one = lines(spark, scratch, "a", '{"a": 218.0, "b": null, "c": {"x": 1}}\n{"a": 2, "b": "", "A": [1]}\nnot json')
    got = {(r.field, r.kind): tuple(r)[2:] for r in field_report(one).collect()}
    file = ("a.json", "a.json")
    assert got == {
        ("a", "number"): (2, 1, *file, True, False), ("b", "null"): (1, 1, *file, None, False), ("b", "text"): (1, 1, *file, None, False),
        ("c", "object"): (1, 1, *file, None, False), ("A", "list"): (1, 1, *file, None, False),
    }


def test_field_report_parses_each_line_once(spark, scratch):
    plan = field_report(lines(spark, scratch, "a", '{"a": 1}'))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == plan.count("schemaOfVariant(") == 1


def test_table_set_publishes_all_or_nothing(spark, scratch):
    store = TableSet(spark, scratch)
    assert store.current() is None
    v1 = store.publish({"a": spark.range(3), "b": spark.range(2)})
    assert store.read("a").count() == 3
    v2 = store.publish({"a": spark.range(5), "b": spark.range(1)})
    assert v2 > v1 and store.current() == v2 and store.read("a").count() == 5
    assert store.read("a", v1).count() == 3


def test_extract_order_survives_many_files_per_task(spark, scratch):
    from playmart.plans.keyed import read_extract
    from playmart.schemas import EVENT_EXTRACT

    # made-up rows; over 1,000 files in one task, so that file names sort out of order
    rows = [(str(i),) + ("x",) * (len(EVENT_EXTRACT) - 1) for i in range(1005)]
    df = spark.createDataFrame(rows, EVENT_EXTRACT).coalesce(1)
    write_quoted_csv(df, f"{scratch}/extract", max_records_per_file=1)
    got = [r[0] for r in read_extract(spark, f"{scratch}/extract").orderBy("_order").select("artist").collect()]
    assert got == [r[0] for r in rows]


SONGS = ddl("song_id STRING, duration DOUBLE, year BIGINT, artist_id STRING")


def awkward_songs(spark):
    """Made-up artist ids with characters that folder names escape, and missing ones."""
    ids = ["007", "a+b c/d%25=\u00e9", "\"#%'*/:=?\\{[]^\x7f\x01 ~&;,.", None]
    return spark.createDataFrame([(f"S{i}{y}", 1.5, y, a) for i, a in enumerate(ids * 2) for y in (0, 2007, None)], SONGS)


def partition_folders(root):
    return sorted(os.path.relpath(folder, root) for folder, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files))


def test_small_partitions_are_laid_out_as_spark_does(spark, scratch):
    if not scratch.startswith("/"):
        pytest.skip("needs a local scratch folder")
    songs, by = awkward_songs(spark), ["year", "artist_id"]
    write_partitioned(songs, f"{scratch}/spark", by)
    write_small_partitions(songs, f"file://{scratch}/small", by)
    assert partition_folders(f"{scratch}/small") == partition_folders(f"{scratch}/spark")
    assert sorted(map(str, spark.read.schema(SONGS).parquet(f"{scratch}/small").collect())) == sorted(map(str, songs.collect()))
    with pytest.raises(FileExistsError):
        write_small_partitions(songs, f"{scratch}/small", by)
