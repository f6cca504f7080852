"""Operators checked against brute-force Python on small rows built here."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.text import coerce, region_code, truncate_bytes
from playmart.operators.graph import connected_components, group_edges
from playmart.operators.ids import sequential_id
from playmart.operators.merge import insert_ignore, upsert_columns, upsert_rows
from playmart.operators.ranking import top_k_with_ties
from playmart.operators.runs import run_starts
from playmart.operators.sketches import heavy_hitters, sample_by_key


def test_truncate_bytes(spark):
    texts = ["a" * 300, "€" * 100, "x" + "😀" * 70, "short", "", None, "é" * 128, "a" + "é" * 128]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(truncate_bytes(F.col("s"), 256).alias("t")).collect()]
    for src, cut in zip(texts, got):
        if src is None:
            assert cut is None
            continue
        raw = src.encode()
        expect = src
        while len(expect.encode()) > 256:
            expect = expect[:-1]
        assert cut == expect, (src[:10], len(raw))
    assert len(got[0]) == 256 and len(got[1]) == 85


def test_coerce_fails_on_bad_text(spark):
    df = spark.createDataFrame([("1",), (" 2 ",), ("",)], "v string")
    ok = df.select(coerce(F.col("v"), "v", T.LongType(), empty_as_null=True).alias("n")).collect()
    assert [r.n for r in ok] == [1, 2, None]
    with pytest.raises(PySparkException):
        df.select(coerce(F.col("v"), "v", T.LongType()).alias("n")).collect()
    bad = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(PySparkException):
        bad.select(coerce(F.col("v"), "v", T.IntegerType(), empty_as_null=True)).collect()


def test_region_code(spark):
    df = spark.createDataFrame([("Town, ST",), ("A, B,  NY-NJ ",), ("Solo ",), (None,), ("End,",)], "l string")
    got = [r.r for r in df.select(region_code(F.col("l")).alias("r")).collect()]
    assert got == ["ST", "NY-NJ", "Solo", None, ""]


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t[: len(key)]))


def test_merges_follow_load_order_and_are_idempotent(spark):
    target = spark.createDataFrame([(1, "t1", "old"), (2, "t2", "old")], "k int, name string, level string")
    batch = spark.createDataFrame(
        [(2, "b2", "mid", 1), (3, "b3a", "x", 2), (3, "b3b", "y", 3), (2, "b2z", "new", 4)],
        "k int, name string, level string, seq int",
    )
    ins = insert_ignore(target, batch, ["k"], F.col("seq"))
    assert _rows(ins, ["k"]) == [(1, "t1", "old"), (2, "t2", "old"), (3, "b3a", "x")]
    up = upsert_columns(target, batch, ["k"], ["level"], F.col("seq"))
    assert _rows(up, ["k"]) == [(1, "t1", "old"), (2, "t2", "new"), (3, "b3a", "y")]
    last = upsert_rows(target, batch, ["k"], F.col("seq"))
    assert _rows(last, ["k"]) == [(1, "t1", "old"), (2, "b2z", "new"), (3, "b3b", "y")]
    # merging the same batch again changes nothing
    assert _rows(insert_ignore(ins, batch, ["k"], F.col("seq")), ["k"]) == _rows(ins, ["k"])
    assert _rows(upsert_rows(last, batch, ["k"], F.col("seq")), ["k"]) == _rows(last, ["k"])
    # two batches in order equal their concatenation
    first = batch.where("seq <= 2")
    second = batch.where("seq > 2")
    two_steps = upsert_columns(upsert_columns(target, first, ["k"], ["level"], F.col("seq")),
                               second, ["k"], ["level"], F.col("seq"))
    assert _rows(two_steps, ["k"]) == _rows(up, ["k"])


def test_sequential_id_is_dense_in_order(spark):
    values = list(range(1000))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "seq long").repartition(7)
    got = sequential_id(df, ["seq"], start=5, name="id", partitions=4).collect()
    assert sorted((r.seq, r.id) for r in got) == [(v, v + 5) for v in range(1000)]


def test_top_k_with_ties_matches_rank_definition(spark):
    rng = random.Random(7)
    rows = [(f"s{i}", rng.choice([1, 2, 2, 3, 5, 5, 5, 9])) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, plays long")
    for k in (1, 3, 10, 150, 500):
        got = {(r.name, r.rank) for r in top_k_with_ties(df, k, "plays").collect()}
        expect = set()
        for name, p in rows:
            rank = 1 + sum(1 for _, q in rows if q > p)
            if rank <= k:
                expect.add((name, rank))
        assert got == expect


def test_run_starts_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    seq = 0
    for user in range(6):
        ts = 1_000_000
        level = "free"
        for _ in range(rng.randint(1, 60)):
            ts += rng.choice([0, 1, 30_000, 61_000, 3_600_000])
            if rng.random() < 0.2:
                level = "paid" if level == "free" else "free"
            seq += 1
            rows.append((user, ts, seq, level))
    df = spark.createDataFrame(rows, "u int, ts long, seq long, level string")
    got = sorted(
        (r.u, r.level, r.start_ms, r.next_start_ms, r.is_current, r.prev_level)
        for r in run_starts(df, "u", "ts", "seq", "level", bucket_ms=60_000).collect()
    )
    expect = []
    by_user = defaultdict(list)
    for u, ts, s, lv in rows:
        by_user[u].append((ts, s, lv))
    for u, seqs in by_user.items():
        seqs.sort()
        starts = [(ts, lv, prev) for i, (ts, s, lv) in enumerate(seqs)
                  for prev in [seqs[i - 1][2] if i else None] if i == 0 or prev != lv]
        for j, (ts, lv, prev) in enumerate(starts):
            nxt = starts[j + 1][0] if j + 1 < len(starts) else None
            expect.append((u, lv, ts, nxt, nxt is None and j == len(starts) - 1, prev))
    assert got == sorted(expect)


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    members = [(f"A{rng.randint(0, 60):02d}", f"N{rng.randint(0, 45)}") for _ in range(80)]
    members += [(f"A{i:02d}", f"chain{i}") for i in range(30)] + [(f"A{i + 1:02d}", f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(members, "node string, grp string")
    nodes = df.select(F.col("node").alias("id")).distinct()
    labels = {r.id: r.label for r in connected_components(nodes, group_edges(df, "node", "grp")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for n, g in members:
        groups[g].append(n)
    for ns in groups.values():
        for n in ns:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(set)
    for n, _ in members:
        comp[find(n)].add(n)
    expect = {n: min(c) for c in comp.values() for n in c}
    assert labels == expect


def test_heavy_hitters_bounds(spark):
    # made-up skewed play stream: a few hot items and a long tail
    rng = random.Random(2)
    items = [f"hot{i}" for i in range(5)] * 400 + [f"t{rng.randint(0, 5000)}" for _ in range(18000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x, "a") for x in items], "song string, artist string").repartition(5)
    n = len(items)
    exact = Counter(items)
    found = {r.song: r.estimate for r in heavy_hitters(df, ["song", "artist"], 0.01, 0.004).collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in found
    for item, est in found.items():
        assert exact[item] >= (0.01 - 0.004) * n - 1e-9
        assert exact[item] - 0.004 * n <= est <= exact[item]


def test_sampling_depends_only_on_key(spark):
    df = spark.range(0, 20000).select((F.col("id") % 5000).alias("k"), F.col("id"))
    a = {r.k for r in sample_by_key(df, "k", 0.1, 9).collect()}
    b = {r.k for r in sample_by_key(df.repartition(13), "k", 0.1, 9).collect()}
    assert a == b
    assert abs(len(a) - 500) < 5 * (5000 * 0.1 * 0.9) ** 0.5
    rows = sample_by_key(df, "k", 0.1, 9).groupBy("k").count().collect()
    assert all(r["count"] == 4 for r in rows)


def test_with_next_matches_sorted_successor(spark):
    from playmart.operators.sequence import with_next

    rng = random.Random(13)
    rows, seq = [], 0
    for key in range(5):
        ts = 0
        for _ in range(rng.randint(1, 80)):
            ts += rng.choice([0, 1, 500, 3_600_000, 7_300_000])
            seq += 1
            rows.append((key, ts, seq, f"v{seq}"))
    df = spark.createDataFrame(rows, "k int, ts long, seq long, v string")
    got = {r.seq: (r.next_ts, r.next_seq, r.next_v) for r in with_next(df, "k", "ts", "seq", ["v"], bucket_ms=3_600_000).collect()}
    expect = {}
    for key in range(5):
        mine = sorted((ts, s, v) for k, ts, s, v in rows if k == key)
        for i, (ts, s, v) in enumerate(mine):
            expect[s] = mine[i + 1] if i + 1 < len(mine) else (None, None, None)
    assert got == expect


def test_previous_and_segment_starts_match_scan(spark):
    from playmart.operators.sequence import carry_forward_start, with_previous

    rng = random.Random(17)
    rows, seq = [], 0
    for key in range(4):
        ts = 0
        for _ in range(rng.randint(1, 90)):
            ts += rng.choice([0, 10, 1_000_000, 2_000_000, 9_000_000])
            seq += 1
            rows.append((key, ts, seq))
    df = spark.createDataFrame(rows, "k int, ts long, seq long")
    prev = with_previous(df, "k", "ts", "seq", ["ts", "seq"], bucket_ms=3_600_000)
    flagged = prev.withColumn("start", F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > 1_800_000))
    got = {r.seq: (r.prev_seq, r.segment_start)
           for r in carry_forward_start(flagged, "k", "ts", "seq", "start", bucket_ms=3_600_000).collect()}
    expect = {}
    for key in range(4):
        mine = sorted((ts, s) for k, ts, s in rows if k == key)
        start = None
        for i, (ts, s) in enumerate(mine):
            if i == 0 or ts - mine[i - 1][0] > 1_800_000:
                start = ts
            expect[s] = (mine[i - 1][1] if i else None, start)
    assert got == expect


def test_components_of_a_long_shuffled_chain_take_few_rounds(spark):
    import random

    from playmart.operators.graph import connected_components

    ids = list(range(2000))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    rounds = []
    labels = connected_components(spark.range(2001), edges, on_round=rounds.append)
    assert {(r.label, r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 2000), (2000, 1)}
    assert len(rounds) <= 15


def test_numbers_must_be_numbers_to_the_end(spark):
    import pytest
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from playmart.functions.text import coerce, is_whole_number, simple_lower

    one = lambda text: spark.createDataFrame([(text,)], "c string")
    assert one(" 1.5 ").select(coerce(F.col("c"), "c", T.DoubleType())).first()[0] == 1.5
    with pytest.raises(Exception, match="cannot convert"):
        one("1.5d").select(coerce(F.col("c"), "c", T.DoubleType())).collect()
    assert not one("123\n").select(is_whole_number(F.col("c"))).first()[0]
    assert one("ΟΔΟΣ İX").select(simple_lower(F.col("c"))).first()[0] == "οδοσ ix"


def test_replays_are_told_apart_by_every_column_while_few_are_moved(spark):
    from playmart.operators.filters import distinct_events
    from playmart.schemas import LISTEN_LOG

    # Made-up records: 0 and 1 are one event; in the others the same text stands in another column, or none does.
    given = [{"song": "a"}, {"song": "a"}, {"artist": "a"}, {"song": "a", "artist": "a"}, {"song": ""}, {}]
    rows = [tuple((row | {"ingest_seq": i, "source_file": f"f{i}", "userId": "7"}).get(c) for c in LISTEN_LOG.names) for i, row in enumerate(given)]
    log = spark.createDataFrame(rows, LISTEN_LOG)
    events = distinct_events(log, ["userId"])
    assert [r.userId for r in events.collect()] == ["7"] * 5
    first = distinct_events(log, ["userId"], keep_first_delivery=True)
    assert sorted((r.ingest_seq, r.source_file) for r in first.collect()) == [(i, f"f{i}") for i in (0, 2, 3, 4, 5)]
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("userAgent" in line for line in grouped)
