"""Corpus operators against plain Python on small rows, odd ones included."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import plain
from llm.rows import SCHEMA, made_up_rows
from playmart.llm import (
    exact_duplicates, mixing, near_duplicates, packing, personal_data, quality_rules, quality_score, repeated_lines,
    secrets, toxicity,
)
from playmart.llm.spans import Taken, span_columns


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def unsigned(n):
    return n % (1 << 64)


def test_near_duplicates_equal_all_pairs(docs, rows):
    got = {r.doc_id: (unsigned(r.fingerprint), r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == plain.components([r[:2] for r in rows])
    kept = near_duplicates.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in got.values()}


def test_each_group_of_near_duplicates_keeps_one_row(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(50)) for _ in range(5))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d), (None, e), (4, None), (5, "")]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (None, d), (None, e), (4, None)])


def test_tree_leaves_bring_every_close_pair_together(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(300)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for p in prints]
    prints += [prints[0] ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = near_duplicates.linked_fingerprints(df, leaf_rows=8, block_rows=32).collect()
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        assert a in root and b in root
        root[find(a)] = find(b)
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if unsigned(a ^ b).bit_count() <= 3:
                assert find(a) == find(b)


def test_exact_duplicates(docs, rows):
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates.exact_duplicate_groups(docs, capacity=200).collect()}
    assert got == plain.exact_groups([r[:2] for r in rows])


def test_each_task_owns_a_key_range(spark):
    keys = [(k << 50, 50) for k in range(-2000, 2000)] + [(7, 1000)]
    pages, tasks = exact_duplicates.index_pages(spark.createDataFrame(keys, "key long, bytes long"), capacity=300)
    rows = {r.key: r for r in pages.collect()}
    assert len(rows) == len(keys) and rows[7].pages == 4
    ranges = defaultdict(list)
    for key, _ in keys[:-1]:
        assert rows[key].pages == 1
        ranges[rows[key].owner].append(unsigned(key))
    ordered = sorted((min(r), max(r)) for r in ranges.values())
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:])) and max(map(len, ranges.values())) * 50 <= 300
    large = set(range(rows[7].owner, rows[7].owner + 4))
    assert not large & set(ranges) and max(large) == tasks - 1


def test_texts_with_one_key_are_chained():
    import pyarrow as pa

    rows = [(1, 5, "a", "A"), (2, 5, "b", "B"), (3, 5, "a", "A?"), (4, 6, "a", "A"), (5, 6, "", "E")]
    batches = [pa.RecordBatch.from_pylist([dict(zip(("doc_id", "key", "text", "text_sha256"), r)) for r in part]) for part in (rows[:2], rows[2:])]
    got = [tuple(r.values()) for b in exact_duplicates.chained(iter(batches)) for r in b.to_pylist()]
    assert got == [(1, 5, "A"), (2, 5, "B"), (3, 5, "A"), (4, 6, "A"), (5, 6, "E")]


def test_directory_doubles_only_where_it_is_full():
    cells = {0: 10, 1: 10, 2: 90, 3: 90, 12: 5}
    buckets = exact_duplicates.directory_buckets(cells, capacity=100, bits=4)
    assert buckets[0] == buckets[1] and buckets[2] != buckets[3] and buckets[12] not in (buckets[0], buckets[2])


def test_mix_meets_targets(docs, rows):
    sizes, source = Counter(), {r[0]: r[3] for r in rows}
    for r in rows:
        sizes[r[3]] += len(plain.words(r[1]))
    wanted, taken = plain.targets(sizes), Counter()
    for r in mixing.mix_plan(docs, block_rows=7).collect():
        assert r.source_size == sizes[source[r.doc_id]] and r.taken <= 3 * r.size
        assert r.target == pytest.approx(wanted[source[r.doc_id]])
        assert all(0 <= c.position <= 1 for c in r.copies)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    assert mixing.mixed(docs).columns == docs.columns


def test_common_lines(docs, rows):
    got = repeated_lines.drop_common_lines(docs, min_docs=5)
    found = {r[0]: tuple(r[1:]) for r in got.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()}
    assert found == plain.without_common_lines([r[:2] for r in rows], least=5)


def test_statistics_and_rules(spark, docs, rows):
    labels = spark.createDataFrame([(r[0], i % 2, 0) for i, r in enumerate(rows)], "doc_id long, quality int, toxic int")
    got = quality_rules.judge(docs, labels)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[n] for n in names) for r in got.collect()} == {r[0]: plain.statistics(r[1]) for r in rows}


def test_rules_find_a_planted_conjunction(spark):
    rng = random.Random(5)
    stats = []
    for i in range(1500):
        words, symbols = rng.randint(50, 500), rng.randint(0, 100)
        stats.append((i, words, 5 * words, symbols, 0, 0, words, 5, symbols > 0.3 * words and words < 200))
    df = spark.createDataFrame(
        stats, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct long, n_upper long, bad boolean"
    )
    verdict = df.withColumn("rejected", quality_rules.decision(quality_rules.learn_rules(df)) > 0)
    r = verdict.agg(F.count_if(F.expr("bad and rejected")).alias("hit"), F.count_if("bad").alias("bad"), F.count_if(F.expr("rejected and not bad")).alias("wrong")).first()
    assert r.hit > 0.7 * r.bad and r.wrong <= 0.05 * r.hit


def test_toxicity_ignores_neutral_mentions():
    rng = random.Random(1)
    filler = ["day", "house", "walk", "music", "green", "small"]
    texts, toxic = [], []
    for i in range(400):
        bad = i % 2 == 0
        # Made-up sentences in which toxic ones name a group far more often.
        words = rng.choices(filler, k=6) + (["vermin"] if bad and rng.random() < 0.8 else []) + (["muslims"] if rng.random() < (0.7 if bad else 0.05) else [])
        texts.append(toxicity.word_numbers(" ".join(words)))
        toxic.append(bad)
    mention = toxicity.word_numbers("muslims walk small house")
    plainly, fair = toxicity.fit(texts, toxic, penalty=0), toxicity.fit(texts, toxic, penalty=10)
    assert fair.score(mention) < 0.5 < plainly.score(mention)
    assert fair.score(toxicity.word_numbers("vermin walk")) > 0.9
    assert toxicity.fit([], []).score(mention) == 0.5


def test_discriminant_separates_held_out_rows():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(0, 1, (500, 10)), rng.normal(1, 3, (100, 10))
    model = quality_score.fit(np.concatenate([good[::2], bad[::2]]), np.arange(300) < 250)
    assert (model.score(good[1::2]) > 0.5).mean() > 0.95 and (model.score(bad[1::2]) < 0.5).mean() > 0.9
    alone = quality_score.fit(good[:3], np.ones(3, bool))
    assert np.isfinite(alone.score(good)).all()


def test_classifiers_score_every_row(spark, docs, rows):
    labels = spark.createDataFrame([(r[0], i % 2, i % 3 == 0) for i, r in enumerate(rows)], "doc_id long, quality int, toxic boolean")
    for score in (toxicity.toxicity(F.col("text"), toxicity.learn_toxicity(docs, labels)),
                  quality_score.quality(F.col("text"), quality_score.learn_quality(docs, labels))):
        assert docs.select(score.between(0, 1).alias("ok")).where("ok").count() == len(rows)


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "Mail a.b@c.example.org or 10.0.0.1, not 10.0.0.999. Call +1 (555) 010-4477, é 4111 1111 1111 1111."
    found = [(s.kind, text[s.start : s.end]) for s in personal_data.base_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-4477"), ("card", "4111 1111 1111 1111")]
    again = "Call +1 (555) 010-4477 today. " * 3 + "Her number (555) 010-4477 is new, from here 010-4477."
    others = [(i, "Call +1 (555) 01%d-4477" % (i % 10)) for i in range(10, 40)] + [(i, f"Order {77123450 + i} is on its way") for i in range(40, 100)]
    docs = spark.createDataFrame([(1, again), (2, None), (3, ""), (None, "order 5550104477"), *others], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).select("doc_id", *span_columns(personal_data.KINDS)).collect()}
    assert got[1].n_phone == 3 and got[1].spans.count("phone") == 5
    assert got[2].spans == "" == got[3].spans == got[None].spans


def test_repeats_of_a_phone_number_are_found_in_a_large_corpus(spark):
    # Invented numbers.
    rows = []
    for i in range(4000):
        number = f"{2025550000 + 7919 * i}"
        if i % 4:
            rows.append((i, f"Order {number} follows order {number[::-1]}"))
        else:
            rows.append((i, f"Call +1{number} today" + f", or {number} later" * (1 + i % 3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).select("doc_id", *span_columns(personal_data.KINDS)).collect()}
    assert all(got[i].count("phone") == (0 if i % 4 else 2 + i % 3) for i in got)


def test_secrets(spark):
    # Random strings made up for the test.
    rng = random.Random(4)
    value = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=n))
    rows = [(i, f'set token = "{value(32)}" for the configuration_of_service_number_2 handler') for i in range(200)]
    rows += [(1000, f"key {value(40)} end"), (1001, "the_configuration_of_service_number_2"), (1002, None), (1003, "AKIA" + "A1" * 8)]
    # Made up: a short password no pattern names, and identifiers.
    rows += [(1004, "pwd: aB3xK9qLm2Zt"), (1005, "kubernetes-ingress-nginx GetUserByIdAndName eth0_rx_bytes_total Straßenbahnhaltestelle")]
    prose = ["The transport company announced additional connections between neighbouring districts", "Several international organisations published their recommendations yesterday"]
    rows += [(2000 + i, prose[i % 2]) for i in range(200)]
    got = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", *span_columns(secrets.KINDS)).collect()}
    assert all(got[i].n_assign == 1 and "random" not in got[i].spans for i in range(200))
    assert got[1000].spans == "random:4:44" and got[1001].spans == "" == got[1002].spans and got[1003].n_access == 1
    assert got[1004].spans == "random:5:17" and got[1005].spans == ""


def test_scans_take_time_in_proportion_to_length():
    sums = "\n".join(f"{i:040x}  file_{i}.txt" for i in range(50_000))
    model = secrets.RandomStrings(np.zeros(69 * 69), np.zeros(69 * 69))
    taken = Taken(secrets.base_spans(sums))
    assert sum(not taken(*m.span()) for m in secrets.WORD.finditer(sums)) >= 50_000 and np.isfinite(model.score("abc"))
    for text in ("1" + "中文" * 500_000 + "@", "1" + " " * 1_000_000, "a@" * 500_000, "+1" + "." * 1_000_000, "1.1.1." + "0" * 1_000_000, "a." * 500_000 + "@"):
        base = personal_data.base_spans(text)
        personal_data.mentions(text, base)
        secrets.base_spans(text)


def test_zeros_before_an_address_part():
    text = "10.0.0." + "0" * 5000 + "1 and 10.0.0." + "0" * 5000 + "999"
    assert [s.kind for s in personal_data.base_spans(text)] == ["ip"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_packing_is_a_gapless_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs, path, context=256).collect():
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id])
        pieces[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts, full in [(pieces[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == full if full is not None else end <= 256 and end & (end - 1) == 0


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert exact_duplicates.exact_duplicate_groups(empty).count() == 0
    assert mixing.mixed(empty).count() == 0
    assert repeated_lines.drop_common_lines(empty).count() == 0
    assert quality_rules.keep_good(empty, labels).count() == 0
    assert empty.select(toxicity.toxicity(F.col("text"), toxicity.learn_toxicity(empty, labels))).count() == 0
    assert empty.select(quality_score.quality(F.col("text"), quality_score.learn_quality(empty, labels))).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0 == secrets.find_secrets(empty).count()
