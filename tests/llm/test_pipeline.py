"""The corpus pipeline from raw documents to packed sequences."""

import os
import random
from collections import defaultdict

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, _, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_sequences_follow_the_order_of_uneven_files(spark, scratch):
    rng = random.Random(1)
    rows = [(i, "word " * rng.choice([1, 5, 300, 3000] if i < 300 else [1]), "a") for i in range(1000)]
    folder = f"{scratch}/docs"
    # Files of very different sizes, which Spark reads back largest first.
    df = spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], SCHEMA).repartitionByRange(24, "doc_id").sortWithinPartitions("doc_id")
    df.write.parquet(folder)
    placed = defaultdict(list)
    for r in corpus_pipeline.packed(spark, spark.read.parquet(folder), "").collect():
        placed[r.sequence_id].append(r.doc_id)
    order = [placed[s] for s in sorted(placed)]
    parts = [r[0] for r in spark.read.parquet(folder).selectExpr("_metadata.file_name f", "doc_id").groupBy("f").agg({"doc_id": "max"}).orderBy("f").select("max(doc_id)").collect()]
    part_of = lambda doc: sum(doc > last for last in parts)
    found = [{part_of(d) for d in docs} for docs in order]
    assert all(len(f) == 1 for f in found) and [min(f) for f in found] == sorted(min(f) for f in found)
    assert {d for docs in order for d in docs} == set(range(1000))


def test_pipeline_drops_what_its_stages_name(spark, scratch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(2000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    rows = [(i, text(120) + "\nRead more here", "ab"[i % 2]) for i in range(60)]
    rows += [(100, rows[0][1], "a"), (101, "too short", "a"), (102, None, None), (103, "again and again " * 60, "b")]
    folder = tables(spark, scratch, rows)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test-stage")
        kept[name] = docs
    assert all(df.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") for df in list(kept.values())[:-1])
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert ids["quality rules"] == {*range(60), 100}
    assert not kept["line dedup"].where("text like '%Read more%'").count()
    assert ids["near duplicates"] == set(range(60))
    taken = ids["source mix"]
    assert taken == ids["packing"] and {i % 2 for i in taken} == {0, 1}


def test_pipeline_of_an_empty_table(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [(1, "x", "a")])).count() == 0
