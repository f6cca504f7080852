"""Exact duplicates by an extendible-hash index.

Every text has a 64-bit key.  A directory splits the key range by leading bits,
and doubles until each bucket holds at most a set number of bytes.  Each bucket
is owned by one task, which reads its texts in key order and chains those that
share a key: a text is compared byte for byte with the chain's members, and joins
the chain if it equals none.  A single key with too many bytes for a bucket gets
overflow pages, each owned by a task of its own; their chains meet by the digests
of their members.  The index's entries and pages are tables in the shared folder,
so a lost task reads its bucket again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import SPACES, sized, stored

#: Leading key bits that the directory can tell apart; its histogram has at most 2^16 rows.
DIRECTORY_BITS = 16

#: What a row takes besides its text, so that the copies of an empty text fill buckets too.
ROW_BYTES = 100


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def directory_buckets(cells: dict[int, int], capacity: int, bits: int = DIRECTORY_BITS) -> dict[int, int]:
    """Bucket number of each directory cell.

    ``cells`` maps the first ``bits`` bits of a key to the bytes stored there.
    Buckets start as the whole key range and split in two, by one more bit,
    while they hold more than ``capacity`` bytes and more than one cell.
    """
    buckets, number = {}, 0
    todo = [(sorted(cells), 0)]
    while todo:
        group, level = todo.pop()
        if level < bits and len(group) > 1 and sum(cells[c] for c in group) > capacity:
            bit = 1 << (bits - level - 1)
            halves = [c for c in group if c & bit], [c for c in group if not c & bit]
            todo += [(half, level + 1) for half in halves if half]
        else:
            buckets.update(dict.fromkeys(group, number))
            number += 1
    return buckets


def index_pages(repeated: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Give each key of ``repeated`` (key, bytes) to an owner task.

    Returns the table with ``owner``, the first task that owns the key, and
    ``pages``, the number of tasks from there on that share it, and the number of
    all tasks.  The driver sees a count per directory cell, and the keys too large
    for a bucket, of which there are no more than tasks.
    """
    spark = repeated.sparkSession
    repeated = repeated.withColumn("cell", F.shiftrightunsigned("key", 64 - DIRECTORY_BITS))
    large = repeated.where(F.col("bytes") > capacity).select("key", F.ceil(F.col("bytes") / capacity).cast("int").alias("pages")).collect()
    cells = repeated.where(F.col("bytes") <= capacity).groupBy("cell").agg(F.sum("bytes").alias("bytes")).collect()
    buckets = directory_buckets({r["cell"]: r["bytes"] for r in cells}, capacity)
    count = len(set(buckets.values()))
    firsts = list(accumulate((r["pages"] for r in large), initial=count))
    directory = spark.createDataFrame(sorted(buckets.items()), "cell long, bucket int")
    overflow = spark.createDataFrame([(r["key"], first, r["pages"]) for r, first in zip(large, firsts)], "key long, first int, pages int")
    pages = (
        repeated.join(F.broadcast(directory), "cell", "left").join(F.broadcast(overflow), "key", "left")
        .withColumns({"owner": F.coalesce("first", "bucket"), "pages": F.coalesce("pages", F.lit(1))})
        .drop("cell", "bucket", "first", "bytes")
    )
    return pages, max(1, firsts[-1])


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the chain member that each text of a bucket equals, by its digest.

    Rows come in key order.  Memory holds the different texts of one key, which
    is hardly ever more than one.
    """
    last, chain = None, []
    for batch in batches:
        found = []
        for key, text, digest in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "text_sha256"))):
            if key != last:
                last, chain = key, []
            member = next((name for other, name in chain if other == text), None)
            if member is None:
                chain.append((text, digest))
            found.append(member or digest)
        columns = [batch.column("doc_id"), batch.column("key"), pa.array(found, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "text_sha256"])


def exact_duplicate_groups(docs: DataFrame, capacity: int = 16 << 20) -> DataFrame:
    """Find the documents whose texts are equal but for the amount of white space.

    Returns doc_id, keep_id (the smallest doc_id with that text, which stays),
    group_size, kept and text_sha256 (of the normalised text), one row per
    input row.  A missing text equals an empty one.  If rows repeat a doc_id,
    all rows with the kept id count as kept; a row without doc_id is kept only
    if no row of its group has one.  An empty table gives an empty result.

    Only texts whose key occurs more than once are moved and compared, in tasks
    of about ``capacity`` bytes.  The copies of one text may fill many tasks.
    """
    text = (
        docs.select("doc_id", normalised(F.col("text")).alias("text"))
        .withColumn("key", F.xxhash64("text"))
        .withColumn("text_sha256", F.sha2("text", 256))
    )
    entries = stored(text.select("doc_id", "key", (F.octet_length("text") + ROW_BYTES).alias("bytes"), "text_sha256"), "index-entries")
    keys = entries.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("head_id"), F.sum("bytes").alias("bytes"))
    repeated = stored(keys.where("n > 1").drop("n"), "repeated-keys")
    pages, tasks = index_pages(repeated, capacity)
    pages = sized(stored(pages, "index-pages"))

    own = F.pmod(F.xxhash64("doc_id"), F.col("pages")).cast("int")
    owned = (
        text.join(pages, "key").withColumn("task", F.col("owner") + own)
        .repartitionById(tasks, "task").sortWithinPartitions("key")
        .select("doc_id", "key", "text", "text_sha256")
    )
    members = stored(owned.mapInArrow(chained, "doc_id long, key long, text_sha256 string"), "chains")
    groups = members.groupBy("key", "text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    copies = members.join(sized(stored(groups, "groups")), ["key", "text_sha256"]).select("doc_id", "keep_id", "group_size", "text_sha256")
    single = entries.join(pages, "key", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    return single.unionByName(copies).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
