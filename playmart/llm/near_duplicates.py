"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints within 3 of 64 bits agree to within one bit in at least one of
their two 32-bit halves.  Each half therefore gets a vantage-point tree with
search radius 1.  All nodes of one level share a vantage point, and the level's
radius is the median distance to it, so a tree is fully described by a few
numbers however many fingerprints it holds.  A fingerprint belongs to the leaf
its distances lead to.  By the triangle inequality its matches can lie beyond a
node's radius only if its own distance is within 1 of it; then it visits that
branch too.  Leaves are the shards in which exact distances are computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import join_documents, sized, stored, text_key
from playmart.operators.graph import component_links

#: Shingles hashed at a time, which bounds the memory a very long text needs.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles (A-Z lower-cased).

    A bit is set if more than half of the shingles' hashes have it.  A text
    with fewer words than ``shingle`` has one shingle, all its words; one
    without words, or a missing one, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle, len(words))
    total, ones = len(words) - k + 1, np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        part = words[at : at + BLOCK + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return of(text)


def vantage_point(level: int) -> int:
    """The 32-bit vantage point of a tree level.

    Any two of the 31 points differ in exactly half of their bits, so distances
    to them are uncorrelated and each level splits what the others left together.
    """
    return sum((level & bit).bit_count() % 2 << bit for bit in range(32))


def _half(fingerprint: np.ndarray, tree: int) -> np.ndarray:
    return (fingerprint.view(np.uint64) >> np.uint64(32 * tree)).astype(np.uint32)


def tree_leaves(fingerprints: np.ndarray, tree: int, radii: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, leaf) for each fingerprint's own leaf and each leaf it visits.

    Of two fingerprints whose halves differ in at most one bit, at least one
    visits the other's leaf, or they share one.
    """
    found, leaf = fingerprints, np.zeros(len(fingerprints), np.int64)
    home = np.ones(len(fingerprints), bool)
    for level, radius in enumerate(radii, 1):
        away = np.bitwise_count(_half(found, tree) ^ np.uint32(vantage_point(level))).astype(np.int64)
        # Own leaves send visits outwards only; one of each pair visiting is enough.
        inside = np.where(home, away <= radius, away <= radius + 1)
        outside = away >= np.where(home, radius + 1, radius)
        visit = home & (away == radius)
        leaf = np.concatenate([2 * leaf[inside], 2 * leaf[outside] + 1, 2 * leaf[visit] + 1])
        found = np.concatenate([found[inside], found[outside], found[visit]])
        home = np.concatenate([home[inside], home[outside], np.zeros(visit.sum(), bool)])
    return found, leaf


def link_within(fingerprints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smallest linked one) that join whatever is connected
    by steps of at most ``distance`` bits: at most one link each, not all pairs."""
    rest, found, roots = np.unique(fingerprints), [], []
    while len(rest):
        root, rest = rest[0], rest[1:]
        todo = [root]
        while todo and len(rest):
            near = np.bitwise_count(rest.view(np.uint64) ^ todo.pop().view(np.uint64)) <= distance
            if near.any():
                new, rest = rest[near], rest[~near]
                found.append(new)
                roots.append(np.full(len(new), root))
                todo.extend(new)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *found]), np.concatenate([none, *roots])


def linked_fingerprints(distinct: DataFrame, distance: int = 3, leaf_rows: int = 1024, block_rows: int = 16_384) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``distance`` bits.

    ``distinct`` has one row per fingerprint in column ``fingerprint``.  The
    trees deepen as the table grows so that a leaf has about ``leaf_rows`` rows
    of its own.  A leaf that dense regions make much larger is compared in
    pairs of blocks, each in its own group of at most about twice ``block_rows``.
    """
    if distance > 3:
        raise ValueError("halves within one bit cover distances up to 3")
    total = distinct.count()
    depth = min(31, max(0, math.ceil(math.log2(max(1, total) / leaf_rows))))
    radii: list[list[int]] = [[], []]
    if depth:
        halves = [F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)]
        medians = distinct.agg(*(
            F.percentile_approx(F.bit_count(half.bitwiseXOR(F.lit(vantage_point(level)))), 0.5)
            for half in halves for level in range(1, depth + 1)
        )).first()
        radii = [list(medians[:depth]), list(medians[depth:])]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            for tree in (0, 1):
                for at in range(0, len(own), 4096):
                    found, leaf = tree_leaves(own[at : at + 4096], tree, radii[tree])
                    yield pd.DataFrame({"tree": tree, "leaf": leaf, "fingerprint": found})

    routed = stored(distinct.select("fingerprint").mapInPandas(route, "tree int, leaf long, fingerprint long"), "leaves")
    blocks = routed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = (
        routed.join(blocks, ["tree", "leaf"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("tree", "leaf", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fingerprint")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        src, dst = link_within(group["fingerprint"].to_numpy(np.int64), distance)
        return pd.DataFrame({"src": src, "dst": dst})

    return pairs.groupBy("tree", "leaf", "a", "b").applyInPandas(compare, "src long, dst long")


def fingerprint_roots(prints: DataFrame, distance: int = 3) -> DataFrame:
    """The group of each distinct fingerprint, named by a fingerprint in it (``root``),
    and the smallest doc_id with that fingerprint (``first_id``)."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = component_links(linked_fingerprints(distinct, distance)).select(F.col("src").alias("fingerprint"), "dst")
    return stored(
        distinct.join(links, "fingerprint", "left").withColumn("root", F.coalesce("dst", "fingerprint")), "roots"
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group the documents that chains of near-equal fingerprints connect.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of
    the group, with one row per input row.  Exact copies share one fingerprint
    and are linked once, whatever their number.  Missing and empty texts have
    fingerprint 0 and link like any other; rows without a doc_id get their
    group's id but never name a group, unless no member has one (then NULL).
    An empty table gives an empty result.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    rooted = fingerprint_roots(prints, distance)
    heads = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(heads, "root").select("fingerprint", "component_id"), "components")
    return prints.join(sized(named), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-equal documents.

    It is the row with the smallest doc_id; a row without one stays only if no
    row of its group has one.  Among different texts with that doc_id, the
    smallest hash decides; of rows that also repeat the text, any one stays.
    """
    prints = stored(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), fingerprint_column(F.col("text"), shingle).alias("fingerprint")),
        "fingerprints",
    )
    roots = fingerprint_roots(prints, distance).select("fingerprint", "root")
    texts = stored(
        prints.join(sized(roots), "fingerprint").groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n")), "group-texts"
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    heads = stored(texts.groupBy("root").agg(F.min(order).alias("head"), F.sum("n").alias("rows")).where("rows > 1"), "group-heads")
    # Texts that stay but occur in several rows go too, and come back once.
    members = texts.join(sized(heads), "root").withColumn("stays", order == F.col("head")).where("not stays or n > 1")
    dropped = stored(members.select("doc_id", "text_key", "stays"), "near-copies")
    kept = join_documents(docs, sized(dropped.drop("stays")), "left_anti").select("row.*")
    repeated = dropped.where("stays").drop("stays")
    if repeated.isEmpty():
        return kept
    copies = join_documents(docs, sized(repeated), "left_semi")
    once = copies.withColumns({"id": F.col("row.doc_id"), "key": text_key(F.col("row.text"))}).dropDuplicates(["id", "key"])
    return kept.unionByName(once.select("row.*"))
