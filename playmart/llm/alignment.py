"""Align the tokens that two tokenizers give the same text.

A byte-level vocabulary (A) and a sentence-piece model (B) cut a text at
different places.  Where both end a token, the text falls into groups; tokens of
one group cover the same bytes and are linked.  The common ends come from a
galloping intersection: each end of the shorter list is sought in the longer one
from where it should be, by steps that double, then by halving.  All ends of a
text gallop together, as arrays.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import sized, stored
from playmart.llm.packing import words

#: A pair of ids is one number: the A id times this, plus the B id.
IDS = 1 << 24

#: Groups with more links than this count equal ids first.
MANY = 4096

BYTE = re.compile("<0x([0-9A-F]{2})>")

NONE = np.empty(0, np.int64)


def common_ends(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``one`` and in ``other`` of the numbers that two rising lists share."""
    if len(one) > len(other):
        return common_ends(other, one)[::-1]
    if not len(one):
        return NONE, NONE
    # low is before the end sought, or -1; high is at it or after it, or past the list.
    low = high = np.arange(len(one)) * len(other) // len(one)
    low, high = low - 1, high.copy()
    step, open_ = 1, np.flatnonzero(other[high] < one)
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, len(other))
        open_ = open_[high[open_] < len(other)]
        step, open_ = 2 * step, open_[other[high[open_]] < one[open_]]
    step, open_ = 1, np.flatnonzero((low >= 0) & (other[low] >= one))
    while len(open_):
        high[open_] = low[open_]
        low[open_] = np.maximum(low[open_] - step, -1)
        open_ = open_[low[open_] >= 0]
        step, open_ = 2 * step, open_[other[low[open_]] >= one[open_]]
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        before = other[middle] < one[open_]
        low[open_[before]] = middle[before]
        high[open_[~before]] = middle[~before]
    found = np.flatnonzero(high < len(other))
    found = found[other[high[found]] == one[found]]
    return found, high[found]


def linked_pairs(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id pairs linked in groups of so many tokens each, and how often."""
    links, a_from, b_from = a_sizes * b_sizes, np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    few = np.flatnonzero(links <= MANY)
    group = np.repeat(few, links[few])
    place = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
    pairs, times = np.unique(
        a[a_from[group] + place // b_sizes[group]] * IDS + b[b_from[group] + place % b_sizes[group]], return_counts=True
    )
    if len(few) == len(links):
        return pairs, times
    all_pairs, all_times = [pairs], [times]
    for g in np.flatnonzero(links > MANY):
        a_ids, n = np.unique(a[a_from[g] : a_from[g] + a_sizes[g]], return_counts=True)
        b_ids, m = np.unique(b[b_from[g] : b_from[g] + b_sizes[g]], return_counts=True)
        all_pairs.append(np.add.outer(a_ids * IDS, b_ids).ravel())
        all_times.append(np.outer(n, m).ravel())
    pairs, place = np.unique(np.concatenate(all_pairs), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, place, np.concatenate(all_times))
    return pairs, times


class Aligner:
    """Two vocabularies, with the bytes of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.a = words(byte_vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        encoding = self.a.encoding
        a_bytes = [encoding.decode_single_token_bytes(i) for i in range(encoding.max_token_value + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in table]) for table in (a_bytes, self.b_bytes))
        # An id in writing, followed by what comes after it inside and at the end of its part of a group.
        self.written = [f"{i}{mark}" for i in range(len(a_bytes)) for mark in ",|"] + [f"{i}{mark}" for i in range(len(pieces)) for mark in ",;"]

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Numbers of A tokens, B tokens and groups, digest of the groups, linked id pairs and how often each is linked."""
        b_list = self.b.encode(text) if text else []
        spaced = " " + (text or "")
        if not text or b"".join(map(self.b_bytes.__getitem__, b_list)) != spaced.encode():
            return 0, 0, 0, "", NONE, NONE
        a, b = np.frombuffer(self.a.encode(spaced), "<u4").astype(np.int64), np.array(b_list, np.int64)
        a_last, b_last = common_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        a_sizes, b_sizes = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        # Each group is written as its A ids, then its B ids.
        a_marks, b_marks = 2 * a, 2 * (b + len(self.a_lengths))
        a_marks[a_last] += 1
        b_marks[b_last] += 1
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = a_marks
        marks[np.arange(len(b)) + np.repeat(a_last + 1, b_sizes)] = b_marks
        groups = "".join(map(self.written.__getitem__, marks.tolist()))[:-1]
        return len(a), len(b), len(a_last), hashlib.sha256(groups.encode()).hexdigest(), *linked_pairs(a, b, a_sizes, b_sizes)


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """The aligner of two vocabulary files, kept by the worker for later tasks."""
    return Aligner(byte_vocabulary, piece_model)


def linked_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per document the numbers of tokens and groups, the groups' digest, and its
    linked id pairs with how often each is linked (``links``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = aligner(byte_vocabulary, piece_model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [table.align(text) for text in part.column("text").to_pylist()]
                counts = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
                offsets = np.cumsum([0, *(len(f[4]) for f in found)], dtype=np.int32)
                pairs, times = (np.concatenate([f[i] for f in found]) for i in (4, 5))
                links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array([f[3] for f in found], pa.string()), pa.ListArray.from_arrays(offsets, links)],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<struct<pair:long,times:long>>"
    )


def pair_counts(links: DataFrame) -> DataFrame:
    """Of each linked id pair (``pair``, one row per document), how many documents
    hold it (``n_docs``), and whether no other pair of its A id is held by more (``best``)."""
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("n_docs")), "pair-counts")
    a_id = F.shiftright("pair", IDS.bit_length() - 1)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("most"))
    return counts.withColumn("a_id", a_id).join(most, "a_id").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Align two tokenizations of each text, and weigh the links by the whole corpus.

    ``byte_vocabulary`` is a byte-level vocabulary file of the tokenizers library,
    which encodes a space and the text; ``piece_model`` a sentence-piece model,
    which adds that space itself.  Every executor needs both files.  Returns one
    row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an
    A and a B token in one group), n_best (links whose id pair is held by as many
    documents as any of its A id), count_sum (documents holding the id pair, summed
    over links) and groups_sha256.

    A missing or empty text, and one that a tokenizer does not give back byte for
    byte, has no tokens: zeros and an empty digest.  Each of several rows with one
    doc_id counts as a document.  An empty table gives an empty result.
    """
    found = stored(linked_tokens(docs, byte_vocabulary, piece_model).withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = found.select("row", F.inline("links"))
    counts = sized(stored(pair_counts(links), "linked-pairs"))
    weighed = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return found.drop("links").join(weighed, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *map(number, ("n_links", "n_best", "count_sum")), "groups_sha256"
    )
