"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases, these into phrases of phrases, and so on.  Where a
cut falls depends only on a few neighbouring symbols, through deterministic coin
tossing: each symbol is named after the lowest bit in which it differs from the
one before, again and again, until few names are left and no two neighbours
share one; a phrase begins at each name greater than both its neighbours.
Phrases are named by a hash of what they hold.  Equal passages therefore have
equal phrases inside, whatever stands before them.

A fingerprint keeps, for phrases of three sizes, a minimum hash in each of 64
slots.  The share of equal slots estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import text_key

#: Levels of phrases in a fingerprint: of about 8, 20 and 60 characters.
LEVELS = (2, 3, 4)
SLOTS = 64

#: Coin tosses that bring 64-bit names down to the names 0 to 5.
TOSSES = 4

#: Characters parsed at a time; one longer text is parsed alone.
STRETCH = 1 << 20


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _before(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[:-1]])


def tossed(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Names from 0 to 5 that differ between neighbours, for symbols that do.

    ``first`` marks where texts begin.
    """
    for _ in range(TOSSES):
        change = symbols ^ np.where(first, symbols ^ symbols.dtype.type(1), _before(symbols))
        bit = np.bitwise_count((change & (~change + change.dtype.type(1))) - change.dtype.type(1))
        symbols = (2 * bit + (symbols >> bit & symbols.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return symbols


def parsed(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that the symbols of one level make up, and which begin a text."""
    # A run of one symbol becomes one symbol, so that neighbours differ.
    runs = np.flatnonzero(first | (symbols != _before(symbols)))
    lengths = np.diff(runs, append=len(symbols)).astype(np.uint64)
    symbols, first = scrambled(symbols[runs].astype(np.uint64) + scrambled(lengths)), first[runs]
    names = tossed(symbols, first).astype(np.int8)
    after = np.where(np.append(first[1:], True), np.int8(-1), np.append(names[1:], np.int8(-1)))
    starts = np.flatnonzero(first | ((names > _before(names)) & (names > after)))
    place = np.arange(len(symbols), dtype=np.uint64) - np.repeat(starts, np.diff(starts, append=len(symbols))).astype(np.uint64)
    return scrambled(np.add.reduceat(scrambled(symbols + place), starts)), first[starts]


def _slots(texts: list[str]) -> np.ndarray:
    """One row per text, with a byte per level and slot; 0 marks an empty slot."""
    lengths = np.array([len(t) for t in texts])
    rows = np.flatnonzero(lengths)
    least = np.full((len(texts), len(LEVELS), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    if len(rows):
        symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        first = np.zeros(len(symbols), bool)
        first[np.cumsum(lengths[rows]) - lengths[rows]] = True
        for level in range(1, max(LEVELS) + 1):
            symbols, first = parsed(symbols, first)
            if level in LEVELS:
                row = rows[np.cumsum(first) - 1]
                np.minimum.at(least[:, LEVELS.index(level)], (row, symbols % np.uint64(SLOTS)), symbols // np.uint64(SLOTS))
    return np.where(least == np.iinfo(np.uint64).max, 0, 1 + least % np.uint64(255)).astype(np.uint8).reshape(len(texts), -1)


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of bytes for each text.  Memory holds about 40 bytes per character
    of ``STRETCH``, or of the longest text."""
    parts, some, size = [], [], 0
    for text in texts:
        if some and size + len(text) > STRETCH:
            parts.append(_slots(some))
            some, size = [], 0
        some.append(text)
        size += len(text)
    return np.concatenate([*parts, _slots(some)])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, row by row: the share of equal slots, on average over the levels.

    Slots empty in both do not count; two empty texts are alike.
    """
    a, b = (x.reshape(-1, len(LEVELS), SLOTS) for x in (a, b))
    used = ((a > 0) | (b > 0)).sum(axis=2)
    equal = ((a == b) & (a > 0)).sum(axis=2)
    return np.where(used > 0, equal / np.maximum(used, 1), 1.0).mean(axis=1)


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal digits) of each row; a missing text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [p.tobytes().hex() for p in fingerprints([t or "" for t in batch.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _cuts_below(cuts: list[int], value: Column) -> Column:
    """How many of the rising ``cuts`` lie below the value, by bisection."""
    table, at = F.lit(cuts), F.lit(0)
    steps = [1 << k for k in reversed(range(len(cuts).bit_length()))]
    if not steps:
        return at
    return F.aggregate(F.lit(steps), at, lambda at, step: F.when(F.get(table, at + step - 1) < value, at + step).otherwise(at))


def beside_next(docs: DataFrame, block_rows: int = 10_000, most_blocks: int = 50_000) -> DataFrame:
    """The rows in blocks, by falling doc_id, each block closed by the row that follows it.

    Returns doc_id, text and ``visits``, true for that closing row.  After the
    last row comes the first again.  Every block is one sorted partition.  Only
    the block limits and one key per block reach the driver.
    """
    # Falling ids as rising keys, rows without an id last; equal ids go by their texts.
    key = F.coalesce(F.bitwise_not("doc_id"), F.lit((1 << 63) - 1))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    blocks = min(most_blocks, math.ceil(rows.count() / block_rows))
    cuts = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        cuts = sorted(set(rows.agg(F.percentile_approx("key", shares, 20 * blocks).alias("cuts")).first()["cuts"]))
    placed = rows.withColumns({"block": _cuts_below(cuts, F.col("key")), "text_key": text_key(F.col("text"))})
    heads = [tuple(r) for r in placed.groupBy("block").agg(F.min(F.struct("key", "text_key")).alias("head")).select("block", "head.*").orderBy("block").collect()]
    before = [heads[i - 1][0] for i in range(len(heads))]
    visits = docs.sparkSession.createDataFrame(
        [(key, text, to) for (_, key, text), to in zip(heads, before)], "key long, text_key long, visited int"
    )
    # The key sets the block, so the block is no part of the condition: Spark would derive a filter on
    # ``visits`` from it, and cannot carry the bisection over to that side.
    return (
        placed.join(F.broadcast(visits), ["key", "text_key"], "left")
        .select("doc_id", "text", "key", "text_key", F.posexplode(F.array_compact(F.array("block", "visited"))).alias("visits", "to"))
        .repartitionById(len(cuts) + 1, "to")
        .sortWithinPartitions("visits", "key", "text_key")
        .select("doc_id", "text", (F.col("visits") > 0).alias("visits"))
    )


def compared_with_next(docs: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """Fingerprint each text, and the text with its second half replaced.

    The replacement is as much of the start of the next document's text, by
    falling doc_id (after the last comes the first), or all of it if it is shorter.
    Returns one row per input row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness of the text to the
    edited one and to the next document's.

    A missing text is empty, and empty texts are alike.  Rows that repeat a
    doc_id follow each other in an order set by their texts, and rows without one
    come last.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, visits = [], [], []
        prints = np.empty((0, len(LEVELS) * SLOTS), np.uint8)
        for batch in batches:
            new = batch.column("text").to_pylist()
            if not new:
                continue
            ids, texts, visits = ids + batch.column("doc_id").to_pylist(), texts + new, visits + batch.column("visits").to_pylist()
            prints = np.concatenate([prints, fingerprints(new)])
            n = visits.index(True) if True in visits else len(visits) - 1  # rows that have their next one here
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in pairwise(texts[: n + 1])]
            if edited:
                changed = fingerprints(edited)
                columns = {
                    "doc_id": pa.array(ids[:n], pa.int64()),
                    "n_chars": pa.array([len(t) for t in texts[:n]], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    "fingerprint": pa.array([p.tobytes().hex() for p in prints[:n]]),
                    "edited_fingerprint": pa.array([p.tobytes().hex() for p in changed]),
                    "near_edited": pa.array(likeness(prints[:n], changed)),
                    "near_next": pa.array(likeness(prints[:n], prints[1 : n + 1])),
                }
                yield pa.RecordBatch.from_pydict(columns)
            # The last row waits for the one after it.
            ids, texts, visits, prints = ids[-1:], texts[-1:], visits[-1:], prints[-1:]

    return beside_next(docs, block_rows).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
