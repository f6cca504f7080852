"""Pack tokenised documents into training sequences of several lengths.

Full windows are cut from long documents first.  What remains of each document
is routed to the tier of the shortest power-of-two context that holds it.  Tiers
are packed from the longest down; a window's gap is filled with the largest
pieces from shorter tiers that fit, and at last by cutting one piece to size.
Every sequence is thus exactly full.  Each task packs the documents it reads, so
nothing is shuffled and memory holds one batch of remainders.

Sequences can be numbered by the places of their documents in the table, and so
keep a training order in which it was written, though Spark reads files in any order.
"""

from __future__ import annotations

import bisect
import json
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Token that ends every document.
END = (1).to_bytes(4, "little")

#: Words a Python worker remembers the tokens of (some 150 MB).
REMEMBERED = 600_000

#: A run of white space that the fast splitter, which recurses, cannot take.
LONG_GAP = re.compile(r"\s{20000}")

#: Characters of a text that are split into words at a time.
STRETCH = 1 << 20

#: Bits of a sequence number: rows of a file or task, and sequences of neighbouring rows.
ROW_BITS, SEQUENCE_BITS = 26, 18

SCHEMA = """doc_id long, start long, length long, ids_crc32 long, doc_tokens long,
            sequence_id long, offset long, sequence_tokens long, step_group long"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest, in order, from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Words(dict):
    """Token ids, as little-endian 32-bit numbers, of each word with a space before it.

    ``added`` has those of the vocabulary's added tokens, which stand for their
    whole text wherever it occurs; ``added_token`` finds them, longest first.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as file:
            model = json.load(file)
        if any(t[rule] for t in model["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        special = {t["id"] for t in model["added_tokens"]}
        self.added = {t["content"]: t["id"].to_bytes(4, "little") for t in model["added_tokens"]}
        self.added_token = re.compile("(%s)" % ("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or "(?!)"))
        to_byte = _byte_of_character()
        ranks = {bytes(to_byte[c] for c in word): i for word, i in model["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = vocabulary

    def encode(self, text: str) -> bytes:
        ids = self.slow.encode(text, add_special_tokens=False).ids if LONG_GAP.search(text) else self.encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    @cached_property
    def slow(self) -> Tokenizer:
        """Gives the same ids, for any text, in several times the time."""
        tokenizer = Tokenizer.from_file(self.vocabulary)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("a space beside other white space does not belong to the next word")
        ids = self.encode(" " + word)
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def words(vocabulary: str) -> Words:
    """The word table of a vocabulary file, kept by the worker for later tasks."""
    return Words(vocabulary)


def token_bytes(text: str | None, table: Words) -> bytes:
    """The tokens of a whole text, then the end token, as 32-bit numbers."""
    parts = table.added_token.split(text or "")
    return b"".join(table.added[p] if i % 2 else plain_bytes(p, table) for i, p in enumerate(parts)) + END


def plain_bytes(text: str, table: Words) -> bytes:
    """The tokens of a text without added tokens, as 32-bit numbers.

    A single space between other characters starts a new word, whose tokens do
    not depend on its neighbours; stretches with other white space around
    spaces are tokenised as they are.
    """
    out, at = [], 0
    while at < len(text):
        cut = WORD_START.search(text, at + STRETCH) if len(text) - at > STRETCH else None
        end = cut.start() if cut else len(text)
        part = text[at:end]
        first, *rest = (part[1:] if at else part).split(" ")
        try:
            if first and first[-1].isspace():
                raise ValueError
            head = table[first] if at else table.encode(first)
            out.append(head + b"".join(map(table.__getitem__, rest)))
        except ValueError:
            out.append(table.encode(part))
        at = end
    return b"".join(out)


WORD_START = re.compile(r"(?<=\S) (?=\S)")


def _pack(pieces: list[tuple[int, int, int]], context: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences, each a list of (length, document, start), of exactly a power of two.

    ``pieces`` are (length, document, start) with lengths below ``context``.  A
    tier's window starts with its longest piece; the pieces are kept sorted, so
    each gap is filled from the largest that fits down.
    """
    left = sorted(pieces)
    spare = sum(p[0] for p in left)
    while left:
        longest = left.pop()
        window = min(context, 1 << (longest[0] - 1).bit_length())
        if spare < window:
            window = 1 << (spare.bit_length() - 1)
        spare -= window
        if longest[0] > window:
            length, doc, start = longest
            bisect.insort(left, (length - window, doc, start + window))
            longest = (window, doc, start)
        sequence, gap = [longest], window - longest[0]
        while gap:
            at = bisect.bisect_right(left, (gap, float("inf"), 0))
            if at:
                piece = left.pop(at - 1)
            else:
                length, doc, start = left.pop(0)
                piece = (gap, doc, start)
                bisect.insort(left, (length - gap, doc, start + gap))
            sequence.append(piece)
            gap -= piece[0]
        yield sequence


def with_places(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``place``: the number of the part file that Spark wrote the
    row to, then the row's number in it; NULL if ``docs`` is not such a table."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    try:
        return docs.select("doc_id", "text", (F.shiftleft(part, ROW_BITS) + F.col("_metadata.row_index")).alias("place"))
    except AnalysisException as error:
        if not error.getCondition().startswith("UNRESOLVED_COLUMN"):
            raise
        return docs.select("doc_id", "text", F.lit(None).cast("long").alias("place"))


def pack_documents(
    docs: DataFrame, vocabulary: str, context: int = 2048, batch_rows: int = 4096, step_tokens: int = 1 << 16, in_order: bool = False
) -> DataFrame:
    """Cut and pack every document; returns one row per piece.

    ``vocabulary`` is the path, on every executor, of a byte-level BPE file of
    the tokenizers library.  ``context`` is the longest sequence, a power of
    two.  Columns: doc_id, start (tokens of the document before the piece),
    length, ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset (of the piece in its sequence), sequence_tokens and
    step_group, the first sequence of a group with nearly ``step_tokens``
    tokens.  Documents end with token 1, so a missing or empty text has one
    token.  Rows that repeat a doc_id are packed like any others; an empty table
    gives an empty result.

    With ``in_order``, ``docs`` must be one table that Spark wrote in training
    order; the sequences of each ``batch_rows`` neighbouring documents are then
    numbered after those of the rows before them.  Other sequence numbers depend
    on how the input is partitioned, but not on which executor runs a task or
    how often.
    """
    if context & (context - 1):
        raise ValueError("context must be a power of two")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, rows = words(vocabulary), []
        task = TaskContext.get().partitionId() << ROW_BITS
        sequence = group = 0
        packed, after = step_tokens, None

        def emit(sequences, docs) -> None:
            nonlocal sequence, group, packed
            for parts in sequences:
                offset, size = 0, sum(p[0] for p in parts)
                if packed + size > step_tokens:
                    group, packed = sequence, 0
                for length, doc, start in parts:
                    doc_id, base, ids, total = docs[doc]
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    rows.append((doc_id, base + start, length, crc, total, sequence, offset, size, group))
                    offset += length
                sequence, packed = sequence + 1, packed + size

        def emitted() -> pd.DataFrame:
            columns = [c.split()[0] for c in SCHEMA.split(",")]
            table = pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
            rows.clear()
            return table

        remainders, held, taken = [], [], 0
        for batch in batches:
            places = batch["place"].astype("Int64").tolist()
            for doc_id, text, place in zip(batch["doc_id"].astype("Int64").tolist(), batch["text"].tolist(), places):
                place = task if place is pd.NA else place
                if taken == batch_rows or place != after:
                    emit(_pack(remainders, context), held)
                    remainders, held, taken = [], [], 0
                    sequence = place << SEQUENCE_BITS
                ids = token_bytes(text, table)
                total = len(ids) // 4
                whole = total - total % context
                emit(([(context, 0, at)] for at in range(0, whole, context)), [(doc_id, 0, ids, total)])
                if whole < total:
                    held.append((doc_id, whole, ids[4 * whole :], total))
                    remainders.append((total - whole, len(held) - 1, 0))
                after, task, taken = place + 1, task + 1, taken + 1
            yield emitted()
        emit(_pack(remainders, context), held)
        yield emitted()

    placed = with_places(docs) if in_order else docs.select("doc_id", "text", F.lit(None).cast("long").alias("place"))
    return placed.mapInPandas(pack, SCHEMA)
