"""Spans that the text scanners find, as an array column."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int,base:boolean>>"


class Span(NamedTuple):
    """A stretch of a text in code points, ``end`` exclusive.  ``base`` spans
    come from fixed patterns, the others from a model."""

    kind: str
    start: int
    end: int
    base: bool = True


def in_order(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))


class Taken:
    """Tells whether a stretch overlaps any of the spans, by bisection."""

    def __init__(self, spans: Iterable[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for span in sorted(spans, key=lambda s: s.start):
            if self.ends and span.start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], span.end)
            else:
                self.starts.append(span.start)
                self.ends.append(span.end)

    def __call__(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def find_spans(docs: DataFrame, scan: Callable[[list[str]], Iterable[list[Span]]]) -> DataFrame:
    """Apply ``scan``, which takes a batch of texts, to all documents (NULL is empty).

    Returns doc_id and spans, one row per input row: repeated rows each have
    theirs, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = scan([text or "" for text in batch["text"]])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "spans": [[s._asdict() for s in spans] for spans in found],
            })

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)


def written(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_columns(kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the base spans by kind, their digest, and all spans in writing."""
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [*map(count, kinds), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")]
