"""Row filters, projections and replay removal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import LOG_EVENT_COLUMNS


def filter_plays(events: DataFrame, page_col: str = "page") -> DataFrame:
    """Keep song plays: ``page`` exactly ``NextSong``."""
    return events.where(F.col(page_col) == F.lit("NextSong"))


def filter_nonempty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL or the empty string; spaces count as a value."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != F.lit("")))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is set."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def project_columns(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Select and reorder columns by name or position."""
    return df.select(*[F.col(df.columns[c]) if isinstance(c, int) else F.col(c) for c in columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct over a projection; NULLs compare equal."""
    return (df.select(*columns) if columns else df).distinct()


def event_hashes() -> list[Column]:
    """96 bits that tell one event from another: hashes of all columns of a log record
    but its load position and file, and of which of them are NULL."""
    nulls = reduce(add, [F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(LOG_EVENT_COLUMNS)])
    return [F.xxhash64(*LOG_EVENT_COLUMNS, nulls).alias("_event_64"), F.hash(*LOG_EVENT_COLUMNS, nulls).alias("_event_32")]


def distinct_events(log: DataFrame, columns: Sequence[str] = LOG_EVENT_COLUMNS, keep_first_delivery: bool = False) -> DataFrame:
    """Remove replays from the listening log, keeping the event columns asked for.

    Records equal on every column except ``ingest_seq`` and ``source_file``
    are one event.  With ``keep_first_delivery`` each event also keeps the load
    position and file of its first delivery (lowest ``ingest_seq``).  Either way
    this is one hash aggregation with map-side combining.  It holds and moves
    ``columns`` and the event's hashes rather than whole records, so two events could
    only be taken for one if they agreed in all of ``columns`` and in 96 bits.
    """
    events = log.groupBy(*columns, *event_hashes())
    if not keep_first_delivery:
        return events.agg(F.lit(1).alias("_event")).select(*columns)
    first = F.min("ingest_seq").alias("ingest_seq"), F.min_by("source_file", "ingest_seq").alias("source_file")
    return events.agg(*first).select("ingest_seq", "source_file", *columns)


def nonempty_user(col: str = "userId"):
    """Condition: a logged-in listener (user id set and not empty)."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column position, keeping duplicates (UNION ALL)."""
    if not dfs:
        raise ValueError("at least one batch is required")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for a look by eye; pass ``order`` for a reproducible pick."""
    return (df.orderBy(*order) if order else df).limit(n)
