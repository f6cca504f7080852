"""Remove lines that many documents share.

How many documents hold each line is kept in sorted runs of line hashes, level
by level: a new batch adds a run to the lowest level, and a full level is
compacted into one run of the next.  A batch is first anti-joined with the lines
that the runs already show to be common, since their counts decide nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import SPACE, join_documents, let, lower_ascii, sized, stored, text_key


class LineRuns:
    """Counts of documents by line hash, in levelled runs sorted by hash."""

    def __init__(self, common: int, fanout: int = 4):
        self.common, self.fanout = common, fanout
        self.levels: list[list[DataFrame]] = []

    def _common_lines(self) -> DataFrame | None:
        runs = [run.where(F.col("n_docs") >= self.common).select("line") for level in self.levels for run in level]
        return reduce(DataFrame.union, runs).distinct() if runs else None

    def add(self, counts: DataFrame, level: int = 0) -> None:
        """Add a batch of (line, n_docs), one row per line."""
        known = self._common_lines() if level == 0 else None
        new = counts if known is None else counts.join(known, "line", "left_anti")
        while len(self.levels) <= level:
            self.levels.append([])
        run = stored(new.repartitionByRange("line").sortWithinPartitions("line"), f"line-run-{level}")
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self.add(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def common_lines(self) -> DataFrame:
        """The lines found in at least ``common`` documents."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n_docs") >= self.common).select("line")


def _line_keys(text: Column, min_chars: int) -> Column:
    """A hash per line of the text, compared without outer white space and the
    case of A-Z; NULL for lines of fewer than ``min_chars`` characters."""
    key = lambda line: F.trim(line, F.lit(SPACE))
    return F.transform(
        F.split(lower_ascii(text), "\n", -1),
        lambda line: let(key(line), lambda k: F.when(F.char_length(k) >= min_chars, F.xxhash64(k))),
    )


def drop_common_lines(docs: DataFrame, min_chars: int = 1, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Drop every line that at least ``min_docs`` documents hold, in all of them.

    Lines end at a line feed.  They are equal if they agree without white space
    at either end and with A-Z lower-cased; lines with fewer than ``min_chars``
    characters then left always stay.  A line repeated within a document counts
    once, and each input row counts as a document.  Returns the columns of
    ``docs``, with the remaining lines in ``text``, plus n_lines and n_dropped
    (which replace columns of those names).
    A missing text counts as one empty line and stays missing.  A text without
    remaining lines becomes empty.
    """
    keyed = stored(
        docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _line_keys(F.coalesce("text", F.lit("")), min_chars).alias("lines")),
        "line-keys",
    )
    runs = LineRuns(min_docs)
    for batch in range(batches):
        part = keyed.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
        lines = part.select(F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
        runs.add(lines.groupBy("line").agg(F.count("*").alias("n_docs")))
    common = sized(stored(runs.common_lines(), "common-lines"))

    # Equal rows lose equal lines, so a row is told by its id and text.
    found = (
        keyed.dropDuplicates(["doc_id", "text_key"])
        .select("doc_id", "text_key", F.posexplode("lines").alias("at", "line"))
        .join(common, "line")
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("at")).alias("at"))
    )
    found = sized(stored(found, "dropped-lines"), 500_000)

    def without(lines: Column, at: Column) -> Column:
        """The lines between the dropped positions, in one pass."""
        ends = F.concat(at, F.array(F.size(lines)))
        gap = lambda end, i: let(F.when(i == 0, -1).otherwise(F.get(ends, i - 1)), lambda last: F.slice(lines, last + 2, end - last - 1))
        return F.flatten(F.transform(ends, gap))

    text = F.coalesce("row.text", F.lit(""))
    cut = let(
        F.struct(F.split(text, "\n", -1).alias("lines"), F.coalesce("at", F.array().cast("array<int>")).alias("at")),
        lambda v: F.struct(
            F.size(v["lines"]).cast("long").alias("n_lines"),
            F.size(v["at"]).cast("long").alias("n_dropped"),
            F.when(F.size(v["at"]) > 0, F.array_join(without(v["lines"], v["at"]), "\n")).alias("text"),
        ),
    )
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return join_documents(docs, found, "left").select("row", cut.alias("cut")).select(
        *[F.coalesce("cut.text", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
        "cut.n_lines", "cut.n_dropped",
    )
