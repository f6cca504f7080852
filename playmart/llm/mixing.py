"""Mix sources to target weights along a time-varying curriculum.

Each source has a target number of words and a schedule saying how its share
changes over training.  The integral of the schedule is the source's cumulative
demand; inverting it turns the place of a document in its source's stream into
a training position, and sorting by position interleaves the sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.common import SPACE, join_documents, stored, text_key

#: No source, and so no document, is taken more often than this.
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of words, without splitting the text into an array."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.char_length(F.translate(marks, SPACE, "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add weight, target and slope to a table of (source, source_size).

    In code-point order, NULL last, sources weigh 1, 2, 3, 1, 2, 3, ...  They
    share the total of all sizes by weight; a target stops at
    ``MOST_PASSES`` times its source's size, and the excess is shared again by
    weight among the others.  A target is thus the smaller of that cap and
    weight times one common level.  The level if the sources with the lowest
    caps per weight are full rises until the last full one and falls after it,
    so it is the maximum over all such prefixes.

    ``slope`` says how a source's share changes from the first to the last
    training position: light sources fade (-0.5), heavy ones grow (0.5).

    The table has one row per source, so its windows stay small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("weight", 1 + (place - 1) % 3).withColumn("cap", MOST_PASSES * F.col("source_size"))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    full = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - full("cap")) / (F.sum("weight").over(everything) - full("weight"))
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "weight", "target", ((F.col("weight") - 2) / 2).alias("slope"))
    )


def training_position(demand: Column, slope: Column) -> Column:
    """The training time, 0 to 1, at which a source has met this part of its target.

    The schedule 1 + slope * (2 t - 1) integrates to (1 - slope) t + slope t^2;
    this is the inverse of that.
    """
    fall = 1 - slope
    return F.when(demand <= 0, 0.0).otherwise(2 * demand / (fall + F.sqrt(fall * fall + 4 * slope * demand)))


def mix_plan(docs: DataFrame, whole: bool = False, block_rows: int = 5_000) -> DataFrame:
    """Decide how often and when the mix takes each document.

    Returns doc_id, text_key (a hash of the text), size, source_size, target,
    taken (words the mix takes, repeats counted) and ``copies``, an array with
    the words and the training position of each pass over the document.  One row
    per input row; nothing depends on how the rows are partitioned.

    A source's documents are laid end to end in a hashed order, up to
    ``MOST_PASSES`` times over, and the mix takes that stream up to the target.
    The document at the end is taken in part; with ``whole``, it is taken whole
    if at least half of it is wanted and otherwise left out.  A missing text has
    size 0; documents without words are never taken.

    Running sums are made in blocks of about ``block_rows`` documents and then
    over the blocks' totals, so a source that holds most rows is still spread
    over many tasks.
    """
    rows = stored(
        docs.select("doc_id", "source", text_key(F.col("text")).alias("text_key"), word_count(F.col("text")).alias("size"))
        .withColumn("order", F.xxhash64("doc_id", "text_key")),
        "mix-sizes",
    )
    blocks = max(1, rows.count() // block_rows)
    rows = rows.withColumn("block", F.floor((F.shiftrightunsigned("order", 32) * blocks) / (1 << 32)).cast("int"))
    totals = stored(rows.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "mix-blocks")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        totals.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
        .withColumnsRenamed({"source": "_source", "block": "_block"}).drop("block_size")
    )
    targets = source_targets(totals.groupBy("source").agg(F.sum("block_size").alias("source_size")))
    plan = starts.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")

    within = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    size, wanted = F.col("size"), F.round("target").cast("long")

    def one_pass(number: Column) -> Column:
        start = number * F.col("source_size") + F.col("start")
        left = wanted - start
        words = F.when(2 * left >= size, size).otherwise(0) if whole else F.greatest(F.lit(0), F.least(size, left))
        return F.struct(words.cast("long").alias("words"), training_position(start / F.col("target"), F.col("slope")).alias("position"))

    copies = F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), one_pass)
    return (
        rows.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        .withColumn("start", F.col("block_start") + F.col("offset"))
        .withColumn("copies", F.filter(copies, lambda c: c["words"] > 0))
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]))
        .select("doc_id", "text_key", "size", "source_size", "target", "taken", "copies")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The documents in training order, each as often as the mix takes it.

    Only whole documents are taken.  Keeps the columns of ``docs``.  Rows that
    repeat both doc_id and text share one decision.
    """
    plan = mix_plan(docs, whole=True).where("taken > 0").groupBy("doc_id", "text_key").agg(F.min("copies").alias("copies"))
    return (
        join_documents(docs, plan, "inner")
        .select("row", F.explode("copies.position").alias("position"))
        .orderBy("position", "row.doc_id")
        .select("row.*")
    )
