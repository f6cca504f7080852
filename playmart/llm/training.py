"""Bounded labelled samples and small numeric helpers for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import held_out, sized, stored


def labelled_sample(docs: DataFrame, labels: DataFrame, mark: str, rows: int) -> DataFrame:
    """At most about ``rows`` documents with their label (column ``label``).

    Takes labels outside :func:`held_out` that are not NULL, chosen by a hash of
    doc_id, so the sample is the same in every run.  A doc_id that repeats in
    ``labels`` has its highest label.
    """
    marks = (
        labels.where(F.col("doc_id").isNotNull() & F.col(mark).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(mark).cast("int").alias("label"))
    )
    share = min(1.0, rows / max(1, marks.count()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000_000))
    chosen = stored(marks.where(place < int(share * 1_000_000_000)), "label-sample")
    return docs.select("doc_id", "text").join(sized(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
