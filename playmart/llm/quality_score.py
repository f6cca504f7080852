"""Quality classifier: regularised quadratic discriminant over text statistics.

Good and bad documents each have a Gaussian over transformed statistics, with a
covariance shrunk towards the pooled one and its diagonal.  The score compares
the two log densities, from Mahalanobis distances by cached Cholesky factors.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.training import labelled_sample, sigmoid


def _share(part: float, whole: float) -> float:
    """Log odds of a share, smoothed."""
    return float(np.log((part + 0.5) / (max(0, whole - part) + 0.5)))


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of the whole text; a missing text equals an empty one."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    counts, pairs = Counter(words), Counter(zip(words, words[1:]))
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    upper, lower, digits = bytes_[65:91].sum(), bytes_[97:123].sum(), bytes_[48:58].sum()
    stops = bytes_[[44, 46]].sum()
    symbols = bytes_[33:127].sum() - upper - lower - digits - stops
    n = len(words)
    return np.array([
        np.log1p(n),
        np.log1p(sum(map(len, words)) / max(1, n)),
        _share(symbols, n),
        _share(upper, upper + lower),
        _share(digits, n),
        _share(stops, n),
        _share(n - len(counts), n),
        _share(n - 1 - len(pairs), n) if n > 1 else _share(0, n),
        _share(len(lines) - len(set(lines)), len(lines)),
        np.log1p(n / max(1, len(lines))),
    ])


@dataclass(frozen=True)
class Discriminant:
    """Per class: mean, inverse Cholesky factor, and log prior minus log volume."""

    means: np.ndarray
    inverse_factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for rows of statistics."""
        away = [((x - m) @ f.T) for m, f in zip(self.means, self.inverse_factors)]
        bad, good = (o - 0.5 * (a * a).sum(axis=1) for o, a in zip(self.offsets, away))
        return sigmoid(good - bad)


def fit(x: np.ndarray, good: np.ndarray, shrink: float = 0.1, ridge: float = 0.02) -> Discriminant:
    """Fit both classes; each counts one further row at the common mean, so a
    class without rows has the pooled shape."""
    size = x.shape[1]
    middle = x.mean(axis=0) if len(x) else np.zeros(size)
    pooled = np.cov(x.T, bias=True) if len(x) > 1 else np.eye(size)
    base = 0.5 * pooled + 0.5 * np.diag(np.diag(pooled)) + ridge * np.eye(size)
    means, factors, offsets = [], [], []
    for label in (False, True):
        own = x[good == label]
        n = len(own)
        mean = (own.sum(axis=0) + middle) / (n + 1)
        spread = (own - mean).T @ (own - mean)
        weight = max(shrink, size / (n + size))
        covariance = (1 - weight) * spread / max(1, n) + weight * base + ridge * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log((n + 1) / (len(x) + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> Discriminant:
    """Fit on at most about ``sample_rows`` labelled documents, of which only the statistics reach the driver."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    rows = labelled_sample(docs, labels, "quality", sample_rows).select("doc_id", "label", measured("text").alias("x")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(statistics("")))
    return fit(x, rows["label"].to_numpy() > 0)


def quality(text: Column, model: Discriminant) -> Column:
    """Score whole texts, 0 to 1; a missing text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series(dtype="float64")
        return pd.Series(model.score(np.stack([statistics(t) for t in texts])))

    return score(text)
