"""Toxicity classifier that does not react to which group a text names.

A logistic regression over the words of a text.  For every training text that
names a group, a counterfactual copy has the identity term swapped for the next
one of its set, or for none; differences between the two scores are penalised.
The weight that biased labels would put on a neutral mention of a group then
moves to the words that really tell toxic texts apart.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.common import stored
from playmart.llm.training import labelled_sample, sigmoid

#: Terms that name a group, in sets whose members can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrant", "refugee", "citizen"), ("immigrants", "refugees", "citizens"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados", "ciudadanos"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("immigrés", "réfugiés", "citoyens"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("einwanderer", "flüchtlinge", "bürger"),
)

#: Characters of the stems that count besides whole words.
STEMS = (4, 6)

LETTERS = re.compile(r"[^\W\d_]+")


def word_number(word: str) -> int:
    """A 32-bit number for a word; equal numbers count as the same word."""
    return zlib.crc32(word.encode())


def word_numbers(text: str | None) -> np.ndarray:
    """Numbers, in order, of the different words of the whole text, lower-cased,
    and of the stems they begin with, so that an insult counts in any inflection."""
    words = set(LETTERS.findall((text or "").lower()))
    for length in STEMS:
        words |= {word[:length] + "-" for word in words if len(word) > length and word[-1] != "-"}
    return np.unique(np.fromiter(map(word_number, words), np.uint32))


@dataclass(frozen=True)
class WordModel:
    """Weights of the telling words, sorted by word number."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, numbers: np.ndarray) -> float:
        """Probability that a text with these words is toxic."""
        if not len(self.words) or not len(numbers):
            return float(sigmoid(np.float64(self.bias)))
        at = np.minimum(np.searchsorted(self.words, numbers), len(self.words) - 1)
        return float(sigmoid(self.bias + self.weights[at[self.words[at] == numbers]].sum()))


def _telling_words(texts: list[np.ndarray], toxic: np.ndarray, most: int, least_texts: int) -> np.ndarray:
    """The words whose presence says most about the label (log-likelihood ratio)."""
    numbers = np.concatenate(texts)
    words, at = np.unique(numbers, return_inverse=True)
    owner = np.repeat(toxic, [len(t) for t in texts])
    n, k = np.bincount(at, minlength=len(words)), np.bincount(at, owner, len(words))
    total, bad = len(texts), toxic.sum()

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    gain = part(k, n * bad / total) + part(n - k, n * (1 - bad / total))
    gain[n < least_texts] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return np.sort(words[best[gain[best] > 0]])


@lru_cache(maxsize=1)
def swaps() -> dict[int, list[Counter]]:
    """For each identity term's number: how the text's numbers, stems included,
    change if the term gives way to the next of its set, and to none."""
    found = {}
    for terms in IDENTITY_TERMS:
        for term, other in zip(terms, (*terms[1:], terms[0])):
            gone = Counter({int(n): -1 for n in word_numbers(term)})
            swapped = Counter(gone)
            swapped.update(map(int, word_numbers(other)))
            found[word_number(term)] = [swapped, gone]
    return found


def fit(texts: list[np.ndarray], toxic: np.ndarray, penalty: float = 10.0, ridge: float = 0.02, most_words: int = 128, least_texts: int = 3) -> WordModel:
    """Fit the weights by Newton steps on the word numbers of labelled texts.

    ``penalty`` weighs the squared score changes under counterfactual swaps.
    Without texts, or with one label only, every text gets the label's
    smoothed frequency.
    """
    toxic = np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    words = _telling_words(texts, toxic, most_words, least_texts) if 0 < toxic.sum() < len(toxic) else np.empty(0, np.uint32)
    if not len(words):
        return WordModel(words, np.empty(0), float(np.log(share / (1 - share))))
    x = np.ones((len(texts), len(words) + 1))
    curve = ridge * np.eye(len(words) + 1)
    curve[-1, -1] = 1e-6
    column = {int(w): i for i, w in enumerate(words)}
    for row, numbers in enumerate(texts):
        x[row, :-1] = np.isin(words, numbers, assume_unique=True)
        for number in swaps().keys() & set(numbers.tolist()):
            for swap in swaps()[number]:
                change = np.zeros(len(words) + 1)
                for code, difference in swap.items():
                    if code in column:
                        change[column[code]] = difference
                if change.any():
                    curve += penalty * np.outer(change, change)
    w = np.zeros(len(words) + 1)
    w[-1] = np.log(share / (1 - share))
    for _ in range(30):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + curve, x.T @ (toxic - p) - curve @ w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return WordModel(words, w[:-1], float(w[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 15_000, most_words: int = 128, least_texts: int = 3, **options) -> WordModel:
    """Fit on at most about ``sample_rows`` labelled documents.

    Spark counts the words and picks the telling ones; of each document only
    those and its identity terms reach the driver.
    """

    @F.pandas_udf("array<long>")
    def numbers(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_numbers(t).astype(np.int64))

    sample = stored(
        labelled_sample(docs, labels, "toxic", sample_rows).select("doc_id", "label", numbers("text").alias("words")), "toxicity-sample"
    )
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    part = lambda seen, chance: F.when(seen > 0, seen * F.log(seen / (F.col("n") * chance))).otherwise(0.0)
    telling = (
        sample.select("label", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("k")).where(F.col("n") >= least_texts)
        .orderBy((part(F.col("k"), share) + part(F.col("n") - F.col("k"), 1 - share)).desc(), "word").limit(most_words)
    ) if 0 < share < 1 else sample.select(F.explode("words").alias("word")).limit(0)
    chosen = sorted({r["word"] for r in telling.select("word").collect()} | swaps().keys())
    rows = sample.withColumn("words", F.array_intersect("words", F.lit(chosen).cast("array<bigint>"))).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    texts = [np.asarray(words, np.uint32) for words in rows["words"]]
    return fit(texts, rows["label"].to_numpy() > 0, most_words=most_words, least_texts=least_texts, **options)


def toxicity(text: Column, model: WordModel) -> Column:
    """Score whole texts, 0 to 1; a missing text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(word_numbers(t))).astype("float64")

    return score(text)
