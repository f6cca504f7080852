"""Secrets by fixed patterns and character Markov models.

Patterns find assignments to names like ``token``, access key ids and long
hexadecimal strings.  Other strings are scored by two first-order Markov models
of their characters, one of random strings and one of ordinary words and
identifiers.  The log-likelihood ratio is summed over a string, so a short one
needs characters that speak more clearly for chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.spans import Span, Taken, find_spans, in_order

KINDS = ("assign", "access", "hex")
#: Kind of the spans that the models add.
RANDOM = "random"

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Whole strings that can be secrets; letters with accents make a longer, ordinary word.
WORD = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{3,}(?![\w+/=-])")

#: Turns between small letters, capitals and digits; a capital may begin a word.
SWITCH = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z]{2})(?=[a-z])")

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
PLACE = np.full(128, len(CHARACTERS), np.int64)
PLACE[[ord(c) for c in CHARACTERS]] = range(len(CHARACTERS))

#: One row per character: whether it is a capital, a small letter, a digit or another sign.
KIND = np.eye(4)[[0] * 26 + [1] * 26 + [2] * 10 + [3] * 7]


def base_spans(text: str) -> list[Span]:
    """What the patterns find; kinds may overlap each other."""
    found, lower = [], text.lower()
    if any(name in lower for name in NAMES):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found, KINDS)


def changes(word: str) -> int:
    """How often the word changes between letters and digits."""
    return len(SWITCH.findall(word))


def steps(word: str) -> np.ndarray:
    """The word's character pairs, as indices into a transition table."""
    at = PLACE[np.frombuffer(word.encode("ascii"), np.uint8)]
    return at[:-1] * (len(CHARACTERS) + 1) + at[1:]


def following(counts: np.ndarray, rest: np.ndarray, share: float) -> np.ndarray:
    """Chance of each next character: as counted, but for a ``share`` as in ``rest``."""
    seen = counts.sum(axis=1, keepdims=True)
    return np.where(seen > 0, (1 - share) * counts / np.maximum(seen, 1) + share * rest, rest)


class RandomStrings:
    """Log-likelihood ratio per character pair: random strings over ordinary ones."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        size = len(CHARACTERS) + 1
        random, ordinary = random.reshape(size, size), ordinary.reshape(size, size)
        # Pairs never seen: in a random string any character may follow; in ordinary
        # ones first the usual kind (letters of either case, digits, signs), then its usual characters.
        usual = ordinary.sum(axis=0) + 1
        by_kind = KIND.T @ ordinary @ KIND + 1
        rest = KIND @ (by_kind / by_kind.sum(axis=1, keepdims=True)) @ KIND.T * (usual / (KIND @ (usual @ KIND)))
        self.ratio = np.log(following(random, np.full((size, size), 1 / size), 0.5) / following(ordinary, rest, 0.2)).ravel()

    def score(self, word: str) -> float:
        """Summed log-likelihood ratio; above 0, the word is likelier random."""
        return float(self.ratio[steps(word)].sum())


def identifier(first: str, second: str, style: int) -> str:
    """Two words joined as programs and addresses join them."""
    made = (
        f"{first}_{second}", f"{first}-{second}", f"{first}/{second}", f"{first}_{second}".upper(),
        first.capitalize() + second.capitalize(), f"{first}{style % 100}", f"{first}-20{style % 100:02}-{style % 60:02}",
    )
    return made[style % len(made)]


def labelled_strings(text: str) -> Iterator[tuple[str, bool]]:
    """The text's strings, labelled random or ordinary.

    Random are the values that the patterns find.  Ordinary are other words that
    change between letters and digits at most twice, which leaves out secrets
    the patterns missed, and identifiers made of neighbouring words.
    """
    taken = Taken(base_spans(text))
    for pattern in (ASSIGN, ACCESS, HEX):
        yield from ((value, True) for m in pattern.finditer(text) if len(value := m[m.lastindex or 0]) >= 12)
    ordinary = [m[0] for m in WORD.finditer(text) if changes(m[0]) <= 2 and not taken(*m.span())]
    yield from ((word, False) for word in ordinary)
    yield from ((identifier(*pair, style), False) for style, pair in enumerate(pairwise(ordinary)))


def sampled_strings(docs: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Labelled strings (``string``, ``random``) of about ``sample_rows`` documents
    chosen by a hash of doc_id."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([x for text in batch["text"].dropna() for x in labelled_strings(text)], columns=["string", "random"])

    place = F.pmod(F.xxhash64("doc_id", F.lit("strings")), F.lit(1_000_000_000))
    return docs.where(place < int(share * 1_000_000_000)).select("text").mapInPandas(run, "string string, random boolean")


def learn_random_strings(samples: DataFrame) -> RandomStrings:
    """Fit both models to labelled strings: columns ``string`` and ``random``.

    Only counts of character pairs reach the driver.  Strings with characters
    outside ASCII are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for string, random in zip(batch["string"], batch["random"]):
                if string and string.isascii():
                    seen.update((bool(random), step) for step in steps(string).tolist())
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["random", "step", "n"])

    tables = np.zeros((2, (len(CHARACTERS) + 1) ** 2))
    counts = samples.where("random is not null").mapInPandas(count, "random boolean, step int, n long")
    for r in counts.groupBy("random", "step").agg(F.sum("n").alias("n")).collect():
        tables[int(r["random"]), r["step"]] = r["n"]
    return RandomStrings(tables[1], tables[0])


def find_secrets(docs: DataFrame, model: RandomStrings | None = None, least_characters: int = 12, least_score: float = 15.0) -> DataFrame:
    """Find secrets in whole texts; see :mod:`playmart.llm.spans` for the columns.

    Adds to the patterns' spans, as kind ``random``, other strings of at least
    ``least_characters`` that score at least ``least_score``, which is the
    logarithm of how much likelier chance must be.  The model is fitted to
    strings of ``docs`` if none is given.  A missing or empty text has no spans.
    Repeated rows each have their spans, and an empty table gives an empty
    result.  The time for a text grows in proportion to its length.
    """
    model = model or learn_random_strings(sampled_strings(docs))

    def scan(texts: list[str]) -> Iterator[list[Span]]:
        for text in texts:
            base = base_spans(text)
            taken = Taken(base)
            more = [
                Span(RANDOM, *m.span(), False) for m in WORD.finditer(text)
                if len(m[0]) >= least_characters and not taken(*m.span()) and model.score(m[0]) >= least_score
            ]
            yield in_order(base + more, (*KINDS, RANDOM)) if more else base

    return find_spans(docs, scan)
