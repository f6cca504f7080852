"""Personal data by fixed patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They miss variants, such as a phone number repeated without its country code.
The random field labels every number and address of a document: neighbours in
the text are linked, and so are mentions that share their last digits or their
mailbox, however far apart.  Loopy message passing over these links makes the
labels of one entity agree.  What the patterns found is fixed evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.spans import Span, Taken, find_spans, in_order

KINDS = ("email", "ip", "card", "phone")

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Starting only where a run of digits starts keeps the search linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
NUMBER = re.compile(r"[+(]?[0-9][0-9 ().-]*[0-9]")
ADDRESS_END = re.compile(r"[^\s@]+")
WORD = re.compile(r"\w+")

#: Last digits that two mentions of one number share, with or without its area code.
KEY_DIGITS = 7

#: Weight of different labels for two mentions with one key, against equal ones.
#: The last digits, or a mailbox, are hardly ever the same by chance.
CHANCE = 1e-6


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Check digit test of card numbers."""
    total = sum(map(int, number[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @ outwards in linear time."""
    free_from, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free_from and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free_from = domain.end() if domain else at + 1
        if domain:
            yield Span("email", start, free_from)
        at = text.find("@", free_from)


def base_spans(text: str) -> list[Span]:
    """What the patterns find; kinds may overlap each other."""
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        number = digits(m[0])
        if 12 <= len(number) <= 19 and luhn(number):
            found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits(m[0])) <= 15:
            found.append(Span("phone", *m.span()))
    return in_order(found, KINDS)


@dataclass(frozen=True)
class Mention:
    """A number or address: its place, features, what links it, and its label
    (0 none, else 1 + place in ``KINDS``) if a pattern found it.  ``repeats`` is
    true if no pattern found it, but one found another mention with its key."""

    start: int
    end: int
    shape: str
    before: str
    key: str
    label: int
    repeats: bool = False


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Words with an @ between other characters, found from it outwards in linear time."""
    free_from, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free_from and text[start - 1] != "@" and not text[start - 1].isspace():
            start -= 1
        end = ADDRESS_END.match(text, at + 1) if start < at else None
        free_from = end.end() if end else at + 1
        if end:
            yield start, free_from
        at = text.find("@", free_from)


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Numbers with the signs that group their digits; a long row of digits is cut at spaces."""
    for m in NUMBER.finditer(text):
        if len(digits(m[0])) > 19:
            yield from ((m.start() + w.start(), m.start() + w.end()) for w in re.finditer(r"[^ ]+", m[0]))
        else:
            yield m.span()


def mentions(text: str, base: list[Span]) -> list[Mention]:
    """Words with an @, and other numbers of at least ``KEY_DIGITS`` digits, outside or inside base spans."""
    places = list(addresses(text))
    inside = Taken(Span("", *place) for place in places)
    places = sorted(places + [place for place in numbers(text) if not inside(*place)])
    out, next_base = [], 0
    for start, end in places:
        while next_base < len(base) and base[next_base].end <= start:
            next_base += 1
        owner = next((s for s in base[next_base : next_base + 4] if s.start < end and start < s.end), None)
        value = text[start:end]
        number = digits(value)
        if "@" in value:
            shape, key = "@", value.split("@")[0].lower()
        elif len(number) < KEY_DIGITS:
            continue
        else:
            dots, plus = value.count(".") == 3, value[0] == "+"
            shape, key = f"{len(number)} {dots} {plus} {12 <= len(number) <= 19 and luhn(number)}", number[-KEY_DIGITS:]
        words = WORD.findall(text, max(0, start - 24), start)
        out.append(Mention(start, end, shape, words[-1].lower() if words else "", key, 1 + KINDS.index(owner.kind) if owner else 0))
    known = {m.key for m in out if m.label}
    return [replace(m, repeats=True) if not m.label and m.key in known else m for m in out]


def links(batch: list[list[Mention]]) -> tuple[np.ndarray, np.ndarray]:
    """Chain and skip links as rows (first, second) over the batch's mentions.

    A mention has one link to the next in the text.  Another leads to a mention
    with its key that a pattern found, or else to the one before it with that
    key.  So links grow with mentions, not with their pairs, and what was found
    reaches each of its repeats directly.
    """
    chain, skip, n = [], [], 0
    for found in batch:
        known = {m.key: i for i, m in enumerate(found, n) if m.label}
        last: dict[str, int] = {}
        for i, mention in enumerate(found, n):
            if i > n:
                chain.append((i - 1, i))
            other = known.get(mention.key, last.get(mention.key, i))
            if other != i:
                skip.append((other, i))
            last[mention.key] = i
        n += len(found)
    return np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2)


class Field:
    """Potentials of the random field.

    ``counts``, from which all but those of shared keys are estimated, has
    (part, a, b) -> n with the parts shape and before (feature, label), and
    chain (label, label).
    """

    def __init__(self, counts: dict[tuple[str, str, str], int]):
        size = len(KINDS) + 1
        labels = np.ones(size)
        self.features: dict[tuple[str, str], np.ndarray] = {}
        for (part, a, b), n in counts.items():
            if part in ("shape", "before"):
                self.features.setdefault((part, a), np.zeros(size))[int(b)] += n
                if part == "shape":
                    labels[int(b)] += n
        self.prior = labels / labels.sum()
        chain = 5 * np.outer(self.prior, self.prior)
        for (part, a, b), n in counts.items():
            if part == "chain":
                chain[int(a), int(b)] += n / 2
                chain[int(b), int(a)] += n / 2
        chain /= chain.sum()
        own = chain.sum(axis=1)
        self.pairs = {"chain": chain / np.outer(own, own), "skip": np.where(np.eye(size, dtype=bool), 1.0, CHANCE)}

    def node(self, mention: Mention) -> np.ndarray:
        """Label potentials of a mention by itself."""
        if mention.label:
            return np.eye(len(self.prior))[mention.label] + 1e-12
        if mention.repeats:  # its links decide
            return np.ones(len(self.prior))
        by_shape = self.features.get(("shape", mention.shape), 0) + 2 * self.prior
        by_word = self.features.get(("before", mention.before), 0) + 20 * self.prior
        return by_shape / by_shape.sum() * (by_word / by_word.sum() / self.prior) ** 0.25

    def label(self, batch: list[list[Mention]], rounds: int = 30) -> np.ndarray:
        """Label probabilities of all mentions by loopy sum-product messages.

        Stops when no message changes; else after ``rounds``, which bounds how
        far evidence travels.
        """
        nodes = np.array([self.node(m) for found in batch for m in found]).reshape(-1, len(self.prior))
        pairs = [(ends, self.pairs[part]) for ends, part in zip(links(batch), ("chain", "skip")) if len(ends)]
        if not pairs:
            return nodes / nodes.sum(axis=1, keepdims=True)
        source = np.concatenate([side for ends, _ in pairs for side in (ends[:, 0], ends[:, 1])])
        target = np.concatenate([side for ends, _ in pairs for side in (ends[:, 1], ends[:, 0])])
        weight = np.concatenate([np.broadcast_to(m, (2 * len(ends), *m.shape)) for ends, m in pairs])
        half = np.concatenate([np.full(2 * len(ends), len(ends)) for ends, _ in pairs])
        first = np.concatenate([np.arange(2 * len(ends)) < len(ends) for ends, _ in pairs])
        back = np.arange(len(source)) + np.where(first, half, -half)
        unary, sent = np.log(nodes), np.zeros((len(source), nodes.shape[1]))
        for _ in range(rounds):
            belief = unary.copy()
            np.add.at(belief, target, sent)
            out = belief[source] - sent[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", out, weight) + 1e-300)
            new -= new.max(axis=1, keepdims=True)
            moved = np.abs(np.exp(new) - np.exp(sent)).max()
            sent = 0.5 * (new + sent)
            if moved < 1e-3:
                break
        belief = unary.copy()
        np.add.at(belief, target, sent)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def evidence(found: list[Mention]) -> Counter:
    """Counts of a document's features and neighbours, labelled by the patterns.

    Repeats of what the patterns found are left out: the patterns missed them,
    which does not make them examples of other numbers.
    """
    seen: Counter = Counter()
    for m in found:
        if not m.repeats:
            seen["shape", m.shape, str(m.label)] += 1
            seen["before", m.before, str(m.label)] += 1
    seen.update(("chain", str(a.label), str(b.label)) for a, b in pairwise(found) if not (a.repeats or b.repeats))
    return seen


def learn_field(docs: DataFrame, sample_rows: int = 20_000) -> Field:
    """Count features and neighbours, labelled by the patterns, in about ``sample_rows``
    documents chosen by a hash of doc_id; only the counts reach the driver."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for text in batch["text"]:
                if text and HINT.search(text):
                    seen.update(evidence(mentions(text, base_spans(text))))
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["part", "a", "b", "n"])

    place = F.pmod(F.xxhash64("doc_id", F.lit("mentions")), F.lit(1_000_000_000))
    chosen = docs.where(place < int(share * 1_000_000_000)).select("text")
    counts = chosen.mapInPandas(count, "part string, a string, b string, n long").groupBy("part", "a", "b").agg(F.sum("n").alias("n"))
    # Words that rarely stand before a mention say nothing reliable.
    return Field({(r["part"], r["a"], r["b"]): r["n"] for r in counts.where("part != 'before' or n >= 5").collect()})


def find_personal_data(docs: DataFrame, field: Field | None = None, certainty: float = 0.9) -> DataFrame:
    """Find personal data in whole texts; see :mod:`playmart.llm.spans` for the columns.

    Adds to the patterns' spans those mentions that the field labels with at
    least ``certainty``.  A missing or empty text has no spans.  Repeated rows
    each have their spans, and an empty table gives an empty result.  The time
    for a text grows in proportion to its length.
    """
    field = field or learn_field(docs)

    def scan(texts: list[str]) -> list[list[Span]]:
        base = [base_spans(t) if HINT.search(t) else [] for t in texts]
        found = [mentions(t, b) if HINT.search(t) else [] for t, b in zip(texts, base)]
        labels, at, out = field.label(found), 0, []
        for spans, own in zip(base, found):
            more = []
            for mention, chances in zip(own, labels[at : at + len(own)]):
                label = int(chances.argmax())
                if label and not mention.label and chances[label] >= certainty:
                    more.append(Span(KINDS[label - 1], mention.start, mention.end, False))
            at += len(own)
            out.append(in_order(spans + more, KINDS) if more else spans)
        return out

    return find_spans(docs, scan)
