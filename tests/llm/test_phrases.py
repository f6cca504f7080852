"""Fingerprints by locally consistent parsing, and the edited texts they are compared with."""

import hashlib
import random

import numpy as np
import pytest

from llm.rows import SCHEMA, made_up_rows
from playmart.llm import phrases


def phrase_names(text, levels=2):
    symbols = np.frombuffer(text.encode("utf-32-le"), "<u4")
    first = np.arange(len(symbols)) == 0
    for _ in range(levels):
        symbols, first = phrases.parsed(symbols, first)
    return set(symbols.tolist())


def test_equal_passages_have_equal_phrases_inside():
    rng = random.Random(1)
    text = lambda n: "".join(rng.choices("abcde  é中", k=n))
    for _ in range(50):
        passage = text(400)
        one, other = phrase_names(text(rng.randint(0, 30)) + passage), phrase_names(text(rng.randint(0, 30)) + passage)
        assert len(one & other) > 0.6 * len(one)


def test_likeness_follows_the_shared_part():
    rng = random.Random(3)
    text = lambda: "".join(rng.choices("abcdefgh ", k=2000))
    for share in (0.25, 0.5, 0.75):
        pairs = [(one, one[: int(2000 * share)] + text()[int(2000 * share) :]) for one in (text() for _ in range(40))]
        near = phrases.likeness(*(phrases.fingerprints(list(side)) for side in zip(*pairs))).mean()
        assert near == pytest.approx(share / (2 - share), abs=0.06)


def test_neighbours_never_share_a_name():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    first = (rng.random(20_000) < 0.01) | (np.arange(20_000) == 0)
    names = phrases.tossed(symbols, first)
    assert names.max() <= 5 and (names[1:] != names[:-1])[~first[1:]].all()


def test_fingerprints_do_not_depend_on_the_batch(monkeypatch):
    texts = [r[1] or "" for r in made_up_rows()] + ["a" * 5000, "ab" * 3000]
    together = phrases.fingerprints(texts)
    assert (together == np.concatenate([phrases.fingerprints([t]) for t in texts])).all()
    monkeypatch.setattr(phrases, "STRETCH", 100)
    assert (together == phrases.fingerprints(texts)).all()


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_texts_are_compared_with_their_edited_copy(spark, block_rows):
    rows = made_up_rows() + [(-5, "a low id", "en", None, 8, 0, "", 0)]
    texts = [r[1] or "" for r in sorted(rows, reverse=True, key=lambda r: r[0])]
    ids = sorted((r[0] for r in rows), reverse=True)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: r for r in phrases.compared_with_next(df, block_rows).collect()}
    assert len(got) == len(rows)
    for i, doc_id in enumerate(ids):
        text, after, r = texts[i], texts[(i + 1) % len(texts)], got[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        own, changed, following = (phrases.fingerprints([t]) for t in (text, edited, after))
        assert (r.fingerprint, r.edited_fingerprint) == (own.tobytes().hex(), changed.tobytes().hex())
        assert (r.near_edited, r.near_next) == (phrases.likeness(own, changed)[0], phrases.likeness(own, following)[0])


def test_repeated_missing_and_single_ids(spark):
    rows = [(1, "one text"), (1, "one text"), (1, "another"), (None, "no id"), (None, None), (2, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for block_rows in (1, 100):
        got = phrases.compared_with_next(df, block_rows).collect()
        assert sorted(r.n_chars for r in got) == [0, 0, 5, 7, 8, 8]
        assert len({r.fingerprint for r in got if r.n_chars == 8}) == 1
    alone = phrases.compared_with_next(df.where("text = 'another'")).first()
    assert alone.edited_sha256 == hashlib.sha256(b"anotano").hexdigest() and alone.near_next == 1
    assert phrases.compared_with_next(df.limit(0)).count() == 0
    assert {r.fingerprint for r in phrases.text_fingerprints(df.where("text is null or text = ''")).collect()} == {"00" * 192}


def test_blocks_are_closed_by_a_join_on_plain_keys(spark):
    df = spark.createDataFrame([(i, f"text {i}") for i in range(60)], "doc_id long, text string")
    plan = phrases.beside_next(df, block_rows=5)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not any("block" in line for line in joins)
