"""Aligned tokens against a plain Python version."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from llm.rows import SCHEMA, made_up_rows
from playmart.llm import alignment

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


def test_common_ends():
    rng = random.Random(1)
    for _ in range(500):
        one, other = (sorted(rng.sample(range(1, 200), rng.randint(0, 60) // rng.choice([1, 10]))) for _ in range(2))
        got = alignment.common_ends(np.array(one, np.int64), np.array(other, np.int64))
        assert list(zip(*got)) == [(one.index(x), other.index(x)) for x in one if x in other]


def test_large_groups_have_all_their_links(monkeypatch):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 5, 300), rng.integers(0, 5, 200)
    sizes = np.array([250, 1, 49]), np.array([1, 150, 49])
    together = alignment.linked_pairs(a, b, *sizes)
    monkeypatch.setattr(alignment, "MANY", 200)
    assert all((x == y).all() for x, y in zip(together, alignment.linked_pairs(a, b, *sizes)))
    assert together[1].sum() == 250 + 150 + 49 * 49


def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of each text, with whole texts tokenized at once."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_file, b_file = vocabularies()
    a_model, b_model = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a_model.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    found = []
    for text in texts:
        groups, links = [], Counter()
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if (p := b_model.id_to_piece(i)).startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for i in b]
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            ends = [{sum(map(len, parts[: i + 1])): i + 1 for i in range(len(parts))} for parts in (a_bytes, b_bytes)]
            i = j = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                one, other = a[i : ends[0][end]], b[j : ends[1][end]]
                groups.append(",".join(map(str, one)) + "|" + ",".join(map(str, other)))
                links.update((x, y) for x in one for y in other)
                i, j = ends[0][end], ends[1][end]
        else:
            a = b = []
        found.append((len(a), len(b), groups, links))
    held = Counter(pair for *_, links in found for pair in links)
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [
        (n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if held[p] == best[p[0]]),
         sum(n * held[p] for p, n in links.items()), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


@needs_vocabulary
def test_aligned_tokens(spark):
    rng = random.Random(2)
    odd = ["<s> </s> <|endoftext|>", "▁a ▁b", "a  b   c\t d\n\n e ", "it's 12,345.67€", "中文没有空格的句子", "ééé 🙂🙂", "\x1c x \x85 y", "<0x41> <unk>"]
    odd += ["".join(rng.choices("ab '1é中\n ▁!", k=60)) for _ in range(60)]
    rows = made_up_rows() + [(10_000 + i, t, "", "", 0, 0, "", 0) for i, t in enumerate(odd)]
    # Two rows with one doc_id, and one without, count as documents of their own.
    rows += [(20_000, "one text", "", "", 0, 0, "", 0), (20_000, "one text", "", "", 0, 0, "", 0), (None, "the text", "", "", 0, 0, "", 0)]
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = alignment.aligned_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), *vocabularies()).collect()
    want = [(r[0], *values) for r, values in zip(rows, plain_alignment([r[1] or "" for r in rows]))]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter(want)
    assert alignment.aligned_tokens(spark.createDataFrame([], SCHEMA), *vocabularies()).count() == 0


@needs_vocabulary
def test_very_long_texts_are_aligned():
    table = alignment.Aligner(*vocabularies())
    for text in ("x" + " " * 1_000_000 + "y", "中文" * 300_000, "word " * 200_000):
        n_a, n_b, n_groups, digest, _, times = table.align(text)
        assert min(n_a, n_b, n_groups) > 10_000 and digest and times.sum() >= n_groups
