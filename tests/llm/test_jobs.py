"""The corpus jobs over a folder of tables, against plain Python versions."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest

from llm import plain
from llm.rows import made_up_rows
from playmart.llm import jobs


def prose(text):
    return "vermin" in (text or "") or "quiet walk" in (text or "")


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the test: prose, random strings of telling characters, and a rude half of the labels."""
    rng = random.Random(11)
    texts = [r[1] for r in made_up_rows()]
    for alphabet in ("0123456789.- ", "+1 (5)-0", "a.@-b1%", "0f9a \n", "AKIA09Z ", "1é2.@ +3"):
        texts += ["".join(rng.choices(alphabet, k=rng.randint(5, 400))) for _ in range(40)]
    names = ["PassWord", "token", "api_key", "apikey", "ſecret", "SECRET", "toKen"]
    texts += [f"{rng.choice(names)}{rng.choice(['', '\"'])}{rng.choice([': ', '=', ' '])}{'x1Y-' * rng.randint(2, 5)} end" for _ in range(60)]
    texts += ["you vermin are worthless idiots " * 3 if i % 2 else "a quiet walk along the green river " * 3 for i in range(300)]
    return [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows):
    from playmart.session import fresh_path

    path = fresh_path(spark, "test-jobs")
    df = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    df.repartition(4).write.parquet(f"{path}/documents.parquet")
    marks = [(i, int(prose(t)), int("vermin" in (t or ""))) for i, t, _ in rows]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_and_exact_duplicates(spark, folder, rows):
    texts = [r[:2] for r in rows]
    got = by_id(jobs.near_duplicate_documents(spark, folder), "fingerprint", "component_id")
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in plain.components(texts).items()}
    got = by_id(jobs.exact_duplicate_documents(spark, folder), "keep_id", "group_size", "kept", "text_sha256")
    assert got == plain.exact_groups(texts)


def test_lines_rules_and_mix(spark, folder, rows):
    texts = [r[:2] for r in rows]
    assert by_id(jobs.common_line_removal(spark, folder), "n_lines", "n_dropped", "kept_sha256") == plain.without_common_lines(texts)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    verdicts = jobs.quality_verdicts(spark, folder)
    assert by_id(verdicts, *names) == {i: plain.statistics(t) for i, t in texts}
    assert verdicts.where("base_failed and kept").isEmpty()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.words(text))
    targets, taken = plain.targets(sizes), Counter()
    mix = by_id(jobs.source_mix(spark, folder), "size", "source_size", "target", "taken")
    for i, text, source in rows:
        assert mix[i][:2] == (len(plain.words(text)), sizes[source]) and mix[i][2] == pytest.approx(targets[source])
        taken[source] += mix[i][3]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


@pytest.mark.parametrize("job, kinds, find", [
    (jobs.personal_data_spans, ("email", "ip", "card", "phone"), plain.personal_data),
    (jobs.secret_spans, ("assign", "access", "hex"), plain.secrets),
])
def test_spans(spark, folder, rows, job, kinds, find):
    got = {r.doc_id: r for r in job(spark, folder).collect()}
    assert sum(len(find(t)) for _, t, _ in rows) > 50
    for i, text, _ in rows:
        base, r = find(text), got[i]
        assert r.base_sha256 == hashlib.sha256(plain.written(base).encode()).hexdigest(), (text, base, r.spans)
        assert [r[f"n_{kind}"] for kind in kinds] == [sum(b[0] == kind for b in base) for kind in kinds]
        assert set(plain.written(base).split(",")) - {""} <= set(r.spans.split(","))


@pytest.mark.parametrize("job, threshold, marked", [
    (jobs.toxicity_scores, 0.7, lambda text: "vermin" in (text or "")), (jobs.quality_scores, 0.5, prose),
])
def test_scores(spark, folder, rows, job, threshold, marked):
    got = by_id(job(spark, folder), "held_out", "score", "predicted")
    assert len(got) == len(rows)
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= score <= 1 and predicted == (score >= threshold)
    unseen = [i for i in got if got[i][0]]
    assert sum(got[i][2] == marked(rows[i][1]) for i in unseen) >= 0.95 * len(unseen) > 100


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_packed_sequences(spark, folder, rows):
    pieces, sequences = defaultdict(int), defaultdict(int)
    steps = defaultdict(int)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r.doc_id, r.doc_tokens] += r.length
        sequences[r.sequence_id] += r.length
        steps[r.step_group] += r.length
    assert len(pieces) == len(rows) and all(total == got for (_, total), got in pieces.items())
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values()) and max(steps.values()) <= 1 << 16
