"""Plain Python statements of what the corpus operators return, for small rows."""

import hashlib
from collections import Counter, defaultdict

import regex
import xxhash

SPACES = regex.compile("[\x20\x09-\x0d]+")


def words(text):
    return [w for w in SPACES.split(text or "") if w]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def fingerprint(text, k=3):
    w = words(lower(text or ""))
    shingles = [" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows, distance=3):
    """doc_id -> (fingerprint, smallest doc_id reachable)."""
    prints = {i: fingerprint(t) for i, t in rows}
    by_print = defaultdict(list)
    for i, p in prints.items():
        by_print[p].append(i)
    distinct, root = list(by_print), {}
    left = set(distinct)
    while left:
        todo, group = [left.pop()], []
        while todo:
            p = todo.pop()
            group.append(p)
            near = {q for q in left if (p ^ q).bit_count() <= distance}
            left -= near
            todo += near
        first = min(i for p in group for i in by_print[p])
        root.update(dict.fromkeys(group, first))
    return {i: (p, root[p]) for i, p in prints.items()}


def exact_groups(rows):
    """doc_id -> (keep_id, group_size, kept, sha256)."""
    normal = {i: SPACES.sub(" ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    return {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in normal.items()
    }


def targets(sizes):
    """source -> target, sharing again whatever passes three times a source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        out = {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in names}
        above = {s for s in names if s not in full and out[s] > 3 * sizes[s]}
        if not above:
            return out
        full |= above


def without_common_lines(rows, least=10):
    """doc_id -> (lines, dropped lines, sha256 of the rest)."""
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    seen = Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")})
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < least]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def statistics(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    w = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    seen = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if seen[x] > 1 for j in range(8)}
    failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed)


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _found(patterns, text):
    """Matches of each kind that pass its test, by start and then by kind."""
    spans = [(m.start(), k, kind, m.end()) for k, (kind, pattern, test) in enumerate(patterns) for m in regex.finditer(pattern, text or "") if test(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def personal_data(text):
    number = lambda m: regex.sub("[^0-9]", "", m[0])
    return _found([
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    ], text)


def secrets(text):
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    return _found([
        ("assign", rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ], text)


def written(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
