"""Helpers shared by the tests: table folders, DuckDB statements, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "song_records", "listen_log", "event_csv_rows", "prior_users", "prior_songs",
    "prior_artists", "load_manifest", "song_loads",
]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    """A comparable, hashable form of a value; floats stay floats."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, "nan")
        return (2, float(v)) if abs(v) < 2**53 else (3, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if hasattr(v, "asDict"):
        return (6, str(tuple(_norm(x) for x in v)))
    return (7, str(v))


def _coarse(t: tuple) -> tuple:
    return tuple((k, f"{x:.6g}") if isinstance(x, float) else (k, x) for k, x in t)


def canon(rows, cols=None) -> list[tuple]:
    out = []
    for r in rows:
        vals = [r[c] for c in cols] if cols is not None else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_coarse)


def same_rows(expected: list[tuple], actual: list[tuple], rel: float = 1e-9) -> bool:
    """Row multisets equal, numbers compared with a relative tolerance."""
    if len(expected) != len(actual):
        return False
    for e, a in zip(expected, actual):
        if len(e) != len(a):
            return False
        for (ke, ve), (ka, va) in zip(e, a):
            if ke != ka:
                return False
            if isinstance(ve, float) and isinstance(va, float):
                if not math.isclose(ve, va, rel_tol=rel, abs_tol=1e-9):
                    return False
            elif ve != va:
                return False
    return True


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    e, a = Counter(map(_coarse, expected)), Counter(map(_coarse, actual))
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; extra {extra}"
