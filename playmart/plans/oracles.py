"""SQL statements (DuckDB dialect) of what a query returns.

Each ``<query>.sql`` file beside the plan modules reads the input tables as
views named after them.  The test suite runs these statements with DuckDB
and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("playmart.plans") / "sql"
    out = {}
    if not folder.is_dir():
        return out
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
