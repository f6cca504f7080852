"""Run one job from the command line.

    python -m playmart JOB TABLES_FOLDER [--out PATH] [--show N]
    spark-submit --py-files playmart.zip playmart/__main__.py JOB TABLES_FOLDER ...

``JOB`` is any public job of :mod:`playmart.plans` (for example ``top_songs``
or ``lake_load``); ``TABLES_FOLDER`` holds the input tables.  With ``--out``
the result is written there as Parquet (the folder must not exist);
otherwise up to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import activity, approx, incremental, keyed, lake, models, quality, warehouse


def jobs() -> dict:
    found = {}
    for module in (activity, approx, incremental, keyed, lake, models, quality, warehouse):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="playmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"playmart-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
