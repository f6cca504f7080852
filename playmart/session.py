"""Session helpers: shared working folders and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for. ``spark.sql.session.timeZone`` does not
#: change any result (calendar parts are computed from epoch arithmetic), but
#: UTC keeps printed timestamps readable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a file system every executor and the driver can
    reach; the jobs write intermediate tables, sink outputs and streaming
    progress below it.  When the setting is missing and Spark runs in local
    mode, a private folder is created and registered; on a cluster a missing
    setting is an error, because a machine-local folder would lose data when
    an executor goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    local = tempfile.mkdtemp(prefix="playmart-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/playmart/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by registering the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


@contextmanager
def session_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of one write, then restore them."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_concurrently(actions, max_workers: int = 8) -> list:
    """Run independent Spark actions (callables) as concurrent jobs.

    Independent writes -- the tables of one star, for example -- then share
    the executors instead of queueing behind each other.  Every action runs
    to the end; the first error is raised afterwards.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        errors = [f.exception() for f in futures]
    for e in errors:
        if e is not None:
            raise e
    return [f.result() for f in futures]


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Make tables available to the session's SQL under their names."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def create_database(spark: SparkSession, name: str) -> None:
    """Create a catalog database whose folder lies in the shared checkpoint
    folder rather than in the session's local working directory."""
    location = f"{checkpoint_root(spark)}/playmart/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
