"""A folder of tables published together, with all-or-nothing visibility.

Each publish writes every table into a new version folder and then appends
one commit row to ``_commits``; readers only see committed versions.  A job
that fails before the commit leaves the current tables untouched, and a
merge never overwrites the folder it reads from.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import run_concurrently


COMMITS = "version string, committed_at timestamp, folders map<string, array<string>>"


def manifest_rows(files: DataFrame) -> DataFrame:
    """A manifest row for each ``source_file`` that has just been loaded."""
    return files.select("source_file", F.lit("done").alias("status"), F.current_timestamp().alias("loaded_at"))


class TableSet:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _last(self):
        try:
            commits = self.spark.read.schema(COMMITS).parquet(self._commits)
            return commits.agg(F.max_by(F.struct("version", "folders"), "version").alias("last")).first()["last"]
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def current(self) -> str | None:
        """The latest committed version, or None before the first publish."""
        last = self._last()
        return last["version"] if last else None

    def path(self, name: str, version: str | None = None) -> str:
        v = version or self.current()
        if v is None:
            raise FileNotFoundError(f"no committed tables below {self.root}")
        return f"{self.root}/v={v}/{name}"

    def folders(self, name: str) -> list[str]:
        """The folders that now make up a table that grows; none before the first publish."""
        last = self._last()
        return list((last["folders"] or {}).get(name) or [self.path(name, last["version"])]) if last else []

    def read(self, name: str, version: str | None = None, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        paths = [self.path(name, version)] if version else self.folders(name) or [self.path(name)]
        return reader.parquet(*paths)

    def exists(self) -> bool:
        return self.current() is not None

    def begin(self) -> tuple[str, str]:
        """A new, uncommitted version: (version id, its folder)."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/v={version}"

    def commit(self, version: str, folders: Mapping[str, Sequence[str]] | None = None) -> None:
        """Make a version written below :meth:`begin`'s folder the current one.

        ``folders`` names all folders of the tables that also keep rows of
        earlier versions.
        """
        row = (version, _dt.datetime.now(_dt.timezone.utc), {k: list(v) for k, v in (folders or {}).items()})
        self.spark.createDataFrame([row], COMMITS).coalesce(1).write.mode("append").parquet(self._commits)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> str:
        """Write every table to a new version folder (as concurrent jobs),
        then commit it."""
        version, folder = self.begin()

        def write(name: str, df: DataFrame):
            writer = df.write.mode("errorifexists")
            by = (partition_by or {}).get(name)
            if by:
                writer = writer.partitionBy(*by)
            return lambda: writer.parquet(f"{folder}/{name}")

        run_concurrently([write(n, df) for n, df in tables.items()])
        self.commit(version)
        return version

    def add_arrived_files(self, log: DataFrame, folder: str) -> DataFrame:
        """The files of ``log`` that the stored ``manifest`` does not mark done.

        Their manifest rows are written below ``folder``, and count once they are committed.
        """
        manifest = self.read("manifest")
        done = manifest.where(F.col("status") == "done").select("source_file").distinct()
        arrived = log.select("source_file").distinct().join(done, "source_file", "left_anti")
        manifest_rows(arrived).write.parquet(f"{folder}/manifest")
        return self.spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")
