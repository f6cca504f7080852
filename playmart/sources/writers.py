"""Writers: Parquet (plain and partitioned), quoted CSV, appends, keyed tables.

Writers create new folders and refuse to write over an existing one, so no
job deletes data it did not create; replacing a table means publishing a new
version (see :mod:`playmart.sources.store`).  A merge result is never written
over the folder it was read from.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import TableSpec
from playmart.session import create_database


def write_parquet(df: DataFrame, path: str) -> str:
    """Write an unpartitioned Parquet table to a new folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    spread: Sequence[str] = (),
    files: int | None = None,
) -> str:
    """Write a Parquet table partitioned by ``by`` to a new folder.

    Rows are range-partitioned on ``by`` plus ``spread`` first, so a hot
    partition value (a busy month) is split across several tasks instead of
    landing in one, and each task writes a few large files rather than one
    small file per partition value.
    """
    _in_ranges(df, [*by, *spread], files).write.mode("errorifexists").partitionBy(*by).parquet(path)
    return path


def _in_ranges(df: DataFrame, keys: Sequence[str], files: int | None = None) -> DataFrame:
    # An explicit count: the cost of a partitioned write grows with the
    # number of partition folders, not with bytes, so ranges are not left to
    # size-based coalescing (which would put every folder in one task).
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it lies on another kind of store."""
    scheme = urlsplit(path).scheme or urlsplit(spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    return os.path.abspath(re.sub("^file:/+", "/", path)) if scheme == "file" else None


def write_small_partitions(df: DataFrame, path: str, by: Sequence[str], spread: Sequence[str] = ()) -> str:
    """Write the table of :func:`write_partitioned` when it has very many small partitions.

    On a mounted folder Hadoop may start several processes for each file that it
    creates, which takes many times longer than writing a few rows.  There the tasks
    write the files themselves; other stores get Spark's own writer.
    """
    folder = mounted_folder(df.sparkSession, path)
    if folder is None:
        return write_partitioned(df, path, by, spread)
    os.makedirs(folder)  # fails if it exists
    rows = _in_ranges(df, [*by, *spread]).withColumns({c: F.col(c).cast("string") for c in by})
    rows.mapInArrow(_folder_writer(folder, by), "files long").write.format("noop").mode("overwrite").save()
    return path


def _folder_writer(root: str, by: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes rows sorted by ``by``, one file per partition.

    A file gets its name once it is complete, and the same name if the task is run
    again.  The task needs no module of this package on the executors.
    """
    by, default = list(by), "__HIVE_DEFAULT_PARTITION__"
    special = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""  # what Spark escapes in the names of partition folders

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, current, writer, unfinished, finished = 0, None, None, "", ""
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            values, start = rows.drop_columns(by), 0
            for partition, run in groupby(zip(*[rows[c].to_pylist() for c in by])):
                n = sum(1 for _ in run)
                if partition != current:
                    if writer:
                        writer.close()
                        os.replace(unfinished, finished)
                    escaped = [re.sub(special, lambda m: f"%{ord(m[0]):02X}", v or "") or default for v in partition]
                    folder = "/".join([root, *[f"{name}={value}" for name, value in zip(by, escaped)]])
                    os.makedirs(folder, exist_ok=True)
                    name = f"part-{task.partitionId():05d}-{files}.parquet"
                    unfinished, finished = f"{folder}/.{task.taskAttemptId()}-{name}", f"{folder}/{name}"
                    writer = pq.ParquetWriter(unfinished, values.schema, use_dictionary=False, store_schema=False)
                    current, files = partition, files + 1
                writer.write_table(values.slice(start, n))
                start += n
        if writer:
            writer.close()
            os.replace(unfinished, finished)
        yield pa.RecordBatch.from_pydict({"files": pa.array([files], pa.int64())})

    return write


def write_quoted_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> str:
    """Write a new CSV folder with a header and every field quoted.

    Quotes are escaped by doubling and surrounding spaces are kept, so commas,
    quotes, line breaks and edge spaces survive a round trip.  Part files are
    capped in size so each stays a bounded unit of work when read back.
    """
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a Parquet table, keeping duplicates (``INSERT``)."""
    df.write.mode("append").parquet(path)
    return path


def append_counted(df: DataFrame, path: str, required: Sequence[str] = ()) -> tuple[int, dict[str, int]]:
    """Append rows like :func:`append_rows`, counting them while they are written.

    Returns the number of rows, and of NULLs in each ``required`` column; nothing
    is read for it.
    """
    seen = Observation()
    nulls = [F.count_if(F.col(c).isNull()).alias(f"nulls_{i}") for i, c in enumerate(required)]
    append_rows(df.observe(seen, F.count(F.lit(1)).alias("rows"), *nulls), path)
    found = seen.get
    return found.get("rows", 0), {c: found.get(f"nulls_{i}", 0) for i, c in enumerate(required)}


def write_keyed(
    df: DataFrame,
    table: str,
    path: str,
    partition_key: Sequence[str],
    clustering: Sequence[str] = (),
    buckets: int | None = None,
) -> str:
    """Lay a table out for lookup by key: bucketed by the partition key and
    sorted by key and clustering columns inside each bucket.

    The table is registered in the session catalog at ``path``, so a lookup
    on the partition key prunes to one bucket and reads rows already in
    clustering order.  Bloom filters on the partition key let it pass over the
    row groups of that bucket that do not hold the key.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_key)
    sort_cols = keys + list(clustering)
    (
        df.repartition(n, *keys)
        .write.mode("errorifexists")
        .options(**{f"parquet.bloom.filter.enabled#{key}": "true" for key in keys})
        .option("path", path)
        .bucketBy(n, *keys)
        .sortBy(*sort_cols)
        .saveAsTable(table)
    )
    return table


def reset_tables(spark: SparkSession, namespace: str, specs: dict[str, TableSpec]) -> DataFrame:
    """Drop the tables of ``specs`` from ``namespace`` with their rows, whatever columns
    they had, and create them anew, empty and typed.

    Returns what the catalogue then says of each column: table_name, position
    (from 1), column_name, data_type and required, and rows_removed, the rows
    the table held before.  Missing tables are no error; other tables stay.
    """
    create_database(spark, namespace)
    found = []
    for name, spec in specs.items():
        table = f"`{namespace}`.`{name}`"
        removed = spark.table(table).count() if spark.catalog.tableExists(table) else 0
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" + " COMMENT 'required'" * (f.name in spec.required) for f in spec.schema.fields
        )
        by = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{by}")
        found += [
            (name, place, c.name, c.dataType, c.description == "required", removed)
            for place, c in enumerate(spark.catalog.listColumns(table), 1)
        ]
    return spark.createDataFrame(
        found, "table_name string, position int, column_name string, data_type string, required boolean, rows_removed long"
    )
