"""playmart: listening-activity warehousing on Spark.

The package turns a music service's raw inputs -- song metadata records, the
listening log and raw event CSV rows -- into star schemas, key-ordered lookup
tables and analytical reports, all as DataFrame plans that Catalyst optimises
and executors run in parallel.

Layout:

* ``sources``   -- readers for the raw inputs (Parquet tables, JSON trees, CSV)
                   and writers for the outputs (Parquet, partitioned Parquet,
                   quoted CSV, bucketed lookup tables).
* ``functions`` -- column expressions: epoch conversions, calendar parts, byte
                   truncation, type coercion, user-agent and region parsing.
* ``operators`` -- reusable table operators: filters, replay removal, merges
                   (insert-or-ignore, column upsert, last-write-wins), checks,
                   id assignment, catalogue matching, ranking, run detection,
                   connected components and frequency sketches.
* ``plans``     -- the tables, pipelines and reports built from the operators.
* ``streaming`` -- Structured Streaming versions of the log loads.
"""

__version__ = "0.1.0"
