"""Staging of JSON-lines files whose contents are not yet trusted.

Each line is parsed once, into a VARIANT value, whatever fields it holds.
Columns are then taken from it by path or by name and checked against their
types: a whole number must be whole and in range, and text is never guessed at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.text import is_decimal_number, truncate_bytes


def scan_lines(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The lines of all files below ``folder`` that hold more than white space.

    Returns ``file`` (the file's name, or the partition column ``name`` if the
    folder is partitioned by one), ``line`` and ``place``, from which
    :func:`line_numbers` finds the line's number.
    """
    reader = spark.read.option("lineSep", "\n")
    if name is None:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    file = F.col(name) if name else F.col("_metadata.file_name")
    place = F.struct(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return reader.text(folder).select(file.cast("string").alias("file"), F.col("value").alias("line"), place.alias("place"))


def line_numbers(wanted: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 within its file, to ``wanted``, rows taken from ``lines``.

    Only one row per block of a file is needed for it: where the block's rows
    start, and how many lines the blocks before it hold.
    """
    block = [F.col("place.path").alias("_path"), F.col("place.block").alias("_block")]
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.min("place.row").alias("_first"), F.count("*").alias("_n")).select(
        "_path", "_block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        wanted.select("*", *block).join(blocks, ["_path", "_block"])
        .withColumn("line_no", F.col("place.row") + F.col("_shift") + 1)
        .drop("_path", "_block", "_shift")
    )


def parsed(lines: DataFrame) -> DataFrame:
    """Add ``record``, the line as VARIANT, NULL unless it is exactly one JSON object
    without repeated names; blank lines are left out."""
    alone = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    one_object = F.ltrim("line").startswith("{") & F.variant_get("_all", "$[1]", "string").isNull()
    return (
        lines.where(~F.col("line").rlike(r"\A\s*\z")).withColumn("_all", alone)
        .withColumn("record", F.when(one_object, F.variant_get("_all", "$[0]", "variant"))).drop("_all")
    )


def _converted(text: Column, target: T.DataType, empty_as_null: bool) -> tuple[Column, Column]:
    """The text of a JSON value as ``target``, and whether it fits."""
    if isinstance(target, T.StringType):
        return text, F.lit(True)
    if empty_as_null:
        text = F.nullif(text, F.lit(""))
    number = F.when(is_decimal_number(text), text)
    if isinstance(target, (T.FloatType, T.DoubleType)):
        value = number.try_cast(target)
    else:
        exact = number.try_cast("decimal(38,10)")
        value = F.when(exact == F.floor(exact), exact.try_cast(target))
    return value, text.isNull() | value.isNotNull()


def typed_columns(
    records: DataFrame, schema: T.StructType, paths: Sequence[str] | None = None, empty_as_null: bool = False
) -> DataFrame:
    """Take the columns of ``schema`` from ``record``, each at its path or under its own name.

    Returns the other columns, ``values`` (a struct of the columns) and
    ``misfit``, the name of the first column whose value does not fit its type.
    A path that leads nowhere and a JSON null give NULL.
    """
    paths = paths or [f"$['{name}']" for name in schema.names]
    if len(paths) != len(schema):
        raise ValueError(f"{len(schema)} columns need as many paths, not {len(paths)}")
    texts = F.struct(*[F.variant_get("record", path, "string").alias(name) for path, name in zip(paths, schema.names)])
    taken = records.withColumn("_texts", texts)
    fields = [(f.name, *_converted(F.col("_texts")[f.name], f.dataType, empty_as_null)) for f in schema.fields]
    return taken.select(
        *records.columns,
        F.struct(*[value.alias(name) for name, value, _ in fields]).alias("values"),
        F.coalesce(*[F.when(~fits, F.lit(name)) for name, _, fits in fields]).alias("misfit"),
    )


def staged_rows(typed: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """The typed columns; a line that is no object, a misfit, or a NULL in a
    ``required`` column fails the job."""
    told = lambda text: F.raise_error(F.concat(text, F.lit(": "), F.substring("line", 1, 200)))
    sound = F.when(F.col("record").isNull(), told(F.lit("not a JSON object")))
    sound = sound.when(F.col("misfit").isNotNull(), told(F.concat(F.lit("value does not fit "), F.col("misfit"))))
    for name in required:
        sound = sound.when(F.col("values")[name].isNull(), told(F.lit(f"{name} is missing")))
    return typed.select(sound.otherwise(F.col("values")).alias("values")).select("values.*")


def load_json_mapped(
    lines: DataFrame, paths: Sequence[str], schema: T.StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Stage JSON lines by a list of paths, the n-th filling the n-th column.

    Names in paths are case-sensitive.  Empty text in a number column is NULL.
    Fails as :func:`staged_rows` says.
    """
    return staged_rows(typed_columns(parsed(lines), schema, paths, empty_as_null=True), required)


def load_json_auto(lines: DataFrame, schema: T.StructType, truncate: int | None = 256) -> DataFrame:
    """Stage JSON lines by name; other names are ignored and missing ones are NULL.

    With ``truncate`` set, text longer than that many UTF-8 bytes is cut to the
    column width.  Fails as :func:`staged_rows` says.
    """
    rows = staged_rows(typed_columns(parsed(lines), schema))
    cut = lambda f: truncate_bytes(F.col(f.name), truncate) if truncate and isinstance(f.dataType, T.StringType) else F.col(f.name)
    return rows.select(*[cut(f).alias(f.name) for f in schema.fields])


def bad_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Every line that :func:`load_json_auto` would fail on: file_name, line_no,
    column_name (the first that does not fit; NULL if the line is no JSON object)
    and line."""
    bad = typed_columns(parsed(lines), schema).where(F.col("record").isNull() | F.col("misfit").isNotNull())
    column = F.when(F.col("record").isNotNull(), F.col("misfit"))
    return line_numbers(bad.select("file", "place", column.alias("column_name"), "line"), lines).select(
        F.col("file").alias("file_name"), "line_no", "column_name", "line"
    )


def field_report(lines: DataFrame) -> DataFrame:
    """Which fields the objects hold, with which kinds of values, and in how many
    lines and files.

    Lines that are no JSON object are left out.  ``whole`` says whether all
    numbers of a field are whole; ``conflict``, whether the field also has values
    of another kind, missing ones aside.
    """
    kinds = {"VOI": "null", "STR": "text", "BOO": "boolean", "OBJ": "object", "ARR": "list"}
    names = F.create_map(*[F.lit(text) for pair in kinds.items() for text in pair])
    # A lookup takes each value's type once, where a chain of conditions would take it for every one of them.
    kind = F.coalesce(names[F.substring(F.schema_of_variant("value"), 1, 3)], F.lit("number"))
    number = F.when(F.col("kind") == "number", F.try_variant_get("value", "$", "double"))
    spark = lines.sparkSession
    # A line without a record has no fields to list. A filter for it would parse every line again.
    fields = (
        parsed(lines).select("file", "record")
        .lateralJoin(spark.tvf.variant_explode(F.col("record").outer()))
        .select("file", F.col("key").alias("field"), "value", kind.alias("kind"))
        .select("file", "field", "kind", number.alias("number"))
    )
    by_file = fields.groupBy("field", "kind", "file").agg(
        F.count("*").alias("lines"), F.bool_and(F.col("number") % 1 == 0).alias("whole")
    )
    report = by_file.groupBy("field", "kind").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("files"), F.min("file").alias("first_file"),
        F.max("file").alias("last_file"), F.bool_and("whole").alias("whole"),
    )
    others = F.count_if(F.col("kind") != "null").over(Window.partitionBy("field"))
    return report.withColumn("conflict", (F.col("kind") != "null") & (others > 1))
