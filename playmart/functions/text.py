"""Text expressions: type coercion, byte truncation and field parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def coerce(c: Column, name: str, target: T.DataType, empty_as_null: bool = False,
           integral_via_decimal: bool = False) -> Column:
    """Convert text ``c`` to ``target``; text that does not convert fails the job.

    Surrounding spaces are accepted, as Python's ``int`` and ``float`` accept
    them.  With ``empty_as_null`` the empty string becomes NULL; otherwise it
    fails like any other text that is not a number.  With
    ``integral_via_decimal`` integral targets accept decimal renderings such
    as ``1.5409E12`` (how JSON extraction prints large numbers).
    """
    if isinstance(target, T.StringType):
        return c
    src = F.nullif(c, F.lit("")) if empty_as_null else c
    if isinstance(target, _INTEGRAL) and integral_via_decimal:
        converted = src.try_cast(T.DecimalType(38, 6)).try_cast(target)
    elif isinstance(target, (T.FloatType, T.DoubleType)):
        # A cast alone would also take suffixes such as the d of 1.5d.
        converted = F.when(F.trim(src).rlike(_FLOAT), src.try_cast(target))
    else:
        converted = src.try_cast(target)
    return F.when(
        src.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {name} to {target.simpleString()}: '"),
                               src, F.lit("'"))),
    ).otherwise(converted)


def coerce_columns(df: DataFrame, schema: T.StructType, empty_as_null: bool = False,
                   integral_via_decimal: bool = False) -> DataFrame:
    """Select ``schema``'s columns from ``df``, converting text to their types."""
    return df.select(
        *[
            coerce(F.col(f.name), f.name, f.dataType, empty_as_null, integral_via_decimal).alias(f.name)
            for f in schema.fields
        ]
    )


_WHOLE = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FLOAT = _DECIMAL + r"|\A[+-]?(?i:nan|inf|infinity)\z"


def is_whole_number(c: Column) -> Column:
    """True when text is an optionally signed run of digits, nothing around it."""
    return F.coalesce(c.rlike(_WHOLE), F.lit(False))


def is_decimal_number(c: Column) -> Column:
    """True when text is a plain decimal number with optional exponent."""
    return F.coalesce(c.rlike(_DECIMAL), F.lit(False))


def simple_lower(c: Column) -> Column:
    """Lower-case each character by itself, so the result never depends on its
    neighbours and keeps the number of characters (a final sigma is a sigma)."""
    one_by_one = F.transform(F.regexp_extract_all(c, F.lit("(?s)(.)"), F.lit(1)), lambda x: F.substring(F.lower(x), 1, 1))
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(F.array_join(one_by_one, ""))


def _byte_at(b: Column, pos: int) -> Column:
    return F.conv(F.hex(F.substring(b, pos, 1)), 16, 10).cast("int")


def _is_continuation(b: Column, pos: int) -> Column:
    v = _byte_at(b, pos)
    return (v >= 128) & (v < 192)


def truncate_bytes(s: Column, n: int = 256) -> Column:
    """Cut text longer than ``n`` UTF-8 bytes to its longest whole-character
    prefix that fits; shorter text is returned unchanged.

    A UTF-8 character is at most four bytes, so the cut is at ``n`` unless
    byte ``n + 1`` continues a character, in which case it moves back to the
    start of that character (at most three steps).
    """
    if n < 4:
        raise ValueError("n must be at least 4")
    b = F.encode(s, "UTF-8")
    cut = (
        F.when(~_is_continuation(b, n + 1), F.lit(n))
        .when(~_is_continuation(b, n), F.lit(n - 1))
        .when(~_is_continuation(b, n - 1), F.lit(n - 2))
        .otherwise(F.lit(n - 3))
    )
    return F.when(F.octet_length(s) <= n, s).otherwise(
        F.decode(F.substring(b, F.lit(1), cut), "UTF-8")
    )


def browser_family(agent: Column) -> Column:
    """Browser family from a user-agent string, matched case-sensitively."""
    return (
        F.when(agent.contains("Firefox"), "Firefox")
        .when(agent.contains("Chrome"), "Chrome")
        .when(agent.contains("Safari"), "Safari")
        .when(agent.contains("MSIE") | agent.contains("Trident"), "IE")
        .otherwise("other")
    )


def platform_family(agent: Column) -> Column:
    """Platform from a user-agent string: the first of iPhone, Windows,
    Macintosh (reported as Mac) and Linux that it contains."""
    return (
        F.when(agent.contains("iPhone"), "iPhone")
        .when(agent.contains("Windows"), "Windows")
        .when(agent.contains("Macintosh"), "Mac")
        .when(agent.contains("Linux"), "Linux")
        .otherwise("other")
    )


def region_code(location: Column) -> Column:
    """Text after the last comma of a location, trimmed; the whole location
    trimmed when it has no comma; NULL for NULL."""
    return F.trim(F.element_at(F.split(location, ",", -1), -1))
