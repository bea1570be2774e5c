"""Parsing of comma-separated pickup text into typed values.

The rules are strict on purpose: a coordinate is a plain decimal number (or the
literal ``NaN``), and a pickup time is exactly ``yyyy-MM-dd HH:mm:ss`` naming a
real instant.  Anything else becomes NULL (or a rejection reason upstream)
rather than a silently guessed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number such as -87.6231, 41, +41.8 or .5; no exponent, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The only accepted pickup time layout.
PICKUP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PICKUP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def strip_cr(text: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF line ends)."""
    return F.regexp_replace(text, "\r\\z", "")


def split_fields(text: Column) -> Column:
    """Split on every comma, keeping empty fields, trailing ones included."""
    return F.split(text, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or NULL when the line is shorter."""
    return F.get(fields, F.lit(index))


def unquote(value: Column) -> Column:
    """Remove the quotes of a field wholly enclosed in double quotes."""
    quoted = (F.length(value) >= 2) & value.startswith('"') & value.endswith('"')
    return F.when(quoted, value.substr(F.lit(2), F.length(value) - 2)).otherwise(value)


def is_coordinate(value: Column) -> Column:
    """True when the text is a decimal number or ``NaN``; NULL text is not."""
    return F.coalesce((value == "NaN") | value.rlike(DECIMAL_PATTERN), F.lit(False))


def to_coordinate(value: Column) -> Column:
    """Decimal text to double; ``NaN`` stays NaN; anything else becomes NULL."""
    return (F.when(value == "NaN", F.lit(float("nan")))
            .when(value.rlike(DECIMAL_PATTERN), value.cast("double")))


def to_pickup_time(value: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp in the session zone (UTC).

    Other layouts, empty text and impossible dates (30 February, hour 24)
    give NULL instead of an error.
    """
    return F.when(value.rlike(PICKUP_TIME_PATTERN),
                  F.try_to_timestamp(value, F.lit(PICKUP_TIME_FORMAT)))


def parse_once(df, parsed: dict[str, Column], keep: list[str]):
    """Compute ``parsed`` columns once per row, next to the ``keep`` columns.

    The values pass through a one-element ``explode``.  Catalyst pushes later
    filters below projections by inlining their expressions, so a filter on a
    parsed field would otherwise re-run the splitting and pattern matching
    (and can overflow generated code); filters are not pushed below a
    generator, so they read the parsed values instead.
    """
    record = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return (df.select(*keep, F.explode(F.array(record)).alias("_parsed"))
            .select(*keep, *[F.col(f"_parsed.{name}").alias(name) for name in parsed]))
