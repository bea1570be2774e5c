"""Row keys, reverse timestamps and outgoing value text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^63 - 1: reverse timestamps are this minus epoch milliseconds, so newer sorts first.
MAX_LONG = 9223372036854775807


def reverse_timestamp(epoch_ms: Column) -> Column:
    """``2^63 - 1 - ms`` as a long; 19 digits for any date after 1970."""
    return F.lit(MAX_LONG).cast("long") - epoch_ms.cast("long")


def row_key(cid: Column, rdt: Column, tiebreak: Column | None = None) -> Column:
    """``<cid>_<rdt>``; keys of one cluster sort newest first as text.

    ``tiebreak`` appends ``_<value>`` where the publisher clock can repeat.
    """
    parts = [cid.cast("string"), F.lit("_"), rdt]
    if tiebreak is not None:
        parts += [F.lit("_"), tiebreak.cast("string")]
    return F.concat(*parts)


def rdt_of_key(key: Column) -> Column:
    """The text after the first underscore of a row key."""
    return key.substr(F.instr(key, "_") + 1, F.lit(2147483647))


def publish_time(rdt: Column) -> Column:
    """Timestamp encoded by a digits-only reverse timestamp, else NULL."""
    digits = rdt.rlike(r"^[0-9]+\z")
    millis = (F.lit(MAX_LONG).cast("decimal(20,0)") - rdt.try_cast("decimal(20,0)")).try_cast("long")
    # Years 1 to 9999: other values are not times.
    in_range = millis.between(-62135596800000, 253402300799999)
    return F.when(digits & in_range, F.timestamp_millis(millis))


def shortest_double_text(value: Column, max_digits: int = 17) -> Column:
    """Shortest fixed-point text that reads back as the same double (41.875 for 41.8750).

    Tries 1, 2, ... fraction digits and keeps the first that round-trips.  Values that need more are tiny: the
    digits of their scientific form follow the zeros that its exponent counts.
    """
    branches = F.when(value.isNull(), F.lit(None).cast("string"))
    branches = branches.when(F.isnan(value), F.lit("NaN"))
    for digits in range(1, max_digits + 1):
        text = F.format_string(f"%.{digits}f", value)
        branches = branches.when(text.cast("double") == value, text)
    scientific = value.cast("string")
    digits = F.regexp_replace(F.substring_index(scientific, "E-", 1), r"^-|\.0$|\.", "")
    zeros = F.repeat(F.lit("0"), F.substring_index(scientific, "E-", -1).try_cast("int") - 1)
    fixed = F.concat(F.when(value < 0, "-").otherwise(""), F.lit("0."), zeros, digits)
    return branches.otherwise(F.when(scientific.contains("E-"), fixed).otherwise(scientific))
