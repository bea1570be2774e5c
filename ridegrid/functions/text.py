"""Rules for dispatch base spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (includes the no-break space U+00A0), at either end.
EDGE_SPACE = r"(?U)^\s+|\s+\z"


def is_canonical_base(base: Column) -> Column:
    """Non-NULL, no leading/trailing white space, no double quotes, no lower case."""
    return (base.isNotNull()
            & ~base.rlike(r"(?U)^\s|\s\z")
            & ~base.contains('"')
            & (base == F.upper(base)))


def canonical_base(base: Column) -> Column:
    """White space trimmed, double quotes removed, letters upper-cased."""
    trimmed = F.regexp_replace(base, EDGE_SPACE, "")
    return F.upper(F.regexp_replace(trimmed, '"', ""))
