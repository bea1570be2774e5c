import math


def norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records):
    return sorted(repr(tuple(norm(v) for v in r)) for r in records)


def ordered_rows(records):
    return [repr(tuple(norm(v) for v in r)) for r in records]
