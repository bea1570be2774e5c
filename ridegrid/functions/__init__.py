"""Column expressions: parsing, distances, keys and text rules.

All functions return built-in Spark ``Column`` expressions, so they run inside
whole-stage code generation on batches and streams alike.
"""

from ridegrid.functions.geo import Centers, nearest_center, squared_distance, usable_point
from ridegrid.functions.keys import (MAX_LONG, publish_time, reverse_timestamp, rdt_of_key,
                                     row_key, shortest_double_text)
from ridegrid.functions.parsing import (field, is_coordinate, split_fields, strip_cr, to_coordinate,
                                        to_pickup_time, unquote)
from ridegrid.functions.text import canonical_base, is_canonical_base

__all__ = [
    "Centers", "nearest_center", "squared_distance", "usable_point",
    "MAX_LONG", "publish_time", "reverse_timestamp", "rdt_of_key", "row_key",
    "shortest_double_text",
    "field", "is_coordinate", "split_fields", "strip_cr", "to_coordinate", "to_pickup_time",
    "unquote",
    "canonical_base", "is_canonical_base",
]
