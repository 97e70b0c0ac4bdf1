"""Native column functions: text cleaning, quantities, numbers, predicates and log markers."""

from regframe.functions.logs import is_done_line, marker_count
from regframe.functions.predicates import (
    is_continuation,
    keep_any_present,
    not_placeholder_row,
    present,
)
from regframe.functions.text import (
    clean_text,
    quantity_number,
    quantity_unit,
    strip_space,
    to_integer,
    to_number,
)

__all__ = [
    "clean_text",
    "is_continuation",
    "is_done_line",
    "keep_any_present",
    "marker_count",
    "not_placeholder_row",
    "present",
    "quantity_number",
    "quantity_unit",
    "strip_space",
    "to_integer",
    "to_number",
]
