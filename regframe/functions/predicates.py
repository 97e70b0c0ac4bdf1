"""Row predicates for child grids. Each returns a ``Column`` usable in ``df.filter`` and inside
an array ``filter`` lambda."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the registry shows in a grid that has no rows ("no data").
NO_DATA_MARKER = "ไม่มีข้อมูล"
# A bare number, optionally followed by a second one: what a spilled continuation line holds
# where a contract should be. Digits are Unicode digits, so Thai numerals match too.
CONTINUATION_PATTERN = r"(?U)^\d+\.\d+(\s+[\d,]+\.\d+)?\z"


def present(c: Column) -> Column:
    """Neither null nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def keep_any_present(*cols: Column) -> Column:
    """True when at least one of the values is present."""
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(present(c), F.lit(False))
    return out


def not_placeholder_row(cells: Column, row_text: Column, min_cells: int) -> Column:
    """False for rows with fewer than ``min_cells`` cells or whose text holds the no-data marker."""
    return (F.size(cells) >= F.lit(min_cells)) & ~F.coalesce(
        row_text.contains(NO_DATA_MARKER), F.lit(False)
    )


def is_continuation(contract: Column) -> Column:
    """True when a contract value is a bare number; a null contract is not a continuation."""
    return F.coalesce(contract.rlike(CONTINUATION_PATTERN), F.lit(False))
