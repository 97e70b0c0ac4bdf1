"""Markers in batch worker log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The record marker that workers print for each saved record (and in save messages).
RECORD_MARKER = "[OK]"
# Words that a finished batch logs (case-sensitive).
DONE_WORDS = ("COMPLETE", "SUCCESS")


def marker_count(line: Column, marker: str = RECORD_MARKER) -> Column:
    """Number of occurrences of ``marker`` in the line, as a literal (not a pattern)."""
    return F.regexp_count(line, F.lit(_quote(marker))).cast("long")


def is_done_line(line: Column, words: tuple[str, ...] = DONE_WORDS) -> Column:
    """True when the line holds one of the completion words."""
    out = F.lit(False)
    for w in words:
        out = out | line.contains(w)
    return out


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
