"""Scalar text functions, all native ``Column`` expressions (no Python per row).

The whitespace class below is Python's Unicode ``\\s``: Java's ``(?U)\\s`` plus the four
information separators U+001C..U+001F, which Python also counts as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one run of Unicode white space, as Python's str methods define it.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# Registry filler: the no-break space character and its entity left as literal text.
NO_BREAK_SPACE = "\u00a0"
NBSP_ENTITY = "&nbsp;"
# A leading ASCII number (digits and commas, an optional point and decimals), then an optional
# ASCII unit of letters and slashes.
QUANTITY_PATTERN = r"(?U)^([0-9,]+\.?[0-9]*)[\s\x1c-\x1f]*([A-Za-z/]+)?"
# A plain decimal number, as text that a double can be read from without guessing.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def clean_text(c: Column | str, each: bool = False) -> Column:
    """Registry cell cleaning: delete no-break spaces and literal ``&nbsp;``, collapse white
    space runs to one space, trim, and turn the empty string into null.

    With ``each``, ``c`` is an array and all its texts are cleaned. Empty texts then become null in
    a second pass, as ``nullif`` inside a lambda would work out its whole input twice.
    """

    def tidy(text: Column) -> Column:
        text = F.replace(text, F.lit(NO_BREAK_SPACE), F.lit(""))
        text = F.replace(text, F.lit(NBSP_ENTITY), F.lit(""))
        return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))

    def filled(text: Column) -> Column:
        return F.nullif(text, F.lit(""))

    return F.transform(F.transform(_col(c), tidy), filled) if each else filled(tidy(_col(c)))


def quantity_number(c: Column | str) -> Column:
    """The leading number of a free-text quantity such as ``1,250.5 kW``; commas are dropped.

    Null when the text does not start with an ASCII digit or comma, or when only commas remain.
    """
    digits = F.regexp_extract(strip_space(c), QUANTITY_PATTERN, 1)
    digits = F.nullif(F.translate(digits, ",", ""), F.lit(""))
    return digits.try_cast("double")


def quantity_unit(c: Column | str) -> Column:
    """The ASCII unit right after the leading number (``kW``, ``t/h``); null when absent."""
    return F.nullif(F.regexp_extract(strip_space(c), QUANTITY_PATTERN, 2), F.lit(""))


def to_number(c: Column | str) -> Column:
    """Text to a double after dropping commas; null when the rest is not a plain number."""
    t = F.translate(strip_space(c), ",", "")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_integer(c: Column | str) -> Column:
    """Text holding a whole number (outer white space allowed) to a long; anything else
    (``nan``, ``12.0``) gives null. The input is evaluated once."""
    digits = F.regexp_extract(_col(c), r"(?U)^[\s\x1c-\x1f]*([+-]?[0-9]+)[\s\x1c-\x1f]*$", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")
