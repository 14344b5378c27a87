"""Tolerant parsing of numbers stored as text.

Raw catalogue numbers arrive as text that may be blank, padded, decimal, in exponent form
or not a number at all. Parsing never raises, whatever Spark's ANSI setting: anything that
does not fit the accepted form becomes NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_edges

# Patterns end in \z, not $: Java's $ also matches before a final line terminator.
# Optional sign, digits, then optionally a dot and any digits; group 1 is the whole part.
INTEGER_TEXT = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_int(c, type_name: str = "int") -> Column:
    """Whole part of integer-like text (``' 12 '`` gives 12, ``'4.7'`` gives 4).

    Code points U+0000 to U+0020 are removed from both ends first. Text of any other
    form, or a value outside the target type's range, gives NULL.
    """
    whole = F.regexp_extract(strip_edges(_col(c)), INTEGER_TEXT, 1)
    return whole.try_cast(type_name)


def parse_double(c) -> Column:
    """Any decimal number with optional sign, fraction and exponent (``'1e3'`` is 1000.0).

    Code points U+0000 to U+0020 are removed from both ends first; anything else,
    ``'n/a'``, ``'4,12'`` and ``'-'`` included, gives NULL.
    """
    text = strip_edges(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero on the value's decimal form (Spark's ``round``)."""
    return F.round(_col(c), scale)
