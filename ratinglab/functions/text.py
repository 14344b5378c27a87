"""Text expressions used by cleaning and reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+001F: control characters only; DEL (U+007F) is kept.
CONTROL_CHARS = r"[\x00-\x1F]"
# The six ASCII white-space characters that separate words in review text:
# space, tab, newline, vertical tab, form feed and carriage return.
WORD_CHARS = r"[^ \t\n\x0B\f\r]+"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


# Code points U+0000 to U+0020 (control characters and the space) as one string, for
# Spark's character-set trim.
EDGE_CHAR_SET = "".join(chr(code) for code in range(0x21))


def strip_edges(c) -> Column:
    """Remove code points U+0000 to U+0020 from both ends of the text; inner text is kept.

    A character-set trim, not a regular expression: it touches only the edge characters.
    """
    return F.btrim(_col(c), F.lit(EDGE_CHAR_SET))


def strip_edges_or_null(c) -> Column:
    """Like :func:`strip_edges`, but an empty result becomes NULL."""
    stripped = strip_edges(c)
    return F.when(stripped != "", stripped)


def normalize_text(c) -> Column:
    """Delete every character outside ``[a-zA-Z0-9 ]``, then lower-case.

    Deleting (not replacing) glues words separated by newlines and drops accented letters.
    """
    return F.lower(F.regexp_replace(_col(c), "[^a-zA-Z0-9 ]", ""))


def token_count(c) -> Column:
    """Number of pieces when the text is split at each single space, empty pieces included.

    ``''`` gives 1 and ``'a  b '`` gives 4; NULL gives NULL.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.size(F.split(c, " ", -1)))


def word_count(c) -> Column:
    """Number of maximal runs of characters other than the six ASCII white-space characters.

    NULL text has 0 words. Other Unicode spaces and control characters count as word
    characters.
    """
    return F.coalesce(F.regexp_count(_col(c), F.lit(WORD_CHARS)), F.lit(0))


def collapse_whitespace(c) -> Column:
    """NULL or blank text becomes ``''``; otherwise trim and turn white-space runs into one space.

    White space is the six ASCII characters space, tab, newline, vertical tab, form feed
    and carriage return.
    """
    c = _col(c)
    squeezed = F.regexp_replace(c, r"[ \t\n\x0B\f\r]+", " ")
    return F.coalesce(F.btrim(squeezed, F.lit(" ")), F.lit(""))


def length_category(length, short: int = 20, medium: int = 50) -> Column:
    """``Short`` up to ``short`` words (0 included), ``Medium`` up to ``medium``, else ``Long``."""
    length = _col(length)
    return (
        F.when(length <= short, "Short").when(length <= medium, "Medium").otherwise("Long")
    )


def strip_control_chars(c) -> Column:
    """Remove every code point U+0000 to U+001F wherever it occurs; NULL becomes ``''``."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), CONTROL_CHARS, "")


def has_control_chars(c) -> Column:
    """True when the text holds at least one code point U+0000 to U+001F."""
    return _col(c).rlike(CONTROL_CHARS)


def stringify(c) -> Column:
    """Spark's display text of any value, nested ones included.

    An array of author structs becomes ``[{7, }, {9, Editor}]``; a NULL field shows as
    ``null`` and an empty list as ``[]``. This is not JSON.
    """
    return _col(c).cast("string")


def is_blank(c) -> Column:
    """True when the text is NULL or empty once spaces (U+0020 only) are trimmed."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")
