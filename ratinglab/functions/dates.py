"""Month extraction from review dates as they are written."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations in calendar order, as written in review dates.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Patterns end in \z: Java's $ would also accept a trailing line terminator.
# 'Www Mmm dd HH:MM:SS +hhmm yyyy', e.g. 'Tue Jul 25 10:02:50 -0700 2017'.
LONG_DATE = r"^[A-Za-z]{3} ([A-Za-z]{3}) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} ([0-9]{4})\z"
# 'yyyy-mm-dd', e.g. '2015-03-02'.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-[0-9]{2}\z"


def added_month(c) -> Column:
    """``'yyyy-MM'`` of a date as written; the time-zone offset is ignored.

    Both the long form and the ISO form are read from their text, so the month is the
    one the reader saw. Any other value, blank or NULL, gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    month_number = F.create_map(
        *[x for i, name in enumerate(MONTH_NAMES) for x in (F.lit(name), F.lit(f"{i + 1:02d}"))]
    )
    long_month = month_number[F.regexp_extract(c, LONG_DATE, 1)]
    long_form = F.when(
        c.rlike(LONG_DATE) & long_month.isNotNull(),
        F.concat(F.regexp_extract(c, LONG_DATE, 2), F.lit("-"), long_month),
    )
    iso_form = F.when(
        c.rlike(ISO_DATE),
        F.concat(F.regexp_extract(c, ISO_DATE, 1), F.lit("-"), F.regexp_extract(c, ISO_DATE, 2)),
    )
    return F.coalesce(long_form, iso_form)
