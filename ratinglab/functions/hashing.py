"""Partition-independent pseudo-random draws.

A row's draw depends only on its own values, never on partitioning or row order, so a
sample or split is identical on one core or a thousand executors, and every copy of the
same (user, book) pair lands on the same side.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(salt: str, seed: int, *cols) -> Column:
    """A number in [0, 1): the first 8 hex digits of ``md5('salt:seed:c1:c2...')`` over 2^32.

    The text is hashed as UTF-8. Different salts give independent draws for the same row.
    """
    parts = [F.lit(salt), F.lit(str(seed))] + [
        F.col(c) if isinstance(c, str) else c for c in cols
    ]
    key = F.concat_ws(":", *parts)
    head = F.substring(F.md5(key), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(TWO_POW_32)
