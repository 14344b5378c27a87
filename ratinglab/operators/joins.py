"""Joins that stay balanced when one key holds a large share of the rows.

In review data a single blockbuster book can hold a third of all reviews; a plain
shuffle join sends every row of that key to one task. ``skew_join`` salts such hot keys:

* A pre-aggregated count finds the keys holding more than ``1/P`` of the fact rows,
  where ``P`` is the shuffle partition count. There are fewer than ``P`` of them, so the
  hot-key table has a proven size bound whatever the data size, and is broadcast.
* Each fact row of a hot key gets a salt in ``[0, s)``, with ``s = ceil(rows * P / total)``,
  taken from a hash of the row (deterministic, so a retried task salts identically).
* The dimension rows of a hot key are replicated once per salt (fewer than ``2P`` extra
  rows in all); other keys keep salt 0.
* The shuffle join runs on ``(key, salt)``, so a hot key is spread over ``s`` tasks of
  ordinary size. Results equal the plain join row for row.

The fact is read once for the join and once for the count; callers that already know the
hot keys (say, from the counts behind an id dictionary) pass them in to skip the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def short_list(df: DataFrame) -> DataFrame:
    """A table of proven small size, such as the hot keys of a join, read once.

    Plans that use it several times then don't repeat how it was made, which would let them
    grow with every step until the driver runs out of memory.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def hot_keys_from_counts(counts: DataFrame, keys: list[str], count_col: str, partitions: int) -> DataFrame:
    """Hot keys and their salt counts from a table of per-key row counts."""
    total = counts.agg(F.sum(count_col).alias("_total"))
    piece = F.col("_total") / F.lit(float(partitions))
    return (
        counts.dropna(subset=keys)
        .crossJoin(F.broadcast(total))
        .where(F.col(count_col) > piece)
        .select(*keys, F.ceil(F.col(count_col) / piece).cast("int").alias("_salts"))
    )


def hot_keys(fact: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Keys holding more than ``1/partitions`` of ``fact``'s rows, with their salt counts.

    The per-key count is combined map-side; fewer than ``partitions`` rows come out.
    """
    partitions = partitions or shuffle_partitions(fact)
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return hot_keys_from_counts(counts, keys, "_n", partitions)


def skew_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``on`` with hot keys salted; equal to ``fact.join(dim, on, how)``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``hot`` may give the hot
    keys with a ``_salts`` column (see :func:`hot_keys`); otherwise they are counted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = F.broadcast(hot if hot is not None else hot_keys(fact, keys))
    fact_salts = fact.join(hot, keys, "left")
    salt = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.col("_salts")).cast("int")
    )
    salted_fact = fact_salts.withColumn("_salt", salt).drop("_salts")
    replicas = F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_salts") - 1)
    )
    salted_dim = dim.join(hot, keys, "left").withColumn("_salt", F.explode(replicas)).drop("_salts")
    return salted_fact.join(salted_dim, keys + ["_salt"], how).drop("_salt")
