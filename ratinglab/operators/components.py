"""Connected components of a link table, entirely as DataFrame steps.

Alternates two steps until nothing changes: every node hands its larger neighbours to its
smallest neighbour, then hands its smaller neighbours and itself to the smallest of them.
Each step keeps the components and never adds links, and the number of steps grows with the
logarithm of their size. A node with very many links is spread over several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import join, remove_folder, shared_root
from .joins import hot_keys_from_counts, short_list, shuffle_partitions, skew_join


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with every ``a``'s smallest ``b`` (or ``a`` itself if smaller) as ``least``."""
    nodes = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count(F.lit(1)).alias("n"))
    hot = short_list(hot_keys_from_counts(nodes.select("a", "n"), ["a"], "n", shuffle_partitions(links)))
    return skew_join(links, nodes.select("a", "least"), "a", hot=hot)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    return _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ends = F.explode(F.array("a", "b")).alias("a")
    return _to_smallest(down).select(ends, F.col("least").alias("b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has two columns of one orderable type; direction, repeats and loops do not matter.
    """
    spark, folder = links.sparkSession, join(shared_root(links.sparkSession), "ratinglab", "components", uuid.uuid4().hex)
    state = (F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40))))

    def stored(table: DataFrame, step: int) -> DataFrame:
        # A written table, unlike a checkpoint, also has its true size for the next plan.
        table.write.parquet(join(folder, str(step)))
        return spark.read.schema(table.schema).parquet(join(folder, str(step)))

    links, before, step = stored(links.toDF("a", "b").where("a <> b").distinct(), 0), None, 0
    while (now := tuple(links.agg(*state).first())) != before and now[0]:
        before = now
        for star in (_large_star, _small_star):
            links, step = stored(star(links), step + 1), step + 1
            remove_folder(spark, join(folder, str(step - 1)))
    return links.toDF("node", "root")
