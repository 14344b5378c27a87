"""How many of the books a reader went on to like are in the list recommended to them.

Readers' later ratings are the measure: a *hit* is a listed book that the reader rated well in
the held-out ratings. Means over readers follow from sums over hits, so nothing else leaves
the lists.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import recommend, training

LIKED = 4


def relevant_books(train: DataFrame, test: DataFrame, liked: float = LIKED) -> DataFrame:
    """Distinct ``user_index, book_index`` of held-out books rated ``liked`` or more, for readers with training ratings."""
    good = test.where(F.col("rating") >= liked).select("user_index", "book_index").distinct()
    return good.join(train.select("user_index").distinct(), "user_index", "left_semi")


def model_hits(model: ALSModel, train: DataFrame, relevant: DataFrame, n: int = 10) -> DataFrame:
    """``user_index, rank`` of relevant books among the ``n`` with the highest predicted rating, own training books left out."""
    readers = relevant.select("user_index").distinct()
    users = model.userFactors.join(readers.withColumnRenamed("user_index", "id"), "id", "left_semi")
    rated = train.join(readers, "user_index", "left_semi").select("user_index", "book_index")
    lists = recommend.top_books(users, model.itemFactors, n, model.rank, rated)
    return lists.join(relevant, ["user_index", "book_index"]).select("user_index", "rank")


def popular_hits(train: DataFrame, relevant: DataFrame, n: int = 10) -> DataFrame:
    """``user_index, rank`` of relevant books among the ``n`` most rated ones, own training books left out.

    No list is built: a book's rank for a reader is its place among all books by popularity,
    less the reader's own books before it.
    """
    places = training.frequency_dictionary(train, "book_index", "place")
    own = train.join(relevant.select("user_index").distinct(), "user_index", "left_semi").select("user_index", "book_index").distinct()
    asked = relevant.join(own, ["user_index", "book_index"], "left_anti")
    both = own.withColumn("own", F.lit(1)).unionByName(asked.withColumn("own", F.lit(0)))
    placed = training.apply_dictionary(both, places, "book_index")
    before = F.sum("own").over(Window.partitionBy("user_index").orderBy("place"))
    ranked = placed.withColumn("rank", F.col("place") + 1 - before).where("own = 0")
    return ranked.where(F.col("rank") <= n).select("user_index", F.col("rank").cast("int").alias("rank"))


def list_quality(hits: dict[str, DataFrame], relevant: DataFrame, n: int = 10) -> DataFrame:
    """One row per method: ``readers`` and their mean ``precision``, ``recall`` and ``ndcg`` at ``n``."""
    wanted = relevant.groupBy("user_index").agg(F.count(F.lit(1)).alias("wanted"))
    readers = wanted.agg(F.count(F.lit(1)).alias("readers"))
    gains = [1 / math.log2(rank + 1) for rank in range(1, n + 1)]
    ideal = F.element_at(F.array(*[F.lit(sum(gains[: i + 1])) for i in range(n)]), F.least("wanted", F.lit(n)).cast("int"))
    rows = None
    for method, found in hits.items():
        sums = found.join(wanted, "user_index").agg(
            F.count(F.lit(1)).alias("hits"),
            F.sum(1 / F.col("wanted")).alias("recall"),
            F.sum(1 / F.log2(F.col("rank") + 1.0) / ideal).alias("gain"),
        )
        mean = lambda total: F.when(F.col("readers") > 0, F.coalesce(total, F.lit(0.0)) / F.col("readers"))
        row = sums.crossJoin(readers).select(
            F.lit(method).alias("method"), "readers", mean(F.col("hits") / float(n)).alias(f"precision_at_{n}"),
            mean(F.col("recall")).alias(f"recall_at_{n}"), mean(F.col("gain")).alias(f"ndcg_at_{n}"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows
