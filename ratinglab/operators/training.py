"""Collaborative filtering: ratings, reproducible sampling and splitting, id dictionaries, ALS.

The id dictionaries are built as distributed tables rather than with ``StringIndexer``,
which collects every distinct label into the driver. Here the per-id counts are sorted
by a range-partitioned global sort, each partition numbers its rows, and a table of
per-partition offsets (one row per partition) turns local positions into global ones.
The result is the same ordering: index 0 is the most frequent id, ties by id as text.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..sources.storage import ensure_checkpoint_dir
from .joins import hot_keys, skew_join

SEED = 42
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"


def prepare_ratings(clean_reviews: DataFrame) -> DataFrame:
    """Training ratings: every clean review's reader, book and rating (1 to 5) as a float.

    Not deduplicated: repeated (user, book) pairs and blank ids stay as separate rows.
    """
    return clean_reviews.where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & F.col("rating").between(1, 5)
    ).select("user_id", "book_id", F.col("rating").cast("float").alias("rating"))


def sample_ratings(
    ratings: DataFrame, fraction: float = 0.10, seed: int = SEED, method: str = "hash"
) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the rows.

    ``method='hash'`` keeps a row when its draw ``unit_hash('sample', seed, user, book)`` is
    below ``fraction``: the result does not depend on partitioning, and all copies of a
    pair share the outcome. ``method='random'`` is Spark's Bernoulli sampler.
    """
    if method == "random":
        return ratings.sample(withReplacement=False, fraction=fraction, seed=seed)
    if method != "hash":
        raise ValueError(f"unknown sampling method {method!r}")
    return ratings.where(unit_hash(SAMPLE_SALT, seed, "user_id", "book_id") < F.lit(fraction))


def frequency_dictionary(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """``(col, index_col)``: dense int indexes by descending row count, ties by ``col`` ascending.

    The counts are combined map-side; the sort is range-partitioned, so no single task
    holds all ids. Positions are frozen by a reliable checkpoint before the offsets are
    applied, so a lost executor cannot renumber a partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.orderBy(F.desc("_n"), F.asc(col))
    positioned = ordered.select(
        col,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    sizes = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return positioned.join(F.broadcast(offsets), "_pid").select(
        col, (F.col("_offset") + local).cast("int").alias(index_col)
    )


def apply_dictionary(df: DataFrame, dictionary: DataFrame, col: str, hot: DataFrame | None = None) -> DataFrame:
    """Attach a dictionary's index to every row; rows whose id is unseen or NULL are skipped.

    Frequent ids are salted in the join; ``hot`` may give them, counted on a cheaper source.
    """
    return skew_join(df, dictionary, col, "inner", hot=hot)


def index_ids(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit user and book dictionaries on ``ratings`` and attach both indexes to every row.

    Returns ``(indexed, user_dictionary, book_dictionary)``; ``indexed`` has columns
    ``user_id, book_id, user_index, book_index, rating``.
    """
    users = frequency_dictionary(ratings, "user_id", "user_index")
    books = frequency_dictionary(ratings, "book_id", "book_index")
    with_users = apply_dictionary(ratings, users, "user_id", hot_keys(ratings, ["user_id"]))
    indexed = apply_dictionary(with_users, books, "book_id", hot_keys(ratings, ["book_id"]))
    return indexed.select("user_id", "book_id", "user_index", "book_index", "rating"), users, books


def split_ratings(
    indexed: DataFrame, train_fraction: float = 0.8, seed: int = SEED, method: str = "hash"
) -> DataFrame:
    """Label each row ``train`` or ``test``.

    ``method='hash'`` uses the row's own draw with the ``split`` salt: reproducible on any
    partitioning, with all copies of a pair on one side. The salt differs from the
    sampling salt, so a hash sample is split 80/20 as well. ``method='random'`` uses
    Spark's seeded ``randomSplit``, which depends on partitioning.
    """
    if method == "random":
        train, test = indexed.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    draw = unit_hash(SPLIT_SALT, seed, "user_id", "book_id")
    return indexed.withColumn("split", F.when(draw < F.lit(train_fraction), "train").otherwise("test"))


def train_als(
    train: DataFrame,
    rank: int = 20,
    max_iter: int = 10,
    reg: float = 0.1,
    nonnegative: bool = True,
    seed: int = SEED,
    blocks: int = 10,
) -> ALSModel:
    """Explicit-feedback ALS on ``user_index, book_index, rating``; always seeded.

    ``blocks`` sets the user and item block counts (the solver's parallelism). The model
    depends on it, so it is fixed rather than taken from the cluster; raise it with the data.
    """
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=nonnegative,
        seed=seed,
        implicitPrefs=False,
        userCol="user_index",
        itemCol="book_index",
        ratingCol="rating",
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    return als.fit(train)


def factor_table(model: ALSModel) -> DataFrame:
    """Both factor tables as ``(side, id, features)``: ``user`` rows, then ``item`` rows."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def item_factors(model: ALSModel) -> DataFrame:
    """``(book_index, features)`` for every book seen in training."""
    return model.itemFactors.select(F.col("id").alias("book_index"), "features")


def predict_ratings(model: ALSModel, pairs: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Dot product of user and item factors for each pair; pairs with an untrained side are dropped.

    A book or reader that holds a large share of the pairs is spread over several tasks.
    """
    users = model.userFactors.select(F.col("id").alias("user_index"), F.col("features").alias("_user"))
    books = model.itemFactors.select(F.col("id").alias("book_index"), F.col("features").alias("_book"))
    known = skew_join(pairs, users, "user_index", hot=hot_keys(pairs, ["user_index"]))
    known = skew_join(known, books, "book_index", hot=hot_keys(pairs, ["book_index"]))
    products = F.zip_with("_user", "_book", lambda a, b: a.cast("double") * b)
    dot = F.aggregate(products, F.lit(0.0), lambda total, x: total + x).cast("float")
    return known.select(*pairs.columns, dot.alias(prediction_col))


def evaluate_rmse(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """One row: ``scored_pairs``, hold-out ``rmse`` and ``baseline_rmse`` of predicting the train mean.

    Computed as aggregates, so nothing is collected and the row stays lazy.
    """
    mean = train.agg(F.avg(F.col("rating").cast("double")).alias("_mean"))
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    base = F.col("rating").cast("double") - F.col("_mean")
    return predictions.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("scored_pairs"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
    )


def item_index_map(book_dictionary: DataFrame, books: DataFrame) -> DataFrame:
    """Each indexed book with its catalogue metadata; books without a catalogue row keep NULLs."""
    meta = books.select("book_id", "title", "average_rating", "ratings_count", "publication_year")
    return book_dictionary.join(meta, "book_id", "left").select(
        "book_id", "book_index", "title", "average_rating", "ratings_count", "publication_year"
    )


def recommendation_users(user_dictionary: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` smallest user indexes with their ids.

    Indexes are dense from 0, so this is a filter, not a sort.
    """
    return user_dictionary.where(F.col("user_index") < n).select("user_index", "user_id")
