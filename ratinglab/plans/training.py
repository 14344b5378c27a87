"""The training job and the batch recommendation job.

``train_recommender`` runs sample, index, split, fit and evaluate, and saves everything
the serving side needs; ``batch_recommendations`` reloads the saved model instead of
retraining. The indexed ratings are written once and read back before the split, so
ALS and evaluation start from stored data, not from a long lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..operators import descriptions, fold_in, ranking, recommend, training
from ..operators.joins import hot_keys, skew_join
from ..sources.models import ModelBundle, load_model, model_exists, save_model
from ..sources.serving import export_serving_tables
from ..sources.storage import join
from .stages import run_concurrently

MODEL_NAME = "ALS collaborative filtering"
TUNING_SALT = "tune"


def dictionaries(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reader and book dictionaries of ``ratings``, built as two concurrent Spark jobs."""
    built = run_concurrently({
        "users": lambda: training.frequency_dictionary(ratings, "user_id", "user_index"),
        "books": lambda: training.frequency_dictionary(ratings, "book_id", "book_index"),
    })
    return built["users"], built["books"]


def indexed_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(indexed, user_dictionary, book_dictionary)`` as ``training.index_ids``, dictionaries built concurrently."""
    users, books = dictionaries(ratings)
    with_users = training.apply_dictionary(ratings, users, "user_id", hot_keys(ratings, ["user_id"]))
    indexed = training.apply_dictionary(with_users, books, "book_id", hot_keys(ratings, ["book_id"]))
    return indexed.select("user_id", "book_id", "user_index", "book_index", "rating"), users, books


def train_recommender(
    spark: SparkSession,
    clean_reviews: DataFrame,
    books: DataFrame,
    out_dir: str,
    fraction: float = 0.10,
    seed: int = training.SEED,
) -> DataFrame:
    """Train on a hashed sample, evaluate hold-out RMSE, save the model and serving exports.

    Writes under ``out_dir``: ``model/`` (ALS and both dictionaries), ``indexed_ratings``,
    ``item_index_map``, ``serving/`` (book map and factors as list text) and ``metrics``.
    Returns the metrics row as stored.
    """
    prepared = training.prepare_ratings(clean_reviews)
    sample = training.sample_ratings(prepared, fraction, seed)
    users, books_dict = dictionaries(sample)
    run_concurrently({
        "users": lambda: users.write.mode("overwrite").parquet(join(out_dir, "stage", "user_dictionary")),
        "books": lambda: books_dict.write.mode("overwrite").parquet(join(out_dir, "stage", "book_dictionary")),
    })
    users = spark.read.parquet(join(out_dir, "stage", "user_dictionary"))
    books_dict = spark.read.parquet(join(out_dir, "stage", "book_dictionary"))
    with_users = training.apply_dictionary(sample, users, "user_id", hot_keys(sample, ["user_id"]))
    indexed = training.apply_dictionary(
        with_users, books_dict, "book_id", hot_keys(sample, ["book_id"])
    ).select("user_id", "book_id", "user_index", "book_index", "rating")
    indexed.write.mode("overwrite").parquet(join(out_dir, "indexed_ratings"))
    indexed = spark.read.parquet(join(out_dir, "indexed_ratings"))

    split = training.split_ratings(indexed, 0.8, seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = training.train_als(train, seed=seed)

    item_map = training.item_index_map(books_dict, books)
    scored = training.predict_ratings(model, test)
    quality = training.evaluate_rmse(scored, train)
    counts = split.agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_count"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("test_count"),
    )
    full = prepared.agg(F.count(F.lit(1)).alias("full_count"))
    metrics = full.crossJoin(counts).crossJoin(quality).select(
        "full_count",
        "sample_count",
        F.lit(float(fraction)).alias("sample_fraction"),
        "train_count",
        "test_count",
        "scored_pairs",
        "rmse",
        F.lit(MODEL_NAME).alias("model"),
    )
    # The outputs depend only on the fitted model and stored tables, so they are
    # written as concurrent jobs.
    run_concurrently({
        "model": lambda: save_model(ModelBundle(model, users, books_dict), join(out_dir, "model")),
        "item_index_map": lambda: item_map.write.mode("overwrite").parquet(join(out_dir, "item_index_map")),
        "serving": lambda: export_serving_tables(item_map, training.item_factors(model), join(out_dir, "serving")),
        "metrics": lambda: metrics.write.mode("overwrite").parquet(join(out_dir, "metrics")),
    })
    return spark.read.parquet(join(out_dir, "metrics"))


def trained_bundle(spark: SparkSession, out_dir: str, train_fn) -> ModelBundle:
    """Load the saved model under ``out_dir``, training it first with ``train_fn()`` if absent."""
    path = join(out_dir, "model")
    if not model_exists(spark, path):
        train_fn()
    return load_model(spark, path)


def batch_recommendations(
    spark: SparkSession, bundle: ModelBundle, books: DataFrame, out_path: str, users: int = 100, n: int = 10
) -> DataFrame:
    """Top ``n`` books for the ``users`` smallest user indexes, with catalogue metadata.

    Writes the table ordered by user, then prediction descending; returns it as stored.
    """
    chosen = training.recommendation_users(bundle.user_dictionary, users)
    flat = recommend.recommend_for_users(bundle.model, chosen, n)
    described = recommend.describe_recommendations(
        flat, bundle.user_dictionary, bundle.book_dictionary, books
    )
    described.orderBy("user_index", F.desc("predicted_rating"), "book_index").write.mode(
        "overwrite"
    ).parquet(out_path)
    return spark.read.parquet(out_path)


def all_user_recommendations(spark: SparkSession, bundle: ModelBundle, out_path: str, n: int = 10) -> DataFrame:
    """Top ``n`` books for every trained user, with ids and no metadata join; written, then returned.

    The model's lists are stored first, so the id join reads stored rows instead of
    scoring the catalogue twice.
    """
    staged = out_path.rstrip("/") + "_lists"
    recommend.recommend_for_all_users(bundle.model, n).write.mode("overwrite").parquet(staged)
    flat = spark.read.parquet(staged)
    recommend.with_ids(flat, bundle.user_dictionary, bundle.book_dictionary).write.mode(
        "overwrite"
    ).parquet(out_path)
    return spark.read.parquet(out_path)


def _stored(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def recommend_untrained_readers(spark: SparkSession, bundle: ModelBundle, ratings: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` books they haven't rated for readers outside the training sample; written, then returned.

    The saved model is used as it is: each reader's vector is fitted to their own ratings of
    trained books. Readers who rated none of these get no list.
    """
    def stored(table: DataFrame, name: str) -> DataFrame:
        return _stored(spark, table, join(out_dir, name))

    factors = bundle.model.itemFactors.withColumnRenamed("id", "book_index")
    trained_books = bundle.book_dictionary.join(factors, "book_index").select("book_id", "book_index")
    trained_users = bundle.user_dictionary.join(bundle.model.userFactors.select(F.col("id").alias("user_index")), "user_index").select("user_id")
    others = skew_join(ratings, trained_users, "user_id", "left_anti")
    rated = stored(skew_join(others, trained_books, "book_id", hot=hot_keys(ratings, ["book_id"])), "ratings")
    readers = stored(training.frequency_dictionary(rated, "user_id", "user_index"), "readers")
    rated = stored(training.apply_dictionary(rated, readers, "user_id").select("user_index", "book_index", "rating"), "indexed_ratings")
    vectors = stored(fold_in.fold_in_readers(skew_join(rated, factors, "book_index"), bundle.model.rank), "vectors")
    top = stored(recommend.top_books(vectors, bundle.model.itemFactors, n, bundle.model.rank, rated=rated), "lists")
    named = skew_join(top, trained_books, "book_index").join(readers, "user_index")
    return stored(named.select("user_id", "rank", "book_index", "book_id", "predicted_rating"), "recommendations")


def recommend_unrated_books(
    spark: SparkSession, bundle: ModelBundle, ratings: DataFrame, books: DataFrame, out_dir: str, n: int = 10, neighbours: int = 10
) -> DataFrame:
    """Top ``n`` catalogue books without any rating for every trained reader; written, then returned.

    An unrated book takes the factors of the trained books with the most similar descriptions,
    as a mean weighted by similarity. Books similar to no trained one are left out. The
    neighbours are stored beside the lists.
    """
    words = _stored(spark, descriptions.word_vectors(books), join(out_dir, "description_words"))
    factors = bundle.model.itemFactors.withColumnRenamed("id", "book_index")
    trained = bundle.book_dictionary.join(factors, "book_index").select(F.col("book_id").alias("similar_id"), "features")
    unrated = words.join(ratings.select(F.col("book_id").alias("id")).distinct(), "id", "left_anti")
    known = words.join(trained.select(F.col("similar_id").alias("id")), "id", "left_semi")
    near = _stored(spark, descriptions.nearest_descriptions(unrated, known, neighbours), join(out_dir, "neighbours"))
    mean = [F.sum(F.col("similarity") * F.col("features")[i]) / F.sum("similarity") for i in range(bundle.model.rank)]
    estimated = skew_join(near, trained, "similar_id").groupBy("id").agg(F.array(*mean).alias("features"))
    lists = recommend.top_new_books(bundle.model.userFactors, estimated.withColumnRenamed("id", "book_id"), n, bundle.model.rank)
    named = lists.join(bundle.user_dictionary, "user_index").select("user_id", "user_index", "rank", "book_id", "predicted_rating")
    return _stored(spark, named, join(out_dir, "recommendations"))


def _stored_parts(spark: SparkSession, rows: DataFrame, part: str, path: str) -> dict[str, DataFrame]:
    """``rows`` written once by the values of column ``part``, and each value's rows as stored."""
    rows.write.mode("overwrite").partitionBy(part).parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return {name: stored.where(F.col(part) == name).drop(part) for name in ("train", "test", "fit", "validation")}


def evaluate_top_n(spark: SparkSession, split: DataFrame, out_dir: str, n: int = 10) -> DataFrame:
    """Quality of the model's top ``n`` on held-out ratings, beside a list of the most rated books."""
    parts = _stored_parts(spark, split, "split", join(out_dir, "split"))
    train, test = parts["train"], parts["test"]
    model = training.train_als(train)
    relevant = ranking.relevant_books(train, test)
    relevant.write.mode("overwrite").parquet(join(out_dir, "relevant"))
    relevant = spark.read.schema(relevant.schema).parquet(join(out_dir, "relevant"))
    hits = {"model": ranking.model_hits(model, train, relevant, n), "popular": ranking.popular_hits(train, relevant, n)}
    return ranking.list_quality(hits, relevant, n)


def tune_recommender(
    spark: SparkSession,
    split: DataFrame,
    out_dir: str,
    ranks: tuple[int, ...] = (10, 20),
    penalties: tuple[float, ...] = (0.05, 0.1, 0.2),
    fit_fraction: float = 0.8,
    seed: int = training.SEED,
) -> DataFrame:
    """Train every setting on part of the training rows, choose by the rest, and test the chosen one.

    The test rows of ``split`` are read once, after the choice. One row per setting; the
    lowest validation error wins, then the smaller rank and the larger penalty.
    """
    fits = unit_hash(TUNING_SALT, seed, "user_id", "book_id") < F.lit(fit_fraction)
    parts = _stored_parts(spark, split.withColumn("split", F.when(F.col("split") == "test", "test").when(fits, "fit").otherwise("validation")), "split", out_dir)

    def error(rank: int, penalty: float, train: DataFrame, held_out: DataFrame) -> tuple[int, float | None]:
        predicted = training.predict_ratings(training.train_als(train, rank=rank, reg=penalty, seed=seed), held_out)
        apart = F.col("rating").cast("double") - F.col("prediction")
        return tuple(predicted.agg(F.count(F.lit(1)), F.sqrt(F.avg(apart * apart))).first())

    settings = [(rank, penalty) for rank in ranks for penalty in penalties]
    scores = run_concurrently({s: lambda s=s: error(*s, parts["fit"], parts["validation"]) for s in settings})
    chosen = min(settings, key=lambda s: (scores[s][1] if scores[s][1] is not None else math.inf, s[0], -s[1]))
    _, test_error = error(*chosen, parts["fit"].unionByName(parts["validation"]), parts["test"])
    rows = [(*s, *scores[s], s == chosen, test_error if s == chosen else None) for s in settings]
    return spark.createDataFrame(rows, "rank int, reg_param double, scored_pairs long, validation_rmse double, chosen boolean, test_rmse double")
