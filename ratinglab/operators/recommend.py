"""Top-N recommendations for readers the model was trained on."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import score_blocks
from .joins import skew_join


def flatten_recommendations(recs: DataFrame) -> DataFrame:
    """Per-user arrays of ``(book_index, rating)`` as rows ``(user_index, rank, book_index, predicted_rating)``.

    ``rank`` counts from 1 in the array's order, best first.
    """
    exploded = recs.select("user_index", F.posexplode("recommendations").alias("_pos", "_rec"))
    return exploded.select(
        "user_index",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.book_index").alias("book_index"),
        F.col("_rec.rating").alias("predicted_rating"),
    )


def _id_text(index: str) -> Column:
    """A book index as text of one length, which sorts like the number."""
    return F.lpad(F.col(index).cast("string"), 10, "0")


def top_books(
    user_factors: DataFrame, item_factors: DataFrame, n: int = 10, dim: int | None = None, rated: DataFrame | None = None
) -> DataFrame:
    """For each user factor row, the ``n`` trained books with the highest dot product.

    Ties go to the smaller ``book_index``. Scoring runs in blocks of users and books (see
    :func:`~ratinglab.operators.blocks.score_blocks`), so only each user's best candidates
    per book block are shuffled. Returns ``(user_index, rank, book_index, predicted_rating)``
    with the dot product as a 32-bit float, like the model's own predictions. ``dim`` is
    the factor length (the model's rank); it is read from the data when not given. With
    ``rated``, a table of ``user_index`` and ``book_index``, users don't get books listed there.
    """
    queries = user_factors.select(
        F.col("id").cast("long").alias("qid"), F.col("features").cast("array<double>").alias("vector")
    )
    items = item_factors.select(
        F.col("id").cast("long").alias("book_index"),
        _id_text("id").alias("book_id"),
        "features",
    )
    if rated is not None:
        own = rated.groupBy(F.col("user_index").cast("long").alias("qid")).agg(F.collect_set(_id_text("book_index")).alias("excluded"))
        queries = queries.join(own, "qid", "left")
    if dim is None:
        first = user_factors.select(F.size("features")).first()
        if first is None:
            return user_factors.sparkSession.createDataFrame(
                [], "user_index int, rank int, book_index int, predicted_rating float"
            )
        dim = int(first[0])
    top = score_blocks(queries, items, dim, k=n, unique_ids=True)
    return top.select(
        F.col("qid").cast("int").alias("user_index"),
        F.col("rank").cast("int").alias("rank"),
        F.col("book_index").cast("int").alias("book_index"),
        F.col("score").cast("float").alias("predicted_rating"),
    )


def top_new_books(user_factors: DataFrame, books: DataFrame, n: int, dim: int) -> DataFrame:
    """``user_index, rank, book_id, predicted_rating``: each user's ``n`` best of ``books``, which have no index yet.

    ``books`` has one row per ``book_id`` with its ``features``; ties go to the smaller ``book_id``.
    """
    queries = user_factors.select(F.col("id").cast("long").alias("qid"), F.col("features").cast("array<double>").alias("vector"))
    items = books.select(F.xxhash64("book_id").alias("book_index"), "book_id", "features")
    top = score_blocks(queries, items, dim, k=n, unique_ids=True)
    return top.select(
        F.col("qid").cast("int").alias("user_index"), F.col("rank").cast("int").alias("rank"), "book_id",
        F.col("score").cast("float").alias("predicted_rating"),
    )


def recommend_for_users(model: ALSModel, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring trained books for each given user, books already rated included.

    Users without trained factors give no rows; ties go to the smaller book index.
    """
    chosen = model.userFactors.join(
        users.select(F.col("user_index").alias("id")).distinct(), "id", "left_semi"
    )
    return top_books(chosen, model.itemFactors, n, model.rank)


def recommend_for_all_users(model: ALSModel, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring trained books for every trained user; ties to the smaller index."""
    return top_books(model.userFactors, model.itemFactors, n, model.rank)


def describe_recommendations(
    flat: DataFrame, user_dictionary: DataFrame, book_dictionary: DataFrame, books: DataFrame
) -> DataFrame:
    """Map indexes back to ids and attach catalogue metadata.

    A book without an analytic catalogue row is dropped, so a list can be shorter. Meant
    for a batch of users; for every user, store the lists first and use :func:`with_ids`.
    """
    with_ids = flat.join(book_dictionary, "book_index", "inner")
    meta = books.select("book_id", "title", "average_rating", "ratings_count", "publication_year")
    described = with_ids.join(meta, "book_id", "inner")
    with_user = described.join(user_dictionary, "user_index", "inner")
    return with_user.select(
        "user_id", "user_index", "book_index", "book_id", "predicted_rating", "title",
        "average_rating", "ratings_count", "publication_year",
    )


def with_ids(flat: DataFrame, user_dictionary: DataFrame, book_dictionary: DataFrame) -> DataFrame:
    """``(user_id, user_index, rank, book_index, book_id, predicted_rating)`` with no metadata join.

    A popular book sits in a large share of all lists, so the book join is salted. ``flat``
    is read twice (count and join), so pass stored lists rather than a model's output.
    """
    joined = skew_join(flat, book_dictionary, "book_index", "inner").join(
        user_dictionary, "user_index", "inner"
    )
    return joined.select("user_id", "user_index", "rank", "book_index", "book_id", "predicted_rating")


def recommendations_for_users(recs: DataFrame, users: DataFrame) -> DataFrame:
    """The described recommendations of the users listed in ``users`` (a ``user_id`` column), best first."""
    return (
        recs.join(users.select("user_id").distinct(), "user_id", "left_semi")
        .select("book_id", "title", "predicted_rating", "average_rating", "ratings_count", "publication_year")
        .orderBy(F.desc("predicted_rating"), F.asc("book_id"))
    )


def recommendations_for_user(recs: DataFrame, user_id: str) -> DataFrame:
    """One reader's described recommendations, best first; a reader outside the batch gives no rows."""
    return (
        recs.where(F.col("user_id") == F.lit(user_id))
        .select("book_id", "title", "predicted_rating", "average_rating", "ratings_count", "publication_year")
        .orderBy(F.desc("predicted_rating"), F.asc("book_id"))
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of ``col``."""
    return df.select(col).dropna().distinct().orderBy(col)


def book_recommendation_counts(lists: DataFrame) -> DataFrame:
    """Per book: in how many readers' lists it appears and its mean predicted rating there.

    ``lists`` holds one row per (reader, book) recommendation; the count is combined
    map-side, so a book in every list costs one partial row per task.
    """
    return lists.groupBy("book_index", "book_id").agg(
        F.count(F.lit(1)).alias("reader_count"), F.avg("predicted_rating").alias("mean_predicted_rating")
    )


def similar_books(factors: DataFrame, book_map: DataFrame, n: int = 10, dim: int = 20) -> DataFrame:
    """``book_index, rank, similar_index, similar_book_id, similar_title, similarity`` of each served book's ``n`` closest.

    Similarity is the cosine between item factors, rounded to six decimals before it is
    ranked, so books that look equally similar are ordered by index. Only mapped books with a
    complete, finite vector other than zero take part. A book under several map rows shows its
    smallest id and title.
    """
    names = book_map.groupBy("book_index").agg(F.min("book_id").alias("similar_book_id"), F.min("title").alias("similar_title"))
    entries = F.col("features").cast("array<double>")
    finite = (F.size(entries) == dim) & F.forall(entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate(entries, F.lit(0.0), lambda total, x: total + x * x))
    books = factors.where(F.col("features").isNotNull() & finite & (length > 0)).join(names, "book_index")
    books = books.select(
        F.col("book_index").cast("long").alias("book_index"), _id_text("book_index").alias("book_id"),
        F.transform(entries, lambda x: x / length).alias("features"), "similar_book_id", "similar_title",
    )
    queries = books.select(F.col("book_index").alias("qid"), F.col("features").alias("vector"), F.array("book_id").alias("excluded"))
    top = score_blocks(queries, books, dim, k=n, carry=("similar_book_id", "similar_title"), unique_ids=True, decimals=6)
    return top.select(
        F.col("qid").alias("book_index"), F.col("rank").cast("int").alias("rank"), F.col("book_index").alias("similar_index"),
        "similar_book_id", "similar_title", F.col("score").alias("similarity"),
    )


def recommendation_coverage(lists: DataFrame, books: DataFrame) -> DataFrame:
    """One row: ``catalogue_books``, how many of them are in a list, and that share; NULL without books."""
    listed = lists.select("book_id", F.lit(1).alias("listed")).distinct()
    counts = books.select("book_id").join(listed, "book_id", "left").agg(F.count(F.lit(1)).alias("catalogue_books"), F.count("listed").alias("recommended_books"))
    share = F.when(F.col("catalogue_books") > 0, F.col("recommended_books") / F.col("catalogue_books"))
    return counts.withColumn("coverage", share)
