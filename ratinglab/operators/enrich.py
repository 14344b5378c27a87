"""Reviews enriched with catalogue metadata, and their lengths in words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from .joins import skew_join

ENRICHED_COLUMNS = (
    "user_id", "book_id", "rating", "review_text", "date_added", "book_title", "book_authors",
    "average_rating", "ratings_count", "text_reviews_count", "publication_year", "book_description",
)


def book_metadata(books: DataFrame, description: bool = True) -> DataFrame:
    """Catalogue columns attached to reviews, renamed so they cannot clash with review columns."""
    return books.select(
        "book_id",
        F.col("title").alias("book_title"),
        F.col("authors").alias("book_authors"),
        "average_rating",
        "ratings_count",
        "text_reviews_count",
        "publication_year",
        *([F.col("description").alias("book_description")] if description else []),
    )


def enrich_reviews(reviews: DataFrame, books: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every analytic review whose book is in the analytic catalogue, with that book's metadata.

    Reviews of books missing from the catalogue drop out. Blockbuster books are salted
    (see :func:`~ratinglab.operators.joins.skew_join`), so no task receives all the
    reviews of one book. ``hot`` may give the hot book ids (see
    :func:`~ratinglab.operators.joins.hot_keys`) counted on a cheaper source, such as the
    raw reviews' id column, so the deduplicated reviews are not aggregated a second time.
    """
    joined = skew_join(reviews, book_metadata(books), "book_id", "inner", hot=hot)
    return joined.select(*ENRICHED_COLUMNS)


def tally_reviews(reviews: DataFrame, books: DataFrame, by: tuple[str, ...] = ("rating",)) -> DataFrame:
    """Reviews of catalogue books counted before they are joined: ``reviews`` per book and value of ``by``.

    A blockbuster book's reviews shrink to a few rows in each map task, so the join needs no
    salting and no text passes through it. ``by`` may hold ``rating`` and ``review_length``.
    The reports take this table in place of the enriched reviews.
    """
    if "review_length" in by and "review_length" not in reviews.columns:
        reviews = reviews.withColumn("review_length", text.word_count("review_text"))
    counted = reviews.groupBy("book_id", *by).agg(F.count(F.lit(1)).alias("reviews"))
    return counted.join(book_metadata(books, description=False), "book_id")


def with_review_length(df: DataFrame, short: int = 20, medium: int = 50) -> DataFrame:
    """Add ``review_length`` (words in ``review_text``, 0 for NULL) unless it is there, and its category."""
    if "review_length" not in df.columns:
        df = df.withColumn("review_length", text.word_count("review_text"))
    return df.withColumn("review_length_category", text.length_category("review_length", short, medium))


def review_lengths(enriched: DataFrame) -> DataFrame:
    """One row per enriched review: its key, length in words and Short/Medium/Long category."""
    return with_review_length(enriched).select(
        "user_id", "book_id", "review_text", "date_added", "review_length", "review_length_category"
    )
