"""Editions of one work, and the work's reviews counted together.

Two books are editions of one work if their titles are equal but for case, punctuation and
spaces and they share a credited author, or if a chain of such pairs links them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .joins import hot_keys_from_counts, short_list, shuffle_partitions, skew_join


def compared_title(title: str | Column) -> Column:
    """A title in lower case, with one space for whatever is no letter, mark or number."""
    return F.btrim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{M}\p{N}]+", " "), F.lit(" "))


def edition_links(books: DataFrame, credited: DataFrame) -> DataFrame:
    """``(book_id, first_id)``: each book with the first one of the same title and author.

    That links all editions which share an author with as many rows as there are books, not pairs.
    """
    titles = books.select("book_id", compared_title("title").alias("name")).where("name <> ''")
    named = titles.join(credited, "book_id")
    first = named.groupBy("name", "author_id").agg(F.min("book_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    hot = short_list(hot_keys_from_counts(first, ["name", "author_id"], "n", shuffle_partitions(books)))
    return skew_join(named, first.drop("n"), ["name", "author_id"], hot=hot).select("book_id", "first_id").distinct()


def merge_editions(books: DataFrame, credited: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per book: its work (the smallest id among the editions), their number, reviews and mean rating.

    Books without a title to compare or without an author are works of their own; a work
    without reviews has 0 of them and no rating.
    """
    roots = components(edition_links(books, credited)).toDF("book_id", "root")
    by_book = reviews.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    editions = books.select("book_id").join(roots, "book_id", "left").select("book_id", F.coalesce("root", "book_id").alias("work_id"))
    works = editions.join(by_book, "book_id", "left").groupBy("work_id").agg(
        F.count(F.lit(1)).alias("edition_count"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"),
        (F.sum("stars") / F.sum("n")).alias("average_rating"),
    )
    hot = short_list(hot_keys_from_counts(works, ["work_id"], "edition_count", shuffle_partitions(books)))
    return skew_join(editions, works, "work_id", hot=hot).select("book_id", "work_id", "edition_count", "review_count", "average_rating")
