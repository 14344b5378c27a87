"""Typing, validation and deduplication of the raw catalogue and reviews.

``clean_books`` and ``clean_reviews`` type the raw records; ``dedup_books`` and
``dedup_reviews`` turn them into the analytic tables with one deterministic row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numbers, text

BOOK_NUMBER_COLUMNS = ("average_rating", "ratings_count", "text_reviews_count", "publication_year")
BOOK_COLUMNS = (
    "book_id", "title", "authors", "average_rating", "ratings_count", "text_reviews_count",
    "publication_year", "description", "description_clean", "description_word_count",
)
DESCRIPTION_COLUMNS = ("description", "description_clean", "description_word_count")
REVIEW_COLUMNS = ("user_id", "book_id", "rating", "review_text", "date_added")
REVIEW_KEY = ("user_id", "book_id", "review_text", "date_added")


def coerce_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Replace text columns by typed numbers; blank or unparsable text becomes NULL.

    ``types`` maps a column to ``int``, ``bigint``, ``double`` or ``float``. Integer types
    take the whole part of text such as ``'4.7'``; out-of-range values become NULL.
    """
    replaced = {}
    for name, type_name in types.items():
        if type_name in ("double", "float"):
            replaced[name] = numbers.parse_double(name).cast(type_name)
        else:
            replaced[name] = numbers.parse_int(name, type_name)
    return df.withColumns(replaced)


def coerce_book_numbers(books_raw: DataFrame) -> DataFrame:
    """The catalogue's four numeric text fields as typed numbers, one row per raw row."""
    typed = coerce_numeric(
        books_raw,
        {"average_rating": "double", "ratings_count": "int",
         "text_reviews_count": "int", "publication_year": "int"},
    )
    return typed.select("book_id", *BOOK_NUMBER_COLUMNS)


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows holding NULL (or NaN) in any of ``cols``."""
    return df.dropna(subset=cols)


def require_nonblank(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows whose ``cols`` are non-NULL and not empty once spaces are trimmed."""
    cond = None
    for c in cols:
        ok = ~text.is_blank(c)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= col <= hi``; NULL is dropped."""
    return df.where(F.col(col).between(lo, hi))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Per-column NULL replacement."""
    return df.fillna(defaults)


def clean_books(books_raw: DataFrame) -> DataFrame:
    """Typed catalogue records: one row per raw row with a book id and a title.

    Repeated rows stay. ``authors`` becomes its display text, the numbers are parsed
    tolerantly, and the description gains its cleaned form and word count.
    """
    typed = coerce_numeric(
        books_raw.where(F.col("book_id").isNotNull() & F.col("title").isNotNull()),
        {"average_rating": "double", "ratings_count": "int",
         "text_reviews_count": "int", "publication_year": "int"},
    )
    cleaned = typed.withColumns(
        {
            "authors": text.stringify("authors"),
            "description_clean": text.normalize_text("description"),
        }
    )
    return cleaned.withColumn(
        "description_word_count", text.token_count("description_clean")
    ).select(*BOOK_COLUMNS)


def clean_reviews(reviews_raw: DataFrame) -> DataFrame:
    """Typed reviews: both ids present and a rating from 1 to 5 (0 means unrated and is dropped).

    Repeated rows and blank ids stay. ``review_text`` loses code points U+0000 to U+0020 at
    both ends, as a CSV hop between stages would strip them; empty text becomes NULL.
    """
    rated = reviews_raw.where(
        F.col("user_id").isNotNull()
        & F.col("book_id").isNotNull()
        & F.col("rating").between(1, 5)
    )
    return rated.select(
        "user_id",
        "book_id",
        F.col("rating").cast("double").alias("rating"),
        text.strip_edges_or_null("review_text").alias("review_text"),
        "date_added",
    )


def dedup_books(clean: DataFrame) -> DataFrame:
    """The analytic catalogue: non-blank id and title, one row per ``book_id``.

    The survivor is the row whose remaining columns, compared in order, are greatest
    (NULL lowest), so the choice never depends on partitioning or arrival order. The
    maximum is aggregated map-side, so repeated copies shrink before the shuffle. The
    description columns, compared last, may be left out where they aren't needed.
    """
    rest = [c for c in BOOK_COLUMNS if c != "book_id" and (c in clean.columns or c not in DESCRIPTION_COLUMNS)]
    kept = require_nonblank(clean, ["book_id", "title"])
    best = kept.groupBy("book_id").agg(F.max(F.struct(*rest)).alias("_best"))
    return best.select("book_id", *[F.col(f"_best.{c}").alias(c) for c in rest])


def dedup_reviews(clean: DataFrame) -> DataFrame:
    """The analytic reviews: non-blank ids, one row per (user, book, text, date), highest rating.

    NULL text or date equals NULL. Only the rating is aggregated, so the plan is a hash
    aggregate with map-side combining: a review copied many times is collapsed in each
    map task before anything is shuffled.
    """
    kept = require_nonblank(clean, ["user_id", "book_id"])
    return kept.groupBy(*REVIEW_KEY).agg(F.max("rating").alias("rating")).select(*REVIEW_COLUMNS)


def _first_reason(*reasons: tuple[Column, str]) -> Column:
    return F.coalesce(*[F.when(applies, reason) for applies, reason in reasons])


def book_rejection() -> Column:
    """Why a raw catalogue record can't enter the analytic catalogue; NULL if it can."""
    return _first_reason((text.is_blank("book_id"), "blank book_id"), (text.is_blank("title"), "blank title"))


def review_rejection() -> Column:
    """Why a raw review can't enter the analytic reviews; NULL if it can."""
    return _first_reason(
        (text.is_blank("user_id"), "blank user_id"),
        (text.is_blank("book_id"), "blank book_id"),
        (F.col("rating").isNull(), "no rating"),
        (~F.col("rating").between(1, 5), "rating out of range"),
    )


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """``(stage, row_count)`` for each named DataFrame, in the given order; repeated rows count.

    Each count is a one-row aggregate; shared upstream work is planned once per stage and
    reused where Spark finds identical exchanges.
    """
    rows = None
    for name, df in stages.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def audit_control_chars(df: DataFrame, col: str = "publication_year") -> DataFrame:
    """Distinct values of ``col`` holding a code point U+0000 to U+001F, with their row counts.

    A missing column raises ``ValueError`` instead of giving zero rows.
    """
    if col not in df.columns:
        raise ValueError(f"column {col!r} not found; columns are {df.columns}")
    return (
        df.where(F.col(col).isNotNull() & text.has_control_chars(col))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def display_titles(books: DataFrame) -> DataFrame:
    """Each book's title with control characters removed, safe for charts and lists."""
    return books.select("book_id", text.strip_control_chars("title").alias("display_title"))
