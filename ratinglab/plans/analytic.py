"""Shared building blocks of the jobs: the analytic tables derived from the raw inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, enrich, joins
from ..sources import tables


@dataclass
class AnalyticTables:
    """Lazy analytic tables of one raw folder; nothing is computed until an action runs."""

    books_raw: DataFrame
    reviews_raw: DataFrame

    @property
    def clean_books(self) -> DataFrame:
        return cleaning.clean_books(self.books_raw)

    @property
    def clean_reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.reviews_raw)

    @property
    def books(self) -> DataFrame:
        return cleaning.dedup_books(self.clean_books)

    @property
    def plain_books(self) -> DataFrame:
        """The analytic catalogue without its descriptions."""
        return cleaning.dedup_books(self.clean_books.drop(*cleaning.DESCRIPTION_COLUMNS))

    @property
    def reviews(self) -> DataFrame:
        return cleaning.dedup_reviews(self.clean_reviews)

    @property
    def hot_books(self) -> DataFrame:
        """Hot book ids counted on the raw reviews' id column; a superset of the analytic ones."""
        return joins.hot_keys(self.reviews_raw.select("book_id"), ["book_id"])

    @property
    def enriched(self) -> DataFrame:
        return enrich.enrich_reviews(self.reviews, self.books, hot=self.hot_books)

    @property
    def by_book(self) -> DataFrame:
        """Reviews counted per catalogue book and rating."""
        return enrich.tally_reviews(self.reviews, self.plain_books)

    @property
    def by_length(self) -> DataFrame:
        """Reviews counted per catalogue book, rating and length in words."""
        return enrich.tally_reviews(self.reviews, self.plain_books, ("rating", "review_length"))


def analytic_tables(spark: SparkSession, tables_dir: str) -> AnalyticTables:
    return AnalyticTables(tables.books_raw(spark, tables_dir), tables.reviews_raw(spark, tables_dir))
