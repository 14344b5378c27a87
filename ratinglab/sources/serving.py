"""Serving exports: the book index map and item factors with vectors as list text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import parse_vector
from .storage import join, path_exists


def vector_text(c) -> F.Column:
    """``'[a, b, ...]'`` with every element printed as a double, readable by :func:`parse_vector`."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.transform(c, lambda x: x.cast("double").cast("string"))
    return F.concat(F.lit("["), F.array_join(parts, ", "), F.lit("]"))


def export_serving_tables(item_map: DataFrame, factors: DataFrame, path: str) -> None:
    """Write ``book_map`` and ``factors`` (integer ``book_index``, list-text ``features``) under ``path``."""
    item_map.withColumn("book_index", F.col("book_index").cast("int")).write.mode("overwrite").parquet(
        join(path, "book_map")
    )
    factors.select(
        F.col("book_index").cast("int").alias("book_index"), vector_text("features").alias("features")
    ).write.mode("overwrite").parquet(join(path, "factors"))


def parse_factors(factors: DataFrame) -> DataFrame:
    """``(book_index, features array<float>)``; text that is not a list of numbers gives NULL."""
    return factors.select("book_index", parse_vector("features", "float").alias("features"))


def load_serving_tables(spark: SparkSession, map_path: str, factors_path: str) -> tuple[DataFrame, DataFrame]:
    """Read the served book map and the parsed item factors; raises if either is missing."""
    for p in (map_path, factors_path):
        if not path_exists(spark, p):
            raise FileNotFoundError(f"serving table missing: {p}")
    book_map = spark.read.parquet(map_path)
    factors = parse_factors(spark.read.parquet(factors_path))
    return book_map, factors
