"""Reading the raw input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_TABLES
from .storage import join, path_exists


def table_path(tables_dir: str, name: str) -> str:
    return join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's fixed schema (no inference).

    Raises ``FileNotFoundError`` when the table is absent, so a missing input is reported
    as such rather than as an empty result.
    """
    path = table_path(tables_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name} not found at {path}")
    schema = RAW_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def books_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "books_raw")


def reviews_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews_raw")
