"""Merging catalogue batches into the analytic books table.

The table is keyed by ``book_id`` and always equals a full rebuild over every record
delivered so far: the merge keeps, per book, the greatest row under the same ordering as
``dedup_books``. That choice is associative, commutative and idempotent, so batches can
arrive in any order, and a batch delivered twice changes nothing.

The table is partitioned by hash buckets of ``book_id``, and a batch rewrites only the buckets
its books fall in. They are written beside the table first and then put in its place by
Spark's dynamic partition overwrite. A merge that fails before that leaves the table as it
was; one that fails while replacing buckets is completed by the next merge. One writer at a
time: merges into one table must not overlap, with each other or with a reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cleaning
from ..schemas import CLEAN_BOOKS
from ..sources.storage import join, list_names, path_exists

DEFAULT_BUCKETS = 64
#: Partition columns: into how many buckets the table is cut, and the row's bucket.
LAYOUT = ["buckets", "bucket"]


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*CLEAN_BOOKS.fields, *[T.StructField(c, T.IntegerType()) for c in LAYOUT]])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _in_buckets(books: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("book_id"), F.lit(buckets)).cast("int")
    return books.withColumns({"buckets": F.lit(buckets), "bucket": bucket})


def replace_buckets(spark: SparkSession, table_path: str) -> None:
    """Put the merged buckets that wait beside the table in their place; nothing if none wait."""
    waiting = join(table_path, "merged")
    if not path_exists(spark, join(waiting, "_SUCCESS")):
        return
    merged = _read(spark, waiting)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LAYOUT).parquet(join(table_path, "books"))
    merged.limit(0).write.mode("overwrite").parquet(waiting)


def merge_books_batch(spark: SparkSession, table_path: str, raw_batch: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Clean ``raw_batch`` (raw catalogue records) and merge it into the table.

    ``buckets`` applies when the table is created; later merges keep its layout. Only the
    distinct bucket numbers of the batch (at most ``buckets`` integers) reach the driver.
    """
    replace_buckets(spark, table_path)
    table = join(table_path, "books")
    layouts = [int(name.split("=")[1]) for name in list_names(spark, table) if name.startswith("buckets=")]
    buckets = layouts[0] if layouts else buckets
    incoming = _in_buckets(cleaning.clean_books(raw_batch), buckets)
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    current = _read(spark, table).where(F.col("bucket").isin(touched))
    merged = cleaning.dedup_books(current.unionByName(incoming).drop(*LAYOUT))
    _in_buckets(merged, buckets).repartition("bucket").write.mode("overwrite").partitionBy(*LAYOUT).parquet(join(table_path, "merged"))
    replace_buckets(spark, table_path)


def read_books_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The analytic books table after the last merge; an empty table if nothing was merged yet."""
    return _read(spark, join(table_path, "books")).drop(*LAYOUT)
