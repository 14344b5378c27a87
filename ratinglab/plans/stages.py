"""Jobs that write tables: the cleaning stage and the reporting stage.

These are the only places that materialise intermediates. Operators stay lazy; a stage
writes its results once to the shared output folder and later steps read them back, so
lineage is cut at each stage boundary and a lost executor only recomputes from there.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..operators import cleaning, enrich, reports
from ..schemas import CLEAN_BOOKS, CLEAN_REVIEWS, REVIEWS_RAW
from ..sources import files
from ..sources.storage import join, write_text

log = logging.getLogger(__name__)

REPORTS = (
    "top_reviewed_books",
    "review_length_summary",
    "review_length_categories",
    "review_count_vs_rating",
    "most_active_users",
    "publication_year_trends",
    "top_rateable_books",
)


def report_counts(spark: SparkSession, path: str, counts: dict[str, int]) -> None:
    """Log row counts and keep them in a small JSON file beside the table at ``path``."""
    log.info("%s: %s", path, counts)
    write_text(spark, f"{path.rstrip('/')}_row_counts.json", json.dumps(counts))


def _write_counted(raw: DataFrame, clean_fn, path: str, what: str) -> dict:
    """Clean ``raw`` and write it to ``path`` (replacing it); count raw and clean rows in the same job."""
    raw_obs = Observation(f"raw_{what}")
    clean_obs = Observation(f"clean_{what}")
    observed_raw = raw.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_fn(observed_raw).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    cleaned.write.mode("overwrite").parquet(path)
    counts = {f"raw_{what}": raw_obs.get["rows"], f"clean_{what}": clean_obs.get["rows"]}
    report_counts(raw.sparkSession, path, counts)
    return counts


def write_clean_books(spark: SparkSession, books_raw: DataFrame, path: str) -> dict:
    """Write the clean books table to ``path``; returns raw and clean row counts."""
    return _write_counted(books_raw, cleaning.clean_books, path, "books")


def write_clean_reviews(spark: SparkSession, reviews_raw: DataFrame, path: str) -> dict:
    """Write the clean reviews table to ``path``; returns raw and clean row counts."""
    return _write_counted(reviews_raw, cleaning.clean_reviews, path, "reviews")


def read_clean_books(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_BOOKS).parquet(path)


def read_clean_reviews(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_REVIEWS).parquet(path)


def import_reviews(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load reviews delivered as CSV; rejected records are kept, counted, under ``out_path`` too."""
    loaded, rejected = files.import_csv(spark, csv_path, REVIEWS_RAW, out_path)
    report_counts(spark, out_path, {"loaded_records": loaded.count(), "rejected_records": rejected.count()})
    return loaded


def quarantine(spark: SparkSession, raw: DataFrame, rejection: Column, path: str) -> DataFrame:
    """Route every raw row to ``outcome=accepted`` or ``outcome=rejected`` under ``path`` in one scan.

    Rows keep all their columns unchanged and gain the ``rejection`` reason. Returns the
    rejected ones as stored.
    """
    routed = raw.withColumn("rejection", rejection)
    routed = routed.withColumn("outcome", F.when(F.col("rejection").isNull(), "accepted").otherwise("rejected"))
    routed.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = spark.read.schema(routed.schema).parquet(path)
    counts = dict.fromkeys(("accepted", "rejected"), 0) | {r.outcome: r["count"] for r in stored.groupBy("outcome").count().collect()}
    report_counts(spark, path, counts)
    return stored.where(F.col("outcome") == "rejected").drop("outcome")


def run_concurrently(tasks: dict, workers: int = 4) -> dict:
    """Run independent actions (writes) as concurrent Spark jobs; returns each task's result.

    Small jobs rarely fill a cluster alone, so submitting independent ones together keeps
    executors busy. Errors propagate.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def run_analytics(
    spark: SparkSession, books_raw: DataFrame, reviews_raw: DataFrame, out_dir: str
) -> DataFrame:
    """The whole reporting stage.

    Cleans both tables, deduplicates them once, counts the reviews per book, rating and
    length, then writes the seven report tables from these counts (replacing earlier ones). Returns ``(report, row_count)`` as read back from storage.
    """
    run_concurrently({
        "books": lambda: write_clean_books(spark, books_raw, join(out_dir, "clean_books")),
        "reviews": lambda: write_clean_reviews(spark, reviews_raw, join(out_dir, "clean_reviews")),
    })
    books = cleaning.dedup_books(read_clean_books(spark, join(out_dir, "clean_books")).drop(*cleaning.DESCRIPTION_COLUMNS))
    reviews = cleaning.dedup_reviews(read_clean_reviews(spark, join(out_dir, "clean_reviews")))
    # The text of a review ends here: reports need only its length.
    measured = reviews.select("user_id", "book_id", "rating", text.word_count("review_text").alias("review_length"))
    measured.write.mode("overwrite").parquet(join(out_dir, "measured_reviews"))
    reviews = spark.read.schema(measured.schema).parquet(join(out_dir, "measured_reviews"))
    enrich.tally_reviews(reviews, books, ("rating", "review_length")).write.mode("overwrite").parquet(join(out_dir, "review_counts"))
    enriched = spark.read.parquet(join(out_dir, "review_counts"))

    builders = {
        "top_reviewed_books": lambda: reports.top_reviewed_books(enriched),
        "review_length_summary": lambda: reports.review_length_summary(enriched),
        "review_length_categories": lambda: reports.review_length_categories(enriched),
        "review_count_vs_rating": lambda: reports.review_count_vs_rating(enriched),
        "most_active_users": lambda: reports.most_active_users(reviews),
        "publication_year_trends": lambda: reports.publication_year_trends(enriched),
        "top_rateable_books": lambda: reports.top_rateable_books(enriched),
    }

    def write_report(name):
        return lambda: builders[name]().write.mode("overwrite").parquet(join(out_dir, "reports", name))

    run_concurrently({name: write_report(name) for name in REPORTS})
    counts = None
    for name in REPORTS:
        written = spark.read.parquet(join(out_dir, "reports", name)).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("report"), "row_count")
        counts = written if counts is None else counts.unionByName(written)
    return counts


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(out_dir, "reports", name))
