"""Cleaning, deduplicating and rolling up reviews as they arrive.

Raw reviews are read as a stream with a fixed schema and cleaned like the batch job. Of equal
reviews (same reader, book, text and date) the highest rating counts, however late it
arrives. To keep running totals right without looking up old ratings, a rating of ``r`` stars
is read as the steps 1 to ``r``, and each step counts once per review: a later, higher rating
adds just the missing steps. The number of first steps is the number of reviews, and the
number of all steps the sum of their best ratings. What was counted before is all the state
there is: a digest per review and step, never its text.

Each micro-batch appends its new steps to a change log, adds them to small running totals per
book and per month, and becomes visible with a marker file named after the batch id. A batch
replayed after a failure is recognised and skipped, so restarts neither lose nor repeat rows.
Reading a total costs the same after any number of batches; the analytic reviews are the log
reduced to the highest rating per review. Late rows are never dropped, so no watermark bounds
the state; at scale the RocksDB state store provider keeps it on disk.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import added_month
from ..operators import cleaning
from ..schemas import CLEAN_REVIEWS, REVIEWS_RAW
from ..sources.storage import create_marker, join, list_names, remove_folder

KEY = list(cleaning.REVIEW_KEY)
STEPS = f"review binary, step int, book_id string, month string, best struct<{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in CLEAN_REVIEWS)}>"
TOTALS = {"book_id": "book_id string, review_count long, stars long", "month": "month string, review_count long, stars long"}


@dataclass
class ReviewStreamOutputs:
    """Where a review stream keeps its change log, running totals and checkpoint."""

    out_dir: str
    #: Totals that this run has written and a later batch has replaced.
    replaced: list[str] = field(default_factory=list)

    @property
    def log(self) -> str:
        return join(self.out_dir, "changes")

    @property
    def committed(self) -> str:
        return join(self.log, "_committed")

    @property
    def checkpoint(self) -> str:
        return join(self.out_dir, "checkpoint")

    def totals(self, attempt: str) -> str:
        return join(self.out_dir, "totals", attempt)


def rating_steps(raw_reviews: DataFrame) -> DataFrame:
    """Clean reviews with non-blank ids as one row per star; the last star carries the review."""
    kept = cleaning.require_nonblank(cleaning.clean_reviews(raw_reviews), ["user_id", "book_id"])
    digest = F.unhex(F.md5(F.to_json(F.struct(*KEY))))
    stars = kept.withColumn("step", F.explode(F.sequence(F.lit(1), F.col("rating").cast("int"))))
    return stars.select(
        digest.alias("review"), "step", "book_id", added_month("date_added").alias("month"),
        F.when(F.col("step") == F.col("rating"), F.struct(*cleaning.REVIEW_COLUMNS)).alias("best"),
    )


def _attempts(spark: SparkSession, outputs: ReviewStreamOutputs) -> list[str]:
    """Committed batches in order, as ``<batch id>-<attempt>``."""
    return sorted(n for n in list_names(spark, outputs.committed) if not n.startswith("."))


def _totals(spark: SparkSession, outputs: ReviewStreamOutputs, by: str, attempt: str | None) -> DataFrame:
    if attempt is None:
        return spark.createDataFrame([], TOTALS[by])
    return spark.read.schema(TOTALS[by]).parquet(join(outputs.totals(attempt), by))


def append_batch(spark: SparkSession, outputs: ReviewStreamOutputs, steps: DataFrame, batch_id: int) -> bool:
    """Add one micro-batch of new steps to the log and the totals; False if it is already committed.

    Everything goes to fresh folders first; the empty marker ``_committed/<id>-<attempt>`` is
    created last, so a batch that dies half-way stays invisible and its replay starts anew.
    """
    tag, earlier = f"{batch_id:010d}", _attempts(spark, outputs)
    if any(n.startswith(tag + "-") for n in earlier):
        return False
    attempt, before = f"{tag}-{uuid.uuid4().hex[:12]}", earlier[-1] if earlier else None
    path = join(outputs.log, f"batch={attempt}")
    steps.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(STEPS).parquet(path)
    for by in TOTALS:
        counted = stored.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(F.when(F.col("step") == 1, 1)).alias("review_count"), F.count(F.lit(1)).alias("stars"))
        both = _totals(spark, outputs, by, before).unionByName(counted).groupBy(by)
        both.agg(F.sum("review_count").alias("review_count"), F.sum("stars").alias("stars")).write.parquet(join(outputs.totals(attempt), by))
    create_marker(spark, join(outputs.committed, attempt))
    # Readers may still be at the totals before these, but not at older ones.
    for path in outputs.replaced[:-1]:
        remove_folder(spark, path)
    outputs.replaced = [*outputs.replaced[-1:], outputs.totals(attempt)]
    return True


def run_review_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    max_bytes_per_trigger: int = 1 << 30,
    available_now: bool = True,
):
    """Start the stream over the Parquet files arriving in ``source_dir``; returns the query.

    With ``available_now`` the query processes everything present, in micro-batches of
    about ``max_bytes_per_trigger`` of files, and stops; rerunning it later resumes from the
    checkpoint, state included. Every micro-batch adds to all totals, so their number must
    not grow with the number of files.
    """
    outputs = ReviewStreamOutputs(out_dir)
    stream = (
        spark.readStream.schema(REVIEWS_RAW)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(source_dir)
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, outputs, batch, batch_id)

    writer = (
        rating_steps(stream)
        .dropDuplicates(["review", "step"])
        .writeStream.outputMode("append")
        .foreachBatch(append)
        .option("checkpointLocation", outputs.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def analytic_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The analytic reviews as of the last committed micro-batch: highest rating per key."""
    outputs = ReviewStreamOutputs(out_dir)
    paths = [join(outputs.log, f"batch={a}") for a in _attempts(spark, outputs)]
    if not paths:
        return spark.createDataFrame([], CLEAN_REVIEWS)
    changes = spark.read.schema(STEPS).parquet(*paths).where("best is not null").select("best.*")
    return changes.groupBy(*KEY).agg(F.max("rating").alias("rating")).select(*cleaning.REVIEW_COLUMNS)


def _running(spark: SparkSession, out_dir: str, by: str, mean: str) -> DataFrame:
    """The running totals of the last committed micro-batch, with the mean rating as ``mean``."""
    outputs = ReviewStreamOutputs(out_dir)
    attempts = _attempts(spark, outputs)
    totals = _totals(spark, outputs, by, attempts[-1] if attempts else None)
    return totals.select(by, "review_count", (F.col("stars") / F.col("review_count")).alias(mean))


def book_review_counts(spark: SparkSession, out_dir: str, books: DataFrame) -> DataFrame:
    """``(book_id, review_count, avg_user_rating)`` over reviews of books in ``books``."""
    return _running(spark, out_dir, "book_id", "avg_user_rating").join(books.select("book_id").distinct(), "book_id", "left_semi")


def monthly_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(month, review_count, average_rating)`` by the month each review was added."""
    return _running(spark, out_dir, "month", "average_rating")
