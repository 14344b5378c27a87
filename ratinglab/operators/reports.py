"""Report tables over the analytic and enriched reviews.

Where a report takes ``enriched``, it takes either one row per review or reviews counted
beforehand (see :func:`~ratinglab.operators.enrich.tally_reviews`), which is far cheaper.

Every report is a grouped aggregate. Spark combines each group map-side before the
shuffle, so a blockbuster book or a heavy reader costs one partial row per map task,
never a hot task. Top-k reports break ties by id so their rows are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import added_month
from .enrich import with_review_length
from .joins import skew_join
from .scoring import min_max_normalize, weighted_score

YEAR_LO, YEAR_HI = 1800, 2025

# Weights of the rateability score: catalogue rating and three normalised volume figures.
RATEABILITY_WEIGHTS = {
    "average_rating": 0.4,
    "norm_ratings_count": 0.25,
    "norm_text_reviews_count": 0.2,
    "norm_review_count": 0.15,
}
# The volume-only popularity score: rateability without its rating term, over 0.6.
POPULARITY_WEIGHTS = {
    "norm_ratings_count": 0.25,
    "norm_text_reviews_count": 0.2,
    "norm_review_count": 0.15,
}
POPULARITY_DIVISOR = 0.6
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _count():
    return F.count(F.lit(1))


def _reviews(enriched: DataFrame) -> Column:
    """Number of reviews in a group."""
    return F.sum("reviews") if "reviews" in enriched.columns else _count()


def _total(enriched: DataFrame, column: str) -> Column:
    """Sum of ``column`` over the reviews of a group."""
    return F.sum(F.col(column) * F.col("reviews")) if "reviews" in enriched.columns else F.sum(column)


def _mean(enriched: DataFrame, column: str) -> Column:
    """Mean of ``column``, never NULL itself, over the reviews of a group."""
    return _total(enriched, column) / _reviews(enriched) if "reviews" in enriched.columns else F.avg(column)


def book_review_stats(enriched: DataFrame) -> DataFrame:
    """Per reviewed book: catalogue metadata, ``review_count`` and unrounded ``avg_user_rating``."""
    return enriched.groupBy(
        "book_id", "book_title", "book_authors", "publication_year", "average_rating", "ratings_count"
    ).agg(_reviews(enriched).alias("review_count"), _mean(enriched, "rating").alias("avg_user_rating"))


def top_reviewed_books(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` books with the most reviews, ties by ``book_id``; planned as a bounded top-k."""
    return book_review_stats(enriched).orderBy(F.desc("review_count"), F.asc("book_id")).limit(n)


def review_length_summary(enriched: DataFrame) -> DataFrame:
    """One row: mean, min, max and sample deviation of review length; mean and deviation to 2 places."""
    # One row per length, so the sums of squares below are of whole numbers and exact.
    lengths = with_review_length(enriched).groupBy("review_length").agg(_reviews(enriched).alias("reviews"))
    length, n = F.col("review_length").cast("decimal(20,0)"), F.sum("reviews").cast("double")
    total, squares = F.sum(length * F.col("reviews")).cast("double"), F.sum((length * length * F.col("reviews")).cast("decimal(38,0)"))
    spread = (squares.cast("double") - total * total / n) / F.when(n > 1, n - 1)
    return lengths.agg(
        F.round(total / n, 2).alias("avg_review_length"),
        F.min("review_length").alias("min_review_length"),
        F.max("review_length").alias("max_review_length"),
        F.round(F.sqrt(F.greatest(spread, F.lit(0.0) * spread)), 2).alias("stddev_review_length"),
    )


def review_length_categories(enriched: DataFrame) -> DataFrame:
    """Reviews per length category that occurs, largest first."""
    lengths = with_review_length(enriched)
    return (
        lengths.groupBy("review_length_category")
        .agg(_reviews(enriched).alias("count"))
        .orderBy(F.desc("count"), F.asc("review_length_category"))
    )


def review_length_histogram(enriched: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of review length with every bin present, empty ones included.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)`` with ``w = (hi - lo) / bins``; the last bin
    also holds the maximum, and a constant input is widened by 0.5 each way. The reviews
    are read once: rows are counted per distinct length (combined map-side), and bounds and
    bins are computed from that small table, whose size is bounded by the longest review.
    Empty input gives no rows.
    """
    per_length = (
        with_review_length(enriched)
        .groupBy(F.col("review_length").cast("double").alias("x"))
        .agg(_reviews(enriched).alias("_n"))
    )
    raw = per_length.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    bounds = raw.where(F.col("mn").isNotNull()).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = per_length.crossJoin(F.broadcast(bounds)).select(
        F.least(F.floor((F.col("x") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int"), F.lit(bins - 1)).alias("bin"),
        "_n",
    )
    counts = binned.groupBy("bin").agg(F.sum("_n").alias("review_count"))
    all_bins = bounds.select("lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
            F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"),
        )
        .orderBy("bin")
    )


def review_count_vs_rating(enriched: DataFrame, limit: int | None = None) -> DataFrame:
    """Per reviewed book: review count and mean reader rating to 2 places, most reviewed first."""
    out = (
        enriched.groupBy("book_id", "book_title")
        .agg(_reviews(enriched).alias("review_count"), F.round(_mean(enriched, "rating"), 2).alias("average_rating"))
        .orderBy(F.desc("review_count"), F.asc("book_id"))
    )
    return out.limit(limit) if limit is not None else out


def publication_year_trends(enriched: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Per publication year in ``[lo, hi]``: reviews of that year's books and their mean rating."""
    return (
        enriched.where(F.col("publication_year").between(lo, hi))
        .groupBy("publication_year")
        .agg(_reviews(enriched).alias("review_count"), F.round(_mean(enriched, "rating"), 2).alias("average_rating"))
        .orderBy("publication_year")
    )


def rateability_scores(enriched: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Score every reviewed book by a fixed weighted formula.

    Catalogue figures are zero-filled first, then the three volume figures are min-max
    normalised over all reviewed books. The rating term is not normalised, so it dominates.
    """
    weights = weights or RATEABILITY_WEIGHTS
    per_book = enriched.groupBy(
        "book_id", "book_title", "book_authors", "average_rating", "ratings_count", "text_reviews_count"
    ).agg(_reviews(enriched).alias("review_count"))
    filled = per_book.fillna({"average_rating": 0.0, "ratings_count": 0, "text_reviews_count": 0})
    normalised = min_max_normalize(
        filled,
        {
            "ratings_count": "norm_ratings_count",
            "text_reviews_count": "norm_text_reviews_count",
            "review_count": "norm_review_count",
        },
    )
    return normalised.withColumn("weighted_rateability_score", weighted_score(weights, 4)).select(
        "book_id", "book_title", "book_authors", "average_rating", "ratings_count", "text_reviews_count",
        "review_count", "norm_ratings_count", "norm_text_reviews_count", "norm_review_count",
        "weighted_rateability_score",
    )


def top_rateable_books(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest rateability scores, ties by ``book_id``."""
    return rateability_scores(enriched).orderBy(
        F.desc("weighted_rateability_score"), F.asc("book_id")
    ).limit(n)


def book_popularity_score(enriched: DataFrame) -> DataFrame:
    """Volume-only score in [0, 1]: the rateability formula without its rating term, over 0.6."""
    return rateability_scores(enriched).select(
        "book_id",
        "book_title",
        "review_count",
        weighted_score(POPULARITY_WEIGHTS, 4, POPULARITY_DIVISOR).alias("popularity_score"),
    )


def user_review_stats(reviews: DataFrame) -> DataFrame:
    """Per reader: number of analytic reviews and mean rating to 2 places, orphan reviews included."""
    return reviews.groupBy("user_id").agg(
        _count().alias("total_reviews"), F.round(F.avg("rating"), 2).alias("average_rating")
    )


def most_active_users(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` readers with the most analytic reviews, ties by ``user_id``."""
    return user_review_stats(reviews).orderBy(F.desc("total_reviews"), F.asc("user_id")).limit(n)


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews at each star rating that occurs, by rating."""
    return reviews.groupBy("rating").agg(_count().alias("review_count")).orderBy("rating")


def books_by_year(books: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Analytic books published in each year of ``[lo, hi]``."""
    return (
        books.where(F.col("publication_year").between(lo, hi))
        .groupBy("publication_year")
        .agg(_count().alias("book_count"))
        .orderBy("publication_year")
    )


def _per_book(enriched: DataFrame) -> DataFrame:
    """Reviews and rating sum per book, so fan-out joins see one row per book, not per review."""
    return enriched.groupBy("book_id").agg(
        _reviews(enriched).alias("_reviews"), _total(enriched, "rating").alias("_rating_sum")
    )


def credited_authors(books_raw: DataFrame) -> DataFrame:
    """Distinct ``(book_id, author_id)`` over every raw row of a book, any role."""
    return (
        books_raw.select("book_id", F.explode("authors").alias("a"))
        .select("book_id", F.col("a.author_id").alias("author_id"))
        .where(F.col("author_id").isNotNull())
        .distinct()
    )


def shelf_genres(books_raw: DataFrame) -> DataFrame:
    """Distinct ``(book_id, genre)`` over every raw row of a book."""
    return (
        books_raw.select("book_id", F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )


def _fan_out_stats(per_book: DataFrame, links: DataFrame, group: str) -> DataFrame:
    joined = per_book.join(links, "book_id", "inner")
    return joined.groupBy(group).agg(
        _count().alias("book_count"),
        F.sum("_reviews").alias("review_count"),
        (F.sum("_rating_sum") / F.sum("_reviews")).alias("average_rating"),
    )


def author_review_stats(enriched: DataFrame, books_raw: DataFrame) -> DataFrame:
    """Per credited author: reviewed books, reviews and mean reader rating.

    Reviews are pre-aggregated per book before the author fan-out, so a book with many
    authors multiplies one row, not all of its reviews.
    """
    return _fan_out_stats(_per_book(enriched), credited_authors(books_raw), "author_id")


def genre_review_stats(enriched: DataFrame, books_raw: DataFrame) -> DataFrame:
    """Per shelf genre: reviewed books, reviews and mean reader rating."""
    return _fan_out_stats(_per_book(enriched), shelf_genres(books_raw), "genre")


def catalogue_vs_reader_rating(enriched: DataFrame) -> DataFrame:
    """Per reviewed book: catalogue rating, reader mean, review count and their gap."""
    return (
        enriched.groupBy("book_id", "average_rating")
        .agg(_mean(enriched, "rating").alias("reader_mean"), _reviews(enriched).alias("review_count"))
        .withColumn("rating_gap", F.col("reader_mean") - F.col("average_rating"))
        .select("book_id", "average_rating", "reader_mean", "review_count", "rating_gap")
    )


def rating_by_length_category(enriched: DataFrame) -> DataFrame:
    """Enriched reviews cross-tabulated by length category and star rating."""
    return (
        with_review_length(enriched)
        .groupBy("review_length_category", "rating")
        .agg(_reviews(enriched).alias("review_count"))
    )


def yearly_review_length(enriched: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> DataFrame:
    """Per publication year in ``[lo, hi]``: review count, mean and maximum length in words."""
    return (
        with_review_length(enriched)
        .where(F.col("publication_year").between(lo, hi))
        .groupBy("publication_year")
        .agg(
            _reviews(enriched).alias("review_count"),
            _mean(enriched, "review_length").alias("avg_review_length"),
            F.max("review_length").alias("max_review_length"),
        )
    )


def orphan_reviews(reviews: DataFrame, books: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Reviewed book ids absent from the analytic catalogue, with their reviews and readers.

    ``hot`` may give hot book ids counted on a cheaper source (see ``enrich_reviews``).
    """
    orphans = skew_join(reviews, books.select("book_id"), "book_id", "left_anti", hot=hot)
    return orphans.groupBy("book_id").agg(
        _count().alias("review_count"), F.countDistinct("user_id").alias("reader_count")
    )


def reviews_by_month(reviews: DataFrame) -> DataFrame:
    """Per month added (``yyyy-MM``): review count and unrounded mean rating."""
    return (
        reviews.withColumn("month", added_month("date_added"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(_count().alias("review_count"), F.avg("rating").alias("average_rating"))
    )


def reviews_per_user_distribution(reviews: DataFrame) -> DataFrame:
    """How many readers wrote each number of analytic reviews."""
    per_user = reviews.groupBy("user_id").agg(_count().alias("reviews_per_user"))
    return per_user.groupBy("reviews_per_user").agg(_count().alias("user_count"))


def review_length_quantiles(enriched: DataFrame, percentiles=QUANTILES) -> DataFrame:
    """Review length at each percentile: the value at rank ``ceil(p * n)``, exactly.

    Lengths are whole word counts, so their distinct values are few (bounded by the
    longest review). The job counts rows per length (aggregated map-side), then runs a
    cumulative sum over that small table; no global sort of the reviews is needed.
    """
    lengths = with_review_length(enriched).groupBy("review_length").agg(_reviews(enriched).alias("_n"))
    ordered = Window.orderBy("review_length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = lengths.select(
        "review_length",
        F.sum("_n").over(ordered).alias("_cum"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    wanted = F.array(*[F.lit(float(p)) for p in percentiles])
    candidates = cumulative.select(
        "review_length", "_cum", "_total", F.explode(wanted).alias("percentile")
    ).where(F.col("_cum") >= F.ceil(F.col("percentile").cast("decimal(10,6)") * F.col("_total")))
    return candidates.groupBy("percentile").agg(
        F.min("review_length").alias("review_length")
    ).orderBy("percentile")


def distinct_reviewers_per_year(
    enriched: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct readers per publication year, from mergeable HyperLogLog++ sketches.

    Each map task ships one small sketch per year, so the cost does not grow with the
    number of readers; ``rsd`` 0.01 keeps the error far inside 5%.
    """
    return (
        enriched.where(F.col("publication_year").between(lo, hi))
        .groupBy("publication_year")
        .agg(F.approx_count_distinct("user_id", rsd).alias("distinct_readers"))
    )


def top_books_per_genre(enriched: DataFrame, books_raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most reviewed books of each shelf genre, ranked 1 to ``n``, ties by ``book_id``.

    Reviews are counted per book first; the ranking filter on ``row_number`` is planned
    with a partial per-genre limit before the shuffle, so even a genre holding most of the
    catalogue sends only ``n`` rows per task.
    """
    per_book = enriched.groupBy("book_id", "book_title").agg(_reviews(enriched).alias("review_count"))
    joined = per_book.join(shelf_genres(books_raw), "book_id", "inner")
    ranked = Window.partitionBy("genre").orderBy(F.desc("review_count"), F.asc("book_id"))
    return (
        joined.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= n)
        .select("genre", F.col("rank").cast("int").alias("rank"), "book_id", "book_title", "review_count")
    )


def reader_rating_bias(enriched: DataFrame) -> DataFrame:
    """Per reader: mean own rating, mean catalogue rating of the books reviewed, and the gap.

    A positive ``rating_bias`` marks a generous reader, a negative one a harsh reader.
    Books without a catalogue rating are left out of the catalogue mean; the bias is NULL
    when none of the reader's books has one. One grouped pass over the enriched reviews.
    """
    return (
        enriched.groupBy("user_id")
        .agg(
            _count().alias("review_count"),
            F.avg("rating").alias("reader_mean"),
            F.avg("average_rating").alias("catalogue_mean"),
        )
        .withColumn("rating_bias", F.col("reader_mean") - F.col("catalogue_mean"))
    )


def reader_retention(reviews: DataFrame) -> DataFrame:
    """Per month in which readers began, and months since: how many of them were active again.

    A reader's months are few, so the first one is found within the reader's own rows.
    """
    months = reviews.select("user_id", added_month("date_added").alias("month")).where(F.col("month").isNotNull()).distinct()
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    active = months.withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))
    active = active.groupBy("first_month", (number("month") - number("first_month")).alias("months_since")).agg(_count().alias("active_readers"))
    began = F.max(F.when(F.col("months_since") == 0, F.col("active_readers"))).over(Window.partitionBy("first_month"))
    return active.withColumn("cohort_size", began).select(
        "first_month", "months_since", "cohort_size", "active_readers", (F.col("active_readers") / F.col("cohort_size")).alias("retention")
    )


#: The last ``(NAME, #N)`` of a title.
SERIES_PART = r"(?s)^.*\(([^()]*), #([0-9]{1,4})\)"


def next_in_series(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Per reader and series: the highest volume reviewed, and the next one in the catalogue.

    Each volume's next one, and the book that stands for it, are found once per series; readers
    are joined only with the result.
    """
    part = lambda group: F.regexp_extract("title", SERIES_PART, group)
    volumes = books.select("book_id", "title", F.btrim(F.lower(part(1)), F.lit(" ")).alias("series"), part(2).alias("volume")).where("series <> '' and volume <> ''")
    volumes = volumes.withColumn("volume", F.col("volume").cast("int"))
    by_book = reviews.groupBy("book_id").agg(_count().alias("n"))
    best = F.min(F.struct(-F.coalesce("n", F.lit(0)), "book_id", "title")).alias("best")
    chosen = volumes.join(by_book, "book_id", "left").groupBy("series", "volume").agg(best)
    later = Window.partitionBy("series").orderBy("volume")
    following = chosen.select(
        "series", F.col("volume").alias("last_volume"), F.lead("volume").over(later).alias("next_volume"),
        F.lead("best").over(later).alias("next"),
    )
    read = skew_join(reviews.select("user_id", "book_id").distinct(), volumes.select("book_id", "series", "volume"), "book_id")
    last = read.groupBy("user_id", "series").agg(F.max("volume").alias("last_volume"))
    return last.join(following.where("next_volume is not null"), ["series", "last_volume"]).select(
        "user_id", "series", "last_volume", "next_volume", F.col("next.book_id").alias("next_book_id"), F.col("next.title").alias("next_title")
    )
