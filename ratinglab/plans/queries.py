"""Named jobs over a folder of raw tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw Parquet
tables (``books_raw``, ``reviews_raw``, ``served_book_map``, ``served_factors``,
``new_user_picks``), and returns a DataFrame. Jobs that write tables put them under
``<spark.checkpoint.dir>/ratinglab/<dataset key>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import unit_hash
from ..operators import cleaning, editions, enrich, recommend, reports, title_search, training
from ..operators.joins import skew_join
from ..schemas import CLEAN_REVIEWS
from ..sources import files, serving, tables
from ..sources.models import ModelBundle, load_model, save_model
from ..sources.storage import output_dir
from . import stages
from . import training as training_plans
from .analytic import analytic_tables


# Cleaning and the analytic tables -------------------------------------------------------

def clean_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean books table (replacing it) and return it as stored."""
    path = output_dir(spark, tables_dir, "clean_books")
    stages.write_clean_books(spark, tables.books_raw(spark, tables_dir), path)
    return stages.read_clean_books(spark, path)


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean reviews table (replacing it) and return it as stored."""
    path = output_dir(spark, tables_dir, "clean_reviews")
    stages.write_clean_reviews(spark, tables.reviews_raw(spark, tables_dir), path)
    return stages.read_clean_reviews(spark, path)


def coerce_book_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue's numeric text fields as typed numbers; blank or unparsable text becomes NULL."""
    return cleaning.coerce_book_numbers(tables.books_raw(spark, tables_dir))


def dedup_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic catalogue: clean books with a non-blank id and title, one deterministic row per book."""
    return analytic_tables(spark, tables_dir).books


def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytic reviews: one row per reader, book, text and date, keeping the highest rating."""
    return analytic_tables(spark, tables_dir).reviews


def enrich_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytic reviews of catalogue books with the book's metadata; orphan reviews drop out."""
    return analytic_tables(spark, tables_dir).enriched


def display_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each analytic book's title with control characters removed, for charts and lists."""
    return cleaning.display_titles(analytic_tables(spark, tables_dir).books)


def review_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched review's length in words and its Short/Medium/Long category."""
    return enrich.review_lengths(analytic_tables(spark, tables_dir).enriched)


def quarantine_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw book and review that cleaning turns away, with the reason; stored with all raw columns."""
    def set_aside(name, id_col, rejection):
        rejected = stages.quarantine(spark, tables.read_table(spark, tables_dir, name), rejection, output_dir(spark, tables_dir, "quarantine", name))
        return rejected.select(F.lit(name).alias("source"), F.col(id_col).alias("record_id"), F.col("rejection").alias("reason"))

    found = stages.run_concurrently({
        "books": lambda: set_aside("books_raw", "book_id", cleaning.book_rejection()),
        "reviews": lambda: set_aside("reviews_raw", "review_id", cleaning.review_rejection()),
    })
    return found["books"].unionByName(found["reviews"])


def audit_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw publication-year values holding control characters, with their row counts."""
    return cleaning.audit_control_chars(tables.books_raw(spark, tables_dir), "publication_year")


# Reports ---------------------------------------------------------------------------------

def _enriched(spark, tables_dir):
    return analytic_tables(spark, tables_dir).enriched


def _store_report(spark, tables_dir, name, df, *order):
    """Write a report table (replacing it) under ``reports/<name>`` and return it as stored, in order.

    Parquet does not keep row order across files, so the report's order is applied again
    on the stored rows.
    """
    path = output_dir(spark, tables_dir, "reports", name)
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*order) if order else stored


def book_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed book: catalogue metadata, review count and unrounded mean reader rating."""
    return reports.book_review_stats(analytic_tables(spark, tables_dir).by_book)


def most_reviewed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed books, without writing a report table."""
    return reports.top_reviewed_books(analytic_tables(spark, tables_dir).by_book)


def top_reviewed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed books, written as a report table."""
    return _store_report(spark, tables_dir, "top_reviewed_books",
                         most_reviewed_books(spark, tables_dir),
                         F.desc("review_count"), F.asc("book_id"))


def review_length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row review length summary, written as a report table."""
    return _store_report(spark, tables_dir, "review_length_summary",
                         reports.review_length_summary(analytic_tables(spark, tables_dir).by_length))


def review_length_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per length category, written as a report table."""
    return _store_report(spark, tables_dir, "review_length_categories",
                         reports.review_length_categories(analytic_tables(spark, tables_dir).by_length),
                         F.desc("count"), F.asc("review_length_category"))


def review_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histogram of enriched review lengths in 30 bins, empty bins included."""
    return reports.review_length_histogram(analytic_tables(spark, tables_dir).by_length)


def review_count_vs_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and mean reader rating per book, written as a report table."""
    return _store_report(spark, tables_dir, "review_count_vs_rating",
                         reports.review_count_vs_rating(analytic_tables(spark, tables_dir).by_book),
                         F.desc("review_count"), F.asc("book_id"))


def publication_year_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean reader rating per publication year, written as a report table."""
    return _store_report(spark, tables_dir, "publication_year_trends",
                         reports.publication_year_trends(analytic_tables(spark, tables_dir).by_book),
                         F.asc("publication_year"))


def rateability_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reviewed book scored by the weighted rateability formula."""
    return reports.rateability_scores(analytic_tables(spark, tables_dir).by_book)


def top_rateable_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest rateability scores, written as a report table."""
    return _store_report(spark, tables_dir, "top_rateable_books",
                         reports.top_rateable_books(analytic_tables(spark, tables_dir).by_book),
                         F.desc("weighted_rateability_score"), F.asc("book_id"))


def book_popularity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reviewed book scored by volume alone, in [0, 1]."""
    return reports.book_popularity_score(analytic_tables(spark, tables_dir).by_book)


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active readers, written as a report table."""
    return _store_report(spark, tables_dir, "most_active_users",
                         reports.most_active_users(analytic_tables(spark, tables_dir).reviews),
                         F.desc("total_reviews"), F.asc("user_id"))


def user_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reader: analytic review count and mean rating, orphan reviews included."""
    return reports.user_review_stats(analytic_tables(spark, tables_dir).reviews)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytic reviews at each star rating."""
    return reports.rating_distribution(analytic_tables(spark, tables_dir).reviews)


def books_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytic books published in each year from 1800 to 2025."""
    return reports.books_by_year(analytic_tables(spark, tables_dir).books)


def author_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credited author: reviewed books, reviews and mean reader rating."""
    t = analytic_tables(spark, tables_dir)
    return reports.author_review_stats(t.by_book, t.books_raw)


def genre_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shelf genre: reviewed books, reviews and mean reader rating."""
    t = analytic_tables(spark, tables_dir)
    return reports.genre_review_stats(t.by_book, t.books_raw)


def catalogue_vs_reader_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewed book: catalogue rating against the mean reader rating, and their gap."""
    return reports.catalogue_vs_reader_rating(analytic_tables(spark, tables_dir).by_book)


def rating_by_length_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched reviews cross-tabulated by length category and star rating."""
    return reports.rating_by_length_category(analytic_tables(spark, tables_dir).by_length)


def yearly_review_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication year from 1800 to 2025: review count, mean and longest review length."""
    return reports.yearly_review_length(analytic_tables(spark, tables_dir).by_length)


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed book ids missing from the analytic catalogue, with their reviews and readers."""
    t = analytic_tables(spark, tables_dir)
    return reports.orphan_reviews(t.reviews, t.books, hot=t.hot_books)


def reviews_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume and mean rating of analytic reviews by month added."""
    return reports.reviews_by_month(analytic_tables(spark, tables_dir).reviews)


def reviews_per_user_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readers wrote each number of analytic reviews."""
    return reports.reviews_per_user_distribution(analytic_tables(spark, tables_dir).reviews)


def review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review length at the 25th, 50th, 75th, 90th and 99th percentiles, exactly."""
    return reports.review_length_quantiles(analytic_tables(spark, tables_dir).by_length)


def distinct_reviewers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct readers per publication year from 1800 to 2025."""
    return reports.distinct_reviewers_per_year(_enriched(spark, tables_dir))


def analytics_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reporting stage, writing seven report tables; returns each report's row count."""
    return stages.run_analytics(
        spark,
        tables.books_raw(spark, tables_dir),
        tables.reviews_raw(spark, tables_dir),
        output_dir(spark, tables_dir, "analytics"),
    )


# Training --------------------------------------------------------------------------------

def _prepared(spark, tables_dir):
    return training.prepare_ratings(analytic_tables(spark, tables_dir).clean_reviews)


def _split_all(spark, tables_dir):
    """Indexed and split ratings over all prepared ratings (no sample)."""
    indexed, users, books = training_plans.indexed_ratings(_prepared(spark, tables_dir))
    return training.split_ratings(indexed), users, books


def _fit_all(spark, tables_dir):
    split, _, _ = _split_all(spark, tables_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return training.train_als(train), train, test


def prepare_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings: every clean review's reader, book and rating as a float."""
    return _prepared(spark, tables_dir)


def sample_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible, partition-independent 10% sample of the training ratings."""
    return training.sample_ratings(_prepared(spark, tables_dir), 0.10)


def index_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings with dense frequency-ordered reader and book indexes."""
    return training_plans.indexed_ratings(_prepared(spark, tables_dir))[0]


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed ratings labelled train or test, 80 to 20, reproducibly."""
    return _split_all(spark, tables_dir)[0]


def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit ALS on the training split of all prepared ratings, save it, return both factor tables."""
    model, _, _ = _fit_all(spark, tables_dir)
    model.write().overwrite().save(output_dir(spark, tables_dir, "train_als", "model"))
    return training.factor_table(model)


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of ALS trained on the training split; untrained pairs drop out."""
    model, _, test = _fit_all(spark, tables_dir)
    return training.predict_ratings(model, test).select("user_index", "book_index", "rating", "prediction")


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE beside the number of scored pairs and a mean-rating baseline."""
    model, train, test = _fit_all(spark, tables_dir)
    return training.evaluate_rmse(training.predict_ratings(model, test), train)


def evaluate_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many books that readers liked are in their top 10, by the model and by popularity alone."""
    return training_plans.evaluate_top_n(spark, _split_all(spark, tables_dir)[0], output_dir(spark, tables_dir, "evaluate_top_n"))


def tune_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of six model settings, and the test error of the chosen one."""
    return training_plans.tune_recommender(spark, _split_all(spark, tables_dir)[0], output_dir(spark, tables_dir, "tune_recommender"))


def item_index_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indexed book with its catalogue metadata, books without a catalogue row kept."""
    t = analytic_tables(spark, tables_dir)
    books_dict = training.frequency_dictionary(
        training.prepare_ratings(t.clean_reviews), "book_id", "book_index"
    )
    return training.item_index_map(books_dict, t.books)


def recommendation_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readers to recommend for in a batch: the 100 smallest user indexes."""
    users = training.frequency_dictionary(_prepared(spark, tables_dir), "user_id", "user_index")
    return training.recommendation_users(users, 100)


def _training_dir(spark, tables_dir):
    return output_dir(spark, tables_dir, "recommender")


def _run_training(spark, tables_dir):
    t = analytic_tables(spark, tables_dir)
    return training_plans.train_recommender(spark, t.clean_reviews, t.books, _training_dir(spark, tables_dir))


def train_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on a hashed 10% sample, save model and serving exports, return the metrics row."""
    return _run_training(spark, tables_dir)


def _bundle(spark, tables_dir):
    return training_plans.trained_bundle(
        spark, _training_dir(spark, tables_dir), lambda: _run_training(spark, tables_dir)
    )


def batch_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 books for the first 100 indexed users, from the saved model."""
    bundle = _bundle(spark, tables_dir)
    return training_plans.batch_recommendations(
        spark, bundle, analytic_tables(spark, tables_dir).books,
        output_dir(spark, tables_dir, "recommender", "batch_recommendations"),
    )


def recommendations_for_user(spark: SparkSession, tables_dir: str, user_id: str | None = None) -> DataFrame:
    """One reader's batch recommendations, best first; by default of the most active sampled reader."""
    recs = batch_recommendations(spark, tables_dir)
    if user_id is not None:
        return recommend.recommendations_for_user(recs, user_id)
    first_user = _bundle(spark, tables_dir).user_dictionary.where(F.col("user_index") == 0)
    return recommend.recommendations_for_users(recs, first_user)


def all_user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 books for every trained reader, from the saved model."""
    return training_plans.all_user_recommendations(
        spark, _bundle(spark, tables_dir),
        output_dir(spark, tables_dir, "recommender", "all_user_recommendations"),
    )


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a freshly trained model and its dictionaries, reload them, and predict with both."""
    t = analytic_tables(spark, tables_dir)
    sample = training.sample_ratings(training.prepare_ratings(t.clean_reviews), 0.10)
    indexed, users, books_dict = training_plans.indexed_ratings(sample)
    split = training.split_ratings(indexed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = training.train_als(train)
    path = output_dir(spark, tables_dir, "save_and_reload", "model")
    save_model(ModelBundle(model, users, books_dict), path)
    reloaded = load_model(spark, path)
    before = training.predict_ratings(model, test, "prediction_before")
    reindexed = (
        before.select("user_id", "book_id", "rating", "prediction_before",
                      F.col("user_index").alias("_user_before"), F.col("book_index").alias("_book_before"))
        .join(reloaded.user_dictionary, "user_id")
        .join(reloaded.book_dictionary, "book_id")
    )
    after = training.predict_ratings(reloaded.model, reindexed, "prediction_after")
    return after.select(
        F.col("_user_before").alias("user_index"),
        F.col("_book_before").alias("book_index"),
        "rating",
        "prediction_before",
        "prediction_after",
    )


# New readers -----------------------------------------------------------------------------

def _served(spark, tables_dir):
    book_map = tables.read_table(spark, tables_dir, "served_book_map")
    factors = serving.parse_factors(tables.read_table(spark, tables_dir, "served_factors"))
    return book_map, factors


def load_serving_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served item factors with each vector's list text parsed into 32-bit floats."""
    return _served(spark, tables_dir)[1]


def similar_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar books for every served book, by readers' ratings."""
    book_map, factors = _served(spark, tables_dir)
    return recommend.similar_books(factors, book_map)


def suggest_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five served titles for each title that new readers typed and no book matches."""
    picks = tables.read_table(spark, tables_dir, "new_user_picks")
    return title_search.suggest_titles(picks, tables.read_table(spark, tables_dir, "served_book_map"))


# Stage counts and exports ------------------------------------------------------------------

def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts from the raw tables through cleaning, deduplication, enrichment and sampling.

    Stages that are filters of one table are counted together in one pass with
    conditional counts (the review pass reads only ids and ratings, never the text), and
    the analytic and enriched review counts share one deduplication, so the job scans each
    raw table about twice instead of once per stage.
    """
    t = analytic_tables(spark, tables_dir)
    raw_books = t.books_raw.agg(
        F.count(F.lit(1)).alias("raw_books"),
        F.count(F.when(F.col("book_id").isNotNull() & F.col("title").isNotNull(), 1)).alias("clean_books"),
    )
    analytic_books = t.books.agg(F.count(F.lit(1)).alias("analytic_books"))
    rated = F.col("user_id").isNotNull() & F.col("book_id").isNotNull() & F.col("rating").between(1, 5)
    sampled = rated & (unit_hash(training.SAMPLE_SALT, training.SEED, "user_id", "book_id") < F.lit(0.10))
    raw_reviews = t.reviews_raw.agg(
        F.count(F.lit(1)).alias("raw_reviews"),
        F.count(F.when(rated, 1)).alias("clean_reviews"),
        F.count(F.when(rated, 1)).alias("prepared_ratings"),
        F.count(F.when(sampled, 1)).alias("sampled_ratings"),
    )
    marked = skew_join(
        t.reviews, t.books.select("book_id", F.lit(1).alias("_in_catalogue")), "book_id", "left", hot=t.hot_books
    )
    reviews = marked.agg(
        F.count(F.lit(1)).alias("analytic_reviews"),
        F.count("_in_catalogue").alias("enriched_reviews"),
    )
    wide = raw_books.crossJoin(analytic_books).crossJoin(raw_reviews).crossJoin(reviews)
    order = ["raw_books", "clean_books", "analytic_books", "raw_reviews", "clean_reviews",
             "analytic_reviews", "enriched_reviews", "prepared_ratings", "sampled_ratings"]
    pairs = F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("long").alias("row_count")) for n in order])
    return wide.select(F.inline(pairs))


def csv_round_trip_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean reviews as a headed CSV folder (replacing it) and read it back with its schema."""
    path = output_dir(spark, tables_dir, "exports", "clean_reviews_csv")
    files.write_csv(analytic_tables(spark, tables_dir).clean_reviews, path)
    return files.read_csv(spark, path, CLEAN_REVIEWS)


def top_books_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most reviewed books of each shelf genre."""
    t = analytic_tables(spark, tables_dir)
    return reports.top_books_per_genre(t.by_book, t.books_raw, 5)


def recommended_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct readers who have batch recommendations."""
    return recommend.distinct_values(batch_recommendations(spark, tables_dir), "user_id")


def reader_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reader: mean own rating against the catalogue rating of the books reviewed."""
    return reports.reader_rating_bias(_enriched(spark, tables_dir))


def book_recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: how many trained readers have it in their top 10, from the stored lists."""
    return recommend.book_recommendation_counts(all_user_recommendations(spark, tables_dir))


def reader_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readers still write reviews in the months after their first one."""
    return reports.reader_retention(analytic_tables(spark, tables_dir).reviews)


def next_in_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The volume that comes next for every reader in each series they have reviewed."""
    t = analytic_tables(spark, tables_dir)
    return reports.next_in_series(t.reviews, t.plain_books)


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of the catalogue that appears in any trained reader's top 10."""
    return recommend.recommendation_coverage(all_user_recommendations(spark, tables_dir), analytic_tables(spark, tables_dir).plain_books)


def merge_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue book with its work, and the reviews of all the work's editions."""
    t = analytic_tables(spark, tables_dir)
    return editions.merge_editions(t.plain_books, reports.credited_authors(t.books_raw), t.reviews)


def recommend_untrained_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 books for every reader whom the saved model was not trained on."""
    return training_plans.recommend_untrained_readers(
        spark, _bundle(spark, tables_dir), _prepared(spark, tables_dir),
        output_dir(spark, tables_dir, "recommender", "untrained_readers"),
    )


def recommend_unrated_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 catalogue books that nobody has rated for every trained reader, judged by their descriptions."""
    return training_plans.recommend_unrated_books(
        spark, _bundle(spark, tables_dir), _prepared(spark, tables_dir), analytic_tables(spark, tables_dir).books,
        output_dir(spark, tables_dir, "recommender", "unrated_books"),
    )
