import pytest
from pyspark.sql import functions as F

from ratinglab.operators import cleaning, enrich, reports, scoring
from ratinglab.schemas import BOOKS_RAW, CLEAN_REVIEWS, REVIEWS_RAW


def raw_review(user="u", book="b", rating=4, text="t", date="d"):
    return (user, book, "r", rating, text, date, None)


def test_clean_reviews_rules(spark):
    rows = [raw_review(rating=0), raw_review(rating=None), raw_review(rating=6), raw_review(user=None),
            raw_review(rating=1, text="  "), raw_review(rating=5, text="\nword\n"), raw_review(user=" ", text=None)]
    got = cleaning.clean_reviews(spark.createDataFrame(rows, REVIEWS_RAW)).collect()
    assert [(r.user_id, r.rating, r.review_text) for r in got] == [("u", 1.0, None), ("u", 5.0, "word"), (" ", 4.0, None)]


def test_review_length_after_cleaning(spark):
    rows = [raw_review(text=t) for t in [None, "  ", "a\n\tb", "\nword\n"]]
    clean = cleaning.clean_reviews(spark.createDataFrame(rows, REVIEWS_RAW))
    assert [r.review_length for r in enrich.with_review_length(clean).collect()] == [0, 0, 2, 1]


def test_dedup_reviews_keeps_highest_rating_and_nulls_match(spark):
    rows = [("u", "b", 2.0, None, "d"), ("u", "b", 5.0, None, "d"), ("u", "b", 3.0, "x", "d"), (" ", "b", 5.0, None, "d")]
    got = cleaning.dedup_reviews(spark.createDataFrame(rows, CLEAN_REVIEWS)).orderBy("review_text").collect()
    assert [(r.review_text, r.rating) for r in got] == [(None, 5.0), ("x", 3.0)]


def test_dedup_books_is_deterministic_and_drops_blank(spark):
    base = ["1", "T", None, "4.0", "10", "2", "2001", "d", None]
    rows = [
        tuple(base),
        tuple(["1", "T", None, "4.5", "10", "2", "2001", "d", None]),
        tuple(["1", "S", None, "5.0", "10", "2", "2001", "d", None]),
        tuple(["2", "  ", None, "4.0", "1", "1", "2001", "d", None]),
        tuple(["3", "\t", None, None, None, None, None, None, None]),
    ]
    raw = spark.createDataFrame(rows, BOOKS_RAW)
    for parts in (1, 3):
        got = cleaning.dedup_books(cleaning.clean_books(raw.repartition(parts))).orderBy("book_id").collect()
        assert [(r.book_id, r.title, r.average_rating) for r in got] == [("1", "T", 4.5), ("3", "\t", None)]


def test_audit_control_chars_reports_missing_column(spark):
    df = spark.createDataFrame([("2011\r",), ("2011\r",), ("\x7f",), ("2001",)], "publication_year string")
    got = cleaning.audit_control_chars(df).collect()
    assert [(r.value, r.occurrences) for r in got] == [("2011\r", 2)]
    with pytest.raises(ValueError):
        cleaning.audit_control_chars(df.withColumnRenamed("publication_year", "year"))


def test_min_max_normalize_degenerate_and_nulls(spark):
    df = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0), (30.0, None), (None, 5.0)], "a double, b double")
    got = scoring.min_max_normalize(df, {"a": "na", "b": "nb"}).collect()
    assert [r.na for r in got] == [0.0, 0.5, 1.0, None]
    assert [r.nb for r in got] == [0.0, 0.0, 0.0, 0.0]


def enriched_rows(spark, books):
    """Enriched reviews built by hand: one row per review of each (book, n reviews, metadata)."""
    rows = []
    for book_id, n, avg, count, text_count in books:
        for i in range(n):
            rows.append(("u%d" % i, book_id, 4.0, "text", "d", book_id.upper(), "[]", avg, count, text_count, 2000, None))
    schema = ("user_id string, book_id string, rating double, review_text string, date_added string, "
              "book_title string, book_authors string, average_rating double, ratings_count int, "
              "text_reviews_count int, publication_year int, book_description string")
    return spark.createDataFrame(rows, schema)


def test_rateability_hand_example(spark):
    enriched = enriched_rows(spark, [("a", 3, 4.0, 100, 10), ("b", 1, 4.5, 50, 20), ("c", 2, None, None, 0)])
    got = {r.book_id: r.weighted_rateability_score for r in reports.rateability_scores(enriched).collect()}
    assert got == {"a": 2.1, "b": 2.125, "c": 0.075}
    popularity = {r.book_id: r.popularity_score for r in reports.book_popularity_score(enriched).collect()}
    assert all(0.0 <= v <= 1.0 for v in popularity.values())


def test_histogram_two_bins_and_constant_input(spark):
    rows = [("u", "b", 4.0, " ".join(["w"] * n) if n else None, str(n)) for n in range(5)]
    df = spark.createDataFrame(rows, CLEAN_REVIEWS)
    got = reports.review_length_histogram(df, bins=2).collect()
    assert [(r.bin, r.bin_start, r.bin_end, r.review_count) for r in got] == [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 3)]
    const = spark.createDataFrame([("u", "b", 4.0, "w w", "d")] * 3, CLEAN_REVIEWS)
    got = reports.review_length_histogram(const, bins=2).collect()
    assert [(r.bin_start, r.review_count) for r in got] == [(1.5, 0), (2.0, 3)]
    empty = spark.createDataFrame([], CLEAN_REVIEWS)
    assert reports.review_length_histogram(empty).count() == 0


def test_summary_of_one_review_has_no_deviation(spark):
    one = spark.createDataFrame([("u", "b", 4.0, "a b c", "d")], CLEAN_REVIEWS)
    row = reports.review_length_summary(one).first()
    assert (row.avg_review_length, row.min_review_length, row.max_review_length, row.stddev_review_length) == (3.0, 3, 3, None)
    empty = reports.review_length_summary(spark.createDataFrame([], CLEAN_REVIEWS)).collect()
    assert len(empty) == 1 and all(v is None for v in empty[0])


def test_orphan_reviews_count_for_users_but_not_books(spark):
    reviews = spark.createDataFrame([("u1", "b1", 5.0, "x", "d"), ("u1", "zz", 1.0, "y", "d")], CLEAN_REVIEWS)
    books = spark.createDataFrame([("b1", "T")], "book_id string, title string")
    users = reports.most_active_users(reviews).collect()
    assert [(r.user_id, r.total_reviews, r.average_rating) for r in users] == [("u1", 2, 3.0)]
    orphans = reports.orphan_reviews(reviews, books).collect()
    assert [(r.book_id, r.review_count, r.reader_count) for r in orphans] == [("zz", 1, 1)]


def test_quantiles_are_exact_ranks(spark):
    rows = [("u", "b", 4.0, " ".join(["w"] * n) if n else None, str(i)) for i, n in enumerate([5, 1, 3, 3, 9, 0, 7, 2, 8, 4])]
    df = spark.createDataFrame(rows, CLEAN_REVIEWS)
    got = {r.percentile: r.review_length for r in reports.review_length_quantiles(df).collect()}
    ordered = sorted([5, 1, 3, 3, 9, 0, 7, 2, 8, 4])
    import math
    assert got == {p: ordered[math.ceil(p * 10) - 1] for p in (0.25, 0.5, 0.75, 0.9, 0.99)}


def test_distinct_reviewers_within_five_percent(spark):
    rows = [("u%d" % (i % 3000), "b", 4.0, None, "d", "T", "[]", 4.0, 1, 1, 1990 + i % 3, None) for i in range(9000)]
    schema = ("user_id string, book_id string, rating double, review_text string, date_added string, "
              "book_title string, book_authors string, average_rating double, ratings_count int, "
              "text_reviews_count int, publication_year int, book_description string")
    df = spark.createDataFrame(rows, schema)
    got = {r.publication_year: r.distinct_readers for r in reports.distinct_reviewers_per_year(df).collect()}
    exact = {y: c for y, c in df.groupBy("publication_year").agg(F.countDistinct("user_id")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
