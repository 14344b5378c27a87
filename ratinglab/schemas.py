"""Fixed schemas of the raw inputs and the clean tables.

Reading with a fixed schema avoids an inference pass over the data and keeps column
types stable whatever a particular file happens to contain.
"""

from pyspark.sql import types as T

AUTHOR = T.StructType(
    [
        T.StructField("author_id", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

BOOKS_RAW = T.StructType(
    [
        T.StructField("book_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.ArrayType(AUTHOR)),
        T.StructField("average_rating", T.StringType()),
        T.StructField("ratings_count", T.StringType()),
        T.StructField("text_reviews_count", T.StringType()),
        T.StructField("publication_year", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

REVIEWS_RAW = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("date_added", T.StringType()),
        T.StructField("date_updated", T.StringType()),
    ]
)

SERVED_BOOK_MAP = T.StructType(
    [
        T.StructField("book_index", T.LongType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("ratings_count", T.IntegerType()),
        T.StructField("publication_year", T.IntegerType()),
    ]
)

SERVED_FACTORS = T.StructType(
    [
        T.StructField("book_index", T.LongType()),
        T.StructField("features", T.StringType()),
    ]
)

NEW_USER_PICKS = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

CLEAN_BOOKS = T.StructType(
    [
        T.StructField("book_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("average_rating", T.DoubleType()),
        T.StructField("ratings_count", T.IntegerType()),
        T.StructField("text_reviews_count", T.IntegerType()),
        T.StructField("publication_year", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("description_clean", T.StringType()),
        T.StructField("description_word_count", T.IntegerType()),
    ]
)

CLEAN_REVIEWS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("date_added", T.StringType()),
    ]
)

RAW_TABLES = {
    "books_raw": BOOKS_RAW,
    "reviews_raw": REVIEWS_RAW,
    "served_book_map": SERVED_BOOK_MAP,
    "served_factors": SERVED_FACTORS,
    "new_user_picks": NEW_USER_PICKS,
}
