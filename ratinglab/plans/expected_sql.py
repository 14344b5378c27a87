"""Independent SQL statements of what the jobs return, for checking them in DuckDB.

Each constant is one DuckDB query over the raw tables registered as views under their
own names (``books_raw``, ``reviews_raw``, ``served_book_map``, ``served_factors``,
``new_user_picks``). They restate the cleaning and reporting rules in plain SQL, with no
Spark involved, so a test can compare a job's rows with them. Rounding half up is written
with exact integer arithmetic, because DuckDB's ``round`` works on the binary value.
"""

from __future__ import annotations

_EDGE = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_INT_TEXT = r"'^([+-]?[0-9]+)(\.[0-9]*)?$'"
_DEC_TEXT = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_WORDS = r"'[^ \t\n\x0B\f\r]+'"
_LONG_DATE = r"'^[A-Za-z]{3} ([A-Za-z]{3}) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} ([0-9]{4})$'"
_ISO_DATE = r"'^([0-9]{4})-([0-9]{2})-[0-9]{2}$'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE}, '', 'g')"


def _int(x: str) -> str:
    return f"TRY_CAST(regexp_extract({_strip(x)}, {_INT_TEXT}, 1) AS INTEGER)"


def _dbl(x: str) -> str:
    s = _strip(x)
    return f"CASE WHEN regexp_matches({s}, {_DEC_TEXT}) THEN TRY_CAST({s} AS DOUBLE) END"


def _round2_mean(sum_expr: str, n_expr: str) -> str:
    """Half-up rounding to 2 places of a mean of whole numbers, exactly."""
    return f"(floor((200 * ({sum_expr}) + ({n_expr})) / (2.0 * ({n_expr}))) / 100.0)"


_AUTHORS = (
    "CASE WHEN authors IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(authors, "
    "lambda a: CASE WHEN a IS NULL THEN 'null' ELSE '{' || coalesce(a.author_id, 'null') || ', ' "
    "|| coalesce(a.role, 'null') || '}' END), ', ') || ']' END"
)

CLEAN_BOOKS_CTE = f"""
clean_books AS (
  SELECT book_id, title, {_AUTHORS} AS authors,
         {_dbl('average_rating')} AS average_rating,
         {_int('ratings_count')} AS ratings_count,
         {_int('text_reviews_count')} AS text_reviews_count,
         {_int('publication_year')} AS publication_year,
         description,
         lower(regexp_replace(description, '[^a-zA-Z0-9 ]', '', 'g')) AS description_clean,
         CAST(len(string_split(lower(regexp_replace(description, '[^a-zA-Z0-9 ]', '', 'g')), ' ')) AS INTEGER)
           AS description_word_count
  FROM books_raw WHERE book_id IS NOT NULL AND title IS NOT NULL
)"""

CLEAN_REVIEWS_CTE = f"""
clean_reviews AS (
  SELECT user_id, book_id, CAST(rating AS DOUBLE) AS rating,
         nullif({_strip('review_text')}, '') AS review_text, date_added
  FROM reviews_raw
  WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
)"""

ANALYTIC_BOOKS_CTE = """
analytic_books AS (
  SELECT book_id, title, authors, average_rating, ratings_count, text_reviews_count,
         publication_year, description, description_clean, description_word_count
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY book_id ORDER BY title DESC NULLS LAST, authors DESC NULLS LAST,
        average_rating DESC NULLS LAST, ratings_count DESC NULLS LAST,
        text_reviews_count DESC NULLS LAST, publication_year DESC NULLS LAST,
        description DESC NULLS LAST, description_clean DESC NULLS LAST,
        description_word_count DESC NULLS LAST) AS rn
    FROM clean_books WHERE trim(book_id, ' ') <> '' AND trim(title, ' ') <> ''
  ) WHERE rn = 1
)"""

ANALYTIC_REVIEWS_CTE = """
analytic_reviews AS (
  SELECT user_id, book_id, max(rating) AS rating, review_text, date_added
  FROM clean_reviews WHERE trim(user_id, ' ') <> '' AND trim(book_id, ' ') <> ''
  GROUP BY user_id, book_id, review_text, date_added
)"""

ENRICHED_CTE = f"""
enriched AS (
  SELECT r.user_id, r.book_id, r.rating, r.review_text, r.date_added,
         b.title AS book_title, b.authors AS book_authors, b.average_rating, b.ratings_count,
         b.text_reviews_count, b.publication_year, b.description AS book_description
  FROM analytic_reviews r JOIN analytic_books b ON r.book_id = b.book_id
),
lengths AS (
  SELECT *, CAST(coalesce(len(regexp_extract_all(review_text, {_WORDS})), 0) AS INTEGER) AS review_length
  FROM enriched
),
review_lengths AS (
  SELECT *, CASE WHEN review_length <= 20 THEN 'Short' WHEN review_length <= 50 THEN 'Medium'
                 ELSE 'Long' END AS review_length_category
  FROM lengths
)"""

BASE = "WITH " + ",".join(
    [CLEAN_BOOKS_CTE, CLEAN_REVIEWS_CTE, ANALYTIC_BOOKS_CTE, ANALYTIC_REVIEWS_CTE, ENRICHED_CTE]
)

CLEAN_BOOKS_SQL = BASE + "\nSELECT * FROM clean_books"
CLEAN_REVIEWS_SQL = BASE + "\nSELECT * FROM clean_reviews"
DEDUP_BOOKS_SQL = BASE + "\nSELECT * FROM analytic_books"
DEDUP_REVIEWS_SQL = BASE + "\nSELECT * FROM analytic_reviews"
ENRICH_REVIEWS_SQL = BASE + "\nSELECT * FROM enriched"

COERCE_BOOK_NUMBERS_SQL = f"""
SELECT book_id, {_dbl('average_rating')} AS average_rating, {_int('ratings_count')} AS ratings_count,
       {_int('text_reviews_count')} AS text_reviews_count, {_int('publication_year')} AS publication_year
FROM books_raw"""

DISPLAY_TITLES_SQL = BASE + r"""
SELECT book_id, regexp_replace(coalesce(title, ''), '[\x00-\x1F]', '', 'g') AS display_title
FROM analytic_books"""

REVIEW_LENGTHS_SQL = BASE + """
SELECT user_id, book_id, review_text, date_added, review_length, review_length_category
FROM review_lengths"""

AUDIT_CONTROL_CHARS_SQL = r"""
SELECT publication_year AS value, count(*) AS occurrences
FROM books_raw WHERE regexp_matches(publication_year, '[\x00-\x1F]')
GROUP BY publication_year"""

BOOK_REVIEW_STATS_SQL = BASE + """,
stats AS (
  SELECT book_id, book_title, book_authors, publication_year, average_rating, ratings_count,
         count(*) AS review_count, avg(rating) AS avg_user_rating
  FROM enriched
  GROUP BY book_id, book_title, book_authors, publication_year, average_rating, ratings_count
)
SELECT * FROM stats"""

TOP_REVIEWED_BOOKS_SQL = BOOK_REVIEW_STATS_SQL + " ORDER BY review_count DESC, book_id LIMIT 10"

REVIEW_LENGTH_SUMMARY_SQL = BASE + f"""
SELECT {_round2_mean('sum(review_length)', 'count(review_length)')} AS avg_review_length,
       min(review_length) AS min_review_length, max(review_length) AS max_review_length,
       round(stddev_samp(review_length), 2) AS stddev_review_length
FROM review_lengths"""

REVIEW_LENGTH_CATEGORIES_SQL = BASE + """
SELECT review_length_category, count(*) AS count FROM review_lengths
GROUP BY review_length_category ORDER BY count DESC"""

REVIEW_LENGTH_HISTOGRAM_SQL = BASE + """,
xs AS (SELECT CAST(review_length AS DOUBLE) AS x FROM review_lengths),
raw_bounds AS (SELECT min(x) AS mn, max(x) AS mx FROM xs),
bounds AS (
  SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
  FROM raw_bounds WHERE mn IS NOT NULL
),
b AS (SELECT lo, hi, (hi - lo) / CAST(30 AS DOUBLE) AS w FROM bounds),
binned AS (SELECT least(CAST(floor((x - lo) * 30 / (hi - lo)) AS INTEGER), 29) AS bin FROM xs, b),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),
all_bins AS (SELECT CAST(i AS INTEGER) AS bin, lo, w FROM b, range(30) t(i))
SELECT a.bin, a.lo + a.bin * a.w AS bin_start, a.lo + (a.bin + 1) * a.w AS bin_end,
       CAST(coalesce(c.c, 0) AS BIGINT) AS review_count
FROM all_bins a LEFT JOIN counts c ON a.bin = c.bin ORDER BY a.bin"""

REVIEW_COUNT_VS_RATING_SQL = BASE + f"""
SELECT book_id, book_title, count(*) AS review_count,
       {_round2_mean('sum(rating)', 'count(*)')} AS average_rating
FROM enriched GROUP BY book_id, book_title ORDER BY review_count DESC, book_id"""

PUBLICATION_YEAR_TRENDS_SQL = BASE + f"""
SELECT publication_year, count(*) AS review_count,
       {_round2_mean('sum(rating)', 'count(*)')} AS average_rating
FROM enriched WHERE publication_year BETWEEN 1800 AND 2025
GROUP BY publication_year ORDER BY publication_year"""

RATEABILITY_SCORES_SQL = BASE + """,
per_book AS (
  SELECT book_id, book_title, book_authors, coalesce(average_rating, 0.0) AS average_rating,
         coalesce(ratings_count, 0) AS ratings_count, coalesce(text_reviews_count, 0) AS text_reviews_count,
         count(*) AS review_count
  FROM enriched
  GROUP BY book_id, book_title, book_authors, average_rating, ratings_count, text_reviews_count
),
bounds AS (
  SELECT min(ratings_count) AS r0, max(ratings_count) AS r1, min(text_reviews_count) AS t0,
         max(text_reviews_count) AS t1, min(review_count) AS c0, max(review_count) AS c1
  FROM per_book
),
normed AS (
  SELECT p.*,
    CASE WHEN r1 = r0 THEN 0.0 ELSE (CAST(ratings_count AS DOUBLE) - r0) / (CAST(r1 AS DOUBLE) - r0) END
      AS norm_ratings_count,
    CASE WHEN t1 = t0 THEN 0.0 ELSE (CAST(text_reviews_count AS DOUBLE) - t0) / (CAST(t1 AS DOUBLE) - t0) END
      AS norm_text_reviews_count,
    CASE WHEN c1 = c0 THEN 0.0 ELSE (CAST(review_count AS DOUBLE) - c0) / (CAST(c1 AS DOUBLE) - c0) END
      AS norm_review_count
  FROM per_book p, bounds
),
scored AS (
  SELECT *, round(CAST(0.4 AS DOUBLE) * average_rating + CAST(0.25 AS DOUBLE) * norm_ratings_count
                  + CAST(0.2 AS DOUBLE) * norm_text_reviews_count
                  + CAST(0.15 AS DOUBLE) * norm_review_count, 4) AS weighted_rateability_score
  FROM normed
)
SELECT * FROM scored"""

TOP_RATEABLE_BOOKS_SQL = RATEABILITY_SCORES_SQL + " ORDER BY weighted_rateability_score DESC, book_id LIMIT 10"

BOOK_POPULARITY_SCORE_SQL = RATEABILITY_SCORES_SQL.replace(
    "SELECT * FROM scored",
    """SELECT book_id, book_title, review_count,
       round((CAST(0.25 AS DOUBLE) * norm_ratings_count + CAST(0.2 AS DOUBLE) * norm_text_reviews_count
              + CAST(0.15 AS DOUBLE) * norm_review_count) / CAST(0.6 AS DOUBLE), 4) AS popularity_score
FROM scored""",
)

USER_REVIEW_STATS_SQL = BASE + f"""
SELECT user_id, count(*) AS total_reviews, {_round2_mean('sum(rating)', 'count(*)')} AS average_rating
FROM analytic_reviews GROUP BY user_id"""

MOST_ACTIVE_USERS_SQL = USER_REVIEW_STATS_SQL + " ORDER BY total_reviews DESC, user_id LIMIT 10"

RATING_DISTRIBUTION_SQL = BASE + """
SELECT rating, count(*) AS review_count FROM analytic_reviews GROUP BY rating ORDER BY rating"""

BOOKS_BY_YEAR_SQL = BASE + """
SELECT publication_year, count(*) AS book_count FROM analytic_books
WHERE publication_year BETWEEN 1800 AND 2025 GROUP BY publication_year ORDER BY publication_year"""

AUTHOR_REVIEW_STATS_SQL = BASE + """,
links AS (
  SELECT DISTINCT book_id, a.author_id AS author_id
  FROM (SELECT book_id, unnest(authors) AS a FROM books_raw) WHERE a.author_id IS NOT NULL
)
SELECT l.author_id, count(DISTINCT e.book_id) AS book_count, count(*) AS review_count,
       avg(e.rating) AS average_rating
FROM enriched e JOIN links l ON e.book_id = l.book_id GROUP BY l.author_id"""

GENRE_REVIEW_STATS_SQL = BASE + """,
links AS (
  SELECT DISTINCT book_id, genre FROM (SELECT book_id, unnest(genres) AS genre FROM books_raw)
  WHERE genre IS NOT NULL
)
SELECT l.genre, count(DISTINCT e.book_id) AS book_count, count(*) AS review_count,
       avg(e.rating) AS average_rating
FROM enriched e JOIN links l ON e.book_id = l.book_id GROUP BY l.genre"""

CATALOGUE_VS_READER_RATING_SQL = BASE + """
SELECT book_id, average_rating, avg(rating) AS reader_mean, count(*) AS review_count,
       avg(rating) - average_rating AS rating_gap
FROM enriched GROUP BY book_id, average_rating"""

RATING_BY_LENGTH_CATEGORY_SQL = BASE + """
SELECT review_length_category, rating, count(*) AS review_count
FROM review_lengths GROUP BY review_length_category, rating"""

YEARLY_REVIEW_LENGTH_SQL = BASE + """
SELECT publication_year, count(*) AS review_count, avg(review_length) AS avg_review_length,
       max(review_length) AS max_review_length
FROM review_lengths WHERE publication_year BETWEEN 1800 AND 2025 GROUP BY publication_year"""

ORPHAN_REVIEWS_SQL = BASE + """
SELECT book_id, count(*) AS review_count, count(DISTINCT user_id) AS reader_count
FROM analytic_reviews r WHERE NOT EXISTS (SELECT 1 FROM analytic_books b WHERE b.book_id = r.book_id)
GROUP BY book_id"""

_MONTH = f"""coalesce(
  CASE WHEN regexp_matches(date_added, {_LONG_DATE})
            AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                              regexp_extract(date_added, {_LONG_DATE}, 1)) IS NOT NULL
       THEN regexp_extract(date_added, {_LONG_DATE}, 2) || '-' || lpad(CAST(list_position(
              ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
              regexp_extract(date_added, {_LONG_DATE}, 1)) AS VARCHAR), 2, '0') END,
  CASE WHEN regexp_matches(date_added, {_ISO_DATE})
       THEN regexp_extract(date_added, {_ISO_DATE}, 1) || '-' || regexp_extract(date_added, {_ISO_DATE}, 2) END)"""

REVIEWS_BY_MONTH_SQL = BASE + f""",
months AS (SELECT {_MONTH} AS month, rating FROM analytic_reviews)
SELECT month, count(*) AS review_count, avg(rating) AS average_rating
FROM months WHERE month IS NOT NULL GROUP BY month"""

REVIEWS_PER_USER_DISTRIBUTION_SQL = BASE + """,
per_user AS (SELECT user_id, count(*) AS n FROM analytic_reviews GROUP BY user_id)
SELECT n AS reviews_per_user, count(*) AS user_count FROM per_user GROUP BY n"""

REVIEW_LENGTH_QUANTILES_SQL = BASE + """,
ranked AS (SELECT review_length, row_number() OVER (ORDER BY review_length) AS r FROM review_lengths),
total AS (SELECT count(*) AS n FROM review_lengths),
ps AS (SELECT unnest([0.25, 0.5, 0.75, 0.9, 0.99]) AS p)
SELECT CAST(p AS DOUBLE) AS percentile, review_length
FROM ps, total, ranked WHERE total.n > 0 AND ranked.r = CAST(ceil(p * total.n) AS BIGINT)
ORDER BY percentile"""



def _draw(salt: str) -> str:
    """The partition-independent draw of a rating row for ``salt`` and seed 42."""
    return (
        f"(CAST(('0x' || substr(md5('{salt}:42:' || user_id || ':' || book_id), 1, 8)) AS BIGINT)"
        " / CAST(4294967296 AS DOUBLE))"
    )


TRAINING_CTES = BASE + """,
prepared AS (
  SELECT user_id, book_id, CAST(rating AS FLOAT) AS rating FROM clean_reviews
  WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5
),
user_dictionary AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY n DESC, user_id) - 1 AS INTEGER) AS user_index
  FROM (SELECT user_id, count(*) AS n FROM prepared GROUP BY user_id)
),
book_dictionary AS (
  SELECT book_id, CAST(row_number() OVER (ORDER BY n DESC, book_id) - 1 AS INTEGER) AS book_index
  FROM (SELECT book_id, count(*) AS n FROM prepared GROUP BY book_id)
),
indexed AS (
  SELECT p.user_id, p.book_id, u.user_index, b.book_index, p.rating
  FROM prepared p JOIN user_dictionary u ON p.user_id = u.user_id JOIN book_dictionary b ON p.book_id = b.book_id
)"""

PREPARE_RATINGS_SQL = TRAINING_CTES + "\nSELECT * FROM prepared"
SAMPLE_RATINGS_SQL = TRAINING_CTES + f"\nSELECT * FROM prepared WHERE {_draw('sample')} < 0.1"
INDEX_IDS_SQL = TRAINING_CTES + "\nSELECT * FROM indexed"
SPLIT_RATINGS_SQL = TRAINING_CTES + f"""
SELECT *, CASE WHEN {_draw('split')} < 0.8 THEN 'train' ELSE 'test' END AS split FROM indexed"""
ITEM_INDEX_MAP_SQL = TRAINING_CTES + """
SELECT d.book_id, d.book_index, b.title, b.average_rating, b.ratings_count, b.publication_year
FROM book_dictionary d LEFT JOIN analytic_books b ON d.book_id = b.book_id"""
RECOMMENDATION_USERS_SQL = TRAINING_CTES + """
SELECT user_index, user_id FROM user_dictionary WHERE user_index < 100"""


COLD_START_CTES = """
WITH
parsed AS (SELECT book_index, TRY_CAST(features AS FLOAT[]) AS features FROM served_factors),
usable AS (
  SELECT * FROM parsed WHERE features IS NOT NULL AND len(features) = 20 AND list_count(features) = 20
),
title_dictionary AS (
  SELECT title, arg_min(book_id, book_index) AS book_id, min(book_index) AS book_index
  FROM served_book_map WHERE title IS NOT NULL GROUP BY title
),
resolved AS (
  SELECT p.profile_id, p.title, p.rating, t.book_id, t.book_index
  FROM new_user_picks p JOIN title_dictionary t ON p.title = t.title
  WHERE p.rating IS NOT NULL
),
with_factors AS (
  SELECT r.profile_id, r.rating, f.features FROM resolved r JOIN usable f ON r.book_index = f.book_index
),
components AS (
  SELECT profile_id, k, sum(rating * CAST(features[k] AS DOUBLE)) AS s
  FROM with_factors, range(1, 21) t(k) GROUP BY profile_id, k
),
weights AS (SELECT profile_id, sum(rating) AS w FROM with_factors GROUP BY profile_id),
vectors AS (
  SELECT c.profile_id, list(c.s / greatest(w.w, 1.0) ORDER BY c.k) AS features
  FROM components c JOIN weights w ON c.profile_id = w.profile_id GROUP BY c.profile_id
),
scored AS (
  SELECT v.profile_id, f.book_index,
         list_dot_product(v.features, CAST(f.features AS DOUBLE[])) AS score
  FROM vectors v, usable f
),
map_per_index AS (
  SELECT book_index, book_id, title, average_rating, ratings_count, publication_year FROM (
    SELECT *, row_number() OVER (PARTITION BY book_index ORDER BY title ASC NULLS LAST,
      book_id ASC NULLS FIRST, average_rating ASC NULLS FIRST, ratings_count ASC NULLS FIRST,
      publication_year ASC NULLS FIRST) AS rn
    FROM served_book_map) WHERE rn = 1
),
kept AS (
  SELECT s.profile_id, m.book_id, m.title, s.score, m.average_rating, m.ratings_count,
         m.publication_year, s.book_index
  FROM scored s JOIN map_per_index m ON s.book_index = m.book_index
  WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.profile_id = s.profile_id AND r.book_id = m.book_id)
),
excluded AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id, book_id ORDER BY score DESC, book_index) AS rn
    FROM kept) WHERE rn = 1
)"""

LOAD_SERVING_TABLES_SQL = COLD_START_CTES + "\nSELECT book_index, features FROM parsed"
RESOLVE_TITLES_SQL = COLD_START_CTES + "\nSELECT * FROM resolved"
PROFILE_VECTORS_SQL = COLD_START_CTES + "\nSELECT * FROM vectors"
SCORE_ITEMS_SQL = COLD_START_CTES + "\nSELECT * FROM scored"
EXCLUDE_RATED_SQL = COLD_START_CTES + """
SELECT profile_id, book_id, title, score, average_rating, ratings_count, publication_year FROM excluded"""
NEW_USER_RECOMMENDATIONS_SQL = COLD_START_CTES + """
SELECT profile_id, CAST(rank AS INTEGER) AS rank, book_id, title, score, average_rating, ratings_count,
       publication_year
FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, book_id) AS rank FROM excluded)
WHERE rank <= 10"""
PICKABLE_TITLES_SQL = """
SELECT DISTINCT title FROM served_book_map WHERE title IS NOT NULL ORDER BY title"""

STAGE_COUNTS_SQL = TRAINING_CTES + f"""
SELECT 'raw_books' AS stage, count(*) AS row_count FROM books_raw
UNION ALL SELECT 'clean_books', count(*) FROM clean_books
UNION ALL SELECT 'analytic_books', count(*) FROM analytic_books
UNION ALL SELECT 'raw_reviews', count(*) FROM reviews_raw
UNION ALL SELECT 'clean_reviews', count(*) FROM clean_reviews
UNION ALL SELECT 'analytic_reviews', count(*) FROM analytic_reviews
UNION ALL SELECT 'enriched_reviews', count(*) FROM enriched
UNION ALL SELECT 'prepared_ratings', count(*) FROM prepared
UNION ALL SELECT 'sampled_ratings', count(*) FROM prepared WHERE {_draw('sample')} < 0.1"""

CSV_ROUND_TRIP_REVIEWS_SQL = CLEAN_REVIEWS_SQL
STREAMING_CLEAN_REVIEWS_SQL = DEDUP_REVIEWS_SQL
STREAMING_BOOK_REVIEW_COUNTS_SQL = BOOK_REVIEW_STATS_SQL.replace(
    "SELECT * FROM stats", "SELECT book_id, review_count, avg_user_rating FROM stats"
)
STREAMING_MONTHLY_REVIEWS_SQL = REVIEWS_BY_MONTH_SQL
UPSERT_CLEAN_BOOKS_SQL = DEDUP_BOOKS_SQL
READ_RESULT_FOLDER_SQL = REVIEW_COUNT_VS_RATING_SQL
READ_BOOKS_JSON_SQL = "SELECT * FROM books_raw"

TOP_BOOKS_PER_GENRE_SQL = BASE + """,
per_book AS (SELECT book_id, book_title, count(*) AS review_count FROM enriched GROUP BY book_id, book_title),
links AS (
  SELECT DISTINCT book_id, genre FROM (SELECT book_id, unnest(genres) AS genre FROM books_raw)
  WHERE genre IS NOT NULL
),
ranked AS (
  SELECT l.genre, p.book_id, p.book_title, p.review_count,
         row_number() OVER (PARTITION BY l.genre ORDER BY p.review_count DESC, p.book_id) AS rank
  FROM per_book p JOIN links l ON p.book_id = l.book_id
)
SELECT genre, CAST(rank AS INTEGER) AS rank, book_id, book_title, review_count FROM ranked WHERE rank <= 5"""


def _count_of(name: str, statement: str) -> str:
    return f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({statement})"


# Row counts of the seven report tables the reporting stage writes.
ANALYTICS_REPORTS_SQL = "\nUNION ALL\n".join(
    _count_of(name, statement)
    for name, statement in [
        ("top_reviewed_books", TOP_REVIEWED_BOOKS_SQL),
        ("review_length_summary", REVIEW_LENGTH_SUMMARY_SQL),
        ("review_length_categories", REVIEW_LENGTH_CATEGORIES_SQL),
        ("review_count_vs_rating", REVIEW_COUNT_VS_RATING_SQL),
        ("most_active_users", MOST_ACTIVE_USERS_SQL),
        ("publication_year_trends", PUBLICATION_YEAR_TRENDS_SQL),
        ("top_rateable_books", TOP_RATEABLE_BOOKS_SQL),
    ]
)

READER_RATING_BIAS_SQL = BASE + """
SELECT user_id, count(*) AS review_count, avg(rating) AS reader_mean, avg(average_rating) AS catalogue_mean,
       avg(rating) - avg(average_rating) AS rating_bias
FROM enriched GROUP BY user_id"""

SUGGEST_TITLES_SQL = r"""
WITH served AS (SELECT DISTINCT title FROM served_book_map WHERE title IS NOT NULL),
typed AS (SELECT DISTINCT title FROM new_user_picks WHERE title IS NOT NULL AND title NOT IN (SELECT title FROM served)),
both_sides AS (SELECT 'typed' AS side, title FROM typed UNION ALL SELECT 'served', title FROM served),
words AS (SELECT side, title, trim(regexp_replace(lower(title), '[^\p{L}\p{M}\p{N}]+', ' ', 'g'), ' ') AS w FROM both_sides),
parts AS (SELECT DISTINCT side, title, substr(' ' || w || ' ', CAST(i AS BIGINT), 3) AS part
          FROM (SELECT side, title, w, unnest(range(1, length(w) + 1)) AS i FROM words WHERE w <> '')),
sizes AS (SELECT side, title, count(*) AS n FROM parts GROUP BY side, title),
shared AS (SELECT a.title AS typed_title, b.title AS suggested_title, count(*) AS n
           FROM parts a JOIN parts b ON a.part = b.part AND a.side = 'typed' AND b.side = 'served' GROUP BY a.title, b.title),
compared AS (SELECT typed_title, suggested_title, CAST(s.n AS DOUBLE) / (a.n + b.n - s.n) AS similarity
             FROM shared s JOIN sizes a ON a.title = typed_title AND a.side = 'typed' JOIN sizes b ON b.title = suggested_title AND b.side = 'served'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY typed_title ORDER BY similarity DESC, suggested_title) AS rank
           FROM compared WHERE similarity >= 0.3)
SELECT typed_title, CAST(rank AS INTEGER) AS rank, suggested_title, similarity FROM ranked WHERE rank <= 5"""

QUARANTINE_REJECTED_RECORDS_SQL = """
SELECT * FROM (
  SELECT 'books_raw' AS source, book_id AS record_id,
         CASE WHEN trim(coalesce(book_id, ''), ' ') = '' THEN 'blank book_id'
              WHEN trim(coalesce(title, ''), ' ') = '' THEN 'blank title' END AS reason
  FROM books_raw
  UNION ALL
  SELECT 'reviews_raw', review_id,
         CASE WHEN trim(coalesce(user_id, ''), ' ') = '' THEN 'blank user_id'
              WHEN trim(coalesce(book_id, ''), ' ') = '' THEN 'blank book_id'
              WHEN rating IS NULL THEN 'no rating'
              WHEN rating < 1 OR rating > 5 THEN 'rating out of range' END
  FROM reviews_raw)
WHERE reason IS NOT NULL"""

READER_RETENTION_SQL = BASE + f""",
months AS (SELECT DISTINCT user_id, {_MONTH} AS month FROM analytic_reviews),
active AS (SELECT user_id, month, CAST(left(month, 4) AS INTEGER) * 12 + CAST(right(month, 2) AS INTEGER) AS n FROM months WHERE month IS NOT NULL),
began AS (SELECT user_id, min(month) AS first_month, min(n) AS first_n FROM active GROUP BY user_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM began GROUP BY first_month),
counts AS (SELECT first_month, CAST(n - first_n AS INTEGER) AS months_since, count(*) AS active_readers
           FROM active JOIN began USING (user_id) GROUP BY first_month, n - first_n)
SELECT first_month, months_since, cohort_size, active_readers, CAST(active_readers AS DOUBLE) / cohort_size AS retention
FROM counts JOIN sizes USING (first_month)"""

NEXT_IN_SERIES_SQL = BASE + r""",
parts AS (SELECT book_id, title, trim(lower(regexp_extract(title, '(?s)^.*\(([^()]*), #([0-9]{1,4})\)', 1)), ' ') AS series,
                 regexp_extract(title, '(?s)^.*\(([^()]*), #([0-9]{1,4})\)', 2) AS n FROM analytic_books),
volumes AS (SELECT book_id, title, series, CAST(n AS INTEGER) AS volume FROM parts WHERE series <> '' AND n <> ''),
last_read AS (SELECT user_id, series, max(volume) AS last_volume FROM analytic_reviews JOIN volumes USING (book_id) GROUP BY user_id, series),
following AS (SELECT l.user_id, l.series, l.last_volume, min(v.volume) AS next_volume
              FROM last_read l JOIN volumes v ON v.series = l.series AND v.volume > l.last_volume GROUP BY l.user_id, l.series, l.last_volume),
review_counts AS (SELECT book_id, count(*) AS n FROM analytic_reviews GROUP BY book_id),
ranked AS (SELECT series, volume, v.book_id, title, row_number() OVER (PARTITION BY series, volume ORDER BY coalesce(n, 0) DESC, v.book_id) AS place
           FROM volumes v LEFT JOIN review_counts c ON v.book_id = c.book_id)
SELECT f.user_id, f.series, f.last_volume, f.next_volume, r.book_id AS next_book_id, r.title AS next_title
FROM following f JOIN ranked r ON r.series = f.series AND r.volume = f.next_volume AND r.place = 1"""

MERGE_EDITIONS_SQL = BASE.replace("WITH ", "WITH RECURSIVE ", 1) + r""",
named AS (SELECT book_id, trim(regexp_replace(lower(title), '[^\p{L}\p{M}\p{N}]+', ' ', 'g'), ' ') AS name FROM analytic_books),
credits AS (SELECT DISTINCT book_id, a.author_id AS author_id FROM (SELECT book_id, unnest(authors) AS a FROM books_raw) WHERE a.author_id IS NOT NULL),
credited AS (SELECT book_id, name, author_id FROM named JOIN credits USING (book_id) WHERE name <> ''),
pairs AS (SELECT DISTINCT a.book_id AS a, b.book_id AS b FROM credited a JOIN credited b USING (name, author_id)),
linked AS (SELECT book_id AS a, book_id AS b FROM analytic_books UNION SELECT l.a, p.b FROM linked l JOIN pairs p ON l.b = p.a),
editions AS (SELECT a AS book_id, min(b) AS work_id FROM linked GROUP BY a),
works AS (SELECT work_id, count(DISTINCT e.book_id) AS edition_count, count(r.book_id) AS review_count, avg(r.rating) AS average_rating
          FROM editions e LEFT JOIN analytic_reviews r ON e.book_id = r.book_id GROUP BY work_id)
SELECT book_id, work_id, edition_count, review_count, average_rating FROM editions JOIN works USING (work_id)"""
