"""Every job with a SQL statement of its result returns the same rows as DuckDB."""

import os

import duckdb
import pytest

from ratinglab.plans import expected_sql as sql
from ratinglab.plans import queries as q

TABLES = ["books_raw", "reviews_raw", "served_book_map", "served_factors", "new_user_picks"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


def test_top_k_reports_are_ordered(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = q.top_reviewed_books(spark, path).collect()
    keys = [(-r.review_count, r.book_id) for r in rows]
    assert keys == sorted(keys) and len(rows) == 10
    users = q.most_active_users(spark, path).collect()
    assert [(-r.total_reviews, r.user_id) for r in users] == sorted((-r.total_reviews, r.user_id) for r in users)


def test_reader_rating_bias_matches_sql_within_rounding(spark, folder):
    # Means of the same values summed in another order differ in the last bits, and a gap
    # of two equal means can come out as a tiny non-zero number, so compare absolutely.
    path, con = folder
    got = {r.user_id: r for r in q.reader_rating_bias(spark, path).collect()}
    want = con.sql(sql.READER_RATING_BIAS_SQL).df()
    assert len(got) == len(want)
    for row in want.itertuples(index=False):
        mine = got[row.user_id]
        assert mine.review_count == row.review_count
        for name in ("reader_mean", "catalogue_mean", "rating_bias"):
            a, b = getattr(mine, name), getattr(row, name)
            if b is None or b != b:
                assert a is None
            else:
                assert abs(a - b) <= 1e-9
