"""Quality of recommended lists and the choice of model settings."""

import collections
import math

import numpy as np
import pytest

from ratinglab.operators import training
from ratinglab.plans import queries as q
from ratinglab.plans import training as plans


def plain_quality(lists, relevant):
    """Mean precision, recall and discounted gain of ``{reader: list}``."""
    rows = []
    for reader, wanted in relevant.items():
        hits = [rank for rank, book in enumerate(lists[reader], 1) if book in wanted]
        ideal = sum(1 / math.log2(r + 1) for r in range(1, min(10, len(wanted)) + 1))
        rows.append((len(hits) / 10, len(hits) / len(wanted), sum(1 / math.log2(r + 1) for r in hits) / ideal))
    return np.mean(rows, axis=0)


def test_top_n_quality_equals_a_plain_recount(spark, small_tables, monkeypatch):
    fitted = []
    train_als = training.train_als
    monkeypatch.setattr(training, "train_als", lambda *a, **k: fitted.append(train_als(*a, **k)) or fitted[-1])
    found = {r.method: r for r in q.evaluate_top_n(spark, small_tables).collect()}
    own, relevant, counts = collections.defaultdict(set), collections.defaultdict(set), collections.Counter()
    for r in q.split_ratings(spark, small_tables).collect():
        if r.split == "train":
            own[r.user_index].add(r.book_index)
            counts[r.book_index] += 1
        elif r.rating >= 4:
            relevant[r.user_index].add(r.book_index)
    relevant = {u: books for u, books in relevant.items() if u in own}
    popular = sorted(counts, key=lambda b: (-counts[b], b))
    users = {r.id: np.array(r.features, float) for r in fitted[0].userFactors.collect()}
    books = {r.id: np.array(r.features, float) for r in fitted[0].itemFactors.collect()}
    lists = {
        "popular": {u: [b for b in popular if b not in own[u]][:10] for u in relevant},
        "model": {u: sorted((b for b in books if b not in own[u]), key=lambda b: (-(users[u] @ books[b]), b))[:10] for u in relevant},
    }
    for method, row in found.items():
        assert row.readers == len(relevant) > 0
        assert list(row)[2:] == pytest.approx(plain_quality(lists[method], relevant), abs=1e-9)


def test_settings_are_chosen_without_the_test_rows(spark, small_tables):
    split = q.split_ratings(spark, small_tables)
    changed = split.selectExpr("user_id", "book_id", "user_index", "book_index", "cast(if(split = 'test', 6 - rating, rating) as float) rating", "split")
    out = lambda name: f"{spark.conf.get('spark.checkpoint.dir')}/{name}"
    one, other = (plans.tune_recommender(spark, rows, out(name), ranks=(3, 5), penalties=(0.1, 0.2)).collect() for rows, name in ((split, "as-is"), (changed, "turned")))
    assert len(one) == 4 and sum(r.chosen for r in one) == 1 and len({r.scored_pairs for r in one}) == 1
    assert [(r.rank, r.reg_param, r.chosen) for r in one] == [(r.rank, r.reg_param, r.chosen) for r in other]
    assert [r.validation_rmse for r in one] == pytest.approx([r.validation_rmse for r in other], rel=1e-4)
    best = next(r for r in one if r.chosen)
    assert best.validation_rmse == min(r.validation_rmse for r in one)
    assert best.test_rmse != pytest.approx(next(r.test_rmse for r in other if r.chosen), rel=1e-3)
    assert all(r.test_rmse is None for r in one if not r.chosen)


def test_predictions_with_one_dominant_book(spark):
    rows = [(u, 0 if u % 3 else u % 17, float(1 + (u * 7) % 5)) for u in range(200)] + [(u, 1 + u % 16, 3.0) for u in range(200)]
    pairs = spark.createDataFrame(rows, "user_index int, book_index int, rating float")
    model = training.train_als(pairs, rank=4, max_iter=3)
    users, books = ({r.id: np.array(r.features, float) for r in t.collect()} for t in (model.userFactors, model.itemFactors))
    asked = pairs.union(spark.createDataFrame([(9999, 0, 1.0), (0, 9999, 1.0)], pairs.schema))
    found = training.predict_ratings(model, asked).collect()
    assert len(found) == len(rows)
    assert all(abs(r.prediction - users[r.user_index] @ books[r.book_index]) < 1e-5 for r in found)


def test_coverage_equals_a_recount_from_the_lists(spark, small_tables):
    row = q.recommendation_coverage(spark, small_tables).first()
    listed = {r.book_id for r in q.all_user_recommendations(spark, small_tables).collect()}
    books = {r.book_id for r in q.dedup_books(spark, small_tables).collect()}
    assert (row.catalogue_books, row.recommended_books) == (len(books), len(books & listed))
    assert row.coverage == len(books & listed) / len(books)


def test_lists_of_single_readers_come_from_the_batch(spark, small_tables):
    lists = q.batch_recommendations(spark, small_tables).collect()
    readers = sorted({r.user_id for r in lists})
    assert [r.user_id for r in q.recommended_readers(spark, small_tables).collect()] == readers
    mine = q.recommendations_for_user(spark, small_tables, readers[0]).collect()
    assert sorted(r.title or "" for r in mine) == sorted(r.title or "" for r in lists if r.user_id == readers[0])
    counted = {r.book_id: r.reader_count for r in q.book_recommendation_counts(spark, small_tables).collect()}
    assert counted == collections.Counter(r.book_id for r in q.all_user_recommendations(spark, small_tables).collect())
