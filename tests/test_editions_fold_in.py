"""Editions joined by chains, and lists for readers the model does not know."""

import collections
import itertools

import numpy as np
import pytest

from ratinglab.operators import editions, fold_in
from ratinglab.plans import queries as q

from .test_similar import plain_vectors


def test_editions_are_linked_by_title_and_author(spark):
    books = [("b1", "The Sea!"), ("b2", " the  sea"), ("b3", "THE SEA"), ("b4", "The Sea"), ("b5", "The Sea 2"), ("b6", "..."), ("b7", "?"), ("b8", "Sea")]
    # b1 and b3 have no author in common, but b2 has one with each; b4 has none of theirs.
    credited = [("b1", "x"), ("b2", "x"), ("b2", "y"), ("b3", "y"), ("b4", "z"), ("b5", "x"), ("b6", "x"), ("b7", "x")]
    reviews = [("b1", 5), ("b3", 2), ("b3", 2), ("b5", 4), ("gone", 1)]
    found = editions.merge_editions(
        spark.createDataFrame(books, "book_id string, title string"), spark.createDataFrame(credited, "book_id string, author_id string"),
        spark.createDataFrame(reviews, "book_id string, rating int"),
    )
    alone = [(b, b, 1, 0, None) for b in ("b4", "b6", "b7", "b8")]
    assert sorted(map(tuple, found.collect())) == sorted([*[(b, "b1", 3, 3, 3.0) for b in ("b1", "b2", "b3")], ("b5", "b5", 1, 1, 4.0), *alone])


def best_vector(products, target):
    """The best non-negative vector, found by trying every set of entries that may differ from zero."""
    best, least = np.zeros(len(target)), 0.0
    for size in range(1, len(target) + 1):
        for chosen in map(list, itertools.combinations(range(len(target)), size)):
            x = np.zeros(len(target))
            x[chosen] = np.linalg.solve(products[np.ix_(chosen, chosen)], target[chosen])
            if (x >= 0).all() and (value := x @ products @ x / 2 - target @ x) < least:
                best, least = x, value
    return best


def test_taste_vectors_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)
    books = rng.normal(0.3, 1, (40, 7, 4))
    products = books.transpose(0, 2, 1) @ books + 0.7 * np.eye(4)
    targets = np.einsum("rbi,rb->ri", books, rng.integers(1, 6, (40, 7)).astype(float))
    expected = np.array([best_vector(a, b) for a, b in zip(products, targets, strict=True)])
    assert (expected == 0).any() and fold_in.nonnegative_solutions(products, targets) == pytest.approx(expected, abs=1e-8)


def test_readers_outside_the_sample_get_lists(spark, small_tables):
    found = collections.defaultdict(list)
    for r in q.recommend_untrained_readers(spark, small_tables).orderBy("user_id", "rank").collect():
        found[r.user_id].append(r)
    bundle = q._bundle(spark, small_tables)
    vectors = {r.id: np.array(r.features, float) for r in bundle.model.itemFactors.collect()}
    books = {r.book_id: r.book_index for r in bundle.book_dictionary.collect() if r.book_index in vectors}
    trained = {r.id for r in bundle.model.userFactors.collect()}
    known = {r.user_id for r in bundle.user_dictionary.collect() if r.user_index in trained}
    rated = collections.defaultdict(list)
    for r in q.prepare_ratings(spark, small_tables).collect():
        if r.user_id not in known and r.book_id in books:
            rated[r.user_id].append((books[r.book_id], r.rating))
    assert found.keys() == rated.keys() and found
    for reader in sorted(rated)[:200]:
        own = np.array([vectors[b] for b, _ in rated[reader]])
        products, target = own.T @ own + 0.1 * len(own) * np.eye(own.shape[1]), own.T @ [stars for _, stars in rated[reader]]
        x, step = np.zeros(len(target)), 1 / np.linalg.eigvalsh(products)[-1]
        for _ in range(5_000):
            x = np.maximum(0, x - step * (products @ x - target))
        scores = sorted((-(vectors[b] @ x) for b in vectors.keys() - {b for b, _ in rated[reader]}))[:10]
        assert [r["rank"] for r in found[reader]] == list(range(1, len(scores) + 1))
        assert [-r.predicted_rating for r in found[reader]] == pytest.approx(scores, rel=1e-3)
        assert not {r.book_index for r in found[reader]} & {b for b, _ in rated[reader]}
        assert all(books[r.book_id] == r.book_index for r in found[reader])


def test_unrated_books_follow_from_their_neighbours(spark, small_tables):
    lists = q.recommend_unrated_books(spark, small_tables)
    found = collections.defaultdict(list)
    for r in lists.orderBy("user_index", "rank").collect():
        found[r.user_index].append(r)
    bundle = q._bundle(spark, small_tables)
    factors = {r.id: np.array(r.features, float) for r in bundle.model.itemFactors.collect()}
    trained = {r.book_id: factors[r.book_index] for r in bundle.book_dictionary.collect() if r.book_index in factors}
    rated = {r.book_id for r in q.prepare_ratings(spark, small_tables).select("book_id").distinct().collect()}
    texts = {r.book_id: r.description_clean for r in q.dedup_books(spark, small_tables).collect()}
    words = plain_vectors(texts)
    estimated = {}
    for book in words.keys() - rated:
        close = [(-round(sum(x * words[other].get(w, 0) for w, x in words[book].items()), 9), other) for other in trained.keys() & words.keys()]
        close = sorted(c for c in close if c[0] < 0)[:10]
        if close:
            estimated[book] = np.average([trained[other] for _, other in close], axis=0, weights=[-s for s, _ in close])
    users = {r.id: np.array(r.features, float) for r in bundle.model.userFactors.collect()}
    assert estimated and found.keys() == users.keys()
    for user, mine in found.items():
        scores = sorted((users[user] @ v for v in estimated.values()), reverse=True)[:10]
        assert [r["rank"] for r in mine] == list(range(1, len(scores) + 1)) and len({r.book_id for r in mine}) == len(mine)
        assert [r.predicted_rating for r in mine] == pytest.approx(scores, abs=1e-5)
        assert [users[user] @ estimated[r.book_id] for r in mine] == pytest.approx(scores, abs=1e-5)


def test_a_solution_does_not_depend_on_slower_ones_beside_it():
    draw = np.random.default_rng(3)
    rows = draw.random((40, 8, 5))
    products = np.einsum("nrj,nrk->njk", rows, rows) + 0.5 * np.eye(5)
    products[::10] = 0.99 + 0.01 * np.eye(5)  # these take far more steps
    targets = draw.random((40, 5)) * 4
    targets[::10] = 4000
    quick = np.arange(40) % 10 != 0
    together = fold_in.nonnegative_solutions(products, targets, 1e-3)
    assert (together[quick] == fold_in.nonnegative_solutions(products[quick], targets[quick], 1e-3)).all()
    together = fold_in.nonnegative_solutions(products, targets)
    slope = np.einsum("njk,nk->nj", products, together) - targets
    assert (np.abs(np.minimum(together, slope)) < 1e-5).all()
