"""Similar descriptions, similar books and title suggestions against complete comparisons."""

import collections
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from ratinglab.operators import recommend, title_search
from ratinglab.plans import queries as q


def plain_vectors(texts):
    """Unit vectors of weighted words per id, in memory."""
    counts = {i: collections.Counter(w for w in (t or "").split(" ") if w) for i, t in texts.items()}
    counts = {i: c for i, c in counts.items() if c}
    books = collections.Counter(w for c in counts.values() for w in c)
    vectors = {i: {w: n * math.log(len(counts) / books[w]) for w, n in c.items()} for i, c in counts.items()}
    lengths = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in vectors.items()}
    return {i: {w: x / lengths[i] for w, x in v.items() if x} for i, v in vectors.items() if lengths[i]}


def check_lists(found, vectors, k=10):
    """Every list is as good as the exact one, and every similarity right."""
    lists = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: (r[0], r[1])):
        lists[r[0]].append(r)
    expected = 0
    for one, mine in vectors.items():
        exact = sorted((sum(x * other.get(w, 0) for w, x in mine.items()) for i, other in vectors.items() if i != one), reverse=True)
        exact = [s for s in exact if s > 1e-9][:k]
        expected += len(exact)
        assert np.allclose([r[3] for r in lists[one]], exact, atol=1e-6) and [r[1] for r in lists[one]] == list(range(1, len(exact) + 1))
        for _, _, other, similarity in lists[one]:
            assert other != one and abs(similarity - sum(x * vectors[other].get(w, 0) for w, x in mine.items())) < 1e-6
        assert len({r[2] for r in lists[one]}) == len(exact)
    assert len(found) == expected


def test_title_suggestions_equal_a_complete_comparison(spark):
    pick = random.Random(8)
    name = lambda: " ".join("".join(pick.choices("abcé", k=pick.randint(1, 5))) for _ in range(pick.randint(1, 4)))
    served = [name() for _ in range(300)] + ["The", "THE!", "!!", "", None, "Žluťoučký kůň", "😀 smile", "long " * 400]
    typed = [t.upper() + "?" for t in served[:80] if t] + [name() for _ in range(60)] + ["the ", "?", None, served[5], "smile😀", "long " * 390, "zluty kun"]

    def parts(title):
        kept = "".join(c if c.isalnum() else " " for c in title.lower()).split()
        text = f" {' '.join(kept)} "
        return {text[i : i + 3] for i in range(len(text) - 2)} if kept else set()

    listed = {t: parts(t) for t in served if t is not None}
    expected = set()
    for title in {t for t in typed if t is not None and t not in listed}:
        mine = parts(title)
        close = [(-len(mine & p) / len(mine | p), t) for t, p in listed.items() if mine and p]
        expected |= {(title, rank, t, -s) for rank, (s, t) in enumerate(sorted(c for c in close if -c[0] >= 0.3)[:5], 1)}
    table = lambda titles: spark.createDataFrame([(t, 1) for t in titles], "title string, part int")
    found = [tuple(r) for r in title_search.suggest_titles(table(typed), table(served)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def plain_similar(vectors, k=10):
    """Top ``k`` by cosine rounded to six decimals, ties by index, over ``{index: vector}``."""
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()}
    ids = sorted(unit)
    scores = np.floor(np.stack([unit[i] for i in ids]) @ np.stack([unit[i] for i in ids]).T * 1e6 + 0.5) / 1e6
    return {one: sorted((-scores[a, b], other) for b, other in enumerate(ids) if b != a)[:k] for a, one in enumerate(ids)}


def test_similar_books_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(recommend.score_blocks, "__defaults__", (None, 20, 30, (), False, None))
    pick = random.Random(1)
    vectors = {i: [float(pick.randint(0, 1)) for _ in range(4)] for i in range(5, 150)}
    rows = [(i, [x * 2.0 ** (i % 5) for x in v]) for i, v in vectors.items()]
    rows += [(900, [1.0] * 4), (1, [float("nan"), 1.0, 1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [1.0, None, 1.0, 1.0])]
    book_map = [(i, f"b{i % 50}", None if i % 3 else f"t{i}") for i in [*range(150), *range(20)]] + [(6, "a", "a")]
    found = recommend.similar_books(
        spark.createDataFrame(rows, "book_index long, features array<double>"), spark.createDataFrame(book_map, "book_index long, book_id string, title string"), dim=4
    ).collect()
    expected = plain_similar({i: v for i, v in vectors.items() if any(v)})
    lists = collections.defaultdict(list)
    for r in sorted(found):
        lists[r.book_index].append((-r.similarity, r.similar_index))
    assert lists == expected
    assert {(r.similar_book_id, r.similar_title) for r in found if r.similar_index == 6} == {("a", "a")}


def test_similar_books_of_the_served_tables(spark, small_tables):
    factors = {r.book_index: r.features for r in q.load_serving_tables(spark, small_tables).collect()}
    mapped = {r.book_index for r in spark.read.parquet(f"{small_tables}/served_book_map.parquet").collect()}
    expected = plain_similar({i: v for i, v in factors.items() if i in mapped and any(v)})
    found = q.similar_books(spark, small_tables).collect()
    assert len(found) == sum(map(len, expected.values()))
    for r in found:
        assert abs(r.similarity + expected[r.book_index][r["rank"] - 1][0]) < 2e-6
