"""Merges and saves that stop half-way, and text that looks like a marker."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F
from ratinglab.operators import reports, training
from ratinglab.plans import queries, upsert
from ratinglab.sources import files, tables
from ratinglab.sources.models import ModelBundle, load_model, save_model


def test_the_next_merge_completes_one_that_failed(spark, small_tables, scratch, monkeypatch):
    raw, path = tables.books_raw(spark, small_tables), f"{scratch}/books"
    parts = [raw.where(F.pmod(F.xxhash64("book_id", "title"), F.lit(4)) == i) for i in range(4)]
    ids = lambda: sorted(r.book_id for r in upsert.read_books_table(spark, path).select("book_id").collect())
    upsert.merge_books_batch(spark, path, parts[0], buckets=3)
    before = ids()

    class Broken(Exception):
        pass

    def fail(*args):
        raise Broken

    # While the merged rows are made: the table stays as it was, and the batch is merged again.
    unreadable = parts[1].withColumn("title", F.when(F.col("title").isNotNull(), F.raise_error(F.lit("unreadable"))).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        upsert.merge_books_batch(spark, path, unreadable)
    assert ids() == before
    upsert.merge_books_batch(spark, path, parts[1])
    # While buckets are replaced: the merged rows wait for the next merge.
    replace, calls = upsert.replace_buckets, []
    monkeypatch.setattr(upsert, "replace_buckets", lambda *a: fail() if calls else calls.append(replace(*a)))
    with pytest.raises(Broken):
        upsert.merge_books_batch(spark, path, parts[2])
    monkeypatch.setattr(upsert, "replace_buckets", replace)
    upsert.merge_books_batch(spark, path, parts[3], buckets=5)
    assert ids() == sorted(r.book_id for r in queries.dedup_books(spark, small_tables).select("book_id").collect())


def ratings(spark):
    rng = np.random.default_rng(1)
    rows = [(int(u), int(b), float(rng.integers(1, 6))) for u in range(40) for b in rng.choice(30, 8, replace=False)]
    return spark.createDataFrame(rows, "user_index int, book_index int, rating float")


def test_interrupted_save_leaves_the_old_model_whole(spark, scratch, monkeypatch):
    model = training.train_als(ratings(spark), rank=2, max_iter=1)
    old, new = (spark.createDataFrame([(f"{n}{i}", i) for i in range(3)], "id string, i int") for n in "ab")
    save_model(ModelBundle(model, old, old), f"{scratch}/m")

    class Broken:
        sparkSession = spark

        @property
        def write(self):
            raise OSError("the disk is full")

    with pytest.raises(OSError):
        save_model(ModelBundle(model, new, Broken()), f"{scratch}/m")
    bundle = load_model(spark, f"{scratch}/m")
    assert isinstance(bundle.model, ALSModel)
    assert {r.id for r in bundle.user_dictionary.collect()} == {r.id for r in bundle.book_dictionary.collect()} == {"a0", "a1", "a2"}


def test_model_does_not_depend_on_the_number_of_partitions(spark):
    rows = ratings(spark)
    one, many = (training.train_als(rows.repartition(n, "user_index"), rank=4, max_iter=3) for n in (1, 12))
    a, b = (np.array([r.features for r in m.itemFactors.orderBy("id").collect()]) for m in (one, many))
    assert one.userFactors.count() == many.userFactors.count() and np.abs(a @ a.T - b @ b.T).max() < 1e-3


def test_length_on_a_bin_edge_belongs_to_the_bin_that_starts_there(spark):
    reviews = spark.createDataFrame([(" ".join(["w"] * n),) for n in (0, 23, 46)], "review_text string")
    found = {r.bin: r.review_count for r in reports.review_length_histogram(reviews).collect()}
    assert {b for b, n in found.items() if n} == {0, 15, 29} and len(found) == 30


def test_csv_keeps_text_that_looks_like_null(spark, scratch):
    rows = [("\\N",), ("\\\\N",), ("\\",), (None,), ("",), ('a"b\n,c',)]
    df = spark.createDataFrame(rows, "t string")
    files.write_csv(df, f"{scratch}/c")
    assert sorted(map(repr, files.read_csv(spark, f"{scratch}/c", df.schema).collect())) == sorted(map(repr, df.collect()))
