import numpy as np
from pyspark.sql import functions as F

from ratinglab.operators import cleaning, recommend, training
from ratinglab.sources import tables
from ratinglab.sources.models import ModelBundle, load_model, save_model


def test_dictionary_orders_by_frequency_then_text(spark):
    df = spark.createDataFrame([("9",), ("10",), ("2",), ("2",)], "user_id string")
    got = {r.user_id: r.user_index for r in training.frequency_dictionary(df, "user_id", "user_index").collect()}
    assert got == {"2": 0, "10": 1, "9": 2}


def test_dictionary_does_not_depend_on_partitioning(spark):
    rows = [("u%d" % (i % 97), "b") for i in range(3000)] + [("u%d" % i, "b") for i in range(40)]
    df = spark.createDataFrame(rows, "user_id string, book_id string")
    one = training.frequency_dictionary(df.coalesce(1), "user_id", "user_index").collect()
    many = training.frequency_dictionary(df.repartition(13), "user_id", "user_index").collect()
    assert sorted(one) == sorted(many)
    assert sorted(r.user_index for r in one) == list(range(97))


def test_sample_and_split_are_partition_independent(spark):
    rows = [("u%d" % i, "b%d" % (i % 31), 4.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "user_id string, book_id string, rating float")
    a = training.sample_ratings(df.coalesce(1)).collect()
    b = training.sample_ratings(df.repartition(7)).collect()
    assert sorted(a) == sorted(b) and 120 < len(a) < 280
    split = training.split_ratings(df.withColumn("user_index", F.lit(0)).withColumn("book_index", F.lit(0)))
    share = split.where("split = 'train'").count() / 2000
    assert 0.75 < share < 0.85
    sampled_split = training.split_ratings(training.sample_ratings(df).withColumn("user_index", F.lit(0)).withColumn("book_index", F.lit(0)))
    assert sampled_split.where("split = 'test'").count() > 0


def test_rmse_hand_case(spark):
    preds = spark.createDataFrame([(4.0, 3.0), (2.0, 3.0)], "rating float, prediction float")
    train = spark.createDataFrame([(3.0,)], "rating float")
    row = training.evaluate_rmse(preds, train).first()
    assert (row.scored_pairs, row.rmse, row.baseline_rmse) == (2, 1.0, 1.0)


def test_als_on_unsampled_ratings(spark, small_tables, scratch):
    clean = cleaning.clean_reviews(tables.reviews_raw(spark, small_tables))
    indexed, users, books = training.index_ids(training.prepare_ratings(clean))
    split = training.split_ratings(indexed)
    train = split.where("split = 'train'").drop("split")
    test = split.where("split = 'test'").drop("split")
    model = training.train_als(train)
    factors = training.factor_table(model).collect()
    assert all(len(r.features) == 20 and min(r.features) >= 0.0 for r in factors)
    user_f = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.side == "user"}
    item_f = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.side == "item"}
    assert set(user_f) == {r.user_index for r in train.select("user_index").distinct().collect()}
    fitted = training.predict_ratings(model, train).collect()
    for r in fitted[:50]:
        assert abs(r.prediction - float(user_f[r.user_index] @ item_f[r.book_index])) < 1e-4
    train_quality = training.evaluate_rmse(training.predict_ratings(model, train), train).first()
    assert train_quality.rmse < train_quality.baseline_rmse
    path = scratch + "/model"
    save_model(ModelBundle(model, users, books), path)
    reloaded = load_model(spark, path)
    before = training.predict_ratings(model, test).orderBy("user_index", "book_index", "rating").collect()
    after = training.predict_ratings(reloaded.model, test).orderBy("user_index", "book_index", "rating").collect()
    assert [r.prediction for r in before] == [r.prediction for r in after]
    assert sorted(reloaded.user_dictionary.collect()) == sorted(users.collect())
    top = recommend.recommend_for_users(model, users.where("user_index < 3"), 5).collect()
    for u in range(3):
        if u not in user_f:
            continue
        scores = sorted(((float(user_f[u] @ v), i) for i, v in item_f.items()), reverse=True)
        mine = [r for r in top if r.user_index == u]
        assert len(mine) == min(5, len(item_f))
        worst_kept = min(r.predicted_rating for r in mine)
        kept = {r.book_index for r in mine}
        assert all(s <= worst_kept + 1e-4 for s, i in scores if i not in kept)


def test_random_split_and_sample_are_disjoint_and_complete(spark):
    rows = [("u%d" % i, "b", 4.0, 0, 0) for i in range(500)]
    df = spark.createDataFrame(rows, "user_id string, book_id string, rating float, user_index int, book_index int")
    split = training.split_ratings(df, method="random")
    assert split.count() == 500 and split.select("user_id").distinct().count() == 500
    assert 0 < training.sample_ratings(df.drop("user_index", "book_index"), method="random").count() < 500


def test_top_books_breaks_ties_by_smaller_index(spark):
    users = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "id int, features array<float>")
    items = spark.createDataFrame(
        [(4, [1.0, 0.0]), (2, [1.0, 0.0]), (7, [0.5, 0.5]), (3, [0.0, 2.0]), (9, [1.0, 0.0])],
        "id int, features array<float>",
    )
    got = recommend.top_books(users, items, n=3).orderBy("user_index", "rank").collect()
    assert [(r.user_index, r["rank"], r.book_index, r.predicted_rating) for r in got] == [
        (0, 1, 2, 1.0), (0, 2, 4, 1.0), (0, 3, 9, 1.0),
        (1, 1, 3, 2.0), (1, 2, 7, 0.5), (1, 3, 2, 0.0),
    ]
