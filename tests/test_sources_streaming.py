import collections
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ratinglab.operators import cleaning
from ratinglab.plans import queries as q
from ratinglab.plans import upsert
from ratinglab.schemas import BOOKS_RAW, CLEAN_REVIEWS, REVIEWS_RAW
from ratinglab.sources import files, serving, tables
from ratinglab.sources.storage import output_dir, read_text
from ratinglab.streaming import reviews as review_stream

from .conftest import canonical, spark_rows

# Made-up review texts for the format round trips, with the awkward characters CSV and
# JSON must carry: newlines, commas, quotes, backslashes, tabs, padding, '' and NULL.
ODD_TEXTS = ["line\nbreak", "comma, \"quoted\"", "back\\slash\\", "\ttab and  inner  pad ", "", None, "ünï 字 \x01"]


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [("u%d" % i, "b", float(i % 5 + 1), t, "" if i == 4 else "d") for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, CLEAN_REVIEWS)
    files.write_csv(df.repartition(3), scratch + "/csv")
    files.write_csv(df.repartition(2), scratch + "/csv")
    back = files.read_csv(spark, scratch + "/csv", CLEAN_REVIEWS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_result_folder_skips_other_files_and_tolerates_absence(spark, scratch):
    df = spark.createDataFrame([("1", "T, \"x\"", 3, 4.5), ("2", None, 1, 1.0)], "book_id string, book_title string, review_count bigint, average_rating double")
    files.write_csv(df.repartition(2), scratch + "/r")
    with open(scratch + "/r/notes.txt", "w") as fh:
        fh.write("not,a,part\n")
    back = files.read_result_folder(spark, scratch + "/r", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    missing = files.read_result_folder(spark, scratch + "/nothing-here", df.schema)
    assert missing.count() == 0 and missing.schema == df.schema
    os.makedirs(scratch + "/empty")
    assert files.read_result_folder(spark, scratch + "/empty", df.schema).count() == 0


def test_json_round_trip_with_nested_authors(spark, scratch):
    rows = [("1", t, [("7", ""), (None, "Editor")], "4.0", None, "n/a", "2011\r", t, ["fantasy"]) for t in ODD_TEXTS if t is not None]
    rows.append(("2", None, None, None, None, None, None, None, None))
    rows.append(("3", "x", [], "", "", "", "", "", []))
    df = spark.createDataFrame(rows, BOOKS_RAW)
    files.write_json(df.repartition(3), scratch + "/j")
    back = files.read_json(spark, scratch + "/j", BOOKS_RAW)
    assert canonical(spark_rows(back), back.columns) == canonical(spark_rows(df), df.columns)


def test_serving_export_round_trip_and_missing_tables(spark, scratch):
    item_map = spark.createDataFrame([(0, "10", "A", 4.0, 1, 2000)], "book_index int, book_id string, title string, average_rating double, ratings_count int, publication_year int")
    factors = spark.createDataFrame([(0, [0.0, 0.8697757720947266, 1.0e-5])], "book_index int, features array<float>")
    serving.export_serving_tables(item_map, factors, scratch + "/s")
    book_map, parsed = serving.load_serving_tables(spark, scratch + "/s/book_map", scratch + "/s/factors")
    assert parsed.first().features == factors.first().features
    with pytest.raises(FileNotFoundError):
        serving.load_serving_tables(spark, scratch + "/s/book_map", scratch + "/s/absent")


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, small_tables, scratch):
    raw = tables.books_raw(spark, small_tables)
    upsert.merge_books_batch(spark, scratch + "/t", raw, buckets=4)
    files_of = lambda: {f"{folder}/{n}" for folder, _, names in os.walk(scratch + "/t/books") for n in names if n.startswith("part-")}
    before = files_of()
    upsert.merge_books_batch(spark, scratch + "/t", raw.where(F.col("book_id") == raw.where("title > 'A'").first().book_id))
    assert len({os.path.dirname(f) for f in before}) == 4 and len({os.path.dirname(f) for f in before - files_of()}) == 1


def test_upsert_is_order_independent_and_idempotent(spark, small_tables, scratch):
    raw = tables.books_raw(spark, small_tables)
    want = cleaning.dedup_books(cleaning.clean_books(raw))
    batch = F.pmod(F.xxhash64("book_id", "title"), F.lit(3))
    results = []
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        path = scratch + "/books-" + uuid.uuid4().hex
        for b in order:
            upsert.merge_books_batch(spark, path, raw.where(batch == b))
        results.append(upsert.read_books_table(spark, path))
    for got in results:
        assert canonical(spark_rows(got), got.columns) == canonical(spark_rows(want), want.columns)


def test_running_totals_keep_late_higher_ratings_and_skip_replays(spark, scratch):
    out, source = scratch + "/stream", scratch + "/landing"
    rows1 = [("u", "b", "r1", 2, "t", "2015-03-02", None), ("v", "b", "r2", 4, None, "Tue Jul 25 10:02:50 -0700 2017", None),
             ("x", "gone", "r4", 3, "t", "2015-03-02", None), ("v", "b", "r2", 1, "", "Tue Jul 25 10:02:50 -0700 2017", None)]
    rows2 = [("u", "b", "r1", 5, "t", "2015-03-02", None), ("w", "b", "r3", 0, "t", "2015-03-02", None), ("u", "b", "r1", 3, "t", "2015-03-02", None)]
    books = spark.createDataFrame([("b",), ("c",)], "book_id string")

    def arrive(rows, name):
        spark.createDataFrame(rows, REVIEWS_RAW).coalesce(1).write.parquet(f"{source}/part={name}")
        review_stream.run_review_stream(spark, source + "/*", out).awaitTermination()

    def check(u, mean, march):
        got = sorted((r.user_id, r.rating) for r in review_stream.analytic_reviews(spark, out).collect())
        assert got == [("u", u), ("v", 4.0), ("x", 3.0)]
        counts = review_stream.book_review_counts(spark, out, books).collect()
        assert [(r.book_id, r.review_count, r.avg_user_rating) for r in counts] == [("b", 2, mean)]
        months = sorted((r.month, r.review_count, r.average_rating) for r in review_stream.monthly_reviews(spark, out).collect())
        assert months == [("2015-03", 2, march), ("2017-07", 1, 4.0)]

    arrive(rows1, 1)
    check(2.0, 3.0, 2.5)
    arrive(rows2, 2)
    check(5.0, 4.5, 4.0)
    # A batch under an id already committed is a replay and must be skipped.
    replay = review_stream.rating_steps(spark.createDataFrame([("z", "b", "r9", 5, "t", "2015-03-02", None)], REVIEWS_RAW))
    assert not review_stream.append_batch(spark, review_stream.ReviewStreamOutputs(out), replay, 1)
    arrive(rows1, 3)
    check(5.0, 4.5, 4.0)


def test_many_small_files_make_one_batch(spark, scratch):
    rows = [(f"u{i}", "b", f"r{i}", 3, "t", "2015-03-02", None) for i in range(12)]
    spark.createDataFrame(rows, REVIEWS_RAW).repartition(6).write.parquet(f"{scratch}/landing/part=1")
    review_stream.run_review_stream(spark, f"{scratch}/landing/*", f"{scratch}/out").awaitTermination()
    assert [n for n in os.listdir(f"{scratch}/out/changes/_committed") if not n.startswith(".")][1:] == []
    assert [tuple(r) for r in review_stream.monthly_reviews(spark, f"{scratch}/out").collect()] == [("2015-03", 12, 3.0)]


def test_totals_of_a_long_run_are_replaced(spark, scratch):
    outputs = review_stream.ReviewStreamOutputs(scratch + "/stream")
    for i in range(4):
        steps = review_stream.rating_steps(spark.createDataFrame([(f"u{i}", "b", "r", 4, "t", None, None)], REVIEWS_RAW))
        assert review_stream.append_batch(spark, outputs, steps, i)
    assert len(os.listdir(scratch + "/stream/totals")) == 2
    books = spark.createDataFrame([("b",)], "book_id string")
    assert [tuple(r) for r in review_stream.book_review_counts(spark, scratch + "/stream", books).collect()] == [("b", 4, 4.0)]


def test_stream_resumes_from_its_checkpoint(spark, small_tables, scratch):
    raw = tables.reviews_raw(spark, small_tables)
    source = scratch + "/landing"
    out = scratch + "/out"
    halves = raw.randomSplit([0.5, 0.5], seed=1)
    halves[0].write.parquet(source + "/part=1")
    review_stream.run_review_stream(spark, source + "/*", out).awaitTermination()
    halves[1].write.parquet(source + "/part=2")
    review_stream.run_review_stream(spark, source + "/*", out).awaitTermination()
    want = cleaning.dedup_reviews(cleaning.clean_reviews(raw))
    got = review_stream.analytic_reviews(spark, out)
    assert canonical(spark_rows(got), got.columns) == canonical(spark_rows(want), want.columns)


def test_tolerant_csv_drops_malformed_records(spark, scratch):
    path = scratch + "/tolerant"
    os.makedirs(path)
    with open(path + "/part-0.csv", "w") as fh:
        # Made-up rows: one multi-line record with an escaped quote, one with a bad number.
        fh.write('book_id,title,review_count\n1,"two\nlines \\"quoted\\"",3\n2,plain,not-a-number\n3,ok,4\n')
    schema = "book_id string, title string, review_count int"
    from pyspark.sql.types import _parse_datatype_string
    got = files.read_csv_tolerant(spark, path, _parse_datatype_string(schema)).collect()
    assert sorted((r.book_id, r.title, r.review_count) for r in got) == [("1", 'two\nlines "quoted"', 3), ("3", "ok", 4)]


def test_imported_csv_keeps_rejected_records(spark, scratch):
    # The damaged records are made up for the test.
    good = ['u1,b1,r1,5,"two\r\nlines, \\"quoted\\" \\\\ ",,', '"",b2,r2,,""," padded ",x']
    bad = ["u3,b3,r3,four,t,d,d", "u4,b4,r4", "u5,b5,r5,1,t,d,d,more,fields", "u6,b6,r6,99999999999999999999,t,d,d"]
    header = "user_id,book_id,review_id,rating,review_text,date_added,date_updated"
    os.makedirs(f"{scratch}/in")
    for name, records in (("a", [good[0], *bad, good[1]]), ("b", [bad[0]]), ("c", [])):
        with open(f"{scratch}/in/{name}.csv", "w", newline="") as file:
            file.write("\n".join([header, *records]) + "\n")
    loaded, rejected = files.import_csv(spark, f"{scratch}/in", REVIEWS_RAW, f"{scratch}/out")
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted([
        ("u1", "b1", "r1", 5, 'two\r\nlines, "quoted" \\ ', None, None), (None, "b2", "r2", None, None, " padded ", "x")], key=str)
    assert sorted(r.record.strip() for r in rejected.collect()) == sorted([*bad, bad[0]])


def test_quarantine_keeps_every_raw_row(spark, small_tables):
    found = q.quarantine_rejected_records(spark, small_tables)
    for name in ("books_raw", "reviews_raw"):
        raw = spark.read.parquet(f"{small_tables}/{name}.parquet")
        stored = spark.read.parquet(output_dir(spark, small_tables, "quarantine", name))
        rows = lambda df, raw=raw: collections.Counter(map(str, df.select(raw.columns).collect()))
        assert rows(stored) == rows(raw)
        assert stored.where("outcome = 'rejected'").count() == found.where(f"source = '{name}'").count()
        counts = json.loads(read_text(spark, output_dir(spark, small_tables, "quarantine", name) + "_row_counts.json"))
        assert sum(counts.values()) == raw.count()
