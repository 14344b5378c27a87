"""Nulls, empty and long texts, repeated rows, empty tables and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratinglab.llm import chat, decontaminate, exact_dedup, html_text, mixing, pii, repeats, simhash, toxicity, warc

SCHEMA = "doc_id long, text string, source string, id long, size int, `key` string, word int, row int, copies int, print string"
LONG = "lorem ipsum dolor sit amet " * 40_000


def rows(text):
    return [(i, t, s, 7, 1, "k", 2, 3, 4, "p") for i, t, s in text]


ODD = rows([(1, None, None), (2, "", "a"), (3, "one two three four five six", "a"), (4, LONG, None), (5, LONG, "b"),
            (5, LONG, "b"), (None, "one two three four five six", "a"), (None, None, "c"), (9, "\x00\t\n", "a"), (10, "é" * 300, "b")])


def benchmark(spark):
    return spark.createDataFrame([(1, "nothing like the rest of these words at all"), (2, None), (None, "")], "item_id long, text string")


OPERATORS = {
    "pii": (lambda s, d: pii.find_pii(d), True),
    "repeats": (lambda s, d: repeats.remove_repeats(d), True),
    "html": (lambda s, d: html_text.extract_text(d, "doc_id", "text"), True),
    "exact": (lambda s, d: exact_dedup.copy_groups(d), True),
    "near": (lambda s, d: simhash.near_copies(d), True),
    "mix": (lambda s, d: mixing.mix(d), True),
    "toxicity": (lambda s, d: toxicity.score_toxicity(d, toxicity.ToxicityModel({"two": 1.0}, 0.0)), True),
    "leaks": (lambda s, d: decontaminate.find_leaks(d, benchmark(s)), False),
    "chat": (lambda s, d: chat.format_turns(d, "doc_id", "size", "source", "text"), True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_a_row_each_and_empty_tables_none(spark, name):
    operator, row_each = OPERATORS[name]
    found = operator(spark, spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(found) == (len(ODD) if row_each else 0)
    assert operator(spark, spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_and_take_odd_rows(spark, scratch, stage):
    spark.createDataFrame([(3, 0), (9, 0), (10, 0), (5, 0), (2, 1), (None, 1), (4, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    benchmark(spark).write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(ODD, SCHEMA)
    result = stage(spark, docs, scratch)
    assert result.columns == docs.columns
    assert 0 < result.count() <= len(ODD)
    assert stage(spark, spark.createDataFrame([], SCHEMA), scratch).count() == 0


def test_archives_take_odd_pages(spark, scratch):
    pages = spark.createDataFrame([(1, None, None), (2, "a b", ""), (3, "u", LONG), (None, "u", "x")], "page_id long, url string, html string")
    warc.write_archives(pages, os.path.join(scratch, "w"))
    found = warc.read_responses(warc.read_archives(spark, os.path.join(scratch, "w")))
    sizes = {r.record_id: r.n for r in found.select("record_id", F.octet_length("payload").alias("n")).collect()}
    assert sizes == {"<urn:page:1>": 0, "<urn:page:2>": 0, "<urn:page:3>": len(LONG)}
    warc.write_archives(pages.limit(0), os.path.join(scratch, "e"))
    assert warc.read_archives(spark, os.path.join(scratch, "e")).count() == 0
