"""The corpus operators applied to a folder of tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import skew_join
from ..sources.storage import output_dir
from ..sources.tables import read_table
from . import decontaminate, divergence, exact_dedup, html_text, mixing, pii, repeats, simhash, token_counts, toxicity, warc, whitening
from .rows import frozen

TOXIC_FROM = 0.3
CONTEXT_TOKENS = 1024


def _joined_spans(spans: str | Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the base kinds' spans, and all spans."""
    found = pii.find_pii(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.ALWAYS))
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(kind) for kind in pii.ALWAYS],
        F.sha2(_joined_spans(base), 256).alias("base_sha256"),
        _joined_spans("spans").alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and the row of the group that stays."""
    return exact_dedup.copy_groups(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words each document contributes to a mix of sources weighed 5, 2, 1 of 150% of all words."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on the labels outside the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's 64-bit fingerprint and the smallest document reachable over near copies."""
    found = simhash.near_copies(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of an earlier document are removed."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def web_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and give, per page, what reading the archives back shows."""
    path = output_dir(spark, tables_dir, "web_archives", uuid.uuid4().hex)
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    payloads = frozen(
        warc.read_responses(records).select(
            "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
        ).distinct()
    )
    pages = records.where("kind <> 'continuation'").select("record_id", "kind", "refers_to", F.coalesce("refers_to", "record_id").alias("content_id"))
    page_number = lambda urn: F.regexp_extract(urn, r":(-?\d+)>$", 1).cast("long")
    return skew_join(pages, payloads.withColumnRenamed("record_id", "content_id"), "content_id").select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("kind").alias("record_type"),
        page_number("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page, laid out as plain text."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of one, with the item."""
    leaks = decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def text_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context of 1024 tokens.

    ``tokenizer_dir`` holds the tokenizer files, by default the folder named by ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's word use is from the other sources of its language, and its favoured terms."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finite embedding on the four whitened directions of most variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
