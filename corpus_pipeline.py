"""From raw documents to a training mix: toxic text, copies, near copies and benchmark items out, sources weighed.

Each stage works on all that the one before kept. ``run`` writes every stage's result as
Parquet under the shared output folder and reads it back, so a lost executor costs one stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratinglab.llm import decontaminate, exact_dedup, mixing, simhash, toxicity
from ratinglab.sources.storage import join, output_dir
from ratinglab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones doesn't take for toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first of every group of documents with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first of every group of documents linked by fingerprints up to four bits apart."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item and no paraphrase of one."""
    return decontaminate.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the mix, with the number of ``copies`` of each."""
    return mixing.mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result as stored."""
    docs = read_table(spark, tables_dir, "documents")
    folder = output_dir(spark, tables_dir, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = join(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
