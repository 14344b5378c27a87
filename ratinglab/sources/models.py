"""Persisting the trained model together with its id dictionaries."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from .storage import join, latest_version, publish_version


@dataclass
class ModelBundle:
    """An ALS model and the dictionaries that map ids to its integer indexes."""

    model: ALSModel
    user_dictionary: DataFrame
    book_dictionary: DataFrame


def save_model(bundle: ModelBundle, path: str) -> None:
    """Save the model with both dictionaries as the newest version under ``path``.

    All parts go to a fresh folder, which is published last, so readers never see parts of
    two models together.
    """
    spark, folder = bundle.user_dictionary.sparkSession, uuid.uuid4().hex
    bundle.model.write().save(join(path, folder, "als"))
    bundle.user_dictionary.write.parquet(join(path, folder, "user_dictionary"))
    bundle.book_dictionary.write.parquet(join(path, folder, "book_dictionary"))
    versions = join(path, "_saved")
    while not publish_version(spark, versions, (latest_version(spark, versions) or (0,))[0] + 1, folder):
        pass


def model_exists(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, join(path, "_saved")) is not None


def load_model(spark: SparkSession, path: str) -> ModelBundle:
    """Read back the newest bundle saved by :func:`save_model`."""
    latest = latest_version(spark, join(path, "_saved"))
    if latest is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return ModelBundle(
        ALSModel.load(join(path, latest[1], "als")),
        spark.read.parquet(join(path, latest[1], "user_dictionary")),
        spark.read.parquet(join(path, latest[1], "book_dictionary")),
    )
