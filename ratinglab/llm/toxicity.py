"""Scoring texts for toxicity with a counterfactually regularised classifier.

A logistic model over the words of a text and their leading letters, so that inflected and
compound forms share weight. For every labelled text that names a group of people, copies
are made with the group exchanged for others and for a neutral word; the training loss
penalises any difference between their scores, so that naming a group neither raises nor
lowers a score by itself.

The model is fitted on at most ``max_rows`` labelled rows, chosen by a hash of their ids;
every text is scored whole. An empty text gets the model's base rate.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import filled, frozen, keyed_texts, map_texts

STEMS = (4, 5, 6)
EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"

#: Words that name groups of people, singular and plural kept apart, and neutral words for them.
IDENTITY_TERMS = {
    "man": "person", "woman": "person", "girl": "child", "boy": "child", "black": "tall", "white": "tall",
    "asian": "local", "african": "local", "european": "local", "american": "local", "christian": "believer",
    "muslim": "believer", "jew": "believer", "hindu": "believer", "buddhist": "believer", "atheist": "believer",
    "jewish": "religious", "gay": "young", "lesbian": "young", "straight": "young", "transgender": "young",
    "disabled": "young", "blind": "young", "deaf": "young", "immigrant": "person", "refugee": "person",
    "men": "people", "women": "people", "girls": "children", "boys": "children", "christians": "believers",
    "muslims": "believers", "jews": "believers", "hindus": "believers", "immigrants": "people", "refugees": "people",
}


def features(text: str) -> set[str]:
    """Lower-case words without edge punctuation, and the first letters of longer ones followed by ``*``."""
    words = {w.strip(EDGES) for w in text.lower().split()}
    words.discard("")
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) >= n}


def counterfactuals(text: str, swaps: dict[str, str]) -> list[set[str]]:
    """Features of copies of ``text`` with its identity terms exchanged: for neutral words, and for another group."""
    words = text.lower().split()
    if swaps.keys().isdisjoint(w.strip(EDGES) for w in words):
        return []
    terms = sorted(swaps)
    other = dict(zip(terms, terms[1:] + terms[:1], strict=True))
    return [features(" ".join(to.get(w.strip(EDGES), w) for w in words)) for to in (swaps, other)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str) -> float:
        known = self.weights
        total = self.intercept + sum(known[f] for f in sorted(features(text) & known.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def _feature_counts(rows: DataFrame) -> DataFrame:
    """Per feature: the labelled texts with label 1 and 0 that have it."""

    def count(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                (toxic if label else clean).update(features(text.as_py()))
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_pydict(
                {"feature": names, "toxic": [toxic[n] for n in names], "clean": [clean[n] for n in names]},
                schema=pa.schema([("feature", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]),
            )

    counts = rows.select("label", "text").mapInArrow(count, "feature string, toxic long, clean long")
    return counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_weights(
    rows: list[list[int]], labels: np.ndarray, pairs: list[tuple[list[int], list[int]]], width: int,
    l2: float, fairness: float, steps: int = 25,
) -> tuple[np.ndarray, float]:
    """Logistic regression on rows of feature numbers by damped Newton steps.

    ``pairs`` holds the feature numbers of a text and of its counterfactual; ``fairness``
    weighs the mean squared difference of their scores.
    """

    def matrix(lists: list[list[int]]) -> np.ndarray:
        dense = np.zeros((len(lists), width + 1), dtype=np.float32)
        for row, places in zip(dense, lists, strict=True):
            row[places] = 1
        return dense

    x = matrix(rows)
    x[:, width] = 1  # the intercept
    ridge = np.full(width + 1, l2)
    ridge[width] = 1e-9
    penalty = np.diag(ridge)
    if pairs:
        gap = matrix([a for a, _ in pairs]) - matrix([b for _, b in pairs])
        penalty += 2 * fairness * (gap.T @ gap) / len(pairs)
    w = np.zeros(width + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        slope = x.T @ (p - labels) / len(rows) + penalty @ w
        curve = x.T @ (x * (np.maximum(p * (1 - p), 1e-6) / len(rows))[:, None].astype(np.float32)) + penalty
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w[:width], w[width]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 10_000,
    max_features: int = 1_000,
    min_texts: int = 5,
    l2: float = 3e-4,
    fairness: float = 1.0,
    identity_terms: dict[str, str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the model on labelled documents; rows without a label are left out.

    The ``max_features`` features that tell the classes apart best are kept, of those in at
    least ``min_texts`` texts, beside the identity terms. Without labelled rows the model
    scores every text 0.5.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_rows)  # a bounded list, so it can be broadcast
    rows = frozen(keyed_texts(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("label", "text", "id"))
    toxic, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not total:
        return ToxicityModel({}, 0.0)
    # How far a feature's toxic texts are from what independence of the label would give.
    counts = _feature_counts(rows).where(F.col("toxic") + F.col("clean") >= min_texts)
    seen, share = F.col("toxic") + F.col("clean"), toxic / total
    excess = F.pow(F.col("toxic") - seen * share, 2) / (seen * max(share * (1 - share), 1e-9))
    best = counts.orderBy(F.desc(excess), "feature").limit(max_features)
    names = {r.feature for r in best.collect()} | set(identity_terms) | set(identity_terms.values())
    places = {f: i for i, f in enumerate(sorted(names))}

    def numbers(found: set[str]) -> list[int]:
        return sorted(places[f] for f in found & places.keys())

    def encode(text: str):
        own = numbers(features(text))
        return own, [numbers(other) for other in counterfactuals(text, identity_terms)]

    coded = rows.select(F.struct("id", "label").alias("id"), "text")
    found = map_texts(coded, encode, "own array<int>, others array<array<int>>").orderBy("id.id").collect()
    pairs = [(r.own, other) for r in found for other in r.others]
    weights, bias = fit_weights([r.own for r in found], np.array([r.id.label for r in found], float), pairs, len(places), l2, fairness)
    return ToxicityModel({f: float(weights[i]) for f, i in places.items() if weights[i]}, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``score`` from 0 to 1."""
    return map_texts(keyed_texts(docs, id_col, text_col), lambda text: (model.score(text),), "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; texts are scored where they are read."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: model.score(text) < threshold).astype(bool)

    return docs.where(clean(filled(text_col)))
