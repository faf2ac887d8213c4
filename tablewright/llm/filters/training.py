"""Shared classifier utilities: bounded sampling of labelled texts, and logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import sanitize_utf8
from tablewright.runtime.scratch import materialize

_NUM_FOLDS = 5
_MAX_NEWTON_ITERATIONS = 100
_LOTS, _SPARE_ROWS = 1 << 50, 100


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% test split. Null IDs are never held out."""
    return (F.crc32(F.col(id_col).cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the distinct ``text`` and boolean ``label`` of up to ``max_rows`` labelled documents.

    Takes the labels with the lowest ``doc_id`` hashes, so the sample is deterministic and small
    enough to broadcast. Null IDs and labels are dropped. A text with several labels is
    deduplicated by majority vote, with ties resolving to true.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").cast("int").alias("label")
    )
    valid_labels = valid_labels.dropna().withColumn(
        "lot", F.pmod(F.xxhash64("doc_id"), F.lit(_LOTS))
    )
    # Prefilter by hash so that tasks keep about 2 * max_rows rows in total, not max_rows each.
    candidates = valid_labels.filter(
        F.col("lot") / _LOTS * valid_labels.count() < 2 * max_rows + _SPARE_ROWS
    )
    sampled_labels = (
        candidates.distinct().orderBy("lot", "doc_id", "label").limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    majority_label = (F.avg("label") >= 0.5).alias("label")
    return materialize(
        labelled_docs.groupBy(sanitize_utf8().alias("text")).agg(majority_label),
        "sample",
    )


def collect_features(df: DataFrame, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded sample's ``features`` matrix (``n_features`` wide) and ``label`` vector."""
    table = df.select("features", "label").toArrow()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    order = np.lexsort(features.T)
    return features[order], table["label"].to_numpy().astype(float)[order]


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float], l2_penalty: float
) -> np.ndarray:
    """Fit the intercept and weights of a logistic regression, L2-regularized toward ``prior``."""
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.array(prior, float)

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        penalty = l2_penalty / 2 * np.sum((weights - prior) ** 2)
        return np.sum(np.logaddexp(0, logits) - labels * logits) + penalty

    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (design.T * (probs * (1 - probs))) @ design + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
