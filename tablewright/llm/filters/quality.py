"""Score document quality from the text and its source site.

A classifier assigns each text a probability. The means by host, and by path within a host, are
shrunk toward the parent level using pseudo-counts estimated from the corpus (empirical Bayes):
small if sites vary widely, large if they do not. The path's posterior then replaces the
classifier's prior, so confident predictions change little and uncertain ones follow their site.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log, log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.llm.arrays import list_array, struct_array
from tablewright.llm.batches import text_bytes, with_computed_columns
from tablewright.llm.filters.training import (
    collect_features,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from tablewright.operators.joins import lookup
from tablewright.operators.shaping import sum_by
from tablewright.runtime.scratch import materialize

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "|\t",
    "#$%&*+=@^_`~\\",
    "<>{}[]/",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)
_N_FEATURES = len(_BYTE_CLASSES) + 6
_L2_PENALTY = 0.3
# Lower and upper bounds on prior strength, as document pseudo-counts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9
_MAX_SITE_PRIOR = 0.999
_HOST = "_tablewright_host"
_PATH = "_tablewright_path"
_SITE = "_tablewright_site"


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression text classifier and the positive rate of its training data."""

    intercept: float
    weights: tuple[float, ...]
    base_rate: float


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its first path directory, or nulls if invalid."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    folder = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return F.regexp_replace(host, r"^www\.", ""), folder


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 30_000,
) -> QualityModel:
    """Train the classifier on the texts of at most ``max_rows`` documents labelled 0 or 1.

    Null labels and blank texts are ignored, and duplicate texts count once. Without labels the
    model accepts every non-blank text.
    """

    def featurize(texts: pa.Array) -> pa.StructArray:
        matrix = _extract_features(texts.to_pylist())
        offsets = np.arange(len(texts) + 1) * _N_FEATURES
        return struct_array(features=list_array(matrix.ravel(), offsets))

    sample = sample_labelled_docs(docs, labels, label_col, max_rows).filter(
        F.col("text").rlike(r"\S")
    )
    featurized = with_computed_columns(
        sample, text_bytes(), featurize, "features array<double>"
    )
    features, targets = collect_features(featurized, _N_FEATURES)
    center, scale = (
        (features.mean(axis=0), features.std(axis=0) + 0.01) if len(targets) else (0, 1)
    )
    prior = [1.0] + [0.0] * _N_FEATURES
    intercept, *weights = fit_logistic(
        (features - center) / scale, targets, prior, _L2_PENALTY
    )
    weights = np.array(weights) / scale
    return QualityModel(
        intercept=float(intercept - np.sum(weights * center)),
        weights=tuple(weights.tolist()),
        base_rate=float((targets.sum() + 1) / (len(targets) + 2)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Add ``quality`` (0 to 1) and its components ``text_quality``, ``host_prior``, ``path_prior``.

    The priors are leave-one-out posterior means over the site's other documents. Null or blank
    text scores 0 and is excluded from the site statistics. A null host or path is treated as an
    empty string. IDs may be null or duplicated; duplicate rows each count and get the same score.
    Texts of any length are scored in full. Existing columns with the output names are overwritten,
    and empty input gives empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns. It is scanned twice, and shuffled only
            if the site table is too large to broadcast.
        model: The fitted text classifier.
        host: The document's host or source; see ``parse_host_and_path``.
        path: The document's section within the host.
    """

    def predict_log_odds(texts: pa.Array) -> pa.StructArray:
        texts = texts.to_pylist()
        log_odds = (_extract_features(texts) * model.weights).sum(
            axis=1
        ) + model.intercept
        is_blank = np.array([not text.strip() for text in texts])
        return struct_array(text_quality=pa.array(log_odds, mask=is_blank))

    keys = {_HOST: host, _PATH: path}
    keyed_docs = docs.withColumns(
        {name: F.nvl(keys[name].cast("string"), F.lit("")) for name in keys}
    )
    scored_docs = with_computed_columns(
        keyed_docs, text_bytes(), predict_log_odds, "text_quality double"
    )
    text_log_odds = F.col("text_quality")
    text_prob = sigmoid(text_log_odds)
    sites, global_mean, host_strength, path_strength = _fit_site_priors(
        scored_docs, text_prob, model.base_rate
    )
    joined = lookup(
        scored_docs,
        sites,
        list(keys),
        spread_by=["doc_id", "text"],
        how="left",
        sample_from=keyed_docs,
    )

    def posterior_mean(level: str, prior: Column | float, strength: float) -> Column:
        score_sum = F.col(_SITE)[f"{level}_good"] - F.nvl(text_prob, F.lit(0.0))
        doc_count = F.col(_SITE)[f"{level}_seen"] - F.isnotnull(text_prob).cast("int")
        return (score_sum + strength * prior) / (doc_count + strength)

    prior = F.least("path_prior", F.lit(_MAX_SITE_PRIOR))
    prior = F.greatest(prior, F.lit(1 - _MAX_SITE_PRIOR))
    site_log_odds = F.log(prior / (1 - prior)) - log(
        model.base_rate / (1 - model.base_rate)
    )
    return (
        joined.withColumn(
            "host_prior", posterior_mean("host", global_mean, host_strength)
        )
        .withColumn(
            "path_prior", posterior_mean("path", F.col("host_prior"), path_strength)
        )
        .withColumn(
            "quality", F.nvl(sigmoid(text_log_odds + site_log_odds), F.lit(0.0))
        )
        .withColumn("text_quality", F.nvl(text_prob, F.lit(0.0)))
        .drop(_HOST, _PATH, _SITE)
    )


def _fit_site_priors(
    scored_docs: DataFrame, text_prob: Column, base_rate: float
) -> tuple[DataFrame, float, float, float]:
    """Return path and host totals, the global mean, and the host and path prior strengths."""
    sum_cols = ["seen", "good", "squares"]
    aggregates = [
        F.count(text_prob),
        F.nvl(F.sum(text_prob), F.lit(0.0)),
        F.sum(text_prob * text_prob),
    ]
    paths = (
        scored_docs.groupBy(_HOST, _PATH).agg(*aggregates).toDF(_HOST, _PATH, *sum_cols)
    )
    paths = materialize(paths, "paths")

    doc_count = F.col("seen").cast("double")
    score_sum = F.col("good")
    path_terms = {
        "paths": F.sign(doc_count),
        "path_squares": F.try_divide(score_sum * score_sum, doc_count),
        "path_sizes": doc_count * doc_count,
    }
    hosts = materialize(
        sum_by(paths.withColumns(path_terms), [_HOST], [*sum_cols, *path_terms]),
        "hosts",
    )
    host_terms = {
        "hosts": F.sign(doc_count),
        "host_squares": F.try_divide(score_sum * score_sum, doc_count),
        "host_sizes": doc_count * doc_count,
        "sizes_in_host": F.try_divide("path_sizes", doc_count),
    }
    moments = sum_by(
        hosts.withColumns(host_terms), [], [*sum_cols, *path_terms, *host_terms]
    ).first()

    def prefix_columns(level: str) -> list[Column]:
        return [F.col(name).alias(f"{level}_{name}") for name in ("seen", "good")]

    sites = lookup(
        paths.select(_HOST, _PATH, *prefix_columns("path")),
        hosts.select(_HOST, *prefix_columns("host")),
        _HOST,
        spread_by=[_PATH],
    )
    site_stats = F.struct("host_seen", "host_good", "path_seen", "path_good").alias(
        _SITE
    )
    sites = materialize(sites.select(_HOST, _PATH, site_stats), "sites")
    if not moments.seen:
        return sites, base_rate, _STRONGEST_PRIOR, _STRONGEST_PRIOR
    return sites, moments.good / moments.seen, *_estimate_prior_strengths(moments)


def _estimate_prior_strengths(moments: Row) -> tuple[float, float]:
    """Estimate the pseudo-counts of the host and path priors using a nested ANOVA.

    A prior's strength is the within-group variance divided by the between-group variance.
    """

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares, 0.0) / weight if weight > 1e-6 else 0.0

    def compute_strength(within: float, between: float) -> float:
        if between <= within / _STRONGEST_PRIOR:
            return _STRONGEST_PRIOR
        return max(within / between, _WEAKEST_PRIOR)

    text_var = estimate_variance(
        moments.squares - moments.path_squares, moments.seen - moments.paths
    )
    path_var = estimate_variance(
        moments.path_squares
        - moments.host_squares
        - (moments.paths - moments.hosts) * text_var,
        moments.seen - moments.sizes_in_host,
    )
    host_var = estimate_variance(
        moments.host_squares
        - moments.good**2 / moments.seen
        - (moments.hosts - 1) * text_var
        - (moments.sizes_in_host - moments.path_sizes / moments.seen) * path_var,
        moments.seen - moments.host_sizes / moments.seen,
    )
    return compute_strength(text_var + path_var, host_var), compute_strength(
        text_var, path_var
    )


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of byte class frequency, length and repetition features per full text."""
    features = np.zeros((len(texts), _N_FEATURES))
    for row, text in zip(features, texts):
        words, lines = text.split(), text.splitlines()
        if not words:
            continue
        class_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
        )
        row[: len(_BYTE_CLASSES)] = np.sqrt(class_counts / len(text))
        row[len(_BYTE_CLASSES) :] = (
            log(len(words)),
            log(len(text) / len(words)),
            log1p(len(set(words))) / log1p(len(words)),
            sum(map(eq, words, words[1:])) / len(words),
            sum(map(eq, words, words[2:])) / len(words),
            len(set(lines)) / len(lines),
        )
    return features
