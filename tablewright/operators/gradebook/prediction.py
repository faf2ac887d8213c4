"""Predict an assessment score from a student's other scores to improve on row-mean imputation."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.across import row_mean
from tablewright.operators.gradebook.cells import parse_scores
from tablewright.operators.gradebook.scheme import DEFAULT_SCHEME, Scheme
from tablewright.runtime.scratch import materialize

_HOLDOUT_MODULUS = 4
_L2_PENALTY = 0.01


def predict_assessment(
    gradebook_df: DataFrame, target: str, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Fit a linear regression on the ``target`` score and predict it for every row.

    Returns ``row_id``, the ``actual`` score, the ``row_mean`` of the other scores in its group,
    ``held_out`` and ``predicted``. Held-out rows are excluded from training so that the model can
    be compared fairly with the row-mean baseline. Flagged cells are treated as missing. The model
    uses the normal equation solver, so it needs no iterations.
    """
    group_columns = [
        name for names in scheme.groups.values() if target in names for name in names
    ]
    group_columns.remove(target)
    scores_df = parse_scores(gradebook_df, scheme, flag_value=None)
    scores_df = materialize(
        scores_df.select("row_id", *scheme.names), "scores"
    ).withColumns(
        {
            "actual": F.col(target),
            "row_mean": row_mean(group_columns),
            "held_out": F.col("row_id") % _HOLDOUT_MODULUS == 0,
        }
    )
    features_df = _with_features(scores_df, target, scheme)
    train_df = features_df.filter(F.col("actual").isNotNull() & ~F.col("held_out"))
    prediction = (
        F.lit(None).cast("double")
        if train_df.isEmpty()
        else _clip_percent(_fit_linear_model(train_df))
    )
    return features_df.select(
        "row_id", "actual", "row_mean", "held_out", prediction.alias("predicted")
    )


def _with_features(scores_df: DataFrame, target: str, scheme: Scheme) -> DataFrame:
    """Add ``features``: the non-target scores and an all-missing indicator for each group.

    Scores are clipped to 0..100 so that a typo cannot distort the fit. Missing scores are imputed
    with their group's mean, falling back to the overall row mean.
    """
    predictor_columns = [name for name in scheme.names if name != target]
    columns_by_mean = {
        f"_{group}_mean": [name for name in names if name != target]
        for group, names in scheme.groups.items()
    }
    means = {
        name: row_mean(columns)
        for name, columns in {**columns_by_mean, "_mean": predictor_columns}.items()
    }
    features = [
        F.coalesce(name, group_mean, "_mean", F.lit(0.0))
        for group_mean, names in columns_by_mean.items()
        for name in names
    ]
    features += [F.isnull(mean).cast("double") for mean in means]
    return (
        scores_df.withColumns(
            {name: _clip_percent(F.col(name)) for name in predictor_columns}
        )
        .withColumns(means)
        .withColumn("features", F.array(*features))
    )


def _fit_linear_model(train_df: DataFrame) -> Column:
    """Fit a linear regression and return it as a column expression over ``features``."""
    labeled_df = train_df.select(
        array_to_vector("features").alias("features"),
        _clip_percent(F.col("actual")).alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(labeled_df)
    weights = map(float, model.coefficients)
    terms = [F.get("features", index) * weight for index, weight in enumerate(weights)]
    return reduce(add, terms, F.lit(model.intercept))


def _clip_percent(score: Column) -> Column:
    return F.when(score < 0, 0.0).when(score > 100, 100.0).otherwise(score)
