"""Learn predictor weights from clinical significance labels instead of using fixed weights."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.variants import predictors, vcf
from tablewright.operators.variants.info import CLINICAL_SIGNIFICANCE_KEY
from tablewright.operators.variants.predictors import (
    SCORE_SUM_COLUMN,
    WEIGHTS,
    Weights,
    code_columns,
)
from tablewright.runtime.scratch import checkpoint, materialize

_PATHOGENIC_LABELS = ("Pathogenic", "Likely_pathogenic")
_BENIGN_LABELS = ("Benign", "Likely_benign")
_HOLDOUT_MODULUS = 4

# Precision of the Gaussian prior (L2 penalty) on each code's weight. Matters only for rare codes.
_PRIOR_PRECISION = 2.0


def predict_pathogenicity(lines: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Fit a logistic model with one weight per predictor code, and apply it to all scored lines.

    Returns ``line_id``, the ``label`` from CLNSIG, a ``held_out`` flag, the fixed-weight score and
    the ``probability`` of being pathogenic, which is null unless the training set has both classes.
    The holdout split is by position, so a recurring site cannot leak between the two sets.
    """
    annotated_df = predictors.score_lines(
        lines, weights, verdict=CLINICAL_SIGNIFICANCE_KEY
    )
    significance = F.col("verdict")
    label = F.when(significance.isin(*_PATHOGENIC_LABELS), 1).when(
        significance.isin(*_BENIGN_LABELS), 0
    )
    labelled_df = vcf.cast_numeric_fields(
        predictors.filter_scored(annotated_df)
    ).select(
        "line_id",
        label.cast("long").alias("label"),
        (F.col("POS") % _HOLDOUT_MODULUS == 0).alias("held_out"),
        SCORE_SUM_COLUMN,
        *code_columns(weights).values(),
    )
    scored_df = materialize(labelled_df, "scored-lines")
    probability = _fit_logistic_model(
        scored_df.filter(F.isnotnull("label") & ~F.col("held_out")), weights
    )
    return scored_df.select(
        "line_id",
        "label",
        "held_out",
        SCORE_SUM_COLUMN,
        probability.alias("probability"),
    )


def _fit_logistic_model(train_df: DataFrame, weights: Weights) -> Column:
    """Fit the model and return its probability as an expression over the predictor code columns.

    Identical rows are aggregated into one weighted example, so iteration cost does not grow with
    the input size.
    """
    code_cols = code_columns(weights)
    examples_df = checkpoint(train_df.groupBy("label", *code_cols.values()).count())
    label_counts = dict(examples_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return F.lit(None).cast("double")

    features = [
        code_cols[key].eqNullSafe(code)
        for key, codes in weights.items()
        for code in codes
    ]
    feature_vector = array_to_vector(F.array(*features).cast("array<double>"))
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / sum(label_counts.values()),
        standardization=False,
        tol=1e-4,
    ).fit(examples_df.withColumn("features", feature_vector))

    coefficients = map(float, model.coefficients)
    terms = [
        predictors.lookup_weight(
            code_cols[key], {code: next(coefficients) for code in codes}
        )
        for key, codes in weights.items()
    ]
    return 1 / (1 + F.exp(-reduce(add, terms, F.lit(model.intercept))))
