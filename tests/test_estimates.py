"""Validate queries with no exact SQL equivalent using brute force, error bounds or holdout data."""

import itertools
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import WHITESPACE
from tablewright.operators.gradebook.prediction import predict_assessment
from tablewright.operators.gradebook.scheme import DEFAULT_SCHEME
from tablewright.operators.students import difficulty
from tablewright.operators.variants.pathogenicity import predict_pathogenicity
from tablewright.plans.variants import store_wide_table
from tablewright.queries import (
    gradebook,
    gradebook_sql,
    sales_reports,
    sales_reports_sql,
    sales_upkeep,
    students,
    students_sql,
    variants,
    variants_sql,
)
from tablewright.sources.gradebook import gradebook_schema
from tests import brute_force
from tests.awkward_data import make_df, make_lines_df
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of, run_sql


def assert_close_counts(estimated, exact):
    """Assert that the last column is within max(2, 5%) of the exact count and the rest match."""
    exact = sorted(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, approx_count), (*_, exact_count) in zip(estimated, exact):
        assert approx_count >= 1 and abs(approx_count - exact_count) <= max(
            2, 0.05 * exact_count
        )


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def sketched_dir(request):
    """Provide data directories, including one large enough to make sketch results approximate."""
    return request.getfixturevalue(request.param)


def test_approx_active_customers_within_tolerance(spark, sketched_dir):
    estimated = rows_of(sales_reports.active_customers_approx(spark, sketched_dir))
    assert_close_counts(
        estimated, run_sql(sketched_dir, sales_reports_sql.EXACT_ACTIVE_CUSTOMERS)
    )


def test_approx_info_cardinalities_within_tolerance(spark, sketched_dir):
    estimated = rows_of(variants.info_cardinality_approx(spark, sketched_dir))
    assert_close_counts(
        estimated, run_sql(sketched_dir, variants_sql.EXACT_INFO_CARDINALITIES)
    )


def test_approx_quartiles_within_one_percent_rank_error(spark, sketched_dir):
    scores = run_sql(sketched_dir, gradebook_sql.PARSED_SCORES)
    actual = {
        row[0]: row[1:]
        for row in gradebook.score_quartiles_approx(spark, sketched_dir).collect()
    }
    assert list(actual) == DEFAULT_SCHEME.names
    for col_idx, (count, min_score, *quartiles, max_score) in enumerate(
        actual.values(), start=1
    ):
        values = np.array([row[col_idx] for row in scores if row[col_idx] is not None])
        assert count == len(values)
        if count == 0:
            assert {min_score, *quartiles, max_score} == {None}
            continue
        assert (min_score, max_score) == (values.min(), values.max())
        for prob, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert quartile in values
            assert (
                (values < quartile).mean() - 0.01
                <= prob
                <= (values <= quartile).mean() + 0.01
            )


def test_duplicate_clusters_match_pairwise_comparison(spark, data_dir):
    customers = run_sql(data_dir, "FROM wh_customer")
    edges = [
        (left[0], right[0])
        for left, right in itertools.combinations(customers, 2)
        if left[5] == right[5]
        and (
            left[1:3] == right[1:3]
            or (left[3:5] == right[3:5] and left[3].strip(WHITESPACE))
        )
    ]
    clusters = brute_force.highest_connected([row[0] for row in customers], edges)
    sizes = Counter(clusters.values())
    expected = sorted(
        (key, cluster, sizes[cluster]) for key, cluster in clusters.items()
    )
    assert (
        rows_of(sales_upkeep.customer_duplicate_clusters(spark, data_dir)) == expected
    )


def test_adjusted_averages_match_brute_force(spark, data_dir):
    expected = brute_force.adjusted_averages(
        run_sql(data_dir, students_sql.EXAM_SCORES)
    )
    assert_same_rows(
        rows_of(students.exam_adjusted_averages(spark, data_dir)), expected, 1e-12
    )


def test_adjusted_averages_when_exams_exceed_vector_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(difficulty, "_MAX_VECTOR_EXAMS", 1)
    scores = run_sql(awkward_dir, students_sql.EXAM_SCORES)
    scores_df = make_df(spark, "StudentID bigint, Exam string, Score bigint", scores)
    actual = rows_of(difficulty.compute_adjusted_averages(scores_df, iterations=3))
    assert_same_rows(actual, brute_force.adjusted_averages(scores, iterations=3), 1e-12)


def test_wide_table_holds_every_typed_value(spark, data_dir):
    wide_df = variants.variant_wide_typed_table(spark, data_dir)
    keys = {
        field.name: field.metadata["info_key"]
        for field in wide_df.schema
        if field.metadata
    }
    actual = {
        (row["line_id"], key): (type(row[column]), row[column])
        for row in (row.asDict() for row in wide_df.collect())
        for column, key in keys.items()
        if row[column] is not None
    }
    expected = {
        (row[0], row[4]): (type(value), value)
        for row in run_sql(data_dir, variants_sql.TYPED_INFO_VALUES)
        for value in row[5:]
        if value is not None
    }
    assert actual == expected


def test_wide_table_handles_panel_with_hundreds_of_keys(spark, sample_dir, tmp_path):
    (tmp_path / "vcf_lines.parquet").symlink_to(f"{sample_dir}/vcf_panel_lines.parquet")
    test_wide_table_holds_every_typed_value(spark, str(tmp_path))


def test_wide_table_stores_unselected_keys_in_typed_map(spark, awkward_dir, tmp_path):
    source_path = variants.vcf_path(awkward_dir)
    wide_df = store_wide_table(
        spark, source_path, str(tmp_path), keys=["SIFT_pred", "absent"]
    )
    assert [field.name for field in wide_df.schema if field.metadata] == [
        "INFO_SIFT_pred"
    ]
    map_entries = {
        (line_id, key): value
        for line_id, other_info_json in wide_df.select(
            "line_id", F.to_json("other_info")
        ).collect()
        for key, value in json.loads(other_info_json).items()
    }
    assert map_entries == {
        (row[0], row[4]): next((value for value in row[5:] if value is not None), None)
        for row in run_sql(awkward_dir, variants_sql.TYPED_INFO_VALUES)
        if row[4] != "SIFT_pred"
    }


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_exam_model_outperforms_row_mean_on_holdout_set(spark, request, folder):
    result_pdf = gradebook.exam4_score_model(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert result_pdf.predicted.between(0, 100).all()
    assert (result_pdf.held_out == (result_pdf.row_id % 4 == 0)).all()
    test = result_pdf[result_pdf.held_out].dropna()
    rmses = [
        np.sqrt(((y_pred - test.actual) ** 2).mean())
        for y_pred in (test.predicted, test.row_mean)
    ]
    assert len(test) >= 300 and rmses[0] <= 0.9 * rmses[1]


def test_exam_model_fits_only_on_training_rows(spark):
    def get_predictions(*rows):
        records = [
            (row_id, "u", "f", "l", *[score] * 8, target)
            for row_id, score, target in rows
        ]
        result_df = predict_assessment(
            make_df(spark, gradebook_schema(), records), "Exam4"
        )
        return [row[-1] for row in rows_of(result_df)]

    assert get_predictions((0, "50", "60"), (1, "50", "AI_ISSUE")) == [None, None]
    assert get_predictions((0, None, "99"), (1, "50", "60")) == [60.0, 60.0]
    train = [(1, "40", "30"), (2, "80", "70"), (3, "1e300", "90")]
    assert get_predictions((0, "60", "0"), *train) == get_predictions(
        (0, "60", "100"), *train
    )


def test_exam_model_handles_malformed_scores(spark, awkward_dir):
    df = gradebook.exam4_score_model(spark, awkward_dir)
    assert df.toPandas().predicted.between(0, 100).all()
    assert_matches_sql(
        df.drop("predicted"), awkward_dir, gradebook_sql.LAST_EXAM_AND_ROW_MEAN
    )


def test_pathogenicity_model_labels_all_scored_lines(spark, data_dir):
    df = variants.predictor_weight_model(spark, data_dir)
    assert df.toPandas().probability.between(0, 1).all()
    assert_matches_sql(df.drop("probability"), data_dir, variants_sql.LABELLED_SCORES)


def test_pathogenicity_model_outperforms_fixed_sum_on_holdout_set(
    spark, large_sample_dir
):
    test = (
        variants.predictor_weight_model(spark, large_sample_dir)
        .where("held_out")
        .toPandas()
    )
    pathogenic = test[test.label == 1]
    benign = test[test.label == 0]
    model_auc, baseline_auc = (
        brute_force.area_under_roc(
            pathogenic[score_col].values, benign[score_col].values
        )
        for score_col in ("probability", "sum_predictor_values")
    )
    assert min(len(pathogenic), len(benign)) >= 300 and model_auc > baseline_auc


def test_pathogenicity_model_requires_both_classes_in_training_set(spark):
    def get_probabilities(benign_position):
        lines_df = make_lines_df(
            spark,
            "1|1|.|A|G|.|PASS|SIFT_pred=D;CLNSIG=Pathogenic",
            f"1|{benign_position}|.|A|G|.|PASS|SIFT_pred=T;CLNSIG=Benign",
        )
        return [row[-1] for row in rows_of(predict_pathogenicity(lines_df))]

    assert get_probabilities(benign_position=4) == [None, None]
    damaging_prob, tolerated_prob = get_probabilities(benign_position=5)
    assert damaging_prob > 0.5 > tolerated_prob
