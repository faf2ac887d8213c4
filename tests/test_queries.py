"""Compare each query that has an exact result with its reference SQL."""

import re
from pathlib import Path

import pytest

from tablewright.queries import (
    catalogue,
    gradebook,
    gradebook_sql,
    sales_load,
    sales_load_sql,
    sales_reports,
    sales_reports_sql,
    sales_upkeep,
    sales_upkeep_sql,
    streams,
    students,
    students_sql,
    variants,
    variants_sql,
)
from tablewright.runtime.concurrency import map_concurrently
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    sales_load.read_sales_tsv: sales_load_sql.EXPORT_FIELDS,
    sales_load.sales_export_quarantine: sales_load_sql.REJECTED_LINES,
    sales_load.build_region: sales_load_sql.REGION_TABLE,
    sales_load.build_country: sales_load_sql.COUNTRY_TABLE,
    sales_load.build_customer: sales_load_sql.CUSTOMER_TABLE,
    sales_load.build_product_category: sales_load_sql.PRODUCT_CATEGORY_TABLE,
    sales_load.build_product: sales_load_sql.PRODUCT_TABLE,
    sales_load.build_order_detail: sales_load_sql.ORDER_DETAIL_TABLE,
    sales_load.sales_warehouse_load: sales_load_sql.LINKED_ORDER_LINES,
    sales_load.sales_load_and_report: sales_load_sql.REPORT_CONTROL_ROWS,
    sales_load.export_file_reconciliation: sales_load_sql.FILE_RECONCILIATION,
    sales_load.export_name_conflicts: sales_load_sql.NAME_CONFLICTS,
    sales_load.price_resolution_drift: sales_load_sql.PRICE_DRIFT,
    sales_load.product_price_history: sales_load_sql.PRICE_PERIODS,
    sales_load.export_dependency_profile: sales_load_sql.FIELD_DEPENDENCIES,
    sales_upkeep.key_lookup: sales_upkeep_sql.KEY_LOOKUP,
    sales_upkeep.check_constraints: sales_upkeep_sql.CONSTRAINT_VIOLATIONS,
    sales_upkeep.orphan_order_impact: sales_upkeep_sql.SALES_BY_MISSING_DIMENSION,
    sales_upkeep.repeated_order_lines: sales_upkeep_sql.DUPLICATE_ORDER_LINES,
    sales_upkeep.cascade_delete: sales_upkeep_sql.KEYS_AFTER_CASCADE_DELETE,
    sales_upkeep.warehouse_repair: sales_upkeep_sql.REPAIR_OUTCOMES,
    sales_upkeep.customer_upsert: sales_upkeep_sql.MERGED_CUSTOMERS,
    sales_upkeep.product_upsert: sales_upkeep_sql.MERGED_PRODUCTS,
    sales_upkeep.order_detail_append: sales_upkeep_sql.APPENDED_ORDER_LINES,
    sales_upkeep.sales_export_merge: sales_upkeep_sql.ORDER_LINES_AFTER_MERGE,
    sales_reports.customer_order_lines: sales_reports_sql.CUSTOMER_ORDER_LINES,
    sales_reports.customer_total: sales_reports_sql.CUSTOMER_TOTAL,
    sales_reports.customer_totals: sales_reports_sql.CUSTOMER_TOTALS,
    sales_reports.region_totals: sales_reports_sql.REGION_TOTALS,
    sales_reports.country_totals: sales_reports_sql.COUNTRY_TOTALS,
    sales_reports.country_rank_in_region: sales_reports_sql.COUNTRY_RANK_IN_REGION,
    sales_reports.top_country_per_region: sales_reports_sql.TOP_COUNTRY_PER_REGION,
    sales_reports.quarterly_customer_sales: sales_reports_sql.QUARTERLY_CUSTOMER_SALES,
    sales_reports.top_customers_per_quarter: sales_reports_sql.TOP_CUSTOMERS_PER_QUARTER,
    sales_reports.monthly_sales_rank: sales_reports_sql.MONTHLY_SALES_RANK,
    sales_reports.max_days_without_order: sales_reports_sql.MAX_DAYS_WITHOUT_ORDER,
    sales_reports.overdue_customers: sales_reports_sql.OVERDUE_CUSTOMERS,
    sales_reports.category_rank_in_region: sales_reports_sql.CATEGORY_RANK_IN_REGION,
    students.build_degrees: students_sql.DEGREES,
    students.build_exams: students_sql.EXAMS,
    students.build_students: students_sql.STUDENTS,
    students.build_exam_scores: students_sql.EXAM_SCORES,
    students.student_record_quarantine: students_sql.REJECTED_RECORDS,
    students.student_id_conflicts: students_sql.ID_CONFLICTS,
    students.exams_by_year: students_sql.EXAMS_BY_YEAR,
    students.degree_counts: students_sql.DEGREE_COUNTS,
    students.exam_averages: students_sql.EXAM_AVERAGES,
    students.degree_averages: students_sql.DEGREE_AVERAGES,
    students.top_students: students_sql.TOP_STUDENTS,
    students.student_load_and_report: students_sql.REPORT_LISTING,
    gradebook.build_roster: gradebook_sql.ROSTER,
    gradebook.clip_scores: gradebook_sql.CLIPPED_SCORES,
    gradebook.compare_score_stats: gradebook_sql.SCORE_STATS,
    gradebook.class_scores_prepare: gradebook_sql.CLASS_PERCENTS,
    gradebook.raw_scores_to_grades: gradebook_sql.GRADES_FROM_RAW_POINTS,
    gradebook.gradebook_flag_report: gradebook_sql.FLAGGED_ROWS,
    gradebook.gradebook_invalid_cells: gradebook_sql.INVALID_CELLS,
    gradebook.impute_scores: gradebook_sql.IMPUTED_SCORES,
    gradebook.final_grades: gradebook_sql.FINAL_GRADES,
    gradebook.gradebook_grade_report: gradebook_sql.GRADE_REPORT,
    gradebook.letter_grade_distribution: gradebook_sql.LETTER_DISTRIBUTION,
    gradebook.flag_grade_impact: gradebook_sql.FLAG_IMPACT,
    gradebook.infer_column_types: gradebook_sql.COLUMN_TYPES,
    variants.parse_variants: variants_sql.VARIANT_LINES,
    variants.import_vcf_nested: variants_sql.STORED_AND_REJECTED_LINES,
    variants.parse_samples: variants_sql.SAMPLE_VALUES,
    variants.infer_sample_field_types: variants_sql.SAMPLE_FIELD_TYPES,
    variants.sample_call_summary: variants_sql.SAMPLE_CALLS,
    variants.cohort_allele_frequencies: variants_sql.ALLELE_FREQUENCIES,
    variants.vcf_line_audit: variants_sql.LINE_ISSUES,
    variants.extract_info: variants_sql.RAW_INFO,
    variants.info_values: variants_sql.INFO_VALUES,
    variants.infer_info_types: variants_sql.INFO_TYPES,
    variants.info_type_drift: variants_sql.INFO_TYPE_DRIFT,
    variants.vcf_to_typed_json: variants_sql.TYPED_INFO_VALUES,
    variants.find_variants_batch: variants_sql.COHORT_SITE_MATCHES,
    variants.predictor_code_audit: variants_sql.PREDICTOR_CODES,
    variants.predictor_agreement: variants_sql.PREDICTOR_AGREEMENT,
    variants.gene_damage_ranking: variants_sql.GENE_RANKING,
    variants.sample_damage_burden: variants_sql.SAMPLE_BURDEN,
    variants.rare_damaging_variants: variants_sql.RARE_DAMAGING_VARIANTS,
    streams.stream_export_ingest: sales_load_sql.ORDER_ITEMS,
    streams.stream_quarterly_region_sales: sales_reports_sql.QUARTERLY_REGION_SALES,
    streams.stream_longest_order_gap: sales_reports_sql.LONGEST_ORDER_GAP,
    streams.stream_nonzero_predictors: variants_sql.DAMAGING_LINES,
    streams.stream_info_types: variants_sql.INFO_TYPE_REGISTRY,
    streams.stream_latest_grades: gradebook_sql.LATEST_GRADES,
}

# Together, these queries cover every code path that is only used for large tables.
SIZE_DEPENDENT_QUERIES = [
    sales_load.sales_warehouse_load,
    sales_upkeep.cascade_delete,
    sales_upkeep.warehouse_repair,
    sales_upkeep.customer_upsert,
    sales_upkeep.order_detail_append,
    sales_upkeep.orphan_order_impact,
    sales_reports.customer_order_lines,
    sales_reports.country_rank_in_region,
    sales_reports.max_days_without_order,
    sales_reports.overdue_customers,
    sales_reports.category_rank_in_region,
    students.student_id_conflicts,
    students.student_load_and_report,
    variants.gene_damage_ranking,
    streams.stream_quarterly_region_sales,
]

# Control totals sum doubles. Above 2^53, the two engines cast the same double to different decimals.
TOLERANCES = {sales_load.sales_load_and_report: 1e-15}


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, query):
    def check_dataset(data_dir):
        assert_matches_sql(
            query(spark, data_dir),
            data_dir,
            REFERENCE_SQL[query],
            TOLERANCES.get(query, 0.0),
        )

    # Query planning dominates on tables this small, so the three runs benefit from concurrency.
    map_concurrently(spark, check_dataset, [sample_dir, awkward_dir, empty_dir])


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_table_plans_match_sql_and_survive_executor_loss(
    spark, awkward_dir, as_if_large, query
):
    result_df = query(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, REFERENCE_SQL[query])
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, awkward_dir, REFERENCE_SQL[query])


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(
        catalogue.QUERIES
    )
