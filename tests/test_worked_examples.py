"""Query tests on small synthetic datasets with hand-computed expected results."""

import datetime
import math

import pytest

from tablewright.operators.variants import predictors, search
from tablewright.plans.sales_upkeep import repair_warehouse
from tablewright.queries.catalogue import QUERIES
from tests.awkward_data import make_lines_df, write_data_folder
from tests.comparison import rows_of

COHORT = "cohort_merged.vcf.gz"
OTHER = "other.vcf"


def make_date(day):
    return datetime.date(2020, 1, day)


def make_line_rows(lines_by_file):
    rows = [
        (name, line.replace("|", "\t"))
        for name in lines_by_file
        for line in lines_by_file[name]
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=1)]


SALES_EXPORT_FILES = {
    "a.tsv": [
        "Al Ito|1 Rd|Kobe|Japan|East|Tea;Tea;Jam|Drinks;Drinks;Spreads|Hot;Hot;Sweet"
        "|10;9;2|5;2|20200101;20200103;20200104",
        "Al  Ito|2 Rd|Kobe|Japan|East|Jam;Tea|Spreads;Drinks|Sweet;Hot"
        "|2.0;10.0|3;-1|20200102;20200103",
        "cut|line",
    ],
    "b.tsv": ["Bo|3 Rd|Oslo|Japan|West|Tea|Drinks|Hot|9|1|20200105"],
}
VCF_FILES = {
    COHORT: [
        "1|5|.|A|G|bad|PASS|DP=1;DP=2;DB;X=.;E=",
        "#CHROM|POS|ID|REF|ALT|QUAL|FILTER|INFO|FORMAT|SA|SB",
        "1|007|.|A|G,T|10|PASS|Gene.refGene=g1,,g2;SIFT_pred=D;LRT_pred=N;gnomAD_genome_ALL=0.001"
        "|GT:DP|0/1:9|2/2:.",
        "2|9|.|C|T|.|LowQual|Gene.refGene=g1;SIFT_pred=D;LRT_pred=D|GT:DP|./1:2.5",
    ],
    OTHER: [
        "#CHROM|POS|ID|REF|ALT|QUAL|FILTER|INFO|FORMAT|SA",
        "1|7|.|A|G,T|30|PASS|DP=2.5;Gene.refGene=g2;SIFT_pred=T;LRT_pred=N|GT|1/1",
        "1|7|.|A|G,T|40|PASS|Gene.refGene=g3;SIFT_pred=x;M-CAP_pred=D|GT|0/3",
        "chr2|9|.|C|T|50|PASS|SIFT_pred=D;gnomAD_genome_ALL=0.01|GT|0/0",
        "1|x|.|A|G|.|.|DP=bad",
        "1|cut",
        "3|1|.|C|T|.|PASS|MutationAssessor_pred=L|GT|0",
    ],
}
INPUT_TABLES = {
    "wh_region": [(1, "North"), (2, "North"), (3, "South")],
    "wh_country": [
        (10, "Norland", 1),
        (11, "Norland", 2),
        (12, "Sudia", 3),
        (13, "Lost", 99),
    ],
    "wh_customer": [
        (100, "Al", "Ito", "1 Rd", "Kobe", 10),
        (101, "Al", "Ito", "1 Rd", "Kobe", 11),
        (102, "Bo", "", "2 Rd", "Oslo", 12),
        (103, "Cy", "Lee", "3 Rd", "Rome", 13),
        (104, "Di", "Fox", "4 Rd", "Bern", 98),
    ],
    "wh_product_category": [(1, "Drinks", "Hot"), (2, "Spreads", "Sweet")],
    "wh_product": [
        (1, "Tea", 2.5, 1),
        (2, "Jam", 1.005, 2),
        (3, "Tea", 3, 1),
        (4, "Ink", 4, 77),
    ],
    "wh_order_detail": [
        (1, 100, 1, make_date(1), 2),
        (2, 100, 1, make_date(1), 2),
        (3, 100, 2, make_date(4), 1),
        (4, 101, 3, make_date(20), 1),
        (5, 102, 2, make_date(1), 4),
        (6, 102, 55, make_date(16), 1),
        (7, 103, 1, make_date(2), 1),
        (8, 104, 4, make_date(2), -1),
        (9, 999, 1, make_date(31), 4),
    ],
    "sales_export": make_line_rows(SALES_EXPORT_FILES),
    "student_records": [
        *[(1, "Ng, Bo", "law", "a (2019)", "1")] * 2,
        (2, "Ito, Al", "law", "a (2019)", "1"),
        (2, "Fox, Di", None, "a (2019)", "1"),
        (3, "Lee, Cy", "art", "a (2019)", "1"),
    ],
    "raw_scores": [
        (row_id, hw1, hw2, *[None] * 7)
        for row_id, (hw1, hw2) in enumerate(
            [(-5, 80), (30.5, None), (99, None), (math.nan, None)]
        )
    ],
    "gradebook": [
        (1, "a", "", "", "AI_ISSUE", "100", "", "x", "50", "80", "81", None, None),
        (2, "AI_ISSUE", "", "", *["90"] * 9),
        (3, "c", "", "", *["70"] * 5, *[None] * 4),
        (4, "", "", "", *["100"] * 5, "AI_ISSUE", *[None] * 3),
    ],
    "vcf_lines": make_line_rows(VCF_FILES),
}

# Keyed by query name, optionally followed by a colon and a filter condition.
EXPECTED_ROWS = {
    "key_lookup": [
        *[("Country", *row) for row in [("Lost", 13), ("Norland", 11), ("Sudia", 12)]],
        *[
            ("Customer", *row)
            for row in [("Al Ito", 101), ("Bo ", 102), ("Cy Lee", 103)]
        ],
        ("Customer", "Di Fox", 104),
        *[("Product", *row) for row in [("Ink", 4), ("Jam", 2), ("Tea", 3)]],
        *[("ProductCategory", *row) for row in [("Drinks", 1), ("Spreads", 2)]],
        *[("Region", *row) for row in [("North", 2), ("South", 3)]],
    ],
    "overdue_customers": [(100, "Al Ito", make_date(4), 27, 3, 11.01)],
    "category_rank_in_region": [
        ("North", "Drinks", 13.0, 2, 1),
        ("North", "Spreads", 1.01, 1, 2),
        ("South", "Spreads", 4.02, 1, 1),
    ],
    "orphan_order_impact": [
        ("country", 1, -4.0),
        ("customer", 1, 10.0),
        ("nothing", 5, 18.03),
        ("product", 1, None),
        ("region", 1, 2.5),
    ],
    "repeated_order_lines": [(100, 1, make_date(1), 2, 2, 1, 2)],
    "warehouse_repair: action <> 'kept'": [
        ("wh_country", 10, "merged", 11, 2, None),
        ("wh_country", 13, "quarantined", None, None, None),
        ("wh_customer", 100, "merged", 101, 11, None),
        *[("wh_customer", key, "quarantined", None, None, None) for key in (103, 104)],
        *[("wh_order_detail", key, "repointed", key, 101, 1) for key in (1, 2)],
        ("wh_order_detail", 3, "repointed", 3, 101, 2),
        *[
            ("wh_order_detail", key, "quarantined", None, None, None)
            for key in (6, 7, 8, 9)
        ],
        ("wh_product", 4, "quarantined", None, None, None),
        ("wh_region", 1, "merged", 2, None, None),
    ],
    "export_name_conflicts": [
        ("Country", "Japan", 2, 3),
        ("Customer", "Al Ito", 2, 2),
        ("Product", "Jam", 2, 2),
        ("Product", "Tea", 3, 3),
    ],
    "price_resolution_drift": [
        ("Jam", 1, 2.0, 6.0, 6.0, 0.0),
        ("Tea", 4, 9.0, 67.0, 63.0, -4.0),
    ],
    "export_file_reconciliation": [("a.tsv", 2, 1, 4, 1, 1), ("b.tsv", 1, 0, 1, 0, 0)],
    "product_price_history": [
        ("Jam", 1, 2.0, make_date(2), None, 1),
        ("Tea", 1, 10.0, make_date(1), make_date(5), 3),
        ("Tea", 2, 9.0, make_date(5), None, 1),
    ],
    "export_dependency_profile: determinant = 'ProductName' AND dependent LIKE 'Product%'": [
        ("ProductName", "ProductCategory", 2, 0, 0, True),
        ("ProductName", "ProductCategoryDescription", 2, 0, 0, True),
        ("ProductName", "ProductUnitPrice", 2, 1, 2, False),
    ],
    "student_id_conflicts": [(1, 2, 1, 1, 1), (2, 2, 2, 2, 1)],
    "compare_score_stats": [
        ("Exam1", None, None, 75, 20, None, None),
        ("Exam2", None, None, 25, 8, None, None),
        ("Exam3", None, None, 45, 9, None, None),
        ("Exam4", None, None, 35, 10, None, None),
        ("Hw1", 26.67, 25.17, 35, 9, 8.33, 16.17),
        ("Hw2", 80, None, 75, 15, 5, None),
        ("Hw3", None, None, 25, 7, None, None),
        ("Hw4", None, None, 45, 10, None, None),
        ("Hw5", None, None, 45, 5, None, None),
    ],
    "impute_scores: row_id = 1 OR assessment = 'Exam4'": [
        (1, "Exam1", 80, "given"),
        (1, "Exam2", 81, "given"),
        (1, "Exam3", 80, "filled"),
        (1, "Exam4", 80, "filled"),
        (1, "Hw1", 0, "flag"),
        (1, "Hw2", 100, "given"),
        (1, "Hw3", 50, "filled"),
        (1, "Hw4", 50, "filled"),
        (1, "Hw5", 50, "given"),
        (2, "Exam4", 90, "given"),
        (3, "Exam4", None, "missing"),
        (4, "Exam4", 0, "filled"),
    ],
    "flag_grade_impact": [
        (1, "a", 1, 73, "B", 79, "B", 6),
        (4, None, 1, 25, "F", None, "F", None),
    ],
    "letter_grade_distribution": [
        ("A", False, 1, 0, 90),
        ("B", True, 1, 0, 73),
        ("F", False, 1, 1, None),
        ("F", True, 1, 0, 25),
    ],
    "extract_info: line_id NOT BETWEEN 3 AND 8": [
        (1, "DP=1;DP=2;DB;X=.;E="),
        (11, "MutationAssessor_pred=L"),
    ],
    "info_values: length(info_key) < 3": [
        ("DP", "1"),
        ("DP", "2"),
        ("DP", "2.5"),
        ("E", ""),
    ],
    "info_type_drift": [("DP", "float", 1, 6), ("DP", "int", 1, 1)],
    "infer_sample_field_types": [("DP", "float", 3, 1), ("GT", "str", 7, 0)],
    "vcf_line_audit": [
        (1, COHORT, "bad_qual", False),
        (1, COHORT, "no_header", False),
        (4, COHORT, "sample_count", False),
        (9, OTHER, "bad_pos", True),
        (10, OTHER, "few_fields", True),
    ],
    "find_variants_batch": [
        ("1", 5, "A", "G", 0, 0, None),
        ("1", 7, "A", "G,T", 2, 1, 40),
        ("2", 9, "C", "T", 0, 0, None),
    ],
    "cohort_allele_frequencies": [
        ("1", 5, "A", "G", 0, 0, 0, 0, None),
        ("1", 7, "A", "G", 2, 4, 2, 1, 0.5),
        ("1", 7, "A", "T", 2, 4, 2, 1, 0.5),
        ("2", 9, "C", "T", 0, 0, 0, 0, None),
        ("3", 1, "C", "T", 1, 1, 0, 0, 0),
        ("chr2", 9, "C", "T", 1, 2, 0, 0, 0),
    ],
    "gene_damage_ranking": [("g1", 2, 2, 3.0, 1), ("g2", 1, 1, 1.0, 2)],
    "rare_damaging_variants": [
        (3, "1", 7, "A", "G,T", "g1,,g2", 0.001, 1.0),
        (11, "3", 1, "C", "T", None, None, 0.25),
    ],
    "predictor_agreement: both_present > 0": [
        ("LRT_pred", "SIFT_pred", 3, 1, 1, 2 / 3)
    ],
    "predictor_code_audit": [
        ("LRT_pred", "D", "weighted", 1, 1),
        ("LRT_pred", "N", "weighted", 0, 2),
        ("M-CAP_pred", "D", "ignored_key", None, 1),
        ("MutationAssessor_pred", "L", "weighted", 0.25, 1),
        ("SIFT_pred", "D", "weighted", 1, 3),
        ("SIFT_pred", "T", "weighted", 0, 1),
        ("SIFT_pred", "x", "unknown_code", None, 1),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("worked"), INPUT_TABLES)


@pytest.mark.parametrize("case", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, worked_dir, case):
    query_name, _, condition = case.partition(":")
    assert (
        rows_of(QUERIES[query_name](spark, worked_dir).filter(condition or "true"))
        == EXPECTED_ROWS[case]
    )


def test_repair_quarantines_orphans_and_is_idempotent(spark, worked_dir, tmp_path):
    repair_warehouse(spark, worked_dir, str(tmp_path / "once"))
    orphans_df = spark.read.parquet(
        str(tmp_path / "once" / "quarantine" / "wh_order_detail")
    )
    assert rows_of(orphans_df)[:2] == [
        (6, 102, 55, make_date(16), 1, "ProductID"),
        (7, 103, 1, make_date(2), 1, "CustomerID"),
    ]
    second_run_df = repair_warehouse(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    )
    assert rows_of(second_run_df.groupBy("action").count()) == [("kept", 16)]


def test_predictor_codes_have_expected_weights(spark):
    codes_by_weight = {
        1.0: """FATHMM=D LRT=D MetaLR=D MetaSVM=D MutationAssessor=H
            MutationTaster=D MutationTaster=A
            PROVEAN=D Polyphen2_HDIV=D Polyphen2_HVAR=D SIFT=D fathmm_MKL_coding=D""",
        0.5: "MutationAssessor=M Polyphen2_HDIV=P Polyphen2_HVAR=P",
        0.25: "MutationAssessor=L",
        0.0: """FATHMM=T LRT=N LRT=U MetaLR=T MetaSVM=T MutationAssessor=N MutationTaster=P
            MutationTaster=N PROVEAN=N Polyphen2_HDIV=B Polyphen2_HVAR=B SIFT=T
            fathmm_MKL_coding=N""",
    }
    expected = {
        code.replace("=", "_pred="): weight
        for weight, codes in codes_by_weight.items()
        for code in codes.split()
    }
    lines_df = make_lines_df(spark, *[f"1|1|.|A|G|.|.|{info}" for info in expected])
    scores_df = predictors.score_lines(lines_df)
    assert (
        dict(scores_df.select("INFO", predictors.SCORE_SUM_COLUMN).collect())
        == expected
    )
    assert sum(map(len, predictors.WEIGHTS.values())) == len(expected)


def test_lookup_default_info_keys():
    values_by_template = {
        "{}": "AC AF AN DP FS MQ QD SOR VQSLOD ExcessHet culprit Eigen"
        " ANNOVAR_DATE cytoBand avsnp150 snp138NonFlagged",
        "MLE{}": "AC AF",
        "{}RankSum": "BaseQ Clipping MQ ReadPos",
        "{}.ensGene": "Func Gene GeneDetail",
        "{}.refGene": "Func Gene GeneDetail",
        "CADD13_{}": "PHRED RawScore",
        "1000g2015aug_{}": "afr all amr eur sas",
        "Kaviar_{}": "AC AF AN",
        "gnomAD_genome_{}": "AFR ALL AMR ASJ EAS FIN NFE OTH",
    }
    expected_keys = [
        template.format(value)
        for template, values in values_by_template.items()
        for value in values.split()
    ]
    assert sorted(search.DEFAULT_INFO_KEYS) == sorted(expected_keys)
