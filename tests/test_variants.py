"""Tests for the variant jobs, using small synthetic files with hand-computed results."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.operators import as_of
from tablewright.operators.variants import (
    damage,
    predictors,
    samples,
    search,
    typed,
    vcf,
)
from tablewright.plans import variants as jobs
from tablewright.queries import variants, variants_sql
from tablewright.sources.variants import read_records, read_vcf
from tests.awkward_data import make_lines_df
from tests.comparison import assert_matches_sql, rows_of, run_sql

UNCOMPRESSED_VCF_TEXT = """##fileformat=VCFv4.2
#CHROM|POS|ID|REF|ALT|QUAL|FILTER|INFO|FORMAT|SA|SB
1|0100|.|A|G|10.5|PASS|AC=1;AF=0.5;Gene.refGene=x=7;SIFT_pred=D;MutationAssessor_pred=L;DB\
|GT:DP|0/1:9|./.
1|200|.|C|T|.|PASS|AC=2;AC=003;AC=.;AF=1;ac=x;SIFT_pred=T|GT|1/1|0/0
1|cut
"""
COMPRESSED_VCF_TEXT = """#CHROM|POS|ID|REF|ALT|QUAL|FILTER|INFO|FORMAT|SC
X|300|.|G|A|30|PASS|AF=nan;SIFT_pred=.;fathmm-MKL_coding_pred=D|GT:DP|0/1:.|0/0:5
X|400|.|G|A|30|PASS|SIFT_pred=D;LRT_pred=nan
"""


def read_json_records(directory):
    lines = [
        line
        for part_file in Path(directory).rglob("*.json")
        for line in part_file.open()
    ]
    return sorted(map(json.loads, lines), key=lambda record: int(record["POS"]))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    vcf_dir = tmp_path_factory.mktemp("vcf")
    (vcf_dir / "a.vcf").write_text(UNCOMPRESSED_VCF_TEXT.replace("|", "\t"))
    (vcf_dir / "b.vcf.gz").write_bytes(
        gzip.compress(COMPRESSED_VCF_TEXT.replace("|", "\t").encode())
    )
    return str(vcf_dir)


@pytest.fixture(scope="module")
def converted(spark, source, tmp_path_factory):
    """Convert the VCF files to JSON twice to exercise idempotency and return the output path."""
    output_dir = str(tmp_path_factory.mktemp("converted"))
    for _ in range(2):
        jobs.convert_to_json(spark, source, output_dir)
    return output_dir


def test_read_vcf_uses_per_file_headers(spark, source):
    assert dict(read_vcf(spark, source).records.select("POS", "SAMPLE").collect()) == {
        "0100": {"SA": {"GT": "0/1", "DP": "9"}, "SB": {"GT": "./."}},
        "200": {"SA": {"GT": "1/1"}, "SB": {"GT": "0/0"}},
        "300": {"SC": {"GT": "0/1", "DP": "."}},
        "400": {},
    }


def test_import_loads_or_rejects_every_data_line(spark, source, tmp_path):
    for _ in range(2):
        records_df, rejected_df = jobs.import_variants(spark, source, str(tmp_path))
    assert rows_of(records_df.select("line_id", samples.serialize_samples())) == [
        (3, "SA:DP=9:GT=0/1\tSB:GT=./."),
        (4, "SA:GT=1/1\tSB:GT=0/0"),
        (7, "SC:DP=.:GT=0/1"),
        (8, ""),
    ]
    assert rows_of(rejected_df) == [(5, "a.vcf", "few_fields", "1\tcut")]


def test_sample_values_from_vcf_files_match_lines_table(
    spark, sample_dir, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    lines_by_file_sql = (
        "SELECT file_name, list(line_text ORDER BY line_id) FROM vcf_lines GROUP BY 1"
    )
    for name, lines in run_sql(sample_dir, lines_by_file_sql):
        content = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    records_df = read_vcf(spark, str(tmp_path)).records
    calls_df = records_df.select(F.explode("SAMPLE").alias("sample_name", "call"))
    values_df = calls_df.select(
        "sample_name", F.explode("call").alias("format_key", "format_value")
    )
    expected_sql = f"SELECT * EXCLUDE (line_id) FROM ({variants_sql.SAMPLE_VALUES})"
    assert_matches_sql(values_df, sample_dir, expected_sql)


def test_json_output_has_typed_values(spark, converted):
    records = read_json_records(f"{converted}/records")
    assert [record["POS"] for record in records] == [100, 200, 300, 400]
    assert repr(records[1]["INFO"]) == repr(
        {"AC": 3, "AF": 1.0, "ac": "x", "SIFT_pred": "T"}
    )
    assert records[2] == {
        **{
            "line_id": 7,
            "CHROM": "X",
            "POS": 300,
            "ID": ".",
            "REF": "G",
            "ALT": "A",
            "QUAL": 30.0,
        },
        "FILTER": "PASS",
        "INFO": {"AF": None, "fathmm-MKL_coding_pred": "D"},
        "SAMPLE": {"SC": {"GT": "0/1", "DP": "."}},
    }
    rejected_df = spark.read.parquet(f"{converted}/quarantine/lines")
    assert rows_of(rejected_df) == [(5, "a.vcf", "few_fields", "1\tcut")]


def test_lookup_returns_full_record_with_default_info_keys(spark, converted):
    matches_df = jobs.find_variant(spark, "1", "A", "G", 100, f"{converted}/records")
    (match,) = matches_df.withColumn("INFO", F.to_json("INFO")).collect()
    assert json.loads(match.INFO) == {"AC": 1, "AF": 0.5, "Gene.refGene": "x=7"}
    assert (match.QUAL, match.SAMPLE["SA"]) == (10.5, {"GT": "0/1", "DP": "9"})
    assert jobs.find_variant(
        spark, "chr1", "A", "G", 100, f"{converted}/records"
    ).isEmpty()
    assert len(set(search.DEFAULT_INFO_KEYS)) == 46


def test_lookup_prunes_to_one_bucket_and_matches_full_scan(spark, sample_dir, tmp_path):
    records_df = jobs.convert_to_json(
        spark, variants.vcf_path(sample_dir), str(tmp_path)
    )
    site = (
        records_df.groupBy("CHROM", "REF", "ALT", "POS")
        .count()
        .orderBy(F.desc("count"))
        .first()
    )
    pruned_df, full_scan_df = (
        jobs.find_variant(spark, *site[:4], f"{tmp_path}/records{glob}")
        for glob in ("", "/s*")
    )
    buckets = [
        {Path(file).parent for file in df.inputFiles()}
        for df in (pruned_df, full_scan_df)
    ]
    assert list(map(len, buckets)) == [1, 16]
    assert pruned_df.count() == site["count"] > 1
    assert sorted(pruned_df.toJSON().collect()) == sorted(
        full_scan_df.toJSON().collect()
    )


def test_wide_table_has_typed_column_per_info_key(spark, tmp_path, capsys):
    common_info = ";".join(f"K{i}={i}" for i in range(599))
    lines = [f"1\t{pos}\t.\tA\tG\t.\t.\t{common_info}" for pos in range(3)]
    (tmp_path / "a.vcf").write_text("\n".join(lines) + ";rarest=7")
    wide_df = jobs.store_wide_table(
        spark, str(tmp_path / "a.vcf"), str(tmp_path / "out")
    )
    assert [dtype for name, dtype in wide_df.dtypes if name.startswith("INFO_")] == [
        "bigint"
    ] * 600
    matches_df = wide_df.filter("INFO_rarest = 7").select("POS", "INFO_K598")
    matches_df.explain("formatted")
    assert (
        rows_of(matches_df) == [(2, 598)]
        and "EqualTo(INFO_rarest,7)" in capsys.readouterr().out
    )


def test_wide_table_lookup_pushes_down_predicates(spark, source, tmp_path, capsys):
    jobs.store_wide_table(spark, source, str(tmp_path))
    matches_df = jobs.find_in_table(
        spark, "1", "C", "T", 200, str(tmp_path / jobs.WIDE_TABLE)
    )
    assert rows_of(matches_df.select("INFO_AC", "INFO_AF", "INFO_ac_2")) == [
        (3, 1.0, "x")
    ]
    matches_df.explain("formatted")
    assert "EqualTo(CHROM,1), EqualTo(POS,200)" in capsys.readouterr().out


def test_calls_are_counted_by_zygosity(spark):
    calls = ["0/0:10", "0:x", "1/1:20", "0/1", "1/11:.", "./1:30"]
    header = "#CHROM|POS|ID|REF|ALT|QUAL|FILTER|INFO|FORMAT|SA"
    lines_df = make_lines_df(
        spark, header, *[f"1|1|.|A|G|.|.|.|GT:DP|{call}" for call in calls]
    )
    summary_df = samples.summarize_calls(
        vcf.with_header(vcf.parse_variant_lines(lines_df), lines_df)
    )
    assert rows_of(summary_df) == [("SA", 2, 1, 2, 1, 20.0)]


def test_parses_all_samples_in_large_cohort(spark):
    names = [f"S{i}" for i in range(5000)]
    header = "|".join(["#CHROM|POS|ID|REF|ALT|QUAL|FILTER|INFO|FORMAT", *names])
    calls = "|".join(f"0/1:{i}" for i in range(len(names)))
    variant_lines = [
        f"1|{pos}|.|A|G|.|.|SIFT_pred=D|GT:DP|{calls}" for pos in range(100)
    ]
    lines_df = make_lines_df(spark, header, *variant_lines)

    summary_df = samples.summarize_calls(
        vcf.with_header(vcf.parse_variant_lines(lines_df), lines_df)
    )
    assert rows_of(summary_df) == sorted(
        (name, 0, 0, 100, 0, int(name[1:])) for name in names
    )
    assert rows_of(damage.compute_sample_burden(lines_df)) == sorted(
        (name, 100, 100, 100) for name in names
    )


def test_record_summaries(spark, converted):
    summary_df = typed.summarize_records(read_records(spark, f"{converted}/records"))
    assert [row[-4:] for row in rows_of(summary_df)] == [
        ("x=7", 5, 2, 3),
        (None, 4, 2, 2),
        (None, 2, 1, 2),
        (None, 2, 0, 0),
    ]


def test_scores_match_between_stored_records_and_vcf_files(
    spark, source, converted, tmp_path
):
    record_scores_df = jobs.score_records(
        spark, f"{converted}/records", str(tmp_path / "a")
    )
    file_scores_df = jobs.score_files(spark, source, str(tmp_path / "b"))
    assert rows_of(file_scores_df.select("POS", predictors.SCORE_SUM_COLUMN)) == [
        ("0100", 1.25),
        ("200", 0.0),
    ]
    assert rows_of(record_scores_df.drop("line_id", "POS")) == rows_of(
        file_scores_df.drop("POS")
    )
    rejected_records_df = spark.read.parquet(
        str(tmp_path / "a" / jobs.REJECTED_RECORDS)
    )
    assert rows_of(rejected_records_df.select("POS", "reason")) == [
        (400, "unknown_code")
    ]
    rejected_lines_df = spark.read.parquet(str(tmp_path / "b" / jobs.REJECTED_LINES))
    assert rows_of(rejected_lines_df.select("line_id", "file_name", "reason")) == [
        (5, "a.vcf", "few_fields"),
        (8, "b.vcf.gz", "unknown_code"),
    ]


def test_writes_harmful_scores_alongside_input(spark, source, tmp_path):
    for _ in range(2):
        jobs.score_files(spark, source, str(tmp_path))
        jobs.keep_harmful(spark, str(tmp_path / "scores"), str(tmp_path))
    scores = read_json_records(tmp_path / "scores")
    assert [record["POS"] for record in scores] == ["0100", "200"]
    assert read_json_records(tmp_path / "harmful") == scores[:1]


def test_custom_weights_support_special_characters_in_keys(spark):
    weights = {"fathmm-MKL_coding_pred": {"D": 2.0}, "GERP++.pred": {"x": 0.5}}
    lines_df = make_lines_df(
        spark, "1|1|.|A|G|.|.|fathmm-MKL_coding_pred=D;GERP++.pred=x;GERP_pred=y"
    )
    scores_df = predictors.filter_scored(predictors.line_verdicts(lines_df, weights))
    assert rows_of(scores_df.select(predictors.SCORE_SUM_COLUMN)) == [(2.5,)]


@pytest.mark.parametrize("lines_per_block", [3, 4096])
def test_parse_samples_when_headers_exceed_broadcast_limit(
    spark, awkward_dir, as_if_large, monkeypatch, lines_per_block
):
    monkeypatch.setattr(as_of, "_BROADCAST_MARKERS_PER_GROUP", 0)
    monkeypatch.setattr(as_of, "_POSITIONS_PER_BLOCK", lines_per_block)
    values_df = variants.parse_samples(spark, awkward_dir)
    assert_matches_sql(values_df, awkward_dir, variants_sql.SAMPLE_VALUES)


def test_typed_json_when_keys_exceed_inline_limit(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(typed, "_MAX_INLINED_KEYS", 1)
    values_df = variants.vcf_to_typed_json(spark, awkward_dir)
    assert_matches_sql(values_df, awkward_dir, variants_sql.TYPED_INFO_VALUES)
