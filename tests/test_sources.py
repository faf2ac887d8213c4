"""Test the file readers and the output and scratch folder rules, using real files with synthetic data."""

import csv
import gzip
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from tablewright.operators.sales.export import HEADER
from tablewright.runtime import scratch
from tablewright.sources import text_files as text_files_module
from tablewright.sources.gradebook import read_gradebook
from tablewright.sources.json_records import read_json
from tablewright.sources.lines import read_lines, scan_lines, stage_lines
from tablewright.sources.output import OutputFolder
from tablewright.sources.sales import read_sales_tsv
from tablewright.sources.tables import CLASS_ROSTER_SCHEMA, read_table
from tablewright.sources.variants import read_records
from tests.awkward_data import SCHEMAS, generate_edge_case_rows, write_parquet_file
from tests.comparison import rows_of

CSV_HEADER = (
    "username first_name last_name Hw1 Hw2 Hw3 Hw4 Hw5 Exam1 Exam2 Exam3 Exam4".split()
)


def write_csv(path, header, rows, line_end="\r\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *rows])


@pytest.fixture
def text_files(tmp_path):
    """Write plain and gzip files; return their folder and the (file name, line) pairs in read order."""
    lines_by_file = {
        "a b+c%41.txt": [f"line {i}" for i in range(3000)],
        "big.txt.gz": ["", "same", "same", " ü\t"] * 500,
        "empty.txt": [],
        "one/part.txt": ["first"],
        "two/part.txt": ["second", ""],
    }
    for name, lines in lines_by_file.items():
        path = tmp_path / "in put" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(line + "\r\n" for line in lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(tmp_path / "in put"), [
        (name, line) for name in lines_by_file for line in lines_by_file[name]
    ]


@pytest.mark.parametrize("split_bytes", [1000, 1 << 27])
def test_line_ids_follow_read_order(spark, configure, text_files, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    folder, lines = text_files
    expected = [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
    assert rows_of(read_lines(spark, folder)) == expected


def test_staging_preserves_line_ids_across_shuffle(spark, text_files):
    folder, lines = text_files
    staged_df = stage_lines(
        spark,
        f"{folder}/*.gz",
        lambda df: df.withColumn("line_text", F.length("line_text")),
    )
    lengths = [len(line) for name, line in lines if name == "big.txt.gz"]
    assert rows_of(staged_df.drop("file_name")) == list(enumerate(lengths, start=1))


def test_sales_tsv_preserves_raw_fields_and_rejects_wrong_field_count(spark, tmp_path):
    fields = ['"Al', "", "NA", *[" x "] * 8]
    lines = [HEADER, "\t".join(fields), HEADER, "", "\t".join([*fields, "surplus"])]
    (tmp_path / "a.tsv").write_text("\n".join(lines))
    valid_df, rejected_df = read_sales_tsv(spark, str(tmp_path))
    assert rows_of(valid_df) == [(2, "a.tsv", *fields)]
    assert rows_of(rejected_df.select("line_id", "field_count")) == [(4, 1), (5, 12)]


def test_read_table_resolves_csv_columns_by_name(spark, tmp_path):
    write_csv(
        tmp_path / "class.csv", ["note", "Full_Name", "row_id"], [["x", "Ng, Bo", "7"]]
    )
    roster_df = read_table(spark, str(tmp_path / "class.csv"), CLASS_ROSTER_SCHEMA)
    assert (roster_df.columns, rows_of(roster_df)) == (
        ["row_id", "full_name"],
        [(7, "Ng, Bo")],
    )


def test_read_table_detects_parquet_folder_without_extension(spark, tmp_path):
    write_parquet_file(
        tmp_path / "class" / "part-0.parquet", CLASS_ROSTER_SCHEMA, [(7, "Bo Ng")]
    )
    assert rows_of(read_table(spark, str(tmp_path / "class"), CLASS_ROSTER_SCHEMA)) == [
        (7, "Bo Ng")
    ]


def test_read_table_fails_on_missing_required_column(spark, tmp_path):
    write_parquet_file(
        tmp_path / "class.parquet", "row_id bigint, name string", [(7, "Bo Ng")]
    )
    with pytest.raises(AnalysisException, match="full_name"):
        read_table(spark, str(tmp_path / "class.parquet"), CLASS_ROSTER_SCHEMA)


def test_scan_lines_returns_all_lines_with_null_ids(spark, text_files):
    folder, lines = text_files
    assert rows_of(scan_lines(spark, folder)) == [
        (None, *line) for line in sorted(lines)
    ]


def test_single_large_gzip_file_is_repartitioned(spark, text_files):
    lines_df = scan_lines(spark, f"{text_files[0]}/*.gz")
    assert rows_of(lines_df.groupBy("file_name").count()) == [("big.txt.gz", 2000)]
    if spark.sparkContext.defaultParallelism > 2:
        assert lines_df.rdd.getNumPartitions() > 1


def test_gzip_is_detected_regardless_of_extension(spark, tmp_path):
    members = ["\ufeffone\r\nü\n".encode(), b"\nend"]
    gzipped = b"".join(map(gzip.compress, members))
    plain = b"".join(members)
    files = {
        "a.bgz": gzipped,
        "b.gz": gzipped,
        "c d%é.vcf": gzipped,
        "d.vcf": plain,
        "e.gz": plain,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    lines = [(name, line) for name in files for line in ("one", "ü", "", "end")]
    expected = [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
    assert rows_of(read_lines(spark, str(tmp_path))) == expected
    assert rows_of(scan_lines(spark, str(tmp_path)).drop("line_id")) == sorted(lines)
    assert rows_of(read_lines(spark, f"{tmp_path}/a.bgz")) == expected[:4]


def test_gzip_decompresses_in_chunks_and_fails_if_truncated(tmp_path, monkeypatch):
    monkeypatch.setattr(text_files_module, "_BLOCK_BYTES", 64)
    lines = [b"x" * (i % 9) for i in range(2000)]
    path = tmp_path / "a.vcf"
    path.write_bytes(gzip.compress(b"\r\n".join(lines)))
    chunks = list(text_files_module._iter_line_chunks(path.as_uri(), is_gzip=True))
    assert sum(chunks, []) == lines and max(map(len, chunks)) < 64
    path.write_bytes(path.read_bytes()[:-9])
    with pytest.raises(EOFError):
        list(text_files_module._iter_line_chunks(path.as_uri(), is_gzip=True))


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("sales_export", "file_name"),
        ("vcf_lines", "file_name"),
        ("student_records", "shard"),
        ("gradebook", "shard"),
    ],
)
def test_partitioned_table_matches_unpartitioned_table(
    spark, awkward_dir, tmp_path, table, column
):
    unpartitioned_df = read_table(
        spark, f"{awkward_dir}/{table}.parquet", SCHEMAS[table]
    )
    sharded_df = unpartitioned_df.selectExpr(
        "*", f"pmod({unpartitioned_df.columns[0]}, 3) AS shard", "2020 AS year"
    )
    sharded_df.write.partitionBy("year", column).parquet(str(tmp_path / "table"))
    for location in ("table", "table/year=*"):
        assert rows_of(
            read_table(spark, str(tmp_path / location), SCHEMAS[table])
        ) == rows_of(unpartitioned_df)


def test_reads_extensionless_parquet_and_preserves_partition_values(spark, tmp_path):
    path = tmp_path / "file_name=007" / "0000_0"
    write_parquet_file(path, "line_id bigint, line_text string", [(1, "x")])
    assert rows_of(read_lines(spark, str(tmp_path))) == [(1, "007", "x")]


def test_text_reader_rejects_parquet_among_text_files(spark, tmp_path):
    (tmp_path / "a.vcf").write_text("PAR1\t1\t.\tA\tG\t.\t.\t.")
    assert read_lines(spark, str(tmp_path)).count() == 1
    write_parquet_file(tmp_path / "deep" / "b.vcf", CLASS_ROSTER_SCHEMA, [(1, "x")])
    with pytest.raises(ValueError, match="deep/b.vcf .* is Parquet"):
        text_files_module.read_lines_with_position(spark, str(tmp_path))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_cells_round_trip(spark, configure, tmp_path, line_end):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "a", " ", '",']
    rows = generate_edge_case_rows()["gradebook"]
    for row_id in range(10**6, 10**6 + 99):
        rows.append((row_id, *["".join(rng.choices(tokens, k=3)) for _ in CSV_HEADER]))
    write_csv(tmp_path / "a.csv", ["row_id", *CSV_HEADER], rows[:100], line_end)
    write_csv(tmp_path / "b.csv", ["row_id", *CSV_HEADER], rows[100:], line_end)
    gradebook_df = read_gradebook(spark, str(tmp_path)).rows
    assert rows_of(gradebook_df) == sorted(
        (row[0], *[cell or None for cell in row[1:]]) for row in rows
    )


def test_csv_without_multiline_cells_stays_splittable(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)

    def count_large_file_partitions(full_name):
        records = [
            f"{row_id},{full_name if row_id == 7 else 'O Neil'}"
            for row_id in range(1000)
        ]
        (tmp_path / "large.csv").write_text("\n".join(["row_id,full_name", *records]))
        roster_df = read_table(spark, str(tmp_path), CLASS_ROSTER_SCHEMA).filter(
            "row_id >= 0"
        )
        rows = roster_df.withColumn("task", F.spark_partition_id()).collect()
        assert len(rows) == 1000 and sorted(rows)[7].full_name == full_name
        return len({row.task for row in rows})

    num_partitions = count_large_file_partitions("O Neil")
    assert (
        num_partitions > 10 and count_large_file_partitions('O"Neil') == num_partitions
    )
    (tmp_path / "small.csv").write_text('row_id,full_name\n-1,"two\nlines"')
    assert count_large_file_partitions("O Neil") == num_partitions


@pytest.mark.parametrize(("line_end", "suffix"), [("\r", ""), ("\n", "\nand more")])
def test_csv_without_row_ids_is_numbered_and_read_by_column_name(
    spark, tmp_path, line_end, suffix
):
    rows = [
        [f"{column}-{row_id}{suffix}" for column in CSV_HEADER] for row_id in range(50)
    ]
    write_csv(
        tmp_path / "book.csv", CSV_HEADER[::-1], [row[::-1] for row in rows], line_end
    )
    gradebook_df = read_gradebook(spark, str(tmp_path / "book.csv")).rows
    assert rows_of(gradebook_df) == [(row_id, *row) for row_id, row in enumerate(rows)]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["row_id", *CSV_HEADER], [range(13)])
    write_csv(tmp_path / "b.csv", ["row_id", *CSV_HEADER[::-1]], [range(13)])
    with pytest.raises(ValueError, match="does not have the header"):
        read_gradebook(spark, str(tmp_path))


@pytest.mark.parametrize("columns", [["row_id"], ["row_id", "Hw1"], ["*"]])
def test_short_records_are_padded_and_long_ones_rejected(spark, tmp_path, columns):
    records = [[cell_count] * cell_count for cell_count in (1, 12, 13, 14)]
    write_csv(tmp_path / "a.csv", ["row_id", *CSV_HEADER], records)
    gradebook_df, padded_df, rejected_df = read_gradebook(spark, str(tmp_path))
    assert [row[0] for row in rows_of(gradebook_df.select(*columns))] == [1, 12, 13]
    assert rows_of(padded_df.select("row_id", "cell_count")) == [(1, 1), (12, 12)]
    assert rows_of(rejected_df.select("cell_count", "record")) == [
        (14, ",".join(["14"] * 14))
    ]


def test_read_table_fails_on_extra_cells_despite_column_pruning(spark, tmp_path):
    (tmp_path / "class.csv").write_text("row_id,full_name\n1\n2,Ng,Bo")
    with pytest.raises(SparkRuntimeException, match="too many cells: 2,Ng,Bo"):
        read_table(spark, str(tmp_path), CLASS_ROSTER_SCHEMA).select("row_id").collect()


def test_reads_json_arrays_of_typed_and_untyped_records(spark, tmp_path):
    samples = {"S1": {"GT": "0/1"}}
    typed = {
        "CHROM": "1",
        "POS": 7,
        "QUAL": 2.5,
        "INFO": {"AC": 1, "ac": "x"},
        "SAMPLE": samples,
    }
    untyped = {"CHROM": "2", "POS": "007", "QUAL": ".", "INFO": {}, "SAMPLE": {}}
    (tmp_path / "a.json").write_text(json.dumps([typed, untyped], indent=4))
    (tmp_path / "b.json").write_text("[]")
    records_df = read_records(spark, str(tmp_path), arrays=True)
    assert rows_of(records_df.select(*typed)) == [
        ("1", 7, 2.5, {"AC": "1", "ac": "x"}, samples),
        ("2", 7, None, {}, {}),
    ]


def test_truncated_json_fails_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"id": 1}\n{"id": ')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json(spark, str(tmp_path), "id bigint").collect()


def test_write_table_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    folder = OutputFolder(spark, str(tmp_path))
    folder.write_tables({"one": spark.range(5), "other": spark.range(7)})
    assert folder.write_table("one", spark.range(2)).count() == 2
    assert spark.read.parquet(str(tmp_path / "other")).count() == 7
    with pytest.raises(FileExistsError):
        folder.write_table("notes.txt", spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "location", ["out/t", "out/t/part.tsv", "out", ".", "o*/{s,t}", "x/../out/t/"]
)
def test_output_path_overlapping_input_is_rejected(spark, tmp_path, location):
    folder = OutputFolder(
        spark, str(tmp_path / "out"), inputs=[f"file://{tmp_path}/{location}"]
    )
    with pytest.raises(ValueError, match="overlaps input"):
        folder.write_table("t", spark.range(1))


@pytest.mark.parametrize("location", ["out/t2", "output", "*.tsv"])
def test_sibling_input_and_output_paths_are_allowed(spark, tmp_path, location):
    folder = OutputFolder(
        spark, str(tmp_path / "out"), inputs=[f"{tmp_path}/{location}"]
    )
    assert folder.write_table("t", spark.range(1)).count() == 1


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert scratch.materialize(spark.range(3), "numbers").count() == 3
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert list(checkpoint_dir.glob("tablewright-*/numbers-*/*.parquet"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    fake_context = SimpleNamespace(
        master=master, applicationId=master, getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(sparkContext=fake_context, conf={}), "anything"
        )
