"""Test the streaming jobs with out-of-order data across micro-batches, restarts and batch replays."""

import gzip
import os

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.plans import continuous
from tablewright.plans.sales_load import load_warehouse
from tablewright.queries import (
    gradebook_sql,
    sales_load_sql,
    sales_reports_sql,
    variants_sql,
)
from tablewright.sources.output import InputReplaced
from tablewright.sources.tables import LINES_SCHEMA
from tablewright.sources.warehouse import WarehouseFolder
from tablewright.streaming import gradebook, sales, variants
from tablewright.streaming.keyed_table import KeyedTable
from tests.awkward_data import (
    SCHEMAS,
    generate_edge_case_rows,
    make_df,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.test_sales import ZOE_EXPORT_LINE, write_export

JOBS = {
    continuous.ingest_export: (
        "sales_export",
        {
            sales.ITEMS: f"""SELECT items.*, file_name FROM ({sales_load_sql.ORDER_ITEMS}) AS items
                JOIN sales_export USING (line_id)""",
            sales.REJECTED_LINES: sales_load_sql.REJECTED_LINES,
        },
    ),
    continuous.track_region_sales: (
        "wh_order_detail",
        {sales.REGION_SALES: sales_reports_sql.QUARTERLY_REGION_SALES},
    ),
    continuous.track_order_gaps: (
        "wh_order_detail",
        {sales.ORDER_GAPS: sales_reports_sql.LONGEST_ORDER_GAP},
    ),
    continuous.publish_harmful: (
        "vcf_lines",
        {variants.DAMAGING: variants_sql.DAMAGING_LINES},
    ),
    continuous.track_info_types: (
        "vcf_lines",
        {variants.INFO_TYPES: variants_sql.INFO_TYPE_REGISTRY},
    ),
    continuous.track_latest_grades: (
        "gradebook",
        {gradebook.GRADES: gradebook_sql.LATEST_GRADES},
    ),
}


def delete_checkpoint_commit(output, batch_id):
    """Delete a batch's commit log entry to simulate a crash just after its output was written."""
    (commits_dir,) = output.glob("_checkpoints/*/commits")
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("start", JOBS)
def test_output_is_exactly_once_across_restarts_and_replays(
    spark, awkward_dir, tmp_path, start
):
    table, sql_by_output = JOBS[start]
    rows_by_table = generate_edge_case_rows()
    input_dir = tmp_path / "in"
    output = tmp_path / "out"
    for static_table in SCHEMAS.keys() - {table}:
        write_parquet_file(
            input_dir / f"{static_table}.parquet",
            SCHEMAS[static_table],
            rows_by_table[static_table],
        )
    source = input_dir if table == "wh_order_detail" else input_dir / f"{table}.parquet"

    for batch_id in range(3):
        part_file = input_dir / f"{table}.parquet" / f"part-{batch_id}.parquet"
        write_parquet_file(part_file, SCHEMAS[table], rows_by_table[table][batch_id::3])
        job = start(spark, str(source), str(output)).wait()
        assert job.query.lastProgress.batchId == batch_id
        delete_checkpoint_commit(output, batch_id)

    for name, sql in sql_by_output.items():
        assert_matches_sql(job.read(name), awkward_dir, sql)


def test_running_job_widens_types_as_lines_arrive(spark, tmp_path):
    def ingest_line(line_id, info):
        line = f"1\t1\t.\tA\tG\t.\tPASS\t{info}"
        write_parquet_file(
            tmp_path / "staged.parquet", LINES_SCHEMA, [(line_id, "a.vcf", line)]
        )
        (tmp_path / "staged.parquet").rename(tmp_path / "in" / f"{line_id}.parquet")
        job.query.processAllAvailable()
        return rows_of(job.read(variants.INFO_TYPES))

    (tmp_path / "in").mkdir()
    job = continuous.track_info_types(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), "0 seconds"
    )
    try:
        assert job.read(variants.INFO_TYPES).isEmpty()
        assert ingest_line(1, "DP=3;AC=1") == [("AC", "int", 1), ("DP", "int", 1)]
        assert ingest_line(2, "DP=2.5") == [("AC", "int", 1), ("DP", "float", 2)]
        assert ingest_line(3, "DP=4") == [("AC", "int", 1), ("DP", "float", 3)]
    finally:
        job.query.stop()


def test_new_file_with_old_mtime_is_processed(spark, tmp_path):
    for line_id, age_seconds in enumerate([0, 10**9]):
        path = tmp_path / "in" / f"{line_id}.parquet"
        write_parquet_file(
            path, LINES_SCHEMA, [(line_id, "a.vcf", "1\t1\t.\tA\tG\t.\tPASS\tDP=3")]
        )
        os.utime(path, (0, path.stat().st_mtime - age_seconds))
        job = continuous.track_info_types(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        ).wait()
    assert rows_of(job.read(variants.INFO_TYPES)) == [("DP", "int", 2)]


def test_plain_and_gzip_text_files_can_be_streamed(spark, tmp_path):
    # Synthetic variants.
    vcf_bytes = b"#CHROM\n1\t7\t.\tA\tG\t.\tPASS\tSIFT_pred=D\n1\t8\t.\tA\tG\t.\tPASS\tSIFT_pred=T\n"
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()
    for name, content in {
        "a.vcf": vcf_bytes,
        "b.vcf.gz": gzip.compress(vcf_bytes),
    }.items():
        (source / name).write_bytes(content)
        job = continuous.publish_harmful(
            spark, str(source), output, text_files=True
        ).wait()
    damaging_df = job.read(variants.DAMAGING).select("line_id", "file_name", "POS")
    assert rows_of(damaging_df) == [(2, "a.vcf", 7), (10**12 + 2, "b.vcf.gz", 7)]


def test_text_file_line_ids_are_stable_on_batch_replay(spark, configure, tmp_path):
    source, output = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    for name in ("b.tsv", "a.tsv"):
        write_export(source / name, "cut|line", *[ZOE_EXPORT_LINE] * 98)
    expected = [
        (offset + line_no, item_no, name)
        for offset, name in ((0, "a.tsv"), (100, "b.tsv"))
        for line_no in range(3, 101)
        for item_no in (1, 2)
    ]
    for split_bytes in (1000, 1 << 20):
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        job = continuous.ingest_export(
            spark, str(source), str(output), text_files=True
        ).wait()
        assert (
            rows_of(job.read(sales.ITEMS).select("line_id", "item_no", "file_name"))
            == expected
        )
        assert rows_of(job.read(sales.REJECTED_LINES).select("line_id")) == [
            (2,),
            (102,),
        ]
        delete_checkpoint_commit(output, 0)


def test_warehouse_reload_fails_stream_instead_of_double_counting(spark, tmp_path):
    source = write_export(tmp_path / "a.tsv", ZOE_EXPORT_LINE)
    warehouse_dir = str(tmp_path / "sales")
    load_warehouse(spark, source, warehouse_dir)
    stale_warehouse = WarehouseFolder(spark, warehouse_dir)
    job = continuous.track_region_sales(
        spark, warehouse_dir, str(tmp_path / "out")
    ).wait()

    load_warehouse(spark, source, warehouse_dir)
    with pytest.raises(InputReplaced, match="earlier load"):
        continuous.track_region_sales(spark, warehouse_dir, str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException, match="InputReplaced"):
        sales.track_region_sales(stale_warehouse, str(tmp_path / "out")).wait()
    assert rows_of(job.read(sales.REGION_SALES)) == [("West", 2020, "Q1", 2, 5.0)]


def test_two_jobs_can_share_an_output_folder(spark, tmp_path):
    line = "1\t7\t.\tA\tG\t.\tPASS\tSIFT_pred=D"
    write_parquet_file(
        tmp_path / "in" / "a.parquet", LINES_SCHEMA, [(1, "a.vcf", line)]
    )
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    damaging_df = (
        continuous.publish_harmful(spark, *folders).wait().read(variants.DAMAGING)
    )
    info_types_df = (
        continuous.track_info_types(spark, *folders).wait().read(variants.INFO_TYPES)
    )
    assert (damaging_df.count(), rows_of(info_types_df)) == (
        1,
        [("SIFT_pred", "str", 1)],
    )


def test_existing_output_without_checkpoint_is_not_overwritten(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "out" / variants.DAMAGING / "batch-3").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="checkpoint"):
        continuous.publish_harmful(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_results_are_empty_before_first_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = continuous.publish_harmful(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).wait()
    assert (
        job.read(variants.DAMAGING).isEmpty()
        and job.read(variants.REJECTED_LINES).isEmpty()
    )


def test_keyed_table_upserts_match_dict_across_snapshots(spark, tmp_path):
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(tmp_path), ["key"], schema, snapshot_every=3)
    expected_state = {}
    for batch_id, keys in enumerate(
        [["a", None], ["b"], ["a"], [None, "c"], [], ["b"]]
    ):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(make_df(spark, schema, list(changes.items())), batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected_state
        expected_state |= changes
        assert_same_rows(rows_of(table.read()), list(expected_state.items()))
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot-3",
        "changes-4",
        "changes-5",
    }


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df(spark, schema, [("a", 1)]), 0)
    write_parquet_file(tmp_path / "changes-1" / "part-0.parquet", schema, [("a", 2)])
    assert rows_of(table.read()) == [("a", 1)]
