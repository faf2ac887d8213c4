"""Test the sales jobs on small synthetic exports with hand-calculated expected results."""

import datetime
import gzip
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.operators.constraints import ConstraintViolation
from tablewright.operators.sales import activity, export, normalize, reports
from tablewright.plans import sales_load, sales_upkeep
from tablewright.plans.sales_reports import report_sales
from tablewright.queries import sales_load_sql, sales_reports, sales_reports_sql
from tablewright.sources.output import InputReplaced, IncompleteOutputError
from tablewright.sources.warehouse import WarehouseFolder
from tests.awkward_data import make_lines_df, write_data_folder
from tests.comparison import assert_matches_sql, rows_of, run_sql

ZOE_EXPORT_LINE = (
    "Zoe van Dam|1 Dock St|Delft|Holland|West|Tea;Jam|Drinks;Spreads|Hot;Sweet"
    "|2.5;1.25|1;2|20200105;20200115"
)
AL_EXPORT_LINE = (
    "Al Ito|2 Hill Rd|Kobe|Japan|East|Tea;Tea;Jam|Drinks;Drinks;Spreads|Hot;Hot;Sweet"
    "|2.5;2.5;1.25|2;1;4|20200401;20200411;20200421"
)


def write_export(path, *lines):
    path.write_text("\n".join([export.HEADER, *lines]).replace("|", "\t"))
    return str(path)


def make_date(month, day):
    return datetime.date(2020, month, day)


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return the path of a warehouse that overwrote a previous load and an aborted load's temp files."""
    base_dir = tmp_path_factory.mktemp("sales")
    output = base_dir / "out"
    sales_load.load_warehouse(
        spark,
        write_export(base_dir / "old.tsv", AL_EXPORT_LINE, AL_EXPORT_LINE),
        str(output),
    )
    shutil.copytree(
        output / "OrderDetail", output / "Region" / "_temporary" / "0" / "task_1"
    )
    source = write_export(
        base_dir / "new.tsv", ZOE_EXPORT_LINE, "cut|line", AL_EXPORT_LINE
    )
    sales_load.load_warehouse(spark, source, str(output))
    return str(output)


def test_load_assigns_surrogate_and_foreign_keys(spark, loaded):
    assert {
        name: rows_of(df) for name, df in WarehouseFolder(spark, loaded).items()
    } == {
        "Region": [(1, "East"), (2, "West")],
        "Country": [(1, "Holland", 2), (2, "Japan", 1)],
        "Customer": [
            (1, "Al", "Ito", "2 Hill Rd", "Kobe", 2),
            (2, "Zoe", "van Dam", "1 Dock St", "Delft", 1),
        ],
        "ProductCategory": [(1, "Drinks", "Hot"), (2, "Spreads", "Sweet")],
        "Product": [(1, "Jam", 1.25, 2), (2, "Tea", 2.5, 1)],
        "OrderDetail": [
            (1, 2, 2, make_date(1, 5), 1),
            (2, 2, 1, make_date(1, 15), 2),
            (3, 1, 2, make_date(4, 1), 2),
            (4, 1, 2, make_date(4, 11), 1),
            (5, 1, 1, make_date(4, 21), 4),
        ],
    }
    rejected_df = spark.read.parquet(f"{loaded}/quarantine/lines")
    assert rows_of(rejected_df) == [(3, "new.tsv", "field_count", 2, "cut\tline")]


def test_reports_apply_expected_rounding(spark, loaded):
    tables = WarehouseFolder(spark, loaded)
    assert reports.region_totals(tables).collect() == [("East", 12.5), ("West", 5.0)]
    assert reports.country_totals(tables).collect() == [
        ("Japan", 13.0),
        ("Holland", 5.0),
    ]
    assert reports.monthly_sales_rank(tables).collect() == [
        ("April", 13.0, 1),
        ("January", 6.0, 2),
    ]
    assert reports.customer_total(tables, "Al Ito' OR '1'='1").collect() == []
    assert activity.max_days_without_order(tables).collect() == [
        (2, "Zoe", "van Dam", "Holland", make_date(1, 15), make_date(1, 5), 10.0),
        (1, "Al", "Ito", "Japan", make_date(4, 11), make_date(4, 1), 10.0),
    ]


def test_region_delete_cascades_to_customers_and_orders(spark, loaded, tmp_path):
    sales_upkeep.delete_by_name(spark, loaded, str(tmp_path), {"Region": ["West"]})
    row_counts = [df.count() for df in WarehouseFolder(spark, str(tmp_path)).values()]
    assert row_counts == [1, 1, 1, 2, 2, 3]


def test_load_fails_on_constraint_violation(spark, tmp_path, monkeypatch):
    original_build = normalize.build_order_detail
    monkeypatch.setattr(
        normalize,
        "build_order_detail",
        lambda *args: original_build(*args).replace(1, 99, "ProductID"),
    )
    with pytest.raises(
        ConstraintViolation, match="OrderDetail.ProductID breaks foreign_key"
    ):
        sales_load.load_warehouse(
            spark,
            write_export(tmp_path / "a.tsv", AL_EXPORT_LINE),
            str(tmp_path / "out"),
        )


def test_partially_overwritten_warehouse_is_unreadable_until_reloaded(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    sales_load.load_warehouse(
        spark, write_export(tmp_path / "old.tsv", ZOE_EXPORT_LINE), output
    )
    source = write_export(tmp_path / "new.tsv", AL_EXPORT_LINE)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(normalize, "build_order_detail", lambda *_: 1 / 0)
        sales_load.load_warehouse(spark, source, output)
    with pytest.raises(IncompleteOutputError):
        WarehouseFolder(spark, output)

    sales_load.load_warehouse(spark, source, output)
    assert reports.region_totals(WarehouseFolder(spark, output)).collect() == [
        ("East", 12.5)
    ]


def test_load_from_text_files_matches_load_from_line_table(spark, sample_dir, tmp_path):
    lines_by_file_sql = "SELECT file_name, list(line_text ORDER BY line_id) FROM sales_export GROUP BY 1"
    for name, lines in run_sql(sample_dir, lines_by_file_sql):
        (tmp_path / f"{name}.gz").write_bytes(
            gzip.compress("\n".join([*lines, ""]).encode())
        )
    tables = sales_load.load_warehouse(spark, f"{tmp_path}/*.gz", str(tmp_path / "out"))
    assert_matches_sql(
        tables["OrderDetail"], sample_dir, sales_load_sql.ORDER_DETAIL_TABLE
    )


def test_validation_reports_first_matching_reject_reason(spark):
    expected_reasons = {
        "Al||||R|Tea|C|D|x|x": "field_count",
        "Al||| |R|Tea;Jam|C|D|x|x|x": "blank_field",
        "Al|||L|R|Tea|C;C|D|x|x|x": "short_list",
        "Al|||L|R|Tea|C|D| 1|x|x": "bad_price",
        "Al|||L|R|Tea|C|D|1;unused|1;x|x": "bad_quantity",
        "Al|||L|R|Tea|C|D|1| +1 |20200101;x": "bad_date",
        "Al|||L|R|Tea;Jam|C;C|D;D|1;2|1|20200101;20200102;20200103": None,
    }
    validated_df = export.check_lines(make_lines_df(spark, *expected_reasons)).orderBy(
        "line_id"
    )
    assert [row.reason for row in validated_df.collect()] == list(
        expected_reasons.values()
    )


def test_date_validation_matches_calendar(spark):
    candidates_df = spark.range(10_000).selectExpr(
        "id AS year", "explode(sequence(0, 13)) AS month"
    )
    candidates_df = candidates_df.selectExpr(
        "*", "explode(array(0, 1, 19, 28, 29, 30, 31, 32)) AS day"
    )
    date_key = F.expr("year * 10000 + month * 100 + day")
    lines_df = candidates_df.select(
        date_key.alias("line_id"),
        F.lit("test").alias("file_name"),
        F.concat(F.lit("1\t" * 10), F.lpad(date_key, 8, "0")).alias("line_text"),
    )
    items_df = export.extract_order_items(
        export.filter_valid_lines(export.check_lines(lines_df)), "OrderDate"
    )
    calendar_df = spark.sql(
        "SELECT explode(sequence(DATE'1900-01-01', DATE'9999-12-31')) AS date"
    )
    expected_df = calendar_df.filter("day(date) IN (1, 19, 28, 29, 30, 31)").selectExpr(
        "bigint(date_format(date, 'yyyyMMdd'))", "date"
    )
    assert items_df.count() == expected_df.count()
    assert items_df.drop("item_no").exceptAll(expected_df).isEmpty()


def test_equal_rounded_totals_tie_for_customers_but_not_countries(spark, tmp_path):
    rows_by_table = {
        "wh_region": [(1, "R")],
        "wh_country": [(1, "A", 1), (2, "B", 1)],
        "wh_customer": [(1, "a", "", "", "", 1), (2, "b", "", "", "", 2)],
        "wh_product": [(1, "p", 10.2, 1), (2, "q", 10.4, 1)],
        "wh_order_detail": [
            (1, 1, 1, make_date(1, 1), 1),
            (2, 2, 2, make_date(1, 1), 1),
        ],
    }
    tables = WarehouseFolder(spark, write_data_folder(tmp_path, rows_by_table))
    assert rows_of(reports.country_rank_in_region(tables)) == [
        ("R", "A", 10, 2),
        ("R", "B", 10, 1),
    ]
    top_customers_df = reports.top_customers_per_quarter(tables, places=1)
    assert rows_of(top_customers_df) == [
        ("Q1", 2020, 1, 10.0, 1),
        ("Q1", 2020, 2, 10.0, 1),
    ]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (sales_reports.customer_totals, lambda row: -row.Total),
        (sales_reports.region_totals, lambda row: -row.Total),
        (sales_reports.country_totals, lambda row: -row.CountryTotal),
        (sales_reports.country_rank_in_region, lambda row: row.Region),
        (sales_reports.top_country_per_region, lambda row: row.Region),
        (sales_reports.quarterly_customer_sales, lambda row: (row.Year, row.Quarter)),
        (sales_reports.top_customers_per_quarter, lambda row: (row.Year, row.Quarter)),
        (sales_reports.monthly_sales_rank, lambda row: row.TotalRank),
        (sales_reports.max_days_without_order, lambda row: (-row[-1], -row.CustomerID)),
    ],
)
def test_reports_are_sorted(spark, sample_dir, configure, query, order):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sort_keys = list(map(order, query(spark, sample_dir).collect()))
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("job", "table", "reason"),
    [
        (sales_upkeep.upsert_customers, "Customer", "unknown_country"),
        (sales_upkeep.upsert_products, "Product", "unknown_category"),
    ],
)
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, job, table, reason):
    source = f"{awkward_dir}/sales_export.parquet"
    original_contents = read_folder_contents(awkward_dir)
    first_df = job(spark, source, awkward_dir, str(tmp_path / "first"))
    second_df = job(spark, source, str(tmp_path / "first"), str(tmp_path / "second"))

    assert {row.action for row in first_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert rows_of(second_df) == rows_of(
        first_df.withColumn("action", F.lit("unchanged"))
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "first" / sales_upkeep.QUARANTINE_PATHS[table])
    )
    assert rows_of(quarantined_df.select("reason").distinct()) == [(reason,)]
    assert read_folder_contents(awkward_dir) == original_contents


def test_every_item_is_appended_or_quarantined_once(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/sales_export.parquet"
    for _ in range(2):
        result = sales_upkeep.append_orders(
            spark, source, awkward_dir, str(tmp_path), True
        )
    quarantined_df = spark.read.parquet(
        str(tmp_path / sales_upkeep.QUARANTINE_PATHS["OrderDetail"])
    )
    items = run_sql(awkward_dir, sales_load_sql.ORDER_ITEMS)
    existing_orders = run_sql(awkward_dir, "FROM wh_order_detail")
    assert result.appended.count() + quarantined_df.count() == len(items)
    assert {row.reason for row in quarantined_df.collect()} == {
        "unknown_customer",
        "unknown_product",
    }
    written_df = WarehouseFolder(spark, str(tmp_path))["OrderDetail"]
    assert (
        rows_of(written_df)
        == rows_of(result.orders)
        == sorted(existing_orders) + rows_of(result.appended)
    )


def test_chained_appends_do_not_copy_existing_orders(spark, loaded, tmp_path):
    source = write_export(tmp_path / "a.tsv", ZOE_EXPORT_LINE)
    first_dir = tmp_path / "1"
    second_dir = tmp_path / "2"
    sales_upkeep.append_orders(spark, source, loaded, str(first_dir))
    for _ in range(2):
        sales_upkeep.append_orders(spark, source, str(first_dir), str(second_dir))
        tables = WarehouseFolder(spark, str(second_dir))
        assert [row[0] for row in rows_of(tables["OrderDetail"])] == list(range(1, 10))
        assert reports.region_totals(tables).collect() == [
            ("West", 15.0),
            ("East", 12.5),
        ]
    assert (
        spark.read.parquet(*map(str, second_dir.glob("[!_]*/OrderDetail"))).count() == 2
    )
    with pytest.raises(ValueError, match="overlaps input"):
        sales_upkeep.append_orders(spark, source, str(second_dir), loaded)

    sales_upkeep.append_orders(spark, source, loaded, str(first_dir))
    with pytest.raises(InputReplaced):
        WarehouseFolder(spark, str(second_dir))


def test_customer_order_lines_when_ids_exceed_filter_limit(
    spark, awkward_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(reports, "_MAX_IDS_IN_FILTER", 1)
    order_lines_df = sales_reports.customer_order_lines(spark, awkward_dir)
    assert_matches_sql(
        order_lines_df, awkward_dir, sales_reports_sql.CUSTOMER_ORDER_LINES
    )


def test_merges_can_be_chained(spark, loaded, tmp_path):
    new_customer_line = (
        "Bo Ng|3 Mill Ln|Delft|Holland|West|Ink|Spreads|Sweet|4|5|20200501"
    )
    updated_address_line = AL_EXPORT_LINE.replace("2 Hill Rd", "9 Bay St")
    unknown_country_line = new_customer_line.replace("Bo Ng", "Em Ray").replace(
        "Holland", "Peru"
    )
    warehouse_dir = loaded
    for name, lines in {
        "first": [new_customer_line],
        "second": [updated_address_line, unknown_country_line],
    }.items():
        source = write_export(tmp_path / f"{name}.tsv", *lines)
        output = str(tmp_path / name)
        merged = sales_upkeep.merge_export(
            spark, source, warehouse_dir, output, copy_stored=True
        )
        warehouse_dir = output

    assert rows_of(merged.customers.select("CustomerID", "Address", "action")) == [
        (1, "9 Bay St", "updated"),
        (2, "1 Dock St", "unchanged"),
        (3, "3 Mill Ln", "unchanged"),
    ]
    assert rows_of(WarehouseFolder(spark, warehouse_dir)["OrderDetail"])[5:] == [
        (6, 3, 3, make_date(5, 1), 5),
        (7, 1, 2, make_date(4, 1), 2),
        (8, 1, 2, make_date(4, 11), 1),
        (9, 1, 1, make_date(4, 21), 4),
    ]
    quarantined_df = spark.read.parquet(
        f"{warehouse_dir}/{sales_upkeep.QUARANTINE_PATHS['OrderDetail']}"
    )
    assert rows_of(quarantined_df.select("Name", "reason")) == [
        ("Em Ray", "unknown_customer")
    ]
    assert (
        sales_upkeep.audit_constraints(spark, warehouse_dir)
        .filter("violations > 0")
        .isEmpty()
    )


def test_reports_from_shared_aggregates_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    control_rows = report_sales(
        spark, awkward_dir, str(tmp_path), sales_reports.KEY_ACCOUNT
    ).collect()
    assert len(control_rows) == 11
    for name, row_count, _ in control_rows:
        report_df = spark.read.parquet(str(tmp_path / "reports" / name))
        assert_matches_sql(
            report_df, awkward_dir, getattr(sales_reports_sql, name.upper())
        )
        assert report_df.count() == row_count


def test_in_place_overwrite_is_rejected(spark, awkward_dir):
    original_contents = read_folder_contents(awkward_dir)
    with pytest.raises(ValueError, match="overlaps input"):
        sales_upkeep.delete_by_name(
            spark, awkward_dir, awkward_dir, {"Region": ["East"]}
        )
    assert read_folder_contents(awkward_dir) == original_contents
