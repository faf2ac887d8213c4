"""Generators for a small test dataset with a high density of edge cases.

All names, scores and variants are synthetic, and much of the text is deliberately malformed.
Values are sampled from short lists of edge cases to produce collisions and combinations.
"""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.sales.export import HEADER
from tablewright.operators.variants.predictors import WEIGHTS
from tablewright.sources import tables
from tablewright.sources.gradebook import gradebook_schema, raw_points_schema
from tablewright.sources.warehouse import STORED_LAYOUT

SCHEMAS = {
    "sales_export": tables.LINES_SCHEMA,
    "vcf_lines": tables.LINES_SCHEMA,
    "student_records": tables.STUDENT_RECORDS_SCHEMA,
    "class_roster": tables.CLASS_ROSTER_SCHEMA,
    "raw_scores": raw_points_schema().lower(),
    "gradebook": gradebook_schema().lower(),
    **{spec.name: spec.schema for spec in STORED_LAYOUT.specs.values()},
}
VCF_HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
}
_LARGE_ID = 1 << 40


def write_data_folder(
    folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]
) -> str:
    """Write every table to a data folder. Tables missing from ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", ddl, rows_by_table.get(name, []))
    return str(folder)


def write_parquet_file(path: Path, ddl: str, rows: Sequence[tuple]) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(ddl, rows), path)


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows))


def make_lines_df(spark: SparkSession, *lines: str) -> DataFrame:
    """Create a line table for a single file, replacing each ``|`` with a tab."""
    rows = [
        (line_id, "test", text.replace("|", "\t"))
        for line_id, text in enumerate(lines, start=1)
    ]
    return make_df(spark, tables.LINES_SCHEMA, rows)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, in random order."""
    rng = random.Random(seed)
    rows_by_table = {
        "sales_export": _generate_sales_export(rng),
        **_generate_warehouse_tables(rng),
        "student_records": _generate_student_records(rng),
        **_generate_class_tables(rng),
        "gradebook": _generate_gradebook(rng),
        "vcf_lines": _generate_vcf_lines(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _to_arrow_table(ddl: str, rows: Sequence[tuple]) -> pa.Table:
    fields = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _biased_choice(
    rng: random.Random,
    common_values: Sequence,
    edge_cases: Sequence,
    edge_case_rate: float = 0.05,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else common_values)


def _assign_line_ids(
    rng: random.Random, lines: Sequence[tuple[str, str]]
) -> list[tuple]:
    """Assign monotonically increasing line IDs with random gaps, some of them large."""
    rows, line_id = [], -20
    for file_name, text in lines:
        line_id += _biased_choice(rng, [1, 2], [5000, _LARGE_ID])
        rows.append((line_id, file_name, text))
    return rows


def _generate_sales_export(rng: random.Random) -> list[tuple]:
    names = [
        "Orvane Telmarik",
        " Orvane \v Telmarik\f",
        "Al Ito",
        "al ito",
        "Al",
        "Al\x01 Z",
    ]
    names += ["Zoe van  Dam", "Zoe\xa0van Dam", '"Q" O\'Neil', "Ａ B", "\U0001f600 B"]

    def make_list_field(
        length: int, common_values: Sequence[str], edge_cases: Sequence[str]
    ) -> str:
        length = max(1, length + _biased_choice(rng, [0], [-1, 1, 1, 2], 0.15))
        return ";".join(
            _biased_choice(rng, common_values, edge_cases, 0.02) for _ in range(length)
        )

    def make_line(item_count: int) -> str:
        fields = [
            _biased_choice(rng, names, ["", " \v"], 0.02),
            rng.choice(["1 Dock St", "", " ", "2 Hill Rd"]),
            rng.choice(["NA", "", "Kobe"]),
            _biased_choice(
                rng, ["Orsalia", "Val d'Oskel", "orsalia", "Nowhere"], [" "], 0.02
            ),
            rng.choice(["East", "East ", "Amber Littoral", "Ørrin"]),
            make_list_field(
                item_count,
                ["Tea", "Jam", "tea", "Rope", "Wick", "Ink ", "Ünï"],
                ["", " "],
            ),
            make_list_field(item_count, ["Pantry", "Brewing", "Novel"], ["", "pantry"]),
            make_list_field(item_count, ["Dry", "Hot"], [""]),
            make_list_field(
                item_count,
                ["18", "18.0", "9", "10", "0.005", "2.5", "007.1250", "0"],
                [
                    "",
                    " 1",
                    "1.",
                    ".5",
                    "-1",
                    "1.00005",
                    "1234567890",
                    "1e2",
                    "1\x85",
                    "١",
                ],
            ),
            make_list_field(
                item_count,
                ["1", "2", " +3 ", "-1", "0", "007", "\v5\f"],
                ["", "1.0", "1234567890", "x", "- 1", "1\u0085"],
            ),
            make_list_field(
                item_count,
                [
                    "20200229",
                    "20200105",
                    "20211231",
                    "19000101",
                    "20000229",
                    "20210704",
                ],
                [
                    "20210229",
                    "19000229",
                    "18991231",
                    "2021011",
                    " 20210101",
                    "20211301",
                    "20210431",
                ],
            ),
        ]
        return "\t".join(
            _biased_choice(rng, [fields], [fields[:-1], [*fields, ""], [""]])
        )

    lines = [make_line(rng.randint(1, 4)) for _ in range(250)]
    long_lists = [
        ";".join([value] * 3000)
        for value in ("Tea", "Pantry", "Dry", "9", "1", "20220202")
    ]
    lines += ["\t".join(["Bulk Buyer", "", "", "Orsalia", "East", *long_lists])]
    lines += [
        "Big Spender\t\t\tOrsalia\tEast\tGold\tNovel\tHot\t999999999.9999\t999999999\t20220101"
    ]
    lines += [*lines[:10], HEADER, HEADER + "\t", HEADER.lower()]
    rng.shuffle(lines)
    return _assign_line_ids(
        rng, [(f"export_{i // 100}.tsv", text) for i, text in enumerate(lines)]
    )


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    regions = [
        (1, "East"),
        (2, "Amber Littoral"),
        (4, "East"),
        (5, "Empty"),
        (7, "Amber Littoral"),
    ]
    countries = [
        (1, "Orsalia", 1),
        (2, "Orsalia", 2),
        (3, "Val d'Oskel", 4),
        (5, "Adrift", 99),
    ]
    countries += [(6, "orsalia", 7), (_LARGE_ID, "Val d'Oskel", 4)]
    names = [("Orvane", "Telmarik"), ("Al", "Ito"), ("Al", "")]
    names += [("Zoe van", "Dam"), ("Zoe", "van Dam")]
    names += [(f"Solo{i}", "Trader") for i in range(25)]
    customers = [
        (
            customer_id,
            *rng.choice(names),
            rng.choice(["1 Dock St", "2 Hill Rd", "", " \t", f"{customer_id} Own Way"]),
            rng.choice(["NA", "Kobe", ""]),
            _biased_choice(rng, [country[0] for country in countries], [98]),
        )
        for customer_id in [-3, 0, *range(2, 160, 2), _LARGE_ID]
    ]
    customers += [
        (customer_id, "Orvane", "Telmarik", "", "", 1)
        for customer_id in (201, 202, 203)
    ]
    categories = [
        (1, "Pantry", "Dry"),
        (2, "Brewing", "Hot"),
        (3, "Pantry", "Jars"),
        (9, "Idle", ""),
    ]
    products = [
        (1, "Tea", 2.5, 2),
        (2, "Tea", 18.0, 1),
        (3, "Jam", 0.125, 3),
        (4, "Rope", 1.00005, 2),
        (6, "Stray", 0.0049, 97),
        (7, "Free", 0.0, 2),
        (_LARGE_ID, "Gold", 123456789.1234, 2),
    ]

    start_date = datetime.date(2019, 12, 1)
    order_lines = [
        (
            _biased_choice(
                rng,
                [customer[0] for customer in customers[:70]],
                [2, 2, 2, 96, _LARGE_ID],
                0.4,
            ),
            _biased_choice(rng, [1, 2, 3, 4, 6, 7], [95, _LARGE_ID]),
            start_date + datetime.timedelta(days=20 * rng.randrange(40)),
            _biased_choice(rng, [1, 2, 3, 4], [0, -1, -5, 999_999_999], 0.2),
        )
        for _ in range(400)
    ]
    order_lines += (
        [(201, 1, start_date, 1)] * 4
        + [(202, 1, start_date, 4)]
        + [(203, 3, start_date, -4)]
    )
    order_lines += [
        (158, 95, start_date, 1),
        (158, 95, start_date + datetime.timedelta(days=1), 1),
    ]
    return {
        "wh_region": regions,
        "wh_country": countries,
        "wh_customer": customers,
        "wh_product_category": categories,
        "wh_product": products,
        "wh_order_detail": [
            (_LARGE_ID + 3 * i, *line) for i, line in enumerate(order_lines)
        ],
    }


def _generate_student_records(rng: random.Random) -> list[tuple]:
    names = [
        "Ng, Bo",
        "De Varo, Ila",
        "Varo,Ila",
        " Ray,\tEm  ",
        "Solo ",
        ", X",
        "A\x85B c\nd",
    ]
    names += [None, "", " \t"]
    exams = [
        "exam2 (2019)",
        "exam2 (2020)",
        " exam10\t(2020) ",
        "Exam2 (0019)",
        "(1999) (2001)",
    ]
    invalid_exams = [
        "",
        "exam3(2019)",
        "exam 3 (2019)",
        "exam3 (19)",
        "exam3 (2019)x",
        "e (2019)\x85",
    ]

    def make_record() -> tuple:
        exam_count = rng.randint(1, 4)
        score_count = _biased_choice(rng, [exam_count], [1, 1, exam_count + 1], 0.3)
        exam_list = ",".join(
            _biased_choice(rng, exams, invalid_exams) for _ in range(exam_count)
        )
        score_list = ",".join(
            _biased_choice(
                rng,
                ["80", " 71", "+100 ", "-5", "007"],
                ["", "7.5", "1234567890", "n/a"],
            )
            for _ in range(score_count)
        )
        return (
            _biased_choice(rng, range(-2, 60), [_LARGE_ID]),
            rng.choice(names),
            rng.choice(
                ["graduate", "graduate ", "Graduate", "", None, "Ａ", "\U0001f393"]
            ),
            _biased_choice(rng, [exam_list], [None, "", " "]),
            _biased_choice(rng, [score_list], [None, "", "\t"]),
        )

    records = [make_record() for _ in range(150)]
    records += [(70, "Long, List", "graduate", ",".join(exams * 600), "50")]
    records += [
        (student_id, "Tie, Top", None, exams[0], "100") for student_id in range(80, 86)
    ]
    return records + records[:15]


def _generate_class_tables(rng: random.Random) -> dict[str, list[tuple]]:
    names = [
        "Bo Ng",
        " Dr. Em  Ray Jr.\t",
        "X",
        "Ö Y",
        "Šor\tVan Dal",
        "\U0001d400\U0001d401c D",
    ]
    points = [
        34.5,
        35.5,
        25.0,
        15.0,
        0.4,
        49.99,
        7.0,
        29.0,
        -3.0,
        -0.0,
        61.0,
        math.inf,
        -math.inf,
    ]

    def make_scores(count: int) -> list[float | None]:
        missing_rate = rng.choice([0.1, 0.1, 0.5, 1.0])
        return [
            _biased_choice(rng, points, [None, math.nan], missing_rate)
            for _ in range(count)
        ]

    return {
        "class_roster": [
            (student_id, _biased_choice(rng, names, [None, "", " \v"], 0.2))
            for student_id in range(-5, 90)
        ],
        "raw_scores": [
            (student_id, *make_scores(5), *make_scores(4))
            for student_id in [*range(10, 110), _LARGE_ID]
        ],
    }


def _generate_gradebook(rng: random.Random) -> list[tuple]:
    numeric_scores = ["80", "69.5", "70.5", " 91 ", "007"]
    numeric_scores += ["1e2", "4.5E1", ".5", "7.", "-0.4", "+130", "\t3\f"]
    edge_cases = [
        None,
        "",
        " ",
        *["AI_ISSUE"] * 3,
        "ai_issue",
        "AI_ISSUE ",
        "85%",
        "6d",
    ]
    edge_cases += [
        "nan",
        "-Infinity",
        "1e999",
        "0x1p3",
        "72,5",
        "N/A",
        "1_0",
        "٣",
        "5\x85",
        ".",
    ]
    names = ["Bo", "", None, "AI_ISSUE"]
    names += ['Ng, "Jr"', " pad ", "back\\slash\\", "#hash", "two\nlines"]

    def make_scores(count: int) -> list[str | None]:
        edge_case_rate = rng.choice([0.0, 0.2, 0.2, 1.0])
        return [
            _biased_choice(rng, numeric_scores, edge_cases, edge_case_rate)
            for _ in range(count)
        ]

    usernames = ["12", "9223372036854775807", "9223372036854775808", "", None]
    return [
        (
            row_id,
            rng.choice(usernames),
            rng.choice(names[:4]),
            rng.choice(names),
            *make_scores(5),
            *make_scores(4),
        )
        for row_id in [*range(-4, 300), _LARGE_ID]
    ]


def _generate_vcf_lines(rng: random.Random) -> list[tuple]:
    info_values = {
        "AC": ["1", "007", " 2 ", "+3", "-9223372036854775808", "."],
        "ac": ["x", "1"],
        "AF": [
            "0.5",
            "1",
            "1e-7",
            "NaN",
            "-inf",
            "1e999",
            "1e22",
            "9223372036854775808",
            "-0",
        ],
        "DP": ["10", "20"],
        "Gene.refGene": ["IL2", "IL2,IL21", "IL2,,IL2", "", "B1", "C1,D1", "."],
        "GeneDetail.refGene": ["dist=7,dist=8", '"quoted" \\ ü', "..", "=", ".\x85"],
        "gnomAD_genome_ALL": ["0.01", "0.0099", "0", "0.5", "nan", "."],
        "GERP++_RS": ["1.5", "2"],
        "GERP--_RS": ["1,2", ""],
        "": ["5"],
        "CLNSIG": [
            "Pathogenic",
            "Likely_benign",
            "Benign",
            "Likely_pathogenic",
            "benign",
        ],
        "fathmm-MKL_coding_pred": ["D", "N"],
        "xSIFT_pred": ["D"],
        "_pred": ["D"],
    }

    def make_info_field(file_name: str) -> str:
        entries = [
            f"{key}={rng.choice(info_values[key])}"
            for key in rng.choices(list(info_values), k=9)
        ]
        for key in rng.choices(list(WEIGHTS), k=rng.choice([0, 1, 3, 12])):
            code = _biased_choice(
                rng, [*WEIGHTS[key], "."], ["", "d", "D,T", "D "], 0.03
            )
            entries.append(f"{key}={code}")
        entries += rng.choices(["DB", "", "SIFT_pred", "note=SIFT_pred=D"], k=2)
        type_widening_entries = {"b.vcf": ["DP=2.5"], "c.vcf.gz": ["DP=1d"]}
        entries += type_widening_entries.get(file_name, []) * rng.randint(0, 1)
        rng.shuffle(entries)
        return _biased_choice(rng, [";".join(entries)], [".", "", "DB", "ac=1"], 0.1)

    def make_header_line() -> str:
        sample_names = rng.choices(
            ["S1", "S2", "s1", "S3", "", "Ü,4"], k=rng.randint(0, 4)
        )
        return _biased_choice(
            rng,
            ["\t".join([VCF_HEADER, "FORMAT", *sample_names])],
            [VCF_HEADER, "#CHROMX"],
            0.2,
        )

    def make_variant_line(file_name: str) -> str:
        genotype_calls = [
            "0/1:9:5",
            "./.",
            "0|0:.:1.5",
            "1/1:3:4:5:6",
            "",
            "00/010",
            "0/x:",
            "1:0/0",
            "0:0/2",
        ]
        fields = [
            rng.choice(["1", "1", "chr1", "X", ""]),
            _biased_choice(
                rng,
                ["20481357", "020481357", "100", "203", "9" * 18],
                ["", ".", "-1", " 5", "9" * 19, "5\x85"],
            ),
            rng.choice([".", "vx1"]),
            rng.choice(["G", "G", "C"]),
            rng.choice(["A", "A", "A,T"]),
            rng.choice(["10.5", "20", ".", " 1e2 ", "low", "", "nan"]),
            rng.choice(["PASS", "PASS", "pass", "LowQual"]),
            make_info_field(file_name),
            rng.choice(["GT:DP:GQ", "GT", "GT:DP:DP", "DP:GT", "GT:GT", "gt", ""]),
            *rng.choices(genotype_calls, k=rng.randint(0, 4)),
        ]
        return "\t".join(fields[: _biased_choice(rng, [None], [1, 7, 8, 9], 0.1)])

    lines = []
    for _ in range(400):
        file_name = rng.choice(
            ["cohort_merged.vcf.gz", "b.vcf", "c.vcf.gz", "headless.vcf"]
        )
        non_variant_lines = [
            "",
            " ",
            "\t" * 9,
            "##fileformat=VCFv4.2",
            "#" + make_variant_line(file_name),
        ]
        non_variant_lines += (
            [] if file_name == "headless.vcf" else [make_header_line()] * 6
        )
        lines += [
            (
                file_name,
                _biased_choice(
                    rng, [make_variant_line(file_name)], non_variant_lines, 0.15
                ),
            )
        ] * rng.choice([1, 1, 2])
    return _assign_line_ids(rng, lines)
