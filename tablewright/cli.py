"""Command-line interface. Each command runs one job and takes its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.gradebook.scheme import Scheme
from tablewright.operators.sales.warehouse import DIMENSIONS
from tablewright.operators.variants.predictors import Weights
from tablewright.plans import (
    continuous,
    gradebook,
    sales_load,
    sales_reports,
    sales_upkeep,
    students,
    variants,
)
from tablewright.queries.catalogue import QUERIES, run_query
from tablewright.runtime.session import build_session
from tablewright.streaming.jobs import StreamJob


def _cascade_delete_by_name(
    spark: SparkSession, warehouse: str, output: str, dimension: str, name: str
) -> dict[str, DataFrame]:
    """Delete dimension rows by name, cascade to dependent rows, and write the sales tables."""
    return sales_upkeep.delete_by_name(spark, warehouse, output, {dimension: [name]})


def _load_json_file(path: str) -> Any:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _load_scheme_file(path: str) -> Scheme:
    try:
        return Scheme.from_dict(_load_json_file(path))
    except (AttributeError, KeyError, TypeError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} is not a grading scheme: {error}"
        ) from error


def _load_weights_file(path: str) -> Weights:
    try:
        return {
            key: {code: float(weight) for code, weight in code_weights.items()}
            for key, code_weights in _load_json_file(path).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} is not a table of weights: {error}"
        ) from error


COMMANDS: dict[str, Callable[..., object]] = {
    "load-sales": sales_load.load_warehouse,
    "load-dimension": sales_load.load_dimension,
    "quarantine-sales": sales_load.quarantine_export,
    "price-history": sales_load.store_price_history,
    "report-sales": sales_reports.report_sales,
    "load-and-report-sales": sales_reports.load_and_report,
    "audit-sales": sales_upkeep.audit_constraints,
    "repair-sales": sales_upkeep.repair_warehouse,
    "merge-sales": sales_upkeep.merge_export,
    "upsert-customers": sales_upkeep.upsert_customers,
    "upsert-products": sales_upkeep.upsert_products,
    "append-orders": sales_upkeep.append_orders,
    "delete-sales": _cascade_delete_by_name,
    "load-and-report-students": students.load_and_report,
    "prepare-class": gradebook.prepare_class,
    "list-flags": gradebook.flag_report,
    "grade": gradebook.grade_gradebook,
    "import-vcf": variants.import_variants,
    "audit-vcf": variants.audit_lines,
    "vcf-to-json": variants.convert_to_json,
    "vcf-to-table": variants.store_wide_table,
    "find-variant": variants.find_variant,
    "find-in-table": variants.find_in_table,
    "score-records": variants.score_records,
    "score-vcf": variants.score_files,
    "keep-harmful": variants.keep_harmful,
    "stream-export": continuous.ingest_export,
    "stream-region-sales": continuous.track_region_sales,
    "stream-order-gaps": continuous.track_order_gaps,
    "stream-harmful": continuous.publish_harmful,
    "stream-info-types": continuous.track_info_types,
    "stream-grades": continuous.track_latest_grades,
    "query": run_query,
}

# A parameter has the same meaning in every job, so each is defined once.
_PARAMETERS: dict[str, dict[str, Any]] = {
    "source": {"help": "the input: a file, folder or glob of text or Parquet files"},
    "output": {"help": "the folder for the results"},
    "warehouse": {"help": "the folder with the six sales tables"},
    "dimension": {
        "help": "a sales table other than the order lines",
        "choices": DIMENSIONS,
    },
    "name": {"help": "the exact name of the rows to delete"},
    "customer": {"help": "the full name that the single-customer reports are about"},
    "copy_stored": {
        "help": "copy unchanged rows instead of linking them",
        "action": "store_true",
    },
    "class_list": {"help": "a table with row_id and full_name"},
    "raw_points": {"help": "a table with row_id and the points of each assessment"},
    "scheme": {
        "help": "a JSON file with the course's grading scheme",
        "type": _load_scheme_file,
    },
    "chrom": {"help": "the chromosome, as the files write it"},
    "ref": {"help": "the reference allele"},
    "alt": {"help": "the alternate allele"},
    "pos": {"help": "the position", "type": int},
    "records": {"help": "the JSON variant records"},
    "scores": {"help": "the saved JSON predictor scores"},
    "table": {"help": "the wide variant table"},
    "keys": {"help": "the INFO keys that get a column, if not all", "nargs": "+"},
    "arrays": {
        "help": "each file is one JSON array, not JSON Lines",
        "action": "store_true",
    },
    "weights": {
        "help": "a JSON file with each predictor's code weights",
        "type": _load_weights_file,
    },
    "interval": {
        "help": 'keep running, and look for new input this often, such as "1 minute"'
    },
    "text_files": {
        "help": "text files arrive, not a line table",
        "action": "store_true",
    },
    "query": {
        "help": "one of %(choices)s",
        "choices": list(QUERIES),
        "metavar": "query",
    },
    "data_dir": {"help": "the folder with the tables that the query reads"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its result."""
    args = vars(_build_parser().parse_args(argv))
    job = COMMANDS[args.pop("command")]
    rows_to_show = args.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)

    result = job(build_session(), **args)
    if isinstance(result, StreamJob):
        result = {name: read() for name, read in result.wait().readers.items()}
    if rows_to_show and isinstance(result, DataFrame):
        result.show(rows_to_show, truncate=False)
    elif rows_to_show:
        _print_row_counts(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one job on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print; 0 for no output",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **_PARAMETERS[parameter.name])
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option, default=parameter.default, **_PARAMETERS[parameter.name]
                )
    return parser


def _print_row_counts(results: Any) -> None:
    """Print the row count of each DataFrame in a possibly nested mapping or named tuple."""
    for name, result in (
        results if isinstance(results, Mapping) else results._asdict()
    ).items():
        if isinstance(result, DataFrame):
            print(f"{name}: {result.count()} rows")
        else:
            _print_row_counts(result)
