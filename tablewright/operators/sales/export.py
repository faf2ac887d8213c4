"""Parse and validate the denormalized sales export: one tab-separated line per purchase list.

Each line has five customer fields and six parallel semicolon-delimited lists. There is no quoting.
An *item* is a list position that has a product, a quantity and a date. All transformations here
are per-line projections, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators.shaping import compute_once

CUSTOMER_FIELDS = ("Name", "Address", "City", "Country", "Region")
LIST_FIELDS = (
    "ProductName",
    "ProductCategory",
    "ProductCategoryDescription",
    "ProductUnitPrice",
    "QuantityOrdered",
    "OrderDate",
)
FIELDS = CUSTOMER_FIELDS + LIST_FIELDS
HEADER = "\t".join(FIELDS)
ITEM_LIST_FIELDS = ("ProductName", "QuantityOrdered", "OrderDate")

_HEADER_REASON = "header"
_OPTIONAL_FIELDS = ("Address", "City")
_PRICE_PATTERN = r"\d{1,9}(?:\.\d{1,4})?"

# A valid YYYYMMDD date from 1900 onward. A regex can validate a whole list without splitting it.
_CENTURY_PATTERN = r"(?:19|[2-9]\d)"
_UP_TO_28TH_PATTERN = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])"
_MONTH_END_PATTERN = r"(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR_PATTERN = (
    rf"{_CENTURY_PATTERN}(?:0[48]|[2468][048]|[13579][26])|(?:[2468][048]|[3579][26])00"
)
_DATE_PATTERN = rf"{_CENTURY_PATTERN}\d\d(?:{_UP_TO_28TH_PATTERN}|{_MONTH_END_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229"

# Parsers for list fields with non-string elements.
_ELEMENT_PARSERS: dict[str, Callable[[Column], Column]] = {
    "ProductUnitPrice": lambda price: price.try_cast("double"),
    "QuantityOrdered": lambda quantity: quantity.try_cast("long"),
    "OrderDate": lambda date: F.make_date(
        date.substr(1, 4), date.substr(5, 2), date.substr(7, 2)
    ),
}


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse data lines that have exactly eleven fields into raw, unvalidated columns."""
    parsed = _split(lines.filter(F.col("line_text") != HEADER))
    return parsed.filter(F.col("field_count") == len(FIELDS)).select(
        "line_id", "file_name", *FIELDS
    )


def find_field_count_mismatches(lines: DataFrame) -> DataFrame:
    """Return the data lines that ``parse_export`` drops, with their ``field_count``."""
    return _split(lines).filter(F.col("field_count") != len(FIELDS)).drop(*FIELDS)


def check_lines(lines: DataFrame, fields: Collection[str] = FIELDS) -> DataFrame:
    """Return every line with the requested ``fields`` and a rejection ``reason``, null if valid.

    All eleven fields are validated, regardless of which are selected. ``Name`` is normalized to
    the first word, one space, and the remaining words joined by single spaces. ``line_text`` is
    null for valid lines, so the result is no larger than the input.
    """
    checked = compute_once(_split(lines), reason=_rejection_reason())
    name = F.col("Name")
    full_name = text.full_name(
        text.substring_before(name, " "), text.substring_after(name, " ")
    )
    return (
        checked.withColumn("Name", F.regexp_replace(text.strip(name), r"\s+", " "))
        .withColumn("Name", full_name)
        .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
        .drop(*[field for field in FIELDS if field not in fields])
    )


def is_rejected() -> Column:
    """Return a predicate for lines that failed validation, excluding headers."""
    return F.isnotnull("reason") & (F.col("reason") != _HEADER_REASON)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the data lines that failed validation, with their rejection reasons."""
    return checked.filter(is_rejected()).select(
        "line_id", "file_name", "reason", "field_count", "line_text"
    )


def filter_valid_lines(checked: DataFrame) -> DataFrame:
    """Return the lines that passed validation, leaving list fields as delimited strings."""
    return checked.filter(F.isnull("reason")).drop("reason", "field_count", "line_text")


def length_of(list_field: str) -> Column:
    """Return the number of elements in a semicolon-delimited list field."""
    return text.list_length(F.col(list_field), ";")


def item_count() -> Column:
    """Return the number of items in a valid line."""
    return F.least(*map(length_of, ITEM_LIST_FIELDS))


def explode_lists(
    valid_lines: DataFrame,
    list_fields: Sequence[str],
    length: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode parallel lists to one row per position up to ``length``, with 1-based ``item_no``."""
    zipped = F.arrays_zip(*[F.split(name, ";").alias(name) for name in list_fields])
    exploded = valid_lines.select(
        *keep, F.posexplode(F.slice(zipped, 1, length)).alias("index", "item")
    )
    return exploded.select(
        *keep, (F.col("index") + 1).cast("long").alias("item_no"), "item.*"
    )


def extract_order_items(valid_lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per item with ``line_id``, ``item_no`` and ``columns`` cast to their types."""
    list_fields = [name for name in columns if name in LIST_FIELDS]
    scalar_fields = [name for name in columns if name not in LIST_FIELDS]
    parsed = {
        name: parse(F.col(name))
        for name, parse in _ELEMENT_PARSERS.items()
        if name in list_fields
    }
    items = explode_lists(
        valid_lines, list_fields, item_count(), keep=["line_id", *scalar_fields]
    )
    return items.withColumns(parsed).select("line_id", "item_no", *columns)


def _split(lines: DataFrame) -> DataFrame:
    return compute_once(lines, fields=F.split("line_text", "\t")).select(
        "line_id",
        "file_name",
        F.size("fields").cast("long").alias("field_count"),
        "line_text",
        *[F.get("fields", index).alias(name) for index, name in enumerate(FIELDS)],
    )


def _rejection_reason() -> Column:
    """Return the first matching rejection reason. Prices past the last product are not checked."""
    product_count = length_of("ProductName")
    category_count = length_of("ProductCategory")
    required = [F.col(name) for name in FIELDS if name not in _OPTIONAL_FIELDS]
    has_short_list = (
        (category_count < product_count)
        | (length_of("ProductUnitPrice") < product_count)
        | (length_of("ProductCategoryDescription") < category_count)
    )
    prices = F.call_function(
        "substring_index", F.col("ProductUnitPrice"), F.lit(";"), product_count
    )
    return (
        F.when(F.col("line_text") == HEADER, _HEADER_REASON)
        .when(F.col("field_count") != len(FIELDS), "field_count")
        .when(reduce(or_, map(text.is_blank, required)), "blank_field")
        .when(has_short_list, "short_list")
        .when(~text.all_match(prices, ";", _PRICE_PATTERN), "bad_price")
        .when(
            ~text.all_match(F.col("QuantityOrdered"), ";", text.SMALL_INTEGER_PATTERN),
            "bad_quantity",
        )
        .when(~text.all_match(F.col("OrderDate"), ";", _DATE_PATTERN), "bad_date")
    )
