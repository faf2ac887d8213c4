"""DuckDB SQL for auditing and maintaining the stored sales tables."""

from __future__ import annotations

from tablewright.queries.sales_load_sql import VALID_LINES_AND_ITEMS_CTES
from tablewright.queries.sales_upkeep import CLOSED_REGION, DROPPED_CATEGORY
from tablewright.queries.shared_sql import round_money
from tablewright.sources.warehouse import STORED_LAYOUT

_PRIMARY_KEYS = {spec.name: spec.key for spec in STORED_LAYOUT.specs.values()}

_KEY_LOOKUP_CTE = """
ids (dimension, natural_key, surrogate_id) AS (
    SELECT 'Region', region_name, max(region_id) FROM wh_region GROUP BY 2
    UNION ALL SELECT 'Country', country_name, max(country_id) FROM wh_country GROUP BY 2
    UNION ALL SELECT 'Customer', first_name || ' ' || last_name, max(customer_id)
              FROM wh_customer GROUP BY 2
    UNION ALL SELECT 'ProductCategory', category_name, max(product_category_id)
              FROM wh_product_category GROUP BY 2
    UNION ALL SELECT 'Product', product_name, max(product_id) FROM wh_product GROUP BY 2
)"""

KEY_LOOKUP = f"WITH {_KEY_LOOKUP_CTE} SELECT * FROM ids"

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{spec.name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
           {violations} AS violations
    FROM {spec.name}"""
    for spec in STORED_LAYOUT.specs.values()
    for rule, column, violations in (
        *[("not_null", name, f"count(*) - count({name})") for name in spec.columns],
        ("primary_key", spec.key, f"count({spec.key}) - count(DISTINCT {spec.key})"),
        *[
            (
                "foreign_key",
                name,
                f"count({name}) - count(*) FILTER ({name} IN (SELECT {_PRIMARY_KEYS[parent]} FROM {parent}))",
            )
            for name, parent in spec.foreign_keys.items()
        ],
    )
)

SALES_BY_MISSING_DIMENSION = f"""
WITH lines AS (
    SELECT CASE WHEN p.product_id IS NULL THEN 'product'
                WHEN c.customer_id IS NULL THEN 'customer'
                WHEN n.country_id IS NULL THEN 'country'
                WHEN r.region_id IS NULL THEN 'region'
                ELSE 'nothing' END AS missing,
           quantity_ordered::DECIMAL(19, 0) * product_unit_price::VARCHAR::DECIMAL(18, 4) AS amount
    FROM wh_order_detail AS o
    LEFT JOIN wh_product AS p ON p.product_id = o.product_id
    LEFT JOIN wh_customer AS c ON c.customer_id = o.customer_id
    LEFT JOIN wh_country AS n ON n.country_id = c.country_id
    LEFT JOIN wh_region AS r ON r.region_id = n.region_id
)
SELECT missing, count(*) AS LineCount, {round_money("sum(amount)", 2)} AS Total FROM lines GROUP BY 1
"""

DUPLICATE_ORDER_LINES = """
SELECT customer_id AS CustomerID, product_id AS ProductID, order_date AS OrderDate,
       quantity_ordered AS QuantityOrdered, count(*) AS LineCount, min(order_id) AS FirstOrderID,
       max(order_id) AS LastOrderID
FROM wh_order_detail GROUP BY ALL HAVING LineCount > 1
"""

KEYS_AFTER_CASCADE_DELETE = f"""
WITH gone_wh_region AS (SELECT region_id FROM wh_region WHERE region_name = '{CLOSED_REGION}'),
gone_wh_country AS (SELECT country_id FROM wh_country WHERE region_id IN (FROM gone_wh_region)),
gone_wh_customer AS (
    SELECT customer_id FROM wh_customer WHERE country_id IN (FROM gone_wh_country)
),
gone_wh_product_category AS (
    SELECT product_category_id FROM wh_product_category WHERE category_name = '{DROPPED_CATEGORY}'
),
gone_wh_product AS (
    SELECT product_id FROM wh_product WHERE product_category_id IN (FROM gone_wh_product_category)
),
gone_wh_order_detail AS (
    SELECT order_id FROM wh_order_detail
    WHERE customer_id IN (FROM gone_wh_customer) OR product_id IN (FROM gone_wh_product)
)""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS row_key FROM {table}
    WHERE {key} NOT IN (FROM gone_{table})""" for table, key in _PRIMARY_KEYS.items()
)

MERGED_CUSTOMERS = f"""
WITH {VALID_LINES_AND_ITEMS_CTES}, {_KEY_LOOKUP_CTE},
latest AS (
    SELECT good.*, countries.surrogate_id AS new_country, known.surrogate_id AS stored_id
    FROM good
    JOIN ids AS countries ON countries.dimension = 'Country' AND countries.natural_key = Country
    LEFT JOIN ids AS known ON known.dimension = 'Customer' AND known.natural_key = full_name
    QUALIFY line_id = max(line_id) OVER (PARTITION BY full_name)
)
SELECT customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName,
       coalesce(latest.Address, old.address) AS Address, coalesce(latest.City, old.city) AS City,
       coalesce(new_country, country_id) AS CountryID,
       if(latest.Address <> old.address OR latest.City <> old.city OR new_country <> country_id,
          'updated', 'unchanged') AS action
FROM wh_customer AS old LEFT JOIN latest ON stored_id = customer_id
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM wh_customer)
           + row_number() OVER (ORDER BY full_name),
       FirstName, LastName, Address, City, new_country, 'inserted'
FROM latest WHERE stored_id IS NULL
"""

MERGED_PRODUCTS = f"""
WITH {VALID_LINES_AND_ITEMS_CTES}, {_KEY_LOOKUP_CTE},
latest AS (
    SELECT product, price::DOUBLE AS new_price, shelves.surrogate_id AS new_category,
           known.surrogate_id AS stored_id
    FROM items
    JOIN ids AS shelves ON shelves.dimension = 'ProductCategory' AND shelves.natural_key = category
    LEFT JOIN ids AS known ON known.dimension = 'Product' AND known.natural_key = product
    QUALIFY row_number() OVER (
        PARTITION BY product ORDER BY order_day DESC, line_id DESC, item_no DESC
    ) = 1
)
SELECT product_id AS ProductID, product_name AS ProductName,
       coalesce(new_price, product_unit_price) AS ProductUnitPrice,
       coalesce(new_category, product_category_id) AS ProductCategoryID,
       if(new_price <> product_unit_price OR new_category <> product_category_id,
          'updated', 'unchanged') AS action
FROM wh_product LEFT JOIN latest ON stored_id = product_id
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM wh_product) + row_number() OVER (ORDER BY product),
       product, new_price, new_category, 'inserted'
FROM latest WHERE stored_id IS NULL
"""

APPENDED_ORDER_LINES = f"""
WITH {VALID_LINES_AND_ITEMS_CTES}, {_KEY_LOOKUP_CTE}
SELECT (SELECT coalesce(max(order_id), 0) FROM wh_order_detail)
           + row_number() OVER (ORDER BY line_id, item_no) AS OrderID,
       buyers.surrogate_id AS CustomerID, goods.surrogate_id AS ProductID,
       order_day AS OrderDate, quantity AS QuantityOrdered
FROM items
JOIN ids AS buyers ON buyers.dimension = 'Customer' AND buyers.natural_key = full_name
JOIN ids AS goods ON goods.dimension = 'Product' AND goods.natural_key = product
"""

ORDER_LINES_AFTER_MERGE = f"""
WITH {VALID_LINES_AND_ITEMS_CTES},
buyers AS (
    SELECT FirstName || ' ' || LastName AS full_name, max(CustomerID) AS CustomerID
    FROM ({MERGED_CUSTOMERS}) GROUP BY 1
),
goods AS (
    SELECT ProductName AS product, max(ProductID) AS ProductID FROM ({MERGED_PRODUCTS}) GROUP BY 1
)
SELECT (SELECT coalesce(max(order_id), 0) FROM wh_order_detail)
           + row_number() OVER (ORDER BY line_id, item_no) AS OrderID,
       CustomerID, ProductID, order_day AS OrderDate, quantity AS QuantityOrdered
FROM items JOIN buyers USING (full_name) JOIN goods USING (product)
"""


def _build_repair_cte(table: str, dedup_columns: str | None, *parents: str) -> str:
    """Build a CTE of repair actions for ``wh_<table>``. Rows with equal ``dedup_columns`` merge."""
    joins = " ".join(
        f"LEFT JOIN {parent} AS p{i} ON own.{parent}_id = p{i}.row_key"
        for i, parent in enumerate(parents)
    )
    resolved_fks = [f"p{i}.survivor_key" for i in range(len(parents))]
    has_valid_fks = " AND ".join(
        ["true", *[f"{fk} IS NOT NULL" for fk in resolved_fks]]
    )
    is_repointed = " OR ".join(
        [
            "false",
            *[f"{fk} <> own.{parent}_id" for fk, parent in zip(resolved_fks, parents)],
        ]
    )
    key = "own." + _PRIMARY_KEYS[f"wh_{table}"]
    parent_key, product_key, *_ = [*resolved_fks, "NULL::BIGINT", "NULL::BIGINT"]
    survivor_key = (
        f"max({key}) OVER (PARTITION BY {dedup_columns}, {parent_key})"
        if dedup_columns
        else key
    )
    return f"""{table} AS (
    SELECT 'wh_{table}' AS table_name, {key} AS row_key,
           CASE WHEN NOT ({has_valid_fks}) THEN 'quarantined' WHEN {survivor_key} <> {key} THEN 'merged'
                WHEN {is_repointed} THEN 'repointed' ELSE 'kept' END AS action,
           if({has_valid_fks}, {survivor_key}, NULL) AS survivor_key, if({has_valid_fks}, {parent_key}, NULL) AS parent_key,
           if({has_valid_fks}, {product_key}, NULL) AS product_key
    FROM wh_{table} AS own {joins})"""


REPAIR_OUTCOMES = f"""
WITH {_build_repair_cte("region", "region_name")},
{_build_repair_cte("country", "country_name", "region")},
{_build_repair_cte("customer", "first_name, last_name, address, city", "country")},
{_build_repair_cte("product_category", "category_name, category_description")},
{_build_repair_cte("product", "product_name, product_unit_price", "product_category")},
{_build_repair_cte("order_detail", None, "customer", "product")}
FROM region UNION ALL FROM country UNION ALL FROM customer UNION ALL FROM product_category
UNION ALL FROM product UNION ALL FROM order_detail
"""
