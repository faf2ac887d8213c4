"""DuckDB reference SQL for reading, auditing and loading the sales export."""

from __future__ import annotations

from tablewright.queries import sales_reports_sql
from tablewright.queries.shared_sql import (
    NOT_SPACE,
    SMALL_INTEGER,
    any_mismatch,
    is_blank,
    strip,
    to_double,
)

_FIELDS_CTE = """
export_fields AS (
    SELECT line_id, file_name, line_text, len(f) AS field_count,
           f[1] AS Name, f[2] AS Address, f[3] AS City, f[4] AS Country, f[5] AS Region,
           f[6] AS ProductName, f[7] AS ProductCategory, f[8] AS ProductCategoryDescription,
           f[9] AS ProductUnitPrice, f[10] AS QuantityOrdered, f[11] AS OrderDate
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM sales_export)
    WHERE f <> ['Name', 'Address', 'City', 'Country', 'Region', 'ProductName', 'ProductCategory',
                'ProductCategoryDescription', 'ProductUnitPrice', 'QuantityOrdered', 'OrderDate']
)"""

_BAD_PRICE = any_mismatch("prices[:len(products)]", r"[0-9]{1,9}(\.[0-9]{1,4})?")

VALID_LINES_AND_ITEMS_CTES = f"""
{_FIELDS_CTE},
export_lists AS (
    SELECT *, string_split(ProductName, ';') AS products,
           string_split(ProductCategory, ';') AS categories,
           string_split(ProductCategoryDescription, ';') AS descriptions,
           string_split(ProductUnitPrice, ';') AS prices,
           string_split(QuantityOrdered, ';') AS quantities,
           string_split(OrderDate, ';') AS dates,
           regexp_extract_all(Name, '{NOT_SPACE}+') AS words
    FROM export_fields
),
checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN field_count <> 11 THEN 'field_count'
        WHEN len(list_filter([Name, Country, Region, ProductName, ProductCategory,
                              ProductCategoryDescription, ProductUnitPrice, QuantityOrdered,
                              OrderDate], lambda x: {is_blank("x")})) > 0 THEN 'blank_field'
        WHEN len(categories) < len(products) OR len(prices) < len(products)
             OR len(descriptions) < len(categories) THEN 'short_list'
        WHEN {_BAD_PRICE} THEN 'bad_price'
        WHEN {any_mismatch("quantities", SMALL_INTEGER)} THEN 'bad_quantity'
        WHEN {any_mismatch("dates", "[0-9]{8}")}
             OR len(list_filter(dates, lambda x: x < '1900' OR try_strptime(x, '%Y%m%d') IS NULL
                                       OR strftime(try_strptime(x, '%Y%m%d'), '%Y%m%d') <> x)) > 0
             THEN 'bad_date'
    END AS reason
    FROM export_lists
),
good AS MATERIALIZED (
    SELECT *, words[1] AS FirstName, coalesce(array_to_string(words[2:], ' '), '') AS LastName,
           FirstName || ' ' || LastName AS full_name
    FROM checked WHERE reason IS NULL
),
category_mentions AS (
    SELECT line_id, unnest(categories) AS category,
           unnest(descriptions[:len(categories)]) AS description
    FROM good
),
positions AS MATERIALIZED (
    SELECT line_id, full_name, Country, generate_subscripts(products, 1) AS item_no,
           unnest(products) AS product, unnest(categories) AS category, unnest(prices) AS price,
           unnest(quantities) AS quantity_text, unnest(dates) AS date_text
    FROM good
),
product_mentions AS (SELECT * FROM positions WHERE product IS NOT NULL),
items AS MATERIALIZED (
    SELECT *, {strip("quantity_text")}::BIGINT AS quantity,
           strptime(date_text, '%Y%m%d')::DATE AS order_day
    FROM product_mentions WHERE quantity_text IS NOT NULL AND date_text IS NOT NULL
)"""

# These CTEs are named after the warehouse tables so the report SQL runs against them unchanged.
_WAREHOUSE_CTES = f"""
{VALID_LINES_AND_ITEMS_CTES},
wh_region AS (
    SELECT row_number() OVER (ORDER BY Region) AS region_id, Region AS region_name
    FROM (SELECT DISTINCT Region FROM good)
),
wh_country AS (
    SELECT row_number() OVER (ORDER BY Country, Region) AS country_id, Country AS country_name,
           region_id
    FROM (SELECT DISTINCT Country, Region FROM good) JOIN wh_region ON Region = region_name
),
wh_customer AS (
    SELECT row_number() OVER (ORDER BY full_name, Address, City, Country) AS customer_id,
           FirstName AS first_name, LastName AS last_name, Address AS address, City AS city,
           (SELECT max(country_id) FROM wh_country WHERE country_name = Country) AS country_id
    FROM (SELECT DISTINCT full_name, FirstName, LastName, Address, City, Country FROM good)
),
wh_product_category AS (
    SELECT row_number() OVER (ORDER BY category, description) AS product_category_id,
           category AS category_name, description AS category_description
    FROM (SELECT DISTINCT category, description FROM category_mentions)
),
wh_product AS (
    SELECT row_number() OVER (ORDER BY product, price, category) AS product_id,
           product AS product_name, price::DOUBLE AS product_unit_price,
           (SELECT max(product_category_id) FROM wh_product_category WHERE category_name = category)
               AS product_category_id
    FROM (SELECT DISTINCT product, price, category FROM product_mentions)
),
wh_order_detail AS (
    SELECT row_number() OVER (ORDER BY line_id, item_no) AS order_id,
           (SELECT max(customer_id) FROM wh_customer
            WHERE first_name || ' ' || last_name = full_name) AS customer_id,
           (SELECT max(product_id) FROM wh_product WHERE product_name = product) AS product_id,
           order_day AS order_date, quantity AS quantity_ordered
    FROM items
)"""

EXPORT_FIELDS = f"""
WITH {_FIELDS_CTE}
SELECT * EXCLUDE (line_text, field_count) FROM export_fields WHERE field_count = 11
"""

REJECTED_LINES = f"""
WITH {VALID_LINES_AND_ITEMS_CTES}
SELECT line_id, file_name, reason, field_count, line_text FROM checked WHERE reason IS NOT NULL
"""

ORDER_ITEMS = f"""
WITH {VALID_LINES_AND_ITEMS_CTES}
SELECT line_id, item_no, full_name AS Name, Country, product AS ProductName,
       category AS ProductCategory, price::DOUBLE AS ProductUnitPrice, order_day AS OrderDate,
       quantity AS QuantityOrdered
FROM items
"""

REGION_TABLE = f"WITH {_WAREHOUSE_CTES} SELECT region_id AS RegionID, region_name AS Region FROM wh_region"

COUNTRY_TABLE = f"""
WITH {_WAREHOUSE_CTES}
SELECT country_id AS CountryID, country_name AS Country, region_id AS RegionID FROM wh_country
"""

CUSTOMER_TABLE = f"""
WITH {_WAREHOUSE_CTES}
SELECT customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName,
       address AS Address, city AS City, country_id AS CountryID
FROM wh_customer
"""

PRODUCT_CATEGORY_TABLE = f"""
WITH {_WAREHOUSE_CTES}
SELECT product_category_id AS ProductCategoryID, category_name AS ProductCategory,
       category_description AS ProductCategoryDescription
FROM wh_product_category
"""

PRODUCT_TABLE = f"""
WITH {_WAREHOUSE_CTES}
SELECT product_id AS ProductID, product_name AS ProductName,
       product_unit_price AS ProductUnitPrice, product_category_id AS ProductCategoryID
FROM wh_product
"""

_ORDER_LINE_COLUMNS = """order_id AS OrderID, customer_id AS CustomerID, product_id AS ProductID,
       order_date AS OrderDate, quantity_ordered AS QuantityOrdered"""

ORDER_DETAIL_TABLE = (
    f"WITH {_WAREHOUSE_CTES} SELECT {_ORDER_LINE_COLUMNS} FROM wh_order_detail"
)

LINKED_ORDER_LINES = f"""
WITH {_WAREHOUSE_CTES}
SELECT {_ORDER_LINE_COLUMNS}, country_id AS CountryID, region_id AS RegionID,
       product_category_id AS ProductCategoryID, product_unit_price AS ProductUnitPrice
FROM wh_order_detail
JOIN wh_customer USING (customer_id)
JOIN wh_country USING (country_id)
JOIN wh_product USING (product_id)
"""

_MEASURES = {
    "customer_order_lines": "Total",
    "customer_total": "Total",
    "customer_totals": "Total",
    "region_totals": "Total",
    "country_totals": "CountryTotal",
    "country_rank_in_region": "CountryTotal",
    "top_country_per_region": "CountryTotal",
    "quarterly_customer_sales": "Total",
    "top_customers_per_quarter": "Total",
    "monthly_sales_rank": "Total",
    "max_days_without_order": "MaxDaysWithoutOrder",
}

REPORT_CONTROL_ROWS = f"WITH {_WAREHOUSE_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, count(*) AS row_count,
           {to_double(f"coalesce(sum({measure}::VARCHAR::DECIMAL(38, 2)), 0)")} AS control_total
    FROM ({getattr(sales_reports_sql, report.upper())})"""
    for report, measure in _MEASURES.items()
)

FILE_RECONCILIATION = f"""
WITH {VALID_LINES_AND_ITEMS_CTES},
lengths AS (
    SELECT line_id, kept, greatest(len(products), len(quantities), len(dates)) - kept AS dropped
    FROM good JOIN (SELECT line_id, count(*) AS kept FROM items GROUP BY line_id) USING (line_id)
)
SELECT file_name, count(kept) AS good_lines, count(reason) AS rejected_lines,
       coalesce(sum(kept), 0)::BIGINT AS items, count(*) FILTER (dropped > 0) AS uneven_lines,
       coalesce(sum(dropped), 0)::BIGINT AS dropped_positions
FROM checked LEFT JOIN lengths USING (line_id)
GROUP BY file_name
"""

NAME_CONFLICTS = f"""
WITH {VALID_LINES_AND_ITEMS_CTES},
versions (dimension, natural_key, details, line_id) AS (
    SELECT 'Country', Country, [Region], line_id FROM good
    UNION ALL SELECT 'Customer', full_name, [Address, City, Country], line_id FROM good
    UNION ALL SELECT 'ProductCategory', category, [description], line_id FROM category_mentions
    UNION ALL SELECT 'Product', product, [price, category], line_id FROM product_mentions
)
SELECT dimension, natural_key, count(DISTINCT details) AS version_count,
       count(DISTINCT line_id) AS line_count
FROM versions GROUP BY dimension, natural_key HAVING version_count > 1
"""

PRICE_DRIFT = f"""
WITH {VALID_LINES_AND_ITEMS_CTES},
revenues AS (
    SELECT product, kept, count(*) AS item_count,
           sum(quantity * price::DECIMAL(18, 4)) AS at_own,
           sum(quantity * kept::DECIMAL(18, 4)) AS at_kept
    FROM items
    JOIN (SELECT product, max(price) AS kept FROM product_mentions GROUP BY product) USING (product)
    GROUP BY product, kept
)
SELECT product AS ProductName, item_count, kept::DOUBLE AS kept_price,
       {to_double("at_own")} AS line_revenue, {to_double("at_kept")} AS kept_revenue,
       {to_double("at_kept - at_own")} AS drift
FROM revenues
"""

PRICE_PERIODS = f"""
WITH {VALID_LINES_AND_ITEMS_CTES},
days AS (
    SELECT product, order_day, last(price::DOUBLE ORDER BY line_id, item_no) AS day_price
    FROM items GROUP BY 1, 2
),
changes AS (
    FROM days
    QUALIFY day_price IS DISTINCT FROM lag(day_price) OVER (PARTITION BY product ORDER BY order_day)
),
periods AS (
    SELECT product AS ProductName, row_number() OVER in_time AS version,
           day_price AS ProductUnitPrice, order_day AS valid_from,
           lead(order_day) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY product ORDER BY order_day)
)
SELECT periods.*, count(*) AS item_count
FROM periods JOIN items
    ON product = ProductName AND order_day >= valid_from AND coalesce(order_day < valid_to, true)
GROUP BY ALL
"""

FIELD_DEPENDENCIES = f"""
WITH {VALID_LINES_AND_ITEMS_CTES},
names AS (
    SELECT unnest(listed) AS name, generate_subscripts(listed, 1) AS place
    FROM (SELECT ['Name', 'Address', 'City', 'Country', 'Region', 'ProductName', 'ProductCategory',
                  'ProductCategoryDescription', 'ProductUnitPrice', 'QuantityOrdered', 'OrderDate']
                 AS listed)
),
pairs AS (
    SELECT a.name AS determinant, b.name AS dependent, a.place AS one, b.place AS other
    FROM names AS a JOIN names AS b ON a.name <> b.name
),
wide AS (
    SELECT [good.full_name, Address, City, good.Country, Region, product, category,
            descriptions[item_no], price, quantity_text, date_text] AS cells
    FROM items JOIN good USING (line_id)
),
by_value AS (
    SELECT one, other, count(*) AS versions, sum(n) - max(n) AS surplus
    FROM (
        SELECT one, other, cells[one] AS value, cells[other], count(*) AS n
        FROM wide, pairs GROUP BY ALL
    )
    GROUP BY one, other, value
)
SELECT determinant, dependent, count(versions) AS value_count,
       count(*) FILTER (versions > 1) AS conflicting_values,
       coalesce(sum(surplus), 0)::BIGINT AS violating_items, violating_items = 0 AS holds
FROM pairs LEFT JOIN by_value USING (one, other) GROUP BY 1, 2
"""
