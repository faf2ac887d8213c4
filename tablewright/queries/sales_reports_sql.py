"""DuckDB reference SQL for the sales reports."""

from __future__ import annotations

from tablewright.queries.sales_reports import KEY_ACCOUNT
from tablewright.queries.shared_sql import round_money, to_double

_PRICED = """
priced AS (
    SELECT *, quantity_ordered::DECIMAL(19, 0) * product_unit_price::VARCHAR::DECIMAL(18, 4)
           AS amount
    FROM wh_order_detail JOIN wh_product USING (product_id)
)"""
_NAME = "first_name || ' ' || last_name"
_TO_COUNTRY = "JOIN wh_customer USING (customer_id) JOIN wh_country USING (country_id)"
_TO_REGION = f"{_TO_COUNTRY} JOIN wh_region USING (region_id)"

CUSTOMER_ORDER_LINES = f"""
WITH {_PRICED}
SELECT {_NAME} AS Name, product_name AS ProductName, order_date AS OrderDate,
       product_unit_price AS ProductUnitPrice, quantity_ordered AS QuantityOrdered,
       {round_money("amount", 2)} AS Total
FROM priced JOIN wh_customer USING (customer_id)
WHERE {_NAME} = '{KEY_ACCOUNT}'
"""

CUSTOMER_TOTALS = f"""
WITH {_PRICED}
SELECT DISTINCT {_NAME} AS Name, {round_money("sum(amount)", 2)} AS Total
FROM priced JOIN wh_customer USING (customer_id)
GROUP BY customer_id, first_name, last_name
"""

CUSTOMER_TOTAL = f"SELECT * FROM ({CUSTOMER_TOTALS}) WHERE Name = '{KEY_ACCOUNT}'"

REGION_TOTALS = f"""
WITH {_PRICED}
SELECT region_name AS Region, {round_money("sum(amount)", 2)} AS Total
FROM priced {_TO_REGION}
GROUP BY region_name
"""

COUNTRY_TOTALS = f"""
WITH {_PRICED}
SELECT country_name AS Country, {round_money("sum(amount)", 0)} AS CountryTotal
FROM priced {_TO_COUNTRY}
GROUP BY country_name
"""

COUNTRY_RANK_IN_REGION = f"""
WITH {_PRICED}
SELECT region_name AS Region, country_name AS Country, {round_money("sum(amount)", 0)} AS CountryTotal,
       rank() OVER (PARTITION BY region_name ORDER BY sum(amount) DESC) AS CountryRegionalRank
FROM priced {_TO_REGION}
GROUP BY region_name, country_name
"""

TOP_COUNTRY_PER_REGION = (
    f"SELECT * FROM ({COUNTRY_RANK_IN_REGION}) WHERE CountryRegionalRank = 1"
)

QUARTERLY_CUSTOMER_SALES = f"""
WITH {_PRICED}
SELECT 'Q' || quarter(order_date) AS Quarter, year(order_date) AS Year, customer_id AS CustomerID,
       {round_money("sum(amount)", 0)} AS Total
FROM priced JOIN wh_customer USING (customer_id)
GROUP BY ALL
"""

TOP_CUSTOMERS_PER_QUARTER = f"""
SELECT *, rank() OVER (PARTITION BY Year, Quarter ORDER BY Total DESC) AS CustomerRank
FROM ({QUARTERLY_CUSTOMER_SALES})
QUALIFY CustomerRank <= 5
"""

MONTHLY_SALES_RANK = f"""
WITH {_PRICED}
SELECT monthname(order_date) AS Month, {to_double("sum(round(amount))")} AS Total,
       rank() OVER (ORDER BY sum(round(amount)) DESC) AS TotalRank
FROM priced
GROUP BY 1
"""

MAX_DAYS_WITHOUT_ORDER = f"""
WITH waits AS (
    SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous
    FROM wh_order_detail {_TO_COUNTRY}
)
SELECT customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName,
       country_name AS Country, order_date AS OrderDate, previous AS PreviousOrderDate,
       (order_date - previous)::DOUBLE AS MaxDaysWithoutOrder
FROM waits
WHERE previous IS NOT NULL
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date - previous DESC, order_date) = 1
"""

LONGEST_ORDER_GAP = """
WITH waits AS (
    SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS previous
    FROM (SELECT DISTINCT customer_id, order_date FROM wh_order_detail)
)
SELECT customer_id AS CustomerID, previous AS PreviousOrderDate, order_date AS OrderDate,
       order_date - previous AS MaxDaysWithoutOrder
FROM waits
WHERE previous IS NOT NULL
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date - previous DESC, order_date) = 1
"""

OVERDUE_CUSTOMERS = f"""
WITH {_PRICED},
silence AS (
    SELECT customer_id, max(order_date) AS LastOrderDate,
           (SELECT max(order_date) FROM wh_order_detail) - max(order_date) AS DaysSilent
    FROM wh_order_detail GROUP BY customer_id
),
sales AS (SELECT customer_id, {round_money("sum(amount)", 2)} AS spent FROM priced GROUP BY customer_id)
SELECT CustomerID, {_NAME} AS Name, LastOrderDate, DaysSilent, MaxDaysWithoutOrder,
       coalesce(spent, 0) AS Total
FROM silence
JOIN wh_customer USING (customer_id)
LEFT JOIN sales USING (customer_id)
JOIN ({LONGEST_ORDER_GAP}) ON CustomerID = silence.customer_id
WHERE DaysSilent > MaxDaysWithoutOrder
"""

CATEGORY_RANK_IN_REGION = f"""
WITH {_PRICED}
SELECT region_name AS Region, category_name AS ProductCategory, {round_money("sum(amount)", 2)} AS Total,
       count(DISTINCT customer_id) AS Customers,
       rank() OVER (PARTITION BY region_name ORDER BY sum(amount) DESC) AS CategoryRank
FROM priced {_TO_REGION} JOIN wh_product_category USING (product_category_id)
GROUP BY region_name, category_name
"""

QUARTERLY_REGION_SALES = f"""
WITH {_PRICED}
SELECT region_name AS Region, year(order_date) AS Year, 'Q' || quarter(order_date) AS Quarter,
       count(*) AS LineCount, {round_money("sum(amount)", 2)} AS Total
FROM priced {_TO_REGION}
GROUP BY ALL
"""

EXACT_ACTIVE_CUSTOMERS = f"""
SELECT region_name AS Region, Period, count(*) AS LineCount,
       count(DISTINCT customer_id) AS ActiveCustomers
FROM (
    SELECT *, unnest([year(order_date)::VARCHAR, year(order_date) || '-Q' || quarter(order_date)])
              AS Period
    FROM wh_order_detail {_TO_REGION}
)
GROUP BY ALL
"""
