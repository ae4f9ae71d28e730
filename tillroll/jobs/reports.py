"""Report jobs over the stored star found in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dashboard as dash
from tillroll.operators import reports as rep
from tillroll.sources.tables import read_star, read_table

# The dashboard selection the jobs below run with: spring 2025 to the end of
# February 2026, four categories.  Callers of the operators pass their own.
EXAMPLE_FILTER = dash.SalesFilter.of("2025-03-01", "2026-02-28",
                                     ["Gadgets", "Cookware", "Reading", "Toys"])


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.sales_kpis(s.orders, s.products)


def approx_sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.approx_sales_kpis(s.orders, s.products)


def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.customer_ltv(s.users, s.orders, s.products)


def customer_value_all(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.customer_value_all(s.users, s.orders, s.products)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.cohort_retention(s.users, s.orders)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.category_performance(s.orders, s.products)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.category_revenue_share(s.orders, s.products)


def order_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return rep.order_date_bounds(read_table(spark, folder, "store_orders"))


def category_list(spark: SparkSession, folder: str) -> DataFrame:
    return rep.category_list(read_table(spark, folder, "store_products"))


def cohort_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.cohort_heatmap(s.users, s.orders)


def cohort_heatmap_grid(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return rep.cohort_heatmap_grid(s.users, s.orders)


def filtered_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return dash.filtered_sales(s.orders, s.products, EXAMPLE_FILTER)


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return dash.filtered_kpis(s.orders, s.products, EXAMPLE_FILTER)


def filtered_kpis_whole_days(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    flt = dash.SalesFilter.of(EXAMPLE_FILTER.start, EXAMPLE_FILTER.end,
                              EXAMPLE_FILTER.categories, whole_end_day=True)
    return dash.filtered_kpis(s.orders, s.products, flt)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return dash.monthly_trend(s.orders, s.products, EXAMPLE_FILTER)


def monthly_trend_all(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return dash.monthly_trend(s.orders, s.products, dash.ALL)


def filtered_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return dash.filtered_category_revenue(s.orders, s.products, EXAMPLE_FILTER)


def filtered_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = read_star(spark, folder)
    return dash.filtered_top_customers(s.users, s.orders, s.products, EXAMPLE_FILTER)


# Expected-result SQL for the jobs above, written for DuckDB over the stored tables
# registered as views under their own names.  Tests compare each job with it.
# Ratios use whole-number arithmetic: round(a / b) half away from zero is
# sign * ((2|a| + |b|) // (2|b|)).

SALES_KPIS_SQL = """
WITH t AS (
  SELECT count(DISTINCT o.order_id) AS total_orders,
         count(DISTINCT o.user_id) AS active_customers,
         CAST(sum(o.quantity * p.price) AS DECIMAL(38,2)) AS total_revenue
  FROM store_orders o JOIN store_products p ON o.product_id = p.product_id)
SELECT total_orders, active_customers, total_revenue,
       CASE WHEN total_orders = 0 THEN NULL ELSE CAST(
         sign(CAST(total_revenue * 100 AS HUGEINT))
         * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders))
         * 0.01 AS DECIMAL(38,2)) END AS average_order_value
FROM t
"""

CATEGORY_PERFORMANCE_SQL = """
SELECT p.category, CAST(sum(o.quantity) AS BIGINT) AS units_sold,
       CAST(sum(o.quantity * p.price) AS DECIMAL(38,2)) AS revenue
FROM store_orders o JOIN store_products p ON o.product_id = p.product_id
GROUP BY p.category ORDER BY revenue DESC
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH cp AS ({CATEGORY_PERFORMANCE_SQL}),
w AS (SELECT category, units_sold, revenue,
             CAST(revenue * 100 AS HUGEINT) AS rc,
             CAST(sum(revenue) OVER () * 100 AS HUGEINT) AS tc FROM cp)
SELECT category, units_sold, revenue AS category_revenue,
       CASE WHEN tc = 0 THEN NULL ELSE CAST(sign(rc) * sign(tc)
         * ((2 * abs(rc) * 10000 + abs(tc)) // (2 * abs(tc))) * 0.01 AS DECIMAL(38,2)) END
         AS revenue_percentage
FROM w ORDER BY category_revenue DESC
"""

ORDER_DATE_BOUNDS_SQL = """
SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM store_orders
"""

CATEGORY_LIST_SQL = """
SELECT DISTINCT category FROM store_products ORDER BY category NULLS FIRST
"""

_EXAMPLE_LINES = """
SELECT o.order_id, o.user_id, o.product_id, p.category, o.order_date, o.quantity, p.price,
       CAST(o.quantity * p.price AS DECIMAL(38,2)) AS amount
FROM store_orders o JOIN store_products p ON o.product_id = p.product_id
WHERE {date_predicate}
  AND p.category IN ('Gadgets', 'Cookware', 'Reading', 'Toys')
"""

FILTERED_SALES_SQL = _EXAMPLE_LINES.format(
    date_predicate="o.order_date BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2026-02-28 00:00:00'")

_KPI_ROW = """
WITH t AS (SELECT count(DISTINCT order_id) AS total_orders,
                  count(DISTINCT user_id) AS active_customers,
                  CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM ({lines}) f)
SELECT total_orders, active_customers, coalesce(revenue, 0) AS revenue,
       coalesce(CASE WHEN total_orders = 0 THEN NULL ELSE CAST(
         sign(CAST(revenue * 100 AS HUGEINT))
         * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders))
         * 0.01 AS DECIMAL(38,2)) END, 0) AS aov
FROM t
"""

FILTERED_KPIS_SQL = _KPI_ROW.format(lines=FILTERED_SALES_SQL)

FILTERED_KPIS_WHOLE_DAYS_SQL = _KPI_ROW.format(lines=_EXAMPLE_LINES.format(
    date_predicate="o.order_date >= TIMESTAMP '2025-03-01 00:00:00' "
                   "AND o.order_date < TIMESTAMP '2026-03-01 00:00:00'"))

_MONTHLY = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM ({lines}) f GROUP BY 1 ORDER BY 1
"""

MONTHLY_TREND_SQL = _MONTHLY.format(lines=FILTERED_SALES_SQL)

MONTHLY_TREND_ALL_SQL = _MONTHLY.format(lines="""
SELECT o.order_id, o.order_date, CAST(o.quantity * p.price AS DECIMAL(38,2)) AS amount
FROM store_orders o JOIN store_products p ON o.product_id = p.product_id
WHERE o.order_date IS NOT NULL
""")

FILTERED_CATEGORY_REVENUE_SQL = f"""
SELECT category, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM ({FILTERED_SALES_SQL}) f GROUP BY category ORDER BY revenue DESC
"""

FILTERED_TOP_CUSTOMERS_SQL = f"""
WITH v AS (
  SELECT u.user_id, u.name AS customer, count(f.order_id) AS orders,
         CAST(sum(f.quantity) AS BIGINT) AS items, CAST(sum(f.amount) AS DECIMAL(38,2)) AS ltv
  FROM ({FILTERED_SALES_SQL}) f JOIN store_users u ON f.user_id = u.user_id
  GROUP BY u.user_id, u.name
  ORDER BY ltv DESC NULLS LAST, u.user_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY ltv DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       customer, orders, items, ltv
FROM v ORDER BY rank
"""
