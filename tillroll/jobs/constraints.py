"""Constraint and audit jobs over the stored star found in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import constraints as con
from tillroll.sources.tables import read_star


def constraint_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return con.not_null_counts(read_star(spark, folder))


def constraint_unique(spark: SparkSession, folder: str) -> DataFrame:
    return con.unique_violations(read_star(spark, folder))


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return con.check_violations(read_star(spark, folder))


def constraint_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return con.foreign_key_violations(read_star(spark, folder))


def constraint_width(spark: SparkSession, folder: str) -> DataFrame:
    return con.width_violations(read_star(spark, folder))


def constraint_summary(spark: SparkSession, folder: str) -> DataFrame:
    return con.constraint_summary(read_star(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return con.load_audit(read_star(spark, folder))


# Expected-result SQL for the jobs above (DuckDB, stored tables as views).

CONSTRAINT_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t, cols in con.TABLE_COLUMNS.items() for c in cols)

CONSTRAINT_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, cols in con.UNIQUE_COLUMNS.items() for c in cols)

CONSTRAINT_CHECK_SQL = """
SELECT 'store_products' AS table_name, product_id AS row_key, 'price' AS column_name,
       CAST(price AS VARCHAR) AS value FROM store_products WHERE price < 0
UNION ALL
SELECT 'store_orders', order_id, 'quantity', CAST(quantity AS VARCHAR)
FROM store_orders WHERE quantity <= 0
"""

CONSTRAINT_FOREIGN_KEY_SQL = """
SELECT o.order_id, o.user_id, o.product_id,
       o.user_id IS NOT NULL AND o.user_id NOT IN (SELECT user_id FROM store_users WHERE user_id IS NOT NULL) AS missing_user,
       o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT product_id FROM store_products WHERE product_id IS NOT NULL) AS missing_product
FROM store_orders o
WHERE (o.user_id IS NOT NULL AND o.user_id NOT IN (SELECT user_id FROM store_users WHERE user_id IS NOT NULL))
   OR (o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT product_id FROM store_products WHERE product_id IS NOT NULL))
"""

CONSTRAINT_WIDTH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {con.ROW_KEYS[t]} AS row_key, '{c}' AS column_name, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"
    for t, limits in con.WIDTHS.items() for c, n in limits.items())

LOAD_AUDIT_SQL = """
SELECT 'store_products' AS table_name, count(*) AS row_count,
       count(*) - count(DISTINCT source_product_id) AS duplicate_source_ids FROM store_products
UNION ALL SELECT 'store_users', count(*), count(*) - count(DISTINCT source_user_id) FROM store_users
UNION ALL SELECT 'store_orders', count(*), count(*) - count(DISTINCT source_order_id) FROM store_orders
"""

CONSTRAINT_SUMMARY_SQL = f"""
WITH u AS (SELECT table_name, sum(occurrences - 1) AS v FROM ({CONSTRAINT_UNIQUE_SQL}) x GROUP BY 1),
nn AS (
  SELECT 'store_users' AS t, count(*) FILTER (WHERE user_id IS NULL OR source_user_id IS NULL OR name IS NULL OR email IS NULL OR registration_date IS NULL) AS v FROM store_users
  UNION ALL SELECT 'store_products', count(*) FILTER (WHERE product_id IS NULL OR source_product_id IS NULL OR product_name IS NULL OR category IS NULL OR price IS NULL) FROM store_products
  UNION ALL SELECT 'store_orders', count(*) FILTER (WHERE order_id IS NULL OR source_order_id IS NULL OR source_user_id IS NULL OR source_product_id IS NULL OR user_id IS NULL OR product_id IS NULL OR order_date IS NULL OR quantity IS NULL) FROM store_orders),
ck AS (SELECT table_name AS t, count(*) AS v FROM ({CONSTRAINT_CHECK_SQL}) x GROUP BY 1),
fk AS (SELECT count(*) AS v FROM ({CONSTRAINT_FOREIGN_KEY_SQL}) x),
wd AS (
  SELECT 'store_users' AS t, count(*) FILTER (WHERE length(name) > 255 OR length(email) > 255) AS v FROM store_users
  UNION ALL SELECT 'store_products', count(*) FILTER (WHERE length(product_name) > 255 OR length(category) > 100) FROM store_products),
tabs AS (SELECT * FROM (VALUES ('store_users'), ('store_products'), ('store_orders')) v(t))
SELECT tabs.t AS table_name, 'not_null' AS constraint_name, CAST(nn.v AS BIGINT) AS violations FROM tabs JOIN nn ON tabs.t = nn.t
UNION ALL SELECT tabs.t, 'unique', CAST(coalesce(u.v, 0) AS BIGINT) FROM tabs LEFT JOIN u ON tabs.t = u.table_name
UNION ALL SELECT tabs.t, 'check', CAST(coalesce(ck.v, 0) AS BIGINT) FROM tabs LEFT JOIN ck ON tabs.t = ck.t
UNION ALL SELECT tabs.t, 'foreign_key', CAST(CASE WHEN tabs.t = 'store_orders' THEN (SELECT v FROM fk) ELSE 0 END AS BIGINT) FROM tabs
UNION ALL SELECT tabs.t, 'width', CAST(coalesce(wd.v, 0) AS BIGINT) FROM tabs LEFT JOIN wd ON tabs.t = wd.t
"""
