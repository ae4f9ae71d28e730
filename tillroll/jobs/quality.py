"""Quality-check jobs over the batch feeds found in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality as q
from tillroll.sources.tables import read_feeds, read_table


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_not_empty(read_feeds(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_unique(read_feeds(spark, folder))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_ranges(read_feeds(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    return q.check_references(read_feeds(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return q.quality_report(read_feeds(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The gate applied to every batch: record counts of the batches it lets through."""
    return q.gate_all(read_feeds(spark, folder))


def email_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return q.email_conflicts(read_table(spark, folder, "batch_users"),
                             read_table(spark, folder, "store_users"))


def cross_scope_references(spark: SparkSession, folder: str) -> DataFrame:
    return q.cross_scope_references(read_feeds(spark, folder),
                                    read_table(spark, folder, "store_users"),
                                    read_table(spark, folder, "store_products"))


# Expected-result SQL for the jobs above (DuckDB, feeds and stored tables as views).

BATCHES_SQL = """
SELECT batch_id FROM batch_products UNION SELECT batch_id FROM batch_users
UNION SELECT batch_id FROM batch_orders
"""

CHECK_NOT_EMPTY_SQL = f"""
WITH b AS ({BATCHES_SQL}),
c AS (SELECT b.batch_id,
        (SELECT count(*) FROM batch_users u WHERE u.batch_id = b.batch_id) AS nu,
        (SELECT count(*) FROM batch_products p WHERE p.batch_id = b.batch_id) AS np,
        (SELECT count(*) FROM batch_orders o WHERE o.batch_id = b.batch_id) AS no FROM b)
SELECT batch_id, 'users_not_empty' AS check_name, nu > 0 AS ok, CAST(nu AS VARCHAR) || ' users' AS detail FROM c
UNION ALL SELECT batch_id, 'valid_batch_sizes', nu > 0 AND no > 0, 'users/orders counts are positive' FROM c
UNION ALL SELECT batch_id, 'products_not_empty', np > 0, CAST(np AS VARCHAR) || ' products' FROM c
UNION ALL SELECT batch_id, 'orders_not_empty', no > 0, CAST(no AS VARCHAR) || ' orders' FROM c
"""

CHECK_UNIQUE_SQL = f"""
WITH b AS ({BATCHES_SQL})
SELECT batch_id, 'unique_user_ids' AS check_name,
  NOT EXISTS (SELECT 1 FROM batch_users u WHERE u.batch_id = b.batch_id
              GROUP BY u.source_user_id HAVING count(*) > 1) AS ok, 'source_user_id uniqueness' AS detail FROM b
UNION ALL SELECT batch_id, 'unique_product_ids',
  NOT EXISTS (SELECT 1 FROM batch_products p WHERE p.batch_id = b.batch_id
              GROUP BY p.source_product_id HAVING count(*) > 1), 'source_product_id uniqueness' FROM b
UNION ALL SELECT batch_id, 'unique_order_ids',
  NOT EXISTS (SELECT 1 FROM batch_orders o WHERE o.batch_id = b.batch_id
              GROUP BY o.source_order_id HAVING count(*) > 1), 'source_order_id uniqueness' FROM b
"""

CHECK_RANGES_SQL = f"""
WITH b AS ({BATCHES_SQL})
SELECT batch_id, 'valid_prices' AS check_name,
  NOT EXISTS (SELECT 1 FROM batch_products p WHERE p.batch_id = b.batch_id
              AND (p.price IS NULL OR isnan(p.price) OR p.price < 0)) AS ok, 'price >= 0' AS detail FROM b
UNION ALL SELECT batch_id, 'valid_quantities',
  NOT EXISTS (SELECT 1 FROM batch_orders o WHERE o.batch_id = b.batch_id
              AND (o.quantity IS NULL OR o.quantity <= 0)), 'quantity > 0' FROM b
"""

CHECK_REFERENCES_SQL = f"""
WITH b AS ({BATCHES_SQL})
SELECT batch_id, 'valid_user_refs' AS check_name,
  NOT EXISTS (SELECT 1 FROM batch_orders o WHERE o.batch_id = b.batch_id AND NOT EXISTS (
      SELECT 1 FROM batch_users u WHERE u.batch_id = o.batch_id
      AND u.source_user_id IS NOT DISTINCT FROM o.source_user_id)) AS ok, 'order users exist' AS detail FROM b
UNION ALL SELECT batch_id, 'valid_product_refs',
  NOT EXISTS (SELECT 1 FROM batch_orders o WHERE o.batch_id = b.batch_id AND NOT EXISTS (
      SELECT 1 FROM batch_products p WHERE p.batch_id = o.batch_id
      AND p.source_product_id IS NOT DISTINCT FROM o.source_product_id)), 'order products exist' FROM b
"""

QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CHECK_NOT_EMPTY_SQL}) UNION ALL SELECT * FROM ({CHECK_UNIQUE_SQL})
           UNION ALL SELECT * FROM ({CHECK_RANGES_SQL}) UNION ALL SELECT * FROM ({CHECK_REFERENCES_SQL})),
o AS (SELECT * FROM (VALUES (1, 'users_not_empty'), (2, 'valid_batch_sizes'), (3, 'products_not_empty'),
      (4, 'orders_not_empty'), (5, 'unique_user_ids'), (6, 'unique_product_ids'), (7, 'unique_order_ids'),
      (8, 'valid_prices'), (9, 'valid_quantities'), (10, 'valid_user_refs'), (11, 'valid_product_refs')) v(ordinal, check_name))
SELECT c.batch_id, CAST(o.ordinal AS INTEGER) AS ordinal, c.check_name, c.ok,
       CASE WHEN c.ok THEN 'PASS' ELSE 'FAIL' END AS status, c.detail,
       bool_and(c.ok) OVER (PARTITION BY c.batch_id) AS batch_passed
FROM c JOIN o ON c.check_name = o.check_name
"""

QUALITY_GATE_SQL = f"""
WITH r AS ({QUALITY_REPORT_SQL}),
ok AS (SELECT DISTINCT batch_id FROM r WHERE batch_passed)
SELECT batch_id, 'products' AS kind, count(*) AS records FROM batch_products WHERE batch_id IN (SELECT batch_id FROM ok) GROUP BY 1
UNION ALL SELECT batch_id, 'users', count(*) FROM batch_users WHERE batch_id IN (SELECT batch_id FROM ok) GROUP BY 1
UNION ALL SELECT batch_id, 'orders', count(*) FROM batch_orders WHERE batch_id IN (SELECT batch_id FROM ok) GROUP BY 1
"""

EMAIL_CONFLICTS_SQL = """
SELECT DISTINCT r.batch_id, r._seq, r.source_user_id, r.email, s.source_user_id AS other_source_user_id,
       'store' AS other_in
FROM batch_users r JOIN store_users s ON r.email = s.email
WHERE r.source_user_id IS NOT NULL AND s.source_user_id <> r.source_user_id
UNION
SELECT DISTINCT r.batch_id, r._seq, r.source_user_id, r.email, m.source_user_id, 'batch'
FROM batch_users r JOIN batch_users m ON r.email = m.email AND r.batch_id = m.batch_id
WHERE r.source_user_id IS NOT NULL AND m.source_user_id IS NOT NULL AND m.source_user_id <> r.source_user_id
"""

CROSS_SCOPE_REFERENCES_SQL = """
WITH o AS (SELECT DISTINCT ON (_seq) * FROM batch_orders),
f AS (SELECT o.batch_id, o._seq, o.source_order_id,
        EXISTS (SELECT 1 FROM batch_users u WHERE u.batch_id = o.batch_id
                AND u.source_user_id IS NOT DISTINCT FROM o.source_user_id) AS user_in_batch,
        EXISTS (SELECT 1 FROM batch_products p WHERE p.batch_id = o.batch_id
                AND p.source_product_id IS NOT DISTINCT FROM o.source_product_id) AS product_in_batch,
        EXISTS (SELECT 1 FROM store_users s WHERE s.source_user_id = o.source_user_id) AS user_in_store,
        EXISTS (SELECT 1 FROM store_products s WHERE s.source_product_id = o.source_product_id) AS product_in_store
      FROM o)
SELECT * FROM f WHERE NOT user_in_batch OR NOT product_in_batch
"""
