"""Declared constraints of the stored star, checked as Spark jobs.

Parquet tables enforce neither NOT NULL, CHECK, UNIQUE nor FOREIGN KEY, so
each constraint is a job that lists or counts violating rows.  Each table is
scanned once per constraint kind, with several columns folded into
(column_name, value) pairs by ``stack``; only repeated values are looked for
column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import Star

TABLE_COLUMNS = {
    "store_users": ["user_id", "source_user_id", "name", "email", "registration_date"],
    "store_products": ["product_id", "source_product_id", "product_name", "category", "price"],
    "store_orders": ["order_id", "source_order_id", "source_user_id", "source_product_id",
                     "user_id", "product_id", "order_date", "quantity"],
}

UNIQUE_COLUMNS = {
    "store_users": ["user_id", "source_user_id", "email"],
    "store_products": ["product_id", "source_product_id"],
    "store_orders": ["order_id", "source_order_id"],
}

# Declared VARCHAR widths, in characters.
WIDTHS = {
    "store_users": {"name": 255, "email": 255},
    "store_products": {"product_name": 255, "category": 100},
}

ROW_KEYS = {"store_users": "user_id", "store_products": "product_id", "store_orders": "order_id"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stack(pairs: list[tuple[str, Column]], names: tuple[str, str]) -> Column:
    args = []
    for label, col in pairs:
        args += [F.lit(label), col]
    return F.stack(F.lit(len(pairs)), *args).alias(*names)


def not_null_counts(star: Star) -> DataFrame:
    """One row per stored column: table_name, column_name, null_count."""
    frames = []
    for table, cols in TABLE_COLUMNS.items():
        counts = star.table(table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.select(
            F.lit(table).alias("table_name"),
            _stack([(c, F.col(c).cast("bigint")) for c in cols], ("column_name", "null_count"))))
    return _union(frames)


def unique_violations(star: Star) -> DataFrame:
    """Values repeated in a primary-key or unique column: table_name, column_name, value, occurrences."""
    frames = []
    for table, cols in UNIQUE_COLUMNS.items():
        # Column by column, in its own type: a task then holds the values of one column, and keys take 8 bytes each.
        for c in cols:
            frames.append(star.table(table).where(F.col(c).isNotNull())
                          .groupBy(c)
                          .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
                          .where(F.col("occurrences") > 1)
                          .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(c).cast("string").alias("value"), "occurrences"))
    return _union(frames)


def check_violations(star: Star) -> DataFrame:
    """Rows breaking price >= 0 or quantity > 0: table_name, row_key, column_name, value."""
    bad_price = star.products.where(F.col("price") < 0).select(
        F.lit("store_products").alias("table_name"), F.col("product_id").alias("row_key"),
        F.lit("price").alias("column_name"), F.col("price").cast("string").alias("value"))
    bad_qty = star.orders.where(F.col("quantity") <= 0).select(
        F.lit("store_orders").alias("table_name"), F.col("order_id").alias("row_key"),
        F.lit("quantity").alias("column_name"), F.col("quantity").cast("string").alias("value"))
    return bad_price.unionByName(bad_qty)


def _flagged_keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def foreign_key_violations(star: Star) -> DataFrame:
    """Orders whose user_id or product_id has no dimension row."""
    o = (star.orders.select("order_id", "user_id", "product_id")
         .join(_flagged_keys(star.users, "user_id", "_has_user"), "user_id", "left")
         .join(_flagged_keys(star.products, "product_id", "_has_product"), "product_id", "left"))
    missing_user = F.col("user_id").isNotNull() & F.col("_has_user").isNull()
    missing_product = F.col("product_id").isNotNull() & F.col("_has_product").isNull()
    return (o.where(missing_user | missing_product)
            .select("order_id", "user_id", "product_id",
                    missing_user.alias("missing_user"), missing_product.alias("missing_product")))


def width_violations(star: Star) -> DataFrame:
    """Text values longer than their declared width: table_name, row_key, column_name, length."""
    frames = []
    for table, limits in WIDTHS.items():
        df = star.table(table)
        pairs = df.select(
            F.col(ROW_KEYS[table]).alias("row_key"),
            _stack([(c, F.length(F.col(c)).cast("int")) for c in limits], ("column_name", "length")))
        over = reduce(lambda a, b: a | b,
                      [(F.col("column_name") == c) & (F.col("length") > n) for c, n in limits.items()])
        frames.append(pairs.where(over).select(
            F.lit(table).alias("table_name"), "row_key", "column_name", "length"))
    return _union(frames)


def constraint_summary(star: Star) -> DataFrame:
    """Fifteen rows: violations per stored table and constraint kind."""
    rows = []
    for table, cols in TABLE_COLUMNS.items():
        df = star.table(table)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        exprs = [F.count_if(any_null).cast("bigint").alias("not_null")]
        if table == "store_products":
            exprs.append(F.count_if(F.col("price") < 0).cast("bigint").alias("check"))
        elif table == "store_orders":
            exprs.append(F.count_if(F.col("quantity") <= 0).cast("bigint").alias("check"))
        else:
            exprs.append(F.lit(0).cast("bigint").alias("check"))
        limits = WIDTHS.get(table, {})
        if limits:
            wide = reduce(lambda a, b: a | b, [F.length(F.col(c)) > n for c, n in limits.items()])
            exprs.append(F.count_if(wide).cast("bigint").alias("width"))
        else:
            exprs.append(F.lit(0).cast("bigint").alias("width"))
        rows.append(df.agg(*exprs).select(
            F.lit(table).alias("table_name"),
            _stack([("not_null", F.col("not_null")), ("check", F.col("check")),
                    ("width", F.col("width"))], ("constraint_name", "violations"))))
    uniq = (unique_violations(star).groupBy("table_name")
            .agg(F.sum(F.col("occurrences") - 1).cast("bigint").alias("violations")))
    fk = foreign_key_violations(star).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    tables = star.users.sparkSession.createDataFrame(
        [(t,) for t in TABLE_COLUMNS], "table_name string")
    uniq_rows = (tables.join(uniq, "table_name", "left")
                 .select("table_name", F.lit("unique").alias("constraint_name"),
                         F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))
    fk_rows = fk.select(F.lit("store_orders").alias("table_name"),
                        F.lit("foreign_key").alias("constraint_name"), "violations")
    zero_fk = star.users.sparkSession.createDataFrame(
        [("store_users", "foreign_key", 0), ("store_products", "foreign_key", 0)],
        "table_name string, constraint_name string, violations bigint")
    return _union(rows + [uniq_rows, fk_rows, zero_fk])


def load_audit(star: Star) -> DataFrame:
    """Per stored table: row_count and duplicate_source_ids (rows minus distinct non-null source ids)."""
    frames = []
    for table, key in (("store_products", "source_product_id"), ("store_users", "source_user_id"),
                       ("store_orders", "source_order_id")):
        frames.append(star.table(table).agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            (F.count(F.lit(1)) - F.count_distinct(F.col(key))).cast("bigint")
            .alias("duplicate_source_ids")))
    return _union(frames)
