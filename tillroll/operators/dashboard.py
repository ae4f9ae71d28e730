"""Filtered sales reports: a date range and a category set applied to priced order lines.

A filter yields one set of column predicates.  The date predicate is on the
raw ``order_date`` column and the category predicate on the raw ``category``
column, so Catalyst pushes both into the Parquet scans of the order and
product tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, ntz_literal
from tillroll.functions.decimals import MONEY, money_ratio

Bound = dt.date | dt.datetime | str | None


def _is_date_only(value: Bound) -> bool:
    if isinstance(value, str):
        return len(value.strip()) <= 10
    return isinstance(value, dt.date) and not isinstance(value, dt.datetime)


@dataclass(frozen=True)
class SalesFilter:
    """Inclusive order-date range and category set.

    A date bound means its midnight, so a date ``end`` stops at the start of
    that day unless ``whole_end_day`` is set, in which case the range ends
    just before the following midnight.  A missing bound uses the earliest or
    latest stored order time, which admits every non-null order date on that
    side.  ``categories=None`` means every category; an empty set is an error.
    """

    start: Bound = None
    end: Bound = None
    categories: frozenset[str] | None = None
    whole_end_day: bool = False

    @staticmethod
    def of(start: Bound = None, end: Bound = None, categories: Iterable[str] | None = None,
           whole_end_day: bool = False) -> "SalesFilter":
        cats = None if categories is None else frozenset(categories)
        if cats is not None and not cats:
            raise ValueError("an empty category selection selects nothing; pass None for all")
        return SalesFilter(start, end, cats, whole_end_day)

    def order_predicate(self, order_date: Column) -> Column:
        pred = order_date.isNotNull()
        if self.start is not None:
            pred = pred & (order_date >= ntz_literal(self.start))
        if self.end is not None:
            if self.whole_end_day and _is_date_only(self.end):
                end = self.end if not isinstance(self.end, str) else dt.date.fromisoformat(self.end.strip())
                pred = pred & (order_date < ntz_literal(end + dt.timedelta(days=1)))
            else:
                pred = pred & (order_date <= ntz_literal(self.end))
        return pred

    def category_predicate(self, category: Column) -> Column | None:
        if self.categories is None:
            return None
        return category.isin(sorted(self.categories))


ALL = SalesFilter()


def filtered_sales(orders: DataFrame, products: DataFrame, flt: SalesFilter = ALL) -> DataFrame:
    """Priced order lines inside the filter: order_id, user_id, product_id, category,
    order_date, quantity, price, amount."""
    o = orders.select("order_id", "user_id", "product_id", "order_date", "quantity").where(
        flt.order_predicate(F.col("order_date")))
    p = products.select("product_id", "category", "price")
    cat = flt.category_predicate(F.col("category"))
    if cat is not None:
        p = p.where(cat)
    return (o.join(p, "product_id")
            .select("order_id", "user_id", "product_id", "category", "order_date", "quantity",
                    "price", (F.col("quantity") * F.col("price")).cast(MONEY).alias("amount")))


def _filtered_groups(orders: DataFrame, products: DataFrame, flt: SalesFilter,
                     keys: list[Column]) -> DataFrame:
    """Filtered orders aggregated per (product_id, *keys) before the product join."""
    o = orders.where(flt.order_predicate(F.col("order_date")))
    groups = (o.groupBy(F.col("product_id"), *keys)
              .agg(F.count("order_id").alias("n_orders"), F.sum("quantity").alias("units")))
    p = products.select("product_id", "category", "price")
    cat = flt.category_predicate(F.col("category"))
    if cat is not None:
        p = p.where(cat)
    return (groups.join(p, "product_id")
            .withColumn("amount", (F.col("units") * F.col("price")).cast(MONEY)))


def filtered_kpis(orders: DataFrame, products: DataFrame, flt: SalesFilter = ALL) -> DataFrame:
    """One row: total_orders, active_customers, revenue, aov; NULL results shown as 0."""
    lines = filtered_sales(orders, products, flt)
    totals = lines.agg(F.count("order_id").cast("bigint").alias("total_orders"),
                       F.count_distinct("user_id").cast("bigint").alias("active_customers"),
                       F.sum("amount").cast(MONEY).alias("revenue_raw"))
    zero = F.lit(0).cast(MONEY)
    return totals.select(
        "total_orders", "active_customers",
        F.coalesce(F.col("revenue_raw"), zero).alias("revenue"),
        F.coalesce(money_ratio(F.col("revenue_raw"), F.col("total_orders")), zero).alias("aov"))


def monthly_trend(orders: DataFrame, products: DataFrame, flt: SalesFilter = ALL) -> DataFrame:
    """Per calendar month with orders: month (first day), revenue, orders; ordered by month."""
    g = _filtered_groups(orders, products, flt, [month_start(F.col("order_date")).alias("month")])
    return (g.groupBy("month")
            .agg(F.sum("amount").cast(MONEY).alias("revenue"),
                 F.sum("n_orders").cast("bigint").alias("orders"))
            .orderBy("month"))


def filtered_category_revenue(orders: DataFrame, products: DataFrame,
                              flt: SalesFilter = ALL) -> DataFrame:
    """Revenue per category present in the filter, largest first."""
    g = _filtered_groups(orders, products, flt, [])
    return (g.groupBy("category").agg(F.sum("amount").cast(MONEY).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last()))


def filtered_top_customers(users: DataFrame, orders: DataFrame, products: DataFrame,
                           flt: SalesFilter = ALL, top: int = 10) -> DataFrame:
    """The ``top`` biggest spenders in the filter, numbered by position (ties by user_id)."""
    from pyspark.sql import Window
    per_user = (filtered_sales(orders, products, flt).groupBy("user_id")
                .agg(F.count("order_id").cast("bigint").alias("orders"),
                     F.sum("quantity").cast("bigint").alias("items"),
                     F.sum("amount").cast(MONEY).alias("ltv"))
                .join(users.select("user_id", F.col("name").alias("customer")), "user_id"))
    order = [F.col("ltv").desc_nulls_last(), F.col("user_id").asc()]
    kept = per_user.orderBy(*order).limit(top)
    # At most ``top`` rows remain, so the numbering window is tiny.
    return (kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "customer", "orders", "items", "ltv")
            .orderBy("rank"))
