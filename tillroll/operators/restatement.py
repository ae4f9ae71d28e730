"""How a load changes the revenue already reported, month by month.

Orders store no price, so a new price revalues every past order of a product.
The difference between two versions of the store is split exactly into new
orders, new prices and changed orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.decimals import MONEY
from tillroll.sources.tables import Star

PARTS = ("revenue_before", "revenue_after", "from_new_orders", "from_prices")


def revenue_restatement(before: Star, after: Star, is_new: Column) -> DataFrame:
    """Per month of either store: month, revenue_before, revenue_after, from_new_orders, from_prices, from_changed_orders.

    ``is_new`` tells the orders that only ``after`` has.  An order's amount is
    quantity x its product's price in the same store; a missing product, price
    or quantity counts as 0, and orders without a date are left out.
    ``from_prices`` revalues the orders of ``before`` as they were; what new
    orders and prices don't explain is ``from_changed_orders``.

    Orders are reduced to units per month and product before prices are joined,
    and the two versions of the order table never meet row by row.
    """
    def units(orders: DataFrame, new: Column) -> DataFrame:
        return (orders.where(F.col("order_date").isNotNull())
                .groupBy(month_start(F.col("order_date")).alias("month"), "product_id", new.alias("new"))
                .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))

    prices = (before.products.select("product_id", F.col("price").alias("old"))
              .join(after.products.select("product_id", F.col("price").alias("new_price")), "product_id", "full_outer"))

    def amount(price: Column) -> Column:
        return (F.col("units") * F.coalesce(price, F.lit(0).cast("decimal(12,2)"))).cast(MONEY)

    zero = F.lit(0).cast(MONEY)
    then = units(before.orders, F.lit(False)).join(prices, "product_id", "left").select(
        "month", amount(F.col("old")).alias("revenue_before"), zero.alias("revenue_after"), zero.alias("from_new_orders"),
        (amount(F.col("new_price")) - amount(F.col("old"))).cast(MONEY).alias("from_prices"))
    now = units(after.orders, is_new).join(prices, "product_id", "left").select(
        "month", zero.alias("revenue_before"), amount(F.col("new_price")).alias("revenue_after"),
        F.when(F.col("new"), amount(F.col("new_price"))).otherwise(zero).alias("from_new_orders"), zero.alias("from_prices"))
    months = then.unionByName(now).groupBy("month").agg(*(F.sum(part).cast(MONEY).alias(part) for part in PARTS))
    explained = reduce(Column.__add__, (F.col(part) for part in ("revenue_before", "from_new_orders", "from_prices")))
    return months.withColumn("from_changed_orders", (F.col("revenue_after") - explained).cast(MONEY)).orderBy("month")
