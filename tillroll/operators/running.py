"""Sales figures as they stood after each batch of a load, from one pass over the row states.

A line counts from the batch by which its order state and its product's price
both hold until the batch that ends one of them.  Each start and end is a change
at one batch; summed up in batch order, the changes give the figures after every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.decimals import MONEY, money_ratio
from tillroll.operators.booking import prices_over_time
from tillroll.operators.history import whole_history
from tillroll.sources.tables import Star

COUNTED = ("lines", "orders", "priced", "buyers")


def _changes(held: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """What ``sums`` gain and lose at each batch, per ``keys``: they hold from ``start`` to ``end``."""
    def at(batch: str, sign: int) -> Column:
        return F.struct(F.col(batch).alias("at"), *((F.col(c) * sign).alias(c) for c in sums))
    return (held.select(*keys, F.explode(F.array(at("start", 1), at("end", -1))).alias("change")).select(*keys, "change.*")
            .where(F.col("at").isNotNull()).groupBy(*keys, "at").agg(*(F.sum(c).alias(c) for c in sums)))


def figures_by_month(star: Star, states: dict[str, DataFrame], batches: DataFrame) -> DataFrame:
    """After each of ``batches`` (batch_id), per month: lines, orders, priced lines, amount and buyers.

    ``star`` is the store before the load and ``states`` what its rows passed
    through.  Buyers of all months are counted once, under a null month, with
    the orders that have no date.
    """
    orders = whole_history(star.orders, states["store_orders"], "order_id").withColumnRenamed("batch_id", "start").withColumnRenamed("until", "end")
    prices = prices_over_time(star.products, states["store_products"])
    units = (orders.groupBy("product_id", month_start(F.col("order_date")).alias("month"), "start", "end")
             .agg(F.count("*").alias("lines"), F.count("order_id").alias("orders"), F.count("quantity").alias("priced"), F.sum("quantity").alias("units")))
    overlap = ((F.col("end").isNull() | (F.col("set_by") < F.col("end"))) & (F.col("until").isNull() | (F.col("start") < F.col("until"))))
    sales = (units.join(prices, "product_id").where(overlap)
             .select("month", F.greatest("start", "set_by").alias("start"), F.least("end", "until").alias("end"), "lines", "orders",
                     F.when(F.col("price").isNotNull(), F.col("priced")).otherwise(0).alias("priced"),
                     F.coalesce((F.col("units") * F.col("price")).cast(MONEY), F.lit(0).cast(MONEY)).alias("amount")))
    # A load removes no product, so an order counts for its buyer from the batch that brought the product.
    known = prices.groupBy("product_id").agg(F.min("set_by").alias("known_since"))
    bought = (orders.where(F.col("user_id").isNotNull()).join(known, "product_id").where(F.col("end").isNull() | (F.col("known_since") < F.col("end")))
              .select("user_id", F.greatest("start", "known_since").alias("start"), "end", F.lit(1).alias("held")))
    so_far = F.sum("held").over(Window.partitionBy("user_id").orderBy("at"))
    buyers = (_changes(bought, ["user_id"], ["held"]).select("at", so_far.alias("now"), (so_far - F.col("held")).alias("before"))
              .groupBy("at").agg(F.sum((F.col("now") > 0).cast("int") - (F.col("before") > 0).cast("int")).alias("buyers")))
    changes = (_changes(sales, ["month"], ["lines", "orders", "priced", "amount"])
               .unionByName(buyers.withColumn("month", F.lit(None).cast("date")), allowMissingColumns=True))
    # Every month has a row at every batch, also where nothing changed.
    months = orders.select(month_start(F.col("order_date")).alias("month")).unionByName(batches.select(F.lit(None).cast("date").alias("month"))).distinct()
    asked = months.crossJoin(F.broadcast(batches.select(F.col("batch_id").alias("at"), F.lit(True).alias("asked"))))
    in_order = Window.partitionBy("month").orderBy("at")
    total = [F.coalesce(F.sum(c).over(in_order), F.lit(0)) for c in (*COUNTED, "amount")]
    return (changes.unionByName(asked, allowMissingColumns=True)
            .select("month", "at", "asked", *(t.cast("bigint").alias(c) for c, t in zip(COUNTED, total)), total[-1].cast(MONEY).alias("amount"))
            .where("asked").drop("asked").withColumnRenamed("at", "batch_id"))


def _revenue(priced: Column, amount: Column) -> Column:
    return F.when(priced > 0, amount).cast(MONEY)


def sales_kpis_over_time(figures: DataFrame) -> DataFrame:
    """The headline sales figures after each batch, from :func:`figures_by_month`."""
    return (figures.groupBy("batch_id")
            .agg(F.sum("orders").alias("total_orders"), F.sum("buyers").alias("active_customers"),
                 _revenue(F.sum("priced"), F.sum("amount")).alias("total_revenue"))
            .withColumn("average_order_value", money_ratio(F.col("total_revenue"), F.col("total_orders"))))


def monthly_trend_over_time(figures: DataFrame) -> DataFrame:
    """Revenue and orders of each month after each batch, from :func:`figures_by_month`."""
    return (figures.where(F.col("month").isNotNull() & (F.col("lines") > 0))
            .select("batch_id", "month", _revenue(F.col("priced"), F.col("amount")).alias("revenue"), "orders"))
