"""Sales reports over the stored star.

Revenue is always ``quantity * price`` with the product's current price, over
orders inner-joined to products.  Reports by buyer price each order line first
and aggregate by buyer once, so a small product table is broadcast and the only
shuffle of order-sized data is that of partial sums.  Reports by category
aggregate per product before the join.  ``order_id`` is the primary key of the order
table, so counting joined rows counts distinct orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, months_between_starts
from tillroll.functions.decimals import MONEY, money_ratio, percent_ratio
from tillroll.operators.ranking import rank_descending


def _line_amount(quantity: str, price: str) -> F.Column:
    return (F.col(quantity) * F.col(price)).cast(MONEY)


def priced_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their amount: order_id, user_id, quantity, amount.

    Orders whose product is unknown are dropped by the inner join.
    """
    return (orders.select("order_id", "user_id", "product_id", "quantity")
            .join(products.select("product_id", "price"), "product_id")
            .select("order_id", "user_id", "quantity", _line_amount("quantity", "price").alias("amount")))


def sales_kpis(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row: total_orders, active_customers, total_revenue, average_order_value."""
    totals = priced_lines(orders, products).agg(
        F.count("order_id").cast("bigint").alias("total_orders"),
        F.count_distinct("user_id").cast("bigint").alias("active_customers"),
        F.sum("amount").cast(MONEY).alias("total_revenue"))
    return totals.withColumn(
        "average_order_value", money_ratio(F.col("total_revenue"), F.col("total_orders")))


def approx_sales_kpis(orders: DataFrame, products: DataFrame, rsd: float = 0.005) -> DataFrame:
    """As :func:`sales_kpis`, with a HyperLogLog++ estimate of distinct buyers.

    With ``rsd=0.005`` the standard error is half a percent, so a 2% error is
    four standard errors away.  Counts and revenue stay exact; no shuffle on
    buyer ids is needed.
    """
    totals = priced_lines(orders, products).agg(
        F.count("order_id").cast("bigint").alias("total_orders"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_customers_estimate"),
        F.sum("amount").cast(MONEY).alias("total_revenue"))
    return totals.withColumn(
        "average_order_value", money_ratio(F.col("total_revenue"), F.col("total_orders")))


def customer_values(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer: user_id, name, email, total_orders, total_items_bought, lifetime_value_ltv.

    Aggregates orders per buyer before joining users, so the user dimension is
    joined once per buyer rather than once per order line.
    """
    per_user = (priced_lines(orders, products)
                .groupBy("user_id")
                .agg(F.count("order_id").cast("bigint").alias("total_orders"),
                     F.sum("quantity").cast("bigint").alias("total_items_bought"),
                     F.sum("amount").cast(MONEY).alias("lifetime_value_ltv")))
    return (per_user.join(users.select("user_id", "name", "email"), "user_id")
            .select("user_id", "name", "email", "total_orders", "total_items_bought",
                    "lifetime_value_ltv"))


def customer_ltv(users: DataFrame, orders: DataFrame, products: DataFrame,
                 top: int = 10) -> DataFrame:
    """The ``top`` buyers by lifetime value, with a rank that ties share.

    The cut is taken first (ties at the cut go to the smaller user_id) and the
    rank computed over the kept rows: every buyer ranked above a kept buyer is
    itself kept, so the rank equals the rank among all buyers.
    """
    order = [F.col("lifetime_value_ltv").desc_nulls_last(), F.col("user_id").asc()]
    kept = customer_values(users, orders, products).orderBy(*order).limit(top)
    # At most ``top`` rows remain, so a single-partition window is cheap here.
    from pyspark.sql import Window
    ranked = kept.withColumn(
        "customer_rank",
        F.rank().over(Window.orderBy(F.col("lifetime_value_ltv").desc_nulls_last())).cast("int"))
    return ranked.orderBy(*order)


def customer_value_all(users: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every buyer with lifetime value and global rank (ties share a rank, gaps after)."""
    values = customer_values(users, orders, products)
    return rank_descending(values, "lifetime_value_ltv", "user_id", "customer_rank")


def cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per registration-month cohort and active order month: size, activity and retention.

    Columns: cohort, cohort_size, month_number, active_users, retention_rate_pct.
    User-months are de-duplicated before the join, so a heavy buyer adds at
    most one row per month.  Null order dates give one null-month row per cohort.
    """
    cohorts = (users.select("user_id", month_start(F.col("registration_date")).alias("cohort"))
               .where(F.col("cohort").isNotNull()))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    activity = orders.select("user_id", month_start(F.col("order_date")).alias("order_month")).distinct()
    active = (activity.join(cohorts, "user_id")
              .groupBy("cohort", "order_month")
              .agg(F.count_distinct("user_id").cast("bigint").alias("active_users")))
    # One row per registration month: bounded by the calendar, safe to broadcast.
    return (active.join(F.broadcast(sizes), "cohort")
            .select("cohort", "cohort_size",
                    months_between_starts(F.col("order_month"), F.col("cohort")).alias("month_number"),
                    "active_users",
                    percent_ratio(F.col("active_users"), F.col("cohort_size")).alias("retention_rate_pct"))
            .orderBy(F.col("cohort"), F.col("month_number").asc_nulls_first()))


def category_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category (exact text, null its own group): units_sold and revenue, by revenue descending."""
    per_product = orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return (per_product.join(products.select("product_id", "category", "price"), "product_id")
            .groupBy("category")
            .agg(F.sum("units").cast("bigint").alias("units_sold"),
                 F.sum(_line_amount("units", "price")).cast(MONEY).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last()))


def category_revenue_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Category units, revenue and percentage of the grand total (NULL when the total is 0)."""
    from pyspark.sql import Window
    perf = category_performance(orders, products).withColumnRenamed("revenue", "category_revenue")
    # One row per category: the whole-table window runs over a handful of rows.
    total = F.sum("category_revenue").over(Window.partitionBy())
    return (perf.withColumn("revenue_percentage", percent_ratio(F.col("category_revenue"), total))
            .orderBy(F.col("category_revenue").desc_nulls_last()))


def order_date_bounds(orders: DataFrame) -> DataFrame:
    """One row: the earliest and latest non-null order_date."""
    return orders.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def category_list(products: DataFrame) -> DataFrame:
    """Distinct product categories as exact text, null first, then by code point."""
    return products.select("category").distinct().orderBy(F.col("category").asc_nulls_first())


def cohort_heatmap(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Cohort retention cells keyed by ISO cohort text: cohort, month_number, retention_pct."""
    return (cohort_retention(users, orders)
            .select(F.date_format("cohort", "yyyy-MM-dd").alias("cohort"), "month_number",
                    F.col("retention_rate_pct").alias("retention_pct"))
            .orderBy("cohort", F.col("month_number").asc_nulls_first()))


def cohort_heatmap_grid(users: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per cohort, one column per month number (``m<k>``, ``m_minus<k>``, ``m_unknown``).

    The column set is the range of month numbers present; only its two ends
    reach the driver.  Cells without activity are NULL.
    """
    cells = cohort_heatmap(users, orders)
    lo_hi = cells.agg(F.min("month_number"), F.max("month_number")).first()
    has_null = cells.where(F.col("month_number").isNull()).limit(1).count() > 0
    lo, hi = (lo_hi[0], lo_hi[1]) if lo_hi[0] is not None else (0, -1)
    aggs = []
    for k in range(lo, hi + 1):
        name = f"m{k}" if k >= 0 else f"m_minus{-k}"
        aggs.append(F.max(F.when(F.col("month_number") == k, F.col("retention_pct"))).alias(name))
    if has_null:
        aggs.append(F.max(F.when(F.col("month_number").isNull(), F.col("retention_pct")))
                    .alias("m_unknown"))
    if not aggs:
        aggs.append(F.lit(None).cast(MONEY).alias("m0"))
    return cells.groupBy("cohort").agg(*aggs).orderBy("cohort")
