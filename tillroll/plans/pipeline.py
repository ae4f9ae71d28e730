"""The end-to-end run: generate a batch, gate it, load it, report."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.operators.dashboard import (SalesFilter, filtered_category_revenue, filtered_kpis,
                                          filtered_top_customers, monthly_trend)
from tillroll.operators.quality import QualityGateError, batch_verdicts, quality_report
from tillroll.plans.load import load_and_publish
from tillroll.plans.store_jobs import reset_and_reload
from tillroll.sources.generate import generate_batch
from tillroll.sources.store import VersionedStore, store_marks
from tillroll.sources.tables import Feeds, Star

REPORTS = {
    "sales": lambda s: reports.sales_kpis(s.orders, s.products),
    "ltv": lambda s: reports.customer_ltv(s.users, s.orders, s.products),
    "cohort": lambda s: reports.cohort_retention(s.users, s.orders),
    "category": lambda s: reports.category_performance(s.orders, s.products),
}

RUN_SCHEMA = ("passed_gate boolean, applied boolean, new_users bigint, new_products bigint, "
              "new_orders bigint, rejected_orders bigint")


def named_report(star: Star, name: str) -> DataFrame:
    """One of the four named reports; any other name is a KeyError."""
    return REPORTS[name](star)


def generate_and_load(spark: SparkSession, store: VersionedStore, initial: Star, n: int, m: int,
                      seed: int) -> DataFrame:
    """Generate a batch, gate it (raising before any write if it fails) and load it.

    Loads into the newest version of ``store`` (``initial`` when it has none).
    Returns one row: passed_gate, applied, new_users, new_products, new_orders,
    rejected_orders.
    """
    feeds = generate_batch(spark, n, m, seed)
    verdict = batch_verdicts(feeds).first()
    if verdict is None or not verdict.passed_gate:
        raise QualityGateError(seed, list(verdict.failed_checks) if verdict else ["users_not_empty"])
    star, marks = ((store.read(), store.marks()) if store.latest() is not None
                   else (initial, store_marks(initial)))
    out = load_and_publish(spark, star, feeds, store, gated=True, marks=marks)
    return out.batches.select("passed_gate", "applied", "new_users", "new_products", "new_orders",
                              "rejected_orders")


def generate_gate_load_report(spark: SparkSession, store: VersionedStore, initial: Star, n: int,
                              m: int, seed: int) -> dict[str, DataFrame]:
    """The whole run; returns the load row and the four named reports over the new store."""
    run = generate_and_load(spark, store, initial, n, m, seed)
    star = store.read()
    out = {"load": run}
    out.update({name: fn(star) for name, fn in REPORTS.items()})
    return out


# What names a row of each report in the long form; its other columns are the measures.
ITEMS = {"sales": [], "ltv": ["user_id"], "cohort": ["cohort", "month_number"], "category": ["category"]}


def as_values(name: str, report: DataFrame) -> DataFrame:
    """A named report with one row per value: report, item, measure, value (text; null stays null)."""
    keys = ITEMS[name]
    item = F.concat_ws("/", *(F.col(key).cast("string") for key in keys)) if keys else F.lit("all")
    measures = [c for c in report.columns if c not in keys]
    pairs = [x for c in measures for x in (F.lit(c), F.col(c).cast("string"))]
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.stack(F.lit(len(measures)), *pairs).alias("measure", "value"))


def reload_and_report(spark: SparkSession, store: VersionedStore, feeds: Feeds, names: Sequence[str] = tuple(REPORTS)) -> DataFrame:
    """Report quality, replace the store by a fresh load of every passing batch, then give the named reports.

    Returns report, item, measure and value.  The rows of 'quality' have the
    batch as item and the check as measure, and are settled before anything is
    written.  The version that the store had stays the newest until the load is
    complete.  An unknown report name is a KeyError, raised first.
    """
    unknown = [name for name in names if name not in REPORTS]
    if unknown:
        raise KeyError(f"no report named {', '.join(unknown)}; there are {', '.join(REPORTS)}")
    quality = quality_report(feeds).select(F.lit("quality").alias("report"), F.col("batch_id").cast("string").alias("item"),
                                           F.col("check_name").alias("measure"), F.col("status").alias("value")).checkpoint()
    star = reset_and_reload(spark, store, feeds).star
    return reduce(DataFrame.unionByName, (as_values(name, named_report(star, name)) for name in names), quality)


def dashboard_panels(star: Star, flt: SalesFilter) -> dict[str, DataFrame]:
    """Every dashboard panel for one filter; the cohort heatmap ignores the filter."""
    return {
        "order_date_bounds": reports.order_date_bounds(star.orders),
        "category_list": reports.category_list(star.products),
        "kpis": filtered_kpis(star.orders, star.products, flt),
        "monthly_trend": monthly_trend(star.orders, star.products, flt),
        "category_revenue": filtered_category_revenue(star.orders, star.products, flt),
        "top_customers": filtered_top_customers(star.users, star.orders, star.products, flt),
        "cohort_heatmap": reports.cohort_heatmap(star.users, star.orders),
    }


def panels_as_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels in one DataFrame: panel name and each row as JSON."""
    frames = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
              for name, df in panels.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
