"""Streaming load jobs over the feeds and stored star found in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.dashboard import ALL, monthly_trend
from tillroll.operators.reports import sales_kpis
from tillroll.plans.load import as_direct
from tillroll.session import new_work_folder
from tillroll.sources.tables import read_star
from tillroll.streaming.load import run_stream_load


def stream_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    loader = run_stream_load(spark, folder, new_work_folder(spark, "stream-direct"),
                             read_star(spark, folder), gated=False)
    return as_direct(loader.results())


def stream_gated_load(spark: SparkSession, folder: str) -> DataFrame:
    loader = run_stream_load(spark, folder, new_work_folder(spark, "stream-gated"),
                             read_star(spark, folder), gated=True)
    return loader.results()


def stream_sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    loader = run_stream_load(spark, folder, new_work_folder(spark, "stream-kpis"), star, gated=True)
    return loader.latest_figures("sales_kpis", sales_kpis(star.orders, star.products))


def stream_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    loader = run_stream_load(spark, folder, new_work_folder(spark, "stream-trend"), star, gated=True)
    return loader.latest_figures("monthly_trend", monthly_trend(star.orders, star.products, ALL)).orderBy("month")
