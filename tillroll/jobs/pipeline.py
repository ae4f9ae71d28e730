"""End-to-end, named-report and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.reports import EXAMPLE_FILTER
from tillroll.plans import pipeline
from tillroll.session import new_work_folder
from tillroll.sources.store import VersionedStore
from tillroll.sources.tables import read_star

# Size and seed of the generated batch.
USERS, ORDERS, SEED = 100_000, 800_000, 42


def generate_and_load(spark: SparkSession, folder: str) -> DataFrame:
    store = VersionedStore(spark, new_work_folder(spark, "generated-load"))
    return pipeline.generate_and_load(spark, store, read_star(spark, folder), USERS, ORDERS, SEED)


def generate_gate_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end run; returns its four reports as (report, row as JSON)."""
    store = VersionedStore(spark, new_work_folder(spark, "pipeline"))
    out = pipeline.generate_gate_load_report(spark, store, read_star(spark, folder), USERS, ORDERS, SEED)
    return pipeline.panels_as_rows(out)


def named_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 'sales' report looked up by name."""
    return pipeline.named_report(read_star(spark, folder), "sales")


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel for the example filter, as (panel, row as JSON)."""
    return pipeline.panels_as_rows(pipeline.dashboard_panels(read_star(spark, folder), EXAMPLE_FILTER))
