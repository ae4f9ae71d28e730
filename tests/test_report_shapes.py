"""Retention grids, reports by name and the store's round trip, with results worked out by hand."""

from decimal import Decimal as D

import pytest

from tests import fixtures
from tillroll.jobs import loading, reports
from tillroll.plans.pipeline import named_report
from tillroll.sources.tables import read_star


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return fixtures.report_store(str(tmp_path_factory.mktemp("store")))


def test_cohort_heatmap_and_grid(spark, folder):
    # Of the three users of November two buy at once and one again in January; the user of December buys twice.
    assert [tuple(r) for r in reports.cohort_heatmap(spark, folder).collect()] == [
        ("2025-11-01", 0, D("66.67")), ("2025-11-01", 2, D("33.33")), ("2025-12-01", 0, D("100.00")), ("2025-12-01", 1, D("100.00"))]
    grid = reports.cohort_heatmap_grid(spark, folder)
    assert grid.columns == ["cohort", "m0", "m1", "m2"]
    assert [tuple(r) for r in grid.collect()] == [("2025-11-01", D("66.67"), None, D("33.33")), ("2025-12-01", D("100.00"), D("100.00"), None)]


def test_each_report_by_name(spark, folder):
    star = read_star(spark, folder)
    assert [tuple(r) for r in named_report(star, "sales").collect()] == [(6, 3, D("187.50"), D("31.25"))]
    assert [(r.user_id, r.lifetime_value_ltv) for r in named_report(star, "ltv").collect()] == [(1, D("75.00")), (2, D("75.00")), (4, D("37.50"))]
    assert [(r.category, r.units_sold, r.revenue) for r in named_report(star, "category").collect()] == [
        ("Electronics", 6, D("150.00")), ("Kitchen", 3, D("37.50"))]
    assert named_report(star, "cohort").count() == 4
    with pytest.raises(KeyError):
        named_report(star, "profit")


def test_store_round_trip(spark, folder):
    assert sorted(tuple(r) for r in loading.store_write_roundtrip(spark, folder).collect()) == [
        ("store_orders", 6, 6, True), ("store_products", 3, 3, True), ("store_users", 4, 4, True)]
