"""Report jobs against DuckDB expected-result SQL, on a scale sample and on the dirty copy."""

import pytest

from tillroll.jobs import reports as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.sales_kpis, jobs.SALES_KPIS_SQL),
    (jobs.category_performance, jobs.CATEGORY_PERFORMANCE_SQL),
    (jobs.category_revenue_share, jobs.CATEGORY_REVENUE_SHARE_SQL),
    (jobs.order_date_bounds, jobs.ORDER_DATE_BOUNDS_SQL),
    (jobs.category_list, jobs.CATEGORY_LIST_SQL),
    (jobs.filtered_sales, jobs.FILTERED_SALES_SQL),
    (jobs.filtered_kpis, jobs.FILTERED_KPIS_SQL),
    (jobs.filtered_kpis_whole_days, jobs.FILTERED_KPIS_WHOLE_DAYS_SQL),
    (jobs.monthly_trend, jobs.MONTHLY_TREND_SQL),
    (jobs.monthly_trend_all, jobs.MONTHLY_TREND_ALL_SQL),
    (jobs.filtered_category_revenue, jobs.FILTERED_CATEGORY_REVENUE_SQL),
    (jobs.filtered_top_customers, jobs.FILTERED_TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), duck(folder), sql)


def test_approx_distinct_within_two_percent(spark, sf001):
    est = jobs.approx_sales_kpis(spark, sf001).first()
    exact = jobs.sales_kpis(spark, sf001).first()
    assert est.total_orders == exact.total_orders
    assert est.total_revenue == exact.total_revenue
    assert est.average_order_value == exact.average_order_value
    assert abs(est.active_customers_estimate - exact.active_customers) <= 0.02 * exact.active_customers
