"""Physical plan checks: pushdown, pruning, no Python UDFs and no cartesian products."""

import pytest

from tests import fixtures
from tillroll.jobs import constraints, merging, quality, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.sales_kpis, reports.customer_ltv, reports.cohort_retention,
                                 reports.filtered_kpis, reports.monthly_trend,
                                 reports.filtered_top_customers, constraints.constraint_summary,
                                 quality.quality_report, quality.cross_scope_references])
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_filters_reach_the_scan(spark, sf001):
    df = reports.filtered_kpis(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text
    assert "In(category" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.sales_kpis(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,product_id:bigint,quantity:int>" in text


def test_a_small_batch_does_not_shuffle_the_store(spark, tmp_path):
    folder = fixtures.report_store(str(tmp_path), fixtures.CHANGING_BATCH)
    plan = plan_text(merging.upsert_orders(spark, folder)).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line)  # the stored orders come first
    assert "order_id" in plan[scan]
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, level = [], depth(plan[scan])
    for line in reversed(plan[:scan]):
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    assert any("BroadcastHashJoin" in line for line in above)
    assert not any("Exchange" in line for line in above)
