"""Reports and loads on small hand-made stores with hand-computed results."""

import datetime as dt
import decimal

import pytest

from tillroll.operators import dashboard as dash
from tillroll.operators import reports as rep
from tillroll.plans.load import load_and_publish, load_batches
from tillroll.plans.store_jobs import compare_stars, replay_batch
from tillroll.sources.store import VersionedStore
from tillroll.sources.tables import read_feeds, read_star
from tests import fixtures, sequential_model

D = decimal.Decimal


@pytest.fixture(scope="module")
def report_dir(tmp_path_factory):
    return fixtures.report_store(str(tmp_path_factory.mktemp("report")))


@pytest.fixture(scope="module")
def star(spark, report_dir):
    return read_star(spark, report_dir)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_kpis(star):
    assert rows(rep.sales_kpis(star.orders, star.products)) == [(6, 3, D("187.50"), D("31.25"))]


def test_ltv_ranks_share_ties(star):
    got = [(r.user_id, r.total_orders, r.total_items_bought, r.lifetime_value_ltv, r.customer_rank)
           for r in rep.customer_ltv(star.users, star.orders, star.products).collect()]
    assert got == [(1, 3, 4, D("75.00"), 1), (2, 1, 3, D("75.00"), 1), (4, 2, 2, D("37.50"), 3)]


def test_value_all_has_same_ranks(star):
    got = sorted((r.user_id, r.customer_rank)
                 for r in rep.customer_value_all(star.users, star.orders, star.products).collect())
    assert got == [(1, 1), (2, 1), (4, 3)]


def test_cohort_retention(star):
    assert rows(rep.cohort_retention(star.users, star.orders)) == [
        (dt.date(2025, 11, 1), 3, 0, 2, D("66.67")), (dt.date(2025, 11, 1), 3, 2, 1, D("33.33")),
        (dt.date(2025, 12, 1), 1, 0, 1, D("100.00")), (dt.date(2025, 12, 1), 1, 1, 1, D("100.00"))]


def test_category_share(star):
    assert rows(rep.category_revenue_share(star.orders, star.products)) == [
        ("Electronics", 6, D("150.00"), D("80.00")), ("Kitchen", 3, D("37.50"), D("20.00"))]


def test_bounds_and_categories(star):
    assert rows(rep.order_date_bounds(star.orders)) == [
        (dt.datetime(2025, 11, 5, 10), dt.datetime(2026, 1, 31, 18))]
    assert rows(rep.category_list(star.products)) == [("Electronics",), ("Kitchen",), ("Sports",)]


def test_filter_stops_at_midnight(star):
    flt = dash.SalesFilter.of(dt.date(2025, 11, 5), dt.date(2026, 1, 31))
    assert rows(dash.filtered_kpis(star.orders, star.products, flt)) == [(5, 3, D("175.00"), D("35.00"))]
    whole = dash.SalesFilter.of(dt.date(2025, 11, 5), dt.date(2026, 1, 31), whole_end_day=True)
    assert rows(dash.filtered_kpis(star.orders, star.products, whole))[0][0] == 6


def test_empty_selection_shows_zeros(star):
    flt = dash.SalesFilter.of(categories=["Sports"])
    assert rows(dash.filtered_kpis(star.orders, star.products, flt)) == [(0, 0, D("0.00"), D("0.00"))]
    with pytest.raises(ValueError):
        dash.SalesFilter.of(categories=[])


def test_monthly_trend_and_categories(star):
    assert rows(dash.monthly_trend(star.orders, star.products)) == [
        (dt.date(2025, 11, 1), D("137.50"), 3), (dt.date(2025, 12, 1), D("25.00"), 1),
        (dt.date(2026, 1, 1), D("25.00"), 2)]
    assert rows(dash.filtered_category_revenue(star.orders, star.products)) == [
        ("Electronics", D("150.00")), ("Kitchen", D("37.50"))]


def test_top_customers_numbered_by_position(star):
    assert rows(dash.filtered_top_customers(star.users, star.orders, star.products)) == [
        (1, "Ann", 3, 4, D("75.00")), (2, "Bo", 1, 3, D("75.00")), (3, "Di", 2, 2, D("37.50"))]


def test_exact_ratio_rounding(spark):
    from pyspark.sql import functions as F
    from tillroll.functions.decimals import money_ratio, percent_ratio
    df = spark.createDataFrame([(23, 160), (1234496, 10000000)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [D("14.38"), D("12.34")]
    neg = spark.createDataFrame([(D("-0.05"), 2)], "a decimal(12,2), n bigint")
    assert neg.select(money_ratio(F.col("a"), F.col("n"))).first()[0] == D("-0.03")


def test_value_changing_load(spark, tmp_path):
    folder = fixtures.report_store(str(tmp_path / "in"), fixtures.CHANGING_BATCH)
    store = VersionedStore(spark, str(tmp_path / "store"))
    out = load_and_publish(spark, read_star(spark, folder), read_feeds(spark, folder), store, gated=False)
    assert rows(out.batches.select("applied", "new_users", "new_products", "new_orders",
                                   "rejected_orders")) == [(True, 1, 0, 2, 1)]
    s = store.read()
    assert (s.users.count(), s.products.count(), s.orders.count()) == (5, 3, 8)
    assert rep.sales_kpis(s.orders, s.products).first().total_revenue == D("327.50")
    keys = {r.source_order_id: (r.order_id, r.quantity) for r in s.orders.collect()}
    assert keys["order-6"] == (6, 2) and keys["order-7"][0] == 7 and keys["order-9"] == (8, 4)
    assert {r.source_user_id: r.user_id for r in s.users.collect()}["user-5"] == 5
    # A replay of the same batch changes nothing.
    diff = rows(replay_batch(spark, store, read_feeds(spark, folder), 1))
    assert all(d[3] == 0 and d[4] == 0 for d in diff)


def test_email_taken_refuses_the_batch(spark, tmp_path):
    batch = dict(fixtures.CHANGING_BATCH)
    batch["batch_users"] = [batch["batch_users"][0],
                            ("user-5", "Eve", "u1@example.com", dt.date(2026, 1, 20), 2, 1)]
    folder = fixtures.report_store(str(tmp_path / "in"), batch)
    star = read_star(spark, folder)
    out = load_batches(spark, star, read_feeds(spark, folder), gated=False)
    assert out.applied == []
    assert all(r.inserted == 0 and r.changed == 0 for r in compare_stars(star, out.star).collect())


def test_refusal_cascade_matches_sequential_model(spark, tmp_path):
    folder = fixtures.write(str(tmp_path / "in"), fixtures.cascade_batches())
    out = load_batches(spark, read_star(spark, folder), read_feeds(spark, folder), gated=False)
    want, model = sequential_model.run(folder, gated=False)
    assert out.applied == [1, 3, 4]
    got = [tuple(r)[0:1] + tuple(r)[2:3] + tuple(r)[4:] for r in out.batches.orderBy("batch_id").collect()]
    assert got == [(w[0], w[2], *w[4:]) for w in want]
    assert {r.source_user_id: r.user_id for r in out.star.users.collect()} == {
        k: v["user_id"] for k, v in model.users.items()}


def test_partitioning_does_not_change_keys(spark, sf0001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = read_star(spark, sf0001)
        one = load_batches(spark, a, read_feeds(spark, sf0001), gated=True)
        k1 = sorted((r.source_order_id, r.order_id) for r in one.star.orders.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    two = load_batches(spark, read_star(spark, sf0001), read_feeds(spark, sf0001), gated=True)
    assert k1 == sorted((r.source_order_id, r.order_id) for r in two.star.orders.collect())
