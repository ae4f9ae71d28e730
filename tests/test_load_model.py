"""The set-based loader against a record-at-a-time model of sequential loading."""

import decimal

import pytest

from tillroll.plans.load import load_batches
from tillroll.sources.tables import read_feeds, read_star
from tests import sequential_model


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "date") and type(v).__name__ == "Timestamp":
        return v.to_pydatetime()
    return v


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
@pytest.mark.parametrize("gated", [True, False])
def test_load_matches_sequential_model(spark, request, folder_name, gated):
    folder = request.getfixturevalue(folder_name)
    want_rows, model = sequential_model.run(folder, gated)
    out = load_batches(spark, read_star(spark, folder), read_feeds(spark, folder), gated=gated)
    got = [tuple(r) for r in out.batches.orderBy("batch_id").collect()]
    want = [(b, p, a, f, nu, np_, no, ro) for b, p, a, f, nu, np_, no, ro in want_rows]
    assert [(g[0], g[2]) for g in got] == [(w[0], w[2]) for w in want]
    if gated:
        assert [(g[1], list(g[3])) for g in got] == [(w[1], w[3]) for w in want]
    assert [g[4:] for g in got] == [w[4:] for w in want]
    users = {r.source_user_id: (r.user_id, r.name, r.email, r.registration_date)
             for r in out.star.users.collect()}
    assert users == {k: (v["user_id"], v["name"], v["email"], _norm(v["registration_date"]))
                     for k, v in model.users.items()}
    products = {r.source_product_id: (r.product_id, r.product_name, r.category, r.price)
                for r in out.star.products.collect()}
    assert products == {k: (v["product_id"], v["product_name"], v["category"], v["price"])
                        for k, v in model.products.items()}
    orders = {r.source_order_id: (r.order_id, r.source_user_id, r.source_product_id, r.user_id,
                                  r.product_id, r.order_date, r.quantity)
              for r in out.star.orders.collect()}
    assert orders == {k: (v["order_id"], v["source_user_id"], v["source_product_id"], v["user_id"],
                          v["product_id"], _norm(v["order_date"]), v["quantity"])
                      for k, v in model.orders.items()}
