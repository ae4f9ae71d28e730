"""A deliberately naive loader that applies records one at a time, batch by batch.

It restates the loading rules in plain Python so the set-based Spark loader
can be checked against it on small tables.
"""

from __future__ import annotations

import copy
import decimal
import math

import pandas as pd

CHECKS = ["users_not_empty", "valid_batch_sizes", "products_not_empty", "orders_not_empty",
          "unique_user_ids", "unique_product_ids", "unique_order_ids", "valid_prices",
          "valid_quantities", "valid_user_refs", "valid_product_refs"]


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def conform_price(p):
    if p is None or (isinstance(p, float) and (math.isnan(p) or math.isinf(p))):
        return None
    d = decimal.Decimal(repr(float(p))).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    if abs(d) >= decimal.Decimal("10000000000"):
        return None
    return d


def records(df: pd.DataFrame) -> list[dict]:
    out = []
    for r in df.to_dict("records"):
        out.append({k: _none(v) if not isinstance(v, float) or k != "price" else v for k, v in r.items()})
    return out


def gate(ps, us, os_) -> list[str]:
    failed = []
    uid = [u["source_user_id"] for u in us]
    pid = [p["source_product_id"] for p in ps]
    oid = [o["source_order_id"] for o in os_]
    ok = {
        "users_not_empty": len(us) > 0,
        "valid_batch_sizes": len(us) > 0 and len(os_) > 0,
        "products_not_empty": len(ps) > 0,
        "orders_not_empty": len(os_) > 0,
        "unique_user_ids": len(uid) == len(set(uid)),
        "unique_product_ids": len(pid) == len(set(pid)),
        "unique_order_ids": len(oid) == len(set(oid)),
        "valid_prices": all(p["price"] is not None and not math.isnan(p["price"]) and p["price"] >= 0 for p in ps),
        "valid_quantities": all(o["quantity"] is not None and o["quantity"] > 0 for o in os_),
        "valid_user_refs": all(o["source_user_id"] in set(uid) for o in os_),
        "valid_product_refs": all(o["source_product_id"] in set(pid) for o in os_),
    }
    return [c for c in CHECKS if not ok[c]]


class Model:
    def __init__(self, products: pd.DataFrame, users: pd.DataFrame, orders: pd.DataFrame):
        self.products = {r["source_product_id"]: r for r in records(products)}
        self.users = {r["source_user_id"]: r for r in records(users)}
        self.orders = {r["source_order_id"]: r for r in records(orders)}
        for r in self.products.values():
            r["price"] = None if r["price"] is None or (isinstance(r["price"], float) and math.isnan(r["price"])) else decimal.Decimal(str(r["price"])).quantize(decimal.Decimal("0.01"))
        self.resolved, self.rejected, self.new_keys = [], [], []
        self.marks = {
            "p": max([r["product_id"] for r in self.products.values()], default=0),
            "u": max([r["user_id"] for r in self.users.values()], default=0),
            "o": max([r["order_id"] for r in self.orders.values()], default=0),
        }

    resolved: list
    rejected: list
    new_keys: list

    def apply(self, ps, us, os_, enforce: bool = True):
        """Apply one batch tentatively; return (ok, counts) and commit when ok."""
        P, U, O = copy.deepcopy(self.products), copy.deepcopy(self.users), copy.deepcopy(self.orders)
        marks = dict(self.marks)
        before = (copy.deepcopy(P), copy.deepcopy(U), copy.deepcopy(O))
        new = {"p": 0, "u": 0, "o": 0}
        resolved, rejected, new_keys = [], [], []
        for r in sorted(ps, key=lambda r: r["_seq"]):
            k = r["source_product_id"]
            if k is None:
                continue
            vals = {"product_name": r["name"], "category": r["category"], "price": conform_price(r["price"])}
            if k in P:
                P[k].update(vals)
            else:
                marks["p"] += 1
                new["p"] += 1
                new_keys.append(("store_products", k, r["_seq"], marks["p"]))
                P[k] = {"product_id": marks["p"], "source_product_id": k, **vals}
        for r in sorted(us, key=lambda r: r["_seq"]):
            k = r["source_user_id"]
            if k is None:
                continue
            vals = {"name": r["name"], "email": r["email"], "registration_date": r["reg_date"]}
            if k in U:
                U[k].update(vals)
            else:
                marks["u"] += 1
                new["u"] += 1
                new_keys.append(("store_users", k, r["_seq"], marks["u"]))
                U[k] = {"user_id": marks["u"], "source_user_id": k, **vals}
        seen, resolved_keys, keys = set(), set(), set()
        for r in sorted(os_, key=lambda r: r["_seq"]):
            if r["_seq"] in seen:
                continue
            seen.add(r["_seq"])
            k = r["source_order_id"]
            base = (r["batch_id"], r["_seq"], k, r["source_user_id"], r["source_product_id"])
            if k is None:
                rejected.append(base + ("null_key",))
                continue
            keys.add(k)
            u, p = U.get(r["source_user_id"]), P.get(r["source_product_id"])
            if u is None or p is None:
                reason = ("unknown_user_and_product" if u is None and p is None
                          else "unknown_user" if u is None else "unknown_product")
                rejected.append(base + (reason,))
                continue
            resolved_keys.add(k)
            resolved.append((r["_seq"], r["batch_id"], k, r["source_user_id"], r["source_product_id"],
                             u["user_id"], p["product_id"], r["order_date"], r["quantity"]))
            vals = {"source_user_id": r["source_user_id"], "source_product_id": r["source_product_id"],
                    "user_id": u["user_id"], "product_id": p["product_id"],
                    "order_date": r["order_date"], "quantity": r["quantity"]}
            if k in O:
                O[k].update(vals)
            else:
                marks["o"] += 1
                new["o"] += 1
                new_keys.append(("store_orders", k, r["_seq"], marks["o"]))
                O[k] = {"order_id": marks["o"], "source_order_id": k, **vals}
        # Constraint check on rows inserted or changed by this batch.
        bp, bu, bo = before
        bad = False
        for k, r in P.items():
            if bp.get(k) != r:
                if any(r[c] is None for c in r) or r["price"] < 0 or len(r["product_name"]) > 255 or len(r["category"]) > 100:
                    bad = True
        emails = {}
        for k, r in U.items():
            emails.setdefault(r["email"], set()).add(k)
        for k, r in U.items():
            if bu.get(k) != r:
                if any(r[c] is None for c in r) or len(r["name"]) > 255 or len(r["email"]) > 255:
                    bad = True
                elif len(emails[r["email"]] - {k}) > 0:
                    bad = True
        for k, r in O.items():
            if bo.get(k) != r:
                if any(r[c] is None for c in r) or r["quantity"] <= 0:
                    bad = True
        if bad and enforce:
            return False, {"new_users": 0, "new_products": 0, "new_orders": 0, "rejected_orders": 0}
        self.products, self.users, self.orders, self.marks = P, U, O, marks
        self.resolved += resolved
        self.rejected += rejected
        self.new_keys += new_keys
        return True, {"new_users": new["u"], "new_products": new["p"], "new_orders": new["o"],
                      "rejected_orders": len(keys - resolved_keys)}


def run(folder: str, gated: bool, enforce: bool = True):
    read = lambda n: pd.read_parquet(f"{folder}/{n}.parquet")
    m = Model(read("store_products"), read("store_users"), read("store_orders"))
    bp, bu, bo = read("batch_products"), read("batch_users"), read("batch_orders")
    out = []
    ids = sorted(set(bp.batch_id) | set(bu.batch_id) | set(bo.batch_id))
    for b in ids:
        ps, us, os_ = (records(bp[bp.batch_id == b]), records(bu[bu.batch_id == b]),
                       records(bo[bo.batch_id == b]))
        failed = gate(ps, us, os_) if gated else []
        if failed:
            out.append((b, False, False, failed, 0, 0, 0, 0))
            continue
        ok, c = m.apply(ps, us, os_, enforce)
        out.append((b, True, ok, [], c["new_users"], c["new_products"], c["new_orders"], c["rejected_orders"]))
    return out, m
