"""Small hand-made stores and batches, written as Parquet files for the jobs to read."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq

D = decimal.Decimal
T = dt.datetime

SCHEMAS = {
    "store_users": pa.schema([("user_id", pa.int64()), ("source_user_id", pa.string()),
                              ("name", pa.string()), ("email", pa.string()),
                              ("registration_date", pa.date32())]),
    "store_products": pa.schema([("product_id", pa.int64()), ("source_product_id", pa.string()),
                                 ("product_name", pa.string()), ("category", pa.string()),
                                 ("price", pa.decimal128(12, 2))]),
    "store_orders": pa.schema([("order_id", pa.int64()), ("source_order_id", pa.string()),
                               ("source_user_id", pa.string()), ("source_product_id", pa.string()),
                               ("user_id", pa.int64()), ("product_id", pa.int64()),
                               ("order_date", pa.timestamp("us")), ("quantity", pa.int32())]),
    "batch_products": pa.schema([("source_product_id", pa.string()), ("name", pa.string()),
                                 ("category", pa.string()), ("price", pa.float64()),
                                 ("_seq", pa.int64()), ("batch_id", pa.int64())]),
    "batch_users": pa.schema([("source_user_id", pa.string()), ("name", pa.string()),
                              ("email", pa.string()), ("reg_date", pa.date32()),
                              ("_seq", pa.int64()), ("batch_id", pa.int64())]),
    "batch_orders": pa.schema([("source_order_id", pa.string()), ("source_user_id", pa.string()),
                               ("source_product_id", pa.string()), ("order_date", pa.timestamp("us")),
                               ("quantity", pa.int32()), ("_seq", pa.int64()), ("batch_id", pa.int64())]),
}

# Made-up people, products and orders for the report tests: a tie at the
# top, a user who never buys, an unsold category, a year boundary, an
# inactive month and an order exactly at midnight.
REPORT_USERS = [(1, "user-1", "Ann", "u1@example.com", dt.date(2025, 11, 5)),
                (2, "user-2", "Bo", "u2@example.com", dt.date(2025, 11, 30)),
                (3, "user-3", "Cy", "u3@example.com", dt.date(2025, 11, 10)),
                (4, "user-4", "Di", "u4@example.com", dt.date(2025, 12, 1))]
REPORT_PRODUCTS = [(1, "prod-1", "Mouse", "Electronics", D("25.00")),
                   (2, "prod-2", "Mug", "Kitchen", D("12.50")),
                   (3, "prod-3", "Mat", "Sports", D("30.00"))]
REPORT_ORDERS = [(1, 1, 1, T(2025, 11, 5, 10), 2), (2, 1, 2, T(2025, 11, 20, 0), 1),
                 (3, 1, 2, T(2026, 1, 2, 9), 1), (4, 2, 1, T(2025, 11, 30, 12), 3),
                 (5, 4, 2, T(2026, 1, 31, 18), 1), (6, 4, 1, T(2025, 12, 1, 0), 1)]


def _orders(rows):
    return [(oid, f"order-{oid}", f"user-{uid}", f"prod-{pid}", uid, pid, when, q)
            for oid, uid, pid, when, q in rows]


def write(folder: str, tables: dict[str, list[tuple]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{name}.parquet")
    return folder


def report_store(folder: str, batches: dict[str, list[tuple]] | None = None) -> str:
    tables = {"store_users": REPORT_USERS, "store_products": REPORT_PRODUCTS,
              "store_orders": _orders(REPORT_ORDERS)}
    tables.update(batches or {})
    return write(folder, tables)


FEB = T(2026, 2, 1)

# One batch that changes values: a new price, a renamed and a new user, an
# updated order, a new order, an order for an unknown user and a key sent twice.
CHANGING_BATCH = {
    "batch_products": [("prod-1", "Mouse", "Electronics", 30.0, 0, 1)],
    "batch_users": [("user-4", "Di Renamed", "u4@example.com", dt.date(2025, 12, 1), 1, 1),
                    ("user-5", "Eve", "u5@example.com", dt.date(2026, 1, 20), 2, 1)],
    "batch_orders": [("order-6", "user-4", "prod-1", FEB, 2, 3, 1),
                     ("order-7", "user-5", "prod-3", FEB, 1, 4, 1),
                     ("order-8", "user-999", "prod-1", FEB, 1, 5, 1),
                     ("order-9", "user-1", "prod-2", FEB, 1, 6, 1),
                     ("order-9", "user-1", "prod-2", FEB, 4, 7, 1)],
}


def cascade_batches() -> dict[str, list[tuple]]:
    """Four batches where refusing batch 2 is what lets batch 3 in.

    Batch 2 adds user-B with email b@x.example and a product with a negative
    price, so it is refused; batch 3 gives user-C the same email, which is
    only free because batch 2 was refused; batch 4 orders for user-B, who
    never got stored.
    """
    d = dt.date(2025, 6, 1)
    return {
        "batch_products": [("prod-A", "Lamp", "Home", 10.0, 0, 1),
                           ("prod-B", "Broken", "Home", -1.0, 1, 2),
                           ("prod-C", "Chair", "Home", 20.0, 2, 3),
                           ("prod-A", "Lamp", "Home", 11.0, 3, 4)],
        "batch_users": [("user-A", "Al", "a@x.example", d, 0, 1),
                        ("user-B", "Bea", "b@x.example", d, 1, 2),
                        ("user-C", "Cai", "b@x.example", d, 2, 3),
                        ("user-A", "Al", "a@x.example", d, 3, 4)],
        "batch_orders": [("o-1", "user-A", "prod-A", T(2025, 6, 2), 1, 0, 1),
                         ("o-2", "user-B", "prod-B", T(2025, 6, 3), 1, 1, 2),
                         ("o-3", "user-C", "prod-C", T(2025, 6, 4), 2, 2, 3),
                         ("o-4", "user-B", "prod-A", T(2025, 6, 5), 1, 3, 4),
                         ("o-5", "user-A", "prod-A", T(2025, 6, 5), 3, 4, 4)],
    }
