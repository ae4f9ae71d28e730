"""Merging batch records into the stored star with stable surrogate keys.

Records apply in ``_seq`` order, so for every merge key the record with the
highest ``_seq`` sets the values.  Sequential application is replaced by one
set-based merge: keep the newest record per key (a partial aggregation),
full-outer-join it to the stored table on the merge key, keep stored keys and
number new keys after the table's high-water mark in order of their first
``_seq``.  The numbering is a distributed prefix count, not a
single-partition window.

Order records resolve their buyer and product against the dimensions as they
stand after their own batch: a source id resolves in batch ``b`` when it was
stored before the merge or first arrived in an applied batch ``<= b``.  This
needs no per-batch loop either: each dimension key carries the batch it first
arrived in (``_since``; NULL for keys stored before).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.decimals import conform_price
from tillroll.operators.history import held_keys
from tillroll.operators.ranking import number_rows
from tillroll.session import written
from tillroll.sources.tables import Feeds, Star

PRODUCT_VALUES = ["product_name", "category", "price"]
USER_VALUES = ["name", "email", "registration_date"]
ORDER_VALUES = ["source_user_id", "source_product_id", "user_id", "product_id", "order_date",
                "quantity"]


def conform_products(records: DataFrame) -> DataFrame:
    """Raw product records with stored names and types; every record kept."""
    return records.select("source_product_id", F.col("name").alias("product_name"), "category",
                          conform_price(F.col("price")).alias("price"),
                          F.col("_seq").cast("bigint"), F.col("batch_id").cast("bigint"))


def conform_users(records: DataFrame) -> DataFrame:
    """Raw user records with stored names and types; every record kept."""
    return records.select("source_user_id", "name", "email",
                          F.col("reg_date").cast("date").alias("registration_date"),
                          F.col("_seq").cast("bigint"), F.col("batch_id").cast("bigint"))


def conform_orders(records: DataFrame) -> DataFrame:
    """Raw order records with stored types; every row kept, repeated rows too."""
    return records.select("source_order_id", "source_user_id", "source_product_id",
                          F.col("order_date").cast("timestamp_ntz"),
                          F.col("quantity").cast("int"),
                          F.col("_seq").cast("bigint"), F.col("batch_id").cast("bigint"))


def newest_per_key(records: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per non-null key: the values of its highest-``_seq`` record, its first ``_seq``
    and the first batch it arrived in (``_since``)."""
    newest = F.max_by(F.struct(*values), "_seq")
    return (records.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(newest.alias("_v"), F.min("_seq").alias("first_seq"),
                 F.min("batch_id").alias("_since"))
            .select(key, *[F.col("_v")[v].alias(v) for v in values], "first_seq", "_since"))


def high_water_mark(table: DataFrame, surrogate: str) -> int:
    """Largest surrogate key in a table, 0 when empty."""
    value = table.agg(F.max(surrogate)).first()[0]
    return int(value or 0)


@dataclass(frozen=True)
class Upserted:
    """Result of one merge: the new table and all its keys (both with ``_since``), and the new keys."""

    table: DataFrame
    keys: DataFrame
    new_keys: DataFrame
    mark: int


def upsert(target: DataFrame, newest: DataFrame, surrogate: str, key: str, values: list[str],
           mark: int | None = None) -> Upserted:
    """Merge ``newest`` (from :func:`newest_per_key`) into ``target`` on ``key``.

    Stored keys keep their surrogate key, untouched rows stay as they are and
    nothing is deleted.  New keys get ``mark + 1, mark + 2, ...`` in order of
    ``first_seq``; ``mark`` defaults to the largest stored surrogate key.  The
    result carries ``_since``: the first applied batch of a new key, NULL for
    keys stored before.  ``new_keys`` lists (key, first_seq, _since, surrogate).
    """
    if mark is None:
        mark = high_water_mark(target, surrogate)
    # Only what arrives is ever the side that may be broadcast: a small batch never shuffles the store.
    newest = written(newest, "newest")
    held = held_keys(target, newest, key)
    new_rows = newest.join(held, key, "left_anti").select(key, "first_seq", "_since")
    new_keys = (number_rows(new_rows, [F.col("first_seq"), F.col(key)], "_number")
                .select(key, "first_seq", "_since", (F.col("_number") + F.lit(mark)).alias(surrogate)))
    incoming = written(newest.join(held, key, "left_semi")
                       .select(key, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_incoming")), "updates")
    kept = (target.select(surrogate, key, *values).join(incoming, key, "left")
            .select(surrogate, key, *[F.when(F.col("_incoming"), F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
                    F.lit(None).cast("bigint").alias("_since")))
    added = newest.drop("first_seq", "_since").join(new_keys, key).select(surrogate, key, *values, "_since")
    merged = kept.unionByName(added)
    keys = target.select(surrogate, key, F.lit(None).cast("bigint").alias("_since")).unionByName(new_keys.select(surrogate, key, "_since"))
    return Upserted(merged, keys, new_keys, mark)


def resolve_orders(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Tag each order record with the stored keys its source ids resolve to in its batch.

    ``users``/``products`` are the keys of merged dimensions, with ``_since``.  Adds
    user_id, product_id (NULL when not resolvable at the record's batch) and
    ``resolved``.  Records with a null source_order_id are kept with
    ``resolved`` false.
    """
    u = users.select(F.col("source_user_id").alias("_su"), F.col("user_id").alias("_uid"),
                     F.col("_since").alias("_us"))
    p = products.select(F.col("source_product_id").alias("_sp"),
                        F.col("product_id").alias("_pid"), F.col("_since").alias("_ps"))
    o = (orders.join(u, orders["source_user_id"] == u["_su"], "left")
         .join(p, orders["source_product_id"] == p["_sp"], "left"))
    user_ok = F.col("_uid").isNotNull() & (F.col("_us").isNull() | (F.col("_us") <= F.col("batch_id")))
    prod_ok = F.col("_pid").isNotNull() & (F.col("_ps").isNull() | (F.col("_ps") <= F.col("batch_id")))
    return o.select(*orders.columns,
                    F.when(user_ok, F.col("_uid")).alias("user_id"),
                    F.when(prod_ok, F.col("_pid")).alias("product_id"),
                    (F.col("source_order_id").isNotNull() & user_ok & prod_ok).alias("resolved"),
                    user_ok.alias("_user_ok"), prod_ok.alias("_product_ok"))


@dataclass(frozen=True)
class MergeResult:
    """The star after applying a set of batches, and what each batch did."""

    star: Star
    resolved: DataFrame       # order records with resolution flags; copies of a record are kept
    new_products: DataFrame   # source_product_id, first_seq, _since, product_id
    new_users: DataFrame
    new_orders: DataFrame     # source_order_id, first_seq, _since (batch), order_id
    marks: dict[str, int]


def sent_records(feeds: Feeds, batches: Column | None) -> Feeds:
    """Conformed feed records with all copies, restricted to the batches selected by ``batches``."""
    pick = (lambda df: df) if batches is None else (lambda df: df.where(batches))
    return Feeds(pick(conform_products(feeds.products)), pick(conform_users(feeds.users)), pick(conform_orders(feeds.orders)))


def applied_records(feeds: Feeds, batches: Column | None) -> Feeds:
    """Like :func:`sent_records`, with each order record once."""
    sent = sent_records(feeds, batches)
    return Feeds(sent.products, sent.users, sent.orders.dropDuplicates(["_seq"]))


def merge_products(star: Star, records: Feeds, mark: int | None = None) -> Upserted:
    """Products after applying conformed ``records``."""
    newest = newest_per_key(records.products, "source_product_id", PRODUCT_VALUES)
    return upsert(star.products, newest, "product_id", "source_product_id", PRODUCT_VALUES, mark)


def merge_users(star: Star, records: Feeds, mark: int | None = None) -> Upserted:
    """Users after applying conformed ``records``."""
    newest = newest_per_key(records.users, "source_user_id", USER_VALUES)
    return upsert(star.users, newest, "user_id", "source_user_id", USER_VALUES, mark)


def merge_batches(star: Star, feeds: Feeds, batches: Column | None = None,
                  marks: dict[str, int] | None = None) -> MergeResult:
    """Apply the records of the selected batches to ``star``: products, then users, then orders.

    ``batches`` is a predicate on ``batch_id`` (None applies every batch).
    ``marks`` gives each table's key high-water mark (default: largest stored key).
    """
    marks = dict(marks or {})
    # Copies of a record change neither the newest one per key nor the counts, so the orders need no shuffle to find them.
    recs = sent_records(feeds, batches)
    prod = merge_products(star, recs, marks.get("store_products"))
    users = merge_users(star, recs, marks.get("store_users"))
    resolved = written(resolve_orders(recs.orders, users.keys, prod.keys), "resolved")
    ok = resolved.where(F.col("resolved"))
    orders = upsert(star.orders, newest_per_key(ok, "source_order_id", ORDER_VALUES),
                    "order_id", "source_order_id", ORDER_VALUES, marks.get("store_orders"))
    new_star = Star(prod.table.drop("_since"), users.table.drop("_since"),
                    orders.table.drop("_since"))
    return MergeResult(new_star, resolved, prod.new_keys, users.new_keys, orders.new_keys,
                       {"store_products": prod.mark, "store_users": users.mark,
                        "store_orders": orders.mark})


def batch_counts(result: MergeResult) -> DataFrame:
    """Per applied batch: new_users, new_products, new_orders and rejected_orders.

    rejected_orders counts the distinct non-null order keys of a batch none
    of whose records resolved.
    """
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("_since").alias("batch_id")).agg(
            F.count(F.lit(1)).cast("bigint").alias(name))
    rejected = (result.resolved.where(F.col("source_order_id").isNotNull())
                .groupBy("batch_id", "source_order_id").agg(F.max("resolved").alias("any_ok"))
                .groupBy("batch_id").agg(F.count_if(~F.col("any_ok")).cast("bigint")
                                         .alias("rejected_orders")))
    batches = (result.resolved.select("batch_id")
               .unionByName(result.new_users.select(F.col("_since").alias("batch_id")))
               .unionByName(result.new_products.select(F.col("_since").alias("batch_id")))
               .distinct())
    out = (batches.join(per(result.new_users, "new_users"), "batch_id", "left")
           .join(per(result.new_products, "new_products"), "batch_id", "left")
           .join(per(result.new_orders, "new_orders"), "batch_id", "left")
           .join(rejected, "batch_id", "left"))
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("new_users", "new_products", "new_orders",
                                              "rejected_orders")])


def rejected_orders(resolved: DataFrame) -> DataFrame:
    """Order records that resolve to no stored row, with the reason.

    Columns: batch_id, _seq, source_order_id, source_user_id, source_product_id, reason
    ('null_key', 'unknown_user', 'unknown_product' or 'unknown_user_and_product').
    """
    reason = (F.when(F.col("source_order_id").isNull(), F.lit("null_key"))
              .when(~F.col("_user_ok") & ~F.col("_product_ok"), F.lit("unknown_user_and_product"))
              .when(~F.col("_user_ok"), F.lit("unknown_user"))
              .otherwise(F.lit("unknown_product")))
    return (resolved.where(~F.col("resolved"))
            .select("batch_id", "_seq", "source_order_id", "source_user_id", "source_product_id",
                    reason.alias("reason")))


def touched_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose stored order rows a merge inserts, changes or moves.

    Compares two versions of the order table by source_order_id.  Inserted rows
    count in ``inserted`` for their month; changed rows count in
    ``changed_in`` for their new month and ``changed_out`` for their old one.
    """
    values = ["order_id"] + ORDER_VALUES
    b = before.select("source_order_id", F.struct(*values).alias("_old"))
    a = after.select("source_order_id", F.struct(*values).alias("_new"))
    j = a.join(b, "source_order_id", "left")
    differs = reduce_or([~F.col("_new")[v].eqNullSafe(F.col("_old")[v]) for v in values])

    def effect(side: str, name: str) -> Column:
        return F.struct(F.trunc(F.col(f"{side}.order_date").cast("date"), "month").alias("month"),
                        *[F.lit(int(c == name)).alias(c) for c in ("inserted", "changed_in", "changed_out")])
    # One pass: each altered row yields its effects on the months it is or was in.
    effects = (F.when(F.col("_old").isNull(), F.array(effect("_new", "inserted")))
               .when(differs, F.array(effect("_new", "changed_in"), effect("_old", "changed_out"))))
    return (j.select(F.explode(effects).alias("effect")).select("effect.*")
            .groupBy("month")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("inserted", "changed_in", "changed_out")])
            .orderBy(F.col("month").asc_nulls_first()))


def reduce_or(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out
