"""Which batches a loader refuses because a row they write would break a constraint.

A batch is refused when any row it inserts or changes would hold a null, a
negative or unparseable price, a non-positive quantity, an over-wide text
value, or an email that another user holds once the batch is applied.  Rows a
batch sends unchanged do not count.  Whether batch ``b`` is refused depends on
which earlier batches were applied, so loading is sequential by nature.

Instead of one Spark job chain per batch, every candidate batch is judged in
one pass under an assumed set of applied batches.  Judging batch ``b`` only
uses the assumption for batches before ``b``, so after replacing the
assumption with the verdicts at least one more leading batch is settled;
repeating until nothing changes gives exactly the sequential outcome,
normally after two passes.  The parts that do not depend on the assumption
(newest record per batch and key, the stored rows those keys touch) are
computed and written once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.history import BEFORE_ALL
from tillroll.operators.merge import PRODUCT_VALUES, USER_VALUES, conform_orders, conform_products, conform_users
from tillroll.session import written
from tillroll.sources.tables import Feeds, Star


def per_batch_newest(records: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Newest record per (batch_id, key): the row a batch would write for that key."""
    return (records.where(F.col(key).isNotNull())
            .groupBy("batch_id", key)
            .agg(F.max_by(F.struct(*values), "_seq").alias("_v"))
            .select("batch_id", key, *[F.col("_v")[v].alias(v) for v in values]))


def _differs(a: Column, b: Column, values: list[str]) -> Column:
    return reduce(lambda x, y: x | y, [~a[v].eqNullSafe(b[v]) for v in values])


@dataclass(frozen=True)
class Prepared:
    """Assumption-free inputs, written once."""

    products: DataFrame   # batch_id, source_product_id, values, _bad
    users: DataFrame      # batch_id, source_user_id, values, _bad
    orders: DataFrame     # order records: batch_id, _seq, source ids, date, quantity, uid0, pid0, _own_u, _own_p
    stored_products: DataFrame
    stored_users: DataFrame
    stored_orders: DataFrame
    stored_emails: DataFrame  # source_user_id, email: stored holders of emails that any batch sends


def prepare(star: Star, feeds: Feeds, candidates: Column) -> Prepared:
    # Copies of a record need not be dropped: each batch's newest record per key is the same with them.
    products, users, orders = (records.where(candidates) for records in (
        conform_products(feeds.products), conform_users(feeds.users), conform_orders(feeds.orders)))
    p = per_batch_newest(products, "source_product_id", PRODUCT_VALUES).withColumn(
        "_bad", F.col("product_name").isNull() | F.col("category").isNull()
        | F.col("price").isNull() | (F.col("price") < 0)
        | (F.length("product_name") > 255) | (F.length("category") > 100))
    u = per_batch_newest(users, "source_user_id", USER_VALUES).withColumn(
        "_bad", F.col("name").isNull() | F.col("email").isNull()
        | F.col("registration_date").isNull()
        | (F.length("name") > 255) | (F.length("email") > 255))
    p, u = written(p, "sent-products"), written(u, "sent-users")
    uk = star.users.select(F.col("source_user_id"), F.col("user_id").alias("uid0"))
    pk = star.products.select(F.col("source_product_id"), F.col("product_id").alias("pid0"))
    own_u = u.select("batch_id", "source_user_id", F.lit(True).alias("_own_u"))
    own_p = p.select("batch_id", "source_product_id", F.lit(True).alias("_own_p"))
    o = written(orders.where(F.col("source_order_id").isNotNull())
                .join(uk, "source_user_id", "left").join(own_u, ["source_user_id", "batch_id"], "left")
                .join(pk, "source_product_id", "left").join(own_p, ["source_product_id", "batch_id"], "left"), "sent-orders")
    sp = star.products.join(p.select("source_product_id").distinct(), "source_product_id", "left_semi")
    su = star.users.join(u.select("source_user_id").distinct(), "source_user_id", "left_semi")
    so = star.orders.join(o.select("source_order_id").distinct(), "source_order_id", "left_semi")
    # Emails held in the store, for keys the batches never mention, matter too.
    held = star.users.select("source_user_id", "email").join(u.select("email").distinct(), "email", "left_semi")
    return Prepared(p, u, o, written(sp, "touched-products"), written(su, "touched-users"), written(so, "touched-orders"),
                    written(held, "held-emails"))


def refusal_inputs(star: Star, feeds: Feeds, candidates: Column) -> Prepared:
    """What :func:`judge` needs: of the orders, only those that any record gives a bad value.

    No other order can get a batch refused, so the cost follows the bad records, not the feeds.
    """
    orders = feeds.orders
    # Written first: the few ids are then broadcast, and the orders need no shuffle.
    bad = written(orders.where(candidates & _bad_order(F.col("order_date"), F.col("quantity").cast("int"))).select("source_order_id").distinct(), "bad-orders")
    return prepare(star, Feeds(feeds.products, feeds.users, orders.join(bad, "source_order_id", "left_semi")), candidates)


def _bad_order(order_date: Column, quantity: Column) -> Column:
    return order_date.isNull() | quantity.isNull() | (quantity <= 0)


def _versions(stored: DataFrame, sent: DataFrame, key: str, values: list[str],
              applied: Column) -> DataFrame:
    """Stored rows and written rows of one table as versions ordered by batch.

    Adds ``_prior`` to each written row: the values its key held before the
    batch under the applied-batch assumption (NULL for a new key).
    """
    s = stored.select(F.lit(BEFORE_ALL).cast("bigint").alias("batch_id"), key,
                      F.struct(*values).alias("_v"), F.lit(True).alias("_applied"),
                      F.lit(True).alias("_stored_row"))
    w = sent.select("batch_id", key, F.struct(*values).alias("_v"),
                       applied.alias("_applied"), F.lit(False).alias("_stored_row"))
    win = Window.partitionBy(key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.last(F.when(F.col("_applied"), F.struct(F.col("_v").alias("v"),
                                                      F.col("_stored_row").alias("stored"))),
                   ignorenulls=True).over(win)
    return s.unionByName(w).withColumn("_prior", prior).where(~F.col("_stored_row"))


def _is_applied(applied_batches: list[int]) -> Column:
    return F.col("batch_id").isin(applied_batches) if applied_batches else F.lit(False)


def changed_rows(prep: Prepared, applied_batches: list[int]) -> dict[str, DataFrame]:
    """Per stored table, the rows that each candidate batch would insert or change, if only
    ``applied_batches`` had been applied before it.

    Columns: batch_id, the merge key, ``_v`` (the new values), ``_inserted`` and ``_bad`` (a value breaks a constraint).
    """
    applied = _is_applied(applied_batches)
    pv = _versions(prep.stored_products, prep.products.drop("_bad"), "source_product_id",
                   PRODUCT_VALUES, applied).join(
        prep.products.select("batch_id", "source_product_id", "_bad"),
        ["batch_id", "source_product_id"])
    p_changed = F.col("_prior").isNull() | _differs(F.col("_prior.v"), F.col("_v"), PRODUCT_VALUES)
    products = pv.where(p_changed).select("batch_id", "source_product_id", "_v", F.col("_prior").isNull().alias("_inserted"), "_bad")

    uv = _versions(prep.stored_users, prep.users.drop("_bad"), "source_user_id", USER_VALUES,
                   applied).join(prep.users.select("batch_id", "source_user_id", "_bad"),
                                 ["batch_id", "source_user_id"])
    u_changed = F.col("_prior").isNull() | _differs(F.col("_prior.v"), F.col("_v"), USER_VALUES)
    users = uv.where(u_changed).select("batch_id", "source_user_id", "_v", F.col("_prior").isNull().alias("_inserted"), "_bad")

    # Orders: resolve against stored keys, keys first applied in an earlier
    # (or the same) batch, and the batch's own records.
    def since(sent: DataFrame, key: str, name: str) -> DataFrame:
        return sent.where(applied).groupBy(key).agg(F.min("batch_id").alias(name))
    o = (prep.orders.join(since(prep.users, "source_user_id", "_us"), "source_user_id", "left")
         .join(since(prep.products, "source_product_id", "_ps"), "source_product_id", "left"))
    ok = ((F.col("uid0").isNotNull() | (F.col("_us") <= F.col("batch_id")) | F.col("_own_u").isNotNull())
          & (F.col("pid0").isNotNull() | (F.col("_ps") <= F.col("batch_id")) | F.col("_own_p").isNotNull()))
    compare = ["source_user_id", "source_product_id", "order_date", "quantity", "uid0", "pid0"]
    written_o = (o.where(ok).groupBy("batch_id", "source_order_id")
                 .agg(F.max_by(F.struct(*compare), "_seq").alias("_w"))
                 .select("batch_id", "source_order_id", *[F.col("_w")[c].alias(c) for c in compare]))
    stored_o = prep.stored_orders.select(
        "source_order_id", "source_user_id", "source_product_id", "order_date", "quantity",
        F.col("user_id").alias("uid0"), F.col("product_id").alias("pid0"))
    ov = _versions(stored_o, written_o, "source_order_id", compare, applied)
    base = ["source_user_id", "source_product_id", "order_date", "quantity"]
    o_changed = (F.col("_prior").isNull() | _differs(F.col("_prior.v"), F.col("_v"), base)
                 | (F.col("_prior.stored") & _differs(F.col("_prior.v"), F.col("_v"), ["uid0", "pid0"])))
    o_bad = _bad_order(F.col("_v.order_date"), F.col("_v.quantity"))
    orders = ov.where(o_changed).select("batch_id", "source_order_id", "_v", F.col("_prior").isNull().alias("_inserted"), o_bad.alias("_bad"))
    return {"store_products": products, "store_users": users, "store_orders": orders}


def judge(prep: Prepared, applied_batches: list[int]) -> DataFrame:
    """The candidate batches (batch_id) that are refused because a row they write breaks a constraint."""
    applied = _is_applied(applied_batches)
    changed = changed_rows(prep, applied_batches)
    bad = [rows.where(F.col("_bad")).select("batch_id") for rows in changed.values()]
    u_written = changed["store_users"].select("batch_id", "source_user_id", F.col("_v.email").alias("email"))

    # Email holders once batch b is applied: b's own rows, plus every other
    # key's latest applied version before b (or its stored row).
    own = prep.users.select("batch_id", F.col("source_user_id").alias("holder"),
                            F.col("email").alias("held"))
    hist = (prep.users.where(applied).select("batch_id", "source_user_id", "email")
            .unionByName(prep.stored_emails.select(
                F.lit(BEFORE_ALL).cast("bigint").alias("batch_id"), "source_user_id", "email")))
    nxt = Window.partitionBy("source_user_id").orderBy("batch_id")
    spans = hist.withColumn("_until", F.lead("batch_id").over(nxt)).select(
        F.col("source_user_id").alias("holder"), F.col("email").alias("held"),
        F.col("batch_id").alias("_from"), "_until")
    w = u_written.where(F.col("email").isNotNull()).alias("w")
    clash_own = w.join(own.alias("o"), (F.col("w.batch_id") == F.col("o.batch_id"))
                       & (F.col("w.email") == F.col("o.held"))
                       & (F.col("w.source_user_id") != F.col("o.holder")), "left_semi")
    older = w.join(spans.alias("s"), (F.col("w.email") == F.col("s.held"))
                   & (F.col("w.source_user_id") != F.col("s.holder"))
                   & (F.col("s._from") < F.col("w.batch_id"))
                   & (F.col("s._until").isNull() | (F.col("s._until") >= F.col("w.batch_id"))),
                   "inner").select("w.batch_id", "w.source_user_id", F.col("s.holder"))
    # A holder that writes its own row in batch b is judged by that row instead.
    older = older.join(own.select("batch_id", "holder"), ["batch_id", "holder"], "left_anti")
    u_clash = clash_own.select("batch_id").unionByName(older.select("batch_id"))

    return reduce(DataFrame.unionByName, [*bad, u_clash]).distinct()


def settle(star: Star, feeds: Feeds, candidates: list[int]) -> list[int]:
    """The batches a sequential loader applies, among ``candidates`` taken in batch_id order."""
    if not candidates:
        return []
    cand_pred = F.col("batch_id").isin(candidates)
    prep = refusal_inputs(star, feeds, cand_pred)
    applied = sorted(candidates)
    for _ in range(len(candidates) + 1):
        refused = {r.batch_id for r in judge(prep, applied).collect()}
        verdict = [b for b in sorted(candidates) if b not in refused]
        if verdict == applied:
            return applied
        applied = verdict
    return applied
