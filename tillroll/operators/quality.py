"""The eleven batch quality checks, evaluated for every batch at once.

A batch is every batch_id found in any feed.  Records are grouped by batch and
source id, together with the orders that refer to that id; these groups tell
sizes, repeats, bad values and unknown references at once.  One row of facts per
batch remains, from which all checks are read.  Repeated rows count as separate
records, and a null source id is an ordinary value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import Feeds

# Check names in report order, with their fixed detail strings (the three
# count checks put the record count in front of their noun instead).
CHECK_ORDER = [
    "users_not_empty",
    "valid_batch_sizes",
    "products_not_empty",
    "orders_not_empty",
    "unique_user_ids",
    "unique_product_ids",
    "unique_order_ids",
    "valid_prices",
    "valid_quantities",
    "valid_user_refs",
    "valid_product_refs",
]

DETAILS = {
    "valid_batch_sizes": "users/orders counts are positive",
    "unique_user_ids": "source_user_id uniqueness",
    "unique_product_ids": "source_product_id uniqueness",
    "unique_order_ids": "source_order_id uniqueness",
    "valid_prices": "price >= 0",
    "valid_quantities": "quantity > 0",
    "valid_user_refs": "order users exist",
    "valid_product_refs": "order products exist",
}

# The checks that a batch without any record fails.
EMPTY_BATCH_FAILS = CHECK_ORDER[:4]


class QualityGateError(RuntimeError):
    """Raised when a batch fails one or more quality checks."""

    def __init__(self, batch_id: int, failed: list[str]):
        super().__init__(f"batch {batch_id} failed quality checks: {', '.join(failed)}")
        self.batch_id = batch_id
        self.failed = failed


def batch_ids(feeds: Feeds) -> DataFrame:
    """Every batch_id found in any feed."""
    return (feeds.products.select("batch_id")
            .unionByName(feeds.users.select("batch_id"))
            .unionByName(feeds.orders.select("batch_id"))
            .distinct())


def _kind_facts(kind: str, records: DataFrame, key: str, bad: Column, orders: DataFrame | None = None) -> DataFrame:
    """Per batch of one feed: how many records, bad values and repeated ids it has, and how many
    ids its ``orders`` refer to without a record."""
    rows = records.select("batch_id", F.col(key).alias("id"), F.lit(1).alias("n"), bad.cast("int").alias("bad"))
    if orders is not None:
        rows = rows.union(orders.select("batch_id", key, F.lit(0), F.lit(0)))
    by_id = rows.groupBy("batch_id", "id").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    return by_id.groupBy("batch_id").agg(
        F.lit(kind).alias("kind"), F.sum("n").alias("records"), F.sum("bad").alias("bad"),
        F.count_if(F.col("n") > 1).alias("repeated"), F.count_if(F.col("n") == 0).alias("unknown"))


def batch_facts(feeds: Feeds) -> DataFrame:
    """One row per batch: ``records``, ``bad``, ``repeated`` and ``unknown`` of users, products and
    orders, as ``users_records`` and so on."""
    price, quantity = F.col("price"), F.col("quantity")
    kinds = [
        _kind_facts("users", feeds.users, "source_user_id", F.lit(False), feeds.orders),
        _kind_facts("products", feeds.products, "source_product_id",
                    price.isNull() | F.isnan(price) | (price < 0), feeds.orders),
        _kind_facts("orders", feeds.orders, "source_order_id", quantity.isNull() | (quantity <= 0)),
    ]
    facts = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(fact))), F.lit(0)).alias(f"{kind}_{fact}")
             for kind in ("users", "products", "orders") for fact in ("records", "bad", "repeated", "unknown")]
    return reduce(DataFrame.unionByName, kinds).groupBy("batch_id").agg(*facts)


def _checks() -> dict[str, tuple[Column, Column]]:
    """Each check's condition and detail text, over a row of :func:`batch_facts`."""
    def some(kind: str) -> Column:
        return F.col(f"{kind}_records") > 0

    def none(fact: str) -> Column:
        return F.col(fact) == 0

    conditions = {
        "users_not_empty": some("users"),
        "valid_batch_sizes": some("users") & some("orders"),
        "products_not_empty": some("products"),
        "orders_not_empty": some("orders"),
        "unique_user_ids": none("users_repeated"),
        "unique_product_ids": none("products_repeated"),
        "unique_order_ids": none("orders_repeated"),
        "valid_prices": none("products_bad"),
        "valid_quantities": none("orders_bad"),
        "valid_user_refs": none("users_unknown"),
        "valid_product_refs": none("products_unknown"),
    }

    def detail(name: str) -> Column:
        kind = name.removesuffix("_not_empty")
        return F.lit(DETAILS[name]) if name in DETAILS else F.concat(F.col(f"{kind}_records").cast("string"), F.lit(f" {kind}"))

    return {name: (conditions[name], detail(name)) for name in CHECK_ORDER}


def _report(feeds: Feeds, names: list[str]) -> DataFrame:
    checks = _checks()
    args = [x for name in names for x in (F.lit(name), *checks[name])]
    return batch_facts(feeds).select("batch_id", F.stack(F.lit(len(names)), *args).alias("check_name", "ok", "detail"))


def check_not_empty(feeds: Feeds) -> DataFrame:
    return _report(feeds, CHECK_ORDER[:4])


def check_unique(feeds: Feeds) -> DataFrame:
    return _report(feeds, CHECK_ORDER[4:7])


def check_ranges(feeds: Feeds) -> DataFrame:
    return _report(feeds, CHECK_ORDER[7:9])


def check_references(feeds: Feeds) -> DataFrame:
    return _report(feeds, CHECK_ORDER[9:])


def quality_report(feeds: Feeds) -> DataFrame:
    """Eleven rows per batch: batch_id, ordinal, check_name, ok, status, detail, batch_passed."""
    checks = _checks()
    passed = reduce(Column.__and__, [ok for ok, _ in checks.values()])
    args = [x for i, (name, check) in enumerate(checks.items(), start=1) for x in (F.lit(i), F.lit(name), *check)]
    rows = batch_facts(feeds).select("batch_id", passed.alias("batch_passed"), F.stack(F.lit(len(checks)), *args)
                                     .alias("ordinal", "check_name", "ok", "detail"))
    return rows.select("batch_id", "ordinal", "check_name", "ok",
                       F.when(F.col("ok"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"), "detail",
                       "batch_passed")


def batch_verdicts(feeds: Feeds) -> DataFrame:
    """One row per batch: batch_id, passed_gate, failed_checks (names in check order)."""
    failed = F.array_compact(F.array(*(F.when(~ok, F.lit(name)) for name, (ok, _) in _checks().items())))
    return (batch_facts(feeds).select("batch_id", failed.alias("failed_checks"))
            .select("batch_id", (F.size("failed_checks") == 0).alias("passed_gate"), "failed_checks"))


def _one_batch(feeds: Feeds, batch_id: int) -> Feeds:
    pick = lambda df: df.where(F.col("batch_id") == F.lit(batch_id))
    return Feeds(pick(feeds.products), pick(feeds.users), pick(feeds.orders))


def quality_gate(feeds: Feeds, batch_id: int) -> DataFrame:
    """Gate one batch: raise :class:`QualityGateError` naming every failing check, else
    return its record counts per kind (batch_id, kind, records)."""
    one = _one_batch(feeds, batch_id)
    report = quality_report(one).orderBy("ordinal").collect()
    failed = [r.check_name for r in report if not r.ok]
    if failed or not report:
        raise QualityGateError(batch_id, failed or ["users_not_empty"])
    spark = feeds.orders.sparkSession
    counts = {r.check_name: r.detail for r in report}
    rows = [(batch_id, "products", int(counts["products_not_empty"].split()[0])),
            (batch_id, "users", int(counts["users_not_empty"].split()[0])),
            (batch_id, "orders", int(counts["orders_not_empty"].split()[0]))]
    return spark.createDataFrame(rows, "batch_id bigint, kind string, records bigint")


def gate_all(feeds: Feeds) -> DataFrame:
    """Record counts per kind for every batch that passes the gate (batch_id, kind, records).

    The set-based form of :func:`quality_gate` over all batches: failing
    batches produce no rows.
    """
    passed = batch_verdicts(feeds).where(F.col("passed_gate")).select("batch_id")
    kinds = [("products", feeds.products), ("users", feeds.users), ("orders", feeds.orders)]
    frames = [df.groupBy("batch_id").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
              .select("batch_id", F.lit(kind).alias("kind"), "records") for kind, df in kinds]
    return reduce(DataFrame.unionByName, frames).join(passed, "batch_id", "left_semi")


def email_conflicts(batch_users: DataFrame, store_users: DataFrame) -> DataFrame:
    """Batch user records whose email another user already holds, in the store or the same batch.

    Columns: batch_id, _seq, source_user_id, email, other_source_user_id, other_in.
    Emails compare as exact text; a user sharing an email with itself is no conflict.
    """
    rec = (batch_users.where(F.col("email").isNotNull() & F.col("source_user_id").isNotNull())
           .select("batch_id", "_seq", "source_user_id", "email"))
    store = store_users.where(F.col("email").isNotNull()).select(
        F.col("email"), F.col("source_user_id").alias("other_source_user_id"))
    in_store = (rec.join(store, "email")
                .where(F.col("source_user_id") != F.col("other_source_user_id"))
                .withColumn("other_in", F.lit("store")))
    mates = rec.select("batch_id", "email", F.col("source_user_id").alias("other_source_user_id"))
    in_batch = (rec.join(mates, ["batch_id", "email"])
                .where(F.col("source_user_id") != F.col("other_source_user_id"))
                .withColumn("other_in", F.lit("batch")))
    cols = ["batch_id", "_seq", "source_user_id", "email", "other_source_user_id", "other_in"]
    return in_store.select(*cols).unionByName(in_batch.select(*cols)).distinct()


def cross_scope_references(feeds: Feeds, store_users: DataFrame,
                           store_products: DataFrame) -> DataFrame:
    """Batch orders whose user or product is missing from their own batch, and whether the
    stored tables would resolve them (null never matches in the store)."""
    orders = (feeds.orders.dropDuplicates(["_seq"])
              .select("batch_id", "_seq", "source_order_id", "source_user_id", "source_product_id"))

    def flag(refs_key: str, batch_recs: DataFrame, stored: DataFrame, in_batch: str,
             in_store: str) -> DataFrame:
        refs = orders.select("batch_id", refs_key).distinct()
        own = (batch_recs.select(F.col("batch_id").alias("_b"), F.col(refs_key).alias("_k"))
               .distinct().withColumn(in_batch, F.lit(True)))
        cond = (refs["batch_id"] == own["_b"]) & refs[refs_key].eqNullSafe(own["_k"])
        with_own = refs.join(own, cond, "left").select("batch_id", refs_key, in_batch)
        store_keys = (stored.select(F.col(refs_key)).where(F.col(refs_key).isNotNull()).distinct()
                      .withColumn(in_store, F.lit(True)))
        return (with_own.join(store_keys, refs_key, "left")
                .select("batch_id", refs_key,
                        F.coalesce(F.col(in_batch), F.lit(False)).alias(in_batch),
                        F.coalesce(F.col(in_store), F.lit(False)).alias(in_store)))

    # Flags are computed on distinct (batch, reference) pairs and joined back
    # null-safely, so a buyer with many orders costs one lookup per batch.
    uf = flag("source_user_id", feeds.users, store_users, "user_in_batch", "user_in_store")
    pf = flag("source_product_id", feeds.products, store_products, "product_in_batch",
              "product_in_store")
    o = orders.alias("o")
    joined = (o.join(uf.alias("u"), (F.col("o.batch_id") == F.col("u.batch_id"))
                     & F.col("o.source_user_id").eqNullSafe(F.col("u.source_user_id")))
              .join(pf.alias("p"), (F.col("o.batch_id") == F.col("p.batch_id"))
                    & F.col("o.source_product_id").eqNullSafe(F.col("p.source_product_id"))))
    return (joined.where(~F.col("user_in_batch") | ~F.col("product_in_batch"))
            .select("o.batch_id", "o._seq", "o.source_order_id", "user_in_batch",
                    "product_in_batch", "user_in_store", "product_in_store"))
