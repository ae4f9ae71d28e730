"""Loading batches into the stored star, with or without the quality gate.

Batches apply in batch_id order.  The gate verdicts of all batches come from
one set-based quality report; the constraint refusals from the fixpoint in
:mod:`tillroll.plans.refusals`; the accepted batches are then merged in one
pass and written as a new store version.  The result has one row per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.history import row_states
from tillroll.operators.merge import ORDER_VALUES, PRODUCT_VALUES, USER_VALUES, MergeResult, applied_records, batch_counts, merge_batches
from tillroll.operators.quality import EMPTY_BATCH_FAILS, batch_ids, batch_verdicts
from tillroll.plans.refusals import per_batch_newest, settle
from tillroll.sources.schemas import STORE_KEYS
from tillroll.sources.store import VersionedStore, store_marks
from tillroll.sources.tables import Feeds, Star

GATED_SCHEMA = ("batch_id bigint, passed_gate boolean, applied boolean, failed_checks array<string>, "
                "new_users bigint, new_products bigint, new_orders bigint, rejected_orders bigint")
DIRECT_COLUMNS = ["batch_id", "applied", "new_users", "new_products", "new_orders",
                  "rejected_orders"]
VALUES = {"store_products": PRODUCT_VALUES, "store_users": USER_VALUES, "store_orders": ORDER_VALUES}
COUNTS = ("new_users", "new_products", "new_orders", "rejected_orders")


@dataclass(frozen=True)
class LoadOutcome:
    """What a load did: per-batch rows, the merged star and the key marks."""

    batches: DataFrame
    star: Star
    marks: dict[str, int]
    applied: list[int]
    merge: MergeResult | None


def load_batches(spark: SparkSession, star: Star, feeds: Feeds, gated: bool = True,
                 marks: dict[str, int] | None = None, expected: DataFrame | None = None) -> LoadOutcome:
    """Apply every batch of ``feeds`` to ``star`` in batch_id order (nothing is written here).

    With ``gated`` a batch must first pass all eleven quality checks.  A batch
    that would write a row breaking a constraint is refused.  Refused batches
    change nothing and report zero counts.  Batches of ``expected`` (batch_id)
    that have no record in any feed are judged as empty ones.
    """
    if gated:
        verdicts = {r.batch_id: (bool(r.passed_gate), list(r.failed_checks))
                    for r in batch_verdicts(feeds).collect()}
    else:
        verdicts = {r.batch_id: (True, []) for r in batch_ids(feeds).collect()}
    if expected is not None:
        empty = (False, EMPTY_BATCH_FAILS) if gated else (True, [])
        verdicts |= {r.batch_id: empty for r in expected.select("batch_id").distinct().collect() if r.batch_id not in verdicts}
    all_ids = sorted(verdicts)
    candidates = [b for b in all_ids if verdicts[b][0]]
    applied = settle(star, feeds, candidates)
    marks = dict(marks) if marks else store_marks(star)
    result = merge_batches(star, feeds, F.col("batch_id").isin(applied) if applied else F.lit(False),
                           marks)
    counts = {r.batch_id: r for r in batch_counts(result).collect()}
    rows = []
    for b in all_ids:
        passed, failed = verdicts[b]
        done = b in applied
        c = counts.get(b)
        vals = [int(getattr(c, k)) if (done and c is not None) else 0 for k in COUNTS]
        rows.append((b, passed, done, failed, *vals))
    table = spark.createDataFrame(rows, GATED_SCHEMA)
    return LoadOutcome(table, result.star, marks, applied, result)


def states_of(name: str, star: Star, feeds: Feeds, loaded: LoadOutcome) -> DataFrame:
    """The states that rows of one stored table passed through while the batches of a load were applied to ``star``."""
    surrogate, key = STORE_KEYS[name]
    if name == "store_orders":
        sent, new_keys = loaded.merge.resolved.where("resolved"), loaded.merge.new_orders
    else:
        records = applied_records(feeds, F.col("batch_id").isin(loaded.applied))
        sent, new_keys = ((records.products, loaded.merge.new_products) if name == "store_products"
                          else (records.users, loaded.merge.new_users))
    return row_states(star.table(name), per_batch_newest(sent, key, VALUES[name]), new_keys, surrogate, key, VALUES[name])


def as_direct(batches: DataFrame) -> DataFrame:
    return batches.select(*DIRECT_COLUMNS)


def load_and_publish(spark: SparkSession, star: Star, feeds: Feeds, store: VersionedStore,
                     gated: bool = True, marks: dict[str, int] | None = None, expected: DataFrame | None = None,
                     side_outputs: dict[str, DataFrame] | None = None) -> LoadOutcome:
    """Load and write the result as a new completed store version.

    The merged tables, the per-batch results and the rejected order records
    are written first, with any other ``side_outputs``, and the completion
    marker last.
    """
    outcome = load_batches(spark, star, feeds, gated, marks, expected)
    rejected = (outcome.merge.resolved.where(~F.col("resolved")).dropDuplicates(["_seq"])
                .select("batch_id", "_seq", "source_order_id", "source_user_id",
                        "source_product_id"))
    store.write(outcome.star, outcome.marks,
                {"batch_results": outcome.batches, "rejected_orders": rejected, **(side_outputs or {})})
    published = store.read()
    return LoadOutcome(store.side_output("batch_results"), published, store.marks(),
                       outcome.applied, outcome.merge)
