"""Store-level plans: initialise, round-trip, replay, reset and resume."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.merge import ORDER_VALUES, PRODUCT_VALUES, USER_VALUES
from tillroll.operators.quality import batch_ids
from tillroll.plans.load import LoadOutcome, load_and_publish, load_batches
from tillroll.plans.refusals import changed_rows, judge, prepare, refusal_inputs
from tillroll.session import written
from tillroll.sources.schemas import SCHEMAS, STORE_KEYS, STORE_TABLES
from tillroll.sources.store import VersionedStore, store_marks
from tillroll.sources.tables import Feeds, Star, empty_star

_VALUES = {"store_products": PRODUCT_VALUES, "store_users": USER_VALUES,
           "store_orders": ORDER_VALUES}


def init_store(spark: SparkSession, store: VersionedStore, existing: dict[str, DataFrame],
               reset: bool = False) -> DataFrame:
    """Create missing stored tables empty with their declared schemas, keep existing ones,
    or empty all three together when ``reset``.  Returns table_name, row_count."""
    empty = empty_star(spark)
    if reset:
        star, marks = empty, {}
    else:
        current = store.read() if store.latest() is not None else None
        pick = lambda t: (current.table(t) if current is not None
                          else existing.get(t, empty.table(t)))
        star = Star(pick("store_products"), pick("store_users"), pick("store_orders"))
        marks = store.marks() if current is not None else store_marks(star)
    store.write(star, marks)
    published = store.read()
    rows = [(t, published.table(t).count()) for t in STORE_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def write_roundtrip(spark: SparkSession, star: Star, store: VersionedStore) -> DataFrame:
    """Write the star as a new version, read it back with declared schemas and compare.

    ``same_rows`` compares the two as multisets (``exceptAll`` both ways).
    """
    version = store.write(star, store_marks(star))
    back = store.read(version)
    rows = []
    for t in STORE_TABLES:
        a, b = star.table(t).select(*SCHEMAS[t].fieldNames()), back.table(t)
        same = a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        rows.append((t, a.count(), b.count(), same))
    return spark.createDataFrame(
        rows, "table_name string, rows_written bigint, rows_read bigint, same_rows boolean")


def compare_stars(before: Star, after: Star) -> DataFrame:
    """Per stored table: rows_before, rows_after, inserted (new keys) and changed rows."""
    frames = []
    for t in STORE_TABLES:
        sur, key = STORE_KEYS[t]
        cols = [sur] + _VALUES[t]
        b = before.table(t).select(key, F.struct(*cols).alias("_b"))
        a = after.table(t).select(key, F.struct(*cols).alias("_a"))
        j = a.join(b, key, "full_outer")
        differs = F.lit(False)
        for c in cols:
            differs = differs | ~F.col("_a")[c].eqNullSafe(F.col("_b")[c])
        frames.append(j.agg(
            F.lit(t).alias("table_name"),
            F.count("_b").cast("bigint").alias("rows_before"),
            F.count("_a").cast("bigint").alias("rows_after"),
            F.count_if(F.col("_b").isNull()).cast("bigint").alias("inserted"),
            F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull() & differs)
            .cast("bigint").alias("changed")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def replay_batch(spark: SparkSession, store: VersionedStore, feeds: Feeds, batch_id: int) -> DataFrame:
    """Apply one batch again to the newest store version, as gated loading applies it.

    Returns :func:`compare_stars` of the store before and after; a new
    version is written only when something changed.
    """
    before = store.read()
    one = Feeds(*(df.where(F.col("batch_id") == F.lit(batch_id))
                  for df in (feeds.products, feeds.users, feeds.orders)))
    outcome = load_batches(spark, before, one, gated=True, marks=store.marks())
    diff = compare_stars(before, outcome.star).collect()
    if any(r.inserted or r.changed for r in diff):
        store.write(outcome.star, outcome.marks)
    return spark.createDataFrame(diff, "table_name string, rows_before bigint, rows_after bigint, "
                                       "inserted bigint, changed bigint")


def replay_each_batch(spark: SparkSession, store: VersionedStore, feeds: Feeds, batches: list[int]) -> DataFrame:
    """What applying each of ``batches`` again, by itself, would change in the newest store version.

    No replay sees another: every batch is judged and compared as if it alone
    followed the stored version, all of them in one pass over the feeds.  One
    row per batch and table: batch_id, table_name, rows_before, rows_after,
    inserted, changed.  A replay that would break a constraint changes nothing.

    If any replay changes a row, the changed rows are written under ``replays``
    beside the store's versions, by table and batch; the store itself stays.
    """
    star = store.read()
    replayed = F.col("batch_id").isin(batches)
    refused = written(judge(refusal_inputs(star, feeds, replayed), []), "refused")
    rows = {name: written(changed.join(refused, "batch_id", "left_anti"), "replayed")
            for name, changed in changed_rows(prepare(star, feeds, replayed), []).items()}
    sizes = {name: star.table(name).count() for name in STORE_TABLES}
    every = spark.createDataFrame([(b, name, n) for b in batches for name, n in sizes.items()],
                                  "batch_id bigint, table_name string, rows_before bigint")
    counts = reduce(DataFrame.unionByName, (
        changed.groupBy("batch_id").agg(F.count_if("_inserted").alias("inserted"), F.count_if(~F.col("_inserted")).alias("changed"))
        .withColumn("table_name", F.lit(name)) for name, changed in rows.items()))
    for name, changed in rows.items():
        if not changed.isEmpty():
            (changed.select("batch_id", STORE_KEYS[name][1], "_v.*", F.col("_inserted").alias("inserted"))
             .write.partitionBy("batch_id").parquet(store.path_of("replays", name)))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return every.join(counts, ["batch_id", "table_name"], "left").select(
        "batch_id", "table_name", "rows_before", (F.col("rows_before") + count("inserted")).alias("rows_after"),
        count("inserted").alias("inserted"), count("changed").alias("changed"))


def reset_and_reload(spark: SparkSession, store: VersionedStore, feeds: Feeds) -> LoadOutcome:
    """Gated load of every batch into empty tables, published as a new version.

    Until its marker is written the previous version stays the one readers see.
    """
    return load_and_publish(spark, empty_star(spark), feeds, store, gated=True, marks={})


def resume_load(spark: SparkSession, store: VersionedStore, initial: Star, feeds: Feeds) -> DataFrame:
    """Finish a gated load into ``store`` that may have been stopped at any point.

    Each load publishes one version holding the merged tables and the results
    of its batches.  Batches that any completed version has results for are
    never applied again, so what was deleted since stays deleted; the others
    are loaded into the newest version with its key marks.  ``initial`` counts
    only while no version is complete.
    """
    wanted = {r.batch_id for r in batch_ids(feeds).collect()}
    results = [store.side_output("batch_results", v) for v in store.versions() if store.has_side_output("batch_results", v)]
    done = {r.batch_id for result in results for r in result.select("batch_id").collect()}
    if wanted - done or not results:
        left = Feeds(*(feed.where(~F.col("batch_id").isin(sorted(done))) if done else feed
                       for feed in (feeds.products, feeds.users, feeds.orders)))
        begun = store.latest() is not None
        star, marks = (store.read(), store.marks()) if begun else (initial, store_marks(initial))
        results.append(load_and_publish(spark, star, left, store, gated=True, marks=marks).batches)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.where(F.col("batch_id").isin(sorted(wanted)))
