"""Loads and deletions on a store that writes only the rows they alter, by order month."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.history import BEFORE_ALL
from tillroll.plans.load import LoadOutcome, load_batches, states_of
from tillroll.session import written
from tillroll.sources.monthly_store import MonthlyStore, NewVersion, part_of
from tillroll.sources.schemas import SCHEMAS, STORE_KEYS, STORE_TABLES
from tillroll.sources.tables import Feeds, Star


def load_by_month(spark: SparkSession, store: MonthlyStore, feeds: Feeds) -> LoadOutcome:
    """Apply every batch that breaks no constraint; each that alters a row makes one version."""
    star, marks = store.read(), store.marks()
    loaded = load_batches(spark, star, feeds, gated=False, marks=marks)
    if loaded.applied:
        publish_batches(store, marks, written_states(star, feeds, loaded))
    return loaded


def written_states(star: Star, feeds: Feeds, loaded: LoadOutcome) -> dict[str, DataFrame]:
    """Per stored table, the states that its rows passed through in a load, written once."""
    return {name: written(states_of(name, star, feeds, loaded), "states") for name in STORE_TABLES}


def _alterations(name: str, states: DataFrame) -> DataFrame:
    """What each batch alters in each part of a table: a row it adds or changes there, or one that left (``gone``).

    ``growth`` is the number of rows that the part gains by it.
    """
    now, then = part_of(name), part_of(name, F.col("before"))
    moved = F.col("before").isNotNull() & (now != then)

    def place(part: F.Column, gone: bool, growth: F.Column) -> F.Column:
        return F.struct(part.alias("part"), F.lit(gone).alias("gone"), growth.alias("growth"))
    here = place(now, False, F.when(F.col("before").isNull() | moved, 1).otherwise(0))
    places = F.when(moved, F.array(here, place(then, True, F.lit(-1)))).otherwise(F.array(here))
    return (states.where(F.col("batch_id") != BEFORE_ALL).withColumn("place", F.explode(places))
            .select(*SCHEMAS[name].fieldNames(), "batch_id", "place.*"))


def publish_batches(store: MonthlyStore, marks: dict[str, int], states: dict[str, DataFrame], batches: list[int] | None = None,
                    outputs: dict[str, DataFrame] | None = None) -> None:
    """Make one version for each of ``batches`` (default: those that altered a row) out of the row ``states`` of their load.

    All versions come from one pass; ``marks`` are the key high-water marks before the load.
    """
    altered, highest = defaultdict(dict), defaultdict(dict)
    alterations = {name: _alterations(name, rows) for name, rows in states.items()}
    for name, rows in alterations.items():
        for r in rows.groupBy("batch_id", "part").agg(F.sum("growth").alias("growth"), F.max(STORE_KEYS[name][0]).alias("mark")).collect():
            altered[r.batch_id][name, r.part] = r.growth
            highest[r.batch_id][name] = max(r.mark, highest[r.batch_id].get(name, 0))
    batches = sorted(altered if batches is None else batches)
    if not batches and not outputs:
        return
    new: dict[int, NewVersion] = {}
    for version, batch in enumerate(batches, store.next_version()):
        marks = {name: max(mark, highest[batch].get(name, 0)) for name, mark in marks.items()}
        new[version] = NewVersion(altered[batch], marks, batch)
    made_by = store.spark.createDataFrame([(made.batch_id, version) for version, made in new.items()], "batch_id bigint, since bigint")
    touched = {name for parts in altered.values() for name, _ in parts}
    store.publish({name: rows.join(F.broadcast(made_by), "batch_id") for name, rows in alterations.items() if name in touched}, new, outputs)


def delete_by_month(store: MonthlyStore, delete: Callable[[Star, DataFrame], tuple[DataFrame, Star]], requests: DataFrame) -> DataFrame:
    """Apply deletion ``requests`` to the newest version; one that removes a row makes a version.  Returns the outcome per request.

    ``delete`` only removes rows, so the altered parts are those that shrink.
    """
    newest = store.read()
    star = Star(*(written(rows, "newest") for rows in (newest.products, newest.users, newest.orders)))
    outcome, kept = delete(star, requests)
    outcome = written(outcome, "requests")
    version, removed, altered = store.next_version(), {}, {}
    for name in STORE_TABLES:
        if kept.table(name) is star.table(name):
            continue
        key = STORE_KEYS[name][0]
        rows = written(star.table(name).join(kept.table(name).select(key), key, "left_anti")
                       .withColumns({"part": part_of(name), "since": F.lit(version).cast("bigint"), "gone": F.lit(True)}), "removed")
        if sizes := {(name, r.part): -r["count"] for r in rows.groupBy("part").count().collect()}:
            removed[name], altered = rows, altered | sizes
    if altered:
        store.publish(removed, {version: NewVersion(altered, store.marks())})
    return outcome


def written_parts(spark: SparkSession, store: MonthlyStore) -> DataFrame:
    """What each version after the first altered: version, batch_id (null for a deletion), table_name, month and part_rows.

    ``month`` is null for users, products and orders without a date.
    """
    return (store.all_parts().where((F.col("held_by") == F.col("version")) & (F.col("version") > store.versions()[0]))
            .select("version", "batch_id", "table_name", F.col("part").try_cast("date").alias("month"), "part_rows"))
