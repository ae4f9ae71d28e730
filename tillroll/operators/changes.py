"""Change sets between two versions of the stored star, by which a second store follows the first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.history import held_keys
from tillroll.sources.schemas import SCHEMAS, STORE_KEYS, STORE_TABLES
from tillroll.sources.tables import Star


def change_set(before: Star, after: Star, touched: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Per stored table, the rows of ``after`` that ``before`` lacks or holds with other values.

    Rows match on their surrogate key.  Each comes whole, with ``change``
    ('inserted' or 'updated') and ``changed_columns``, the names of the columns
    that differ in the table's column order, empty for inserted rows.  Null
    equals null and text compares exactly.

    ``touched`` may name, per table, the merge keys that anything was sent for.
    Both versions are then reduced to these before they are compared, so the
    cost follows the size of the load, not that of the store.
    """
    out = {}
    for name in STORE_TABLES:
        surrogate, key = STORE_KEYS[name]
        columns = SCHEMAS[name].fieldNames()
        old, new = before.table(name), after.table(name)
        if touched is not None:
            old, new = old.join(held_keys(old, touched[name], key), key, "left_semi"), new.join(touched[name], key, "left_semi")
        old = old.select(F.col(surrogate).alias("_key"), F.struct(*columns).alias("_old"))
        both = new.join(old, new[surrogate] == old["_key"], "left")
        inserted = F.col("_key").isNull()
        differing = F.array_compact(F.array(*(F.when(~inserted & ~F.col(c).eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in columns)))
        out[name] = (both.select(*columns, F.when(inserted, "inserted").otherwise("updated").alias("change"),
                                 differing.alias("changed_columns"))
                     .where((F.col("change") == "inserted") | (F.size("changed_columns") > 0)))
    return out


def apply_changes(star: Star, changes: dict[str, DataFrame]) -> Star:
    """``star`` with the rows of a change set added, or put in the place of those with the same surrogate key."""
    def changed(name: str) -> DataFrame:
        columns = SCHEMAS[name].fieldNames()
        rows = changes[name].select(*columns)
        return star.table(name).select(*columns).join(rows, STORE_KEYS[name][0], "left_anti").select(*columns).unionByName(rows)

    return Star(changed("store_products"), changed("store_users"), changed("store_orders"))


def listed(changes: dict[str, DataFrame]) -> DataFrame:
    """One row per changed row of all tables: table_name, row_key, change, changed_columns."""
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("table_name"), F.col(STORE_KEYS[name][0]).alias("row_key"), "change", "changed_columns")
        for name, rows in changes.items()))


def rebuild_differences(now: Star, rebuilt: Star) -> dict[str, DataFrame]:
    """Per stored table, every row of either store with its ``fate``: 'lost', 'altered', 'same' or 'added'.

    Rows match on their source id, since a rebuilt store has surrogate keys of
    its own; these are not compared.  Null equals null.  A lost or altered row
    comes with the values that it has now.
    """
    surrogates = {surrogate for surrogate, _ in STORE_KEYS.values()}
    out = {}
    for name in STORE_TABLES:
        key = STORE_KEYS[name][1]
        columns = SCHEMAS[name].fieldNames()
        old, new = (star.table(name).select(F.col(key).alias("_key"), F.struct(*columns).alias(side))
                    for star, side in ((now, "_old"), (rebuilt, "_new")))
        same = reduce(Column.__and__, (F.col("_old")[c].eqNullSafe(F.col("_new")[c]) for c in columns if c not in surrogates))
        fate = (F.when(F.col("_new").isNull(), "lost").when(F.col("_old").isNull(), "added").when(same, "same").otherwise("altered"))
        out[name] = old.join(new, "_key", "full_outer").select(F.coalesce("_old", "_new").alias("row"), fate.alias("fate")).select("row.*", "fate")
    return out


def preview_counts(differences: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, rows_now, rows_reloaded, lost, altered, same, added."""
    def count(*fates: str) -> Column:
        return F.count_if(F.col("fate").isin(*fates)).cast("bigint")

    return reduce(DataFrame.unionByName, (
        rows.agg(F.lit(name).alias("table_name"), count("lost", "altered", "same").alias("rows_now"),
                 count("added", "altered", "same").alias("rows_reloaded"), *(count(f).alias(f) for f in ("lost", "altered", "same", "added")))
        for name, rows in differences.items()))
