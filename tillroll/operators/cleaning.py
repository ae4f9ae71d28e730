"""Separate stored rows that keep every declared constraint from those that break one.

Users and products are judged first, then orders against what was kept of them.
Within a table, rows that are bad by themselves go first; only the others
compete for a value that may occur once.  So no row is lost to one that goes
anyway.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.constraints import TABLE_COLUMNS, UNIQUE_COLUMNS, WIDTHS
from tillroll.session import written
from tillroll.sources.schemas import STORE_KEYS
from tillroll.sources.tables import Star


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def _by_itself(name: str) -> list[Column]:
    """What a row breaks by its own values, nulls standing for the constraints not broken."""
    check = {"store_products": F.col("price") < 0, "store_orders": F.col("quantity") <= 0}.get(name, F.lit(False))
    return [F.when(_any([F.col(c).isNull() for c in TABLE_COLUMNS[name]]), F.lit("not_null")),
            F.when(check, F.lit("check")),
            F.when(_any([F.length(c) > most for c, most in WIDTHS.get(name, {}).items()]), F.lit("width"))]


def _without_repeats(judged: DataFrame, name: str) -> DataFrame:
    """Add 'unique' to ``broken`` of rows that repeat a value of an unbroken row with a smaller surrogate key.

    Values that repeat are found by a grouped minimum, so any number of rows
    may share one.  The surrogate key is what tells rows apart.
    """
    surrogate = STORE_KEYS[name][0]
    whole = F.size("broken") == 0
    later = []
    for i, column in enumerate(c for c in UNIQUE_COLUMNS[name] if c != surrogate):
        first = (judged.where(whole).groupBy(column).agg(F.min(surrogate).alias(f"_first_{i}"), F.count("*").alias("_n"))
                 .where("_n > 1").drop("_n"))
        later.append((first, column, F.col(surrogate) > F.col(f"_first_{i}")))
    out = judged
    for first, column, _ in later:
        out = out.join(first, column, "left")
    repeats = whole & F.coalesce(_any([F.coalesce(condition, F.lit(False)) for _, _, condition in later]), F.lit(False))
    return out.select(*TABLE_COLUMNS[name], F.when(repeats, F.array(F.lit("unique"))).otherwise(F.col("broken")).alias("broken"))


def judge_star(star: Star) -> dict[str, DataFrame]:
    """The three stored tables with ``broken``: the constraints each row breaks, in the order not_null, check, width, foreign_key, unique.

    An order needs its user and product among the rows that break nothing; a
    null key breaks only 'not_null'.
    """
    judged = {}
    for name in ("store_users", "store_products"):
        rows = star.table(name).select(*TABLE_COLUMNS[name], F.array_compact(F.array(*_by_itself(name))).alias("broken"))
        judged[name] = written(_without_repeats(written(rows, "checked"), name), "judged")
    orders = star.orders
    missing = []
    for name in ("store_users", "store_products"):
        key = STORE_KEYS[name][0]
        kept = judged[name].where(F.size("broken") == 0).select(key, F.lit(True).alias(f"_has_{key}"))
        orders = orders.join(kept, key, "left")
        missing.append(F.col(key).isNotNull() & F.col(f"_has_{key}").isNull())
    broken = F.array_compact(F.array(*_by_itself("store_orders"), F.when(_any(missing), F.lit("foreign_key"))))
    orders = written(orders.select(*TABLE_COLUMNS["store_orders"], broken.alias("broken")), "checked")
    judged["store_orders"] = written(_without_repeats(orders, "store_orders"), "judged")
    return judged


def split_star(star: Star) -> tuple[Star, dict[str, DataFrame]]:
    """The rows that break nothing, and per table the others in full with ``broken``."""
    judged = judge_star(star)
    kept = {name: rows.where(F.size("broken") == 0).drop("broken") for name, rows in judged.items()}
    return (Star(kept["store_products"], kept["store_users"], kept["store_orders"]),
            {name: rows.where(F.size("broken") > 0) for name, rows in judged.items()})
