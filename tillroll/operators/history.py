"""The states that stored rows pass through while batches are applied in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import written

BEFORE_ALL = -(2 ** 62)  # stands for the batch of rows stored before any batch


def held_keys(stored: DataFrame, sent: DataFrame, key: str) -> DataFrame:
    """The keys of ``stored`` rows that ``sent`` names too, written once.

    Only keys are shuffled to find them; if they are few, Spark broadcasts them and the stored rows stay where they are.
    """
    return written(stored.select(key).join(sent.select(key), key, "left_semi"), "held")


def row_states(stored: DataFrame, sent: DataFrame, new_keys: DataFrame, surrogate: str, key: str, values: list[str]) -> DataFrame:
    """Every state of the rows that batches wrote, without writes that altered nothing.

    ``sent`` holds the values that each batch wrote per ``key``; ``new_keys`` the
    ``surrogate`` keys of rows that were not ``stored`` before.  Columns: the
    row's, ``batch_id`` (``BEFORE_ALL`` for the stored state), ``before``, a
    struct of the values it replaced (null for a new row), and ``until``, the batch that
    replaced it (null for the last state).
    """
    touched = stored.join(held_keys(stored, sent, key), key, "left_semi").select(surrogate, key, *values)
    keys = touched.select(surrogate, key).unionByName(new_keys.select(surrogate, key))
    every = (touched.withColumn("batch_id", F.lit(BEFORE_ALL).cast("bigint"))
             .unionByName(sent.join(keys, key).select(surrogate, key, *values, "batch_id")))
    in_order = Window.partitionBy(surrogate).orderBy("batch_id")
    differs = reduce(lambda a, b: a | b, [~F.col(v).eqNullSafe(F.col("before")[v]) for v in values])
    return (every.withColumn("before", F.lag(F.struct(*values)).over(in_order))
            .where(F.col("before").isNull() | differs)
            .withColumn("until", F.lead("batch_id").over(in_order)))


def whole_history(stored: DataFrame, states: DataFrame, surrogate: str) -> DataFrame:
    """``states`` and the ``stored`` rows that no batch altered, each with the batches from and until which it holds."""
    columns = [c for c in states.columns if c != "before"]
    untouched = (stored.join(states.select(surrogate).distinct(), surrogate, "left_anti")
                 .withColumns({"batch_id": F.lit(BEFORE_ALL).cast("bigint"), "until": F.lit(None).cast("bigint")}))
    return states.select(*columns).unionByName(untouched.select(*columns))
