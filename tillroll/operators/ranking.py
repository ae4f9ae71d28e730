"""Global numbering and ranking without funnelling all rows through one task.

A window with an ORDER BY and no PARTITION BY runs in a single task.  Here the
rows are range-partitioned on the sort key and sorted inside each partition, so
a row's number is its place there plus the count of rows in earlier partitions.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import written


def number_rows(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add column ``out`` with the numbers 1, 2, ... over ``order``, which must identify rows.

    The sorted rows are written once, so counts and places come from the same
    partitioning.
    """
    spark = df.sparkSession
    # The id holds the partition above its 33 lowest bits and the place in the partition in them.
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33)
    offsets, before = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    # One row per partition: the broadcast side is bounded by the partition count.
    earlier = F.broadcast(spark.createDataFrame(offsets, "_part bigint, _before bigint"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(earlier, part == F.col("_part"))
            .withColumn(out, place + F.col("_before") + 1).drop("_place", "_part", "_before"))


def rank_descending(df: DataFrame, value: str, row_id: str, out: str) -> DataFrame:
    """Add column ``out`` with the rank by ``value``, largest first and nulls last; ties share a rank.

    Rows are numbered with ``row_id`` as tie-breaker, so equal values spread over
    partitions; the first number of each value is the rank of all its rows.
    """
    numbered = number_rows(df, [F.col(value).desc_nulls_last(), F.col(row_id)], "_number")
    firsts = numbered.groupBy(F.col(value).alias("_value")).agg(F.min("_number").cast("int").alias(out))
    return (numbered.join(firsts, F.col(value).eqNullSafe(F.col("_value")))
            .drop("_number", "_value"))
