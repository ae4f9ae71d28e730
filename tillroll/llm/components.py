"""Connected components of a graph of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links reach, for every id with a link.

    ``links`` has ``a`` and ``b``.  Each round ties larger neighbours to the
    smallest one and then smaller neighbours to each other's smallest, which
    shortens paths until every component is a star around its smallest id.
    Neighbours are never gathered in one row, so a centre may have any number.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.join(least, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("m"))
        smaller = tied.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(smaller.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
