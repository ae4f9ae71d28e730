"""Deal documents into shards of near-equal size, keeping equal texts together.

Longest-processing-time scheduling: groups go, largest first, to the shard
with the least load so far.  Only groups that are large against a shard are
scheduled one by one, and there can be few of those; the rest are first
gathered into a fixed number of bundles by the hash of their text.  The heap
therefore sees a bounded list, whatever the number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import number_within, staged, table


def schedule(sizes: dict, shards: int) -> dict:
    """Shard of each key: largest size first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    dealt = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        dealt[key] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return dealt


def shard_documents(docs: DataFrame, shards: int = 16, bundles: int = 4096, fine: int = 1000) -> DataFrame:
    """Give each document a shard and a slot without gaps in it.

    A document's size is the bytes of its text plus 1.  Null and empty texts
    are one group.  A group larger than a shard's even share fills a shard
    alone as far as the others allow.  Groups of at least 1/``fine`` of an even
    share are scheduled alone: at most ``fine * shards`` of them exist.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"), F.xxhash64(F.lit(1), text).alias("_more"),
        F.monotonically_increasing_id().alias("_row")), "sizes")
    groups = rows.groupBy("_text", "_more").agg(F.sum("size").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") >= max(1, total / (shards * fine)))
    alone = {(r["_text"], r["_more"]): r["size"] for r in large.collect()}
    bundle = F.pmod("_text", F.lit(bundles)).cast("int")
    listed = F.broadcast(spark.createDataFrame([(*key, True) for key in alone], "_text bigint, _more bigint, _alone boolean"))
    rows = rows.join(listed, ["_text", "_more"], "left").withColumn("_bundle", bundle)
    shared = {(r["_bundle"],): r["size"] for r in
              rows.where("_alone is null").groupBy("_bundle").agg(F.sum("size").alias("size")).collect()}
    dealt = schedule(alone | shared, shards)
    by_text = spark.createDataFrame([(*k, s) for k, s in dealt.items() if len(k) == 2], "_text bigint, _more bigint, _own int")
    by_bundle = spark.createDataFrame([(*k, s) for k, s in dealt.items() if len(k) == 1], "_bundle int, _shared int")
    rows = (rows.join(F.broadcast(by_text), ["_text", "_more"], "left").join(F.broadcast(by_bundle), "_bundle", "left")
            .withColumn("shard", F.coalesce("_own", "_shared")))
    return (number_within(rows.drop("_alone", "_own", "_shared"), ["shard"], "_row", "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes."""
    return shard_documents(table(sf_dir, "documents", spark))
