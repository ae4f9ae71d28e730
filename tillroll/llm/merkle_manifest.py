"""A Merkle manifest of a table of documents: one root digest, and a proof for every row.

The rows of each language are numbered and cut into blocks of 1,024.  The
number of a row inside its block has two digits of five bits.  Rows are nested
into one struct for each value of the leading digit, and those into one for
the block; each struct keeps the digests of the five levels of pairs that it
joins.  Both steps read the same partitioning.  One transform of a block's
struct lists the siblings of each of its rows, and an explode gives them out
again, so digests of rows are never joined.

The digests of blocks are rolled up in the same way until one is left for each
language, and those of the languages to the root.  Only there are siblings
joined to what lies below: one row for each block of 1,024.

A proof is a list of steps.  Each has the text to put before and after the
digest so far; the digest of the whole is that of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged
from tillroll.operators.ranking import number_rows

BITS = 5  # levels of pairs that one digit stands for
WIDTH = 1 << BITS
BLOCK = WIDTH * WIDTH

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEP = "struct<before: string, after: string>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value by its length in UTF-8 bytes, a colon and its text; null is a dash."""
    texts = (value.cast("string") for value in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _pairs(digests: Column) -> Column:
    """The level above: the digest of every two consecutive digests, or of a last single one."""
    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(digests) / 2).cast("int") - 1),
                       lambda i: F.sha2(F.concat(F.get(digests, 2 * i), F.coalesce(F.get(digests, 2 * i + 1), F.lit(""))), 256))


def _levels(digests: Column, height: Column) -> Column:
    """``digests`` and the ``height`` levels above them."""
    return F.aggregate(F.filter(F.sequence(F.lit(0), F.lit(BITS)), lambda level: level < height), F.array(digests),
                       lambda levels, _: F.concat(levels, F.array(_pairs(F.element_at(levels, -1)))))


def _steps(levels: Column, place: Column) -> Column:
    """The siblings that the digest at ``place`` of the lowest level meets on its way to the top one."""
    def step(digests: Column, level: Column) -> Column:
        # F.shiftright takes no column as its second argument.
        at = F.floor(place / F.pow(F.lit(2.0), level)).cast("int")
        sibling = F.coalesce(F.get(digests, at.bitwiseXOR(F.lit(1))), F.lit(""))
        return F.struct(F.when(at % 2 == 1, sibling).otherwise("").alias("before"),
                        F.when(at % 2 == 0, sibling).otherwise("").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def nest(nodes: DataFrame) -> DataFrame:
    """One row for each block of ``nodes``: ``tree, block, size, runs, levels, digest``, with all its nodes inside ``runs``.

    ``nodes`` has ``tree``, ``place`` (from 0 without gaps), ``size`` (nodes of
    the tree), ``digest`` and ``carried``, which is passed on.
    """
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)  # levels above the nodes
    low, high = (F.greatest(F.lit(0), F.least(F.lit(BITS), height - done)) for done in (0, BITS))
    block, digit = F.floor(F.col("place") / BLOCK), F.floor(F.col("place") % BLOCK / WIDTH)
    rows = nodes.select("tree", block.alias("block"), digit.alias("digit"), "size",
                        F.struct("place", "digest", "carried").alias("row")).repartition("tree", "block")
    # Both groupings find all their rows in one partition; a digit has at most 32 values.
    runs = (rows.groupBy("tree", "block", "size", "digit").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .withColumn("levels", _levels(F.col("rows.digest"), low)))
    run = F.struct("digit", F.get(F.element_at("levels", -1), 0).alias("digest"), "levels", "rows")
    blocks = (runs.groupBy("tree", "block", "size").agg(F.sort_array(F.collect_list(run)).alias("runs"))
              .withColumn("levels", _levels(F.col("runs.digest"), high))
              .withColumn("digest", F.get(F.element_at("levels", -1), 0)))
    return staged(blocks, "blocks")


def ways_up(blocks: DataFrame) -> DataFrame:
    """``tree, block, above, top``: the steps from each block's digest to that of its tree."""
    if blocks.where("block > 0").isEmpty():
        return blocks.select("tree", "block", F.array().cast(f"array<{_STEP}>").alias("above"), F.col("digest").alias("top"))
    upper = nest(blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
                               F.lit(None).cast("string").alias("carried")))
    return unnest(upper, ways_up(upper)).select("tree", F.col("place").alias("block"), F.col("steps").alias("above"), "top")


def unnest(blocks: DataFrame, ways: DataFrame) -> DataFrame:
    """The nodes inside ``blocks`` with all steps to the top: ``tree, place, digest, carried, steps`` and other columns of ``ways``."""
    each = F.flatten(F.transform("runs", lambda run, i: F.transform(run["rows"], lambda row, j: F.struct(
        row["place"].alias("place"), row["digest"].alias("digest"), row["carried"].alias("carried"),
        F.concat(_steps(run["levels"], j), _steps(F.col("levels"), i), F.col("above")).alias("steps")))))
    others = [c for c in ways.columns if c not in ("tree", "block", "above")]
    return (blocks.select("tree", "block", "runs", "levels").join(ways, ["tree", "block"])
            .select("tree", *others, F.explode(each).alias("node")).select("tree", *others, "node.*"))


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest and the steps of its proof lead to."""
    return F.aggregate(steps, digest, lambda so_far, step: F.sha2(F.concat(step["before"], so_far, step["after"]), 256))


def manifest(leaves: DataFrame) -> DataFrame:
    """``carried, leaf, subroot, root, steps`` for every row of ``leaves``.

    ``leaves`` has ``part``, ``id``, ``leaf`` and ``carried``.  The rows of each
    part are ordered by ``id``, nulls first and equal ids by digest, and the
    parts by value, null first.  ``steps`` is the proof from leaf to root.
    """
    order = [F.asc_nulls_first(c) for c in ("part", "id", "leaf", "carried")]
    rows = number_rows(leaves, order, "number")
    # A part is known by the number of its first row, which is never null.
    parts = rows.groupBy("part").agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    blocks = nest(rows.join(parts, rows["part"].eqNullSafe(parts["part"])).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "size", F.col("leaf").alias("digest"), "carried"))
    ways = ways_up(blocks)
    subroots = number_rows(ways.where("block = 0").select("tree", "top"), [F.col("tree")], "number")
    tops = nest(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"),
                                F.lit(subroots.count()).alias("size"), F.col("top").alias("digest"), F.col("tree").alias("carried")))
    root = unnest(tops, ways_up(tops)).select(F.col("carried").alias("tree"), F.col("steps").alias("last"), F.col("top").alias("root"))
    ways = ways.join(root, "tree").select("tree", "block", F.concat("above", "last").alias("above"), F.col("top").alias("subroot"), "root")
    return unnest(blocks, ways).select("carried", F.col("digest").alias("leaf"), "subroot", "root", "steps")


def document_proofs(docs: DataFrame, later: dict[str, str] | None = None) -> DataFrame:
    """Digest and proof of every row of ``docs``, and whether the row still belongs to the manifest.

    A leaf covers ``doc_id, source, lang, n_chars`` and ``text``; nulls have a
    mark of their own, and repeated rows are leaves of their own.  ``later``
    names, for columns that may have changed since the manifest was made, the
    column with today's value.  ``folded_root`` follows the proof from today's
    row, and ``verified`` tells whether it leads to the root.
    """
    leaf = leaf_digest(*(F.col(c) for c in LEAF_COLUMNS))
    now = leaf_digest(*(F.col((later or {}).get(c, c)) for c in LEAF_COLUMNS)) if later else F.lit(None).cast("string")
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
                         F.struct("doc_id", now.alias("now")).alias("carried"))
    proved = manifest(leaves).withColumn("folded_root", fold(F.coalesce("carried.now", "leaf"), F.col("steps")))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    return proved.select("carried.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
