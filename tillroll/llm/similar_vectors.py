"""Find near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other,
and so do their projections.  Vectors are sorted by the grid cells, of that
width, of their leading principal dimensions and cut into blocks.  Two blocks
are joined only if the boxes around their projections come close enough, and
joining halves them again and again, skipping halves that are too far apart.

Equal vectors are one member throughout.  A joined pair of blocks reports how
many links each member has and one tie for each, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import staged, table
from tillroll.llm.components import connected_components

DIMENSIONS = 4
BLOCK = 512
LEAF = 64


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    scaled = vectors.astype(float)
    scaled = scaled / np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def principal_directions(members: DataFrame, length: int, sample: int = 5000) -> np.ndarray:
    """Leading principal directions of at most ``sample`` vectors; any orthogonal directions give right results."""
    rows = members.where(F.size("embedding") == length).orderBy(F.xxhash64("member"), "member").limit(sample).select("embedding").collect()
    units = unit(np.array([r[0] for r in rows]))
    _, directions = np.linalg.eigh(units.T @ units)  # from the least to the greatest spread
    return directions[:, ::-1][:, :DIMENSIONS]


def _halves(part: slice) -> list[slice]:
    """Two halves of a sequence interval, cut at a multiple of the leaf size."""
    leaves = -(-(part.stop - part.start) // LEAF)
    middle = part.start + leaves // 2 * LEAF
    return [slice(part.start, middle), slice(middle, part.stop)] if leaves > 1 else [part]


def linked_members(one: tuple, two: tuple, least: float, reach: float) -> np.ndarray:
    """Which members of two blocks have a cosine of at least ``least``; a block is (leading dimensions, unit vectors)."""
    linked = np.zeros((len(one[0]), len(two[0])), bool)

    def join(a: slice, b: slice) -> None:
        near, far = one[0][a], two[0][b]
        gap = np.maximum(np.maximum(near.min(axis=0) - far.max(axis=0), far.min(axis=0) - near.max(axis=0)), 0)
        if (gap * gap).sum() > reach * reach:
            return
        if max(a.stop - a.start, b.stop - b.start) > LEAF:
            for x in _halves(a):
                for y in _halves(b):
                    join(x, y)
        else:
            linked[a, b] = one[1][a] @ two[1][b].T >= least

    join(slice(0, len(one[0])), slice(0, len(two[0])))
    return linked


def _ties(linked: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of both blocks, the smallest id that the links of these blocks reach."""
    none = np.iinfo(np.int64).max
    while True:
        new_one = np.minimum(one, np.where(linked, two, none).min(axis=1))
        new_two = np.minimum(two, np.where(linked, new_one[:, None], none).min(axis=0))
        if (new_one == one).all() and (new_two == two).all():
            return one, two
        one, two = new_one, new_two


def _blocks(members: DataFrame, reach: float) -> DataFrame:
    """Members in grid order, cut into blocks with the box around their leading dimensions."""
    lengths = [r[0] for r in members.select(F.size("embedding")).distinct().collect()]  # as a rule, one
    directions = {length: principal_directions(members, length) for length in lengths}

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(3).to_pylist()
            sizes = np.array([len(v) for v in vectors], np.int64)
            units, leading = [np.empty(0)] * len(vectors), [np.empty(0)] * len(vectors)
            for length in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == length)
                scaled = unit(np.array([vectors[i] for i in at], float))
                for i, u, x in zip(at, scaled, scaled @ directions[length], strict=True):
                    units[i], leading[i] = u, x
            cells = [np.floor(x / reach).astype(np.int64).tolist() for x in leading]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes), pa.array(cells, pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in leading], pa.binary()), pa.array([u.tobytes() for u in units], pa.binary())],
                ["member", "copies", "label", "length", "cell", "leading", "unit"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, length = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            start = 0
            for stop in range(1, len(label) + 1):
                if stop < len(label) and stop - start < BLOCK and (label[stop], length[stop]) == (label[start], length[start]):
                    continue
                rows = batch.slice(start, stop - start)
                leading, units = (b"".join(rows.column(i).to_pylist()) for i in (5, 6))
                box = np.frombuffer(leading).reshape(stop - start, -1)
                first = [cell[0] for cell in rows.column(4).to_pylist()]
                yield pa.RecordBatch.from_pylist([{
                    "label": label[start], "length": length[start], "first": min(first), "last": max(first),
                    "low": box.min(axis=0).tolist(), "high": box.max(axis=0).tolist(), "leading": leading, "units": units,
                    "ids": rows.column(0).to_numpy().tobytes(), "copies": rows.column(1).to_numpy().tobytes()}], schema=_BLOCK)
                start = stop

    kind = dict(members.dtypes)["label"]
    order = ["label", "length", "cell", "member"]
    placed = members.select("member", "copies", "label", "embedding").mapInArrow(
        place, f"member bigint, copies bigint, label {kind}, length bigint, cell array<bigint>, leading binary, unit binary")
    columns = (f"label {kind}, length bigint, first bigint, last bigint, low array<double>, high array<double>, "
               "leading binary, units binary, ids binary, copies binary")
    _BLOCK = pa.schema([("label", {"int": pa.int32(), "bigint": pa.int64()}.get(kind, pa.string())),
                        *((n, pa.int64()) for n in ("length", "first", "last")),
                        *((n, pa.list_(pa.float64())) for n in ("low", "high")),
                        *((n, pa.binary()) for n in ("leading", "units", "ids", "copies"))])
    sorted_ = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(sorted_.mapInArrow(cut, columns).withColumn("block", F.monotonically_increasing_id()), "blocks")


def _close_pairs(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks of one label whose boxes are within reach, each block with itself included."""
    names = ["block", "low", "high"]
    one = blocks.select("label", "length", *(F.col(c).alias(f"{c}_1") for c in names),
                        F.explode(F.sequence("first", "last")).alias("cell"))
    two = blocks.select("label", "length", *(F.col(c).alias(f"{c}_2") for c in names),
                        F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell"))
    gap = F.zip_with(F.zip_with("low_1", "high_2", lambda a, b: a - b), F.zip_with("low_2", "high_1", lambda a, b: a - b),
                     lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x)
    return (one.join(two, ["label", "length", "cell"]).where("block_1 <= block_2").where(distance <= reach * reach)
            .select("block_1", "block_2").distinct())


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows are linked if their labels are equal and their cosine is at least
    ``cosine``.  ``n_links`` counts rows, equal vectors included.  A row without
    a label, or whose vector is null, empty, zero or not finite, has no link.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine
            & F.exists("embedding", lambda x: x != 0))
    key = F.when(good, F.xxhash64("label", "embedding"))
    rows = staged(vectors.select("vec_id", "label", "embedding", key.alias("same"), F.xxhash64(F.lit(1), "embedding").alias("more")), "vectors")
    classes = staged(rows.where("same is not null").groupBy("same", "more")
                     .agg(F.min("vec_id").alias("member"), F.count("*").alias("copies"), F.any_value("label").alias("label"),
                          F.any_value("embedding").alias("embedding")), "classes")
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    blocks = _blocks(classes, reach)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies = ([np.frombuffer(row[f"{name}_{i}"], np.int64) for i in (1, 2)] for name in ("ids", "copies"))
                one, two = ((np.frombuffer(row[f"leading_{i}"]).reshape(len(ids[i - 1]), -1),
                             np.frombuffer(row[f"units_{i}"]).reshape(len(ids[i - 1]), -1)) for i in (1, 2))
                linked = linked_members(one, two, cosine, reach)
                alone = row["block_1"] == row["block_2"]
                if alone:
                    np.fill_diagonal(linked, False)
                counts = [linked @ copies[1], linked.T @ copies[0] * (not alone)]
                ties = _ties(linked | np.eye(len(linked), dtype=bool) if alone else linked, *ids)
                member, links, tie = np.concatenate(ids), np.concatenate(counts), np.concatenate(ties)
                some = (links > 0) | (tie < member)
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (member, links, tie)], ["member", "links", "tie"])

    held = ("leading", "units", "ids", "copies")
    side = [blocks.select(*(F.col(c).alias(f"{c}_{i}") for c in ("block", *held))) for i in (1, 2)]
    pairs = _close_pairs(blocks, reach).join(side[0], "block_1").join(side[1], "block_2")
    found = staged(pairs.mapInArrow(link, "member bigint, links bigint, tie bigint"), "links")
    groups = connected_components(found.select(F.col("member").alias("a"), F.col("tie").alias("b")))
    known = (classes.select("same", "more", "member", "copies")
             .join(found.groupBy("member").agg(F.sum("links").alias("links")), "member", "left")
             .join(groups.withColumnRenamed("id", "member"), "member", "left")
             .select("same", "more", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "member").alias("component")))
    return (rows.select("vec_id", "same", "more").join(known, ["same", "more"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return similar_vectors(table(sf_dir, "embeddings", spark))
