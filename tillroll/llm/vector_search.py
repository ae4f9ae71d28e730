"""Exact top-k search by inner product with a vector-approximation file.

Each component of a vector is rounded to one of 256 cells.  A scan of the cells
alone bounds every score from both sides, and the k-th best lower bound tells
which vectors can still matter.  Those are read exactly, most promising first,
until no bound reaches the k-th score found.  Queries go in blocks of bounded
size, each against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged, table
from tillroll.session import new_work_folder

CELLS = 255


def whole_components(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``row``, ``vec_id`` and ``vector`` as whole numbers floor(scale * x); vectors with a bad component are left out."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where("embedding is not null and vec_id is not null").where(good)
            .select(F.monotonically_increasing_id().alias("row"), "vec_id",
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal length as matrices, with their places in the column."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


class _Bounds:
    """Score bounds of a block of queries against cells."""

    def __init__(self, low: int, width: float, rows: np.ndarray, ids: np.ndarray, queries: list[np.ndarray]):
        self.low, self.width = low, width
        lengths = np.array([len(q) for q in queries])
        self.groups = {int(n): (np.flatnonzero(lengths == n), np.stack([queries[i] for i in np.flatnonzero(lengths == n)]))
                       for n in np.unique(lengths)}
        self.rows, self.ids = rows, ids

    def of(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Queries of the cells' length, the middle of each score's range, and half its width."""
        if cells.shape[1] not in self.groups:
            return None
        which, queries = self.groups[cells.shape[1]]
        middle = queries.astype(float) @ (self.low + (cells + 0.5) * self.width).T
        slack = np.abs(queries).sum(axis=1) * (self.width / 2 + 1e-6) + 1
        return which, middle, slack + np.abs(middle).max(initial=0) * 1e-12


def top_k(vectors: DataFrame, queries: str, k: int = 10, block: int = 2048) -> DataFrame:
    """For each row that meets ``queries``, the ``k`` other rows with the highest inner products.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``.
    Vectors with null or non-finite components take no part, and only vectors
    of the same length are compared.  A query leaves out its own row, not
    another one that repeats it.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    exact = staged(whole_components(vectors), "vectors")
    low, high = exact.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    low, high = low or 0, high or 0
    width = max(1.0, (high - low + 1) / CELLS)
    cells = F.transform("vector", lambda x: F.least(F.lit(CELLS), F.floor((x - low) / width)).cast("short"))
    file = staged(exact.withColumn("cells", cells), "cells")
    asked = file.where(queries)
    blocks = asked.count() // block + 1
    folder = new_work_folder(spark, "nearest")
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).select("row", "vec_id", "vector").collect()
        if part or not number:
            bounds = _Bounds(low, width, np.array([r["row"] for r in part]), np.array([r["vec_id"] for r in part]),
                             [np.array(r["vector"], np.int64) for r in part])
            _search(file, bounds, k).write.parquet(f"{folder}/block={number}")
    return spark.read.parquet(folder).select("query_id", "rank", "vec_id", "score")


def _search(file: DataFrame, bounds: _Bounds, k: int) -> DataFrame:
    shared = file.sparkSession.sparkContext.broadcast(bounds)  # one block of queries

    def lower(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            for rows, cells in _matrices(batch.column(1)):
                if found := block.of(cells):
                    which, middle, slack = found
                    middle[block.rows[which][:, None] == batch.column(0).to_numpy()[rows]] = -np.inf
                    best = -np.sort(-middle, axis=1)[:, :k] - slack[:, None]
                    query, _ = np.nonzero(best > -np.inf)
                    yield pa.RecordBatch.from_arrays([pa.array(which[query]), pa.array(best[best > -np.inf])], ["query", "least"])

    by_query = Window.partitionBy("query")
    needed = (file.select("row", "cells").mapInArrow(lower, "query bigint, least double")
              .withColumn("n", F.row_number().over(by_query.orderBy(F.desc("least")))).where(F.col("n") == k).collect())
    enough = np.full(len(bounds.rows), -np.inf)
    for row in needed:
        enough[row["query"]] = row["least"]

    def exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            row, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for rows, cells in _matrices(batch.column(3)):
                found = block.of(cells)
                if not found:
                    continue
                vectors = next(m for r, m in _matrices(batch.column(2)) if m.shape[1] == cells.shape[1])
                which, middle, slack = found
                out = []
                for q, query in enumerate(which):
                    most = middle[q] + slack[q]
                    order = np.flatnonzero((most >= enough[query]) & (row[rows] != block.rows[query]))
                    order = order[np.argsort(-most[order])]
                    scores = np.zeros(0, np.int64)
                    for at in range(0, len(order), 4 * k):
                        if len(scores) >= k and np.partition(scores, -k)[-k] > most[order[at]]:
                            break  # no vector from here on can reach the k-th score
                        scores = np.append(scores, vectors[order[at:at + 4 * k]] @ block.groups[cells.shape[1]][1][q])
                    order = order[:len(scores)]
                    best = np.lexsort((ids[rows[order]], -scores))[:k]
                    out.append((np.full(len(best), query), ids[rows[order[best]]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)],
                                                 ["query", "vec_id", "score"])

    hits = file.select("row", "vec_id", "vector", "cells").mapInArrow(exact, "query bigint, vec_id bigint, score bigint")
    ranked = hits.withColumn("rank", F.row_number().over(by_query.orderBy(F.desc("score"), "vec_id"))).where(F.col("rank") <= k)
    names = file.sparkSession.createDataFrame(list(enumerate(bounds.ids.tolist())), "query bigint, query_id bigint")
    return ranked.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(table(sf_dir, "embeddings", spark), "vec_id % 100 = 0")
