"""Mine hard negatives: vectors of another label that are almost as close to an anchor as its positives.

An inverted multi-index holds all vectors.  Each half of a vector is assigned
to the nearest entry of a small codebook, and the two entries name its cell.
An anchor's score with any vector of a cell is at most the sum of two half
scores, each that of the codebook entry plus what its radius allows.  A heap
goes through the pairs of entries by this sum, so cells come from the most
promising one down without being scored first.

A search runs in two steps.  The first reads the leading cells of each
question.  The k-th score found there certifies all cells whose bound is lower;
the second step reads the others.  Results are exact, however loose the bounds.

Cells are stored in pieces of about 512 vectors, and questions in groups of 512.
Spark joins groups to the pieces they ask for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import staged
from tillroll.operators.ranking import number_rows

PIECE = 512  # vectors in a piece of a cell, and questions in a group
MOST_ENTRIES = 128  # of each codebook: the sizes of at most 16,384 cells are known to all tasks
SAMPLE = 8192  # vectors that the codebooks are fitted on
FIRST_ROWS = 2048  # the first step reads cells with at least so many vectors for each question


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``row, vec_id, label, vector`` with whole components floor(scale * x), without rows that take no part.

    Those are rows with a null id, label or vector and vectors with a null or
    non-finite component.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where("vec_id is not null and label is not null and embedding is not null").where(fine)
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                    F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def codebook(points: np.ndarray, entries: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means from evenly spread first choices."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    distinct = np.unique(points, axis=0).astype(float)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(entries, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_entry(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_entry(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


@dataclass
class MultiIndex:
    """Codebooks of both halves, the radius of each entry and the number of vectors in each cell."""

    books: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray
    width: int
    small: bool  # scores are exact in double precision

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = self.books[0].shape[1]
        return vectors[:, :middle], vectors[:, middle:]

    def cells(self, vector: np.ndarray, low: float, high: float) -> Iterator[tuple[int, float]]:
        """Cells that may hold scores from ``low`` to ``high``, with their upper bounds, best bound first."""
        middles, spreads = [], []
        for half, book, radius in zip(self.halves(vector[None]), self.books, self.radii, strict=True):
            middles.append(book @ half[0])
            spreads.append(np.linalg.norm(half[0].astype(float)) * radius)
        slack = 1 + 1e-9 * (np.abs(middles[0]).max() + np.abs(middles[1]).max() + spreads[0].max() + spreads[1].max())
        orders = [np.argsort(-(m + s), kind="stable") for m, s in zip(middles, spreads, strict=True)]
        tops = [(m + s)[o].tolist() for m, s, o in zip(middles, spreads, orders, strict=True)]
        least = [(m - s)[o].tolist() for m, s, o in zip(middles, spreads, orders, strict=True)]
        places = [order.tolist() for order in orders]
        wide, counts = len(self.books[1]), self.counts
        heap = [(-tops[0][0] - tops[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if slack - bound < low:
                return
            if j + 1 < len(tops[1]):
                heapq.heappush(heap, (-tops[0][i] - tops[1][j + 1], i, j + 1))
            if not j and i + 1 < len(tops[0]):
                heapq.heappush(heap, (-tops[0][i + 1] - tops[1][0], i + 1, 0))
            cell = places[0][i] * wide + places[1][j]
            if counts[cell] and least[0][i] + least[1][j] - slack <= high:
                yield cell, slack - bound

    def visits(self, vector: np.ndarray, low: int, high: int, enough: int | None) -> list[int]:
        """The cells that a question reads first; given the k-th score ``enough`` found there, those that it reads then."""
        first, rest, rows = [], [], 0
        for cell, bound in self.cells(vector, low, high):
            if rows < FIRST_ROWS:
                first.append(cell)
                rows += self.counts[cell]
                if enough is None and rows >= FIRST_ROWS:
                    break
            elif bound < enough:
                break  # certified: no cell from here on can change the result
            else:
                rest.append(cell)
        return first if enough is None else rest

    def scores(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        if self.small:
            return (one.astype(float) @ two.T.astype(float)).astype(np.int64)
        return one @ two.T


def build_index(rows: DataFrame) -> tuple[MultiIndex, DataFrame]:
    """The index of ``rows`` and its pieces: ``cell, piece`` and the vectors inside."""
    total, width, limit = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width, limit = max(width or 0, 2), limit or 0
    entries = int(np.clip(np.sqrt(total / PIECE), 1, MOST_ENTRIES))
    sample = rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    points = matrix(sample, width)
    books = codebook(points[:, :width // 2], entries), codebook(points[:, width // 2:], entries)
    wide = len(books[1])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(3), width)
            near, apart = [], []
            for half, book in zip((vectors[:, :width // 2], vectors[:, width // 2:]), books, strict=True):
                near.append(nearest_entry(half, book))
                apart.append(np.linalg.norm(half - book[near[-1]], axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near[0] * wide + near[1]), pa.array(apart[0]), pa.array(apart[1])],
                                             [*batch.schema.names, "cell", "apart_1", "apart_2"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.select("row", "vec_id", "label", "vector").dtypes)
    placed = staged(rows.select("row", "vec_id", "label", "vector").mapInArrow(
        place, f"{kinds}, cell bigint, apart_1 double, apart_2 double"), "cells")
    # One row for each cell, whose number is bounded.
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart_1").alias("r1"), F.max("apart_2").alias("r2")).toPandas()
    radii = np.zeros(len(books[0])), np.zeros(wide)
    np.maximum.at(radii[0], sizes["cell"] // wide, sizes["r1"])
    np.maximum.at(radii[1], sizes["cell"] % wide, sizes["r2"])
    counts = np.zeros(len(books[0]) * wide, np.int64)
    counts[sizes["cell"]] = sizes["n"]
    index = MultiIndex(books, tuple(r * (1 + 1e-9) for r in radii), counts, width, limit * limit * width < 1 << 52)
    pieces = rows.sparkSession.createDataFrame(
        [(cell, int(n // PIECE + 1)) for cell, n in enumerate(counts.tolist()) if n], "cell bigint, pieces int")
    packed = (placed.join(F.broadcast(pieces), "cell").withColumn("piece", F.pmod(F.xxhash64("row"), F.col("pieces")).cast("int"))
              .groupBy("cell", "piece").agg(F.sort_array(F.collect_list(F.struct("vec_id", "row", "label", "vector"))).alias("held"))
              .select("cell", "piece", *(F.col(f"held.{c}").alias(f"of_{c}") for c in ("vec_id", "row", "label")),
                      F.flatten(F.transform("held.vector", lambda v: F.slice(F.concat(v, F.array_repeat(F.lit(0).cast("long"), width)), 1, width)))
                      .alias("of_vector")))
    return index, staged(packed, "pieces")


_HITS = "question bigint, vec_id bigint, score bigint"


def search(index: MultiIndex, pieces: DataFrame, questions: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``question, vec_id, score``: for each question the ``k`` best vectors whose score is from ``low`` to ``high``.

    ``questions`` has ``question`` (unique), ``row``, ``label`` and ``vector`` of
    its anchor, ``low`` and ``high``.  Ties go to the smaller ``vec_id``.  The
    anchor's own row is left out; ``same_label`` tells which others count.
    """
    shared = pieces.sparkSession.sparkContext.broadcast(index)  # bounded by the size of the codebooks
    best = Window.partitionBy("question").orderBy(F.desc("score"), "vec_id")

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for group in batch.to_pylist():
                wanted: dict[int, list[int]] = {}
                vectors = np.array(group["vector"], np.int64).reshape(-1, index.width)
                for i, question in enumerate(zip(vectors, group["low"], group["high"], group["enough"], strict=True)):
                    for cell in index.visits(*question):
                        wanted.setdefault(cell, []).append(i)
                rows = [(group["part"], cell, piece, who) for cell, who in wanted.items() for piece in range(index.counts[cell] // PIECE + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32())))],
                    ["part", "cell", "piece", "who"])

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for at in range(len(batch)):
                row = {name: column[at].values.to_numpy() for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                who = row["who"]
                question, own, label, low, high = (row[c][who] for c in ("question", "row", "label", "low", "high"))
                anchors, which = np.unique(own, return_index=True)
                vectors = row["vector"].reshape(-1, index.width)[who][which]
                scores = index.scores(vectors, row["of_vector"].reshape(-1, index.width))[np.searchsorted(anchors, own)]
                counts = ((row["of_label"] == label[:, None]) == same_label) & (row["of_row"] != own[:, None])
                none = np.iinfo(np.int64).min
                scores = np.where(counts & (scores >= low[:, None]) & (scores <= high[:, None]), scores, none)
                for _ in range(min(k, scores.shape[1])):
                    top = scores.argmax(axis=1)  # the first of equals, which has the smallest id
                    value = scores[np.arange(len(top)), top]
                    some = np.flatnonzero(value > none)
                    if not len(some):
                        break
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (question[some], row["of_vec_id"][top[some]], value[some])],
                                                     ["question", "vec_id", "score"])
                    scores[some, top[some]] = none

    def hits(asked: DataFrame) -> DataFrame:
        columns = ["question", "row", "label", "low", "high", "enough"]
        padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), index.width)), 1, index.width)
        # Neighbours in this order ask for much the same cells.
        numbered = number_rows(asked.withColumn("vector", padded), [F.col("vector"), F.col("question")], "number")
        groups = staged(numbered.groupBy(F.floor(F.col("number") / PIECE).alias("part"))
                        .agg(F.collect_list(F.struct(*columns, "vector")).alias("held"))
                        .select("part", *(F.col(f"held.{c}").alias(c) for c in columns), F.flatten("held.vector").alias("vector")), "questions")
        wanted = groups.mapInArrow(ask, "part bigint, cell bigint, piece int, who array<int>")
        met = (wanted.join(pieces, ["cell", "piece"]).join(groups.drop("enough"), "part")
               .select("who", *columns[:-1], "vector", "of_vec_id", "of_row", "of_label", "of_vector"))
        found = met.mapInArrow(answer, _HITS)
        return staged(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k), "hits")

    first = hits(questions.withColumn("enough", F.lit(None).cast("long")))
    certain = first.where(F.col("place") == k).select("question", F.col("score").alias("known"))
    rest = hits(questions.join(certain, "question", "left").withColumn("enough", F.coalesce("known", "low"))
                .withColumn("low", F.col("enough")).drop("known"))
    return first.union(rest).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, a whole number;
    rows that meet ``anchors`` are anchors.  A score is the inner product of
    components floor(``scale`` * x) and must fit 64 bits.  The positives of an
    anchor are the ``positives`` best rows of its label.  For each, the
    ``negatives`` best rows of other labels are returned whose score is from
    ``least`` to ``most`` hundredths of the positive's; a negative score allows
    none.  Ties go to the smaller ``vec_id``.

    Rows with a null id or label and vectors that are null or not finite take no
    part.  Shorter vectors count as if they ended in zeros.  A repeated row is
    a row of its own.
    """
    rows = staged(whole_vectors(vectors, scale), "vectors")
    index, pieces = build_index(rows)
    asked = staged(rows.where(anchors), "anchors")
    widest = F.lit((1 << 63) - 1)
    near = search(index, pieces, asked.select(F.col("row").alias("question"), "row", "label", "vector", (-widest).alias("low"),
                                              widest.alias("high")), True, positives)
    score = F.col("positive_score")
    windows = staged(near.select(F.monotonically_increasing_id().alias("question"), F.col("question").alias("row"),
                                 F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).where(score >= 0)
                     .withColumn("low", F.expr(f"({least} * positive_score + 99) div 100"))
                     .withColumn("high", F.expr(f"{most} * positive_score div 100")).join(asked, "row"), "windows")
    found = search(index, pieces, windows.select("question", "row", "label", "vector", "low", "high"), False, negatives)
    best = Window.partitionBy("question").orderBy(F.desc("score"), F.col("negative_id"))
    return (found.withColumnRenamed("vec_id", "negative_id").withColumn("rank", F.row_number().over(best))
            .join(windows.select("question", F.col("vec_id").alias("anchor_id"), "positive_id", "positive_score"), "question")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))
