"""Pack tokenised documents into fixed-length sequences by cutting-stock column generation.

A document longer than a sequence is cut into full sequences and a remainder.
How often each remainder length occurs is all that the plan needs: a linear
program chooses how often to use each pattern of lengths, and a knapsack over
its dual prices finds the patterns.  The histogram, the patterns and the plan
are bounded by the sequence length, whatever the corpus size; Spark ranks the
pieces of each length and looks up each one's place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import BytePairCodec, encode_documents, ranks_file
from tillroll.llm.common import number_within, staged, table

SEQUENCE_TOKENS = 1024
GRAIN = 8
PLACES = "_class int, first_rank bigint, end_rank bigint, times int, first_sequence bigint"


def _price(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits a sequence, by a knapsack over exact totals."""
    worth = np.full(capacity + 1, -np.inf)
    worth[0] = 0
    last = np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for total in range(int(sizes[0]), capacity + 1):
        k = fitting[total]
        options = worth[total - sizes[:k]] + values[:k]
        last[total] = best = options.argmax()
        worth[total] = options[best]
    total = int(worth.argmax())
    pattern, value = np.zeros(len(sizes)), float(worth[total])
    while total > 0:
        pattern[last[total]] += 1
        total -= int(sizes[last[total]])
    return value, pattern


def plan_patterns(histogram: dict[int, int], capacity: int, tolerance: float = 1e-3) -> list[tuple[dict[int, int], int]]:
    """Patterns of piece sizes, and how often to use each, that hold exactly the pieces of ``histogram``.

    Solves the linear program for the fewest sequences to within ``tolerance``
    of its bound, rounds the uses down, and packs what is left by best fit,
    longest first.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[s] for s in sizes.tolist()], float)
    patterns = np.eye(len(sizes))  # a column for each pattern in use
    inverse = np.eye(len(sizes))
    uses = demand * (1 + np.arange(len(sizes)) * 1e-9)  # tiny differences keep ties from stalling the search
    for _ in range(100 * capacity):
        value, pattern = _price(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + tolerance:  # no plan is shorter than this one divided by the value
            break
        change = inverse @ pattern
        steps = np.full(len(uses), np.inf)
        np.divide(uses, change, out=steps, where=change > 1e-9)
        leaving = int(steps.argmin())
        step = steps[leaving]
        uses = np.maximum(uses - step * change, 0)
        uses[leaving] = step
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        patterns[:, leaving] = pattern
    whole, left = [0] * len(sizes), demand.astype(np.int64)
    for j in np.argsort(-uses):  # never more than there are pieces, whatever the rounding errors
        own = patterns[:, j].astype(np.int64)
        held = own > 0
        whole[j] = int(min(np.floor(uses[j] + 1e-4), (left[held] // own[held]).min()))
        left = left - whole[j] * own
    plan = [({int(sizes[i]): int(patterns[i, j]) for i in np.flatnonzero(patterns[:, j])}, whole[j])
            for j in range(len(sizes)) if whole[j]]
    return plan + _best_fit({int(s): int(n) for s, n in zip(sizes, left, strict=True) if n}, capacity)


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    room: dict[int, list[Counter]] = {}
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            free = min((r for r, open_ in room.items() if r >= length and open_), default=capacity)
            held = room[free].pop() if room.get(free) else Counter()
            held[length] += 1
            room.setdefault(free - length, []).append(held)
    return [(dict(held), 1) for open_ in room.values() for held in open_]


def places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """Where the pieces of each size go: ranges of ranks and the sequence of the first."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for pattern, uses in plan:
        for size, times in pattern.items():
            first = ranks[size]
            ranks[size] += times * uses
            rows.append((size, first, ranks[size], times, sequence))
        sequence += uses
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a staged table of pieces.

    ``pieces`` has ``length`` (1 to ``capacity`` tokens) and a unique
    ``row_id``.  The plan counts lengths in steps of ``grain`` tokens, rounded
    up.  Sequence numbers have no gaps, nor have the tokens of a sequence; an
    empty table gives an empty result.
    """
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / grain).cast("int"))
    histogram = {r["_class"]: r["count"] for r in sized.groupBy("_class").count().collect()}  # bounded by the capacity
    plan = pieces.sparkSession.createDataFrame(places(plan_patterns(histogram, capacity // grain)), PLACES)
    ranked = number_within(sized, ["_class"], "row_id", "_rank")
    in_range = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    # The plan has a few rows for each class: bounded by the capacity.
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("_class", "_of")), (F.col("_class") == F.col("_of")) & in_range)
    before = Window.partitionBy("sequence_id").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("sequence_id", F.col("first_sequence") + F.floor(
                (F.col("_rank") - F.col("first_rank")) / F.col("times")))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select(*pieces.columns, "sequence_id", "offset"))


def document_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole documents, end each with ``end_id`` and cut them into pieces of ``capacity`` tokens.

    Returns ``id_col, start, length, ids_crc32, doc_tokens``.  A null or empty
    text is one piece that holds only the end.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(_: BytePairCodec, packed: bytes) -> tuple[int, list[int]]:
        packed += end
        return len(packed) // 4, [zlib.crc32(packed[i:i + 4 * capacity]) for i in range(0, len(packed), 4 * capacity)]

    counted = encode_documents(docs, ranks_path, cut, "doc_tokens bigint, crcs array<bigint>", id_col, text_col)
    start = F.col("at").cast("long") * capacity
    return (counted.select(id_col, "doc_tokens", F.posexplode("crcs").alias("at", "ids_crc32"))
            .select(id_col, start.alias("start"),
                    F.least(F.lit(capacity), F.col("doc_tokens") - start).cast("int").alias("length"),
                    "ids_crc32", "doc_tokens"))


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Documents that fit a sequence stay whole.  A sequence is to be padded to
    ``capacity`` unless its length is a power of two.
    """
    pieces = document_pieces(docs, ranks_path, capacity).withColumn("row_id", F.monotonically_increasing_id())
    packed = pack_pieces(staged(pieces, "pieces"), capacity)
    whole = ("start", "length", "doc_tokens", "ids_crc32", "sequence_id", "offset")
    return packed.select("doc_id", *(F.col(c).cast("long") for c in whole))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack_documents(table(sf_dir, "documents", spark), ranks_file(tokenizer_dir))
