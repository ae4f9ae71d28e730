"""Helpers shared by the corpus operators: staged tables, row numbers, and words of Arrow text columns.

Text is handled as one flat byte array per slice of a batch, so splitting and
hashing words costs a few vector operations per byte and memory stays bounded
by the slice, not by the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import new_work_folder

SLICE_BYTES = 1 << 20

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = b" \t\n\v\f\r"


def table(folder: str, name: str, spark: SparkSession) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither recompute it nor see it change."""
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def hash_bucket(column: Column, modulus: int) -> Column:
    """crc32 of the value written as text, modulo ``modulus``."""
    return F.crc32(column.cast("string").cast("binary")) % modulus


def number_within(df: DataFrame, keys: Sequence[str], row_id: str, out: str, rows_per_block: int = 50_000) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in column ``out``.

    ``df`` must be a staged table whose ``row_id`` is unique, so that both
    passes see the same rows.  Rows are numbered inside hash blocks of each
    key, and the block sizes give each block its first number; even a key with
    most of the rows is spread over many tasks.
    """
    blocks = max(1, df.count() // rows_per_block)
    blocked = df.withColumn("_block", F.pmod(F.xxhash64(row_id), F.lit(blocks)).cast("int"))
    sizes = blocked.groupBy(*keys, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(*keys, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(*keys, "_block").orderBy(row_id)
    return (blocked.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(firsts, [*keys, "_block"])
            .withColumn(out, (F.col("_first") + F.col("_inside")).cast("long"))
            .drop("_block", "_inside", "_first"))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    body = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of at most 4,096 rows that hold about ``limit`` bytes each, one row at least."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(rows, start + 4096, max(stop, start + 1))
        yield start, stop
        start = stop


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, bool)
_SOLID[list(SPACE_BYTES)] = False
_BYTE_KEYS = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_KEYS[list(SPACE_BYTES)] = 0
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> list[np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < size:
        size = max(size, SLICE_BYTES)
        _POWERS[:] = [np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _POWERS


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, hashes, and the first word of each text."""

    lowered: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray


def words(body: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts at ASCII white space, lower-case A-Z and hash each word to 64 bits."""
    lowered = _LOWER[body]
    solid = _SOLID[lowered]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = offsets[:-1][offsets[:-1] < len(body)]
    begins[edges] = solid[edges]
    inner = edges[edges > 0] - 1
    ends[inner] = solid[inner]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(starts):
        up, down = _powers(len(body))
        hashes = mix(np.add.reduceat(_BYTE_KEYS[lowered] * up[:len(body)], starts) * down[starts])
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(lowered, starts, stops, hashes, np.searchsorted(starts, offsets))


def text_words(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """The words of a text column, slice by slice, with the range of rows of each slice."""
    body, offsets = utf8(column)
    for start, stop in slices(offsets, limit):
        part = offsets[start:stop + 1]
        yield start, stop, words(body[part[0]:part[-1]], part - part[0])
