"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Each piece of text keeps a segment tree over its byte positions.  A leaf holds
the rank of the pair that starts there, an inner node the smallest rank below
it, leftmost first.  The root names the next merge; a merge changes three
leaves, each a walk to the root, so a piece of n bytes takes O(n log n) steps.
The trees of many pieces are rows of one array and merge in step.

Most words repeat, so each task remembers the ids of the words it has met, in
a memory of bounded size, until it ends; forgetting a word costs time only.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import table

# The split pattern of the vocabulary: contractions, words, numbers, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

_NONE = np.int64(1) << np.int64(62)


class BytePairCodec:
    """Encoder and decoder for a file of token ranks, one ``base64-token rank`` pair per line."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, remember: int = 64 << 20):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], np.int64)
        # Ranks of all pairs of single bytes, where every piece starts; row and column 256 stand for "no neighbour".
        self._byte_pairs = np.full((257, 257), _NONE)
        left, right = np.divmod(np.arange(1 << 16), 256)
        self._byte_pairs[:256, :256] = self._ranks(self._byte_ids[left], self._byte_ids[right]).reshape(256, 256)
        self._split = regex.compile(pattern)
        self._remember = remember
        self.forget()

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def forget(self) -> None:
        """Drop all remembered words."""
        self._after_space: dict[str, bytes] = {}
        self._held = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours; no neighbour or no such token gives the largest value."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where((right >= 0) & (left >= 0) & (self._pairs[at] == keys), self._merged[at], _NONE)

    def _merge(self, pieces: Sequence[bytes], leaves: int) -> list[bytes]:
        """Ids of pieces of at most ``leaves`` bytes, packed as little-endian unsigned 32-bit integers."""
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        inside = np.arange(leaves) < lengths[:, None]
        body = np.full((count, leaves + 1), 256, np.int64)  # the last column stands for "no neighbour"
        body[:, :-1][inside] = np.frombuffer(b"".join(pieces), np.uint8)
        ids = np.append(self._byte_ids, -1)[body]
        after = np.tile(np.arange(1, leaves + 2), (count, 1))
        after[np.arange(count), lengths - 1] = leaves
        before = np.tile(np.arange(-1, leaves), (count, 1))
        tree = np.full((count, 2 * leaves), _NONE, np.int64)
        ranks = self._byte_pairs[body[:, :-1], body[:, 1:]]
        places = np.arange(leaves)
        tree[:, leaves:] = np.where(ranks < _NONE, ranks * leaves + places, _NONE)
        node = leaves
        while node > 1:
            half = node // 2
            tree[:, half:node] = np.minimum(tree[:, node:2 * node:2], tree[:, node + 1:2 * node:2])
            node = half

        # The trees and lists as flat arrays: one index names the piece and the place.
        flat_tree, flat_ids, flat_after, flat_before = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()
        levels = leaves.bit_length() - 1

        def ranked(list_row: np.ndarray, where: np.ndarray, following: np.ndarray) -> np.ndarray:
            found = self._ranks(flat_ids.take(list_row + where), flat_ids.take(list_row + following))
            return np.where(found < _NONE, found * leaves + where, _NONE)

        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            tree_row, list_row = rows * (2 * leaves), rows * (leaves + 1)
            best = flat_tree.take(tree_row + 1)
            rank, where = best >> levels, best & (leaves - 1)
            gone = flat_after.take(list_row + where)
            following = flat_after.take(list_row + gone)
            ahead = flat_before.take(list_row + where)
            flat_ids[list_row + where], flat_ids[list_row + gone] = rank, -1
            flat_after[list_row + where], flat_before[list_row + following] = following, where
            flat_tree[tree_row + leaves + gone] = _NONE
            flat_tree[tree_row + leaves + where] = ranked(list_row, where, following)
            some = np.flatnonzero(ahead >= 0)
            ahead = ahead[some]
            flat_tree[tree_row[some] + leaves + ahead] = ranked(list_row[some], ahead, where[some])
            tree_row, node = np.concatenate([tree_row, tree_row, tree_row[some]]), np.concatenate([gone, where, ahead]) + leaves
            for _ in range(levels):
                node = node >> 1
                child = tree_row + 2 * node
                flat_tree[tree_row + node] = np.minimum(flat_tree.take(child), flat_tree.take(child + 1))
            rows = rows[flat_tree.take(rows * (2 * leaves) + 1) < _NONE]
        live = ids[:, :-1] >= 0
        packed, ends = ids[:, :-1][live].astype("<u4").tobytes(), np.cumsum(live.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode_pieces(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Packed ids of pieces that no merge crosses; pieces of like length share the work."""
        out: list[bytes] = [b""] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece:
                groups.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for leaves, members in groups.items():
            step = max(1, (1 << 16) // leaves)
            for a in range(0, len(members), step):
                part = members[a:a + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], leaves), strict=True):
                    out[i] = ids
        return out

    def _encode_parts(self, parts: Sequence[str]) -> list[bytes]:
        """Packed ids of texts, each split by the pattern."""
        found = [self._split.findall(part) for part in parts]
        distinct = list({piece for pieces in found for piece in pieces})
        ids = dict(zip(distinct, self.encode_pieces([p.encode() for p in distinct]), strict=True))
        return [b"".join([ids[piece] for piece in pieces]) for pieces in found]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers.

        No match of the pattern goes on from a mark into white space, so a
        text may be cut before each space that follows a mark.  The part after
        a cut is looked up among the remembered ones.
        """
        cut = [_parts(text) for text in texts]
        known = self._after_space
        missing = list({word for words in cut for word in words[1:]} - known.keys())
        if self._held > self._remember:
            self.forget()
            known = self._after_space
            missing = list({word for words in cut for word in words[1:]})
        known.update(zip(missing, self._encode_parts([" " + word for word in missing]), strict=True))
        heads = self._encode_parts([words[0] for words in cut])
        out = [head + b"".join([known[word] for word in words[1:]])
               for head, words in zip(heads, cut, strict=True)]
        for word in [word for word in missing if len(word) > 64]:
            del known[word]
        self._held += 256 * len(missing)  # about what a word of usual length takes with its ids
        return out

    def decode(self, packed: bytes) -> bytes:
        """Bytes of the tokens with these packed ids."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(packed, "<u4").tolist()])


_RUN = re.compile(r"\s ")


def _parts(text: str) -> list[str]:
    """Cut before each space that follows a mark; the spaces at the cuts are left out."""
    words = text.split(" ")
    if _RUN.search(text) is None and words[0]:
        return words
    joined = [words[0]]
    for word in words[1:]:
        if not joined[-1] or joined[-1][-1].isspace():
            joined[-1] += " " + word
        else:
            joined.append(word)
    return joined


_CODECS: dict[str, BytePairCodec] = {}


def codec(path: str) -> BytePairCodec:
    """The codec of a rank file, read once in each Python process."""
    if path not in _CODECS:
        _CODECS[path] = BytePairCodec.from_file(path)
    return _CODECS[path]


def text_groups(column: pa.Array, limit: int = 1 << 20) -> Iterator[list[str]]:
    """Texts of a column in groups of about ``limit`` characters; null counts as empty."""
    group, size = [], 0
    for value in column:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_documents(docs: DataFrame, ranks_path: str, summarise: Callable[[BytePairCodec, bytes], tuple],
                     schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and keep what ``summarise(codec, packed ids)`` says of it.

    Returns ``id_col`` and the columns of ``schema``.  The rank file must lie at
    ``ranks_path`` on every machine.
    """
    names = [part.split()[0] for part in schema.split(",")]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks_path)
        try:
            for batch in batches:
                rows = [summarise(coder, ids) for group in text_groups(batch.column(1)) for ids in coder.encode(group)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(list(column)) for column in zip(*rows, strict=True))], [id_col, *names])
        finally:
            coder.forget()  # the process goes on to other tasks

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(encode, f"{id_col} {kind}, {schema}")


def _digests(coder: BytePairCodec, packed: bytes) -> tuple[int, str, str]:
    return (len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(coder.decode(packed)).hexdigest())


def token_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes they decode to.

    A null text counts as empty: no tokens, and digests of nothing.  Repeated
    rows each give a row.
    """
    return encode_documents(table(sf_dir, "documents", spark), ranks_file(tokenizer_dir), _digests,
                            "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
