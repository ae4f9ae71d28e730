"""Score texts with an n-gram trie in Elias-Fano form, learnt from the whole corpus.

The trie has three levels: words, the words that follow each word, and the words
that follow each pair.  A level holds the successors of its first context, then
those of the second, and so on.  A monotone pointer, written in unary, tells
where each context's successors begin; a lookup follows it and searches that
range alone.  Successors take as few bytes as their numbers need.

Probabilities are smoothed by absolute discounting: every count gives up a part,
and what a context's successors give up goes to the level below.  Both are
stored as quantised logarithms.

The model grows with the corpus, so it is neither collected nor broadcast.
Spark counts n-grams in shards, each task writes a shard's arrays to a folder
that all machines mount, and scoring tasks map those files into memory, where
all workers of a machine share the pages that they touch.  A very frequent
word's successors are spread over several shards.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import hash_bucket, table, text_words
from tillroll.session import new_work_folder

SLICE = 2 << 20
HELD_KEYS = 1_000_000
SHARD_BYTES = 12 << 20
END = np.uint64(1)  # stands for the end of a text; no word hashes to it in practice
STEPS = 4096  # quantisation steps for each power of ten
DISCOUNT = 0.75


class Successors:
    """Rising numbers of each bucket, bucket after bucket, in compact memory-mapped arrays."""

    def __init__(self, folder: str):
        self.upper, self.zeros, self.lower = (np.load(f"{folder}/{name}.npy", mmap_mode="r") for name in ("upper", "zeros", "lower"))

    @staticmethod
    def coded(bucket: np.ndarray, number: np.ndarray, width: int) -> dict[str, np.ndarray]:
        """The arrays for numbers of ``width`` bytes, sorted by bucket and number."""
        places = bucket.astype(np.int64) + np.arange(len(bucket))
        bits = np.zeros((int(places[-1]) // 64 + 2) * 64, np.uint8)
        bits[places] = 1
        upper = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(upper).astype(np.int64))[:-1]])
        return {"upper": upper, "zeros": zeros, "lower": np.ascontiguousarray(number.view(np.uint8).reshape(-1, 8)[:, :width])}

    def _pointer(self, bucket: np.ndarray) -> np.ndarray:
        """Number of entries up to and including a bucket: where its closing zero stands in the unary part."""
        word = np.searchsorted(self.zeros, bucket, side="right") - 1
        left = bucket - self.zeros[word]
        free, at = ~self.upper[word], np.zeros(len(bucket), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((free >> at) & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= count
            left -= np.where(beyond, count, 0)
            at += np.where(beyond, width, 0).astype(np.uint64)
        return word * 64 + at.astype(np.int64) - bucket

    def search(self, bucket: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted number among those of its bucket, or -1."""
        bucket = np.minimum(bucket, self.zeros[-1])  # beyond the last one, which no entry reaches
        stop = self._pointer(bucket)
        start = np.where(bucket > 0, self._pointer(np.maximum(bucket - 1, 0)), 0)
        end, open_ = stop.copy(), np.flatnonzero(start < stop)
        while len(open_):  # the first successor that is not below the wanted one
            middle = (start[open_] + end[open_]) // 2
            below = self._low(middle) < wanted[open_]
            start[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
            open_ = open_[start[open_] < end[open_]]
        out = np.full(len(bucket), -1)
        met = np.flatnonzero(start < stop)
        met = met[self._low(start[met]) == wanted[met]]
        out[met] = start[met]
        return out

    def _low(self, at: np.ndarray) -> np.ndarray:
        parts = self.lower[at]
        value = np.zeros(len(at), np.uint64)
        for byte in range(parts.shape[1]):
            value |= parts[:, byte].astype(np.uint64) << np.uint64(8 * byte)
        return value


class EliasFano(Successors):
    """A rising sequence of numbers: the upper bits of each name its bucket."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.base, self.last = np.load(f"{folder}/range.npy")
        self.shift = np.uint64(8 * self.lower.shape[1])

    @staticmethod
    def arrays(keys: np.ndarray) -> dict[str, np.ndarray]:
        """The arrays for sorted, distinct unsigned 64-bit ``keys``, of which there is one at least."""
        rest = keys - keys[0]
        width = -(-max(0, (int(rest[-1]) // len(keys)).bit_length()) // 8)
        high = rest >> np.uint64(8 * width) if width < 8 else np.zeros(len(keys), np.int64)
        return Successors.coded(high, rest, width) | {"range": keys[[0, -1]]}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1.  Sorted keys read the arrays in order."""
        out = np.full(len(keys), -1)
        inside = np.flatnonzero((keys >= self.base) & (keys <= self.last))
        rest = keys[inside] - self.base
        bucket = (rest >> self.shift).astype(np.int64) if self.shift < 64 else np.zeros(len(rest), np.int64)
        out[inside] = self.search(bucket, rest & np.uint64((1 << int(self.shift)) - 1))
        return out


def _write(folder: str, arrays: dict[str, np.ndarray]) -> None:
    """Write each array under a name of its own first, so that a repeated task leaves whole files."""
    os.makedirs(folder, exist_ok=True)
    for name, array in arrays.items():
        own = f"{folder}/{uuid.uuid4().hex}.npy"
        np.save(own, array)
        os.replace(own, f"{folder}/{name}.npy")


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers with their equal-ranking bytes side by side, which compresses well."""
    return np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _count(texts: DataFrame, entries_of: Callable) -> DataFrame:
    """Counts of the n-grams of all texts as packed rows of each shard: ``shard, keys, nexts, counts``.

    ``entries_of`` turns token hashes into each n-gram's shard, key and next word.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            shards, keys, nexts, counts = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
            edges = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(shards))
            rows = [(int(shards[a]), _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(nexts[a:b]), _pack(counts[a:b]))
                    for a, b in zip(edges[:-1], edges[1:], strict=True)]
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                              ["shard", "keys", "nexts", "counts"])

        held, size = [], 0
        for batch in batches:
            for _, _, words in text_words(batch.column(0), SLICE):
                held.append(entries_of(_tokens(words)[0]))
                size += len(held[-1][0])
                if size >= HELD_KEYS:
                    yield packed()
                    held, size = [], 0
        if size:
            yield packed()

    return texts.select("text").mapInArrow(count, "shard bigint, keys binary, nexts binary, counts binary")


def _summed(shards: np.ndarray, keys: np.ndarray, nexts: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct entries in order of shard, key and next word, with the sum of their counts."""
    order = np.lexsort((nexts, keys, shards))
    columns = [x[order] for x in (shards, keys, nexts)]
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    starts = np.flatnonzero(new)
    sums = np.diff(starts, append=len(order)) if counts is None else np.add.reduceat(counts[order], starts)
    return *(x[starts] for x in columns), sums


def _merged(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Distinct keys and next words of a shard's rows, and their counts."""
    keys = np.concatenate([np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in rows.column("keys")])
    nexts, counts = (np.concatenate([_unpack(x.as_py()) for x in rows.column(name)]) for name in ("nexts", "counts"))
    return _summed(np.zeros(len(keys), np.uint8), keys, nexts, counts.astype(np.int64))[1:]


def _quantised(share: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(np.log10(share) * -STEPS), 65535).astype(np.uint16)


def _share(steps: np.ndarray) -> np.ndarray:
    return 10.0 ** (steps / -STEPS)


def _tokens(words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and where each text's tokens begin."""
    firsts = words.firsts + np.arange(len(words.firsts))
    hashes = np.full(int(firsts[-1]), END)
    of_words = np.ones(len(hashes), bool)
    of_words[firsts[1:] - 1] = False
    hashes[of_words] = words.hashes | np.uint64(2)
    return hashes, firsts[:-1]


class _Shard:
    """Word pairs of some first words, and the words that follow those pairs."""

    def __init__(self, folder: str):
        self.contexts, self.pairs = EliasFano(f"{folder}/contexts"), Successors(f"{folder}/pairs")
        self.triples = Successors(f"{folder}/triples") if os.path.isdir(f"{folder}/triples") else None
        self.word_left = np.load(f"{folder}/contexts/left.npy", mmap_mode="r")
        self.pair_share, self.pair_left = (np.load(f"{folder}/pairs/{name}.npy", mmap_mode="r") for name in ("share", "left"))
        self.triple_share = np.load(f"{folder}/triples/share.npy", mmap_mode="r") if self.triples else None


class NgramTrie:
    """The trie in a folder, opened by each process that scores with it."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(f"{folder}/words.json") as file:
            facts = json.load(file)
        self.shard_bits, self.offsets = facts["shard_bits"], np.array(facts["offsets"])
        self.shards = 1 << self.shard_bits
        self.total, self.distinct = facts["total"], int(self.offsets[-1])
        self.spread_words, self.spread_left = np.array(facts["spread_words"], np.int64), np.array(facts["spread_left"])
        self._open: dict[str, tuple[EliasFano, np.ndarray] | _Shard | None] = {}

    def _word_shard(self, shard: int) -> tuple[EliasFano, np.ndarray] | None:
        name = f"{self.folder}/words/{shard}"
        if name not in self._open:
            self._open[name] = (EliasFano(name), np.load(f"{name}/counts.npy", mmap_mode="r")) if os.path.isdir(name) else None
        return self._open[name]

    def _gram_shard(self, shard: int) -> _Shard | None:
        name = f"{self.folder}/grams/{shard}"
        if name not in self._open:
            self._open[name] = _Shard(name) if os.path.isdir(name) else None
        return self._open[name]

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; -1 and 0 for a new one."""
        distinct, which = np.unique(hashes, return_inverse=True)
        ids, counts = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        edges = np.searchsorted(_word_shard(distinct, self.shard_bits), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            if level := self._word_shard(shard):
                part = slice(edges[shard], edges[shard + 1])
                at = level[0].find(distinct[part])
                ids[part] = np.where(at >= 0, at + self.offsets[shard], -1)
                counts[part] = np.where(at >= 0, level[1][at], 0)
        return ids[which], counts[which]

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        """Counts of words given by number."""
        counts, owner = np.zeros(len(ids), np.int64), np.searchsorted(self.offsets, ids, side="right") - 1
        for shard in np.unique(owner):
            mine = owner == shard
            counts[mine] = self._word_shard(shard)[1][ids[mine] - self.offsets[shard]]
        return counts

    def parts(self, count: np.ndarray) -> np.ndarray:
        """Number of shards that hold a word's successors: one, or more in proportion for a very frequent word."""
        return 1 + count * self.shards // max(self.total, 1)

    def gram_shard(self, before: np.ndarray, word: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Shard of a pair of words, the first of which occurs ``count`` times."""
        return (before + word % self.parts(count)) % self.shards

    def follow(self, before: np.ndarray, seen: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per token: discounted shares after one and after two words, and what those contexts leave to shorter ones."""
        pair, triple = np.zeros(len(ids)), np.zeros(len(ids))
        word_left, pair_left = np.ones(len(ids)), np.ones(len(ids))
        known = np.flatnonzero(before >= 0)
        shards = self.gram_shard(before[known], ids[known], seen[known])
        order = np.lexsort((ids[known], before[known], shards))
        edges = np.searchsorted(shards[order], np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            if (level := self._gram_shard(shard)) is None:
                continue
            at = known[order[edges[shard]:edges[shard + 1]]]
            firsts = np.diff(before[at], prepend=-1) != 0
            context = level.contexts.find(before[at[firsts]].astype(np.uint64))[np.cumsum(firsts) - 1]
            at, context = at[context >= 0], context[context >= 0]
            word_left[at] = _share(level.word_left[context])
            at, context = at[ids[at] >= 0], context[ids[at] >= 0]
            place = level.pairs.search(context, ids[at].astype(np.uint64))
            at, place = at[place >= 0], place[place >= 0]
            pair[at] = _share(level.pair_share[place])
            after, place = at[~ends[at]] + 1, place[~ends[at]]
            pair_left[after] = _share(level.pair_left[place])
            after, place = after[ids[after] >= 0], place[ids[after] >= 0]
            if level.triples and len(after):
                found = level.triples.search(place, ids[after].astype(np.uint64))
                triple[after[found >= 0]] = _share(level.triple_share[found[found >= 0]])
        if len(self.spread_words):
            place = np.minimum(np.searchsorted(self.spread_words, before), len(self.spread_words) - 1)
            word_left = np.where(self.spread_words[place] == before, self.spread_left[place], word_left)
        return pair, word_left, triple, pair_left

    def score(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, log10 probability by words alone, and by the whole trie."""
        ids, counts = self.words(hashes)
        alone = (counts + 0.5) / (self.total + 0.5 * (self.distinct + 1))
        pair, word_left, triple, pair_left = self.follow(_previous(ids, firsts), _previous(counts, firsts), ids, hashes == END)
        likely = triple + pair_left * (pair + word_left * alone)
        sizes = np.diff(np.append(firsts, len(hashes)))
        return (sizes, np.add.reduceat((counts > 0).astype(np.int64), firsts),
                np.add.reduceat(np.log10(alone), firsts), np.add.reduceat(np.log10(likely), firsts))


def _previous(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The value of the token before each one; a text starts after the end of another."""
    before = np.roll(values, 1)
    before[firsts] = values[-1]  # the last token is an end
    return before


def _word_shard(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def mounted(folder: str) -> str:
    """The path of a shared folder that every machine mounts; other stores cannot be mapped into memory."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    if not folder.startswith("/"):
        raise ValueError(f"the model needs a folder mounted on all machines, not {folder}")
    return folder


def build(texts: DataFrame, folder: str) -> None:
    """Learn the trie from all rows of ``texts``; null texts count as empty."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // SHARD_BYTES).bit_length()

    def word_level(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard")[0].as_py()
        keys, _, counts = _merged(rows)
        _write(f"{folder}/words/{shard}", EliasFano.arrays(keys) | {"counts": counts})
        return pa.table({"shard": [shard], "entries": [len(keys)], "total": [int(counts.sum())]})

    made = (_count(texts, lambda hashes: (_word_shard(hashes, bits), hashes, np.zeros(len(hashes), np.uint8)))
            .groupBy("shard").applyInArrow(word_level, "shard bigint, entries bigint, total bigint").collect())
    entries = np.zeros(1 << bits, np.int64)
    for row in made:
        entries[row["shard"]] = row["entries"]
    facts = {"shard_bits": bits, "offsets": [0, *np.cumsum(entries).tolist()], "total": sum(row["total"] for row in made),
             "spread_words": [], "spread_left": []}
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/words.json", "w") as file:
        json.dump(facts, file)
    if not made:
        return
    distinct = facts["offsets"][-1]

    def grams(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each pair of words, with the number of the next word in the text plus one; 0 after an end."""
        ids, counts = _trie(folder).words(hashes)
        ends = hashes == END
        firsts = np.concatenate([[0], np.flatnonzero(ends)[:-1] + 1])
        before = _previous(ids, firsts)
        return (_trie(folder).gram_shard(before, ids, _previous(counts, firsts)),
                (before * distinct + ids).astype(np.uint64), np.where(ends, 0, np.roll(ids, -1) + 1).astype(np.uint64))

    width = -(-distinct.bit_length() // 8)

    def gram_levels(rows: pa.Table) -> pa.Table:
        own = f"{folder}/grams/{rows.column('shard')[0].as_py()}"
        keys, nexts, counts = _merged(rows)
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] + np.uint64(1)) != 0)
        pair_counts, follows = np.add.reduceat(counts, starts), nexts > 0
        kinds = np.add.reduceat(follows.astype(np.int64), starts)
        before, word = np.divmod(keys[starts], np.uint64(distinct))
        words, context, successors = np.unique(before, return_inverse=True, return_counts=True)
        seen = _trie(folder).counts_of(words.astype(np.int64))
        if follows.any():
            pair = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))[follows]
            _write(f"{own}/triples", Successors.coded(pair, nexts[follows] - np.uint64(1), width)
                   | {"share": _quantised((counts[follows] - DISCOUNT) / pair_counts[pair])})
        _write(f"{own}/pairs", Successors.coded(context, word, width)
               | {"share": _quantised((pair_counts - DISCOUNT) / seen[context]),
                  "left": _quantised(DISCOUNT * np.maximum(kinds, 1) / pair_counts)})
        _write(f"{own}/contexts", EliasFano.arrays(words) | {"left": _quantised(DISCOUNT * successors / seen)})
        spread = _trie(folder).parts(seen) > 1
        return pa.table({"word": words[spread].astype(np.int64), "left": DISCOUNT * successors[spread] / seen[spread]})

    # Only words with at least a shard's share of all tokens are spread, so there are no more of them than shards.
    spread = (_count(texts, grams).groupBy("shard").applyInArrow(gram_levels, "word bigint, left double")
              .groupBy("word").agg(F.sum("left").alias("left")).orderBy("word").collect())
    facts |= {"spread_words": [row["word"] for row in spread], "spread_left": [row["left"] for row in spread]}
    with open(f"{folder}/trie.json", "w") as file:
        json.dump(facts, file)
    os.replace(f"{folder}/trie.json", f"{folder}/words.json")


_TRIES: dict[str, NgramTrie] = {}


def _trie(folder: str) -> NgramTrie:
    if folder not in _TRIES:
        _TRIES.clear()
        _TRIES[folder] = NgramTrie(folder)
    return _TRIES[folder]


def score_texts(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every whole text.

    A text's tokens are its words and one end; a null or empty text is one end.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = NgramTrie(folder)  # opened anew: the weights are complete now
        for batch in batches:
            for start, stop, words in text_words(batch.column(1), SLICE):
                tokens, known, base, full = trie.score(*_tokens(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(tokens), pa.array(known),
                     pa.array(np.full(len(tokens), trie.total)), pa.array(base), pa.array(full)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a trie learnt from four fifths of them."""
    docs = table(sf_dir, "documents", spark)
    held_out = F.coalesce(hash_bucket(F.col("doc_id"), 5) == 1, F.lit(False))
    folder = mounted(new_work_folder(spark, "trie"))
    build(docs.where(~held_out), folder)
    return score_texts(docs, folder).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
