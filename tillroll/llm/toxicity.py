"""Score documents for toxicity with two class-conditional Kneser-Ney models over letters.

Each class, toxic and ordinary, predicts a letter from the letters before it in
the word.  What a class has not seen enough falls back on one distribution that
both share, built from continuation counts, so a rare expression says little
and one that neither class has seen is judged by the longest part of it that
they have.  All grams of the sample are kept, in files that scoring tasks map
into memory.  A word's evidence is the
difference of the two log-likelihoods over its length.  A document is judged by
its strongest words and its mean, so a few insults show in a long text too.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import Words, hash_bucket, mix, staged, table, text_words
from tillroll.llm.ngram_trie import _write, mounted
from tillroll.session import new_work_folder

ORDER = 8
DISCOUNT = 0.75
SHORTER = 2  # grams up to this order are few: 65,536 at most
SHARD_GRAMS = 1_000_000
RECENT_BITS = 19
TOP_WORDS = 3
TELLING = 0.2
TOXIC = 0.7
START = 1  # stands before the first letter of a word
_BYTE = np.uint64(8)
_ORDERS = np.random.default_rng(8).integers(1, 1 << 63, ORDER + 1, dtype=np.uint64)


def gram_codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of each word, the last ``ORDER`` bytes up to it as a number; and where each word begins."""
    lengths = words.stops - words.starts
    begins = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    letters = words.lowered[within + np.repeat(words.starts, lengths)].astype(np.uint64)
    codes = letters.copy()
    for back in range(1, ORDER):
        shift = np.uint64(8 * back)
        codes[back:] |= np.where(within[back:] >= back, letters[:-back] << shift, 0)
        codes[within == back - 1] |= np.uint64(START) << shift
    return codes, begins


def log_ratios(codes: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Log-likelihood of each gram's last letter under the toxic model less that under the ordinary one.

    ``shared`` is the probability that both give the letter after a shorter context.
    """
    both = toxic + ordinary
    contexts, which = np.unique(codes >> _BYTE, return_inverse=True)
    size = len(contexts)
    kinds, total = np.bincount(which, minlength=size), np.bincount(which, both, size)
    backoff = (DISCOUNT * kinds / total)[which]
    logs = []
    for counts in (toxic, ordinary):
        kept = np.maximum(counts - DISCOUNT, 0)
        seen = np.bincount(which, counts, size)[which]
        mass = np.bincount(which, kept, size)[which]
        own = np.where(mass > 0, kept / np.maximum(mass, 1e-9), shared)
        trust = seen / (seen + 1.0)  # a class with few such contexts leans on the shared counts
        likely = trust * own + (1 - trust) * shared
        logs.append(np.log((1 - backoff) * likely + backoff * shared))
    return (logs[0] - logs[1]).astype(np.float32)


def continued(codes: np.ndarray, before: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Shared probability of each gram's last letter, from the number of letters ``before`` it and the ``lower`` order."""
    contexts, group = np.unique(codes >> _BYTE, return_inverse=True)
    total = np.bincount(group, before, len(contexts))
    kinds = np.bincount(group, minlength=len(contexts))
    return np.maximum(before - DISCOUNT, 0) / total[group] + DISCOUNT * kinds[group] / total[group] * lower


def last_letters(codes: np.ndarray, order: int) -> np.ndarray:
    return codes & np.uint64((1 << 8 * order) - 1)


def gram_keys(codes: np.ndarray, order: int) -> np.ndarray:
    """Hashes of grams that also tell their order."""
    return mix(codes ^ _ORDERS[order])


def smooth(codes: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, order: int, least: int,
           lowest: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Smooth distinct grams of ``order`` and all their shorter ones down to ``least``.

    Shorter grams count once for each letter that a class has seen before them.
    ``lowest`` gives the shared probability of grams shorter than ``least``.
    Returns the shared probability for each gram, and keys and log ratios of every order.
    """
    shorter, found = last_letters(codes, order - 1), []
    if order == least:
        shared = lowest(shorter)
    else:
        grams, which, before = np.unique(shorter, return_inverse=True, return_counts=True)
        seen = [np.bincount(which, counts > 0, len(grams)) for counts in (toxic, ordinary)]
        lower, found = smooth(grams, *seen, order - 1, least, lowest)
        shared = continued(grams, before, lower)[which]
    return shared, [*found, (gram_keys(codes, order), log_ratios(codes, toxic, ordinary, shared))]


def write_table(counts: DataFrame, folder: str) -> int:
    """Smooth ``gram, toxic, ordinary`` and write log ratios of all orders to ``folder``, in shards by key.

    Returns the number of bits of a key that name its shard.
    """
    counts = staged(counts, "grams")
    bits = (counts.count() // SHARD_GRAMS).bit_length()
    seen = [F.max((F.col(kind) > 0).cast("int")).alias(kind) for kind in ("toxic", "ordinary")]
    short = (counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * (SHORTER + 1)) - 1)).alias("gram")).agg(*seen)
             .groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * SHORTER) - 1)).alias("gram"))
             .agg(F.count("*").alias("before"), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
             .orderBy("gram").toPandas())  # bounded by SHORTER
    grams = short["gram"].to_numpy(np.int64).view(np.uint64)
    lower, found = smooth(grams, short["toxic"].to_numpy(float), short["ordinary"].to_numpy(float), SHORTER, 1,
                          lambda codes: np.full(len(codes), 1 / 256))
    shared = continued(grams, short["before"].to_numpy(float), lower)

    def rows(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, ratios = (np.concatenate(x) for x in zip(*found, strict=True))
        shards = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(shards), pa.array(keys.view(np.int64)), pa.array(ratios)], ["shard", "key", "ratio"])

    def longer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch for batch in batches if len(batch)]
        if own:
            codes, toxic, ordinary = (np.concatenate([batch.column(i).to_numpy() for batch in own]) for i in range(3))
            yield rows(smooth(codes.view(np.uint64), toxic, ordinary, ORDER, SHORTER + 1, lambda x: shared[np.searchsorted(grams, x)])[1])

    def write(part: pa.Table) -> pa.Table:
        keys, shard = part.column("key").to_numpy().view(np.uint64), part.column("shard")[0].as_py()
        order = np.argsort(keys)
        _write(f"{folder}/{shard}", {"keys": keys[order], "ratios": part.column("ratio").to_numpy()[order]})
        return pa.table({"written": [len(keys)]})

    # Grams that share a context, and their shorter ones, end in the same letters before the last.
    tail = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORTER) - 1))
    schema = "shard bigint, key bigint, ratio float"
    table_rows = counts.repartition(tail).mapInArrow(longer, schema)
    if len(grams):
        table_rows = table_rows.union(counts.sparkSession.createDataFrame(pa.Table.from_batches([rows(found)]), schema))
    table_rows.groupBy("shard").applyInArrow(write, "written bigint").agg(F.sum("written")).collect()
    return bits


class ToxicityModel:
    """Log ratios of grams in a shared folder, and the weights that turn evidence into a score."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits = folder, bits
        self.shards: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.recent, self.recent_ratios = np.zeros(1 << RECENT_BITS, np.uint64), np.zeros(1 << RECENT_BITS)
        self.centre, self.scale = np.zeros(TOP_WORDS + 1), np.ones(TOP_WORDS + 1)
        self.weights = np.zeros(TOP_WORDS + 2)

    def _shard(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        if shard not in self.shards:
            files = [f"{self.folder}/{shard}/{name}.npy" for name in ("keys", "ratios")]
            self.shards[shard] = (tuple(np.load(file, mmap_mode="r") for file in files) if os.path.exists(files[1])
                                  else (np.zeros(0, np.uint64), np.zeros(0, np.float32)))
        return self.shards[shard]

    def ratios(self, codes: np.ndarray) -> np.ndarray:
        """Log ratio of each gram, or of the longest end of it that is known; 0 if none is."""
        grams, which = np.unique(codes, return_inverse=True)
        out, left = np.zeros(len(grams), np.float32), np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            keys = gram_keys(last_letters(grams[left], order), order)
            shards, known = keys >> np.uint64(63 - self.bits) >> np.uint64(1), np.zeros(len(left), bool)
            for shard in np.unique(shards):
                mine = np.flatnonzero(shards == shard)
                members, ratios = self._shard(int(shard))
                if len(members):
                    at = np.minimum(np.searchsorted(members, keys[mine]), len(members) - 1)
                    hit = members[at] == keys[mine]
                    known[mine[hit]], out[left[mine[hit]]] = True, ratios[at[hit]]
            left = left[~known]
            if not len(left):
                break
        return out[which]

    def word_ratios(self, words: Words) -> np.ndarray:
        """Mean log ratio over the letters of each word; recent words are remembered."""
        slots = (words.hashes >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        out = self.recent_ratios[slots]
        new = np.flatnonzero(self.recent[slots] != words.hashes)
        if len(new):
            hashes, once, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            at = new[once]
            codes, begins = gram_codes(Words(words.lowered, words.starts[at], words.stops[at], hashes, np.array([0, len(at)])))
            found = np.add.reduceat(self.ratios(codes), begins) / (words.stops[at] - words.starts[at])
            out[new] = found[which]
            _, last = np.unique(slots[at], return_index=True)
            self.recent[slots[at[last]]], self.recent_ratios[slots[at[last]]] = hashes[last], found[last]
        return out

    def evidence(self, words: Words) -> np.ndarray:
        """Per document: its strongest words' mean log ratios, strongest first, and the mean over all words."""
        documents = len(words.firsts) - 1
        out = np.zeros((documents, TOP_WORDS + 1))
        if not len(words.starts):
            return out
        by_word = self.word_ratios(words)
        owner = np.repeat(np.arange(documents), np.diff(words.firsts))
        order = np.lexsort((-by_word, owner))
        some = np.diff(words.firsts) > 0
        for place in range(TOP_WORDS):
            enough = np.diff(words.firsts) > place
            out[enough, place] = by_word[order[words.firsts[:-1][enough] + place]]
        telling = np.maximum(by_word - TELLING, 0)
        out[some, -1] = np.add.reduceat(telling, words.firsts[:-1][some]) / np.diff(words.firsts)[some]
        return out

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray, penalty: float = 1.0) -> None:
        """Fit a logistic regression of the label on the evidence, by Newton's method.

        Each row counts by the number of documents that it stands for.
        """
        if not len(evidence):
            return
        count = stands_for / stands_for.mean()
        self.centre = np.average(evidence, axis=0, weights=count)
        self.scale = np.sqrt(np.average((evidence - self.centre) ** 2, axis=0, weights=count)) + 1e-6
        x = np.column_stack([(evidence - self.centre) / self.scale, np.ones(len(evidence))])
        ridge = penalty * np.eye(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (count * (toxic - p)) - ridge @ self.weights
            self.weights = self.weights + np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + ridge, slope)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        x = (evidence - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 8000) -> ToxicityModel:
    """Fit the model on at most ``max_documents`` labelled documents of each class, chosen by hash.

    ``labels`` has ``doc_id`` and ``toxic``; a document with several labels is
    toxic if one says so, and null labels do not count.  A quarter of the sample
    is kept for the weights, where each class counts by its share of all labels.
    """
    spark = docs.sparkSession
    rated = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [rated.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents) for kind in (0, 1)]
    rows = [tuple(r) for part in chosen for r in part.collect()]  # bounded by max_documents
    labelled = {r["toxic"]: r["count"] for r in rated.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    stands_for = [labelled.get(kind, 0) / max(1, sum(toxic == kind for _, toxic in rows)) for kind in (0, 1)]
    sample = F.broadcast(spark.createDataFrame(rows, "doc_id bigint, toxic int"))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select(
        (F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(4)) == 0).alias("held"), "toxic", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy(zero_copy_only=False)
            for start, stop, words in text_words(batch.column(1)):
                codes, _ = gram_codes(words)
                owner = np.repeat(np.repeat(np.arange(stop - start), np.diff(words.firsts)), words.stops - words.starts)
                # A document counts once for each gram it has.
                _, once = np.unique(mix(codes) ^ mix(owner.astype(np.uint64)), return_index=True)
                grams, which = np.unique(codes[once].view(np.int64), return_inverse=True)
                bad = np.bincount(which, toxic[start:stop][owner[once]], len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams), pa.array(bad), pa.array(np.bincount(which, minlength=len(grams)) - bad)],
                    ["gram", "toxic", "ordinary"])

    counts = (texts.where("not held").select("toxic", "text").mapInArrow(count, "gram bigint, toxic bigint, ordinary bigint")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    folder = mounted(new_work_folder(spark, "toxicity"))
    model = ToxicityModel(folder, write_table(counts, folder))
    shared = spark.sparkContext.broadcast(model)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in text_words(batch.column(1)):
                evidence = pa.array(shared.value.evidence(words).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:stop], evidence], ["toxic", "evidence"])

    held = texts.where("held").select("toxic", "text").mapInArrow(weigh, "toxic int, evidence array<double>").toPandas()
    toxic = held["toxic"].to_numpy(int)
    model.calibrate(np.array(held["evidence"].tolist()), toxic, np.array(stands_for)[toxic])
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of every whole text; a null or empty one gets the score that stands for no evidence."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [shared.value.score(shared.value.evidence(words)) for _, _, words in text_words(column)]
            yield pa.array(np.concatenate([*found, np.zeros(0)]))

    return score(text)


def learning_labels(labels: DataFrame) -> DataFrame:
    """Labels that may be learnt from; the other third is held out to measure the model."""
    return labels.where(hash_bucket(F.col("doc_id"), 3) != 1)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    docs = table(sf_dir, "documents", spark)
    model = train(docs, learning_labels(table(sf_dir, "labels", spark)))
    held_out = F.coalesce(hash_bucket(F.col("doc_id"), 3) == 1, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))
