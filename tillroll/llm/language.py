"""Identify the language of documents with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards, labels every byte with
language probabilities, and a document's probabilities are the mean over all its
bytes.  It is trained here by backpropagation through time.  A word gets the
same labels wherever it stands, so each task labels a word once and remembers
the sums, in a memory of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import Words, hash_bucket, table, text_words

UNKNOWN = "und"
WINDOW = 32
REMEMBERED_WORDS = 1_000_000
SURE = 0.45  # least score of a text that is in a language: 999 of 1,000 held-out documents reach it, a quarter of random letters do


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteNetwork:
    """Two gated recurrent layers, one for each direction, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        # For each direction: input weights by byte, recurrent weights for update, reset and candidate.
        self.weights = {f"{name}{way}": draw(*shape) for way in "fb"
                        for name, shape in (("x", (256, 3 * hidden)), ("h", (hidden, 3 * hidden)))}
        self.weights |= {"out": draw(2 * hidden, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, text: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States after each byte of equally long words; ``text`` is words by bytes."""
        h, wx, wh = self.hidden, self.weights["x" + way], self.weights["h" + way]
        state = np.zeros((len(text), h), np.float32)
        states = np.empty((text.shape[1], len(text), h), np.float32)
        for at in range(text.shape[1]) if way == "f" else reversed(range(text.shape[1])):
            given, carried = wx[text[:, at]], state @ wh
            gates = _sigmoid(given[:, :2 * h] + carried[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * carried[:, 2 * h:])
            if keep is not None:
                keep.append((at, state, update, reset, new, carried[:, 2 * h:]))
            state = new + update * (state - new)
            states[at] = state
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.weights["out"] + self.weights["bias"]
        likely = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return likely / likely.sum(axis=-1, keepdims=True)

    def label(self, text: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte: bytes by words by languages."""
        return self._label(np.concatenate([self._read(text, "f"), self._read(text, "b")], axis=2))

    def gradients(self, text: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all bytes, and its gradients by backpropagation through time."""
        h, kept = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._read(text, way, kept[way]) for way in "fb"], axis=2)
        likely = self._label(states)
        chosen = likely[:, np.arange(len(text)), target]
        wrong = likely.copy()
        wrong[:, np.arange(len(text)), target] -= 1
        wrong /= text.size
        slopes = {"out": np.einsum("tnh,tnl->hl", states, wrong), "bias": wrong.sum(axis=(0, 1))}
        into = wrong @ self.weights["out"].T
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            wh = self.weights["h" + way]
            dx, dh = np.zeros_like(self.weights["x" + way]), np.zeros_like(wh)
            later = np.zeros((len(text), h), np.float32)
            for at, before, update, reset, new, carried in reversed(kept[way]):
                d = into[at][:, part] + later
                d_new = d * (1 - update) * (1 - new * new)
                d_update = d * (before - new) * update * (1 - update)
                d_reset = d_new * carried * reset * (1 - reset)
                inner = np.concatenate([d_update, d_reset, d_new], axis=1)
                np.add.at(dx, text[:, at], inner)
                inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                dh += before.T @ inner
                later = d * update + inner @ wh.T
            slopes["x" + way], slopes["h" + way] = dx, dh
        return float(-np.log(np.maximum(chosen, 1e-12)).mean()), slopes

    def fit(self, words: list[bytes], target: np.ndarray, weight: np.ndarray,
            steps: int = 1500, batch: int = 256, rate: float = 0.01, seed: int = 1) -> None:
        """Adam over batches of equally long words, drawn by weight."""
        rng = np.random.default_rng(seed)
        words = [word[:WINDOW] for word in words]
        lengths = np.array([len(word) for word in words])
        groups = [np.flatnonzero(lengths == n) for n in np.unique(lengths) if n]
        if not groups:
            return
        texts = [np.frombuffer(b"".join([words[i] for i in group]), np.uint8).reshape(len(group), -1) for group in groups]
        mass = np.array([weight[group].sum() for group in groups])
        shares = [weight[group] / weight[group].sum() for group in groups]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            g = rng.choice(len(groups), p=mass / mass.sum())
            picked = rng.choice(len(groups[g]), batch, p=shares[g])
            _, slopes = self.gradients(texts[g][picked], target[groups[g][picked]])
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope * slope
                self.weights[k] -= now * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


class WordLabels:
    """Sums of a word's byte labels, computed once for each word that a task meets."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.sums = np.zeros((0, len(self.network.languages)), np.float32)

    def document_sums(self, words: Words) -> np.ndarray:
        """Per document, the sums over all its bytes of their language probabilities."""
        out = np.zeros((len(words.firsts) - 1, len(self.network.languages)))
        if not len(words.starts):
            return out
        distinct, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        if len(self.hashes) + (~known).sum() > REMEMBERED_WORDS:
            self._forget()
            known[:] = False
        new = where[~known]
        hashes = np.concatenate([self.hashes, distinct[~known]])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.sums = np.concatenate([self.sums, self._sums(words, new)])[order]
        by_word = self.sums[np.searchsorted(self.hashes, distinct)][which]
        some = np.diff(words.firsts) > 0
        out[some] = np.add.reduceat(by_word, words.firsts[:-1][some], axis=0)
        return out

    def _sums(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        """Label the chosen words; one longer than the window is read window by window."""
        lengths = words.stops[chosen] - words.starts[chosen]
        windows = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(chosen)), windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = words.starts[chosen][owner] + nth * WINDOW
        sizes = np.minimum(WINDOW, lengths[owner] - nth * WINDOW)
        out = np.zeros((len(chosen), len(self.network.languages)), np.float32)
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            for a in range(0, len(group), 4096):
                part = group[a:a + 4096]
                text = words.lowered[starts[part][:, None] + np.arange(size)]
                np.add.at(out, owner[part], self.network.label(text).sum(axis=0))
        return out


def train(docs: DataFrame, max_documents: int = 4000, max_words: int = 40_000) -> ByteNetwork:
    """Train on words of at most about ``max_documents`` documents with a known ``lang``.

    The documents are chosen by the hash of their id, then at most ``max_words``
    of their words, frequent ones more likely.  Languages weigh the same.
    """
    known = docs.where("lang is not null and text is not null")
    share = min(1.0, max_documents / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    word = F.explode(F.split(F.lower("text"), r"[ \t\n\x0B\f\r]+")).alias("word")
    chance = -F.log((F.pmod(F.xxhash64("lang", "word"), F.lit(1 << 30)) + 0.5) / (1 << 30)) / F.col("n")
    rows = (sample.select("lang", word).where("word rlike '\\\\p{L}'")
            .select("lang", F.substring("word", 1, WINDOW).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
            .orderBy(chance, "lang", "word").limit(max_words).collect())
    languages = sorted({r["lang"] for r in rows})
    network = ByteNetwork(languages)
    target = np.array([languages.index(r["lang"]) for r in rows], np.int64)
    weight = np.sqrt([r["n"] for r in rows])
    if rows:
        weight /= np.bincount(target, weight)[target]
        network.fit([r["word"].encode() for r in rows], target, weight)
    return network


def language_of(text: Column, network: ByteNetwork) -> Column:
    """``lang_pred`` and ``score``, the language's share of probability, as a struct.

    Every whole text is read.  A text that is null or has no letter is ``und``
    with score 0, as is every text when nothing was learnt.
    """
    shared = SparkSession.active().sparkContext.broadcast(network)  # a few thousand weights

    @F.arrow_udf("lang_pred string, score double")
    def label(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels, names = WordLabels(shared.value), np.array([*shared.value.languages, UNKNOWN], object)
        for column in texts:
            found = [labels.document_sums(words) for _, _, words in text_words(column)]
            sums = np.concatenate([*found, np.zeros((0, len(names) - 1))])
            total = sums.sum(axis=1)
            best, score = np.full(len(sums), len(names) - 1), np.zeros(len(sums))
            sure = np.flatnonzero(total > 0)
            if len(sure):
                best[sure] = sums[sure].argmax(axis=1)
                score[sure] = np.clip(sums[sure].max(axis=1) / total[sure], 0, 1)
            yield pa.StructArray.from_arrays([pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(r"\p{L}"), label(text)).otherwise(unknown)


def learning_documents(docs: DataFrame) -> DataFrame:
    """Documents whose language may be learnt from; the other third is held out to measure the model."""
    return docs.where(hash_bucket(F.col("doc_id"), 3) != 1)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by a network that never saw the held-out third."""
    docs = table(sf_dir, "documents", spark)
    network = train(learning_documents(docs))
    held_out = F.coalesce(hash_bucket(F.col("doc_id"), 3) == 1, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), network).alias("of")).select(
        "doc_id", "held_out", "of.lang_pred", "of.score")
