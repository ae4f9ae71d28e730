"""Corpus operators against plain Python versions, on small made-up texts and vectors with odd rows."""

import base64
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tillroll.llm import language, line_dedup, near_duplicates, ngram_trie, packing, sharding, similar_vectors, toxicity, vector_search
from tillroll.llm.byte_bpe import PATTERN, codec, encode_documents, ranks_file
from tillroll.llm.common import text_words
from tillroll.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "the river runs past an old mill where nobody has lived since winter came early and took the last of the bees".split()

# Made-up documents: nulls, blanks, repeated rows, ties, one long text and one without letters.
ODD = [(None, "a line\nof two"), (1, None), (2, ""), (3, " \n\t"), (4, "12 34"), (5, "Same text here"), (5, "Same text here"),
       (6, "Same text here"), (7, "é" * 9000), (8, " ".join(WORDS * 900)), (9, "don't  stop now \n\n x")]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def reference_codec():
    with open(ranks_file(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'sabc1!é")), max_size=60), max_size=4))
def test_bpe_equals_the_public_library(reference_codec, texts):
    own = codec(ranks_file())
    for text, packed in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == reference_codec.encode_ordinary(text)
        assert own.decode(packed) == text.encode()


def test_pieces_cover_documents_and_fill_sequences(spark, odd_docs):
    rows = packing.pack_documents(odd_docs, ranks_file()).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert rows.groupby("sequence_id").length.sum().max() <= 1024
    assert (rows.offset == rows.groupby("sequence_id").length.cumsum() - rows.length).all()
    for doc_id, text in dict(ODD).items():
        own = rows[rows.doc_id == doc_id].drop_duplicates("start").sort_values("start") if doc_id else rows[rows.doc_id.isna()]
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 500), max_size=12))
def test_patterns_hold_every_piece_once(histogram):
    used = Counter()
    for pattern, uses in packing.plan_patterns(histogram, 32):
        assert sum(size * n for size, n in pattern.items()) <= 32
        used.update({size: n * uses for size, n in pattern.items()})
    assert used == Counter(histogram)


def test_shards_keep_equal_texts_together(spark, odd_docs):
    rows = sharding.shard_documents(odd_docs, shards=4).toPandas()
    assert len(rows) == len(ODD)
    assert rows[rows.doc_id.isin([5, 6])].shard.nunique() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert max(sharding.schedule({i: 1 for i in range(10)}, 5).values()) == 4


def test_common_lines_go_everywhere(spark):
    rows = [(i, f"own {i}\n  SHARED line\t\nÉté {i}\nshared LINE") for i in range(12)] + [(90, None), (91, "own 1"), (91, "own 1")]
    rows.append((92, "\n".join([f"l{i}" for i in range(130)] + ["shared line", "end"])))
    cleaned = {r.doc_id: r for r in line_dedup.drop_common_lines(documents(spark, rows)).collect()}
    assert cleaned[3].text == "own 3\nÉté 3" and (cleaned[3].n_lines, cleaned[3].n_dropped) == (4, 2)
    assert cleaned[90].text is None and (cleaned[90].n_lines, cleaned[90].n_dropped) == (1, 0)
    assert cleaned[91].text == "own 1"
    assert cleaned[92].text == "\n".join([f"l{i}" for i in range(130)] + ["end"])


def _jaccard(one, two, size=5):
    sets = [{tuple(t.split()[i:i + size]) for i in range(max(1, len(t.split()) - size + 1))} for t in (one, two)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(12):
        base = [f"w{x}" for x in rng.integers(0, 5000, 120)]
        for copy in range(40 if group == 0 else 4):
            own = list(base)
            for at in rng.integers(0, 120, copy % 4):
                own[at] = f"n{rng.integers(0, 9999)}"
            rows.append((len(rows), " ".join(own)))
    label = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if _jaccard(rows[a][1], rows[b][1]) >= 0.8 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    rows += [(900, None), (901, " "), (902, ""), (5, rows[5][1])]
    found = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label)) | {900: 900, 901: 901, 902: 902}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_that_are_linked_with_their_original_only(spark):
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(2):
        base = [f"w{x}" for x in rng.integers(0, 20000, 150)]
        for copy in range(250):
            own = list(base)
            for at in rng.choice(150, 4 if copy != 120 else 0, replace=False):  # any two copies share too little
                own[at] = f"n{rng.integers(0, 10 ** 9)}"
            rows.append((len(rows), " ".join(own)))
    assert _jaccard(rows[0][1], rows[120][1], 4) >= 0.8 > _jaccard(rows[0][1], rows[1][1], 4)
    found = near_duplicates.near_duplicate_groups(documents(spark, rows), shingle_words=4).collect()
    assert [r for r in found if r.component_id != r.doc_id - r.doc_id % 250] == []


def test_near_duplicates_among_short_texts(spark):
    rng = np.random.default_rng(4)
    texts = [[f"w{x}" for x in rng.integers(0, 90000, 14)] for _ in range(150)]
    rows = [(2 * i + last, " ".join([*text[:-1], f"end{last}"])) for i, text in enumerate(texts) for last in (0, 1)]
    assert _jaccard(rows[0][1], rows[1][1]) >= 0.8
    found = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(300)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    assert {r.id: r.component for r in connected_components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("shard_bytes", [ngram_trie.SHARD_BYTES, 4000])  # small shards spread frequent words over several
def test_trie_counts_and_probabilities(spark, odd_docs, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_trie, "SHARD_BYTES", shard_bytes)
    folder = str(tmp_path / "trie")
    ngram_trie.build(odd_docs.select("text"), folder)
    rows = ngram_trie.score_texts(odd_docs, folder).collect()
    tokens = [[*regex.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for _, t in ODD]
    counts = Counter(token for text in tokens for token in text)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in text) for text in tokens)
    assert np.allclose(sorted(r.base_score for r in rows), want)
    assert {r.train_tokens for r in rows} == {total}
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)

    # The same three levels, counted plainly; shares are quantised, which costs under 0.0002 a token.
    grams = [Counter(), Counter(), Counter()]
    for text in tokens:
        padded = [None, *text]
        for i in range(1, len(padded)):
            grams[0][padded[i - 1]] += 1
            grams[1][padded[i - 1], padded[i]] += 1
            if i > 1:
                grams[2][tuple(padded[i - 2:i + 1])] += 1
    after = [Counter(g[:-1] if len(g) > 2 else g[0] for g in level) for level in grams[1:]]

    def smoothed(context, word):
        if not context:
            return (counts[word] + 0.5) / (total + 0.5 * (distinct + 1))
        lower, level = smoothed(context[1:], word), len(context)
        name = context[0] if level == 1 else context
        seen = grams[level - 1][name]
        if not seen:
            return lower
        return max(grams[level][*context, word] - 0.75, 0) / seen + 0.75 * after[level - 1][name] / seen * lower

    want = sorted((len(text), sum(np.log10(smoothed(tuple([None, *text][max(0, i - 1):i + 1]), text[i])) for i in range(len(text))))
                  for text in tokens)
    for row, (size, score) in zip(sorted(rows, key=lambda r: (r.n_tokens, r.score)), want, strict=True):
        assert row.n_tokens == size and abs(row.score - score) <= 2e-4 * size


def test_trie_of_an_empty_table(spark, odd_docs, tmp_path):
    folder = str(tmp_path / "trie")
    ngram_trie.build(odd_docs.select("text").limit(0), folder)
    assert ngram_trie.score_texts(odd_docs.limit(0), folder).count() == 0
    assert {(r.n_known, r.train_tokens, r.score) for r in ngram_trie.score_texts(odd_docs, folder).collect()} == {(0, 0, 0.0)}


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(0, 2**63), min_size=1, max_size=200), st.lists(st.integers(0, 2**63), max_size=50))
def test_elias_fano_finds_exactly_its_keys(tmp_path_factory, members, others):
    folder = str(tmp_path_factory.mktemp("ef"))
    keys = np.array(sorted(members), np.uint64)
    ngram_trie._write(folder, ngram_trie.EliasFano.arrays(keys))
    asked = np.array(sorted([*members, *others]), np.uint64)
    place = {k: i for i, k in enumerate(keys.tolist())}
    assert ngram_trie.EliasFano(folder).find(asked).tolist() == [place.get(k, -1) for k in asked.tolist()]


def test_network_gradients():
    network = language.ByteNetwork(["x", "y"], hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    text, target = np.array([[1, 2, 3], [2, 2, 1]], np.uint8), np.array([0, 1])
    _, slopes = network.gradients(text, target)
    for name, at in (("xf", (2, 4)), ("hb", (1, 7)), ("hf", (0, 1)), ("out", (2, 1)), ("bias", (0,))):
        loss = []
        for step in (1e-3, -2e-3):
            network.weights[name][at] += step
            loss.append(network.gradients(text, target)[0])
        network.weights[name][at] += 1e-3
        assert np.isclose((loss[0] - loss[1]) / 2e-3, slopes[name][at], rtol=2e-2, atol=1e-4)


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").toPandas()
    assert (held.lang == held.lang_pred).mean() >= 0.97
    odd = documents(spark, ODD)
    blank = odd.select(language.language_of(odd["text"], language.ByteNetwork(["en"])).alias("l"))
    assert [r.l.lang_pred for r in blank.collect()][1:5] == ["und"] * 4


def test_toxicity_prefers_toxic_texts(spark):
    # Made-up texts: a mild insult marks the toxic ones.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join([*rng.choice(WORDS, 40), *(["nincompoop"] * 2 if i % 3 == 0 else [])])) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    docs = documents(spark, rows + [(900, None), (901, "")])
    scores = docs.select("doc_id", toxicity.toxicity_of(docs["text"], toxicity.train(docs, labels)).alias("score")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0 and r.doc_id < 240) for r in scores)


def test_unknown_grams_are_judged_by_their_known_end(spark, tmp_path):
    def code(gram):
        return int.from_bytes(gram.encode(), "big")

    # Made-up grams: after "ab", toxic documents go on with "q" and the others with "r".
    grams = [(code(f"{first}{second}xyzab{last}"), int(last == "q"), int(last == "r"))
             for first in "cdef" for second in "ghij" for last in "qr" if (first in "cd") == (last == "q")]
    bits = toxicity.write_table(spark.createDataFrame(grams, "gram bigint, toxic bigint, ordinary bigint"), str(tmp_path))
    model = toxicity.ToxicityModel(str(tmp_path), bits)
    asked = np.array([code(x) for x in ("cgxyzabq", "tttttabq", "tttttabr", "tttttttt")], np.uint64)
    seen, toxic, ordinary, unknown = model.ratios(asked)
    assert seen > 0 and toxic > 0 > ordinary and unknown == 0


def test_toxicity_score_follows_the_share_of_all_labels(spark):
    # Made-up labels that the texts say nothing about: one document in ten is toxic.
    rng = np.random.default_rng(6)
    docs = documents(spark, [(i, " ".join(rng.choice(WORDS, 30))) for i in range(2000)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels, max_documents=200)
    scores = docs.select(toxicity.toxicity_of(docs["text"], model).alias("score")).toPandas()["score"]
    assert 0.05 < scores.mean() < 0.2


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:60] = vectors[40]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1100, [1.0, None] * 4, 1), (1200, [float("nan")] * 8, 1), (1300, [1.0, 2.0], 1)]
    found = vector_search.top_k(_vectors(spark, rows + odd), "vec_id % 100 = 0", k=5).toPandas()
    whole = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    for query in (0, 100, 200):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        own = found[found.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == order and own.score.tolist() == scores[order].tolist()
    assert set(found.query_id) == {0, 100, 200}


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = (base[rng.integers(0, 30, 900)] + rng.normal(size=(900, 16)) * 0.12).astype(np.float32)
    vectors[700:720] = vectors[3]
    labels = rng.integers(0, 2, 900)
    labels[700:720] = labels[3]
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, vectors[0].tolist(), None), (2003, [float("inf")] * 16, 1)]
    found = similar_vectors.similar_vectors(_vectors(spark, rows + odd)).toPandas().set_index("vec_id")
    units = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(900)
    for _ in range(900):
        group = np.minimum(group, np.where(linked, group, 900).min(axis=1))
    assert linked.sum() > 1000
    assert (found.loc[range(900)].n_links == linked.sum(axis=1)).all()
    assert (found.loc[range(900)].component_id == group).all()
    assert found.loc[[2000, 2001, 2002, 2003]].n_links.tolist() == [0] * 4


def test_empty_tables(spark):
    docs, vectors = documents(spark, []), _vectors(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert packing.pack_documents(docs, ranks_file()).count() == 0
    assert sharding.shard_documents(docs).count() == 0
    assert line_dedup.drop_common_lines(docs).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert vector_search.top_k(vectors, "vec_id % 100 = 0").count() == 0
    assert similar_vectors.similar_vectors(vectors).count() == 0
    assert docs.select(language.language_of(docs["text"], language.train(docs))).count() == 0
    assert docs.select(toxicity.toxicity_of(docs["text"], toxicity.train(docs, labels))).count() == 0
    assert encode_documents(docs, ranks_file(), lambda _, ids: (len(ids),), "n bigint").count() == 0


def test_words_of_a_batch():
    column = pa.array(["Ab  cD", None, "", "ab"])
    (_, _, words), = text_words(column)
    assert words.firsts.tolist() == [0, 2, 2, 2, 3] and words.hashes[0] == words.hashes[2] != words.hashes[1]
