"""Secret scans, hard negatives, Merkle manifests and near-duplicates under a template, against plain versions."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tests.llm.test_corpus_operators import ODD, documents
from tillroll.llm import hard_negatives, merkle_manifest, near_duplicates
from tillroll.llm.byte_bpe import codec, encode_documents, ranks_file
from tillroll.llm.common import utf8
from tillroll.llm.secret_scan import BASE_RULES, ISSUED_RULES, Automaton, Rule, secrets_in

# The same rules for the regular expression module, with what a match must have to count.
PLAIN = {
    "assign": (rb"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (rb"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (rb"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    "github": (rb"gh[oprsu]_[A-Za-z0-9]+", lambda m: len(m[0]) >= 40),
    "slack": (rb"xox[abprs]-[A-Za-z0-9-]+", lambda m: len(m[0]) >= 25),
    "google": (rb"AIza[A-Za-z0-9_-]+", lambda m: len(m[0]) >= 39),
    "private_key": (rb"-----BEGIN(?:\x20[A-Z]+)*\x20PRIVATE\x20KEY-+", lambda m: m[0].endswith(b"-----")),
}
# Made-up pieces of credentials, joined at random.
PIECES = ["password", "PassWd", "secret", "token", "api_key", "AKIA", "ghp_", "xoxb-", "AIza", '="', ": ", "=", "'", " ", "\n", "é", "to", "s",
          "0123456789abcdef", "ABCDEF0123456789", "deadbeef" * 3, "a" * 37, "-----", "BEGIN", " RSA", " PRIVATE KEY", ".", "x"]


@pytest.fixture(scope="module")
def automaton():
    return Automaton(BASE_RULES + ISSUED_RULES)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=20).map("".join), min_size=1, max_size=8))
def test_one_pass_finds_what_each_rule_finds(automaton, texts):
    body, offsets = utf8(pa.array(texts))
    found = {(int(start), automaton.rules[rule].kind, int(stop)) for rule, start, stop in zip(*automaton.spans(body, offsets), strict=True)}
    assert found == {(int(at) + m.start(), kind, int(at) + m.end()) for at, text in zip(offsets, texts)
                     for kind, (pattern, counts) in PLAIN.items() for m in re.finditer(pattern, text.encode()) if counts(m)}


def test_secrets_by_code_points(spark):
    rows = [(1, None), (2, ""), (3, "é token = 'abcdef' und " + "0a" * 12), (4, "f" * 9000), (4, "f" * 9000)]
    found = documents(spark, rows).select("doc_id", secrets_in(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.s] for r in found] == [
        [], [], [("assign", 2, 17), ("hex", 23, 47)], [("hex", 0, 9000)], [("hex", 0, 9000)]]
    assert documents(spark, []).select(secrets_in(F.col("text"))).count() == 0


def test_rules_that_the_automaton_cannot_keep_are_refused():
    for pattern in ("abc", "a*", "(ab+"):
        with pytest.raises((ValueError, IndexError)):
            Automaton([Rule("bad", pattern)])


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(12, 10))[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 10)) * 0.4).astype(np.float32)
    vectors[700:760] = vectors[50]  # copies of an anchor, so that scores tie
    labels = rng.integers(0, 4, 1500)
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(5000, None, 1), (5050, [1.0, None] * 5, 1), (5100, [float("inf")] * 10, 1), (5150, vectors[0].tolist(), None), (None, vectors[0].tolist(), 1)]
    found = {tuple(r) for r in hard_negatives.hard_negatives(_vectors(spark, rows + odd), "vec_id % 50 = 0").collect()}
    whole, ids, want = np.floor(256 * vectors.astype(float)).astype(np.int64), np.arange(1500), set()
    for anchor in range(0, 1500, 50):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        order = order[order != anchor]
        for positive in order[labels[order] == labels[anchor]][:5]:
            inside = [n for n in order[labels[order] != labels[anchor]] if 50 * scores[positive] <= 100 * scores[n] <= 95 * scores[positive]]
            want |= {(anchor, positive, i, n, scores[positive], scores[n]) for i, n in enumerate(inside[:3], 1)}
    assert len(want) > 200 and found == want
    assert hard_negatives.hard_negatives(_vectors(spark, []), "vec_id % 50 = 0").count() == 0


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(level):
    while len(level) > 1:
        level = [_h(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0]


@pytest.mark.parametrize("rows", [1, 33, 1025, 2100])
def test_manifest_equals_a_plain_tree(spark, rows):
    langs = [None, "de", "en"]
    docs = spark.createDataFrame([(i, f"text é {i}", langs[i % 3] if i < 9 else "en", None, i) for i in range(rows)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    found = merkle_manifest.document_proofs(docs.withColumn("now", F.when(F.col("doc_id") == 5, 0).otherwise(F.col("n_chars"))),
                                            {"n_chars": "now"}).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r.doc_id: _h(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text))) for r in docs.collect()}
    parts = [[leaf[r.doc_id] for r in docs.orderBy("doc_id").collect() if r.lang == lang] for lang in langs]
    subroots = [_root(part) for part in parts if part]
    assert {r.doc_id: r.leaf for r in found} == leaf and len(found) == rows
    assert {r.root for r in found} == {_root(subroots)} and {r.subroot for r in found} == set(subroots)
    assert {r.doc_id for r in found if not r.verified} == ({5} if rows > 5 else set())


def test_manifest_of_odd_rows(spark):
    found = merkle_manifest.document_proofs(documents(spark, ODD)).collect()
    assert len(found) == len(ODD) and all(r.verified for r in found)
    assert merkle_manifest.document_proofs(documents(spark, [])).count() == 0


def test_near_duplicates_under_a_shared_template(spark):
    # Made-up texts: all share 337 words, each pair 23 more, and every text has 40 of its own.
    rows = [(2 * pair + side, " ".join([*(f"t{i}" for i in range(337)), *(f"p{pair}x{i}" for i in range(23)), *(f"o{pair}s{side}x{i}" for i in range(40))]))
            for pair in range(1000) for side in (0, 1)]
    group = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()}
    assert all(group[i] in (i, i - i % 2) for i in group)  # no link between pairs
    assert sum(group[2 * pair + 1] == 2 * pair for pair in range(1000)) >= 980


def test_large_nodes_send_each_member_to_few_nodes():
    rng = np.random.default_rng(1)
    sketch = np.tile(rng.integers(0, 1 << 16, 128).astype(np.uint16), (5000, 1))
    own = rng.random(sketch.shape) < 0.1
    sketch[own] = rng.integers(0, 1 << 16, own.sum())
    nodes, counts = near_duplicates.branches(np.zeros(5000, np.uint64), sketch, np.tile(sketch[:12], (5000, 1, 1)), 8)
    assert nodes.shape == (5000, 8) and counts.max() <= 8
    _, members = np.unique(nodes[np.arange(8) < counts[:, None]], return_counts=True)
    assert members.max() <= near_duplicates.SMALL_NODE  # what all share leads nowhere


def test_a_task_leaves_no_remembered_words(spark):
    docs = documents(spark, ODD)
    encode_documents(docs, ranks_file(), lambda _, ids: (len(ids),), "n bigint").count()

    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(codec(ranks_file())._after_space)])], ["n"])

    assert {r.n for r in docs.select("doc_id").mapInArrow(held, "n bigint").collect()} == {0}
