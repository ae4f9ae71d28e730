"""Find near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles, sketched by the smallest hash in
each of 128 ranges.  In each of several independent trees, documents branch by
selected sketch values: those that share the values meet in a node.  The members
of a small node are compared with each other.  From a large node each member
branches on by the smallest of its values that are uncommon there, so what all
members share, such as a template, doesn't hold them together.

A huge group of copies would stay together in every tree.  So before the trees,
members of large nodes are compared with a few chosen ones of the same node, and
linked members become one group.  Copies that were each edited in their own way
are often linked with their original only, so most of the chosen ones are those
most like the others.  From then on only links between different groups are
looked for, and a node with a single group is done.

Sketches only propose links.  A link counts once the full sets confirm it.
Texts with equal sets are one member throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import Words, mix, staged, table, text_words
from tillroll.llm.components import connected_components

BINS = 128
TREES = 12
DEEP_TREES = 6  # trees that branch on from large nodes; members that are much alike meet in most trees
SMALL_NODE = 24
CHOSEN = 12  # members of a large node that all others are compared with
CENTRAL = 8  # those of them that are most like the rest
LIKELIEST = 3  # chosen ones that a member may be linked with: a sketch can rank the original behind another copy
BRANCHES = 8  # nodes that a member of a large node of the first level goes on to
LATER_BRANCHES = 2  # the same on later levels, where each member is in several nodes already
PART = 4096  # members of a large node that share a task, as a rule
SLACK = 0.12  # how far a long text's sketch may fall short of the wanted similarity: over three standard errors
SPREAD = 110  # with so many shingles a sketch, whose empty ranges borrow, has twice a long text's variance
SHORT = 64  # sketches of texts with fewer shingles say too little to rule a pair out
_SHINGLE_BITS = np.uint64(52)
_FACTORS = np.random.default_rng(42).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted 52-bit hashes, and where each text's begin.

    A text with fewer than ``size`` words has one shingle: all its words.
    """
    first, end = words.firsts[:-1], words.firsts[1:]
    owner = np.repeat(np.arange(len(first)), end - first)
    at = np.arange(len(owner))
    last = end[owner]
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    shingles = np.zeros(len(owner), np.uint64)
    for k in range(size):
        shingles += np.where(at + k < last, padded[k:k + len(owner)], 0) * _FACTORS[k]
    whole = (at + size <= last) | (at == first[owner])
    keys = (owner[whole].astype(np.uint64) << _SHINGLE_BITS) | (mix(shingles[whole]) >> np.uint64(12))
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    firsts = np.searchsorted(keys, np.arange(len(first) + 1).astype(np.uint64) << _SHINGLE_BITS)
    return keys & np.uint64((1 << 52) - 1), firsts


def sketches(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Smallest shingle in each of 128 ranges of the hash; an empty range borrows from the next filled one."""
    documents = len(firsts) - 1
    owner = np.repeat(np.arange(documents), np.diff(firsts))
    cell = owner * BINS + (shingles >> np.uint64(45)).astype(np.int64)
    opens = np.flatnonzero(np.diff(cell, prepend=-1))
    filled = np.zeros(documents * BINS, bool)
    values = np.zeros(documents * BINS, np.uint64)
    filled[cell[opens]], values[cell[opens]] = True, mix(shingles[opens])
    filled, values = filled.reshape(documents, BINS), values.reshape(documents, BINS)
    sparse = np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1))
    source, own = values[sparse], filled[sparse]
    out, done = source.copy(), own.copy()
    for step in range(1, BINS):
        if done.all():
            break
        take = ~done & np.roll(own, -step, axis=1)
        out[take] = (np.roll(source, -step, axis=1) + np.uint64(step))[take]
        done |= take
    values[sparse] = out
    return values


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _rows(values: np.ndarray) -> pa.Array:
    """A fixed number of bytes for each row, as a binary column."""
    width = values.shape[1] * values.itemsize
    offsets = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, same, paths, sketch``: ``same`` is equal for equal sets, ``paths`` has a node for each tree."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in text_words(batch.column(1)):
                shingles, firsts = shingle_sets(words, size)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ _FACTORS[0]))])
                same = mix(np.diff(sums[firsts]) + np.diff(firsts).astype(np.uint64))
                values = sketches(shingles, firsts)
                trees = np.arange(TREES)
                step = BINS // TREES  # the first two choices at once: one value alone is shared by chance too often
                paths = mix(values[:, trees * step] + mix(values[:, trees * step + step // 2] ^ _FACTORS[trees]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(np.diff(firsts)), _signed(same),
                     pa.ListArray.from_arrays(np.arange(len(paths) + 1, dtype=np.int32) * TREES, _signed(paths.ravel())),
                     _rows(values.astype(np.uint16))], ["doc_id", "n_shingles", "same", "paths", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, same bigint, paths array<bigint>, sketch binary")


def _sketch(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), BINS)


def may_link(like: np.ndarray, one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """Whether full sets of ``one`` and ``two`` shingles, whose sketches are so ``like``, may be ``percent`` similar."""
    fewer, more = np.minimum(one, two), np.maximum(one, two)
    least = percent / 100 - SLACK * np.sqrt(1 + SPREAD / fewer)
    return (100 * fewer >= percent * more) & ((fewer < SHORT) | (like >= least))


def _compare_small(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare members of different groups in each node; rows come sorted by node, and none has more than ``SMALL_NODE``."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, member, group, size = (np.zeros(0, np.int64) for _ in range(4))
        sketch = np.zeros((0, BINS), np.uint16)
        for batch in batches:
            old = len(path)  # the end of the last batch, whose node may go on
            path, member, group, size = (np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate((path, member, group, size)))
            sketch = np.concatenate([sketch, _sketch(batch.column(4))])
            for apart in range(1, SMALL_NODE):
                at = np.arange(max(old, apart), len(path))
                at = at[path[at] == path[at - apart]]
                if not len(at):
                    break
                at = at[group[at] != group[at - apart]]
                like = (sketch[at] == sketch[at - apart]).mean(axis=1)
                good = may_link(like, size[at], size[at - apart], percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(member[at[good]]), pa.array(member[at[good] - apart]), pa.array(like[good])], ["a", "b", "likeness"])
            path, member, group, size, sketch = (x[-SMALL_NODE:] for x in (path, member, group, size, sketch))

    return compare


def branches(path: np.ndarray, sketch: np.ndarray, marks: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes, ``most`` at most, that each member of a large node goes on to, and how many they are.

    ``marks`` has the sketches of the node's chosen members.  A value that two
    of them hold is common there; of its other values a member takes those with
    the smallest hashes, which two members with such values in common pick alike.
    """
    held = np.zeros(sketch.shape, np.int8)
    for i in range(marks.shape[1]):
        held += sketch == marks[:, i]
    values = sketch.astype(np.uint64) * np.uint64(BINS) + np.arange(1, BINS + 1, dtype=np.uint64)
    nodes = np.where(held < 2, mix(path[:, None] ^ mix(values)), ~np.uint64(0))
    nodes = np.sort(np.partition(nodes, most, axis=1)[:, :most], axis=1)
    return nodes, (nodes < ~np.uint64(0)).sum(axis=1)


def _meet_chosen(percent: int, most: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The likeliest links of each member of a large node to chosen ones of other groups, and the nodes it goes on to."""
    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2048):
                batch = whole.slice(start, 2048)
                path, member, group, size = (batch.column(i).to_numpy() for i in range(4))
                sketch = _sketch(batch.column(4))
                others, groups, sizes = (batch.column(i).flatten().to_numpy().reshape(len(path), CHOSEN) for i in (5, 6, 7))
                marks = _sketch(batch.column(8).flatten()).reshape(len(path), CHOSEN, BINS)
                like = np.stack([(sketch == marks[:, i]).mean(axis=1) for i in range(CHOSEN)], axis=1)
                like[~may_link(like, size[:, None], sizes, percent) | (groups == group[:, None])] = -1
                nodes, counts = np.zeros((len(path), 0), np.uint64), np.zeros(len(path), np.int64)
                if most:
                    nodes, counts = branches(path.view(np.uint64), sketch, marks, most)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                nodes = _signed(nodes[np.arange(nodes.shape[1]) < counts[:, None]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(member), pa.nulls(len(path), pa.int64()), pa.nulls(len(path), pa.float64()),
                     pa.ListArray.from_arrays(offsets, nodes)], ["a", "b", "likeness", "paths"]).filter(pa.array(counts > 0))
                best = np.argsort(-like, axis=1)[:, :LIKELIEST]
                at, rank = np.nonzero(np.take_along_axis(like, best, axis=1) >= 0)
                best = best[at, rank]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(member[at]), pa.array(others[at, best]), pa.array(like[at, best]),
                     pa.nulls(len(at), pa.list_(pa.int64()))], ["a", "b", "likeness", "paths"])

    return meet


_NODE_ROWS = "a bigint, b bigint, likeness double, paths array<bigint>"


def _nodes(rows: DataFrame) -> DataFrame:
    """Nodes with members of more than one group: ``path``, how many members, and some chosen ones."""
    # The first is the same wherever a group of copies meets; the others differ from node to node.
    turns = [F.xxhash64("member"), *(F.xxhash64(F.lit(i), "path", "member") for i in range(1, CHOSEN))]
    chosen = F.array(*(F.min(F.struct(turn.alias("turn"), "member")).getField("member") for turn in turns))
    return staged(rows.groupBy("path").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"), chosen.alias("chosen"))
                  .where("low < high").select("path", "n", "chosen"), "nodes")


def _likeness_to_chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How like the chosen ones of its node each member is on average."""
    for whole in batches:
        for start in range(0, len(whole), 2048):
            batch = whole.slice(start, 2048)
            sketch, marks = _sketch(batch.column(4)), _sketch(batch.column(8).flatten()).reshape(len(batch), CHOSEN, BINS)
            like = sum((sketch == marks[:, i]).mean(axis=1) for i in range(CHOSEN)) / CHOSEN
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(like)], ["path", "member", "likeness"])


def _beside_chosen(rows: DataFrame, nodes: DataFrame, sketched: DataFrame) -> DataFrame:
    """Each member of ``nodes`` with the chosen ones of its node."""
    held = F.struct("member", "group", "n_shingles", "sketch")
    of_node = (nodes.select("path", "n", F.explode("chosen").alias("member")).join(sketched, "member")
               .groupBy("path", "n").agg(F.collect_list(held).alias("chosen"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / PART).cast("int")))).drop("n"))
    # A node may hold most of the members, so they are dealt out in parts.  There is one such node at most for
    # every 4,096 rows.
    huge = F.broadcast(nodes.where(F.col("n") >= PART).select("path", (F.floor(F.col("n") / PART) + 1).alias("parts")))
    part = F.pmod(F.xxhash64(F.lit(5), "member"), F.coalesce("parts", F.lit(1))).cast("int")
    return (rows.select("member", "path").join(huge, "path", "left").withColumn("part", part).join(of_node, ["path", "part"]).join(sketched, "member")
            .select("path", "member", "group", "n_shingles", "sketch", F.col("chosen.member").alias("others"), F.col("chosen.group").alias("groups"),
                    F.col("chosen.n_shingles").alias("sizes"), F.col("chosen.sketch").alias("marks")))


def _large_nodes(rows: DataFrame, nodes: DataFrame, sketched: DataFrame, percent: int, most: int) -> DataFrame:
    """What :func:`_meet_chosen` finds in all large nodes, once members most like the others are among the chosen."""
    large = nodes.where(F.col("n") > SMALL_NODE)
    like = _beside_chosen(rows, large, sketched).mapInArrow(_likeness_to_chosen, "path bigint, member bigint, likeness double")
    turn = F.pmod(F.xxhash64(F.lit(6), "member"), F.lit(CENTRAL))
    central = like.groupBy("path").agg(F.array(*(F.max(F.when(turn == i, F.struct("likeness", "member"))).getField("member")
                                                 for i in range(CENTRAL))).alias("central"))
    chosen = F.array(*(F.coalesce(F.col("central")[i], F.col("chosen")[CHOSEN - 1 - i]) for i in range(CENTRAL)),
                     *(F.col("chosen")[i] for i in range(CHOSEN - CENTRAL)))
    large = staged(large.join(central, "path").select("path", "n", chosen.alias("chosen")), "central")
    return _beside_chosen(rows, large, sketched).mapInArrow(_meet_chosen(percent, most), _NODE_ROWS)


def copies_of_chosen(members: DataFrame, percent: int) -> DataFrame:
    """Probable links that tie large groups of near copies together, a few at most for each member and tree."""
    sketched = members.select("member", F.col("member").alias("group"), "n_shingles", "sketch")
    rows = members.select("member", F.col("member").alias("group"), F.explode("paths").alias("path"))
    return _large_nodes(rows, _nodes(rows), sketched, percent, 0).where("b is not null").select("a", "b").distinct()


def candidate_links(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of different groups that may be ``percent`` similar by their sketches and sizes, from all trees.

    ``a`` has few partners, as many as its nodes hold or a few for each large node; ``b`` may have any number.
    """
    sketched = members.select("member", "group", "n_shingles", "sketch")
    rows = members.select("member", "group", F.posexplode("paths").alias("tree", "path"))
    found = []
    while True:
        nodes = _nodes(rows)
        small = (rows.select("member", "path").join(nodes.where(F.col("n") <= SMALL_NODE).select("path"), "path").join(sketched, "member")
                 .select("path", "member", "group", "n_shingles", "sketch").repartition("path").sortWithinPartitions("path"))
        compared = small.mapInArrow(_compare_small(percent), "a bigint, b bigint, likeness double")
        found.append(staged(compared.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "likeness"), "pairs"))
        first = "tree" in rows.columns
        if first:
            rows = rows.where(F.col("tree") < DEEP_TREES)
        if nodes.where(F.col("n") > SMALL_NODE).isEmpty():
            break
        branched = staged(_large_nodes(rows, nodes, sketched, percent, BRANCHES if first else LATER_BRANCHES), "branches")
        found.append(branched.where("b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), "likeness"))
        rows = (branched.select(F.col("a").alias("member"), F.explode("paths").alias("path")).distinct()
                .join(members.select("member", "group"), "member"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.groupBy("a", "b").agg(F.max("likeness").alias("likeness"))


def pairs_between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose members are in different groups; a member without a group is its own.

    Groups are looked up once for each ``a``, and once for each ``b`` and group it
    meets, so a huge group does not send all its pairs through a join.
    """
    group_of = {name: groups.select(F.col("id").alias(name), F.col("component").alias(f"of_{name}")) for name in "ab"}
    partners = pairs.groupBy("a").agg(F.collect_set("b").alias("partners")).join(group_of["a"], "a", "left")
    met = staged(partners.select("a", F.coalesce("of_a", "a").alias("of_a"), F.explode("partners").alias("b")), "met")
    apart = (met.select("b", "of_a").distinct().join(group_of["b"], "b", "left")
             .where(F.col("of_a") != F.coalesce("of_b", "b")).select("b", "of_a"))
    return (met.join(apart, ["b", "of_a"], "left_semi")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def full_sets(texts: DataFrame, size: int) -> DataFrame:
    """``member`` and the 48 leading bits of each of its shingles, sorted: 4 bytes each, then 2 bytes each."""
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, words in text_words(batch.column(1)):
                shingles, firsts = shingle_sets(words, size)
                high, low = (shingles >> np.uint64(20)).astype(np.uint32), (shingles >> np.uint64(4)).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array([high[a:b].tobytes() + low[a:b].tobytes()
                                                            for a, b in zip(firsts[:-1], firsts[1:], strict=True)], pa.binary())],
                    ["member", "shingles"])

    return texts.mapInArrow(collect, "member bigint, shingles binary")


def _open(packed: bytes) -> np.ndarray:
    count = len(packed) // 6
    return (np.frombuffer(packed, np.uint32, count).astype(np.uint64) << np.uint64(16)) | np.frombuffer(packed, np.uint16, count, 4 * count)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` hundredths of their union."""
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                one, two = _open(one.as_py()), _open(two.as_py())
                both = np.concatenate([one, two])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    of = {name: sets.select(F.col("member").alias(name), F.col("shingles").alias(f"of_{name}")) for name in "ab"}
    return (pairs.select("a", "b").join(of["a"], "a").join(of["b"], "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(confirm, "a bigint, b bigint"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach; the document
    with that id is ``kept``.  A null text or one without words has an empty set
    and is linked with nothing.  Repeated rows get a row each.
    """
    rows = staged(sketch_documents(docs, shingle_words), "sketches")
    best = F.min(F.struct("doc_id", "n_shingles", "paths", "sketch"))
    members = staged(rows.where("n_shingles > 0 and doc_id is not null").groupBy("same").agg(best.alias("best"))
                     .select("same", F.col("best.doc_id").alias("member"), "best.n_shingles", "best.paths", "best.sketch"), "members")
    texts = docs.select("doc_id", "text")
    ties = staged(copies_of_chosen(members, percent), "ties")
    tied = staged(confirmed(ties, full_sets(texts.join(_ends(ties), "doc_id"), shingle_words).dropDuplicates(["member"]), percent), "confirmed")
    groups = staged(connected_components(tied), "groups")
    members = staged(members.join(groups.withColumnRenamed("id", "member"), "member", "left")
                     .withColumn("group", F.coalesce("component", "member")).drop("component"), "grouped")
    pairs = staged(candidate_links(members, percent), "pairs")
    # A merge join at every size: the texts are dealt out once, however many are linked.
    texts = texts.join(_ends(pairs).hint("merge"), "doc_id")
    sets = staged(full_sets(texts, shingle_words).dropDuplicates(["member"]), "sets")
    # First each member's likeliest link and the one to the member that large nodes share; then
    # whatever could still join two groups.  Links inside a group change nothing.
    ends = pairs.union(pairs.select("b", "a", "likeness"))
    top = ends.groupBy("a").agg(F.max(F.struct("likeness", "b")).getField("b").alias("b"),
                                F.min(F.when(F.col("likeness") >= percent / 100 + SLACK / 4, F.struct(F.xxhash64("b"), "b")))
                                .getField("b").alias("c"))
    first = top.select("a", F.explode(F.array("b", "c")).alias("b")).where("b is not null")
    first = first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = tied.union(staged(confirmed(first, sets, percent), "confirmed"))
    groups = staged(connected_components(links), "groups")
    apart = pairs_between_groups(pairs, groups).join(first, ["a", "b"], "left_anti")
    links = links.union(staged(confirmed(apart, sets, percent), "confirmed"))
    groups = connected_components(links).withColumnRenamed("id", "member")
    group_of = members.select("same", "member").join(groups, "member", "left").select(
        "same", F.coalesce("component", "member").alias("component"))
    found = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
    return (found.join(group_of, "same", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicate_groups(table(sf_dir, "documents", spark), shingle_words=4)
