"""Near-duplicate texts by a chosen-path set similarity join.

Each text is the set of its distinct word shingles.  Texts with equal sets are one
class from the start.  In each of several independent trees, a class first walks down
by two minwise tokens, the set's smallest members under seeded hash functions,
so similar sets tend to reach the same node.  There sets are compared with all others of the
node, one after another, until every pair is either compared or already connected.  A small
node, and one of near copies, is done after few steps.  If a node holds too many sets
that are not similar, those not reached branch: each goes to the nodes of two new tokens,
drawn for that node alone, and the search goes on there.  Links join classes to components.

With similarity 0.8, two sets share the two tokens of a tree with probability 0.64,
so 12 trees miss such a pair once in 200,000 times.  Each further level keeps a pair of a tree
with probability 0.96, so a pair that is never compared before the last of 6 levels is
missed 2 times in 10,000.  Nodes of the last level are compared in full.

A node too large for one task is compared in blocks: first every block with one of them,
which connects a large group of near copies, then all that is outside the node's largest
component with the whole node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from txnscope.llm import texts
from txnscope.llm.stored import checkpoint

TREES = 12
LEAF_SHINGLES = 2_000_000
# Shingles read while comparing the sets of one node, before the rest branches.
NODE_WORK = 400_000_000
LEVELS = 6
BRANCHES = 2
BROADCAST_LEAVES = 2_000_000


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts end to end, sorted in each, and where each text starts."""
    data, offsets = texts.utf8(column)
    data = texts.LOWER[data]
    starts, ends, first = texts.words(data, offsets, texts.NOT_SPACE)
    hashes = texts.PrefixHash(texts.word_keys(data, starts, ends))
    size = np.diff(first)
    at, row = texts.spread(first[:-1], np.maximum(first[1:] - length + 1, np.minimum(first[:-1] + 1, first[1:])))
    stop = np.minimum(at + length, first[1:][row])
    keys = texts.mix(hashes.of(at, stop) + (stop - at).astype(np.uint64))
    bounds = np.searchsorted(row, np.arange(len(size) + 1))
    sets = [np.unique(keys[a:b]) for a, b in zip(bounds, bounds[1:])]
    lengths = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return (np.concatenate(sets) if sets else keys), np.concatenate([[0], np.cumsum(lengths)])


def _describe(key: str, text: str, length: int):
    """Per text: size of its set, two sums that identify the set, and its node in each tree."""
    factors = texts.mix(np.arange(1, 2 * TREES + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            members, first = shingle_sets(batch.column(text), length)
            size = np.diff(first)
            full = np.flatnonzero(size)
            tokens = np.zeros((len(factors), len(size)), dtype=np.uint64)
            sums = np.zeros((2, len(size)), dtype=np.uint64)
            if len(full):
                for n, factor in enumerate(factors):
                    tokens[n, full] = np.minimum.reduceat(members * factor, first[full])
                sums[0, full] = np.add.reduceat(members, first[full])
                sums[1, full] = np.add.reduceat(texts.mix(members), first[full])
            trees = np.arange(TREES, dtype=np.uint64)[:, None]
            paths = texts.mix(texts.mix(tokens[:TREES] + trees) + tokens[TREES:])
            as_lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * len(x), pa.int32()), pa.array(x.T.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array(size, pa.int64()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                as_lists(paths),
            ], names=["key", "n_shingles", "set_a", "set_b", "paths"])
    return run


def _nodes(classes: DataFrame) -> DataFrame:
    """Rows (key, n_shingles, node, weight): the nodes that hold more than one class, and the shingles in each."""
    placed = classes.select("key", "n_shingles", F.explode("paths").alias("node"))
    shared = placed.groupBy("node").agg(
        F.count(F.lit(1)).alias("classes"), F.sum("n_shingles").alias("weight"), F.sum(F.xxhash64("key") % F.lit(2**40)).alias("members"),
    ).where("classes > 1")
    # Nodes of different trees with the same members are one.
    node = F.xxhash64("members", "classes", "weight").alias("node")
    return checkpoint(placed.join(shared, "node").select("key", "n_shingles", node, "weight").distinct())


def _blocks(weight: Column, limit: int) -> Column:
    return F.ceil(2 * weight / limit)


def _first_leaves(nodes: DataFrame, limit: int) -> DataFrame:
    """Rows (key, leaf): nodes as they are, and of overfull ones each block together with block 0."""
    blocks = _blocks(F.col("weight"), limit)
    block = F.pmod(F.xxhash64("key"), blocks)
    with_all = F.transform(F.sequence(F.lit(1).cast("long"), blocks - 1), lambda other: F.xxhash64("node", other))
    leaves = F.when(F.col("weight") <= limit, F.array("node")).when(block == 0, with_all).otherwise(F.array(F.xxhash64("node", block)))
    return nodes.select("key", F.explode(leaves).alias("leaf"))


def _other_leaves(overfull: DataFrame, linked: DataFrame, limit: int) -> DataFrame:
    """Rows (key, leaf): in each overfull node, all outside its largest component with the whole node."""
    found = overfull.join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    largest = found.groupBy("node", "component").agg(F.sum("n_shingles").alias("size")).groupBy("node").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.max("size").alias("size"),
    )
    inside = F.col("component") == F.col("main")
    # Blocks outside the largest component are numbered first, those inside it after them.
    outer, inner = _blocks(F.col("weight") - F.col("size"), limit), _blocks(F.col("size"), limit)
    block = F.when(inside, outer + F.pmod(F.xxhash64("key"), inner)).otherwise(F.pmod(F.xxhash64("key"), outer))
    others = F.sequence(F.lit(0).cast("long"), F.when(inside, outer).otherwise(outer + inner) - 1)
    pairs = found.join(largest, "node").where("weight > size").select("key", "node", block.alias("block"), F.explode(others).alias("other"))
    return pairs.where("block <> other").select("key", F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("leaf"))


def _sets_for_leaves(text: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            members, first = shingle_sets(batch.column(text), length)
            sets = pa.LargeListArray.from_arrays(pa.array(first), pa.array(members.view(np.int64))).cast(pa.list_(pa.int64()))
            leaves = batch.column("leaves")
            parent = leaves.flatten(), pa.compute.list_parent_indices(leaves)
            for at in range(0, len(parent[0]), 256):
                rows = parent[1][at: at + 256]
                yield pa.RecordBatch.from_arrays([parent[0][at: at + 256], batch.column("key").take(rows), sets.take(rows)], names=["leaf", "key", "members"])
    return run


def connected(members: np.ndarray, first: np.ndarray, similarity: int, work: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Component of each set of a node, as the number of its first set, and the sets still to be compared.

    Sets are compared with all others one by one, leaving out the largest component that still
    has uncompared sets, until no other has any or ``work`` shingles have been read.
    """
    n, size = len(first) - 1, np.diff(first)
    component, none = np.arange(n), np.zeros(0, dtype=np.int64)
    if n == 2:
        common = len(np.intersect1d(members[: first[1]], members[first[1]:], assume_unique=True))
        return np.zeros(2, dtype=np.int64) if 100 * common >= similarity * (size.sum() - common) else component, none
    _, number = np.unique(members, return_inverse=True)
    waiting, marks = np.arange(n), np.zeros(int(number.max()) + 1, dtype=np.int64)
    steps = n if work is None else work // len(members) + 1
    while True:
        counts = np.bincount(component[waiting], minlength=n)
        others = np.flatnonzero(component[waiting] != np.argmax(counts))
        if not len(others):
            return component, none
        if not steps:
            return component, waiting
        steps -= 1
        one = waiting[others[0]]
        own = number[first[one]: first[one + 1]]
        marks[own] = 1
        common = np.add.reduceat(marks[number], first[:-1])
        marks[own] = 0
        near = np.unique(component[100 * common >= similarity * (size + size[one] - common)])
        if len(near) > 1:
            component[np.isin(component, near)] = near[0]
        waiting = np.delete(waiting, others[0])


def _compare(similarity: int, work: int | None):
    """Links of each leaf, every set with the first set of its component, and the sets still to be compared."""
    def links(leaf: pa.Table) -> pa.RecordBatch | None:
        lists = leaf["members"].combine_chunks()
        first = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        component, waiting = connected(lists.flatten().to_numpy(), first, similarity, work)
        linked = np.flatnonzero(component != np.arange(len(component)))
        key = leaf["key"].combine_chunks()
        other = pa.array(np.concatenate([component[linked], waiting]), mask=np.arange(len(linked) + len(waiting)) >= len(linked))
        node = pa.array(np.full(len(other), leaf["leaf"][0].as_py()))
        return pa.RecordBatch.from_arrays([key.take(pa.array(np.concatenate([linked, waiting]))), key.take(other), node], names=["a", "b", "leaf"]) if len(other) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            cuts = np.flatnonzero(leaf[1:] != leaf[:-1]) + 1
            begin = 0
            for end in [*cuts.tolist(), len(leaf)]:
                if held and held[-1].column("leaf")[0].as_py() != leaf[begin]:
                    if sum(map(len, held)) > 1 and (found := links(pa.Table.from_batches(held))) is not None:
                        yield found
                    held = []
                held.append(batch.slice(begin, end - begin))
                begin = end
        if sum(map(len, held)) > 1 and (found := links(pa.Table.from_batches(held))) is not None:
            yield found
    return run


def _branch(text: str, length: int):
    """Rows (key, leaf): for each leaf of a text, the nodes below it that the text's tokens choose."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            members, first = shingle_sets(batch.column(text), length)
            leaves = batch.column("leaves")
            nodes, rows = leaves.flatten().to_numpy().view(np.uint64), pa.compute.list_parent_indices(leaves).to_numpy()
            for at in range(0, len(nodes), 256):
                node, row = nodes[at: at + 256], rows[at: at + 256]
                place, source = texts.spread(first[row], first[row + 1])
                begin = np.searchsorted(source, np.arange(len(node)))
                for branch in range(BRANCHES):
                    factors = texts.mix(node + np.uint64(branch)) | np.uint64(1)
                    token = np.minimum.reduceat(members[place] * factors[source], begin)
                    below = texts.mix(node ^ texts.mix(token + np.uint64(branch)))
                    yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(below.view(np.int64))], names=["key", "leaf"])
    return run


def _with_leaves(pairs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Texts with the list of their leaves; the leaves are broadcast only if there are few."""
    lists = checkpoint(leaves.groupBy("key").agg(F.collect_list("leaf").alias("leaves")))
    few = (lists.agg(F.sum(F.size("leaves"))).first()[0] or 0) <= BROADCAST_LEAVES
    return pairs.join(F.broadcast(lists) if few else lists, "key").select("key", "text", "leaves")


def _children(pairs: DataFrame, waiting: DataFrame, length: int) -> DataFrame:
    """Rows (key, leaf): the nodes with several sets below those of ``waiting`` (key, leaf)."""
    kind = pairs.schema["key"].dataType.simpleString()
    below = checkpoint(_with_leaves(pairs, waiting).mapInArrow(_branch("text", length), f"key {kind}, leaf long").distinct())
    shared = below.groupBy("leaf").agg(F.count(F.lit(1)).alias("classes"), F.sum(F.xxhash64("key") % F.lit(2**40)).alias("members")).where("classes > 1")
    # Nodes with the same members are one.
    return below.join(shared, "leaf").select("key", F.xxhash64("members", "classes").alias("leaf")).distinct()


def _links(pairs: DataFrame, leaves: DataFrame, length: int, similarity: int, work: int) -> DataFrame:
    """Rows (a, b): links between the texts of ``pairs`` (key, text) that meet in ``leaves`` (key, leaf) or below."""
    kind = pairs.schema["key"].dataType.simpleString()
    links = None
    for level in range(LEVELS + 1):
        sets = (
            _with_leaves(pairs, leaves)
            .mapInArrow(_sets_for_leaves("text", length), f"leaf long, key {kind}, members array<long>")
            .repartition("leaf").sortWithinPartitions("leaf", "key")
        )
        compared = checkpoint(sets.mapInArrow(_compare(similarity, work if level < LEVELS else None), f"a {kind}, b {kind}, leaf long"))
        found = compared.where("b is not null").select("a", "b")
        links = found if links is None else links.union(found)
        waiting = compared.where("b is null").select(F.col("a").alias("key"), "leaf")
        if waiting.isEmpty():
            break
        leaves = _children(pairs, waiting, length)
    return links


def components(links: DataFrame) -> DataFrame:
    """Rows (key, component): the smallest key that can be reached over ``links`` (a, b), for all keys in them.

    Each round points every key at the smallest of its neighbours, alternately
    seen from above and from below, until nothing changes.
    """
    edges = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smaller.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        smaller = checkpoint(smaller)
        if smaller.count() == edges.count() and smaller.join(edges, ["a", "b"], "left_anti").isEmpty():
            return smaller.select(F.col("a").alias("key"), F.col("b").alias("component")).union(smaller.select(F.col("b"), F.col("b"))).distinct()
        edges = smaller


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80, key: str = "doc_id", text: str = "text", leaf_shingles: int = LEAF_SHINGLES, node_work: int = NODE_WORK) -> DataFrame:
    """Rows (key, n_shingles, component_id): texts whose sets overlap by ``similarity`` percent or more, linked to components.

    Words are split by ASCII white space, with A-Z lower-cased.  A text of fewer words
    than a shingle is one shingle.  Null texts and those without words have no set and are
    components of their own.  The component is named by its smallest key.  Keys should be
    unique; rows without a key are returned with a null component.  ``leaf_shingles`` bounds
    what one task holds of a node, and ``node_work`` what it reads before the rest branches.
    """
    kind = docs.schema[key].dataType.simpleString()
    pairs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = checkpoint(pairs.mapInArrow(
        _describe("key", "text", shingle_words),
        f"key {kind}, n_shingles long, set_a long, set_b long, paths array<long>",
    ))
    sets = described.where("n_shingles > 0 and key is not null")
    equal = sets.groupBy("set_a", "set_b", "n_shingles").agg(F.min("key").alias("class"))
    classes = sets.join(equal.select(F.col("class").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    nodes = _nodes(classes)
    linked = components(_links(pairs, _first_leaves(nodes, leaf_shingles), shingle_words, similarity, node_work))
    overfull = nodes.where(F.col("weight") > leaf_shingles)
    if not overfull.isEmpty():
        more = _links(pairs, _other_leaves(overfull, linked, leaf_shingles), shingle_words, similarity, node_work)
        linked = components(linked.toDF("a", "b").union(more))
    named = equal.join(linked.withColumnRenamed("key", "class"), "class", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "class").alias("component"),
    )
    members = described.select("key", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b", "n_shingles"], "left")
    return members.select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one text of each component, the one with the smallest key; columns stay as they are.

    Keys may repeat or be null: rows are numbered and stored first, and told apart by that number.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("number"))
    name = texts.free_name(docs, "row_number")
    numbered = checkpoint(docs.withColumn(name, row))
    groups = group_near_duplicates(numbered, key=name, **options)
    extra = groups.where(F.col(name) != F.col("component_id")).select(name)
    return numbered.join(extra, name, "left_anti").drop(name)
