"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document is the set of its five-word shingles, and a signature of 128 minwise tokens
stands for the set. In each of several independent trees all documents start at the
root; at every node some token positions are chosen, and a document goes to the child
that its token at such a position names. Similar documents share most tokens, so they
keep meeting while others part. Nodes that are small enough are compared exhaustively;
larger ones branch on, and their documents go through more trees to make up for the pairs
that part on the way.

Documents with equal sets are one class from the start. Candidates from the trees group
the classes into clusters, and inside a cluster the full sets decide each link.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.text_arrays import (FOLDED_VALUES, byte_set, find_words, flat_texts, mix, run_bounds,
                                    running_hash, stretch_hash, text_groups, whole_groups)
from podium.session import run_dir
from podium.sources.store import store

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RECALL = 0.9999
TOKENS = 128
#: Everything but blanks, tabs and line breaks.
WORD_BYTES = ~byte_set((0x09, 0x0D), (0x20, 0x20))
FIRST_DEPTH, MOST_DEPTH = 2, 12
NODE_ROWS = 4_000
#: Of the pairs that may be missed, the share that may never meet at the first depth.
FIRST_MISSED = 0.8
CLUSTER_BYTES = 16 << 20
_FACTORS = mix(np.arange(1000, 1000 + TOKENS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text end to end, and the texts' n + 1 borders."""
    texts = len(offsets) - 1
    starts, ends, owner = find_words(data, offsets, WORD_BYTES)
    hashes = stretch_hash(running_hash(data, FOLDED_VALUES), starts, ends)
    count = np.bincount(owner, minlength=texts)
    shingles = np.zeros(len(hashes), np.uint64)
    inside = np.ones(len(hashes), bool)
    for k in range(words):
        following = np.zeros(len(hashes), np.uint64)
        following[:len(hashes) - k] = hashes[k:]
        # A text with fewer words is one shingle: its words, then nothing.
        same = np.zeros(len(hashes), bool)
        same[:len(hashes) - k] = owner[k:] == owner[:len(hashes) - k]
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + np.where(same, following, 0)
        inside &= same | (count[owner] < words)
    first = np.zeros(len(hashes), bool)
    first[run_bounds(owner)[:-1]] = True
    inside &= first | (count[owner] >= words)
    shingles, owner = mix(shingles[inside]), owner[inside]
    order = np.argsort(shingles)
    narrow = owner.astype(np.uint16) if texts < 1 << 16 else owner  # sorts in linear time
    order = order[np.argsort(narrow[order], kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(texts + 1))


def signatures(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: n_shingles, a key equal for equal sets, and its minwise tokens."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            sizes = np.zeros(batch.num_rows, np.int64)
            keys = np.zeros((batch.num_rows, 2), np.uint64)
            tokens = np.zeros((batch.num_rows, TOKENS), np.uint16)
            for low, high in text_groups(offsets):
                shingles, borders = shingle_sets(data[offsets[low]:offsets[high]],
                                                 offsets[low:high + 1] - offsets[low], words)
                sizes[low:high] = np.diff(borders)
                filled = np.flatnonzero(sizes[low:high])
                if len(filled) == 0:
                    continue
                first = borders[filled]
                keys[low + filled, 0] = np.add.reduceat(shingles, first)
                keys[low + filled, 1] = np.add.reduceat(mix(shingles), first)
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(shingles * factor, first)
                    tokens[low + filled, k] = mix(least) & np.uint64(0xFFFF)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes),
                 pa.array([key.tobytes() for key in keys], pa.binary()),
                 pa.array([row.tobytes() for row in tokens], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "tokens"])

    return documents.mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, tokens binary")


def _tokens(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _children(tokens: np.ndarray, nodes: np.ndarray, similarity: float
              ) -> tuple[np.ndarray, np.ndarray]:
    """One step down: the rows that go on (some twice) and the child each goes to.

    The positions depend on the node alone: one always, a second with the chance that
    makes 1 / similarity positions on average, which offsets the pairs that part.
    """
    rows, children = [], []
    for turn, chance in enumerate((1.0, 1 / similarity - 1)):
        draw = mix(nodes + np.uint64(2 * turn + 1))
        go = np.flatnonzero((draw >> np.uint64(11)) * 2.0**-53 < chance)
        position = (mix(nodes[go] + np.uint64(2 * turn + 2)) % np.uint64(TOKENS)).astype(np.int64)
        token = tokens[go, position].astype(np.uint64)
        rows.append(go)
        children.append(mix(nodes[go] * np.uint64(0x9E3779B97F4A7C15)
                            + (position.astype(np.uint64) << np.uint64(16)) + token))
    return np.concatenate(rows), np.concatenate(children)


def tree_count(similarity: float, missed: float, depth: int) -> int:
    """Trees after which two documents of just that similarity have not met with chance ``missed``.

    They meet in a tree when they share a node at ``depth``. The share of equal tokens in their
    signatures scatters around the similarity, so the chance is a mean over all such shares.
    """
    equal = np.arange(TOKENS + 1)
    weight = np.array([math.comb(TOKENS, int(k)) * similarity**int(k) * (1 - similarity)**(TOKENS - int(k))
                       for k in equal])
    meet = np.ones(TOKENS + 1)
    for _ in range(depth):
        onward = equal / TOKENS * meet
        meet = 1 - (1 - onward) * (1 - (1 / similarity - 1) * onward)
    trees = 1
    while (weight * (1 - meet)**trees).sum() > missed:
        trees += 1
    return trees


def _first_nodes(classes: DataFrame, trees: range, similarity: float) -> DataFrame:
    """(node, id) of every class in the first compared level of the given trees."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, ids = _tokens(batch.column("tokens")), batch.column("id").to_numpy()
            for tree in trees:
                rows = np.arange(len(ids))
                nodes = np.full(len(ids), mix(np.array([tree + 1], np.uint64))[0])
                for _ in range(FIRST_DEPTH):
                    own, nodes = _children(tokens[rows], nodes, similarity)
                    rows = rows[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)), pa.array(ids[rows])], ["node", "id"])

    return classes.select("id", "tokens").mapInArrow(descend, "node long, id long")


def _next_nodes(rows: DataFrame, similarity: float) -> DataFrame:
    """The children of the given (node, id, tokens) rows."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy().view(np.uint64)
            own, nodes = _children(_tokens(batch.column("tokens")), nodes, similarity)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes.view(np.int64)), batch.column("id").take(pa.array(own))], ["node", "id"])

    return rows.select("node", "id", "tokens").mapInArrow(descend, "node long, id long")


def _in_blocks(rows: DataFrame, key: str, weight: F.Column, most: int) -> DataFrame:
    """Deal the rows of each ``key`` into ``part`` so that all pairs meet in parts of bounded size.

    A key whose weights sum to at most ``most`` is one part. A heavier one is cut into blocks
    by a hash of the id, and each pair of blocks is a part.
    """
    size = rows.groupBy(key).agg(F.sum(weight).alias("size"), F.count("*").alias("members"))
    size = size.where("members > 1").withColumn("blocks", F.ceil(2 * F.col("size") / most))
    dealt = rows.join(size.withColumn("blocks", F.when(F.col("size") <= most, 1)
                                      .otherwise(F.col("blocks"))), key)
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (dealt.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("part", F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other")))
            .drop("size", "members", "blocks", "block", "other"))


def _spanning_links(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of 0..count-1 that ``alike`` connects, without testing settled pairs.

    ``alike(x, others)`` says which of ``others`` are similar to x. Every member is compared
    with all that no chain of links has reached yet, so no connection is missed.
    """
    links, waiting = [], np.arange(count)
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            member = reached.pop()
            near = alike(member, waiting)
            links += [(member, int(other)) for other in waiting[near]]
            reached += waiting[near].tolist()
            waiting = waiting[~near]
    return links


def _links(rows: DataFrame, column: str, compare: Callable[[pa.Table], Callable]) -> DataFrame:
    """Spanning links (a, b) between the ids of each part, under the test made by ``compare``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            borders = run_bounds(table.column("part").to_numpy())
            ids = table.column("id").to_numpy()
            found: list[tuple[int, int]] = []
            for first, last in zip(borders, borders[1:]):
                if last - first > 1:
                    alike = compare(table.slice(first, last - first))
                    found += [(int(ids[first + a]), int(ids[first + b]))
                              for a, b in _spanning_links(last - first, alike)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())],
                ["a", "b"])

    return (rows.select("part", "id", column).repartition("part").sortWithinPartitions("part")
            .mapInArrow(link, "a long, b long"))


def _sketch_test(similarity: float) -> Callable[[pa.Table], Callable]:
    # Five standard errors below the similarity: a true pair is all but never screened out.
    least = TOKENS * similarity - 5 * math.sqrt(TOKENS * similarity * (1 - similarity))

    def compare(table: pa.Table) -> Callable:
        tokens = _tokens(table.column("tokens"))
        return lambda x, others: (tokens[others] == tokens[x]).sum(axis=1) >= least
    return compare


def _full_test(similarity: float, words: int) -> Callable[[pa.Table], Callable]:
    percent = round(similarity * 100)

    def compare(table: pa.Table) -> Callable:
        shingles, borders = shingle_sets(*flat_texts(table.column("text")), words)
        _, numbers = np.unique(shingles, return_inverse=True)
        sizes = np.diff(borders)
        marks = np.zeros(len(shingles) + 1, np.int64)

        def alike(x: int, others: np.ndarray) -> np.ndarray:
            # Sets of too different a size cannot be similar enough.
            near = np.zeros(len(others), bool)
            fit = np.flatnonzero(100 * np.minimum(sizes[others], sizes[x])
                                 >= percent * np.maximum(sizes[others], sizes[x]))
            if len(fit):
                own = numbers[borders[x]:borders[x + 1]]
                marks[own] = 1
                chosen = others[fit]
                starts = np.cumsum(sizes[chosen]) - sizes[chosen]
                places = np.arange(sizes[chosen].sum()) + np.repeat(borders[chosen] - starts, sizes[chosen])
                shared = np.add.reduceat(marks[numbers[places]], starts)
                marks[own] = 0
                near[fit] = 100 * shared >= percent * (sizes[chosen] + sizes[x] - shared)
            return near
        return alike
    return compare


def _candidates(classes: DataFrame, folder: str, similarity: float, recall: float,
                node_rows: int) -> DataFrame:
    """Links (a, b) that connect the classes whose signatures are similar.

    Few trees are enough for pairs compared at the first depth. Each level further down loses
    pairs, so the classes in nodes that branch on take part in more trees: as many as pairs
    need that are compared only at the deepest level reached.
    """
    found, taking, trees, deepest = [], classes, 0, FIRST_DEPTH
    wanted = tree_count(similarity, FIRST_MISSED * (1 - recall), FIRST_DEPTH)
    while trees < wanted:
        nodes = _first_nodes(taking, range(trees, wanted), similarity)
        for depth in range(FIRST_DEPTH, MOST_DEPTH + 1):
            sizes = nodes.groupBy("node").agg(F.count("*").alias("rows")).where("rows > 1")
            nodes = store(nodes.join(sizes, "node").join(classes, "id"), f"{folder}/nodes-{trees}-{depth}")
            small = nodes if depth == MOST_DEPTH else nodes.where(F.col("rows") <= node_rows)
            found.append(_links(_in_blocks(small.drop("rows"), "node", F.lit(1), node_rows),
                                "tokens", _sketch_test(similarity)))
            deepest = max(deepest, depth)
            large = nodes.where(F.col("rows") > node_rows)
            if depth == MOST_DEPTH or large.isEmpty():
                break
            if trees == 0 and depth == FIRST_DEPTH:
                taking = store(classes.join(large.select("id").distinct(), "id", "left_semi"),
                               f"{folder}/crowded")
            nodes = _next_nodes(large, similarity)
        trees = wanted
        if deepest > FIRST_DEPTH:
            wanted = tree_count(similarity, (1 - FIRST_MISSED) * (1 - recall), deepest)
    return reduce(DataFrame.union, found)


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Let Spark filter the larger side of a join by a Bloom filter of the smaller one at any size."""
    setting = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1b")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def group_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY,
                          words: int = SHINGLE_WORDS, recall: float = RECALL,
                          node_rows: int = NODE_ROWS, cluster_bytes: int = CLUSTER_BYTES) -> DataFrame:
    """Components of near-duplicate documents, one row per input row.

    ``documents`` needs an integer doc_id and text; other columns are ignored. Words are cut at
    ASCII white space and compared without regard to the case of A-Z. Two documents are linked
    when their sets of ``words``-word shingles have at least ``similarity`` in common; a text of
    fewer words is one shingle, and one without words, or null, is linked with nothing. Returns
    doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and ``kept`` (true
    for that document). Ids should be distinct: of rows that repeat an id, one stands for the
    links of all. A row without an id joins the component of its text's equals, if there is one.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = store(signatures(documents, words), f"{folder}/signatures")

    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    classes = store(signed.join(sets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                    .where("n_shingles > 0").dropDuplicates(["doc_id"])
                    .select(F.col("doc_id").alias("id"), "tokens"), f"{folder}/classes")

    candidates = _candidates(classes, folder, similarity, recall, node_rows)
    clusters = store(connected_components(candidates), f"{folder}/clusters")

    # Few documents are in a cluster; a Bloom filter of their ids keeps other texts from moving.
    inside = clusters.where("node >= component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    with filtered_joins(spark):
        members = store(documents.join(inside, "doc_id").where("text is not null")
                        .dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id"), f"{folder}/members")
    links = _links(_in_blocks(members, "cluster", F.octet_length("text") + 1, cluster_bytes),
                   "text", _full_test(similarity, words))
    components = connected_components(links)

    named = sets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return (signed.drop("tokens").join(named, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.equal_null("doc_id", "component_id").alias("kept")))
