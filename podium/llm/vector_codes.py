"""Vectors as short codes: each part of a vector becomes the place of the nearest codebook entry.

The codebooks are fitted in rounds. A round needs, per entry, the sum and the count of the
parts nearest to it. Blocks of vectors are stored once as trees of balls, one tree for each
part position, whose nodes keep the sum and the count of their points. A ball is handed down
the tree with the entries that can still be nearest to any of its points. Once a single entry
is left, the ball is added to it whole, without a look at the points.

A tree is built from the middle. About sqrt(n) anchors are set, each at the point farthest from
its own anchor, and take over the points that are nearer to them. The anchors' balls are then
paired upwards, always the two that fit into the smallest ball, and split again downwards while
they hold many points.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.store import store

BLOCK_ROWS = 2_048
LEAF_POINTS = 64


@dataclass
class BallTree:
    """Balls over the points of a block. Each ball's points lie side by side in ``points``."""

    points: np.ndarray   # integer points
    order: np.ndarray    # the row of the block that each point comes from
    first: np.ndarray    # by ball: its points are first to last, the end not included
    last: np.ndarray
    inner: np.ndarray    # by ball: its two smaller balls, or -1 twice
    sums: np.ndarray     # by ball: the sum of its points
    center: np.ndarray
    radius: np.ndarray


def set_anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor number of each point, for up to ``count`` anchors; fewer if few points differ."""
    owner = np.zeros(len(points), np.int64)
    anchors = [points[0]]
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(anchors) < count and distance.max() > 0:
        anchor = points[distance.argmax()]
        # Points nearer to their anchor than half way to the new one stay, unseen.
        half_way = np.linalg.norm(np.array(anchors) - anchor, axis=1)[owner] / 2
        seen = np.flatnonzero(distance > half_way)
        new = np.linalg.norm(points[seen] - anchor, axis=1)
        nearer = new < distance[seen]
        owner[seen[nearer]], distance[seen[nearer]] = len(anchors), new[nearer]
        anchors.append(anchor)
    return owner


def _pair_up(points: np.ndarray, groups: list) -> tuple:
    """Join (rows, subtree) groups two by two, always the pair in the smallest ball, into one tree."""
    centers = np.array([points[rows].mean(axis=0) for rows, _ in groups])
    radii = np.array([np.linalg.norm(points[rows] - center, axis=1).max()
                      for (rows, _), center in zip(groups, centers)])
    sizes = np.array([len(rows) for rows, _ in groups])
    trees = [tree for _, tree in groups]
    span = np.linalg.norm(centers[:, None] - centers, axis=2) + radii[:, None] + radii
    np.fill_diagonal(span, np.inf)
    for _ in range(len(trees) - 1):
        one, two = divmod(int(span.argmin()), len(trees))
        trees[one] = (trees[one], trees[two])
        middle = (centers[one] * sizes[one] + centers[two] * sizes[two]) / (sizes[one] + sizes[two])
        radii[one] = max(np.linalg.norm(middle - centers[one]) + radii[one],
                         np.linalg.norm(middle - centers[two]) + radii[two])
        centers[one], sizes[one] = middle, sizes[one] + sizes[two]
        span[two] = span[:, two] = np.inf
        gone = np.isinf(span[one])
        span[one] = np.where(gone, np.inf, np.linalg.norm(centers - middle, axis=1) + radii + radii[one])
        span[:, one] = span[one]
    return trees[int(sizes.argmax())]


def _split(points: np.ndarray, rows: np.ndarray):
    """The tree over ``rows``: nested pairs with arrays of rows as leaves."""
    if len(rows) <= LEAF_POINTS:
        return rows
    owner = set_anchors(points[rows], int(len(rows) ** 0.5) + 1)
    if not owner.any():
        return rows
    groups = [rows[owner == anchor] for anchor in range(owner.max() + 1)]
    return _pair_up(points, [(group, _split(points, group)) for group in groups if len(group)])


def grow_tree(points: np.ndarray) -> BallTree:
    """The tree of balls over integer ``points``, one row each."""
    tree = _split(points.astype(np.float64), np.arange(len(points)))
    order, first, last, inner = [], [], [], []
    waiting = [(tree, None)]
    size = 0
    while waiting:
        tree, parent = waiting.pop()
        if tree is None:
            last[parent] = size
            continue
        ball = len(first)
        first.append(size)
        last.append(size)
        inner.append([])
        if parent is not None:
            inner[parent].append(ball)
        if isinstance(tree, tuple):
            waiting += [(None, ball), (tree[1], ball), (tree[0], ball)]
        else:
            order.append(tree)
            size += len(tree)
            last[ball] = size
    order, first, last = np.concatenate(order), np.array(first), np.array(last)
    points = points[order]
    running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0, dtype=np.int64)])
    sums = running[last] - running[first]
    center = sums / (last - first)[:, None]
    radius = np.array([np.linalg.norm(points[start:stop] - middle, axis=1).max()
                       for start, stop, middle in zip(first, last, center)])
    return BallTree(points, order, first, last, np.array([pair or [-1, -1] for pair in inner]), sums, center, radius)


def share_out(tree: BallTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which balls and which single points go to which entry of ``book``: balls, entries, points, entries.

    The nearest entry takes a point, the first of several equally near.
    """
    gaps = np.linalg.norm(book[:, None] - book, axis=2)
    balls, able = np.zeros(1, np.int64), np.ones((1, len(book)), bool)
    whole, owners, points, entries = [], [], [], []
    while len(balls):
        far = ((tree.center[balls][:, None] - book) ** 2).sum(axis=2)
        far[~able] = np.inf
        best = far.argmin(axis=1)
        lead = far - far[np.arange(len(balls)), best][:, None]
        # Over a ball, the lead of the best entry shrinks by at most this much. The rest
        # is room for rounding: an entry stays unless it is clearly farther everywhere.
        slack = 2 * tree.radius[balls][:, None] * gaps[best] + 1e-9 * far.min(axis=1)[:, None] + 1e-3
        able &= ~(lead > slack * (1 + 1e-9))
        owned = able.sum(axis=1) == 1
        whole.append(balls[owned])
        owners.append(best[owned])
        leaf = ~owned & (tree.inner[balls, 0] < 0)
        for ball, choice in zip(balls[leaf], able[leaf]):
            choice = np.flatnonzero(choice)
            own = tree.points[tree.first[ball]:tree.last[ball]]
            near = ((own[:, None] - book[choice]) ** 2).sum(axis=2).argmin(axis=1)
            points.append(np.arange(tree.first[ball], tree.last[ball]))
            entries.append(choice[near])
        going = ~owned & ~leaf
        balls, able = tree.inner[balls[going]].ravel(), np.repeat(able[going], 2, axis=0)
    none = [np.zeros(0, np.int64)]
    return tuple(np.concatenate(none + found) for found in (whole, owners, points, entries))


def entry_totals(tree: BallTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and count of the points nearest to each entry."""
    balls, owners, points, entries = share_out(tree, book)
    sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
    np.add.at(sums, owners, tree.sums[balls])
    np.add.at(counts, owners, tree.last[balls] - tree.first[balls])
    np.add.at(sums, entries, tree.points[points])
    np.add.at(counts, entries, 1)
    return sums, counts


def nearest_entries(tree: BallTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of the block, and its squared distance."""
    balls, owners, points, entries = share_out(tree, book)
    places = np.zeros(len(tree.points), np.int64)
    for ball, owner in zip(balls, owners):
        places[tree.first[ball]:tree.last[ball]] = owner
    places[points] = entries
    errors = ((tree.points - book[places]) ** 2).sum(axis=1)
    back = np.argsort(tree.order)
    return places[back], errors[back]


def _pack(trees: list[BallTree]) -> bytes:
    packed = io.BytesIO()
    np.savez(packed, **{f"{field.name}{part}": getattr(tree, field.name)
                        for part, tree in enumerate(trees) for field in fields(BallTree)})
    return packed.getvalue()


def _unpack(packed: bytes, parts: int) -> list[BallTree]:
    with np.load(io.BytesIO(packed)) as arrays:
        return [BallTree(**{field.name: arrays[f"{field.name}{part}"] for field in fields(BallTree)})
                for part in range(parts)]


def store_trees(vectors: DataFrame, parts: int, width: int, scale: int) -> DataFrame:
    """Blocks of vectors with their ids, labels and one tree per part, in the shared folder."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                found = block.column("embedding")
                if (found.value_lengths().to_numpy() != width).any():
                    raise ValueError(f"all vectors must have {width} components, like that of the smallest id")
                values = np.floor(found.flatten().to_numpy().astype(np.float64) * scale).reshape(-1, width)
                if 4 * np.abs(values).max() ** 2 * width >= 2 ** 62:
                    raise ValueError("vectors with such large components have errors beyond 64 bits")
                trees = [grow_tree(part) for part in np.split(values.astype(np.int64), parts, axis=1)]
                whole = pa.array([0, block.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(whole, block.column("vec_id")),
                     pa.ListArray.from_arrays(whole, block.column("label")), pa.array([_pack(trees)], pa.binary())],
                    ["vec_id", "label", "trees"])

    kinds = dict(vectors.dtypes)
    blocks = vectors.select("vec_id", "label", "embedding").mapInArrow(
        grow, f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees binary")
    return store(blocks, f"{run_dir(vectors.sparkSession, 'vector-codes')}/trees")


def refine(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, length = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                for part, tree in enumerate(_unpack(packed.as_py(), parts)):
                    more = entry_totals(tree, codebooks[part])
                    sums[part] += more[0]
                    counts[part] += more[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(sums.size)), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), length))],
            ["place", "total", "parts"])

    # As many rows as the codebooks have numbers, however many vectors there are.
    found = (blocks.select("trees").mapInArrow(total, "place long, total long, parts long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts"))
             .where("parts > 0").collect())
    refined = codebooks.copy().ravel()
    for row in found:
        refined[row["place"]] = row["total"] // row["parts"]
    return refined.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: by part, entry and component.

    ``vectors`` needs vec_id, embedding (of one length, a multiple of ``parts``) and label;
    other columns are ignored. Components count as floor(``scale`` * x). Vectors that are null,
    empty or hold a null or non-finite component take no part. The codebooks start from the
    ``entries`` smallest ids (null ids last, repeated ones by vector) and are refined in
    ``rounds``; an entry that no part is nearest to stays. Returns a row per vector: vec_id,
    label, code (one place per part) and error, the squared distance to the chosen entries.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where((F.size("embedding") > 0) & finite).select("vec_id", "label", "embedding")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).collect()
    kinds = dict(vectors.dtypes)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code array<int>, error long"
    if not first:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    width = len(first[0]["embedding"])
    if any(len(row["embedding"]) != width for row in first) or width % parts:
        raise ValueError(f"vectors need one length that {parts} divides")
    start = np.floor(np.array([row["embedding"] for row in first], np.float64) * scale).astype(np.int64)
    codebooks = np.stack(np.split(start, parts, axis=1))
    blocks = store_trees(whole, parts, width, scale)
    for _ in range(rounds):
        codebooks = refine(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [nearest_entries(tree, book) for tree, book in
                         zip(_unpack(batch.column("trees")[row].as_py(), parts), codebooks)]
                codes = np.stack([places for places, _ in found], axis=1).astype(np.int32)
                borders = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[row].values, batch.column("label")[row].values,
                     pa.ListArray.from_arrays(borders, pa.array(codes.ravel())),
                     pa.array(sum(errors for _, errors in found))], ["vec_id", "label", "code", "error"])

    coded = store(blocks.mapInArrow(encode, schema), f"{run_dir(spark, 'vector-codes')}/codes")
    return coded, codebooks
