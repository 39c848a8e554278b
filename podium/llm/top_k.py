"""Exact nearest vectors by inner product, without random access.

Vectors are compared block by block. For a query, each of several lists ranks the
block's vectors by their score in one slice of the dimensions. The lists are read from
the top in step. What has been read bounds each vector's total from below and above;
once the k-th best lower bound beats the upper bound of everything else, reading stops
and the few vectors still in question get their exact totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTS = 4
BLOCK_ROWS = 2_048
QUERIES_AT_ONCE = 32
#: Queries sent to all blocks together, at 8 bytes a component.
PORTION_BYTES = 1 << 25


def ranked_lists(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs that can be among a query's k best totals, ties included.

    ``scores`` holds integer scores by query, list and vector; a vector's total is the sum
    over the lists. Every vector that is among a query's k best is returned.
    """
    queries, _, vectors = scores.shape
    # In rising order: a list is read from its end, and read so far is all that scores at
    # least as high as the place reached.
    ranked = np.sort(scores, axis=2)
    lowest = ranked[:, :, :1]
    open_queries, found = np.arange(queries), []
    depth = min(vectors, max(4 * k, 16))
    while len(open_queries):
        part, frontier = scores[open_queries], ranked[open_queries, :, vectors - depth, None]
        seen = part >= frontier
        lower = np.where(seen, part, lowest[open_queries]).sum(axis=1)
        upper = np.where(seen, part, frontier).sum(axis=1)
        bar = np.partition(lower, vectors - k, axis=1)[:, vectors - k] if vectors > k else lower.min(axis=1)
        open_pairs = upper >= bar[:, None]
        done = (open_pairs.sum(axis=1) <= 8 * k) | (depth == vectors)
        rows, columns = np.nonzero(open_pairs[done])
        found.append((open_queries[done][rows], columns))
        open_queries, depth = open_queries[~done], min(vectors, 2 * depth)
    return np.concatenate([q for q, _ in found]), np.concatenate([v for _, v in found])


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> pd.DataFrame:
    """Each query's k best vectors of a block, by score, then smaller id; never itself."""
    found = []
    # Single precision holds integers below 2^24 exactly, double precision those below 2^53.
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
    if largest >= 2 ** 62:
        raise ArithmeticError("vectors with such large components have scores beyond 64 bits")
    kind = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    slices = np.array_split(np.arange(vectors.shape[1]), min(LISTS, vectors.shape[1]))
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        chunk = queries[first:first + QUERIES_AT_ONCE]
        scores = np.stack([chunk[:, own] @ vectors[:, own].T for own in slices], axis=1)
        # One more than k, as the query itself may be among them.
        rows, columns = ranked_lists(scores, k + 1)
        found.append(pd.DataFrame({"query_id": query_ids[first + rows], "vec_id": ids[columns],
                                   "score": scores[rows, :, columns].sum(axis=1).astype(np.int64)}))
    pairs = pd.concat(found)
    pairs = pairs[pairs["query_id"] != pairs["vec_id"]]
    pairs = pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return pairs.groupby("query_id").head(k)


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component as floor(scale * x); incomplete vectors are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        .alias("vector"))


def _blocks(vectors: DataFrame, blocks: int, tasks: int) -> DataFrame:
    """Vectors of equal length gathered into ``blocks`` blocks, which ``tasks`` tasks hold."""
    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .repartition(tasks, "block").groupBy("width", "block")
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("members"))
            .select("width", "block", F.col("members.vec_id").alias("ids"), F.flatten("members.vector").alias("rows")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    ``vectors`` needs an integer vec_id and embedding; ``is_query`` picks the queries among
    them. Components are turned into integers, floor(scale * x), so scores are exact. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query with
    fewer than k others gets them all. A query never finds its own vec_id. Vectors that are
    null, empty, or hold null or non-finite components take no part, and vectors of
    different lengths do not meet. Of rows that repeat a vec_id, the smallest vector stands for
    all, and it is a query if any of them is. Scores beyond 64 bits raise an error.

    Blocks of vectors stay where they are. The queries are sent to them in portions of
    :data:`PORTION_BYTES`, and only each task's k best of a query are moved again.
    """
    asked = F.coalesce(is_query, F.lit(False))
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_if(asked).alias("queries"),
                       F.coalesce(F.sum(F.when(asked, 8 * F.size("embedding"))), F.lit(0)).alias("bytes")).first()
    usable = (scaled_vectors(vectors.select("vec_id", "embedding"), scale)
              .groupBy("vec_id", F.size("vector").alias("width")).agg(F.min("vector").alias("vector")))
    query_ids = vectors.where(asked).select("vec_id").distinct()
    portions = max(1, -(-size["bytes"] // PORTION_BYTES))
    # Every portion has as many blocks of queries as any other.
    query_blocks = portions * max(1, -(-size["queries"] // (portions * block_rows)))
    tasks = vectors.sparkSession.sparkContext.defaultParallelism * 4
    blocks = _blocks(usable, max(1, -(-size["rows"] // block_rows)), tasks).drop("block")
    queries = _blocks(usable.join(query_ids, "vec_id", "left_semi"), query_blocks, tasks).select(
        "width", "block", F.col("ids").alias("query_ids"), F.col("rows").alias("queries"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield best_in_block(np.asarray(row.queries).reshape(-1, row.width), np.asarray(row.query_ids),
                                    np.asarray(row.rows).reshape(-1, row.width), np.asarray(row.ids), k)

    def nearest(portion: int) -> DataFrame:
        sent = queries.where(F.col("block") % portions == portion).drop("block")
        return blocks.join(F.broadcast(sent), "width").mapInPandas(compare, "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, map(nearest, range(portions)))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
