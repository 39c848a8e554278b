"""Vector codes against plain rounds over all vectors."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from podium.llm import jobs
from podium.llm.vector_codes import compress_vectors, entry_totals, grow_tree, nearest_entries

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _nearest(part, book):
    distances = ((part[:, None] - book) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def _expected(rows):
    rows = sorted((row for row in rows if row[1] and all(x is not None and np.isfinite(x) for x in row[1])),
                  key=lambda row: (row[0] is None, row[0], row[1]))
    numbers = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 4096).astype(np.int64)
    parts = np.split(numbers, 8, axis=1)
    books = [part[:16].copy() for part in parts]
    for _ in range(6):
        for part, book in zip(parts, books):
            places, _ = _nearest(part, book)
            for entry in set(places.tolist()):
                own = part[places == entry]
                book[entry] = own.sum(axis=0) // len(own)
    found = [_nearest(part, book) for part, book in zip(parts, books)]
    errors = sum(errors for _, errors in found).tolist()
    by_label = Counter()
    for row, error in zip(rows, errors):
        by_label[row[2]] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    codes = ["".join(f"{places[at]:02x}" for places, _ in found) for at in range(len(rows))]
    return Counter((row[0], code, error, by_label[row[2]], digest) for row, code, error in zip(rows, codes, errors))


def _vectors(count, seed=1):
    draw, rows = random.Random(seed), []
    for vec_id in range(count):
        # Few different values, so that equal distances are common.
        step = draw.choice([0.5, 0.25, 0.001])
        vector = [float(np.float32(step * draw.randint(-2, 2))) for _ in range(16)]
        rows.append((vec_id + 2 ** 60, vector, draw.choice([None, 1, 2]), "x"))
    return rows


@pytest.mark.parametrize("count", [5, 700])
def test_codes_match_plain_rounds(spark, tmp_path, count):
    rows = _vectors(count)
    # Repeated rows, a row without an id and vectors that take no part.
    rows += [rows[3], rows[4], (None, rows[0][1], 1, "x"), (1, None, 1, "x"), (2, [], 1, "x"),
             (3, [1.0] * 15 + [None], 1, "x"), (4, [1.0] * 15 + [float("nan")], 1, "x"),
             (5, [1.0] * 15 + [float("-inf")], 1, "x")]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert Counter(map(tuple, jobs.embedding_codes(spark, str(tmp_path)).collect())) == _expected(rows)


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x")], VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.embedding_codes(spark, str(tmp_path)).count() == 0


def test_vectors_of_other_lengths_are_refused(spark):
    rows = spark.createDataFrame([(1, [1.0] * 8, 1, "x"), (2, [1.0] * 16, 1, "x")], VECTORS)
    with pytest.raises(ValueError, match="one length"):
        compress_vectors(rows)


def test_trees_give_whole_balls_away():
    draw = np.random.default_rng(4)
    points = (draw.normal(size=(2_000, 4)) * 30 + draw.integers(0, 6, (2_000, 1)) * 1_000).astype(np.int64)
    points[:300] = points[0]
    book = points[[5, 700, 900, 900, 1_500]]
    tree = grow_tree(points)
    places, errors = _nearest(points, book)
    assert [x.tolist() for x in nearest_entries(tree, book)] == [places.tolist(), errors.tolist()]
    sums, counts = entry_totals(tree, book)
    assert counts.tolist() == np.bincount(places, minlength=5).tolist()
    assert sums.tolist() == [points[places == entry].sum(axis=0).tolist() for entry in range(5)]
