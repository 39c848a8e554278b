"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the unlabelled texts hold good ones too, in a share given by
the class prior. The risk on bad texts is therefore the risk of calling unlabelled texts
bad, less that share of the risk on good texts. With a flexible model this difference can
fall below zero, which only means overfitting; the non-negative estimator then steps back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text_arrays import (BYTE_VALUES, byte_set, find_words, flat_texts, running_hash,
                                    stretch_hash, text_groups)

BUCKETS = 1 << 10
GRAM_BYTES = 3
SAMPLE_ROWS = 4_000
WORD_BYTES = ~byte_set((0x09, 0x0D), (0x20, 0x20))
CLASSES = np.stack([byte_set((0x41, 0x5A)), byte_set((0x61, 0x7A)), byte_set((0x30, 0x39)),
                    byte_set((0x80, 0xFF)), byte_set((0x20, 0x20)), byte_set((0x0A, 0x0A)),
                    byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))])
FEATURES = BUCKETS + len(CLASSES) + 4


@dataclass(frozen=True)
class QualityModel:
    """A linear score over scaled features, and the class prior it was trained with."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance that each text is good."""
        total = ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text: shares of byte trigrams and byte classes, and word habits."""
    texts = len(offsets) - 1
    size = np.diff(offsets)
    features = np.zeros((texts, FEATURES), np.float32)
    owner = np.repeat(np.arange(texts), size)
    if len(data) >= GRAM_BYTES:
        starts = np.arange(len(data) - GRAM_BYTES + 1)
        grams = stretch_hash(running_hash(data), starts, starts + GRAM_BYTES) & np.uint64(BUCKETS - 1)
        own = owner[GRAM_BYTES - 1:] == owner[:len(starts)]
        counts = np.bincount((owner[:len(starts)] * BUCKETS + grams.astype(np.int64))[own],
                             minlength=texts * BUCKETS).reshape(texts, BUCKETS)
        features[:, :BUCKETS] = np.sqrt(counts / np.maximum(size, 1)[:, None])
    for k, members in enumerate(CLASSES):
        features[:, BUCKETS + k] = np.bincount(owner, members[data], texts) / np.maximum(size, 1)
    starts, ends, owner = find_words(data, offsets, WORD_BYTES)
    hashes = stretch_hash(running_hash(data, BYTE_VALUES), starts, ends)
    words = np.maximum(np.bincount(owner, minlength=texts), 1)
    order = np.lexsort([hashes, owner])
    again = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    features[:, -4] = np.bincount(owner[order][1:][again], minlength=texts) / words
    features[:, -3] = np.bincount(owner[1:][twice], minlength=texts) / words
    features[:, -2] = np.log1p(np.bincount(owner, ends - starts, texts) / words)
    features[:, -1] = np.log1p(size) / 10
    return features


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 60,
                            rate: float = 0.01, decay: float = 0.01, seed: int = 7) -> np.ndarray:
    """Weights (the last is the intercept) that minimise the non-negative risk.

    Adam steps over small batches keep moving around the minimum, so the weights of the second
    half of all steps are averaged.
    """
    random = np.random.default_rng(seed)
    good = np.hstack([good, np.ones((len(good), 1), good.dtype)])
    unlabelled = np.hstack([unlabelled, np.ones((len(unlabelled), 1), good.dtype)])
    weights = np.zeros(good.shape[1])
    first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
    batches = max(1, len(unlabelled) // 256)
    chance = lambda rows: 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
    average, steps = np.zeros_like(weights), 0
    for turn in range(rounds):
        for p, u in zip(np.array_split(random.permutation(len(good)), batches),
                        np.array_split(random.permutation(len(unlabelled)), batches)):
            p, u = good[p], unlabelled[u]
            if len(p) == 0 or len(u) == 0:
                continue
            on_good, on_unlabelled = chance(p), chance(u)
            # Logistic losses: -log(chance) for calling a text good, -log(1 - chance) for bad.
            bad_risk = (-np.log1p(-on_unlabelled + 1e-12).mean()
                        + prior * np.log1p(-on_good + 1e-12).mean())
            bad_slope = u.T @ on_unlabelled / len(u) - prior * (p.T @ on_good) / len(p)
            slope = (prior * (p.T @ (on_good - 1)) / len(p) + bad_slope) if bad_risk >= 0 else -bad_slope
            slope[:-1] += decay * weights[:-1]
            step += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope**2
            weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            if 2 * turn >= rounds:
                average += weights
                steps += 1
    return average / max(steps, 1)


def train_quality(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from documents (doc_id, text) whose label (doc_id, quality) is 1, and from others.

    ``learn_from`` says which rows, by doc_id, may be used. At most ``sample_rows`` good texts and
    twice as many unlabelled ones, taken without regard to their label, are used. The class prior
    is the share of 1 among all labels that may be used. None if no good text is labelled.
    """
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    texts = documents.select("doc_id", "text")
    if learn_from is not None:
        labels, texts = labels.where(learn_from), texts.where(learn_from)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy(*order).limit(sample_rows)
    others = texts.select("doc_id").where("doc_id is not null").distinct().orderBy(
        F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(2 * sample_rows)
    picked = good.withColumn("good", F.lit(True)).union(others.withColumn("good", F.lit(False)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(*flat_texts(batch.column("text"))).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array([row.tobytes() for row in features], pa.binary())],
                ["good", "features"])

    prior = labels.agg(F.avg("quality")).first()[0]
    rows = (texts.join(picked, "doc_id").select("good", "text")
            .mapInArrow(measure, "good boolean, features binary").toArrow())
    known = rows.column("good").to_numpy(zero_copy_only=False).astype(bool)
    if not known.any():
        return None
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float16)
    features = features.reshape(-1, FEATURES).astype(np.float32)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    scaled = (features - mean) / scale
    weights = fit_positive_unlabelled(scaled[known], scaled[~known], float(prior))
    return QualityModel(weights, mean, scale, float(prior))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score every document (doc_id, text) from 0 to 1, higher for better, one row per input row.

    Other columns are ignored. A null text scores like an empty one. Without a model, because no
    good text was labelled, every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            scores = np.full(batch.num_rows, 0.5)
            for low, high in text_groups(offsets) if model else ():
                scores[low:high] = model.score(
                    text_features(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
