"""Languages of documents, as mixtures estimated by expectation-maximisation.

Character n-grams counted over labelled texts give each language a likelihood for
every n-gram. A document is cut into short stretches; each stretch was written in
one language, and the document's language proportions are those that make its
stretches likeliest. Expectation-maximisation finds them; the language with the
smallest share is then dropped for as long as that lowers the penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.text_arrays import FOLDED_VALUES, flat_texts, running_hash, stretch_hash, text_groups

UNDETERMINED = "und"
NGRAM_BYTES = (2, 4)
BUCKETS = 1 << 16
STRETCH_BYTES = 48
SAMPLE_PER_LANGUAGE = 2_000
SPREAD = 64
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of hashed n-grams: one row per bucket, one column per language."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


def ngram_buckets(data: np.ndarray, length: int, buckets: int = BUCKETS) -> np.ndarray:
    """Hash bucket of the n-gram that starts at each byte but the last ``length - 1``."""
    starts = np.arange(max(0, len(data) - length + 1))
    hashes = stretch_hash(running_hash(data, FOLDED_VALUES), starts, starts + length)
    return (hashes & np.uint64(buckets - 1)).astype(np.int64)


def labelled_sample(documents: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """Up to ``rows_per_label`` documents of each label, those whose ids have the lowest hashes.

    The ids are picked first, so only the texts of picked documents are moved. A label's share
    of low hashes is twice what is wanted on average, so no task sorts all ids of a label.
    """
    labelled = documents.select("doc_id", label).where(F.col(label).isNotNull())
    # A label may be on most rows, so the join spreads each one over several keys.
    sizes = labelled.groupBy(label).agg(F.count("*").alias("size")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    hashed = F.xxhash64("doc_id")
    low = (labelled.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(SPREAD)).cast("int"))
           .join(sizes, [label, "part"])
           .where((hashed / F.lit(2.0**64) + 0.5) * F.col("size") <= 2 * rows_per_label)
           .select("doc_id", label).distinct())
    order = Window.partitionBy(label).orderBy(hashed, "doc_id")
    picked = (low.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= rows_per_label).select("doc_id", F.col(label).alias("label")))
    return documents.select("doc_id", "text").join(picked.dropDuplicates(["doc_id"]), "doc_id")


def train_languages(documents: DataFrame, learn_from: Column | None = None,
                    rows_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn n-gram likelihoods from labelled documents (doc_id, text, lang).

    ``learn_from`` says which rows may be used; rows without a lang never are. At most
    ``rows_per_language`` documents of each language are counted.
    """
    rows = documents if learn_from is None else documents.where(learn_from)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            for k, lang in enumerate(batch.column("label").to_pylist()):
                text = data[offsets[k]:offsets[k + 1]]
                total = counts.setdefault(lang, np.zeros(len(NGRAM_BYTES) * BUCKETS, np.int64))
                for n, length in enumerate(NGRAM_BYTES):
                    total[n * BUCKETS:(n + 1) * BUCKETS] += np.bincount(
                        ngram_buckets(text, length), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()),
             pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["lang", "counts"])

    def add_up(counts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(own.as_buffer(), np.int64) for own in counts.column("counts"))
        return pa.table({"lang": counts.column("lang")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    sample = labelled_sample(rows, "lang", rows_per_language).repartition(8)
    schema = "lang string, counts binary"
    # One row per language reaches the driver, a column of the model.
    totals = {lang: np.frombuffer(counts, np.int64) for lang, counts in
              sample.mapInArrow(count, schema).groupBy("lang").applyInArrow(add_up, schema).collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros((len(NGRAM_BYTES) * BUCKETS, 0), np.float32))
    table = np.stack([totals[lang] for lang in languages], axis=1).astype(np.float64)
    table = table.reshape(len(NGRAM_BYTES), BUCKETS, -1) + 0.5
    table = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, table.reshape(-1, len(languages)).astype(np.float32))


def stretch_likelihoods(data: np.ndarray, offsets: np.ndarray, model: LanguageModel
                        ) -> tuple[np.ndarray, np.ndarray]:
    """Text number and log-likelihood per language of every stretch of the texts.

    An n-gram belongs to the stretch it starts in; those that reach into the next text
    are left out. Overlapping n-grams repeat what their neighbours say, so a stretch's
    sum is divided by the number of n-grams that share a byte.
    """
    lengths = np.diff(offsets)
    per_text = -(-lengths // STRETCH_BYTES)
    text = np.repeat(np.arange(len(lengths)), per_text)
    first = np.cumsum(per_text) - per_text
    starts = offsets[:-1][text] + (np.arange(len(text)) - first[text]) * STRETCH_BYTES
    total = np.zeros((len(text), len(model.languages)))
    if len(text) == 0:
        return text, total
    left = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    for n, length in enumerate(NGRAM_BYTES):
        if len(data) < length:
            continue
        values = model.log_likelihoods[n * BUCKETS + ngram_buckets(data, length)]
        values[left[:len(values)] < length] = 0
        values = np.concatenate([values, np.zeros((length - 1, values.shape[1]), np.float32)])
        total += np.add.reduceat(values, starts, axis=0, dtype=np.float64) / length
    return text, total / len(NGRAM_BYTES)


def mixtures(text: np.ndarray, likelihoods: np.ndarray, texts: int, rounds: int = 20
             ) -> np.ndarray:
    """Language proportions of each text, zero for languages outside its selected set."""
    languages = likelihoods.shape[1]
    borders = np.searchsorted(text, np.arange(texts))
    filled = np.flatnonzero(np.bincount(text, minlength=texts))
    best = likelihoods.max(axis=1, keepdims=True) if languages else likelihoods
    weights = np.exp(likelihoods - best)
    stretches = np.bincount(text, minlength=texts)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(rounds):
            joint = weights * shares[text]
            total = joint.sum(axis=1, keepdims=True) + 1e-300
            shares[filled] = np.add.reduceat(joint / total, borders[filled], axis=0) / \
                stretches[filled, None]
        fitted = np.zeros(texts)
        fitted[filled] = np.add.reduceat(
            np.log((weights * shares[text]).sum(axis=1) + 1e-300), borders[filled])
        return shares, fitted - 0.5 * (allowed.sum(axis=1) - 1) * np.log(stretches + 1.0)

    allowed = np.ones((texts, languages))
    shares, score = fit(allowed)
    for _ in range(languages - 1):
        fewer = allowed.copy()
        fewer[np.arange(texts), np.where(allowed > 0, shares, 2.0).argmin(axis=1)] = 0
        fewer[allowed.sum(axis=1) == 1] = allowed[allowed.sum(axis=1) == 1]
        new_shares, new_score = fit(fewer)
        better = new_score >= score
        if not better.any():
            break
        allowed[better], shares[better], score[better] = (
            fewer[better], new_shares[better], new_score[better])
    return shares


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every document, one row per input row.

    ``documents`` needs doc_id and text; other columns are ignored. Returns doc_id,
    lang_pred, score (that language's share of the text) and ``languages`` (the selected
    set, largest share first). A text that is null, empty or without letters is ``und``
    with score 0, as is every text under a model that learned no language.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            lettered = np.array([bool(text and LETTER.search(text))
                                 for text in batch.column("text").to_pylist()], bool)
            shares = np.zeros((len(lettered), len(model.languages) + 1))
            for first, last in text_groups(offsets) if model.languages else ():
                own = offsets[first:last + 1] - offsets[first]
                text, values = stretch_likelihoods(data[offsets[first]:offsets[last]], own, model)
                shares[first:last, :-1] = mixtures(text, values, last - first)
            shares[~lettered] = 0
            best = np.where(lettered & bool(model.languages), shares.argmax(axis=1), len(names) - 1)
            order = np.argsort(-shares, axis=1, kind="stable")
            chosen = [names[row[:n]].tolist() for row, n in zip(order, (shares > 0.01).sum(axis=1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()),
                 pa.array(np.clip(shares[np.arange(len(best)), best], 0, 1)),
                 pa.array(chosen, pa.list_(pa.string()))],
                ["doc_id", "lang_pred", "score", "languages"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, languages array<string>")
