"""Passages that repeat anywhere in a corpus, found in suffix order.

A byte repeats if it lies in a string of ``length`` bytes that also starts elsewhere. The
suffixes of the corpus, sorted by their first ``length`` bytes and then by place, put
equal strings next to each other. There, a suffix's previous smaller position is its left
neighbour, and the longest previous factor is long enough exactly where the two agree.

The order is built in pieces. Every string of ``length`` bytes belongs to its anchor, the
short gram in it with the smallest hash. Equal strings have equal anchors, so only strings
of one anchor need sorting together, and an anchor that occurs once needs none. A context is
all text whose strings share one anchor occurrence; equal contexts are counted, and only one
of them is sorted. An anchor inside a very common line can stand in more different contexts
than one task can sort; its strings are grouped by their hashes instead, over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text_arrays import (flat_texts, run_bounds, running_hash, stretch_hash, text_groups,
                                    whole_groups)
from podium.session import run_dir
from podium.sources.store import store

MIN_BYTES = 200
GRAM_BYTES = 32
#: Strings sorted at once.
SORT_ROWS = 100_000
#: Most strings of one anchor that are sorted together.
ANCHOR_STRINGS = 500_000
#: Longest stretch hashed at once; positions must fit the low bits of a packed hash.
STRETCH_BYTES = 1 << 23
PLACE_BITS = np.uint64(24)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def find_contexts(data: np.ndarray, offsets: np.ndarray, length: int
                  ) -> tuple[np.ndarray, ...]:
    """All runs of string starts with one anchor: text number, first start, starts, lead, key, hash.

    ``lead`` is how far the anchor lies behind the first start; ``key`` is the anchor's hash and
    ``hash`` that of all bytes of the run's strings.
    """
    gram = min(GRAM_BYTES, length)
    starts = np.arange(max(0, len(data) - length + 1))
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = starts[ends[:len(starts)] - starts >= length]
    if len(starts) == 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sums = running_hash(data)
    places = np.arange(len(data) - gram + 1)
    hashes = stretch_hash(sums, places, places + gram)
    packed = (hashes >> PLACE_BITS << PLACE_BITS) | places.astype(np.uint64)
    lowest = sliding_minimum(packed, length - gram + 1)[starts]
    anchors = (lowest & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    borders = run_bounds(anchors)
    first, last = starts[borders[:-1]], starts[borders[1:] - 1]
    anchors = anchors[borders[:-1]]
    text = np.searchsorted(offsets, first, "right") - 1
    return (text, first - offsets[text], last - first + 1, anchors - first, hashes[anchors],
            stretch_hash(sums, first, last + length))


def corpus_contexts(documents: DataFrame, length: int) -> DataFrame:
    """The contexts of every text: (key, context, doc_id, start, starts, lead)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            for low, high in text_groups(offsets):
                # A very long text is read in stretches that overlap by all but one byte of a string.
                for at in range(offsets[low], max(offsets[high], offsets[low] + 1), STRETCH_BYTES):
                    until = min(at + STRETCH_BYTES + length - 1, offsets[high])
                    part = np.clip(offsets[low:high + 1], at, until) - at
                    text, start, starts, lead, key, context = find_contexts(data[at:until], part, length)
                    start = start + np.maximum(at - offsets[low + text], 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(context.view(np.int64)),
                         batch.column("doc_id").take(pa.array(low + text)), pa.array(start),
                         pa.array(starts.astype(np.int32)), pa.array(lead.astype(np.int32))],
                        ["key", "context", "doc_id", "start", "starts", "lead"])

    return documents.mapInArrow(
        find, "key long, context long, doc_id long, start long, starts int, lead int")


def repeated_starts(texts: list[bytes], order: np.ndarray, length: int, keep_first: bool
                    ) -> np.ndarray:
    """Flags, end to end, for the string starts of ``texts`` that have an earlier match.

    ``order`` ranks the texts by place in the corpus. Without ``keep_first`` the match's own
    start is flagged too, so every copy is, the first included.
    """
    counts = np.array([len(text) - length + 1 for text in texts])
    strings = np.concatenate([np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(text, np.uint8), length) for text in texts])
    strings = np.ascontiguousarray(strings).view(f"S{length}").ravel()
    by_place = np.argsort(np.repeat(order, counts), kind="stable")
    suffixes = by_place[np.argsort(strings[by_place], kind="stable")]
    ordered = strings[suffixes]
    agrees = ordered[1:] == ordered[:-1]
    flags = np.zeros(len(strings), bool)
    flags[suffixes[1:][agrees]] = True
    if not keep_first:
        flags[suffixes[:-1][agrees]] = True
    return flags


def _sort_contexts(slices: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Runs of repeated starts (doc_id, first, last + 1) in the given contexts of shared anchors."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            borders = run_bounds(table.column("key").to_numpy())
            starts = np.cumsum(np.concatenate([[0], table.column("starts").to_numpy()]))
            at = 0
            while at < len(borders) - 1:
                room = np.searchsorted(starts[borders], starts[borders[at]] + SORT_ROWS, "right") - 1
                until = min(max(int(room), at + 1), len(borders) - 1)
                part = table.slice(borders[at], borders[until] - borders[at])
                at = until
                doc_id, start = part.column("doc_id").to_numpy(), part.column("start").to_numpy()
                rank = np.empty(len(start), np.int64)
                rank[np.lexsort([start, doc_id])] = np.arange(len(start))
                flags = repeated_starts(part.column("slice").to_pylist(), rank, length, keep_first)
                counts = part.column("starts").to_numpy()
                owner = np.repeat(np.arange(len(counts)), counts)
                runs = run_bounds(2 * owner + flags)
                first, last = runs[:-1][flags[runs[:-1]]], runs[1:][flags[runs[:-1]]]
                place = start[owner[first]] - (np.cumsum(counts) - counts)[owner[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id[owner[first]]), pa.array(first + place), pa.array(last + place)],
                    ["doc_id", "first", "last"])

    return (slices.repartition("key").sortWithinPartitions("key")
            .mapInArrow(sort, "doc_id long, first long, last long"))


def _match_strings(slices: DataFrame, length: int, keep_first: bool, folder: str) -> DataFrame:
    """The same runs as ``_sort_contexts`` gives, each one start long, without sorting an anchor in one task."""
    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                data = np.frombuffer(b"".join(part.column("slice").to_pylist()), np.uint8)
                counts = part.column("starts").to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(counts)), counts)
                within = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
                # Each slice is longer than its number of starts by all but one byte of a string.
                places = np.arange(len(owner)) + owner * (length - 1)
                hashes = stretch_hash(running_hash(data), places, places + length)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner)), pa.array(hashes.view(np.int64)),
                     part.column("doc_id").take(pa.array(owner)),
                     pa.array(part.column("start").to_numpy()[owner] + within)],
                    ["key", "string", "doc_id", "start"])

    strings = store(slices.mapInArrow(hash_strings, "key long, string long, doc_id long, start long"),
                    f"{folder}/strings")
    earliest = strings.groupBy("key", "string").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("earliest")).where("n > 1")
    matched = strings.join(store(earliest, f"{folder}/earliest"), ["key", "string"])
    if keep_first:
        matched = matched.where(F.struct("doc_id", "start") != F.col("earliest"))
    return matched.select("doc_id", F.col("start").alias("first"), (F.col("start") + 1).alias("last"))


def _cut_slices(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted contexts."""
    asked = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "starts")).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            asked = batch.column("asked")
            owner = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
            key, start, starts = asked.flatten().flatten()
            first = offsets[owner] + start.to_numpy()
            last = first + starts.to_numpy() + length - 1
            for low in range(0, len(owner), 10_000):
                part = slice(low, low + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [key[part], batch.column("doc_id").take(pa.array(owner[part])), start[part], starts[part],
                     pa.array([data[a:b].tobytes() for a, b in zip(first[part], last[part])], pa.binary())],
                    ["key", "doc_id", "start", "starts", "slice"])

    return documents.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(
        cut, "key long, doc_id long, start long, starts int, slice binary")


def remove_repeats(documents: DataFrame, length: int = MIN_BYTES, keep_first: bool = True,
                   anchor_strings: int = ANCHOR_STRINGS) -> DataFrame:
    """Take repeated passages out of documents, one row per input row.

    ``documents`` needs an integer doc_id, distinct and not null, and text; other columns are
    ignored. A byte goes if it lies in a string of ``length`` bytes that also starts at an
    earlier place, by doc_id and then position; without ``keep_first`` at any other place, so
    no copy stays. Strings never cross texts and are judged on the input. Returns doc_id,
    n_bytes, ``removed`` (maximal removed runs as structs of start and end, in UTF-8 bytes) and
    ``kept``, the remaining bytes, which need not be valid UTF-8. A null text is empty, and
    texts shorter than ``length`` stay whole. Rows that repeat an id with the same text count
    as copies; repeating it with other text is not supported.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "repeats")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    contexts = corpus_contexts(documents, length)
    # Stored apart from the join that uses it, so that Spark can split a very common key there.
    shared = store(contexts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"),
                   f"{folder}/shared")
    contexts = store(contexts.join(shared, "key"), f"{folder}/contexts")

    distinct = store(contexts.groupBy("key", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "starts")).alias("holder")),
        f"{folder}/distinct")
    mixed = store(distinct.groupBy("key").agg(F.count("*").alias("n"), F.sum("holder.starts").alias("strings"))
                  .where("n > 1").select("key", (F.col("strings") > anchor_strings).alias("common")),
                  f"{folder}/mixed")
    wanted = distinct.join(mixed, "key").select("key", "common", "holder.*")
    partly = _sort_contexts(_cut_slices(documents, wanted.where("not common"), length), length, keep_first)
    if not mixed.where("common").isEmpty():
        partly = partly.union(_match_strings(_cut_slices(documents, wanted.where("common"), length),
                                             length, keep_first, folder))

    copies = distinct.where("copies > 1").select("key", "context", "holder")
    whole = contexts.join(copies, ["key", "context"])
    if keep_first:
        whole = whole.where((F.col("doc_id") != F.col("holder.doc_id"))
                            | (F.col("start") != F.col("holder.start")))
    whole = whole.select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("starts")).alias("last"))
    runs = whole.union(partly).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            removed, kept = [], []
            for k, runs in enumerate(batch.column("runs")):
                text = data[offsets[k]:offsets[k + 1]]
                spans = cover(runs.values, length) if runs.is_valid else []
                removed.append([{"start": a, "end": b} for a, b in spans])
                cuts = [0, *(place for span in spans for place in span), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return documents.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary")


def cover(runs: pa.StructArray, length: int) -> list[tuple[int, int]]:
    """Maximal stretches covered by the strings that start in the runs [first, last)."""
    first, last = (column.to_numpy() for column in runs.flatten())
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(last[order] + length - 1)
    new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
    return list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))
