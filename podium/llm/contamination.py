"""Benchmark passages in documents, found by Wu-Manber search over words.

All windows of a benchmark item's words are patterns. A table says, for each block of
two words, how far the search may move on because no pattern holds that block nearer
its end. Where the move is zero, the block ends some pattern; the window's hash picks
the patterns that could stand there, and comparing their words decides. The search
runs over many stretches of text side by side, one array step at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.text_arrays import (FOLDED_VALUES, byte_set, find_words, flat_texts, mix,
                                    run_bounds, running_hash, stretch_hash, text_groups)
from podium.session import run_dir
from podium.sources.store import store

WINDOW_WORDS = 13
#: Digits, letters and every non-ASCII character.
WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LANE_WORDS = 256
#: Benchmark text searched for at once; more is searched in several blocks.
BLOCK_BYTES = 16 << 20
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Words:
    """All words of some texts: their letters end to end in lower case, and a hash of each."""

    letters: bytes
    starts: np.ndarray   # of each word in the letters, and the end of the last
    hashes: np.ndarray
    owner: np.ndarray    # the text that each word is from

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of the UTF-8 texts between ``offsets``."""
        starts, ends, owner = find_words(data, offsets, WORD_BYTES)
        hashes = stretch_hash(running_hash(data, FOLDED_VALUES), starts, ends)
        return cls(_LOWER[data[WORD_BYTES[data]]].tobytes(), np.append(0, np.cumsum(ends - starts)), hashes, owner)

    def window(self, first: int, length: int) -> tuple[bytes, bytes]:
        """The letters and the inner borders of ``length`` words: equal for equal words only."""
        borders = self.starts[first:first + length + 1]
        return self.letters[borders[0]:borders[-1]], (borders - borders[0]).tobytes()


@dataclass
class Patterns:
    """The different windows of one length, and the tables that find them."""

    length: int
    words: Words          # the benchmark's
    blocks: np.ndarray    # hashes of all blocks of words, sorted
    shifts: np.ndarray    # how far each block is from the end of the nearest window at least
    hashes: np.ndarray    # hashes of all windows, sorted
    firsts: np.ndarray    # the first word of a window with each hash
    items: np.ndarray     # the items that hold each window, side by side
    borders: np.ndarray   # where each window's items begin

    @classmethod
    def build(cls, length: int, words: Words, chosen: np.ndarray) -> Patterns:
        """Tables for the windows within the ``chosen`` texts, given as one flag per word."""
        size, owner = min(2, length), words.owner
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        at = np.flatnonzero(chosen[:len(owner) - size + 1] & (owner[:len(owner) - size + 1] == owner[size - 1:]))
        # Windows start at every word, so only blocks at the start of a text are far from an end.
        shifts = np.maximum(length - size - place[at], 0).astype(np.uint8)
        order = np.lexsort([shifts, values := block_hashes(words.hashes, size)[at]])
        runs = run_bounds(values[order])[:-1]
        at = np.flatnonzero(chosen[:len(owner) - length + 1] & (owner[:len(owner) - length + 1] == owner[length - 1:]))
        windows = block_hashes(words.hashes, length)[at]
        by_hash = np.lexsort([owner[at], windows])
        at, windows = at[by_hash], windows[by_hash]
        new = np.append(True, (windows[1:] != windows[:-1]) | (owner[at[1:]] != owner[at[:-1]]))
        at, windows = at[new], windows[new]
        borders = run_bounds(windows)
        return cls(length, words, values[order][runs], shifts[order][runs], windows[borders[:-1]],
                   at[borders[:-1]].astype(np.int32), owner[at].astype(np.int32), borders)


def block_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    return mix(total)


def build_patterns(texts: list[str | None], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables for the windows of benchmark texts; one set per window length."""
    words = Words.of(*flat_texts(pa.array(texts, pa.string())))
    lengths = np.minimum(np.bincount(words.owner, minlength=len(texts)), window)[words.owner]
    return [Patterns.build(int(length), words, lengths == length) for length in np.unique(lengths)]


def search(words: Words, patterns: Patterns) -> list[tuple[int, int]]:
    """(first word, pattern) of all windows in ``words`` that are a pattern's."""
    hashes, owner = words.hashes, words.owner
    length, block = patterns.length, min(2, patterns.length)
    count = len(hashes) - length + 1
    if count <= 0:
        return []
    blocks = block_hashes(hashes, block)
    found = []
    # Each lane owns the windows that end within its stretch of words.
    at = np.arange(length - 1, len(hashes), LANE_WORDS)
    stop = np.minimum(at + LANE_WORDS, len(hashes))
    while len(at):
        values = blocks[at - block + 1]
        place = np.minimum(np.searchsorted(patterns.blocks, values), len(patterns.blocks) - 1)
        shift = np.where(patterns.blocks[place] == values, patterns.shifts[place], length - block + 1)
        found.append(at[shift == 0] - length + 1)
        at = at + np.maximum(shift, 1)
        live = at < stop
        at, stop = at[live], stop[live]
    first = np.sort(np.concatenate(found))
    first = first[owner[first] == owner[first + length - 1]]
    windows = np.zeros(len(first), np.uint64)
    for k in range(length):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[first + k]
    windows = mix(windows)
    place = np.minimum(np.searchsorted(patterns.hashes, windows), len(patterns.hashes) - 1)
    likely = patterns.hashes[place] == windows
    return [(at, pattern) for at, pattern in zip(first[likely].tolist(), place[likely].tolist())
            if words.window(at, length) == patterns.words.window(patterns.firsts[pattern], length)]


def _search_block(rows: DataFrame, texts: list[str | None], names: list[str | None], window: int) -> DataFrame:
    """Windows of the benchmark texts in every row; ``names`` are the texts' item ids."""
    tables = build_patterns(texts, window)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            counts, hits, items = [], [], []
            for low, high in text_groups(offsets):
                words = Words.of(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                borders = np.searchsorted(words.owner, np.arange(high - low + 1))
                hit, seen = np.zeros(len(words.owner), bool), defaultdict(set)
                for patterns in tables:
                    found = defaultdict(set)
                    for first, pattern in search(words, patterns):
                        hit[first:first + patterns.length] = True
                        found[int(words.owner[first])].add(pattern)
                    for text, own in found.items():
                        for pattern in own:
                            seen[text].update(
                                patterns.items[patterns.borders[pattern]:patterns.borders[pattern + 1]].tolist())
                counts += np.diff(borders).tolist()
                hits += [np.flatnonzero(hit[a:b]) for a, b in zip(borders, borders[1:])]
                items += [sorted({names[item] for item in seen.get(k, ())} - {None}) for k in range(high - low)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                ["row", "doc_id", "n_words", "hits", "items"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(look, f"row long, doc_id {kind}, n_words long, hits array<int>, items array<string>")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark windows in every document, one row per document.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are runs of ASCII digits and letters, in either case, and non-ASCII
    characters. A window is ``window`` consecutive words of an item, or a whole shorter item.
    Returns a row per document row, repeated ones included: doc_id, n_words, ``hits`` (numbers of
    the words inside any occurrence of a window) and ``items`` (ids of the items with occurring
    windows, as sorted strings). Null texts have no words; an item without an id can hit words
    but is not listed. A very long text is searched whole.

    The benchmark's tables are sent to all tasks in blocks of about ``block_bytes`` of text, and
    take some ten times as much memory there. With several blocks, the documents are stored with a number per row, searched
    once for each block, and the findings of a row are put together.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    rows = documents.select(F.lit(0).cast("long").alias("row"), "doc_id", "text")
    if blocks > 1:
        rows = store(rows.withColumn("row", F.monotonically_increasing_id()),
                     f"{run_dir(documents.sparkSession, 'contamination')}/documents")
    results = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        results.append(_search_block(rows, [item["text"] for item in part], [item["item_id"] for item in part], window))
    if blocks == 1:
        return results[0].drop("row")
    return (reduce(DataFrame.unionAll, results).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row"))
