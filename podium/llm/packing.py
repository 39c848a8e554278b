"""Documents packed into training sequences of a fixed number of tokens.

Best-fit decreasing: pieces are placed from longest to shortest, each into the
open sequence with the least room that still holds it. A segment tree over the
possible amounts of room finds that sequence in logarithmic time.

Pieces are packed in groups of a bounded size, dealt by a hash, so no task sees the
whole corpus; each group leaves at most a few sequences that are not full.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.byte_bpe import character_classes, load_vocabulary
from podium.llm.text_arrays import flat_texts
from podium.session import run_dir
from podium.sources.store import store

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000
END_OF_TEXT = "<|endoftext|>"
RANKS = "byte_bpe_50k.tiktoken"
#: Characters of white space in a row from which a text takes the slower, unbounded way.
LONG_BLANK = 50_000
# How the vocabulary's byte-level tokenizer splits a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def load_tokenizer(folder: str):
    """The 50,257-id byte-level vocabulary of ``folder``, in its fastest reader."""
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str, folder: str) -> list[int]:
    """The ids of a text. The name of the end-of-text token stands for that token.

    The fast reader gives up on very long runs of white space, so texts with one take the
    way that merges pieces of any length.
    """
    if len(text) < LONG_BLANK or not re.search(rf"\s{{{LONG_BLANK}}}", text):
        tokenizer = load_tokenizer(folder)
        return (tokenizer.encode(text, allowed_special="all") if END_OF_TEXT in text
                else tokenizer.encode_ordinary(text))
    vocabulary = load_vocabulary(os.path.join(folder, RANKS))
    data, offsets = flat_texts(pa.array(text.split(END_OF_TEXT)))
    ids, _, borders = vocabulary.encode_texts(data, offsets, character_classes())
    parts = [ids[first:last].tolist() for first, last in zip(borders, borders[1:])]
    return parts[0] + [token for part in parts[1:] for token in (vocabulary.none, *part)]


class RoomTree:
    """Open sequences by room left, with a segment tree to find the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.filled[node]:
            # Up to the first subtree on the right that is not empty, then down its left side.
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.filled[node] -= 1
            node //= 2
        return room, self.open[room].pop()


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each length; the lengths must come in decreasing order."""
    tree, placed, sequences = RoomTree(capacity), [], 0
    for length in lengths:
        found = tree.take(length)
        if found is None:
            found = (capacity, sequences)
            sequences += 1
        room, sequence = found
        placed.append((sequence, capacity - room))
        if room > length:
            tree.add(room - length, sequence)
    return placed


def cut_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                  separator: int = 0) -> DataFrame:
    """Token pieces of every document, each at most ``capacity`` long.

    A document is the ids of its text and then ``separator``. Only a longer one is
    cut; then its first piece takes what does not fill a whole sequence.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owner = [], []
            for number, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or "", tokenizer_dir), separator], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                rows += [(piece, start, end - start, zlib.crc32(ids[start:end]))
                         for piece, (start, end) in enumerate(zip(cuts, cuts[1:]))]
                owner += [number] * (len(cuts) - 1)
            numbers = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(numbers[0], pa.int32()),
                 *[pa.array(column) for column in numbers[1:]]], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``documents`` needs doc_id and text; other columns are ignored. Returns a row per
    piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32, sequence_id, and offset within the sequence, gapless from 0. A null or
    empty text is one separator token; repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    # Stored row numbers deal the pieces out evenly, also those of repeated or missing ids.
    pieces = store(cut_documents(documents, tokenizer_dir, capacity)
                   .withColumn("row", F.monotonically_increasing_id()), run_dir(spark, "pieces"))
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row", "ascending")])
        placed = np.array(best_fit(group["length"].to_pylist(), capacity)).reshape(-1, 2)
        number = group["pack_group"][0].as_py()
        return (group.drop_columns(["pack_group", "row"])
                .append_column("sequence_id", pa.array(placed[:, 0] * groups + number))
                .append_column("offset", pa.array(placed[:, 1])))

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.drop("row").dtypes)
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("pack_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long"))
