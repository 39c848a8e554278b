"""The texts of an Arrow column as one array of bytes, with hashes of any stretch.

The hash of a stretch is taken from running sums, so the hashes of all words or
of all windows of a batch cost a few passes over its bytes. UTF-8 keeps every
byte of a non-ASCII character at 0x80 or above, so word rules that only name
ASCII separators can work on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
GROUP_BYTES = 1 << 20

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xCA5A826395121157)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: The same, with A-Z hashed like a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def flat_texts(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and the n + 1 offsets of the texts. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_groups(offsets: np.ndarray, most_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most_bytes`` together; a longer text stands alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def running_hash(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Running sums from which ``stretch_hash`` takes the hash of any stretch of ``data``."""
    global _powers, _inverse_powers
    if len(_powers) <= len(data):
        size = max(2 * len(_powers), len(data) + 1, GROUP_BYTES + 1)
        factors = np.full(size, MULTIPLIER, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
        factors[1:] = INVERSE
        _inverse_powers = np.cumprod(factors)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers[:len(data)], out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end): equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of ``word_bytes`` within each text."""
    inside = word_bytes[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    edges = offsets[:-1][filled]
    begins[edges] = inside[edges]
    edges = offsets[1:][filled] - 1
    closes[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, "right") - 1


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the batches' rows, cut so that no run of equal ``key`` values is split.

    The rows must come sorted by ``key``, an integer column without nulls.
    """
    held: list[pa.RecordBatch | pa.Table] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys != keys[-1])
        cut = int(changes[-1]) + 1 if len(changes) else 0
        same = bool(held) and held[-1].column(key)[held[-1].num_rows - 1].as_py() == keys[0]
        if cut or (held and not same):
            done = held + ([batch.slice(0, cut)] if cut else [])
            yield pa.concat_tables([_table(part) for part in done])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_tables([_table(part) for part in held])


def _table(part: pa.RecordBatch | pa.Table) -> pa.Table:
    return pa.Table.from_batches([part]) if isinstance(part, pa.RecordBatch) else part


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """The n + 1 borders of the n runs of equal values in ``keys``."""
    if len(keys) == 0:
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
