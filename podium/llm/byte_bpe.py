"""Byte-level BPE: texts to token ids and back, for rank files of the tiktoken kind.

No token crosses the border of a piece: a word, a number, a run of signs or of white space,
the first three with a blank before them, and the endings 's 't 'm 'd 're 've 'll. Whether
a piece starts at a character depends on the characters before it only through a small state,
so each character is a function from states to states. Composing functions is associative:
whole arrays of characters are composed at once, and a long text is taken in chunks that hand
on one state. Within a piece, pairs are merged in the order of their ranks; the result for a
piece is kept, as most pieces recur.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from podium.llm.text_arrays import flat_texts, run_bounds, running_hash, stretch_hash, text_groups

OTHER, LETTER, NUMBER, SPACE = range(4)
# What a character can do: the four classes, where a run of white space goes on to the next
# character; a blank or other white space before something else; an apostrophe before an
# ending of one or two letters.
BLANK, LAST_SPACE, SHORT_ENDING, LONG_ENDING = range(4, 8)
# What the current piece can still take: nothing, more of its class, a word after a blank, or
# the last one or two letters of an ending.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, AFTER_BLANK, ONE_LETTER, TWO_LETTERS = range(8)
#: Pieces that go on: the state after a character that joins the piece of the state before it.
JOINS = {
    LETTER: {LETTERS: LETTERS, AFTER_BLANK: LETTERS, TWO_LETTERS: ONE_LETTER, ONE_LETTER: CLOSED},
    NUMBER: {NUMBERS: NUMBERS, AFTER_BLANK: NUMBERS},
    OTHER: {OTHERS: OTHERS, AFTER_BLANK: OTHERS},
    SPACE: {SPACES: SPACES},
    SHORT_ENDING: {OTHERS: OTHERS, AFTER_BLANK: OTHERS},
    LONG_ENDING: {OTHERS: OTHERS, AFTER_BLANK: OTHERS},
}
#: The state after a character that starts a piece.
STARTS = {OTHER: OTHERS, LETTER: LETTERS, NUMBER: NUMBERS, SPACE: SPACES, BLANK: AFTER_BLANK,
          LAST_SPACE: CLOSED, SHORT_ENDING: ONE_LETTER, LONG_ENDING: TWO_LETTERS}

#: Stands for the end of a text, behind all code points. A run of white space goes on to it.
END = 0x110000
CHUNK_BYTES = 1 << 20
KEPT_PIECES = 1 << 17
#: Texts and tokens are handled, and handed on, about this many at a time.
BATCH_BYTES = 4 << 20
KEPT_PIECE_BYTES = 64


def _state_functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that characters can compose to, by state, and the table of compositions.

    The first eight functions are those of the characters, the next eight the same at the
    start of a text, where the state before does not count; then comes the identity.
    """
    within = [tuple(JOINS.get(kind, {}).get(state, STARTS[kind]) for state in range(8)) for kind in range(8)]
    functions = within + [(STARTS[kind],) * 8 for kind in range(8)] + [tuple(range(8))]
    numbers = {}
    for number, function in enumerate(functions):
        numbers.setdefault(function, number)
    for first in functions:
        for then in functions[:8]:
            composed = tuple(then[state] for state in first)
            if composed not in numbers:
                numbers[composed] = len(functions)
                functions.append(composed)
    table = [[numbers[tuple(then[state] for state in first)] for then in functions] for first in functions]
    return np.array(functions, np.uint8), np.array(table, np.int32)


FUNCTIONS, COMPOSED = _state_functions()
IDENTITY = 16
_JOINED = np.array([[state in JOINS.get(kind, {}) for state in range(8)] for kind in range(8)])


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer's own library sees it.

    Unicode versions differ in thousands of characters, so the library is asked: it splits
    off the characters of a class from a text that holds all.
    """
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, END)]).astype("<u4")
    everything, single = points.tobytes().decode("utf-32-le"), {bytes([byte]): byte for byte in range(256)}
    classes = np.zeros(END + 1, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        text = bytes(found.encode_ordinary(everything)).decode()
        classes[np.frombuffer(text.encode("utf-32-le"), "<u4")] = kind
    classes[END] = SPACE
    return classes


def code_points(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that start at ``places``; broken ones give any."""
    codes = data[places].astype(np.int32)
    wide = np.flatnonzero(codes >= 0xC0)
    if len(wide):
        lead, at = codes[wide], places[wide]
        size = 1 + (lead >= 0xE0) + (lead >= 0xF0)
        code = lead & (0x3F >> size)
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        for step in (1, 2, 3):
            code = np.where(size >= step, code << 6 | (padded[at + step] & 0x3F), code)
        codes[wide] = np.minimum(code, END - 1)
    return codes


def running_states(functions: np.ndarray, state: int) -> np.ndarray:
    """The state after each character, from ``state`` before the first.

    The characters are laid out in rows. All rows are composed in step, then each row gets
    what the rows before it compose to.
    """
    count = len(functions)
    width = int(count ** 0.5) + 1
    grid = np.full(width * -(-count // width), IDENTITY, np.int32)
    grid[:count] = functions
    grid = np.ascontiguousarray(grid.reshape(-1, width).T)
    table, size = COMPOSED.ravel(), len(COMPOSED)
    for column in range(1, width):
        grid[column] = table[grid[column - 1] * size + grid[column]]
    before = np.empty(grid.shape[1], np.uint8)
    for row, whole in enumerate(grid[-1].tolist()):
        before[row] = state
        state = FUNCTIONS[whole, state]
    return FUNCTIONS[grid, before].T.reshape(-1)[:count]


def _kinds(codes: np.ndarray, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What each character can do, from its class and the two characters after it in its text."""
    following = np.append(codes[1:], END)
    following[np.flatnonzero(first[1:])] = END
    kinds = classes[codes]
    ends_run = (kinds == SPACE) & (classes[following] != SPACE)
    kinds = np.where(ends_run, np.where(codes == ord(" "), BLANK, LAST_SPACE), kinds)
    marks = np.flatnonzero(codes == ord("'"))
    one, two = following[marks], np.append(following[1:], END)[marks]
    kinds[marks[np.isin(one, [ord(letter) for letter in "stmd"])]] = SHORT_ENDING
    for letter, last in ("re", "ve", "ll"):
        kinds[marks[(one == ord(letter)) & (two == ord(last))]] = LONG_ENDING
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
                 chunk: int = CHUNK_BYTES) -> np.ndarray:
    """Where pieces start in ``data``, the UTF-8 texts between ``offsets`` end to end."""
    text_starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    found, state, begin = [], CLOSED, 0
    while begin < len(data):
        # Two more characters, of up to four bytes each, decide about the last one of a chunk.
        part = data[begin:begin + chunk + 12]
        low, high = np.searchsorted(text_starts, [begin, begin + len(part)])
        edges = text_starts[low:high] - begin
        is_start = (part & 0xC0) != 0x80
        is_start[edges] = True
        is_start[0] = True
        places = np.flatnonzero(is_start)
        first = np.zeros(len(places), bool)
        first[np.searchsorted(places, edges)] = True
        kinds = _kinds(code_points(part, places), classes, first)
        own = len(places)
        if begin + len(part) < len(data):
            own = int(np.searchsorted(places, chunk))
        kinds, first = kinds[:own], first[:own]
        states = running_states(kinds + 8 * first, state)
        before = np.append(np.uint8(state), states[:-1])
        found.append(places[:own][first | ~_JOINED[kinds, before]] + begin)
        state = int(states[-1])
        begin += int(places[own]) if own < len(places) else len(part)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, end to end."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(len(shift))]


def equal_pieces(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One piece of each kind, and for every piece which of them it equals."""
    starts, lengths = borders[:-1], np.diff(borders)
    hashes = stretch_hash(running_hash(data), starts, borders[1:])
    _, chosen, which = np.unique(hashes, return_index=True, return_inverse=True)
    # Equal hashes are checked; should two pieces share one by chance, each stands for itself.
    same = np.array_equal(lengths[chosen][which], lengths)
    if not same or not np.array_equal(gather(data, starts[chosen][which], lengths), data):
        chosen = which = np.arange(len(starts))
    return chosen, which


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The ids of a piece: the neighbours of lowest rank merge first, the leftmost of equals.

    Takes n log n steps, so a long run of blanks or letters does no harm.
    """
    if piece in ranks:
        return (ranks[piece],)
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    waiting = [(rank, at, at + 2) for at in range(size - 1)
               if (rank := ranks.get(piece[at:at + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, at, stop = heapq.heappop(waiting)
        middle = end[at]
        # A token that has been merged into another one has no end any more.
        if not middle or middle == size or end[middle] != stop:
            continue
        end[at], end[middle] = stop, 0
        if stop < size:
            before[stop] = at
            rank = ranks.get(piece[at:end[stop]])
            if rank is not None:
                heapq.heappush(waiting, (rank, at, end[stop]))
        if at:
            rank = ranks.get(piece[before[at]:stop])
            if rank is not None:
                heapq.heappush(waiting, (rank, before[at], stop))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return tuple(ids)


class Vocabulary:
    """Token bytes by rank, and the pieces encoded so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            tokens = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in tokens}
        self.none = max(self.ranks.values()) + 1
        self.lengths = np.zeros(self.none, np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        self.single = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        self.kept: dict[bytes, tuple[int, ...]] = {}

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens that merge, as one sorted number each, and the ranks of the results."""
        found = np.fromiter(chain.from_iterable(
            (left * self.none + right, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None
            and (right := self.ranks.get(token[cut:])) is not None), np.int64).reshape(-1, 2)
        return tuple(found[found[:, 0].argsort()].T)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens; ``none`` where they do not merge."""
        pair, (pairs, ranks) = left * self.none + right, self.pairs
        at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
        return np.where(pairs[at] == pair, ranks[at], self.none)

    def merge_together(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """What ``merge_pairs`` gives for each piece; all pieces merge one pair at a time, in step."""
        tokens = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ranks = np.full(len(tokens), self.none)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self._rank(tokens[inner], tokens[inner + 1])
        merged: list[tuple[int, ...]] = [()] * len(pieces)
        while len(tokens):
            borders = run_bounds(owner)
            lowest = np.minimum.reduceat(ranks, borders[:-1])
            done = lowest == self.none
            for first, last in zip(borders[:-1][done].tolist(), borders[1:][done].tolist()):
                merged[owner[first]] = tuple(tokens[first:last].tolist())
            lowest = np.repeat(lowest, np.diff(borders))
            going = lowest < self.none
            tokens, owner, ranks, lowest = tokens[going], owner[going], ranks[going], lowest[going]
            at = np.flatnonzero(ranks == lowest)
            at = at[run_bounds(owner[at])[:-1]]
            tokens[at] = lowest[at]
            left = np.ones(len(tokens), bool)
            left[at + 1] = False
            at -= np.arange(len(at))
            tokens, owner, ranks = tokens[left], owner[left], ranks[left]
            for changed in (at, at[at > 0] - 1):
                changed = changed[changed + 1 < len(tokens)]
                same = owner[changed] == owner[changed + 1]
                ranks[changed] = np.where(same, self._rank(tokens[changed], tokens[changed + 1]), self.none)
            if len(at) and at[-1] == len(tokens) - 1:
                ranks[-1] = self.none
        return merged

    def encode(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """The ids of each piece; short pieces are kept for the next time."""
        found = [self.kept.get(piece) for piece in pieces]
        new = [at for at, ids in enumerate(found) if ids is None]
        short = []
        for at in new:
            if pieces[at] in self.ranks or len(pieces[at]) > KEPT_PIECE_BYTES:
                found[at] = merge_pairs(pieces[at], self.ranks)
            else:
                short.append(at)
        for at, ids in zip(short, self.merge_together([pieces[at] for at in short])):
            found[at] = ids
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        self.kept.update((pieces[at], found[at]) for at in new if len(pieces[at]) <= KEPT_PIECE_BYTES)
        return found

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, where each token starts in ``data``, and the texts' borders."""
        found = [np.zeros(0, np.int32)]
        borders = np.append(piece_starts(data, offsets, classes), len(data))
        for first, last in text_groups(borders):
            own = borders[first:last + 1] - borders[first]
            group = data[borders[first]:borders[last]]
            chosen, which = equal_pieces(group, own)
            raw = group.tobytes()
            encoded = self.encode([raw[start:stop]
                                   for start, stop in zip(own[chosen].tolist(), own[chosen + 1].tolist())])
            counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter(chain.from_iterable(encoded), np.int32)
            found.append(gather(flat, (np.cumsum(counts) - counts)[which], counts[which]))
        ids = np.concatenate(found)
        ends = np.cumsum(self.lengths[ids])
        return ids, ends - self.lengths[ids], np.append(0, np.searchsorted(ends, offsets[1:], "right"))

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens end to end, and the byte borders of the texts they belong to."""
        lengths = self.lengths[ids]
        return gather(self.bytes, self.places[ids], lengths), np.append(0, np.cumsum(lengths))[borders]


@lru_cache(maxsize=2)
def load_vocabulary(ranks_file: str) -> Vocabulary:
    """The vocabulary of a rank file, loaded once per worker process."""
    return Vocabulary(ranks_file)


def encode_texts(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Every document's text as token ids.

    ``documents`` needs doc_id and text; other columns are ignored. Returns a row per row:
    doc_id, ids, and starts, the byte at which each token starts in the text, so that any
    span of tokens can be found in the text. A null or empty text has no tokens. A text is
    encoded whole, however long; special tokens' names are ordinary text. ``ranks_file`` must
    be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, classes = load_vocabulary(ranks_file), character_classes()
        for batch in batches:
            data, offsets = flat_texts(batch.column("text"))
            for first, last in text_groups(offsets, BATCH_BYTES):
                own = offsets[first:last + 1] - offsets[first]
                ids, starts, borders = vocabulary.encode_texts(data[offsets[first]:offsets[last]], own, classes)
                starts -= np.repeat(own[:-1], np.diff(borders))
                borders = pa.array(borders, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.ListArray.from_arrays(borders, pa.array(ids)),
                     pa.ListArray.from_arrays(borders, pa.array(starts, pa.int32()))], ["doc_id", "ids", "starts"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, starts array<int>")


def decode_tokens(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The bytes that each row's ``ids`` stand for, in a new column ``decoded``; null ids: none.

    Tokens may end within a character, so a part of a text need not be valid UTF-8.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_file)
        for batch in batches:
            counts = batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            borders = np.append(0, np.cumsum(counts))
            for first, last in text_groups(borders, BATCH_BYTES // 4):
                rows = batch.slice(first, last - first)
                data, ends = vocabulary.decode(rows.column("ids").flatten().to_numpy(zero_copy_only=False),
                                               borders[first:last + 1] - borders[first])
                decoded = pa.Array.from_buffers(pa.large_binary(), len(rows),
                                                [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded.cast(pa.binary())],
                                                 [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes if name != "decoded")
    return encoded.drop("decoded").mapInArrow(decode, f"{fields}, decoded binary")
