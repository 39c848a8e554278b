"""Credentials in texts, also inside nested encodings.

Each text starts a worklist of layers. A layer is scanned, then unwrapped: percent
escapes and ``\\uXXXX`` escapes are decoded in place, base64 runs are decoded on
their own, and gzip or zlib data inside them is unpacked, in pieces if it is large. Each
new layer joins the worklist until none is new; a layer seen before is not opened again, so encodings
that lead back to themselves end. Every layer knows which stretch of the original
text each of its characters came from, so findings are reported as spans of the
original.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
# The words of an assignment in either case; spelled out letter by letter because
# that lets the pattern engine skip text faster than a case-insensitive search does.
ASSIGN = re.compile(
    r"[PpSsTtAa](?:(?<=[Pp])[Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|(?<=[Ss])[Ee][Cc][Rr][Ee][Tt]"
    r"|(?<=[Tt])[Oo][Kk][Ee][Nn]|(?<=[Aa])[Pp][Ii]_?[Kk][Ee][Yy])"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
PERCENT = re.compile("(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: The same over several lines.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+[ \t]*\r?\n[ \t]*)+[A-Za-z0-9+/_-]++={0,2}")
#: Escaped gzip or zlib data; bytes that stand for plain characters may be left unescaped.
ESCAPED_DATA = re.compile(r"(?:%1[Ff]%8[Bb]|(?:x|%78)(?:%01|%5[Ee]|\^|%9[Cc]|%[Dd][Aa]))(?:%[0-9A-Fa-f]{2}|[!-$&-~])+")
#: How gzip and zlib data begins.
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

#: Packed data is unpacked and scanned in pieces of about this many bytes.
PIECE_BYTES = 1 << 22
#: Characters that no credential and no encoding contains, so a text can be cut after them.
BREAKS = [bytes([c]) for c in b"\n\r\t,;()<>[]{}|&#*!?@$^~`"]


def scan_text(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) of plain credentials, leftmost and non-overlapping per kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Layer:
    """A decoded text and, per character, the stretch of the original it came from."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends


def _decode_escapes(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every run of escapes replaced by its text; None if there is none."""
    texts, starts, ends, at = [], [], [], 0
    for run in pattern.finditer(layer.text):
        decoded = decode(run[0])
        texts += [layer.text[at:run.start()], decoded]
        starts += [layer.starts[at:run.start()],
                   np.full(len(decoded), layer.starts[run.start()])]
        ends += [layer.ends[at:run.start()], np.full(len(decoded), layer.ends[run.end() - 1])]
        at = run.end()
    if not texts:
        return None
    return Layer("".join([*texts, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]),
                 np.concatenate([*ends, layer.ends[at:]]))


def _percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode(errors="replace")


def _unicode(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", errors="replace")


def _is_packed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2
                                      and (data[0] * 256 + data[1]) % 31 == 0)


def _up_to_damage(unpacker, data: bytes) -> bytes:
    """What can be unpacked of data that is known to be damaged."""
    out = []
    try:
        for k in range(len(data)):
            out.append(unpacker.decompress(data[k:k + 1]))
    except zlib.error:
        pass
    return b"".join(out)


def _unpack(pieces: Iterator[bytes], piece_bytes: int, broken: list[bool]) -> Iterator[bytes]:
    """The content of all gzip or zlib members, one after the other, in pieces.

    What follows the members comes as it is, and so does the rest of a member that breaks off,
    which is noted in ``broken``.
    """
    rest = next(pieces, b"")
    while rest:
        while len(rest) < 3 and (more := next(pieces, b"")):
            rest += more
        if not _is_packed(rest):
            yield rest
            yield from pieces
            return
        unpacker, given, any_out = zlib.decompressobj(wbits=47), rest, False
        while not unpacker.eof:
            before = unpacker.copy()
            try:
                out, damaged = unpacker.decompress(rest, piece_bytes), False
            except zlib.error:
                out, damaged = _up_to_damage(before, rest), True
            any_out |= bool(out)
            if out:
                yield out
            if not damaged and not unpacker.eof:
                rest = unpacker.unconsumed_tail
                if not rest and len(out) < piece_bytes:
                    rest = next(pieces, b"")
                    given, damaged = rest or given, not rest
            if damaged:
                if any_out:
                    broken.append(True)
                yield b"\n" + given if any_out else given
                yield from pieces
                return
        rest = unpacker.unused_data or next(pieces, b"")


def _base64_data(run: str) -> Iterator[bytes]:
    """What a base64 run may hold. It may follow other letters, so it may begin at any of four places."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    for skip in range(4):
        part = body[skip:]
        part = part[:len(part) - (len(part) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        yield data
        for start in PACKED.finditer(data):
            if start.start():
                yield data[start.start():]


def _unpacked(first: bytes, piece_bytes: int, broken: list[bool]) -> Iterator[bytes]:
    """The data inside any layers of compression, in pieces."""
    pieces, seen = iter(()), set()
    while _is_packed(first) and first not in seen:
        seen.add(first)
        pieces = _unpack(chain([first], pieces), piece_bytes, broken)
        start, size = [], 0
        while size <= piece_bytes and (piece := next(pieces, b"")):
            start.append(piece)
            size += len(piece)
        first = b"".join(start)
        if size <= piece_bytes:
            pieces = iter(())
    return chain([first], pieces)


def _stretches(pieces: Iterator[bytes], piece_bytes: int) -> Iterator[bytes]:
    """The same data, cut only where no credential or encoding can go on."""
    kept, size = [], 0
    for piece in pieces:
        if size >= piece_bytes and (cut := max(map(piece.rfind, BREAKS)) + 1):
            yield b"".join([*kept, piece[:cut]])
            kept, size, piece = [], 0, piece[cut:]
        kept.append(piece)
        size += len(piece)
    yield b"".join(kept)


def _readings(data: bytes) -> str:
    """The data as text, odd bytes replaced; with zero bytes in it, also read as UTF-16."""
    texts = [data.decode(errors="replace")]
    if b"\0" in data:
        texts += [data[skip:].decode(code, errors="replace")
                  for code in ("utf-16-le", "utf-16-be") for skip in (0, 1)]
    return "\n".join(texts)


def _inner_layers(layer: Layer, piece_bytes: int, broken: list[bool]) -> Iterator[Layer]:
    """The layers directly inside a layer; large ones in several pieces."""
    for mark, pattern, decode in (("%", PERCENT, _percent), ("\\u", UNICODE, _unicode)):
        if mark in layer.text and (new := _decode_escapes(layer, pattern, decode)):
            yield new
    inner = [(run, _base64_data(run[0])) for run in BASE64.finditer(layer.text)]
    inner += [(run, _base64_data(re.sub(r"\s+", "", run[0]))) for run in WRAPPED.finditer(layer.text)]
    # A plus sign may stand for itself or for a blank.
    inner += [(run, map(unquote_to_bytes, {run[0], run[0].replace("+", " ")}))
              for run in ESCAPED_DATA.finditer(layer.text)]
    for run, found in inner:
        start, end = layer.starts[run.start()], layer.ends[run.end() - 1]
        for first in found:
            for data in _stretches(_unpacked(first, piece_bytes, broken), piece_bytes):
                text = _readings(data)
                yield Layer(text, np.full(len(text), start), np.full(len(text), end))


def _layer_key(layer: Layer) -> tuple[bytes, int, int]:
    digest = hashlib.blake2b(layer.text.encode(errors="surrogatepass"), digest_size=16).digest()
    return digest, int(layer.starts[0]), int(layer.ends[-1])


def scan_layers(text: str, piece_bytes: int = PIECE_BYTES
                ) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], int, int]:
    """(plain spans, all spans, layers opened, packed layers that break off) of a text."""
    base = scan_text(text)
    found, broken = set(base), []
    opened = 0
    if not (PERCENT.search(text) or UNICODE.search(text) or BASE64.search(text)):
        return base, base, 0, 0
    places = np.arange(len(text) + 1)
    whole = Layer(text, places[:-1], places[1:])
    # Each layer's inner ones are made as they are needed, so few are in memory at once.
    work, seen = [_inner_layers(whole, piece_bytes, broken)], {_layer_key(whole)}
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
            continue
        if not new.text or (key := _layer_key(new)) in seen:
            continue
        seen.add(key)
        opened += 1
        work.append(_inner_layers(new, piece_bytes, broken))
        found.update((int(new.starts[start]), kind, int(new.ends[end - 1]))
                     for start, kind, end in scan_text(new.text))
    return base, sorted(found), opened, len(broken)


def redact(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """The text with every stretch covered by spans replaced by ``mark``."""
    kept, at, end = [], 0, -1
    for start, _, stop in spans:
        if start > end:
            kept += [text[at:start], mark]
        end = max(end, stop)
        at = end
    return "".join([*kept, text[at:]])


def scan_secrets(documents: DataFrame, mark: str = "[redacted]",
                 piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Credentials in every document, one row per input row.

    ``documents`` needs doc_id and text; other columns are ignored. Returns doc_id,
    ``base`` and ``found`` (arrays of kind, start and end, in code points, end
    exclusive, ordered by start, then kind: the plain findings, and those plus the
    findings inside decoded layers), ``layers`` opened, ``unopened`` (packed layers that
    break off, scanned as far as they can be read) and ``redacted``, the text with
    ``mark`` in place of all findings, or null where there is none. Packed layers are
    read to their end, however large, in pieces of about ``piece_bytes``. A null text is scanned as empty;
    repeated rows give repeated results.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    kinds = {"base": pa.list_(span), "found": pa.list_(span), "layers": pa.int32(), "unopened": pa.int32(),
             "redacted": pa.string()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base, found, layers, unopened = scan_layers(text, piece_bytes)
                named = [[{"kind": KINDS[kind], "start": start, "end": end}
                          for start, kind, end in spans] for spans in (base, found)]
                rows.append((*named, layers, unopened, redact(text, found, mark) if found else None))
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(column, own) for column, own in zip(columns, kinds.values())]],
                ["doc_id", *kinds])

    spans = "array<struct<kind string, start long, end long>>"
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, base {spans}, found {spans}, layers int, unopened int, redacted string")
