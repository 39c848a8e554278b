"""Plain restatements of what the operators return, for small inputs."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Plain credentials as (kind, start, end), ordered by start, then kind."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def shingles(text: str | None, words: int = 5) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def near_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of every document."""
    sets = {key: shingles(text) for key, text in texts.items()}
    label = {key: key for key in texts}

    def root(key: int) -> int:
        while label[key] != key:
            key = label[key]
        return key

    for a, b in itertools.combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {key: (len(sets[key]), root(key)) for key in texts}


def benchmark_hits(text: str | None, items: list[tuple[object, str | None]], window: int = 13
                   ) -> tuple[int, int, list[str]]:
    """Words, hit words and ids of occurring items of one document."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, seen = word.findall(fold(text)), set(), set()
    places: dict[tuple[str, ...], list[int]] = {}
    for item, passage in items:
        parts = word.findall(fold(passage))
        length = min(window, len(parts))
        if length and length not in places:
            places[length] = True
            for k in range(len(words) - length + 1):
                places.setdefault(tuple(words[k:k + length]), []).append(k)
        for k in range(len(parts) - length + 1 if length else 0):
            for at in places.get(tuple(parts[k:k + length]), ()):
                hit.update(range(at, at + length))
                seen.add(str(item))
    return len(words), len(hit), sorted(seen)


def without_repeats(texts: dict[int, str | None], length: int, keep_first: bool = False
                    ) -> dict[int, tuple[bytes, int]]:
    """Remaining bytes and number of removed runs of every document."""
    data = {key: (text or "").encode() for key, text in sorted(texts.items())}
    starts = [(key, k) for key, text in data.items() for k in range(len(text) - length + 1)]
    count = Counter(data[key][k:k + length] for key, k in starts)
    gone: dict[int, set[int]] = {key: set() for key in data}
    seen = set()
    for key, k in starts:
        string = data[key][k:k + length]
        if string in seen if keep_first else count[string] > 1:
            gone[key].update(range(k, k + length))
        seen.add(string)
    return {key: (bytes(b for k, b in enumerate(text) if k not in gone[key]),
                  sum(k - 1 not in gone[key] for k in gone[key])) for key, text in data.items()}
