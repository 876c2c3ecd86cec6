"""Vectorised word hashing for tasks that read whole texts.

Words are runs of bytes other than ASCII white space (space and 0x09-0x0D), with A-Z lower-cased.
Every word gets a 64-bit hash that depends on its bytes alone, so tasks on different machines agree.
Texts are hashed in windows that end at white space, so memory stays bounded for very long texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)  # A-Z count as a-z
    return mix(codes + np.uint64(1)) | np.uint64(1)


_VALUES = _byte_values()
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, WINDOW + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        for name, factor in (("_powers", _BASE), ("_inverses", inverse)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def _windows(data: bytes) -> Iterator[np.ndarray]:
    """Pieces of ``data`` that end at white space; a longer word makes a longer piece."""
    array, start, size = np.frombuffer(data, np.uint8), 0, WINDOW
    while start < len(array):
        piece = array[start:start + size]
        if start + size < len(array):
            spaces = np.flatnonzero(_SPACE[piece[-4096:]])
            if not len(spaces):
                spaces = np.flatnonzero(_SPACE[piece])
                tail = 0
            else:
                tail = max(0, len(piece) - 4096)
            if not len(spaces):
                size *= 2
                continue
            piece = piece[:tail + int(spaces[-1]) + 1]
        yield piece
        start, size = start + len(piece), WINDOW


def hash_words(data: bytes, prefixes: Iterable[int] = ()) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of the words of ``data``, hashes of their first ``k`` bytes for each ``k``, and their offsets."""
    prefixes = list(prefixes)
    found: list[list[np.ndarray]] = [[] for _ in range(len(prefixes) + 2)]
    base = 0
    for piece in _windows(data):
        edge = np.diff(_SPACE[piece].astype(np.int8), prepend=np.int8(1), append=np.int8(1))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if len(starts):
            powers, inverses = _power_tables(len(piece))
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_VALUES[piece] * powers, out=sums[1:])
            scale, before = inverses[starts], sums[starts]
            found[0].append(mix((sums[ends] - before) * scale))
            for k, n in enumerate(prefixes):
                found[k + 1].append(mix((sums[np.minimum(starts + n, ends)] - before) * scale))
            found[-1].append(starts + base)
        base += len(piece)
    joined = [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in found]
    return joined[0], joined[1:-1], joined[-1].astype(np.int64)


def text_groups(texts: Iterable[str | None], size: int = WINDOW) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Neighbouring texts joined into byte strings of about ``size``.

    Yields the number of texts, their bytes, and the offset where each text ends. A null text is empty.
    """
    parts: list[bytes] = []
    total = 0
    for text in texts:
        part = (text or "").encode("utf-8", "surrogatepass")
        parts.append(part)
        total += len(part) + 1
        if total >= size:
            yield len(parts), b"\n".join(parts) + b"\n", np.cumsum([len(p) + 1 for p in parts])
            parts, total = [], 0
    if parts:
        yield len(parts), b"\n".join(parts) + b"\n", np.cumsum([len(p) + 1 for p in parts])


def shingle_sets(data: bytes, ends: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``width`` words for every text of a group made by :func:`text_groups`.

    Returns the hashes, sorted within each text, and their number per text. A text with fewer words
    has its whole word sequence as its only run; a text without words has none.
    """
    words, _, offsets = hash_words(data)
    bounds = np.concatenate(([0], np.searchsorted(offsets, ends)))
    runs = _join_words(words, width)
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            part = runs[start:end - width + 1]
            part.sort()
            found.append(part)
        else:
            found.append(_join_words(words[start:end], end - start))
    sizes = np.array([len(x) for x in found], np.int64)
    values = np.concatenate(found) if found else runs[:0]
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    fresh[starts[:-1][sizes > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return values[fresh], kept[starts[1:]] - kept[starts[:-1]]


def _join_words(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring words."""
    if not width or len(words) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    return mix(total + np.uint64(width))


def spaced_pieces(data: bytes, size: int = WINDOW) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, each but the first starting at a space (0x20)."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = end if end >= 0 else len(data)
        yield data[start:end]
        start = end
