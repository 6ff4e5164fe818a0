"""Hashed words and word shingles of whole texts, computed over byte arrays.

Words are the runs between ASCII white space, with A-Z lower-cased. Every word
gets a 64-bit polynomial hash read off one running sum over the text's bytes, so
a text costs a handful of array passes and no per-word Python work. Texts are
taken in slices that end at white space, which bounds memory for long ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_CODES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15 | 3
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3], dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1024)
        _POWERS[0] = _powers(_BASE, size)
        _POWERS[1] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _POWERS[0][:n], _POWERS[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs spread over the whole range."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def _slice_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words of one slice."""
    raw = np.frombuffer(data, dtype=np.uint8)
    edge = np.empty(len(raw) + 2, dtype=bool)
    edge[0] = edge[-1] = True
    edge[1:-1] = _SPACE[raw]
    cuts = np.flatnonzero(edge[1:] != edge[:-1])
    starts, ends = cuts[::2], cuts[1::2]
    up, down = _power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODES[raw] * up[:-1], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * down[starts])


def _slices(data: bytes) -> Iterator[bytes]:
    """Cut a long text after white space, into slices near SLICE_BYTES."""
    at = 0
    while len(data) - at > SLICE_BYTES:
        end = at + SLICE_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[at:end]
        at = end
    yield data[at:]


def word_hashes(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; a null text has none."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if len(text) > SLICE_BYTES:
            yield from _grouped(group)
            group, size = [], 0
            yield np.concatenate([_slice_words(part)[1] for part in _slices(text)])
            continue
        if size + len(text) > SLICE_BYTES:
            yield from _grouped(group)
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    yield from _grouped(group)


def _grouped(texts: list[bytes]) -> Iterator[np.ndarray]:
    if not texts:
        return
    starts, hashes = _slice_words(b" ".join(texts))
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
    cuts = np.searchsorted(starts, firsts)
    for i in range(len(texts)):
        yield hashes[cuts[i]:cuts[i + 1]]


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of each run of ``size`` words; a shorter text is one shingle, no words none."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out += words[k:len(words) - n + 1 + k] * _STEPS[k % len(_STEPS)] * np.uint64(2 * (k // len(_STEPS)) + 1)
    return mix(out)


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct shingle hashes, ascending."""
    s = np.sort(shingle_hashes(words, size))
    return s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s
