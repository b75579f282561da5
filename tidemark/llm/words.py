"""Vectorised hashing of the words of one text; A-Z count as a-z."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

#: Patterns of a byte between words: words are ASCII letters, digits and all non-ASCII characters,
#: or else whatever is not ASCII white space.
NOT_WORD = rb"[^0-9a-z\x80-\xff]"
WHITE_SPACE = rb"[\x20\x09-\x0D]"

RADIX = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, RADIX, np.uint64), np.full(n, pow(RADIX, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache
def _gaps(pattern: bytes) -> tuple[re.Pattern, np.ndarray]:
    gap = re.compile(pattern)
    return gap, np.array([not gap.match(bytes([b])) for b in range(256)])


def blocks(data: bytes, gap: re.Pattern):
    """Cut long texts between words, so that working memory does not grow with the text."""
    start = 0
    while start < len(data):
        found = gap.search(data, start + BLOCK) if start + BLOCK < len(data) else None
        stop = found.start() if found else len(data)
        yield data[start:stop]
        start = stop


def word_hashes(text: str | None, prefixes: tuple[int, ...] = (), between: bytes = NOT_WORD) -> np.ndarray:
    """One row per word: the hash of the word, then of its first ``p`` bytes for each prefix."""
    found, (gap, in_word) = [], _gaps(between)
    for data in blocks((text or "").encode("utf-8", "replace").lower(), gap):
        raw = np.frombuffer(data, np.uint8)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = in_word[raw]
        edges = np.flatnonzero(np.diff(inside))
        start, end = edges[::2], edges[1::2]
        up, down = _powers(max(BLOCK, 1 << len(raw).bit_length()))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * up[: len(raw)], out=sums[1:])
        ends = [end, *(np.minimum(start + p, end) for p in prefixes)]
        found.append(np.stack([mix((sums[e] - sums[start]) * down[start]) for e in ends], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 1 + len(prefixes)), np.uint64)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, from the hashes of the words."""
    n = max(len(words) - size + 1, 0)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * np.uint64(RADIX) + words[i : i + n]
    return mix(h)
