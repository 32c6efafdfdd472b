"""Hashes of words and word shingles, for many texts at once."""

from __future__ import annotations

import numpy as np

# Fixed random numbers, so that every task hashes alike.
_RANDOM = np.random.default_rng(20_240_229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, "u8") * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BYTE[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
# All ASCII characters but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PLACE = _RANDOM.integers(1, 1 << 63, 64, "u8") * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[bytes | None], between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, A-Z lower-cased, and the number of words before each text (and in all).

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return, or than those that ``between`` marks, white
    space among them.
    """
    raw = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", "u1")
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    word = ~between[raw]
    first = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    if not len(first):
        return np.zeros(0, "u8"), np.zeros(len(texts) + 1, "i8")
    spans = np.diff(np.append(first, len(raw)))
    place = np.arange(first[0], len(raw)) - np.repeat(first, spans)
    powers = np.multiply.accumulate(np.full(int(spans.max()), _STEP))
    hashes = mix(np.add.reduceat(np.where(between, np.uint64(0), _BYTE)[raw[first[0]:]] * powers[place], first - first[0]))
    return hashes, np.searchsorted(first, np.concatenate([[0], ends]))


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted hashes.

    A text with fewer words has one shingle, all of it; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    n = len(hashes)
    total = np.zeros(n, "u8")
    for k in range(min(words, n)):
        total[:n - k] += hashes[k:] * _PLACE[k]
    total = mix(total)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(total[a:b - words + 1]))
        else:
            short = (hashes[a:b] * _PLACE[:b - a]).sum(dtype="u8") + np.uint64(b - a)
            out.append(mix(np.array([short] if b > a else [], "u8")))
    return out
