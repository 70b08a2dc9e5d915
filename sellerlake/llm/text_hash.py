"""Hashes of words and of runs of words, for whole texts at once with numpy.

Polynomial hashes over running sums modulo 2^64: the hash of any run is the difference of two sums, scaled back
by the run's start. Texts are UTF-8 bytes; words are what lies between ASCII space characters.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes hashed at once; a longer text is read in blocks that end at a space.
BLOCK = 1 << 20

_powers = np.ones((2, 1), dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` and its inverse to the powers 0 to ``n`` - 1."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
        grown = np.repeat(steps, max(n, 2 * _powers.shape[1]), axis=1)
        grown[:, 0] = 1
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers[0, :n], _powers[1, :n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of the hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (h >> np.uint64(29))


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def split_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, in bytes, and its hash."""
    data, parts, at = np.frombuffer(text, dtype=np.uint8), [], 0
    while at < len(data):
        end = at + BLOCK
        if end < len(data):  # end at a space: the last in the block, or the next after it
            spaces = np.flatnonzero(SPACE[data[at:end]])
            while not len(spaces) and end < len(data):
                end += BLOCK
                spaces = np.flatnonzero(SPACE[data[at:end]])
            end = at + int(spaces[-1]) + 1 if len(spaces) else len(data)
        block = data[at:end]
        inside = np.zeros(len(block) + 2, dtype=np.int8)
        inside[1:-1] = ~SPACE[block]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        parts.append((starts + at, ends + at, _runs(block.astype(np.uint64) + np.uint64(1), starts, ends)))
        at = end
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position on, where there are as many."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _runs(words, starts, starts + length)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct hashes of ``length`` consecutive words, sorted; fewer words, but not none, are one shingle."""
    return np.unique(windows(words, min(length, len(words)))) if len(words) else words
