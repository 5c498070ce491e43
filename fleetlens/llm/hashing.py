"""Hashes of words, shingles and byte windows of a text, computed for all positions at once with numpy.

A polynomial hash of any stretch of bytes is the difference of two running sums, so each
position costs a few array operations whatever the stretch's length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit integers over the whole word, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype="u8"))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {True: np.ones(1, "u8"), False: np.ones(1, "u8")}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2**64."""
    have = _powers[inverse]
    if len(have) < n:
        step = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        have = np.full(1 << (n - 1).bit_length(), step, "u8")
        have[0] = 1
        _powers[inverse] = have = np.multiply.accumulate(have)
    return have[:n]


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of bytes times powers up to each position, starting with 0."""
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(_BYTE[data] * powers(len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start up to its end."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts])


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words; a text with fewer words has one run, without words none."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), "u1")
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    if not len(edges):
        return np.zeros(0, "u8")
    words = stretch_hashes(running_sums(data), edges[::2], edges[1::2])
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, "u8")
    for i in range(width):
        total += words[i : i + len(total)] * powers(i + 2)[-1]
    return mixed(total)
