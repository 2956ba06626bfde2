"""Sets of word shingles as sorted 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

BREAKS = b" \t\n\v\f\r"
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_IN_WORD = ~np.isin(np.arange(256), list(BREAKS))
_LETTER = mixed(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype("u8") + np.uint64(1))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, "u8")
    steps[:1] = 1
    return np.cumprod(steps, dtype="u8")


class Shingler:
    """Shingles of ``n`` words: ASCII white space parts them and A-Z count as a-z."""

    def __init__(self, n: int):
        self.n = n
        self.up, self.down = _powers(ODD, 1 << 16), _powers(ODD_INVERSE, 1 << 16)

    def words(self, text: bytes) -> np.ndarray:
        """A hash for each word, in order."""
        raw = np.frombuffer(text, np.uint8)
        if len(raw) > len(self.up):
            self.up, self.down = (_powers(b, 2 * len(raw)) for b in (ODD, ODD_INVERSE))
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = _IN_WORD[raw]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        # A word's hash is a polynomial in its letters: a difference of running sums.
        sums = np.zeros(len(raw) + 1, "u8")
        np.cumsum(_LETTER[raw] * self.up[:len(raw)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def shingles(self, text: bytes) -> np.ndarray:
        """The distinct shingles, sorted; fewer than ``n`` words are one shingle."""
        words = self.words(text)
        n = min(self.n, len(words))
        if not n:
            return words
        total = np.full(len(words) - n + 1, n, "u8")
        for i in range(n):
            total = mixed(total) + words[i:len(words) - n + 1 + i]
        return np.unique(mixed(total))
