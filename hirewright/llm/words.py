"""Words of many texts as 64-bit hashes, computed on whole Arrow columns at once.

A text's words are runs of bytes that are not separators. Each word becomes one hash, so
word sequences of any length can be compared as numbers, with no Python loop per word.
UTF-8 keeps every byte of a non-ASCII character above 0x7F, and no separator lies there,
so bytes and characters cut words at the same places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
# Text bytes hashed at once; the work arrays take about 40 times as much.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of texts; ``separators`` are ASCII bytes, A-Z is folded if asked."""

    def __init__(self, separators: bytes = SPACES, fold_case: bool = False):
        self.in_word = np.ones(256, dtype=bool)
        self.in_word[list(separators)] = False
        self.value = np.arange(1, 257, dtype=np.uint64)
        if fold_case:
            self.value[65:91] = self.value[97:123]
        self.forward = self.back = np.ones(1, dtype=np.uint64)

    def _block(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.forward) < len(data) + 1:
            self.forward, self.back = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.value[data] * self.forward[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.back[starts])

    def cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each word.

        ``data`` holds the texts' bytes back to back; text i is ``data[bounds[i]:bounds[i + 1]]``.
        """
        inside = self.in_word[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the index of each text's first word (one more at the end)."""
        starts, ends = self.cut(data, bounds)
        hashes = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES)))
            low = starts[at]
            hashes[at:stop] = self._block(data[low : ends[stop - 1]], starts[at:stop] - low, ends[at:stop] - low)
            at = stop
        return hashes, np.searchsorted(starts, bounds)


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``: (first row, end row, bytes, bounds).

    A null text counts as empty. A longer text forms a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words starting at each position, over text borders too."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    out = words[: len(words) - length + 1].copy()
    for k in range(1, length):
        out *= _NEXT
        out += words[k : len(words) - length + 1 + k]
    return mix(out)
