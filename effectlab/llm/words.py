"""Hashes of words and word shingles, computed over whole Arrow batches at once.

A word is a run of bytes that are no separators. Its 64-bit hash is the sum over its bytes of a random
number for the byte times a power that depends on the byte's place. All steps are array operations over
blocks of about a megabyte, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1
_UNSTEP = pow(_STEP, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, size=(3, 4096), dtype=np.uint64)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes of all words of a batch of texts; A-Z count as a-z."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE):
        self.separators = separators
        self.values = _RANDOM[0, :256].copy()
        self.values[65:91] = self.values[97:123]
        self.values[separators] = 0
        self._up = _powers(_STEP, BLOCK_BYTES + 1)
        self._down = _powers(_UNSTEP, BLOCK_BYTES + 1)

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n`` powers and their inverses."""
        if n > len(self._up):
            self._up, self._down = _powers(_STEP, n), _powers(_UNSTEP, n)
        return self._up[:n], self._down[:n]

    def _blocks(self, data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cut ``data`` near every megabyte, never inside a word."""
        start, n = 0, len(data)
        while start < n:
            end = min(start + BLOCK_BYTES, n)
            if end < n:
                near = np.flatnonzero(self.separators[data[max(start + 1, end - 4096):end]])
                if len(near):
                    end = max(start + 1, end - 4096) + int(near[-1])
                else:  # a very long word: go on to where it ends
                    edge = int(edges[np.searchsorted(edges, end)])
                    while end < edge and not self.separators[data[end]]:
                        step = self.separators[data[end:min(end + BLOCK_BYTES, edge)]]
                        end += int(step.argmax()) if step.any() else len(step)
            yield start, end
            start = end

    def starts(self, part: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where words begin in ``part``, whose texts begin at ``rows``."""
        inside = ~self.separators[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[rows] = inside[rows]
        return np.flatnonzero(first)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte of each word in ``data``; the row's first word (n + 1 entries); ``data``."""
        data, edges = text_bytes(texts)
        hashes, starts = [], []
        for a, b in self._blocks(data, edges):
            part = data[a:b]
            at = self.starts(part, edges[np.searchsorted(edges, a):np.searchsorted(edges, b)] - a)
            if not len(at):
                continue
            up, down = self.powers(b - a)
            hashes.append(np.add.reduceat(self.values[part] * up, at) * down[at])
            starts.append(at + a)
        words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        at = np.concatenate(starts) if starts else np.empty(0, np.int64)
        return mix(words), at, np.searchsorted(at, edges), data


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (n + 1 entries); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or edges[-1] == edges[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each row's first one (n + 1 entries).

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    factors = _RANDOM[1] | np.uint64(1)
    counts = np.diff(rows)
    full = np.maximum(counts - size + 1, 0)
    number = np.where(counts >= size, full, (counts > 0).astype(full.dtype))
    out_rows = np.concatenate([[0], np.cumsum(number)])
    out = np.empty(int(out_rows[-1]), np.uint64)
    if len(words) >= size:
        runs = sum(words[i:len(words) - size + 1 + i] * factors[i] for i in range(size)) + _RANDOM[2, size]
        take = np.repeat(rows[:-1] - out_rows[:-1], number) + np.arange(len(out))
        out[:] = runs[np.minimum(take, len(runs) - 1)]
    for short in range(1, size):
        at = np.flatnonzero(counts == short)
        if len(at):
            out[out_rows[at]] = sum(words[rows[at] + i] * factors[i] for i in range(short)) + _RANDOM[2, short]
    return mix(out), out_rows


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and each row's first one (n + 1 entries)."""
    values = values.copy()
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[rows[:-1][rows[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[rows]
