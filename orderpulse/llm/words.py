"""Words of whole texts as numpy arrays of 64-bit hashes.

Texts stay in the UTF-8 buffer of their Arrow column. Every separator is an
ASCII byte, so words can be cut out of the bytes directly. Hashing goes in
slices of about a megabyte, so its memory does not grow with the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
WHITE_SPACE = (0x20, *range(0x09, 0x0E))

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("base", ())) < n:
        for name, value in (("base", _BASE), ("inverse", _INVERSE)):
            steps = np.full(n, value, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["base"], _POWERS["inverse"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[ends[0] : ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of several texts, in order: hash, first byte and end byte of each.

    ``bounds`` holds, for each text, the index of its first word, and at the
    end the number of words.
    """

    body: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether its text has that many."""
        return window_hashes(self.hashes, self.bounds, size)


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(hashes)
    whole = np.arange(n) + size <= np.repeat(bounds[1:], np.diff(bounds))
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        total[: n - k] += hashes[k:] * np.uint64(pow(int(_BASE), 3 * k + 1, 1 << 64))
    return mix(total), whole


def split_words(column: pa.Array, separators=WHITE_SPACE, lower: bool = False) -> Words:
    """Cut every text of a string column into words; ``lower`` folds A-Z only."""
    body, texts = text_bytes(column)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    n = len(body)
    inside = np.zeros(n + 1, bool)
    inside[:n] = is_word[body]
    fresh = np.zeros(n + 1, bool)
    fresh[texts] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | fresh[1:]
    after = ~inside
    after |= fresh
    after[1:] &= inside[:-1]
    after[0] = False
    starts, ends = np.flatnonzero(first), np.flatnonzero(after)
    return Words(body, span_hashes(body, starts, ends, lower), starts, ends, np.searchsorted(starts, texts))


def span_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash the bytes of spans that follow each other without overlap."""
    codes = _BYTE_CODES.copy()
    if lower:
        codes[65:91] = codes[97:123]
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, "right")))
        begin = starts[at]
        piece = body[begin : ends[to - 1]]
        base, inverse = _powers(max(len(piece), SLICE) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * base[: len(piece)], out=sums[1:])
        hashes[at:to] = (sums[ends[at:to] - begin] - sums[starts[at:to] - begin]) * inverse[starts[at:to] - begin]
        at = to
    return mix(hashes)
