"""NumPy views of Arrow text columns: words, hashes and windows of many texts at once.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``. All hashes are
64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 250_000  # small enough for the processor cache
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, text bounds) for runs of whole texts.

    A run holds about ``BLOCK_BYTES``, or a single longer text. Nulls are empty texts.
    Text ``i`` of a run lies in ``data[bounds[i]:bounds[i + 1]]``.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base, or of its inverse."""
    size = max(BLOCK_BYTES + 1, 1 << max(n - 1, 1).bit_length())
    return _powers(size, pow(_BASE, -1, 2**64) if inverse else _BASE)[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any stretch of bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` up to ``end``; equal bytes give equal hashes."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never span two texts."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    solid = ~_SPACE[data]
    first, last = np.ones(len(data), bool), np.ones(len(data), bool)
    first[1:], last[:-1] = ~solid[:-1], ~solid[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts], last[cuts - 1] = True, True
    start, end = np.flatnonzero(solid & first), np.flatnonzero(solid & last) + 1
    return start, end, np.searchsorted(bounds, start, "right") - 1


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every run of ``size`` words that lies in one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mix(out[at]), at


def slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes from each ``start`` up to its ``end``, as a binary column."""
    size = end - start
    ends = np.concatenate([[0], np.cumsum(size)])
    taken = data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(taken)])
