"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

LEAF = 16


def multiply(left: np.ndarray, right: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``left @ right`` of 64-bit integer matrices, with seven products where halving needs eight.

    Odd sides get a row or column of zeros, so any shapes that fit together will do. Only
    integers are added and multiplied, so nothing is rounded; results beyond 64 bits wrap
    around, as they do in the plain product. Matrices with a side of at most ``leaf`` are
    multiplied directly.
    """
    rows, columns = left.shape[0], right.shape[1]
    if min(rows, columns, left.shape[1]) <= leaf:
        return left @ right
    left = np.pad(left, [(0, n % 2) for n in left.shape])
    right = np.pad(right, [(0, n % 2) for n in right.shape])
    r, i, c = left.shape[0] // 2, left.shape[1] // 2, right.shape[1] // 2
    a, b, p, q = left[:r, :i], left[:r, i:], left[r:, :i], left[r:, i:]
    e, f, g, h = right[:i, :c], right[:i, c:], right[i:, :c], right[i:, c:]

    out = np.empty((2 * r, 2 * c), np.int64)
    top, bottom = out[:r], out[r:]
    part = multiply(a + q, e + h, leaf)
    top[:, :c], bottom[:, c:] = part, part
    part = multiply(p + q, e, leaf)
    bottom[:, :c] = part
    bottom[:, c:] -= part
    part = multiply(a, f - h, leaf)
    top[:, c:] = part
    bottom[:, c:] += part
    part = multiply(q, g - e, leaf)
    top[:, :c] += part
    bottom[:, :c] += part
    part = multiply(a + b, h, leaf)
    top[:, :c] -= part
    top[:, c:] += part
    bottom[:, c:] += multiply(p - a, e + f, leaf)
    top[:, :c] += multiply(b - q, g + h, leaf)
    return out[:rows, :columns]
