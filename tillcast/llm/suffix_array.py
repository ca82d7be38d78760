"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them."""

from __future__ import annotations

import numpy as np

from tillcast.llm import textblocks as tb


def _deal(out: np.ndarray, found: np.ndarray, symbol: np.ndarray, free: np.ndarray, step: int) -> None:
    """Write ``found`` to the free ends of the buckets of its symbols, keeping its order."""
    order = np.argsort(symbol, kind="stable")
    count = np.bincount(symbol, minlength=256)
    symbol = symbol[order]
    place = np.arange(len(order)) - (np.cumsum(count) - count)[symbol]
    out[free[symbol] + step * place] = found[order]
    free += step * count


def _induce(text: np.ndarray, leftmost: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost-smaller ones in order.

    Buckets of one first byte are filled in turn. What precedes a bucket's suffixes
    belongs to a later bucket, in the same order; only runs of one byte stay inside.
    """
    end = np.cumsum(size)
    start, out = end - size, np.zeros(len(text), np.int64)
    free, larger = start.copy(), [np.zeros(0, np.int64)] * 256
    seeds = np.searchsorted(text[leftmost], np.arange(257))
    _deal(out, np.array([len(text) - 1]), text[-1:], free, 1)
    for c in np.flatnonzero(size):
        done = start[c]
        while done < free[c]:
            run = out[done : free[c]] - 1
            run = run[run >= 0]
            run = run[text[run] == c]
            done = free[c]
            out[done : done + len(run)] = run
            free[c] += len(run)
        larger[c] = out[start[c] : free[c]].copy()
        before = np.concatenate([larger[c], leftmost[seeds[c] : seeds[c + 1]]]) - 1
        before = before[before >= 0]
        symbol = text[before]
        _deal(out, before[symbol > c], symbol[symbol > c], free, 1)

    free = end - 1
    for c in np.flatnonzero(size)[::-1]:
        done = end[c] - 1
        while done > free[c]:
            run = out[free[c] + 1 : done + 1][::-1] - 1
            run = run[run >= 0]
            run = run[text[run] == c]
            done = free[c]
            out[done - len(run) + 1 : done + 1] = run[::-1]
            free[c] -= len(run)
        before = np.concatenate([out[free[c] + 1 : end[c]][::-1], larger[c][::-1]]) - 1
        before = before[before >= 0]
        symbol = text[before]
        _deal(out, before[symbol < c], symbol[symbol < c], free, -1)
    return out


def _rank_reduced(name: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of the reduced text, compared over ``depth`` names.

    Every round doubles the compared stretch and sorts only what is still tied.
    """
    order = np.argsort(name, kind="stable")
    first = np.append(True, name[order][1:] != name[order][:-1])
    rank = np.zeros(len(name), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(name)), 0))
    tied, reach = order[~(first & np.append(first[1:], True))], 1
    while len(tied) and reach < depth:
        after = np.where(tied + reach < len(name), rank[np.minimum(tied + reach, len(name) - 1)], -1)
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        old = rank[tied]
        group = np.append(True, old[1:] != old[:-1])
        first = group | np.append(True, after[1:] != after[:-1])
        at = np.arange(len(tied))
        rank[tied] = old + np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        tied, reach = tied[~(first & np.append(first[1:], True))], 2 * reach
    return rank


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), in order.

    A suffix is smaller or larger than the next one. The substrings between leftmost
    smaller suffixes are sorted by induction and named, the text of these names is sorted,
    and the order of all suffixes follows by induction in linear time. With ``depth``,
    suffixes that agree on so many bytes may come in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    changes = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(changes, np.arange(n))
    rises = np.append(text[changes] < text[changes + 1], False)
    smaller = rises[following]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    size = np.bincount(text, minlength=256)
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    if len(leftmost) < 2:
        return _induce(text, by_symbol, size)

    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, by_symbol, size)
    order = order[is_leftmost[order]]
    until = np.append(leftmost[1:] + 1, n)
    code = tb.span_hash(tb.prefix_hash(text), leftmost, until)
    code[-1] += np.uint64(1)  # the last one ends with the text
    index = np.searchsorted(leftmost, order)
    name = np.zeros(len(leftmost), np.int64)
    name[index] = np.cumsum(np.append(0, code[index][1:] != code[index][:-1]))
    rank = _rank_reduced(name, len(leftmost) if depth is None else depth)
    return _induce(text, leftmost[np.argsort(rank, kind="stable")], size)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start, in text order: the suffix before it in the array, and the bytes they share.

    Lengths count up to ``limit``. The first suffix of the array has none before it (-1).
    """
    before = np.full(len(text), -1)
    before[suffixes[1:]] = suffixes[:-1]
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    shared = np.zeros(len(text), np.int64)
    alive = np.flatnonzero(before >= 0)
    for at in range(0, limit, 8):
        other = before[alive]
        differ = eight[alive + at] ^ eight[other + at]
        ended = differ != 0
        low = differ[ended]
        low &= ~low + np.uint64(1)
        shared[alive[ended]] = at + (np.frexp(low.astype(np.float64))[1] - 1) // 8
        alive = alive[~ended]
    shared[alive] = limit
    return before, np.minimum(np.minimum(shared, limit), len(text) - np.maximum(before, np.arange(len(text))))
