"""Suffix arrays by induced sorting, with permuted common prefixes."""

from __future__ import annotations

import numpy as np


def _suffix_types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts one character later. The
    last suffix is larger than the empty one after it."""
    n = len(s)
    step = np.concatenate((np.sign(s[1:] - s[:-1]), [-1]))
    moves = np.where(step != 0, np.arange(n), n)
    following = np.minimum.accumulate(moves[::-1])[::-1]
    return step[following] > 0


def _scatter(found: list[np.ndarray], queues: list[list[np.ndarray]], s: np.ndarray) -> None:
    """Append positions to the queue of their character, keeping their order."""
    at = np.concatenate(found)
    if not len(at):
        return
    key = s[at]
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    edge = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    for a, b in zip(edge, np.append(edge[1:], len(at)), strict=True):
        queues[key[a]].append(at[a:b])


def _induce(s: np.ndarray, small: np.ndarray, lms: np.ndarray, letters: int) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost-smaller ones (``lms``).

    Buckets are read in the order of the alphabet and whole at a time: each suffix places
    the one before it, larger ones on the way up, smaller ones on the way down."""
    none = np.zeros(0, np.int64)
    seeds: list[list[np.ndarray]] = [[] for _ in range(letters)]
    _scatter([lms], seeds, s)
    large: list[list[np.ndarray]] = [[] for _ in range(letters)]
    large[s[-1]].append(np.array([len(s) - 1]))
    for c in range(letters):
        done, out, wave = [], [], np.concatenate([*large[c], none])
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[~small[before]]
            own = s[before] == c
            out.append(before[~own])
            wave = before[own]
        large[c] = done
        seed = np.concatenate([*seeds[c], none])
        before = seed[seed > 0] - 1
        _scatter([*out, before[~small[before]]], large, s)
    little: list[list[np.ndarray]] = [[] for _ in range(letters)]
    result = []
    for c in range(letters - 1, -1, -1):  # everything here runs from the end to the start
        done, out, wave = [], [], np.concatenate([*little[c], none])
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[small[before]]
            own = s[before] == c
            out.append(before[~own])
            wave = before[own]
        top = np.concatenate([*large[c], none])[::-1]
        before = top[top > 0] - 1
        _scatter([*out, before[small[before]]], little, s)
        result += [*done, top]
    return np.concatenate(result)[::-1]


def suffix_array(s: np.ndarray, letters: int) -> np.ndarray:
    """Start positions of all suffixes of ``s`` (whole numbers below ``letters``), sorted."""
    n = len(s)
    if n < 2:
        return np.arange(n)
    s = s.astype(np.int64, copy=False)
    small = _suffix_types(s)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(starts):
        return _induce(s, small, starts, letters)
    order = _induce(s, small, starts, letters)
    mark = np.zeros(n, bool)
    mark[starts] = True
    lms = order[mark[order]]
    # Name the leftmost-smaller substrings, each reaching to the start of the next.
    stop = np.append(starts[1:], n - 1)
    length = np.zeros(n, np.int64)
    length[starts] = stop - starts + 1
    a, b = lms[:-1], lms[1:]
    same = (length[a] == length[b]) & (a + length[a] < n) & (b + length[b] < n)
    active, k = np.flatnonzero(same), 0
    while len(active):
        equal = s[a[active] + k] == s[b[active] + k]
        same[active[~equal]] = False
        active = active[equal]
        k += 1
        active = active[length[a[active]] > k]
    names = np.zeros(n, np.int64)
    names[lms] = np.concatenate(([0], np.cumsum(~same)))
    count = int(names[lms[-1]]) + 1
    if count < len(lms):
        reduced = names[starts]
        inner = suffix_array(reduced, count) if count <= 1024 else _sorted_names(reduced, count)
        lms = starts[inner]
    return _induce(s, small, lms, letters)


def _sorted_names(names: np.ndarray, count: int) -> np.ndarray:
    """Suffix array over a large alphabet, where most buckets hold a single suffix: the
    same induced sorting, one suffix at a time."""
    s = names.tolist()
    n = len(s)
    small = _suffix_types(names).tolist()
    ends = np.cumsum(np.bincount(names, minlength=count))
    heads = np.concatenate(([0], ends[:-1])).tolist()
    ends = ends.tolist()

    def induce(lms: list[int]) -> list[int]:
        out, tail = [-1] * n, ends.copy()
        for i in reversed(lms):
            tail[s[i]] -= 1
            out[tail[s[i]]] = i
        head = heads.copy()
        out[head[s[n - 1]]] = n - 1
        head[s[n - 1]] += 1
        for k in range(n):
            i = out[k] - 1
            if i >= 0 and not small[i]:
                c = s[i]
                out[head[c]] = i
                head[c] += 1
        tail = ends.copy()
        for k in range(n - 1, -1, -1):
            i = out[k] - 1
            if i >= 0 and small[i]:
                c = s[i]
                tail[c] -= 1
                out[tail[c]] = i
        return out

    starts = [i for i in range(1, n) if small[i] and not small[i - 1]]
    order = induce(starts)
    if not starts:
        return np.array(order, np.int64)
    after = dict(zip(starts, [*starts[1:], n], strict=True))
    named, name, last = {}, -1, None
    for i in order:
        if i in after:
            piece = (*s[i : after[i] + 1], after[i] == n)
            name += piece != last
            last = piece
            named[i] = name
    if name + 1 < len(starts):
        reduced = np.array([named[i] for i in starts], np.int64)
        inner = suffix_array(reduced, name + 1) if name < 1024 else _sorted_names(reduced, name + 1)
        order = induce([starts[i] for i in inner.tolist()])
    else:
        order = induce(sorted(starts, key=named.__getitem__))
    return np.array(order, np.int64)


def common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix of the bytes ``s`` in ``order`` shares with
    the one before it.

    Lengths are found in text order: where a suffix and its neighbour follow the same
    character, the length is one less than for the suffix before. Only the others are
    compared, eight bytes at a time."""
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    data = np.concatenate((s.astype(np.uint8), np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    here = np.arange(n)
    follows = (here > 0) & (before > 0)
    follows[1:] &= s[here[1:] - 1] == s[before[1:] - 1]
    length = np.zeros(n, np.int64)
    active = np.flatnonzero(~follows & (before >= 0))
    while len(active):
        i, j = active + length[active], before[active] + length[active]
        room = np.minimum(n - i, n - j)
        inside = room > 0
        i, j, active, room = i[inside], j[inside], active[inside], room[inside]
        unequal = words[i] != words[j]
        run = np.where(unequal.any(axis=1), unequal.argmax(axis=1), 8)
        run = np.minimum(run, room)
        length[active] += run
        active = active[(run == 8) & (length[active] < n)]
    base = np.maximum.accumulate(np.where(follows, 0, here))
    permuted = np.where(follows, np.maximum(length[base] - (here - base), 0), length)
    return permuted[order]
