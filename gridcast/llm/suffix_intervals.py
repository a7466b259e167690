"""Long common prefixes of suffixes, from the Burrows-Wheeler transform of a block of text."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` symbols (prefix doubling)."""
    size = len(text)
    padded = np.concatenate((text, np.zeros(8, dtype=np.uint8))).astype(np.uint64)
    key = np.zeros(size, dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + size]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0))).astype(np.uint64)
        if known >= depth or new[-1] == size - 1:
            return order
        rank = np.empty(size, dtype=np.uint64)
        rank[order] = new + np.uint64(1)
        after = np.zeros(size, dtype=np.uint64)
        after[:size - known] = rank[known:]
        key = (rank << np.uint64(32)) | after
        known *= 2


def long_repeats(text: np.ndarray, length: int) -> np.ndarray:
    """For every start, whether its next ``length`` symbols also follow another start.

    Intervals of the sorted suffixes stand for strings. Extending every string
    backwards by one symbol, level by level, gives the end of each interval the
    length of the prefix it shares with the next suffix, in increasing order. An
    end that was met before is not extended again, and ends that are not met
    before the level reaches ``length`` share at least that much.

    Symbol 0 separates pieces; starts within ``length`` of one are not meaningful.
    """
    size = len(text)
    order = suffix_order(text, length)
    before = text[order - 1]  # the transform; the text counts as circular
    # Where each suffix lands when its preceding symbol is put in front.
    landing = np.empty(size, dtype=np.int64)
    landing[np.argsort(before, kind="stable")] = np.arange(size)
    first = np.append(np.diff(np.sort(text)) != 0, True)  # last suffix of each leading symbol
    open_ends = np.ones(size + 1, dtype=bool)  # ends (exclusive) whose common prefix is not known yet
    open_ends[0] = open_ends[size] = False
    owner = np.full(size + 1, -1, dtype=np.int64)
    starts, ends = np.array([0]), np.array([size])
    for _ in range(length):
        if not len(starts):
            break
        sizes = ends - starts
        interval = np.repeat(np.arange(len(starts)), sizes)
        inside = np.arange(len(interval)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        places = landing[inside]
        owner[places] = interval
        last = places[(owner[places + 1] != interval) | first[places]]  # ends of the extended intervals
        head = places[(owner[places - 1] != interval) | first[places - 1]]
        owner[places] = -1
        starts, ends = np.sort(head), np.sort(last) + 1
        fresh = open_ends[ends]
        open_ends[ends] = False
        starts, ends = starts[fresh], ends[fresh]
    out = np.zeros(size, dtype=bool)
    out[order] = open_ends[:size] | open_ends[1:]
    return out
