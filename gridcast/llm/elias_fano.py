"""Packed numbers and Elias-Fano coding of rising numbers, read and searched by array operations without decoding."""

from __future__ import annotations

import numpy as np

_ONE, _SIX, _WORD = np.uint64(1), np.uint64(6), np.uint64(63)


def _or_into(words: np.ndarray, place: np.ndarray, values: np.ndarray) -> None:
    """Combine values that fall into the same word; ``place`` does not fall."""
    if len(place):
        first = np.flatnonzero(np.diff(place, prepend=-1))
        words[place[first]] |= np.bitwise_or.reduceat(values, first)


def pack(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` (at most 57) of every number, one after the other in 64-bit words."""
    bit = np.arange(len(values), dtype=np.uint64) * np.uint64(bits)
    words = np.zeros(len(values) * bits // 64 + 2, dtype=np.uint64)
    place, shift = (bit >> _SIX).astype(np.int64), bit & _WORD
    values = values & ((_ONE << np.uint64(bits)) - _ONE)
    _or_into(words, place, values << shift)
    _or_into(words, place + 1, np.where(shift > 0, values >> (np.uint64(64) - np.maximum(shift, _ONE)), 0))
    return words


def packed_at(words: np.ndarray, bits: int, index: np.ndarray) -> np.ndarray:
    """The packed numbers at these places."""
    bit = index.astype(np.uint64) * np.uint64(bits)
    place, shift = (bit >> _SIX).astype(np.int64), bit & _WORD
    after = np.where(shift > 0, words[place + 1] << (np.uint64(64) - np.maximum(shift, _ONE)), 0)
    return ((words[place] >> shift) | after) & ((_ONE << np.uint64(bits)) - _ONE)


def search(words: np.ndarray, bits: int, start: np.ndarray, stop: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Where each target stands among the packed numbers from ``start`` to ``stop``, which rise there; -1: nowhere."""
    start, low, high = start.copy(), start.copy(), stop.copy()
    open_ = np.flatnonzero(low < high)
    while open_.size:
        middle = (low[open_] + high[open_]) >> 1
        less = packed_at(words, bits, middle) < target[open_]
        low[open_] = np.where(less, middle + 1, low[open_])
        high[open_] = np.where(less, high[open_], middle)
        open_ = open_[low[open_] < high[open_]]
    found = np.flatnonzero(low < stop)
    found = found[packed_at(words, bits, low[found]) == target[found]]
    out = np.full(len(start), -1, dtype=np.int64)
    out[found] = low[found]
    return out


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Arrays that hold unsigned numbers which never fall: header, low bits, high bits, zeros before each word.

    The low bits of each number are packed; its high bits are the number of zeros
    before its one in a bit vector.
    """
    count = len(values)
    top = int(values[-1]) if count else 0
    low = min(57, max(0, (top // max(count, 1)).bit_length()))
    ones = (values >> np.uint64(low)) + np.arange(count, dtype=np.uint64)
    highs = np.zeros((count + (top >> low) + 2) // 64 + 2, dtype=np.uint64)
    _or_into(highs, (ones >> _SIX).astype(np.int64), _ONE << (ones & _WORD))
    zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(highs).astype(np.int64)))).astype(np.uint64)
    return [np.array([count, low, top >> low], dtype=np.uint64), pack(values, low), highs, zeros]


def _position(bits: np.ndarray, word: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Where the set bit stands that has ``rest`` set bits before it in its word."""
    place = word.astype(np.uint64) << _SIX
    for width in (32, 16, 8, 4, 2, 1):
        step = np.uint64(width)
        here = np.bitwise_count(bits & ((_ONE << step) - _ONE)).astype(np.uint64)
        beyond = rest >= here
        rest = np.where(beyond, rest - here, rest)
        bits = np.where(beyond, bits >> step, bits)
        place += np.where(beyond, step, np.uint64(0))
    return place


def _position_of_zero(highs: np.ndarray, zeros: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Where the zeros with these numbers stand in the bit vector."""
    word = np.searchsorted(zeros, number, side="right") - 1
    return _position(~highs[word], word, number - zeros[word])


def at(arrays: list[np.ndarray], index: np.ndarray) -> np.ndarray:
    """The numbers at these places."""
    low, lows, highs, zeros = (int(arrays[0][1]), *arrays[1:])
    ones = (np.arange(len(zeros), dtype=np.uint64) << _SIX) - zeros
    index = index.astype(np.uint64)
    word = np.searchsorted(ones, index, side="right") - 1
    high = _position(highs[word], word, index - ones[word]) - index
    return (high << np.uint64(low)) | packed_at(lows, low, index)


def find(arrays: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted number, or -1: a search among the numbers that share its high bits."""
    (count, low, top), lows, highs, zeros = (arrays[0].tolist(), *arrays[1:])
    if not count:
        return np.full(len(wanted), -1)
    high = wanted >> np.uint64(low)
    inside = high <= np.uint64(top)
    high = np.minimum(high, np.uint64(top))
    end = (_position_of_zero(highs, zeros, high) - high).astype(np.int64)
    start = np.where(high > 0, _position_of_zero(highs, zeros, np.maximum(high, _ONE) - _ONE) - high + _ONE, 0).astype(np.int64)
    return search(lows, low, start, np.where(inside, end, start), wanted & ((_ONE << np.uint64(low)) - _ONE))
