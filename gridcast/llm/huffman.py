"""Canonical Huffman codes of limited length for numbers, packed and unpacked by array operations.

Codes follow from their lengths alone: equal lengths count up in the order of
the numbers. A run of numbers is packed into bits with a checkpoint, the bit
offset reached, every ``CHECKPOINT_EVERY`` numbers. Unpacking starts at all
checkpoints at once and takes one number from each of them per step.
"""

from __future__ import annotations

import numpy as np

CHECKPOINT_EVERY = 128
#: A code and its place within a byte have to fit into 32 bits.
LONGEST_CODE = 25


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Code length of each number from how often it occurs (0: never), the best with a bounded table for unpacking.

    The coin-collector method: pairs of the cheapest entries of one length compete with single numbers for the next
    shorter one, and every time a number is chosen its code grows by a bit.
    """
    seen = np.flatnonzero(counts)
    order = seen[np.argsort(counts[seen], kind="stable")]
    lengths, weights = np.zeros(len(counts), dtype=np.uint8), counts[order].astype(np.float64)
    limit = len(seen).bit_length() + 2
    if limit > LONGEST_CODE:
        raise ValueError(f"{len(seen)} different numbers are too many for codes of {LONGEST_CODE} bits")
    if len(seen) < 2:
        lengths[seen] = 1
        return lengths
    level, single = weights, [np.ones(len(weights), dtype=bool)]
    for _ in range(limit - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        single.append(by_weight < len(weights))
    chosen, ranked = 2 * len(weights) - 2, np.zeros(len(weights), dtype=np.uint8)
    for is_single in reversed(single):
        numbers = int(is_single[:chosen].sum())
        ranked[:numbers] += 1
        chosen = 2 * (chosen - numbers)
    lengths[order] = ranked
    return lengths


class Codec:
    """Packs and unpacks numbers by the codes that belong to the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        by_code = np.flatnonzero(lengths)[np.argsort(lengths[lengths > 0], kind="stable")]
        self.bits = int(lengths.max(initial=1))
        width = np.left_shift(1, self.bits - self.lengths[by_code])  # the share of the table that a code covers
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[by_code] = (np.cumsum(width) - width) >> (self.bits - self.lengths[by_code])
        table = np.repeat((by_code << 5 | self.lengths[by_code]).astype(np.uint32), width)
        self.table = np.concatenate([table, np.ones((1 << self.bits) - len(table), dtype=np.uint32)])

    def pack(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The numbers' bits, and the offset of every checkpoint."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        total = int(ends[-1]) if len(ends) else 0
        placed = self.codes[numbers] << (64 - lengths - (starts & 31)).astype(np.uint64)
        # Bits of different codes never meet, so sums put them together; they stay below 2**32 and thus exact.
        size = total // 32 + 2
        words = np.bincount(starts >> 5, placed >> np.uint64(32), size)
        words[1:] += np.bincount(starts >> 5, placed & np.uint64(0xFFFFFFFF), size)[:-1]
        return words.astype(">u4").tobytes()[:(total + 7) // 8], starts[::CHECKPOINT_EVERY]

    def unpack(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` numbers that ``pack`` was given."""
        spare = bytes(CHECKPOINT_EVERY * self.bits // 8 + 8)  # the last checkpoint may run on past the end
        octets = np.frombuffer(data + spare, dtype=np.uint8).astype(np.uint32)
        words = octets[:-3] << 24 | octets[1:-2] << 16 | octets[2:-1] << 8 | octets[3:]
        at, out = checkpoints.astype(np.int64), np.empty((CHECKPOINT_EVERY, len(checkpoints)), dtype=np.uint32)
        shift, mask = 32 - self.bits, np.uint32((1 << self.bits) - 1)
        for step in range(min(CHECKPOINT_EVERY, count)):
            entry = self.table[words[at >> 3] >> (shift - (at & 7)).astype(np.uint32) & mask]
            out[step] = entry >> 5
            at += entry & 31
        return out.T.ravel()[:count]
