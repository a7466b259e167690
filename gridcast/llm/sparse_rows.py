"""Sparse matrices of ones in compressed rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Row i has ones in the columns ``columns[offsets[i]:offsets[i + 1]]``."""
    offsets: np.ndarray
    columns: np.ndarray
    width: int

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def transposed(self) -> SparseRows:
        rows = np.repeat(np.arange(len(self.offsets) - 1), self.sizes())
        if not (self.columns[1:] >= self.columns[:-1]).all():
            rows = rows[np.argsort(self.columns, kind="stable")]
        offsets = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return SparseRows(offsets, rows, len(self.offsets) - 1)


def product_sizes(left: SparseRows, right: SparseRows) -> np.ndarray:
    """How many terms each row of the product has, found without forming them (Gustavson's symbolic pass)."""
    before = np.concatenate(([0], np.cumsum(right.sizes()[left.columns])))
    return np.diff(before[left.offsets])


def multiply(left: SparseRows, right: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the product, row by row.

    Each row of the product is the sum of the right rows that the left row names (Gustavson's algorithm); here the rows
    of all named rows are laid out one after another and equal places are added up.
    """
    sizes = right.sizes()[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.offsets) - 1), left.sizes()), sizes)
    ends = np.cumsum(sizes)
    taken = np.arange(len(rows)) + np.repeat(right.offsets[left.columns] - (ends - sizes), sizes)
    places = rows * right.width + right.columns[taken]
    if not (places[1:] >= places[:-1]).all():
        places.sort()
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return places[starts] // right.width, places[starts] % right.width, np.diff(starts, append=len(places))
