"""Sparse 0/1 and count matrices in compressed rows, and their product."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """Row i has the entries ``first[i]:first[i + 1]`` of ``columns`` and ``values``."""

    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def owner(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        first = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(first, self.owner[order], self.values[order], len(self.first) - 1)


def incidence(first: np.ndarray, columns: np.ndarray, width: int) -> Rows:
    return Rows(first, columns, np.ones(len(columns), np.int64), width)


def product(a: Rows, b: Rows) -> Rows:
    """``a`` times ``b`` by Gustavson's method: each row of the result adds up the rows of ``b`` that a row of ``a`` names."""
    sizes = np.diff(b.first)[a.columns]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(b.first[a.columns], sizes)
    cell = np.repeat(a.owner, sizes) * b.width + b.columns[place]
    values = np.repeat(a.values, sizes) * b.values[place]
    order = np.argsort(cell, kind="stable")
    cell, starts = np.unique(cell[order], return_index=True)
    values = np.add.reduceat(values[order], starts) if len(cell) else values
    return Rows(np.searchsorted(cell, np.arange(len(a.first)) * b.width), cell % b.width, values, b.width)
