"""A multiway hyperplane tree over vectors, with distance ranges between sibling subtrees.

Each split has a few split points; a vector goes to the nearest one, so hyperplanes halfway between them
bound the subtrees. For every pair of siblings the split keeps how near and how far the rows of one lie
from the other's split point. A search for vectors in a ring around a query skips every subtree whose
range doesn't meet the ring. Leaves hold rows, not summaries, so that searches are exact.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


class HyperplaneTree:
    """Splits fitted on a sample; `set_ranges` takes the ranges of all rows."""

    def __init__(self, sample: np.ndarray, most_in_leaf: int):
        """Split until no leaf has more than `most_in_leaf` rows of `sample`, or they can't be told apart."""
        self.points: list[np.ndarray] = []
        self.below: list[list[int]] = []  # the split under each split point, or -1 - leaf
        self.leaves = 0
        self._draw = np.random.default_rng(0)
        self._top = self._split(sample, most_in_leaf)

    def _split(self, rows: np.ndarray, most: int) -> int:
        points = self._split_points(rows) if len(rows) > most else rows[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.points)
        self.points.append(points)
        self.below.append([])
        nearest = squared_distances(rows, points).argmin(1)
        self.below[number] = [self._split(rows[nearest == i], most) for i in range(len(points))]
        return number

    def _split_points(self, rows: np.ndarray) -> np.ndarray:
        """Up to `FAN_OUT` rows that lie far from each other, chosen from three times as many."""
        tried = rows[self._draw.choice(len(rows), min(len(rows), 3 * FAN_OUT), replace=False)]
        chosen = [0]
        away = squared_distances(tried, tried[:1])[:, 0]
        while len(chosen) < FAN_OUT and away.max() > 0:
            chosen.append(int(away.argmax()))
            away = np.minimum(away, squared_distances(tried, tried[chosen[-1:]])[:, 0])
        return tried[chosen]

    def deal(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """The leaf of each row, and what `set_ranges` needs to know of these rows.

        That is one tuple per split, subtree and split point: split, subtree, point, the least and the
        greatest distance of the subtree's rows from the point, and their least and greatest squared length.
        """
        leaf, ranges = np.zeros(len(rows), np.int64), []
        lengths = (rows * rows).sum(1)
        work = [(self._top, np.arange(len(rows)))]
        while work:
            split, at = work.pop()
            if split < 0:
                leaf[at] = -1 - split
                continue
            away = np.sqrt(squared_distances(rows[at], self.points[split]))
            nearest = away.argmin(1)
            for i, below in enumerate(self.below[split]):
                mine = np.flatnonzero(nearest == i)
                if len(mine):
                    near, far, own = away[mine].min(0).tolist(), away[mine].max(0).tolist(), lengths[at[mine]]
                    shortest, longest = float(own.min()), float(own.max())
                    ranges += [(split, i, j, near[j], far[j], shortest, longest) for j in range(len(near))]
                    work.append((below, at[mine]))
        return leaf, ranges

    def set_ranges(self, ranges: list[tuple]) -> None:
        """Take the ranges of all rows: the tuples of `deal`, one for each split, subtree and split point."""
        self._ranges: dict[tuple[int, int], np.ndarray] = {}
        for split, i, j, *values in ranges:
            self._ranges.setdefault((split, i), np.zeros((len(self.points[split]), 4)))[j] = values

    def reach(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Leaves that may hold a row whose inner product with a query lies in one of the query's windows.

        `least` and `most` have a row of window bounds per query. Returns pairs of a leaf and the numbers of
        the queries that need it. A window of inner products is a ring of distances, as the lengths are known.
        """
        found = []
        lengths = (queries * queries).sum(1)
        work = [(self._top, np.arange(len(queries)))]
        while work:
            split, at = work.pop()
            if split < 0:
                found.append((-1 - split, at))
                continue
            away = np.sqrt(squared_distances(queries[at], self.points[split]))
            for i, below in enumerate(self.below[split]):
                if (split, i) not in self._ranges:
                    continue  # no row went there
                near, far, shortest, longest = self._ranges[split, i].T
                inner = lengths[at, None] + shortest[0] - 2 * most[at]
                outer = lengths[at, None] + longest[0] - 2 * least[at]
                # By the triangle inequality, the subtree's rows lie this near to and far from the query.
                nearest = np.maximum(near - away, away - far).max(1)[:, None]
                farthest = (away + far).min(1)[:, None]
                slack = 1e-6 * (1 + farthest)
                meets = (outer >= 0) & (nearest - slack <= np.sqrt(np.maximum(outer, 0)))
                meets &= farthest + slack >= np.sqrt(np.maximum(inner, 0))
                needed = at[meets.any(1)]
                if len(needed):
                    work.append((below, needed))
        return found
