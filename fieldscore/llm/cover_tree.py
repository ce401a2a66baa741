"""Pairs of unit vectors within a distance of each other, found by walking two cover trees at once."""

from __future__ import annotations

import math

import numpy as np

ROUNDING = 1e-7  # far above the error of a distance, far below any distance that matters


class CoverTree:
    """A tree over one or more unit vectors whose levels halve their covering radius.

    Each node holds a run of the points, which are kept in tree order, and its centre is the first of the run.
    A node's children have their centres among its points, the first child the same one, and each takes the
    points within half the radius that no earlier child took. Single points are the leaves. ``reach`` is the
    distance from a centre to the farthest point of its run.
    """

    def __init__(self, units: np.ndarray, finest: float):
        order = np.arange(len(units))
        middle = int((units @ units.mean(0)).argmax())  # the root's centre reaches all points at a short distance
        order[0], order[middle] = middle, 0
        first, last, radius, children, reach = [0], [len(units)], [2.0], [], []
        for node, (lo, hi) in enumerate(self._growing(first, last)):
            run = order[lo:hi]
            far = float(distance((units[run] @ units[run[0]]).min())) if hi - lo > 1 else 0.0
            begin = len(first)
            if hi - lo > 1:
                half = radius[node] / 2
                while half >= far > finest:
                    half /= 2
                groups = self._cover(units, run, half) if far > finest else np.split(run, hi - lo)
                order[lo:hi] = np.concatenate(groups)
                ends = lo + np.cumsum([len(g) for g in groups])
                first += [lo, *ends[:-1].tolist()]
                last += ends.tolist()
                radius += [half] * len(groups)
            children.append((begin, len(first)))
            reach.append(far)
        self.order, self.units = order, units[order]
        self.first, self.reach, self.children = np.array(first), np.array(reach), children
        self.leaf = np.array([begin == end for begin, end in children])

    @staticmethod
    def _growing(first: list[int], last: list[int]):
        """The run of every node, those added on the way included."""
        node = 0
        while node < len(first):
            yield first[node], last[node]
            node += 1

    @staticmethod
    def _cover(units: np.ndarray, run: np.ndarray, radius: float) -> list[np.ndarray]:
        """Split a run into groups, each within ``radius`` of its first point."""
        points, free, groups = units[run], np.ones(len(run), bool), []
        for start in range(0, len(run), 256):
            picked = start + np.flatnonzero(free[start : start + 256])
            near = points[picked] @ points.T >= 1 - radius * radius / 2
            for k, close in zip(picked, near):
                if free[k]:
                    free[k] = False
                    taken = np.flatnonzero(close & free)
                    free[taken] = False
                    groups.append(run[np.concatenate(([k], taken))])
        return groups

    def below(self, node: int) -> np.ndarray:
        """The children of a node; a leaf stands for itself."""
        begin, end = self.children[node]
        return np.arange(begin, end) if end > begin else np.array([node])


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance between unit vectors of a given cosine."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def close_pairs(a: CoverTree, b: CoverTree, least: float):
    """All pairs of points with a cosine of at least ``least``, as blocks (places in a, places in b, matrix of links).

    A pair of nodes is left out if even their closest points must lie too far apart: the distance between the
    centres less both reaches. Pairs of leaves are decided by their cosine.
    """
    most, todo = math.sqrt(2 - 2 * least) + ROUNDING, [(0, 0)]
    while todo:
        left, right = todo.pop()
        ours, theirs = a.below(left), b.below(right)
        for start in range(0, len(ours), 1024):
            mine = ours[start : start + 1024]
            cosine = a.units[a.first[mine]] @ b.units[b.first[theirs]].T
            reach = a.reach[mine][:, None] + b.reach[theirs]
            leaves = a.leaf[mine][:, None] & b.leaf[theirs]
            linked = leaves & (cosine >= least)
            if linked.any():
                rows, columns = linked.any(1), linked.any(0)
                yield a.first[mine[rows]], b.first[theirs[columns]], linked[rows][:, columns]
            if not leaves.all():
                i, j = np.nonzero(~leaves & (distance(cosine) <= most + reach))
                todo += zip(mine[i].tolist(), theirs[j].tolist())
