"""Metric trees over points, and the nearest of a few centres for whole balls of points at once.

A tree is built from the middle out. Anchors are chosen one by one, each the point farthest from its
anchor so far, and take over the points closer to them. Large anchors get trees of their own; then the two
balls whose common ball is smallest are joined, until one is left. Each ball knows the sum and the number
of its points.

Several trees, one for each part of the same vectors, are kept as one forest of flat arrays.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 64                    # a ball with fewer points isn't divided
SLICE = 1 << 20              # numbers compared at once; bounds the working memory


class Forest(NamedTuple):
    """Balls of all trees: ``sums`` (balls x components), ``radius``, range of points, children or -1."""

    points: np.ndarray       # (trees * rows, components), each tree's points in its own order
    order: np.ndarray        # the row of each point
    roots: np.ndarray
    sums: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    count: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _length(differences: np.ndarray) -> np.ndarray:
    return np.sqrt((differences * differences).sum(-1))


def _anchors(points: np.ndarray, most: int) -> np.ndarray:
    """The anchor that owns each point."""
    owner = np.zeros(len(points), np.int64)
    distance = _length(points - points[0])
    pivots = points[:1]
    while len(pivots) < most:
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        apart = _length(pivots - points[far])
        # A point closer to its anchor than half the way to the new one can't change over.
        may_change = np.flatnonzero(distance > apart[owner] / 2)
        to_new = _length(points[may_change] - points[far])
        closer = to_new < distance[may_change]
        owner[may_change[closer]] = len(pivots)
        distance[may_change[closer]] = to_new[closer]
        owner[far], distance[far] = len(pivots), 0
        pivots = np.vstack([pivots, points[far]])
    return owner


class _Builder:
    def __init__(self, values: np.ndarray):
        self.values, self.points = values, values.astype(np.float64)
        self.sums, self.counts, self.radius, self.children, self.members = [], [], [], [], []

    def _add(self, total, count, radius, children=(-1, -1), members=None) -> int:
        for column, value in zip((self.sums, self.counts, self.radius, self.children, self.members),
                                 (total, count, radius, children, members)):
            column.append(value)
        return len(self.sums) - 1

    def tree(self, rows: np.ndarray) -> int:
        """Build a tree over some rows and return its root."""
        points = self.points[rows]
        if len(rows) > LEAF:
            owner = _anchors(points, int(np.sqrt(len(rows))) + 1)
            if owner.any():
                by_owner = rows[np.argsort(owner, kind="stable")]
                return self._join([self.tree(group) for group in
                                   np.split(by_owner, np.cumsum(np.bincount(owner))[:-1]) if len(group)])
        total = self.values[rows].sum(0)
        return self._add(total, len(rows), _length(points - total / len(rows)).max(), members=rows)

    def _join(self, balls: list[int]) -> int:
        """Join the two balls with the smallest common ball until one is left."""
        balls = np.array(balls)
        count = np.array([self.counts[b] for b in balls], np.float64)
        radius = np.array([self.radius[b] for b in balls])
        centre = np.array([self.sums[b] for b in balls]) / count[:, None]

        def common(one):
            apart, both = _length(centre - centre[one]), count + count[one]
            return np.maximum(apart * count[one] / both + radius, apart * count / both + radius[one])

        size = np.array([common(k) for k in range(len(balls))])
        np.fill_diagonal(size, np.inf)
        for _ in range(len(balls) - 1):
            a, b = divmod(int(size.argmin()), len(balls))
            one, two = balls[a], balls[b]
            balls[a] = self._add(self.sums[one] + self.sums[two], self.counts[one] + self.counts[two],
                                 size[a, b], (one, two))
            radius[a], count[a] = size[a, b], count[a] + count[b]
            centre[a] = self.sums[balls[a]] / count[a]
            gone = np.isinf(size[a]) & (np.arange(len(balls)) != a)
            size[a] = common(a)
            size[a, gone | (np.arange(len(balls)) == b)] = np.inf
            size[a, a] = np.inf
            size[:, a] = size[a]
            size[b] = size[:, b] = np.inf
        return int(balls[a]) if len(balls) > 1 else int(balls[0])

    def lay_out(self, root: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows in the order of the leaves, and where each ball's rows start."""
        start, order, waiting, placed = np.zeros(len(self.sums), np.int64), [], [root], 0
        while waiting:
            ball = waiting.pop()
            start[ball] = placed
            if self.members[ball] is None:
                waiting += self.children[ball]
            else:
                order.append(self.members[ball])
                placed += self.counts[ball]
        return np.concatenate(order), start


def plant(parts: np.ndarray) -> Forest:
    """A tree for each part of some vectors, given as integers (parts x rows x components)."""
    trees, roots, balls = [], [], 0
    for number, values in enumerate(parts):
        builder = _Builder(values)
        root = builder.tree(np.arange(len(values)))
        order, start = builder.lay_out(root)
        children = np.array(builder.children)
        trees.append((values[order], order, np.array(builder.sums), np.array(builder.radius, np.float64),
                      start + number * len(values), np.array(builder.counts),
                      *np.where(children < 0, -1, children + balls).T))
        roots.append(root + balls)
        balls += len(start)
    points, order, *rest = (np.concatenate(column) for column in zip(*trees))
    return Forest(points, order, np.array(roots), *rest)


def nearest_centres(forest: Forest, centres: np.ndarray):
    """Give every ball or point its nearest centre; equally near ones go to the first.

    ``centres`` holds integers (trees x centres x components). Returns balls that one centre owns whole,
    as (ball, centre), and the points of all others, as (point, centre).
    """
    trees, many, _ = centres.shape
    rows = len(forest.order) // trees
    # Of equal centres only the first can own anything.
    candidates = np.array([[not (c[:k] == c[k]).all(-1).any() for k in range(many)] for c in centres])
    balls, whole, owners, leaves, leaf_candidates = forest.roots, [], [], [], []
    while len(balls):
        tree, radius = forest.start[balls] // rows, forest.radius[balls]
        middle = forest.sums[balls] / forest.count[balls][:, None]
        away = np.where(candidates, _length(middle[:, None] - centres[tree]), np.inf)
        # Farther than this, a centre is beaten for every point of the ball; the rest is for rounding.
        candidates = candidates & (away <= ((away.min(1) + 2 * radius) * (1 + 1e-9) + 1e-6)[:, None])
        owned, leaf = candidates.sum(1) == 1, forest.left[balls] < 0
        whole.append(balls[owned])
        owners.append(candidates[owned].argmax(1))
        leaves.append(balls[leaf & ~owned])
        leaf_candidates.append(candidates[leaf & ~owned])
        on = ~owned & ~leaf
        balls = np.concatenate([forest.left[balls[on]], forest.right[balls[on]]])
        candidates = np.concatenate([candidates[on], candidates[on]])
    leaves, leaf_candidates = np.concatenate(leaves), np.concatenate(leaf_candidates)
    points = ball_points(forest, leaves)
    possible = np.repeat(leaf_candidates, forest.count[leaves], 0)
    chosen, step = np.zeros(len(points), np.int64), max(1, SLICE // (many * centres.shape[2]))
    for lo in range(0, len(points), step):
        some = points[lo:lo + step]
        away = ((forest.points[some][:, None].astype(np.int64) - centres[some // rows]) ** 2).sum(2)
        chosen[lo:lo + step] = np.where(possible[lo:lo + step], away, np.iinfo(np.int64).max).argmin(1)
    return np.concatenate(whole), np.concatenate(owners), points, chosen


def ball_points(forest: Forest, balls: np.ndarray) -> np.ndarray:
    """The points of some balls, one ball after the other."""
    count = forest.count[balls]
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(forest.start[balls] - (ends - count), count)
