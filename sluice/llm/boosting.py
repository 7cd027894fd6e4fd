"""Gradient-boosted trees over counted cells of small categorical features.

Candidates are described by a few features with few values each, so all training rows fall into a
bounded number of cells. Their counts are all that training needs, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np


def _best_split(cells: np.ndarray, grad: np.ndarray, hess: np.ndarray, inside: np.ndarray):
    """(gain, feature, value): rows with that value of the feature against the rest."""
    score = lambda g, h: g * g / (h + 1.0)
    best = (1e-6, -1, -1)
    g, h = grad[inside].sum(), hess[inside].sum()
    for feature in range(cells.shape[1]):
        for value in np.unique(cells[inside, feature]):
            left = inside & (cells[:, feature] == value)
            gl, hl = grad[left].sum(), hess[left].sum()
            gain = score(gl, hl) + score(g - gl, h - hl) - score(g, h)
            if gain > best[0]:
                best = (gain, feature, int(value))
    return best


def _grow(cells, grad, hess, inside, depth: int):
    """Leaf value of each cell under one tree."""
    out = np.zeros(len(cells))
    gain, feature, value = _best_split(cells, grad, hess, inside) if depth else (0, -1, -1)
    if feature < 0:
        out[inside] = grad[inside].sum() / (hess[inside].sum() + 1.0)
        return out
    equal = cells[:, feature] == value
    return (_grow(cells, grad, hess, inside & equal, depth - 1)
            + _grow(cells, grad, hess, inside & ~equal, depth - 1))


def boosted_scores(cells: np.ndarray, rows: np.ndarray, positive: np.ndarray, trees: int = 30,
                   depth: int = 3, rate: float = 0.3) -> np.ndarray:
    """Probability of each cell after boosting; ``rows`` and ``positive`` are its training counts."""
    margin = np.zeros(len(cells))
    everything = np.ones(len(cells), bool)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        margin += rate * _grow(cells, positive - rows * p, rows * p * (1 - p), everything, depth)
    return 1 / (1 + np.exp(-margin))


def calibrated(score: np.ndarray, rows: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """How often proposals of each score are positive, from held-out counts; never less for a higher score.

    Neighbouring scores whose counts contradict their order are taken together. A score counts as one row
    of its own, so one without held-out rows stands for itself.
    """
    scores, place = np.unique(-score, return_inverse=True)
    blocks: list[list[float]] = []                           # positive, rows, scores
    for s, n, k in zip(-scores, np.bincount(place, rows) + 1, np.bincount(place, positive)):
        blocks.append([k + s, n, 1])
        while len(blocks) > 1 and blocks[-1][0] * blocks[-2][1] > blocks[-2][0] * blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([k / n for k, n, _ in blocks], [int(size) for *_, size in blocks])[place]
