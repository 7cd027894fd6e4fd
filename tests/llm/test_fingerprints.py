"""Likeness of fingerprints against the generalised Jaccard similarity, counted term by term."""

from collections import Counter

import numpy as np
import pyarrow as pa

from sluice.llm.fingerprints import TERM_WORDS, fingerprints, likeness


def _words(seed, count, different):
    return [str(w) for w in np.random.default_rng(seed).integers(0, different, count)]


def _similarity(one, other):
    a, b = (Counter(tuple(w[max(0, i + 1 - TERM_WORDS):i + 1]) for i in range(len(w))) for w in (one, other))
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_the_similarity():
    errors = []
    for seed in range(40):
        one, other = _words(seed, 300, 4 if seed % 2 else 5000), _words(seed + 100, 300, 4)
        other = one[:seed * 7] + other[seed * 7:]
        marks = fingerprints(pa.array([" ".join(one), " ".join(other)]))
        errors.append(likeness(marks[0], marks[1]) - _similarity(one, other))
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.25


def test_long_texts_without_common_terms_are_not_alike():
    marks = fingerprints(pa.array([" ".join(_words(seed, 400_000, 10 ** 7)) for seed in (1, 2, 3)]))
    assert max(likeness(marks[0], marks[1]), likeness(marks[1], marks[2])) < 0.02
