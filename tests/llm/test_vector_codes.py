"""Product codes against plain k-means in whole numbers, on vectors made up for the test."""

import numpy as np
import pytest

from sluice.llm.balls import LEAF, ball_points, nearest_centres, plant
from sluice.llm.codes import code_vectors


def plain_codes(rows, parts, entries, rounds):
    x = np.floor(4096 * np.array([v for _, v in rows], float)).astype(np.int64).reshape(len(rows), parts, -1)
    books = x[np.argsort([k for k, _ in rows], kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for k in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        code = apart.argmin(-1)
        for p, e in np.ndindex(*books.shape[:2]) if k < rounds else ():
            own = x[code[:, p] == e, p]
            if len(own):
                books[p, e] = own.sum(0) // len(own)
    return {k: ("".join(f"{e:02x}" for e in c), int(d)) for (k, _), c, d in zip(rows, code, apart.min(-1).sum(1))}, books


@pytest.mark.parametrize("spread", [1, 40, 5000])
def test_trees_give_each_point_its_nearest_centre(spread):
    draw = np.random.default_rng(spread)
    clusters = draw.integers(0, 6, (3, 900, 1)) * 1000
    parts = clusters + draw.integers(0, spread, (3, 900, 5))
    forest, centres = plant(parts), parts[:, :9]
    balls, owner, points, chosen = nearest_centres(forest, centres)
    got = np.full(len(forest.order), -1)
    got[ball_points(forest, balls)] = np.repeat(owner, forest.count[balls])
    got[points] = chosen
    want = ((parts[:, :, None] - centres[:, None]) ** 2).sum(-1).argmin(-1)
    assert (got == want[np.arange(len(got)) // 900, forest.order]).all()
    assert len(forest.start) > 3 * 900 // LEAF or spread == 1


def test_codes_match_plain_k_means(spark):
    draw = np.random.default_rng(3)
    points = np.round(draw.normal(size=(700, 1)) + 0.1 * draw.normal(size=(700, 16)), 2)
    points[50:80] = points[7]                                     # copies, also among the first entries
    points[9] = points[8]
    rows = [(int(k), p.tolist()) for k, p in enumerate(points)]
    odd = [(800, None), (801, []), (802, [float("nan")] * 16), (803, [None] * 16), (804, [1.0] * 15 + [float("inf")])]
    vectors = spark.createDataFrame([(k, v, k % 3 or None) for k, v in rows + odd],
                                    "vec_id long, embedding array<double>, code int")
    coded, books = code_vectors(vectors.repartition(3), carry=[])
    want, entries = plain_codes(rows, 8, 16, 6)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want and (books == entries).all()
    few, books = code_vectors(vectors.where("vec_id in (1, 2, 800)"), parts=4)
    assert {r.vec_id: (r.code, r.error) for r in few.collect()} == {1: ("00" * 4, 0), 2: ("01" * 4, 0)}
    none, books = code_vectors(vectors.where("vec_id >= 800"))
    assert none.count() == 0 and not books.size


def test_vectors_that_cannot_be_coded_are_an_error(spark):
    mixed = spark.createDataFrame([(1, [1.0] * 8), (2, [1.0] * 16)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError):
        code_vectors(mixed)
    with pytest.raises(ValueError):
        code_vectors(mixed.where("vec_id = 1"), parts=3)
    with pytest.raises(ValueError):
        code_vectors(spark.createDataFrame([(1, [1e30] * 8)], mixed.schema))
