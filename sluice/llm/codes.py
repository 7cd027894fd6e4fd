"""Product codes: vectors cut into parts, each replaced by the number of the nearest codebook entry.

The codebooks are learnt by k-means over all vectors, in whole numbers, so that every run gives the same
entries however the rows are dealt. Blocks of vectors are first stored as metric trees
(``sluice.llm.balls``); each round then hands whole balls of points to their entry.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.balls import Forest, ball_points, nearest_centres, plant
from sluice.llm.cluster import ship_package
from sluice.session import new_run_dir
from sluice.sources.files import stage

BLOCK = 4096                 # vectors that share a set of trees
_INTS = ("points", "order", "roots", "start", "count", "left", "right")
_LONGS = ("sums",)
_DOUBLES = ("radius",)
_FOREST = ", ".join([f"{n} array<int>" for n in _INTS] + ["sums array<long>", "radius array<double>"])


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has components, all of them finite numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite & (F.size(vector_col) > 0), F.lit(False)))


def _parts(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """The vectors as whole numbers, one matrix for each part."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    wide = vectors.shape[1] // parts
    if len(scaled) and np.abs(scaled).max() >= min(2.0 ** 31, (2.0 ** 61 / wide) ** 0.5):
        raise ValueError("a vector component is too large for exact distances")
    return np.ascontiguousarray(scaled.astype(np.int64).reshape(len(scaled), parts, wide).transpose(1, 0, 2))


def _stored(rows: pa.RecordBatch) -> Iterator[tuple[Forest, pa.Array]]:
    for k in range(rows.num_rows):
        flat = {name: rows.column(name)[k].values.to_numpy() for name in _INTS + _LONGS + _DOUBLES}
        balls, points = len(flat["radius"]), len(flat["order"])
        yield Forest(flat["points"].reshape(points, -1), flat["order"], flat["roots"], flat["sums"].reshape(balls, -1),
                     flat["radius"], flat["start"], flat["count"], flat["left"], flat["right"]), rows.column("rows")[k].values


def _update(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its parts, rounded down; unused entries stay."""
    parts, entries, wide = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, wide + 1), np.int64)
        for batch in batches:
            for forest, _ in _stored(batch):
                rows = len(forest.order) // parts
                balls, owner, points, chosen = nearest_centres(forest, books)
                np.add.at(total, forest.start[balls] // rows * entries + owner,
                          np.column_stack([forest.sums[balls], forest.count[balls]]))
                entry = points // rows * entries + chosen
                order = np.argsort(entry, kind="stable")
                used, begin = np.unique(entry[order], return_index=True)
                if len(used):
                    own = forest.points[points[order]].astype(np.int64)
                    total[used, :-1] += np.add.reduceat(own, begin)
                    total[used, -1] += np.diff(np.append(begin, len(order)))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(list(total[used]), pa.list_(pa.int64()))], ["entry", "totals"])

    # At most one row for each number in the codebooks comes back.
    summed = (trees.mapInArrow(totals, "entry int, totals array<long>").select("entry", F.posexplode("totals"))
              .groupBy("entry", "pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).collect())
    sums = {(r.entry, r.pos): int(r.total) for r in summed}
    moved = books.reshape(parts * entries, wide).copy()
    for entry in {e for e, _ in sums}:
        moved[entry] = [sums[entry, k] // sums[entry, wide] for k in range(wide)]
    return moved.reshape(books.shape)


def code_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                 entries: int = 16, rounds: int = 6, scale: int = 4096,
                 carry: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x components).

    Components count as whole numbers, ``floor(scale * x)``. Codebooks start from the vectors with the
    smallest ids, null ids last. One row per usable vector: the id, ``code`` (an entry number for each
    part, two hexadecimal digits each), ``error`` (the squared distance from the entries) and the
    ``carry`` columns. Null and empty vectors and those with null or non-finite components are left out.
    Repeated rows each get their code. An empty table gives no rows and empty codebooks. Vectors of
    differing lengths, lengths that ``parts`` doesn't divide, and components too large for exact
    distances are an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = usable_vectors(vectors, vector_col)
    first = [r[0] for r in kept.orderBy(F.asc_nulls_last(id_col), vector_col).select(vector_col).limit(entries).collect()]
    length = len(first[0]) if first else parts
    if length % parts or any(len(v) != length for v in first):
        raise ValueError(f"vectors must have equal lengths divisible by {parts}")
    books = _parts(np.array(first, np.float64).reshape(-1, length), parts, scale)
    rows = kept.select(F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
                       .alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                block = batch.slice(lo, BLOCK)
                values = block.column("vector").flatten().to_numpy()
                if set(block.column("vector").value_lengths().to_pylist()) != {length}:
                    raise ValueError(f"vectors must all have {length} components")
                forest = plant(_parts(values.reshape(-1, length), parts, scale))._asdict()
                arrays = [forest[n].astype(np.int32) for n in _INTS] + [forest["sums"], forest["radius"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("row")),
                     *[pa.ListArray.from_arrays(pa.array([0, a.size], pa.int32()), pa.array(a.ravel())) for a in arrays]],
                    ["rows", *_INTS, *_LONGS, *_DOUBLES])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest, own in _stored(batch):
                balls, owner, points, chosen = nearest_centres(forest, books)
                entry = np.zeros(len(forest.order), np.int64)
                entry[ball_points(forest, balls)] = np.repeat(owner, forest.count[balls])
                entry[points] = chosen
                part = np.arange(len(entry)) // len(own)
                code = np.zeros((len(own), parts), np.uint8)
                code[forest.order, part] = entry
                apart = ((forest.points - books[part, entry]) ** 2).sum(1)
                error = np.zeros(len(own), np.int64)
                np.add.at(error, forest.order, apart)
                digits = code.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array([digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]), pa.array(error)],
                    ["row", "code", "error"])

    # Written down: each round reads the trees again, and a lost executor costs one round's tasks.
    trees = stage(spark, rows.mapInArrow(grow, f"rows array<{kind}>, {_FOREST}"), new_run_dir(spark, "vector_trees"))
    for _ in range(rounds if first else 0):
        books = _update(trees, books)
    coded = trees.mapInArrow(assign, f"row {kind}, code string, error long")
    return coded.select(F.col("row.id").alias(id_col), "code", "error",
                        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)]), books
