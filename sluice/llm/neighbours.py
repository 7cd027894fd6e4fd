"""Nearest neighbours by cross-polytope hashing and exact reranking.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over) turns each unit
vector, and its bucket is the signed axis nearest to it. Several such tables are built over all
rows. A query looks into the buckets of its nearest axes in each table and ranks all vectors found
there by their exact distance. A query that finds too few looks into more buckets, in the end into
all. Buckets are split into blocks, so no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.groups import by_sorted_key
from sluice.session import new_run_dir
from sluice.sources.files import stage

TABLES = 8
PROBES = 12                    # of two buckets for each dimension
MORE_PROBES = 4                # times as many in each further round, for queries that found too few
BLOCK_ROWS = 4096


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
        half *= 2
    return rows / np.sqrt(size)


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each rotated vector lies to every signed axis of a table: (rows, 2 * axes)."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    draw = np.random.default_rng(100 + table)
    for _ in range(3):
        turned = _hadamard(turned * draw.choice([-1.0, 1.0], size))
    return np.concatenate([turned, -turned], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` selects, apart from itself.

    Every query gets ``k`` rows, or all others if there are fewer.
    Columns ``query_id``, ``rank`` from 1, the id of the neighbour and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id. Vectors that are null, zero or hold a
    null or non-finite component take no part, nor do rows without an id. Vectors of differing
    dimensions have no distance; they are an error.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))
    sizes = rows.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if sizes.least != sizes.most:
        raise ValueError(f"vectors have from {sizes.least} to {sizes.most} components")
    kind = rows.schema["id"].dataType.simpleString()

    # Of equal vectors only the first k + 1 can be among anyone's k nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    index = rows.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1)
    asking = rows.where("asks").groupBy("vector").agg(F.min("id").alias("id"))

    def hashed(wanted: int, tables: int):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                matrix = _matrix(batch.column("vector"))
                for table in range(tables):
                    score = axis_scores(matrix, table)
                    count = min(wanted, score.shape[1])
                    axes = np.argpartition(-score, count - 1, axis=1)[:, :count] + table * score.shape[1]
                    row = pa.array(np.repeat(np.arange(len(matrix)), count))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(axes.ravel().astype(np.int32)), batch.column("id").take(row),
                         batch.column("vector").take(row)], ["bucket", "id", "vector"])
        return work

    schema = f"bucket int, id {kind}, vector array<double>"

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    def rank(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch | None:
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        matrix, ids = _matrix(batch.column("vector")), batch.column("id").to_numpy(zero_copy_only=False)
        query, found, score = [], [], []
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            known = lo + np.flatnonzero(~asks[lo:hi])
            for i in (lo + np.flatnonzero(asks[lo:hi])).tolist() if len(known) else ():
                distance = np.sqrt(((matrix[known] - matrix[i]) ** 2).sum(1))
                best = np.lexsort((ids[known], distance))[:k + 1]
                query.append(np.full(len(best), i))
                found.append(known[best])
                score.append(distance[best])
        if not query:
            return None
        return pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(np.concatenate(query))),
             batch.column("id").take(pa.array(np.concatenate(found))), pa.array(np.concatenate(score))],
            ["asked", "id", "score"])

    def look(asking: DataFrame, tables: int, probes: int) -> DataFrame:
        """(asked, id, score): the first k + 1 in the probed buckets, the query itself among them."""
        stored = index.select("id", "vector").mapInArrow(hashed(1, tables), schema)
        probing = asking.select("id", "vector").mapInArrow(hashed(probes, tables), schema)
        # Bounded by the number of buckets, whatever the number of rows.
        split = F.broadcast(parts(stored, "blocks").join(parts(probing, "asking_blocks"), "bucket"))
        own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        cell = F.xxhash64("bucket", "block", "asking_block").alias("cell")
        placed = (stored.join(split, "bucket").withColumn("block", own("blocks"))
                  .withColumn("asking_block", every("asking_blocks"))
                  .select(cell, F.lit(False).alias("asks"), "id", "vector"))
        asked = (probing.join(split, "bucket").withColumn("asking_block", own("asking_blocks"))
                 .withColumn("block", every("blocks")).select(cell, F.lit(True).alias("asks"), "id", "vector"))
        near = (placed.union(asked).repartition("cell").sortWithinPartitions("cell")
                .mapInArrow(lambda b: by_sorted_key(b, "cell", rank), f"asked {kind}, id {kind}, score double")
                .groupBy("asked", "id").agg(F.min("score").alias("score")))
        order = Window.partitionBy("asked").orderBy("score", "id")
        return near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1).drop("nth")

    buckets = 2 << (sizes.most - 1).bit_length() if sizes.most else 0
    enough = rows.limit(k + 1).count()
    first, waiting = None, asking
    while True:
        # With all buckets probed, one table finds every row.
        near = stage(spark, look(waiting, tables if probes < buckets else 1, probes), new_run_dir(spark, "neighbours"))
        served = near.groupBy("asked").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough).select("asked")
        found = near.join(served, "asked", "left_semi")
        first = first.union(found) if first else found
        waiting = waiting.join(served, waiting.id == served.asked, "left_anti")
        if probes >= buckets or waiting.isEmpty():
            break
        probes *= MORE_PROBES
    same = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(
        asking.select(F.col("id").alias("asked"), "vector"), "vector").select("query_id", "asked").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (same.join(first, "asked").where("id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
