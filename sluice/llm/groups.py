"""Helpers for work on groups of any size: blocks, sorted streams and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.files import stage


def paired_blocks(rows: DataFrame, key: str, spread: str, weight: str, limit: int) -> DataFrame:
    """Deal groups out so that any two rows of a group meet in some ``cell``.

    Rows of groups with a single row are dropped. A group whose ``weight`` adds up to more than
    ``limit`` is split by the hash of ``spread`` into blocks of about half of it, and each pair of
    blocks is a cell, so no cell grows with the group.
    """
    sizes = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("total"))
             .where("n > 1").select(key, F.ceil(2 * F.col("total") / limit).cast("int").alias("parts")))
    dealt = rows.join(sizes, key).withColumn(
        "parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    own = F.pmod(F.xxhash64(spread), F.col("parts")).cast("int")
    # A block meets itself in its cells with the others.
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), own))
    return (dealt.withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("cell", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("parts", "own", "other"))


def by_sorted_key(batches: Iterator[pa.RecordBatch], key: str,
                  work: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch | None]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to batches of whole groups of rows sorted by ``key``, with the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def flush(table: list[pa.RecordBatch]):
        whole = pa.Table.from_batches(table).combine_chunks().to_batches()
        if whole:
            keys = whole[0].column(key).to_numpy()
            bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            if (out := work(whole[0], bounds)) is not None and out.num_rows:
                yield out

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        other = keys[::-1] != keys[-1]
        last = len(keys) - int(np.argmax(other)) if other.any() else 0     # where the last group begins
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield from flush([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield from flush(held)


def components(edges: DataFrame, name: str = "linked_groups") -> DataFrame:
    """(node, component) for edges (a, b): the smallest node that can be reached.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node
    around; paths halve each time. Rounds are written down, so lost executors cost one round.
    """
    spark = edges.sparkSession
    edges = stage(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), new_run_dir(spark, name))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b")))).distinct()
        after = stage(spark, small, new_run_dir(spark, name))
        # Stars: nobody points at a node that itself points on, and everyone points once.
        busy = after.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        centres = after.select(F.col("b").alias("a")).distinct()
        if busy.where("n > 1").isEmpty() and busy.join(centres, "a", "left_semi").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = after
