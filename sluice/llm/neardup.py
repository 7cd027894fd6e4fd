"""Near-duplicate documents by MinHash signatures and exact confirmation.

Documents with equal shingle sets are one class from the start. Each class is posted under the
values of its first signature coordinates; within a posting list the colliding coordinates of two
signatures are counted, and classes that agree in enough of them are joined into candidate groups.
Inside a group, links are confirmed on the full shingle sets. A text already linked to a group is
not compared with it again, and large lists are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.groups import by_sorted_key, components, paired_blocks
from sluice.llm.tokens import ragged
from sluice.llm.words import mix, shingle_hashes, split_words, text_slices
from sluice.session import new_run_dir
from sluice.sources.files import stage

SHINGLE = 5
SIMILARITY = 75                # percent of the union
COORDINATES = 128
POSTED = 12                    # a pair at the threshold shares none of them once in 16 million times
AGREEING = 70                  # of 128; a pair at the threshold has fewer once in 6 million times
LIST_ROWS = 4096
GROUP_SHINGLES = 1 << 21


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(first, values): the sorted distinct shingle hashes of each text.

    Letters A-Z count as a-z. A text of fewer words is one shingle; one without words has none.
    """
    first, _, _, hashes, _ = split_words(column, fold_case=True)
    grams = {n: shingle_hashes(hashes, n) for n in range(1, size + 1)}
    sets = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        n = min(hi - lo, size)
        if not n:
            sets.append(hashes[:0])
            continue
        values = np.sort(grams[n][lo:hi - n + 1])
        sets.append(values[np.append(True, values[1:] != values[:-1])] if len(values) > 1 else values)
    return np.concatenate([[0], np.cumsum([len(s) for s in sets])]), np.concatenate([hashes[:0], *sets])


def signatures(first: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Minima of each set under ``COORDINATES`` permutations of 32-bit values; sets aren't empty."""
    draw = np.random.default_rng(7)
    flips = draw.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
    factors = draw.integers(0, 1 << 32, COORDINATES, dtype=np.uint32) | np.uint32(1)
    low = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, COORDINATES), np.uint32)
    if len(out):
        for k in range(COORDINATES):
            out[:, k] = np.minimum.reduceat((low ^ flips[k]) * factors[k], first[:-1])
    return out


def linked(size: int, agree: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect every group of ``size`` items; ``agree(i, rest)`` tests one against many."""
    rest, links = np.arange(size), []
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            item = waiting.pop()
            hit = agree(item, rest)
            links.extend((item, other) for other in rest[hit].tolist())
            waiting.extend(rest[hit].tolist())
            rest = rest[~hit]
    return links


def _edges(batch: pa.RecordBatch, links: list[tuple[int, int]]) -> pa.RecordBatch | None:
    if not links:
        return None
    a, b = (pa.array(side) for side in zip(*links))
    return pa.RecordBatch.from_arrays([batch.column("id").take(a), batch.column("id").take(b)], ["a", "b"])


def _agreeing_in_lists(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch | None:
    marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
    pairs = bounds[:-1][np.diff(bounds) == 2]
    hit = (marks[pairs] == marks[pairs + 1]).sum(1) >= AGREEING
    links = [(i, i + 1) for i in pairs[hit].tolist()]
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if hi - lo > 2:
            own = marks[lo:hi]
            links += [(lo + i, lo + j) for i, j in linked(
                hi - lo, lambda i, rest: (own[rest] == own[i]).sum(1) >= AGREEING)]
    return _edges(batch, links)


def _confirmed(similarity: int):
    def confirm(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch | None:
        marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        raw = batch.column("shingles").to_pylist()
        sizes = np.array([len(s) // 8 for s in raw])
        values = np.frombuffer(b"".join(raw), np.uint64)
        starts = np.cumsum(sizes) - sizes
        links = []
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            def similar(i: int, rest: np.ndarray) -> np.ndarray:
                out = (marks[lo + rest] == marks[lo + i]).sum(1) >= AGREEING
                other = lo + rest[out]
                if len(other):
                    own = values[starts[lo + i]:starts[lo + i] + sizes[lo + i]]
                    theirs = ragged(values, starts[other], sizes[other])
                    at = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                    ends = np.cumsum(sizes[other])
                    shared = np.add.reduceat(own[at] == theirs, ends - sizes[other], dtype=np.int64)
                    out[out] = 100 * shared >= similarity * (len(own) + sizes[other] - shared)
                return out
            links += [(lo + i, lo + j) for i, j in linked(hi - lo, similar)]
        return _edges(batch, links)
    return confirm


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: int = SIMILARITY) -> DataFrame:
    """Group documents linked by shingle sets that share ``similarity`` percent of their union.

    One row per document: the id, ``n_shingles``, ``component_id`` (the smallest id that links
    reach) and ``kept`` (whether that is its own). Texts without words and null texts link with
    nothing, and a null id is its own group. Rows that repeat an id share its group.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                first, values = shingle_sets(batch.column("text").slice(lo, hi - lo))
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                minima = signatures(np.append(first[full], len(values)), values)
                sums = np.zeros((2, hi - lo), np.uint64)
                if len(full):
                    sums[0, full] = np.add.reduceat(values, first[full])
                    sums[1, full] = np.add.reduceat(mix(values), first[full])
                marks = np.zeros((hi - lo, COORDINATES), np.uint8)
                marks[full] = minima.astype(np.uint8)
                posted = np.zeros((hi - lo, POSTED), np.int64)
                posted[full] = minima[:, :POSTED].astype(np.int64) + (np.arange(POSTED) << 32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(sizes),
                     *(pa.array(s.view(np.int64)) for s in sums),
                     pa.array([m.tobytes() for m in marks], pa.binary()), pa.array(list(posted), pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_a", "set_b", "signature", "posted"])

    sketches = stage(spark, texts.mapInArrow(
        sketch, f"id {kind}, n_shingles long, set_a long, set_b long, signature binary, posted array<long>"),
        new_run_dir(spark, "signatures"))
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"))
    heads = (filled.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
             .dropDuplicates(["id"]))

    lists = paired_blocks(heads.select("id", "signature", F.explode("posted").alias("value"), F.lit(1).alias("one")),
                          "value", "id", "one", LIST_ROWS).select("cell", "id", "signature")
    close = (lists.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(lambda b: by_sorted_key(b, "cell", _agreeing_in_lists), f"a {kind}, b {kind}"))
    candidates = components(close, "candidate_groups").withColumnRenamed("node", "id")

    cells = paired_blocks(heads.join(candidates, "id").select("id", "signature", "component", "n_shingles"),
                          "component", "id", "n_shingles", GROUP_SHINGLES).select("id", "cell", "signature")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                first, values = shingle_sets(part.column("text"))
                raw = values.tobytes()
                sets = [raw[8 * a:8 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("cell"), part.column("id"), part.column("signature"), pa.array(sets, pa.binary())],
                    ["cell", "id", "signature", "shingles"])

    confirmed = (texts.join(cells, "id").select("cell", "id", "signature", "text")
                 .mapInArrow(full_sets, f"cell long, id {kind}, signature binary, shingles binary")
                 .repartition("cell").sortWithinPartitions("cell")
                 .mapInArrow(lambda b: by_sorted_key(b, "cell", _confirmed(similarity)), f"a {kind}, b {kind}"))
    groups = components(confirmed, "near_duplicate_groups")

    labelled = (classes.join(groups, classes.first_id == groups.node, "left")
                .select("set_a", "set_b", F.coalesce("component", "first_id").alias("component_id")))
    linked = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    component = F.when(linked, F.col("component_id")).otherwise(F.col("id"))
    return (sketches.select("id", "n_shingles", "set_a", "set_b").join(labelled, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
