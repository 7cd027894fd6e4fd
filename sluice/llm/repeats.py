"""Passages that occur more than once in a corpus, cut from every place they occur.

A passage counts from ``window`` words, and equal windows are counted by their hashes. In each
window the seed, ``seed`` words chosen by smallest hash, picks the same words wherever the window
occurs, so only windows around seeds that occur twice can repeat. The windows sharing a seed form a
block; equal blocks are compared once, whole, and the others window by window at their edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.words import mix, shingle_hashes, split_words, text_buffers, text_slices
from sluice.session import new_run_dir
from sluice.sources.files import stage

WINDOW = 35
SEED = 12
POSITION_BITS = np.uint64(24)          # low bits of a seed's rank: its place, so the leftmost wins ties


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    size, out = 1, values
    while 2 * size <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def blocks(first: np.ndarray, hashes: np.ndarray, window: int, seed: int):
    """Runs of windows that share a seed: (text, first window's word, windows, seed hash).

    Words are counted over the whole slice. Equal windows lie in blocks of equal seeds, at the same
    distance from the seed, whatever surrounds them.
    """
    grams = shingle_hashes(hashes, seed)
    many = len(hashes) - window + 1
    none = np.zeros(0, np.int64)
    if many <= 0:
        return none, none, none, np.zeros(0, np.uint64)
    low = (1 << int(POSITION_BITS)) - 1
    place = np.arange(len(grams), dtype=np.uint64) & np.uint64(low)
    keyed = (grams >> POSITION_BITS << POSITION_BITS) | place
    chosen = (_sliding_min(keyed, window - seed + 1) & np.uint64(low)).astype(np.int64)
    chosen = np.arange(many) + ((chosen - np.arange(many)) & low)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:many] == text[window - 1:]
    at = np.flatnonzero(whole)
    if not len(at):
        return none, none, none, np.zeros(0, np.uint64)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(chosen[at]) != 0) | (np.diff(text[at]) != 0)
    begin = np.flatnonzero(new)
    return text[at[begin]], at[begin], np.diff(np.append(begin, len(at))), grams[chosen[at[begin]]]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                seed: int = SEED, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also starts elsewhere.

    One row per document: the id, ``text`` without those words (other text stays as it is, a null
    text stays null), ``n_words`` and ``n_removed``. All windows are judged on the input. Different texts
    that share an id, or have none, are each cut by themselves; rows that repeat both id and text count
    as further occurrences. A ``carry`` column must not be named like one of the others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Carried columns stay in one struct, so that the texts are shuffled once for both joins below.
    # The place of a word means nothing in another text of the same id, so the text is part of the key.
    texts = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("id"), F.col(text_col).alias("text"),
        F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("rest"))
    kind = texts.schema["id"].dataType.simpleString()
    result = texts.select("id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                          "rest").schema

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                first, _, _, hashes, _ = split_words(batch.column("text").slice(lo, hi - lo))
                text, at, _, key = blocks(first, hashes, window, seed)
                yield pa.RecordBatch.from_arrays(
                    [_signed(key), batch.column("id").slice(lo, hi - lo).take(pa.array(text)),
                     pa.array((at - first[text]).astype(np.int32))], ["seed", "id", "at"])

    def hashed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                column = batch.column("text").slice(lo, hi - lo)
                first, _, _, hashes, _ = split_words(column)
                text, at, size, _ = blocks(first, hashes, window, seed)
                wanted = batch.column("places").slice(lo, hi - lo)
                owner = np.repeat(np.arange(hi - lo), np.diff(wanted.offsets.to_numpy()))
                keep = np.isin((text << 32) + at - first[text],
                               (owner << 32) + wanted.flatten().to_numpy())
                text, at, size = text[keep], at[keep], size[keep]
                ends = np.cumsum(size)
                step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
                windows = shingle_hashes(hashes, window)[np.repeat(at, size) + step]
                with np.errstate(over="ignore"):
                    mixed = mix(windows + step.astype(np.uint64))
                    block = mix(np.add.reduceat(mixed, ends - size)) if len(ends) else mixed
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo).take(pa.array(text)),
                     pa.array((at - first[text]).astype(np.int32)), _signed(block),
                     pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), _signed(windows))],
                    ["id", "at", "block", "windows"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                column = batch.column("text").slice(lo, hi - lo)
                first, start, _, _, _ = split_words(column)
                found = batch.column("found").slice(lo, hi - lo)
                owner = np.repeat(np.arange(hi - lo), np.diff(found.offsets.to_numpy()))
                at, flags = (found.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("at", "flags"))
                begin = first[owner] + at
                change = np.zeros(len(start) + 1, np.int64)
                for step in range(window - seed + 1):
                    hit = begin[(flags >> step) & 1 == 1] + step
                    np.add.at(change, hit, 1)
                    np.add.at(change, hit + window, -1)
                gone = np.cumsum(change)[:-1] > 0
                counts = np.concatenate([[0], np.cumsum(gone)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), without_words(column, start, gone),
                     pa.array(np.diff(first)), pa.array(counts[first[1:]] - counts[first[:-1]]),
                     batch.column("rest").slice(lo, hi - lo)],
                    ["id", "text", "n_words", "n_removed", "rest"])

    # Written down, so that the join with them can split a seed that very many documents share.
    repeated = stage(spark, texts.mapInArrow(seeds, f"seed long, id {kind}, at int").groupBy("seed")
                     .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"),
                     new_run_dir(spark, "repeated_seeds"))
    places = (texts.mapInArrow(seeds, f"seed long, id {kind}, at int").join(repeated, "seed")
              .groupBy("id").agg(F.collect_set("at").alias("places")))
    found = texts.join(places, "id").mapInArrow(
        hashed_blocks, f"id {kind}, at int, block long, windows array<long>")
    # All that follows reads both columns of ``distinct``, so Spark shuffles its window hashes once.
    distinct = (found.where("block is not null").groupBy("block")
                .agg(F.count(F.lit(1)).alias("n"), F.first("windows").alias("windows")))
    windows = distinct.select("block", "n", F.posexplode("windows").alias("step", "window"))
    again = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    in_part = (windows.where("n = 1").join(again, "window").groupBy("block")
               .agg(F.sum(F.expr("shiftleft(1L, step)")).alias("flags")))
    whole = distinct.where("n > 1").select("block", F.expr("shiftleft(1L, size(windows)) - 1").alias("flags"))
    # Joined by a key of its own, so that both sides are dealt anew and a very common block can be split.
    flags = in_part.union(whole).select(F.expr("~block").alias("key"), "flags")
    covered = (found.select("id", "at", F.expr("~block").alias("key")).join(flags, "key")
               .groupBy("id").agg(F.collect_set(F.struct("at", "flags")).alias("found")))
    nothing = F.array().cast("array<struct<at:int,flags:bigint>>")
    out = texts.join(covered, "id", "left").select("id", "text", "rest", F.coalesce("found", nothing).alias("found"))
    return (out.mapInArrow(cut, result)
            .select(F.col("id.id").alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed",
                    *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(carry)]))


def without_words(column: pa.Array, start: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts without some words; white space after a removed word goes with it."""
    if not gone.any():
        return column.cast(pa.string())
    offsets, data = text_buffers(column)
    upto = np.append(start[1:], len(data))[gone]
    upto = np.minimum(upto, offsets[np.searchsorted(offsets, start[gone], "right")])
    change = np.zeros(len(data) + 1, np.int64)
    change[start[gone]] += 1
    np.subtract.at(change, upto, 1)
    kept = np.cumsum(change)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    shorter = pa.StringArray.from_buffers(len(column), pa.py_buffer(before[offsets].astype(np.int32)),
                                          pa.py_buffer(data[kept]))
    return pc.if_else(column.is_valid(), shorter, pa.scalar(None, pa.string()))
