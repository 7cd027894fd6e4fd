"""Best-fit packing of tokenized documents into fixed-length training sequences.

Only the number of pieces of each length matters for a plan, and there are at most ``capacity``
lengths, so the plan is made from that histogram whatever the number of documents. From the
longest length down, a gap is closed exactly by one, two or three further lengths found in indexes
of their sums, as many times as the counts allow; what is left is packed best fit. Pieces then look
up their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.tokens import word_tokenizer
from sluice.llm.words import text_slices
from sluice.session import new_run_dir
from sluice.sources.files import stage

CAPACITY = 4096
END_OF_TEXT = 1


class LengthCounts:
    """How many pieces of each length are left, with an index of pair sums."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        present = (self.left > 0).astype(np.float64)
        size = 1 << (2 * len(counts)).bit_length()
        sums = np.fft.irfft(np.fft.rfft(present, size) ** 2, size)[:len(counts)]
        self.pair_sum = sums > 0.5          # may go stale as counts run out; checked on use

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often this combination can be taken."""
        return min(int(self.left[k]) // n for k, n in Counter(lengths).items())

    def take(self, lengths: tuple[int, ...]) -> int:
        n = self.times(lengths)
        for k in lengths:
            self.left[k] -= n
        return n

    def pair(self, top: int, total: int, others: tuple[int, ...] = ()) -> tuple[int, ...] | None:
        """Two lengths with this sum that are left beside ``top`` and ``others``."""
        half = np.arange((total + 1) // 2, total)
        for a in half[(self.left[half] > 0) & (self.left[total - half] > 0)][::-1][:4].tolist():
            if self.times((top, *others, a, total - a)):
                return a, total - a
        return None

    def complement(self, top: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that fill the gap beside ``top`` exactly."""
        if self.times((top, gap)):
            return (gap,)
        if gap > 1 and self.pair_sum[gap] and (found := self.pair(top, gap)):
            return found
        first = np.arange(1, gap - 1)
        for a in first[(self.left[first] > 0) & self.pair_sum[gap - first]][::-1].tolist():
            if found := self.pair(top, gap - a, (a,)):
                return a, *found
            if not self.pair(0, gap - a):
                self.pair_sum[gap - a] = False
        return None

    def best_fit(self, top: int, capacity: int) -> tuple[int, ...]:
        """``top`` and then always the longest length that still fits."""
        taken, gap = [top], capacity - top
        while gap:
            fits = np.flatnonzero(self.left[:gap + 1])
            fits = [k for k in fits[::-1][:8].tolist() if self.times((*taken, k))] or [
                k for k in fits[::-1].tolist() if self.times((*taken, k))][:1]
            if not fits:
                break
            taken.append(fits[0])
            gap -= fits[0]
        return tuple(taken)


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, how many sequences) that place every piece; ``counts[k]`` pieces have length k."""
    lengths = LengthCounts(counts)
    lengths.left[0] = 1 << 60               # so that ``pair(0, ...)`` asks about a pair alone
    plan = []
    if lengths.left[capacity]:
        plan.append(((capacity,), lengths.take((capacity,))))
    for top in range(capacity - 1, 0, -1):
        while lengths.left[top] and (rest := lengths.complement(top, capacity - top)):
            plan.append(((top, *rest), lengths.take((top, *rest))))
    lengths.left[0] = 0
    for top in range(capacity - 1, 0, -1):
        while lengths.left[top]:
            found = lengths.best_fit(top, capacity)
            plan.append((found, lengths.take(found)))
    return plan


def slot_table(plan: list[tuple[tuple[int, ...], int]], capacity: int = CAPACITY):
    """Sorted keys (length, first rank) of all slots, with their first sequence and offset."""
    used = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for lengths, n in plan:
        offset = 0
        for k in lengths:
            rows.append((k, used[k], sequence, offset))
            used[k] += n
            offset += k
        sequence += n
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def tokenized_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token pieces of every text: its ids and an end mark, cut only where longer than ``capacity``.

    A null or empty text is one piece holding the end mark. ``part`` and ``nth`` number the pieces
    of one length: ``nth`` counts them within the task ``part``.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_tokenizer(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for lo, hi in text_slices(batch.column(1)):
                first, ids = encoder.encode(batch.column(1).slice(lo, hi - lo))
                sizes = np.diff(first) + 1
                ids = np.insert(ids, first[1:], END_OF_TEXT).astype("<u4")
                ends = np.cumsum(sizes)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                at = (ends - sizes)[row] + start
                raw = ids.tobytes()
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = (np.arange(len(row)) - np.searchsorted(ranked, ranked)) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                columns = [batch.column(0).slice(lo, hi - lo).take(pa.array(row)),
                           pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                           pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, np.int32)),
                           pa.array(nth)]
                names = [id_col, "piece", "start", "length", "ids_crc32", "part", "nth"]
                if with_ids:
                    # pieces follow each other without gaps, so their ends are the list offsets
                    columns.append(pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(length)]).astype(np.int32),
                        pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(id_col, text_col).mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every document's tokens in as few sequences of at most ``capacity`` as can be found.

    One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, with the token ids themselves if asked for. Equal ids or texts are separate
    documents; a null id is kept; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stage(spark, tokenized_pieces(docs, tokenizer, id_col, text_col, capacity, with_ids),
                   new_run_dir(spark, "token_pieces"))
    per_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect():  # <= capacity rows
        counts[row.length] = row.n
    slots = slot_table(plan_sequences(counts, capacity), capacity)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "part"]).withColumn("rank", F.col("earlier") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = 1 << 48
        keys = slots[:, 0] * most + slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            slot = slots[np.searchsorted(keys, length * most + rank, "right") - 1]
            columns = {name: batch.column(name) for name in kept}
            columns["sequence_id"] = pa.array(slot[:, 2] + rank - slot[:, 1])
            columns["offset"] = pa.array(slot[:, 3])
            yield pa.RecordBatch.from_pydict(columns)

    kept = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    fields = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return ranked.select(*kept, "rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")
