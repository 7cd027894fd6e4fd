"""Document fingerprints by consistent weighted sampling.

A text's terms are the runs of up to five words that end at each of its words, weighted by how
often they occur. Every slot of a fingerprint samples one term and weight level: each term draws two
gamma variates and a uniform one from its hash, and the lowest resulting value wins. Two texts then
share a slot as often as the generalised Jaccard similarity of their weighted terms says. A slot
holds the winning term as well as its value, so long texts without common terms share none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.words import mix, shingle_hashes, split_words, text_slices

SLOTS = 64
TERM_WORDS = 5
DRAWS = 4096                   # variates in each table; a term and slot pick one from either table
CHUNK_TERMS = 1 << 15
NO_TERMS = 0xFFFF


@lru_cache(maxsize=1)
def _variates():
    draw = np.random.default_rng(11)
    factors = draw.integers(0, 1 << 63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, draw.gamma(2, 1, DRAWS), draw.random(DRAWS), np.log(draw.gamma(2, 1, DRAWS))


def weighted_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, terms, counts): the distinct terms of each text and how often they occur."""
    first, _, _, hashes, _ = split_words(column)
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    ending = np.empty_like(hashes)
    for n in range(1, TERM_WORDS + 1):
        at = np.flatnonzero(place == n - 1 if n < TERM_WORDS else place >= n - 1)
        ending[at] = shingle_hashes(hashes, n)[at - n + 1] if len(at) else 0
    terms, counts = [ending[:0]], [first[:0]]
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        own = np.sort(ending[lo:hi])
        begin = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if hi > lo else first[:0]
        terms.append(own[begin])
        counts.append(np.diff(np.append(begin, hi - lo)))
    return np.cumsum([len(t) for t in terms]), np.concatenate(terms), np.concatenate(counts)


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit samples for each text; equal texts have equal rows."""
    factors, gamma, uniform, log_level = _variates()
    once = gamma * (uniform - 1)
    first, terms, counts = weighted_terms(column)
    out = np.full((len(column), SLOTS), NO_TERMS, np.uint16)
    full = np.flatnonzero(np.diff(first))
    starts = np.append(first[full], len(terms))
    lo = 0
    while lo < len(full):
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + CHUNK_TERMS, "right")) - 1)
        own, times = terms[starts[lo]:starts[hi]], counts[starts[lo]:starts[hi]]
        often = np.flatnonzero(times > 1)
        log_times = np.log(times[often])
        begin = starts[lo:hi] - starts[lo]
        text = np.repeat(np.arange(hi - lo), np.diff(starts[lo:hi + 1]))
        for slot in range(SLOTS):
            marks = own * factors[slot]
            drawn = (marks >> np.uint64(40)).view(np.int64)
            pair, level = drawn >> 12, log_level[drawn & (DRAWS - 1)]
            value = once[pair] + level
            if len(often):
                r, u = gamma[pair[often]], uniform[pair[often]]
                value[often] = level[often] - r * (np.floor(log_times / r + u) - u + 1)
            lowest = np.minimum.reduceat(value, begin)
            # In a long text several terms can draw the lowest value; the smallest of their marks decides.
            at = np.flatnonzero(value == lowest[text])
            term = np.minimum.reduceat(marks[at], np.searchsorted(at, begin))
            out[full[lo:hi], slot] = mix(lowest.view(np.uint64) ^ mix(term)) >> np.uint64(49)
        lo = hi
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots, the estimate of generalised Jaccard similarity."""
    return (a == b).mean(-1)


def beside_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sort the table by id over range buckets, each ending with the row that follows it.

    Columns ``bucket``, ``borrowed`` (that following row), ``id`` and ``text``; the first row
    follows the last. Bucket bounds come from the ids alone, and there are as many as shuffle
    partitions.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [k / buckets for k in range(1, buckets)]
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null")
    bounds = np.unique(ids.approxQuantile("id", steps, 0.2 / buckets)) if steps else np.zeros(0)
    place = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(bounds, ids.to_numpy(), "right")), "int")
    lowest = ids.groupBy(place("id").alias("bucket")).agg(F.min("id").alias("id")).orderBy("bucket").collect()
    before = {row.id: lowest[k - 1].bucket for k, row in enumerate(lowest)}

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy(), "right")
        return pd.Series([[2 * b, 2 * before[i] + 1] if i in before else [2 * b]
                          for b, i in zip(own.tolist(), ids.tolist())])

    return (docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .select(F.explode(places("id")).alias("place"), "id", "text")
            .select(F.shiftright("place", 1).alias("bucket"), (F.col("place") % 2).alias("borrowed"), "id", "text")
            .repartition(buckets, "bucket").sortWithinPartitions("bucket", "borrowed", "id", "text"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced from the next document.

    One row per document: the id, ``n_chars``, ``edited`` (the last half of the characters replaced
    by as many from the start of the next text by ascending id, the first following the last),
    ``fingerprint`` and ``edited_fingerprint`` in hexadecimal, and the likeness of the fingerprint
    to the edited text's and to the next document's. Null texts count as empty; two texts without
    words are alike. Rows with equal ids follow each other by text; rows without an id are left out.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None                                        # the row before this slice
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                rows = batch.slice(lo, hi - lo)
                rows = pa.Table.from_batches([held, rows] if held else [rows]).combine_chunks().to_batches()[0]
                held = rows.slice(len(rows) - 1)
                bucket, borrowed = (rows.column(c).to_numpy() for c in ("bucket", "borrowed"))
                use = np.flatnonzero((borrowed[:-1] == 0) & (bucket[:-1] == bucket[1:]))
                if not len(use):
                    continue
                texts = [t or "" for t in rows.column("text").to_pylist()]
                edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2]
                          for i in use.tolist()]
                edited = pa.array(edited, pa.string())
                own, other = fingerprints(rows.column("text")), fingerprints(edited)
                written = lambda marks: pa.array([m.tobytes().hex() for m in marks.astype(">u2")])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(use)), pa.array([len(texts[i]) for i in use.tolist()], pa.int64()),
                     edited, written(own[use]), written(other), pa.array(likeness(own[use], other)),
                     pa.array(likeness(own[use], own[use + 1]))],
                    ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return (beside_next(docs, id_col, text_col).mapInArrow(
        work, f"id {kind}, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double").withColumnRenamed("id", id_col))
