"""Text quality by logistic regression on hashed word n-grams.

Words and runs of punctuation are hashed singly and in pairs into a fixed number of weights. The
weights are learnt with follow-the-regularised-leader updates, which keep most of them at zero, and
a text's score is the sparse dot product of its n-grams with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.words import BASE, mix, split_words, text_slices

BITS = 18
TRAINING_TEXTS = 20_000        # labelled texts learnt from; beyond that, a sample by hash of the id
PASSES = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first, slots): for each text the weights its words, word pairs and word endings fall on."""
    first, start, end, hashes, data = split_words(column, fold_case=True)
    # What a word ends in, and whether it has capitals, tell prose from shouting and mark-up.
    kind = np.zeros(256, np.uint64)
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 1, 2, 3, 3
    last, before = data[end - 1], data[np.maximum(end - 2, start)]
    shape = kind[data[start]] * np.uint64(4) + kind[before]
    with np.errstate(over="ignore"):
        ending = mix(np.where(kind[last] > 0, 0, last).astype(np.uint64) * np.uint64(16) + shape + np.uint64(1))
        # A word said twice in a row is one feature, whatever the word.
        pairs = mix(np.where(hashes[:-1] == hashes[1:], 0, hashes[:-1] * np.uint64(BASE) + hashes[1:]) + np.uint64(7))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:-1] == text[1:]
    slots = np.concatenate([hashes, ending, pairs[inside]]) >> np.uint64(64 - BITS)
    owner = np.concatenate([text, text, text[:-1][inside]])
    order = np.argsort(owner, kind="stable")
    return np.searchsorted(owner[order], np.arange(len(first))), slots[order].astype(np.int64)


def learn_weights(rows: list[tuple[np.ndarray, np.ndarray, float]], passes: int = PASSES) -> np.ndarray:
    """Weights after FTRL-proximal updates over (slots, values, label); the last one is the bias.

    Both labels weigh the same in all, however rare one is.
    """
    good = sum(label for _, _, label in rows)
    share = {1.0: len(rows) / max(2 * good, 1), 0.0: len(rows) / max(2 * (len(rows) - good), 1)}
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0.0,
                        (np.sign(z[at]) * L1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for turn in range(passes):
        for i in np.random.default_rng(turn).permutation(len(rows)).tolist():
            at, value, label = rows[i]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * share[label] * value
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient ** 2
    return weights(slice(None))


def example(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of a text and the bias, with values of unit length in all."""
    at, counts = np.unique(slots, return_counts=True)
    value = np.sqrt(counts)
    return np.append(at, 1 << BITS), np.append(value / max(np.linalg.norm(value), 1.0), 1.0)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", most: int = TRAINING_TEXTS) -> np.ndarray:
    """Learn weights from at most ``most`` labelled texts; without any, all weights are zero.

    Only their ids and labels, so a bounded table, are sent to every task to pick the texts.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select("label", "text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                first, slots = ngrams(batch.column("text").slice(lo, hi - lo))
                rows = [example(slots[a:b]) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(lo, hi - lo),
                     pa.array([at.astype(np.int32).tobytes() for at, _ in rows], pa.binary()),
                     pa.array([value.astype(np.float32).tobytes() for _, value in rows], pa.binary())],
                    ["label", "slots", "values"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32), y) for b in batches
                for y, s, v in zip(*(b.column(c).to_pylist() for c in ("label", "slots", "values")))]
        rows.sort(key=lambda r: (r[0].tobytes(), r[2]))
        yield pa.RecordBatch.from_arrays([pa.array([learn_weights(rows).tobytes()], pa.binary())], ["weights"])

    fitted = (texts.mapInArrow(features, "label double, slots binary, values binary").repartition(1)
              .mapInArrow(fit, "weights binary").collect())           # one row
    return np.frombuffer(fitted[0].weights) if fitted else np.zeros((1 << BITS) + 1)


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, ``score``): how likely each text is of good quality, from 0 to 1.

    Null and empty texts score what the bias alone says. Repeated rows score alike.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(weights)     # 2 ** BITS + 1 numbers

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column(1), 2 << 20):
                first, slots = ngrams(batch.column(1).slice(lo, hi - lo))
                score = [1 / (1 + np.exp(-shared.value[at] @ value))
                         for at, value in (example(slots[a:b]) for a, b in zip(first[:-1], first[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(score, pa.float64())], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(work, f"`{id_col}` {kind}, score double")


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is in the fold that is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))
