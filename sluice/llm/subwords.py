"""SentencePiece ids of whole texts, and texts from ids, in batches.

No piece holds a space after another character, so texts are encoded word by word, each with the
spaces before it. Words of one length advance together as rows of a matrix: hashes of adjacent
substrings are looked up among the sorted keys of the pieces, the best-scored pair of each row is
joined, and so on until no pair is a piece. That is how models of the BPE type define their ids;
picking the segmentation with the highest total score gives other ids for most words.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.tokens import CachingEncoder, ragged
from sluice.llm.words import BASE, hash_spans, text_buffers, text_slices

SPACE = "▁"
DECODED_IDS = 1 << 19          # ids decoded at once; bounds the working memory
LONG_WORD = 48                 # longer words are joined one by one, with a heap


def _prefix_hashes(points: np.ndarray) -> np.ndarray:
    out = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(points.shape[1]):
            out[:, k + 1] = out[:, k] * np.uint64(BASE) + points[:, k] + np.uint64(1)
    return out


def _code_points(words: list[str], size: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)


class Pieces(CachingEncoder):
    """The pieces of a model file."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in numbers if model.is_byte(i)}
        plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.piece = {model.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self.score = {text: model.get_score(i) for text, i in self.piece.items()}
        self.unknown = model.unk_id()
        self.lines_apart = not any("\n" in text for text in self.piece)
        by_size = defaultdict(list)
        for text in self.piece:
            by_size[len(text)].append(text)
        keys = np.concatenate([_prefix_hashes(_code_points(t, n))[:, -1] for n, t in by_size.items()])
        texts = [t for group in by_size.values() for t in group]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.key_id = np.array([self.piece[texts[i]] for i in order])
        self.key_score = np.array([self.score[texts[i]] for i in order])
        with np.errstate(over="ignore"):
            self.powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(LONG_WORD, BASE, np.uint64)))
        raw = {i: text.encode() for text, i in self.piece.items()} | {i: bytes([b]) for b, i in self.byte.items()}
        sizes = np.array([len(raw.get(i, b"")) for i in numbers])
        self.raw = np.frombuffer(b"".join(raw.get(i, b"") for i in numbers), np.uint8)
        self.raw_start, self.raw_size = np.cumsum(sizes) - sizes, sizes

    def split(self, texts: pa.Array):
        """Words with the spaces before them; a text that isn't empty gets one more in front."""
        texts = texts.fill_null("").cast(pa.large_string())
        texts = pc.replace_substring(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(
            pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))), SPACE, " ")
        offsets, data = text_buffers(texts)
        begin = np.zeros(len(data) + 1, bool)
        begin[offsets] = True
        begin[1:-1] |= (data[1:] == 32) & (data[:-1] != 32)
        if self.lines_apart:
            begin[:-1] |= data == 10
            begin[1:] |= data == 10
        start = np.flatnonzero(begin[:-1])
        end = np.append(start[1:], len(data)) if len(start) else start
        return np.searchsorted(start, offsets, "left"), start, end, hash_spans(data, start, end), data

    def _find(self, hashes: np.ndarray, left: np.ndarray, right: np.ndarray):
        """Index among the keys of each substring, and whether it is there."""
        with np.errstate(over="ignore"):
            key = (np.take_along_axis(hashes, right, 1)
                   - np.take_along_axis(hashes, left, 1) * self.powers[right - left])
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, self.keys[at] == key

    def _pair_scores(self, hashes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at, known = self._find(hashes, left, right)
        return np.where(known, self.key_score[at], -np.inf)

    def _join_rows(self, words: list[str], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, cuts) of equally long words as they get final; ``cuts`` bound their symbols."""
        hashes = _prefix_hashes(_code_points(words, size))
        rows = np.arange(len(words))
        cuts = np.tile(np.arange(size + 1), (len(words), 1))
        score = self._pair_scores(hashes, cuts[:, :-2], cuts[:, 2:])
        while len(rows) and score.shape[1]:
            best = score.argmax(1)
            open_ = score[np.arange(len(rows)), best] > -np.inf
            if not open_.all():
                yield rows[~open_], cuts[~open_]
                rows, cuts, score, hashes, best = (x[open_] for x in (rows, cuts, score, hashes, best))
            if not len(rows):
                return
            width = np.arange(cuts.shape[1])
            cuts = cuts[width != best[:, None] + 1].reshape(len(rows), -1)
            score = score[width[:-2] != best[:, None]].reshape(len(rows), -1)
            for side in (best - 1, best):              # the two pairs that hold the new symbol
                at = np.flatnonzero((side >= 0) & (side < score.shape[1]))
                i = side[at][:, None]
                score[at, side[at]] = self._pair_scores(
                    hashes[at], np.take_along_axis(cuts[at], i, 1), np.take_along_axis(cuts[at], i + 2, 1))[:, 0]
        if len(rows):
            yield rows, cuts

    def _join_long(self, word: str) -> list[str]:
        """Symbols of one long word."""
        part: list[str | None] = list(word)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(part) and (score := self.score.get(part[i] + part[j])) is not None:
                heapq.heappush(queue, (-score, i, j, part[i] + part[j]))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, text = heapq.heappop(queue)
            if part[i] is None or part[j] is None or after[i] != j or part[i] + part[j] != text:
                continue
            part[i], part[j], after[i] = text, None, after[j]
            if after[i] < len(part):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in part if p is not None]

    def _ids(self, symbols: list[str]) -> list[int]:
        ids = []
        for text in symbols:
            if text in self.piece:
                ids.append(self.piece[text])
            else:
                ids.extend(self.byte.get(b, self.unknown) for b in text.encode())
        return ids

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(w) for w in words])
        counts, found = np.zeros(len(words), np.int64), []
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            if size > LONG_WORD:
                done = [(np.array([i]), np.array([self._ids(self._join_long(words[i]))])) for i in own.tolist()]
            else:
                done = []
                group = [words[i] for i in own.tolist()]
                hashes = _prefix_hashes(_code_points(group, size))
                for rows, cuts in self._join_rows(group, size):
                    at, known = self._find(hashes[rows], cuts[:, :-1], cuts[:, 1:])
                    whole = known.all(1)
                    done.append((own[rows[whole]], self.key_id[at[whole]]))
                    for r, c in zip(rows[~whole].tolist(), cuts[~whole].tolist()):
                        ids = self._ids([group[r][a:b] for a, b in zip(c, c[1:])])
                        done.append((own[[r]], np.array([ids])))
            for rows, ids in done:
                counts[rows] = ids.shape[1]
                found.append((rows, ids))
        first = np.concatenate([[0], np.cumsum(counts)])
        out = np.zeros(first[-1], np.uint32)
        for rows, ids in found:
            out[first[rows][:, None] + np.arange(ids.shape[1])] = ids
        return first, out

    def decode(self, first: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The texts of ids ``first[i]:first[i + 1]``."""
        sizes = self.raw_size[ids]
        data = ragged(self.raw, self.raw_start[ids], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[first]
        raw = data.tobytes()
        return pa.array([raw[a:b].decode(errors="replace").removeprefix(" ")
                         for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``ids``) of every row; a null or empty text has no ids."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column(1), 2 << 20):
                first, ids = pieces(model).encode(batch.column(1).slice(lo, hi - lo))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo),
                     pa.ListArray.from_arrays(first.astype(np.int32), pa.array(ids.astype(np.int32)))], [id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(work, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, ``n_ids``, ``ids_crc32``, ``text``) of every row; null ids give an empty text.

    ``ids_crc32`` is taken over little-endian unsigned 32-bit ids.
    """
    ship_package(encoded.sparkSession)
    kind = encoded.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            first = np.concatenate([[0], np.cumsum(counts)])
            ids = column.flatten().to_numpy()
            lo = 0
            while lo < len(counts):
                hi = max(lo + 1, int(np.searchsorted(first, first[lo] + DECODED_IDS, "right")) - 1)
                bounds, part = first[lo:hi + 1] - first[lo], ids[first[lo]:first[hi]]
                raw = part.astype("<u4").tobytes()
                crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(counts[lo:hi].astype(np.int64)),
                     pa.array(crc, pa.int64()), pieces(model).decode(bounds, part)],
                    [id_col, "n_ids", "ids_crc32", "text"])
                lo = hi

    return encoded.select(id_col, F.col(ids_col)).mapInArrow(
        work, f"`{id_col}` {kind}, n_ids long, ids_crc32 long, text string")
