"""Runs: stretches of a text that repeat a group of words several times in a row.

A suffix automaton holds every sequence of words of a stretch. Reading the stretch again word by word,
each state between the current one and the root is marked with the place reached, as the last one where
its words ended. Neighbouring states with the same mark are kept as one segment, so a step touches only
a few. If the longest sequence of a segment is at least as long as the way back to its last place, it
directly follows, or overlaps, its own copy: a square. Squares that grow word by word make up a run.

Only stretches in which short word groups recur closely enough are read this way.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.repeats import without_words
from sluice.llm.words import mix, shingle_hashes, split_words, text_slices

SHORTEST = 12
PASSES = 4                  # times that candidate stretches are narrowed; more would only save time
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _automaton(words: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest lengths, and the state after each word."""
    steps: list[dict] = [{}]
    link, length, after = [-1], [0], []
    last = 0
    for word in words:
        new = len(length)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if length[to] > length[at] + 1:
                copy = len(length)
                steps.append(steps[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = link[at]
                to = copy
            link[new] = to
        after.append(new)
        last = new
    return link, length, after


def _path_heads(link: list[int], length: list[int]) -> list[int]:
    """The topmost state of each state's path; a path goes on to the child with most states below."""
    order = np.argsort(length, kind="stable").tolist()[1:]
    below = [1] * len(length)
    for state in reversed(order):
        below[link[state]] += below[state]
    largest = [0] * len(length)
    for state in order:
        parent = link[state]
        if not largest[parent] or below[state] > below[largest[parent]]:
            largest[parent] = state
    head = list(range(len(length)))
    for state in order:
        if largest[link[state]] == state:
            head[state] = head[link[state]]
    return head


def word_runs(words: Sequence[Hashable], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words and two periods."""
    link, length, after = _automaton(words)
    head = _path_heads(link, length)
    marks: dict[int, list[tuple[int, int]]] = {}       # per path: segments (longest length, last place), top last
    ends: dict[tuple[int, int], int] = {}
    for here, state in enumerate(after):
        deeper = -1                                    # a segment may go on from one path to the next
        while state > 0:
            top, reach = head[state], length[state]
            segments = marks.setdefault(top, [])
            shallowest = segments[-1][1] if segments else -1
            longest = 0
            while segments and segments[-1][0] <= reach:
                longest, place = segments.pop()
                back = here - place
                if back <= longest and place != deeper:
                    ends[here - longest - back + 1, back] = here
            if segments and longest < reach:
                place = segments[-1][1]
                back = here - place
                if back <= reach and place != deeper:
                    ends[here - reach - back + 1, back] = here
            segments.append((reach, here))
            deeper, state = shallowest, link[top]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items()
                  if end - start + 1 >= shortest)


def _stretches(groups: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Word ranges outside which no run can lie, given the hash of each ``size`` words in a row.

    A run repeats each such group at the distance of its period, at most half its length; together
    the groups cover the run.
    """
    found = [(0, len(groups) + size - 1)]
    for _ in range(PASSES):
        narrowed = []
        for lo, hi in found:
            own = groups[lo:hi - size + 1]
            order = np.argsort(own, kind="stable")
            gap = np.where(np.diff(own[order]) == 0, np.diff(order), hi)
            nearest = np.full(len(own), hi)
            nearest[order[1:]] = gap
            nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
            near = np.flatnonzero(nearest <= (hi - lo) // 2)
            change = np.zeros(hi - lo + 1, np.int64)
            change[near] += 1
            change[near + size] -= 1
            edges = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
            begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            narrowed += [(lo + b, lo + e) for b, e in zip(begin.tolist(), end.tolist()) if e - b >= 2 * size - 1]
        if narrowed == found:
            break
        found = narrowed
    return found


def _texts_with_repeats(first: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Texts in which any group of words occurs twice."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:len(groups)] == text[size - 1:]
    owner = text[:len(groups)][whole]
    with np.errstate(over="ignore"):
        keyed = groups[whole] ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed)
    return np.unique(owner[order[1:]][np.diff(keyed[order]) == 0])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              shortest: int = SHORTEST) -> DataFrame:
    """Runs of words in every text, and the text with each run cut down to its first period.

    A run is a longest possible stretch of words in which words ``period`` apart are equal, for the
    smallest such period, at least ``shortest`` words and two periods long. One row per input row: the
    id, ``text`` without the repetitions (a null text stays null), ``n_words``, and ``runs`` by start,
    then period, with word numbers from 0. Null and empty texts have no runs; repeated ids, null ids
    and any further columns make no difference. Memory grows with the longest repetitive stretch of
    one text, by about half a kilobyte a word.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    size = (shortest + 1) // 2

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text")):
                column = batch.column("text").slice(lo, hi - lo)
                first, start, end, hashes, data = split_words(column)
                groups = shingle_hashes(hashes, size)
                gone = np.zeros(len(start) + 1, np.int64)
                counts, rows = np.zeros(hi - lo, np.int64), []
                for text in _texts_with_repeats(first, groups, size) if len(groups) else ():
                    own = []
                    for a, b in _stretches(groups[first[text]:first[text + 1] - size + 1], size):
                        at = range(first[text] + a, first[text] + b)
                        words = [data[start[k]:end[k]].tobytes() for k in at]
                        own += [(a + s, n, p) for s, n, p in word_runs(words, shortest)]
                    for s, n, p in own:
                        gone[first[text] + s + p] += 1
                        gone[first[text] + s + n] -= 1
                    counts[text] = len(own)
                    rows += own
                values = np.array(rows, np.int64).reshape(-1, 3)
                runs = pa.StructArray.from_arrays([pa.array(values[:, k]) for k in range(3)], fields=list(RUN_TYPE))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), without_words(column, start, np.cumsum(gone)[:-1] > 0),
                     pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), runs)],
                    ["id", "text", "n_words", "runs"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        search, f"id {kind}, text string, n_words long, runs array<struct<start:long,length:long,period:long>>")
    return found.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_words", "runs")
