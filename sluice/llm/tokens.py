"""Token ids of whole texts under a lower-casing word BPE tokenizer file.

White space never joins two words into one token, so a text's ids are the ids of its words in
turn. Each distinct word of a batch is encoded once and the ids are gathered with numpy. Words of
plain Latin characters go through ``tiktoken``, which is far faster: the vocabulary's end-of-word
marks become trailing spaces there, and each token keeps its id, which is also its merge rank. All
other words, and words that may hold a special token, go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from sluice.llm.words import split_words

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
PLAIN = re.compile("[!-~¡-¬®-ÿ]+")
END_OF_WORD = "</w>"
CACHED_WORDS = 1_000_000


def _byte_of_symbol() -> dict[str, int]:
    """The byte each symbol of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CachingEncoder:
    """Encodes the distinct words of texts and remembers up to ``CACHED_WORDS`` of them.

    Subclasses say how texts fall into words (``split``) and what ids words have (``encode_words``).
    """

    split = staticmethod(split_words)

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(first, ids): word ``i`` has ids ``first[i]:first[i + 1]``."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(first, ids) of whole texts: text ``i`` has ids ``first[i]:first[i + 1]``."""
        first, start, end, hashes, data = self.split(texts)
        distinct, where, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(self.known[np.minimum(at, len(self.known) - 1)] != distinct
                             if len(self.known) else np.ones(len(distinct), bool))
        if len(new):
            if len(self.known) + len(new) > CACHED_WORDS:
                self.forget()
                new = np.arange(len(distinct))
            self.learn(distinct[new], data.tobytes(), start[where[new]], end[where[new]])
            at = np.searchsorted(self.known, distinct)
        row = at[word]
        sizes = np.diff(self.first)[row]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        return upto[first], ragged(self.ids, self.first[:-1][row], sizes)

    def learn(self, hashes: np.ndarray, data: bytes, start: np.ndarray, end: np.ndarray) -> None:
        """Encode new words (sorted by hash) and keep them in hash order."""
        words = [data[s:e].decode() for s, e in zip(start.tolist(), end.tolist())]
        first, ids = self.encode_words(words)
        keys = np.concatenate([self.known, hashes])
        order = np.argsort(keys, kind="stable")
        sizes = np.concatenate([np.diff(self.first), np.diff(first)])[order]
        starts = np.concatenate([self.first[:-1], first[:-1] + len(self.ids)])[order]
        self.ids = ragged(np.concatenate([self.ids, ids]), starts, sizes)
        self.known = keys[order]
        self.first = np.concatenate([[0], np.cumsum(sizes)])


class WordTokenizer(CachingEncoder):
    """Ids of a lower-casing word BPE file."""

    def __init__(self, path: str):
        super().__init__()
        self.full = Tokenizer.from_file(path)
        self.full.no_padding()
        self.full.no_truncation()
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        special = {t.content for t in self.full.get_added_tokens_decoder().values()}
        symbol = _byte_of_symbol()
        ranks: dict[bytes, int] = {}
        for token, number in vocabulary.items():
            if token not in special:
                ended = token.endswith(END_OF_WORD) and token != END_OF_WORD
                stem = token[:-len(END_OF_WORD)] if ended else token
                ranks.setdefault(bytes(symbol[c] for c in stem) + b" " * ended, number)
        self.plain = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks,
                                       special_tokens={})
        self.line = ranks[b"\n"]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [bool(PLAIN.fullmatch(w)) and "<|" not in w for w in words]
        text = "".join(w + "\n" if ok else "\n" for w, ok in zip(words, plain))
        ids = np.array(self.plain.encode_ordinary(PIECES.sub(r"\g<0> ", text.lower())), np.uint32)
        ends = np.flatnonzero(ids == self.line)
        counts = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        odd = [i for i, ok in enumerate(plain) if not ok]
        if odd:
            found = self.full.encode_batch([words[i] for i in odd], add_special_tokens=False)
            at = np.concatenate([[0], np.cumsum(counts)])[odd]
            sizes = [len(x.ids) for x in found]
            ids = np.insert(ids, np.repeat(at, sizes),
                            np.array([k for x in found for k in x.ids], np.uint32))
            counts[odd] = sizes
        return np.concatenate([[0], np.cumsum(counts)]), ids


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + sizes[i]]`` for all ``i``, one after the other."""
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
