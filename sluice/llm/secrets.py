"""Secrets in texts: assigned credentials, access keys and long hexadecimal strings.

Fixed rules give spans that always count. Values standing in a credential context beyond those
rules, such as ``pwd: ...`` or ``Bearer ...``, are added when guessing them is costly: dynamic
programming finds the cheapest way to build a value from dictionary words, dates, repeats, keyboard
walks and brute force, as a guessing attack would.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.spans import matches, outside

KINDS = ("assign", "access", "hex")
ASSIGN_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
VALUE = "[A-Za-z0-9+/_.=-]+"
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}"
SHORTEST_VALUE = 6

CONTEXT_NAME = (r"""(?i:\b(?:pwd|pass(?:phrase|code)?|credentials?|login|auth(?:orization)?|bearer|"""
                r"""(?:private|access|client|secret)[_ -]key|pin)\b)["']?(?: *[:=] *| is | )["']?""")
CONTEXT_VALUE = r"""[^\s"'<>,;]{6,}+"""
# Several may stand in a row, as in "Authorization: Bearer ...", as long as a value follows.
CONTEXT = rf"(?:{CONTEXT_NAME}(?:(?i:basic|digest|negotiate|token|api-?key) +)?(?={CONTEXT_VALUE}))++"
COSTLY_BITS = 45.0

KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
DATE_BITS = math.log2(366 * 130)
LONGEST_WORD = 16


@lru_cache(maxsize=2)
def ranked_words(vocabulary: str) -> dict[str, int]:
    """Whole words of a word BPE vocabulary file; merges are learnt in order of frequency."""
    with open(vocabulary, encoding="utf-8") as f:
        tokens = json.load(f)["model"]["vocab"]
    words = sorted((n, t[:-4]) for t, n in tokens.items() if t.endswith("</w>") and t[:-4].isalpha())
    return {w: rank for rank, (_, w) in enumerate((x for x in words if len(x[1]) > 2), 1)}


def _beside(a: str, b: str) -> bool:
    return any((i := row.find(a)) >= 0 and (j := row.find(b)) >= 0 and abs(i - j) == 1
               for row in KEYBOARD_ROWS)


def _run_length(value: str, at: int, joined) -> int:
    end = at + 1
    while end < len(value) and joined(value[end - 1], value[end]):
        end += 1
    return end - at


def guess_bits(value: str, words: dict[str, int]) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of ``value`` needs."""
    lower = value.lower()
    alphabet = sum(size for size, test in ((10, str.isdigit), (26, str.islower), (26, str.isupper))
                   if any(map(test, value))) + 33 * any(not c.isalnum() for c in value)
    brute = math.log2(max(alphabet, 2))
    best = [0.0] + [math.inf] * len(value)

    def reach(end: int, bits: float) -> None:
        if bits < best[end]:
            best[end] = bits

    repeat_end = walk_end = 0
    for at in range(len(value)):
        so_far = best[at]
        reach(at + 1, so_far + brute)
        for size in range(3, min(LONGEST_WORD, len(value) - at) + 1):
            if rank := words.get(lower[at:at + size]):
                changed = value[at:at + size] != lower[at:at + size]
                reach(at + size, so_far + math.log2(rank) + 1 + changed)
        if found := DATE.match(value, at):
            reach(found.end(), so_far + DATE_BITS)
        if at >= repeat_end:               # a run is offered once, from where it begins
            size = _run_length(value, at, str.__eq__)
            repeat_end = at + size
            if size > 2:
                reach(at + size, so_far + brute + math.log2(size))
        if at >= walk_end:
            size = _run_length(lower, at, _beside)
            walk_end = at + max(size - 1, 1)
            if size > 2:
                reach(at + size, so_far + math.log2(sum(map(len, KEYBOARD_ROWS))) + math.log2(2 * size))
    return best[-1]


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed rules, by start and then in the order of ``KINDS``."""
    long_enough = lambda s: F.length(F.regexp_replace(s["value"], f"^{ASSIGN_NAME}", "")) >= SHORTEST_VALUE
    return F.array_sort(F.concat(
        F.filter(matches(text, ASSIGN_NAME + VALUE, "assign", 0), long_enough),
        matches(text, ACCESS, "access", 1), matches(text, HEX, "hex", 2)))


def find_secrets(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 costly_bits: float = COSTLY_BITS) -> DataFrame:
    """Add ``fixed_secrets`` and ``secrets``, arrays of spans, to every row.

    ``secrets`` holds the fixed spans and, as kind ``costly``, the values in a credential context
    that take at least ``2 ** costly_bits`` guesses. Of a value that overlaps fixed spans, the parts
    outside them are judged. A null text has no spans. Columns of those two names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def bits(values: pd.Series) -> pd.Series:
        words = ranked_words(vocabulary)
        return values.map(lambda row: [guess_bits(v, words) for v in row])

    text = F.col(text_col)
    in_context = F.transform(
        matches(text, CONTEXT + CONTEXT_VALUE, "costly", 3),
        lambda s: s.withField("value", F.regexp_replace(s["value"], f"^{CONTEXT}", "")))
    values = F.transform(in_context, lambda s: s.withField("start", s["end"] - F.length(s["value"])))
    found = (docs.withColumn("fixed_secrets", fixed_spans(text))
             .withColumn("__context", outside(text, values, F.col("fixed_secrets"), SHORTEST_VALUE))
             .withColumn("__bits", bits(F.transform("__context", lambda s: s["value"]))))
    costly = F.filter(F.zip_with("__context", "__bits", lambda s, b: F.when(b >= costly_bits, s)),
                      lambda s: s.isNotNull())
    return found.withColumn("secrets", F.when(F.size("__context") == 0, F.col("fixed_secrets")).otherwise(
        F.array_sort(F.concat("fixed_secrets", costly)))).drop("__context", "__bits")
