"""Table rows from fetched HTML pages.

Spark has no HTML parser or entity decoder, so each page is parsed inside
``mapInPandas`` with the standard library's ``html.parser``: pages are
independent, Spark spreads them over tasks, and rows flow back as Arrow
batches.  Everything after the extraction (point filtering, grid assembly)
is ordinary DataFrame work.

Semantics: tag names match in any case; every ``<tr>`` in document order gets
position 0, 1, 2, ... within its page and position 0 (the page's first row,
whichever table it is in) is skipped.  A row's cells are the ``<td>`` elements
inside it, in order (``<th>`` is not a cell).  A cell's text is its text
fragments with tags removed and character references decoded, each fragment
stripped of surrounding white space, joined with no separator.  An end tag
closes every element opened inside the element it ends.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The parser runs in Python workers; ship this module's code with the task so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_ROW_SCHEMA = "page_id bigint, position int, cells array<string>"

# Elements that never have content or an end tag.
VOID_ELEMENTS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                 "param", "source", "track", "wbr"}


class _RowCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[int, list[list[str]]]] = []
        self.stack: list[tuple[str, object]] = []
        self.next_position = 0
        self.text: list[str] = []

    def handle_starttag(self, tag, attrs):
        self.end_fragment()
        if tag in VOID_ELEMENTS:
            return
        if tag == "tr":
            row: list[list[str]] = []
            self.rows.append((self.next_position, row))
            self.next_position += 1
            self.stack.append((tag, row))
        elif tag == "td":
            cell: list[str] = []
            for open_tag, obj in self.stack:
                if open_tag == "tr":
                    obj.append(cell)
            self.stack.append((tag, cell))
        else:
            self.stack.append((tag, None))

    def handle_startendtag(self, tag, attrs):
        self.end_fragment()
        if tag not in VOID_ELEMENTS:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.end_fragment()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # A bare '<' makes the parser deliver one text in pieces; they are stripped as a whole.
        self.text.append(data)

    def handle_comment(self, data):
        self.end_fragment()

    def end_fragment(self):
        text = "".join(self.text).strip()
        self.text = []
        if not text:
            return
        for open_tag, obj in self.stack:
            if open_tag == "td":
                obj.append(text)


def page_rows(html: str | None, skip: int = 1) -> list[tuple[int, list[str]]]:
    """(position, cell texts) of every table row of one page, after the first ``skip``."""
    if html is None:
        return []
    parser = _RowCollector()
    parser.feed(html)
    parser.close()
    parser.end_fragment()
    return [(pos, ["".join(c) for c in cells]) for pos, cells in parser.rows if pos >= skip]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, positions, cells = [], [], []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for pos, texts in page_rows(html):
                ids.append(page_id)
                positions.append(pos)
                cells.append(texts)
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                            "position": pd.Series(positions, dtype="int32"),
                            "cells": pd.Series(cells, dtype="object")})


def html_table_rows(pages: DataFrame) -> DataFrame:
    """One row per table row of each page (the page's first row skipped)."""
    return pages.select("page_id", "html").mapInPandas(_extract, TABLE_ROW_SCHEMA)
