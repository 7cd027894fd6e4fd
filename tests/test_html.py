"""Coordinate-table extraction and grid decoding on hand-built pages."""

from sluice.operators.grid import decode_grid, grid_points
from sluice.sources.html import html_table_rows, page_rows

PAGE = ("<html><body><TABLE><tr><th>x</th><th>char</th><th>y</th></tr>"
        "<tr><td>0</td><td>A</td><td>0</td></tr>"
        "<tr><td class='c'>2</td><td>B</td><td>0</td></tr>"
        "<TR><td> 0 \n</td><td><p><span>C</span></p></td><td>0</td></TR>"
        "<tr><td>1</td><td>D</td><td>2</td></tr>"
        "<tr><td>1</td><td>E</td></tr>"
        "<tr><td>q</td><td>F</td><td>1</td></tr>"
        "<tr><td>1</td><td>&amp;</td><td>-1</td></tr>"
        "</TABLE></body></html>")


def test_page_rows():
    rows = page_rows(PAGE)
    assert rows[0] == (1, ["0", "A", "0"])
    assert rows[2] == (3, ["0", "C", "0"])
    assert rows[4] == (5, ["1", "E"])
    assert rows[-1] == (7, ["1", "&", "-1"])
    assert page_rows(None) == [] and page_rows("<p>no table</p>") == []
    # The first row of the page is skipped, not the first row of each table.
    two = "<table><tr><td>h</td></tr></table><table><tr><td>1</td></tr></table>"
    assert page_rows(two) == [(1, ["1"])]


def test_decode(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>nothing</p>")],
                                  "page_id bigint, html string")
    points = grid_points(html_table_rows(pages))
    assert sorted((r.x, r.glyph, r.y) for r in points.collect()) == \
        [(0, "A", 0), (0, "C", 0), (1, "D", 2), (2, "B", 0)]
    lines = sorted((r.page_id, r.y, r.line) for r in decode_grid(points).collect())
    assert lines == [(1, 0, "C B"), (1, 1, "   "), (1, 2, " D ")]
