"""Inputs at the edges: any site id, missing columns, stray line breaks and wide grids."""

import pytest
from pyspark.sql import functions as F
from sluice.operators.grid import decode_grid
from sluice.plans import silver
from sluice.sources.files import read_csv_text, write_csv
from sluice.sources.html import page_rows
from sluice.sources.layers import read_by_site, read_site, write_by_site
from tests.rows import raw_lines

SITES = ["", "A", "ö" * 90, "x" * 263, "a/b=c", None]


def test_every_site_id_is_stored_and_read_alone(spark, tmp_path):
    rows = spark.createDataFrame([(s, i) for i, s in enumerate(SITES)], "site_id string, n int")
    write_by_site(rows, str(tmp_path / "layer"))
    stored = read_by_site(spark, str(tmp_path / "layer"), rows.schema)
    assert sorted(r.n for r in stored.collect()) == list(range(len(SITES)))
    for i, site in enumerate(SITES[:-1]):
        assert [r.n for r in read_site(spark, str(tmp_path / "layer"), rows.schema, site).collect()] == [i]


@pytest.mark.parametrize("job", [silver.silver_build])
def test_a_missing_column_is_named(spark, tmp_path, job):
    raw_lines(spark).drop("pump_status").write.parquet(str(tmp_path / "scada_readings.parquet"))
    with pytest.raises(ValueError, match="pump_status"):
        job(spark, str(tmp_path))


def test_text_around_a_bare_less_than_keeps_its_spaces():
    html = "<table><tr></tr><tr><td> a < b <!-- c --> d</td></tr></table>"
    assert page_rows(html) == [(1, ["a < bd"])]


def test_csv_keeps_empty_null_and_broken_texts_apart(spark, tmp_path):
    values = ["", None, "a\nb", 'say "x", y', " padded ", "back\\slash"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, v string")
    write_csv(rows.select(F.col("n").cast("string").alias("n"), "v"), str(tmp_path / "out"))
    back = {int(r.n): r.v for r in read_csv_text(spark, str(tmp_path / "out"), ["n", "v"]).collect()}
    assert [back[i] for i in range(len(values))] == values


def test_a_wide_grid_line_costs_only_its_text(spark):
    points = spark.createDataFrame([(1, 1, 2_000_000, "x", 0), (1, 2, 1, "y", 0), (1, 3, 0, "z", 2)],
                                   "page_id long, position int, x int, glyph string, y int")
    lines = {r.y: r.line for r in decode_grid(points).collect()}
    assert lines[0].strip() == "y" + " " * 1_999_998 + "x" and lines[0][0] == " "
    assert lines[1].strip() == "" and {len(x) for x in lines.values()} == {2_000_001} and lines[2][0] == "z"
