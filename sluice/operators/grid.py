"""Coordinate tables -> grid points -> the text picture they draw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_integer


def grid_points(rows: DataFrame) -> DataFrame:
    """Rows of exactly three cells whose first and third are integers, as (x, glyph, y);
    other rows and points with a negative coordinate are dropped."""
    x = parse_integer(F.col("cells")[0])
    y = parse_integer(F.col("cells")[2])
    return (rows.filter(F.size("cells") == 3)
                .select("page_id", "position", x.alias("x"), F.col("cells")[1].alias("glyph"),
                        y.alias("y"))
                .filter((F.col("x") >= 0) & (F.col("y") >= 0)))


def decode_grid(points: DataFrame) -> DataFrame:
    """Per page with points: one line per y in 0..max y, max x + 1 cells wide.

    A cell shows the glyph of its last point on the page (largest position) or a
    space.  Cells are reduced per (page, y, x) and lines assembled per (page, y),
    in order with the gaps between them; missing lines come from the
    page's y range.
    """
    last = (points.groupBy("page_id", "y", "x")
                  .agg(F.max_by("glyph", "position").alias("glyph")))
    per_line = (last.groupBy("page_id", "y")
                    .agg(F.array_sort(F.collect_list(F.struct("x", "glyph"))).alias("cells")))
    extents = points.groupBy("page_id").agg(F.max("x").alias("max_x"), F.max("y").alias("max_y"))
    lines = extents.select("page_id", "max_x",
                           F.explode(F.sequence(F.lit(0), F.col("max_y"))).alias("y"))
    joined = lines.join(per_line, ["page_id", "y"], "left")
    gap = lambda cells: F.repeat(F.lit(" "), cells.cast("int"))
    before = lambda i: F.when(i == 0, -1).otherwise(F.get("cells", i - 1)["x"])
    drawn = F.array_join(F.transform("cells", lambda c, i: F.concat(
        gap(c["x"] - before(i) - 1), F.coalesce(c["glyph"], F.lit(" ")))), "")
    text = F.when(F.col("cells").isNull(), gap(F.col("max_x") + 1)).otherwise(
        F.concat(drawn, gap(F.col("max_x") - F.element_at("cells", -1)["x"])))
    return joined.select("page_id", F.col("y").cast("int").alias("y"), text.alias("line"))
