"""Grid-page jobs: table rows, grid points and decoded pictures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.grid import decode_grid, grid_points as to_points
from sluice.plans.data import table
from sluice.sources.html import html_table_rows as extract_rows


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_rows(table(spark, data_dir, "grid_pages"))


def grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_points(html_table_rows(spark, data_dir))


def html_grid_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_grid(grid_points(spark, data_dir))
