"""Bronze-level checks: profile, site inventory and the static high-level screen.

Bronze keeps landed lines as text, so these reports count sites exactly as
written (no trimming; case matters; null is a site of its own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_measure, parse_timestamp


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, simple type name, total rows."""
    fields = [F.struct(F.lit(f.name).alias("column_name"),
                       F.lit(i + 1).cast("int").alias("position"),
                       F.lit(f.dataType.simpleString()).alias("data_type"))
              for i, f in enumerate(df.schema.fields)]
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.inline(F.array(*fields)), "row_count"))


def distinct_sites(df: DataFrame) -> DataFrame:
    """Distinct site ids as written; null appears once if present."""
    return df.select("site_id").distinct()


def site_count(df: DataFrame) -> DataFrame:
    """One row: distinct sites counting null as one, and distinct non-null sites."""
    return distinct_sites(df).agg(F.count(F.lit(1)).alias("sites"),
                                  F.count("site_id").alias("sites_non_null"))


def rows_per_site(df: DataFrame) -> DataFrame:
    """Rows per site id as written (null is one group), ordered with null first."""
    return df.groupBy("site_id").count().orderBy(F.asc_nulls_first("site_id"))


def high_level_lines(df: DataFrame, level: float = 2.0, status: str | None = "ON") -> DataFrame:
    """Bronze lines with the parsed level strictly above ``level`` and the raw status
    exactly ``status`` (omit it to screen on level alone); repeats kept."""
    lvl = parse_measure("level_m")
    cond = F.coalesce((lvl > F.lit(float(level))) & ~F.isnan(lvl), F.lit(False))
    if status is not None:
        cond = cond & F.coalesce(F.col("pump_status") == F.lit(status), F.lit(False))
    return (df.filter(cond)
              .select("site_id", parse_timestamp("timestamp").alias("timestamp"),
                      lvl.alias("level_m"), "pump_status")
              .orderBy(F.asc_nulls_first("site_id"), F.asc_nulls_first("timestamp")))
