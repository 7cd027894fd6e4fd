"""Detector back-testing and reading coverage.

``inject_ramp`` plants a known level ramp in each site's clean readings and
re-runs the detector on it; ``expected_grid`` and ``missing_slots`` measure
telemetry coverage against a fixed-step schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.features import add_reading_features
from sluice.operators.frames import derive_status

# A time bucket wider than any reading history (about 3,000 years).
WHOLE_HISTORY_SECONDS = 10**11


def _first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each site in time order, numbered from 0.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so at most ``n`` rows per site leave each task.
    """
    w = Window.partitionBy("site_id").orderBy("timestamp")
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") <= n)
              .withColumn("position", F.col("_rank") - 1).drop("_rank"))


def inject_ramp(clean: DataFrame, start: int = 10, length: int = 5, low: float = 0.2,
                high: float = 1.2, threshold: float = 2.0) -> DataFrame:
    """Per site with at least ``start + length`` readings: whether the detector flags a
    ramp of ``low``..``high`` metres added at positions ``start``..``start+length-1``.

    Only the first ``start + length`` readings of a site can influence the flags
    inside the ramp, so only those rows are kept and re-processed.
    """
    span = start + length
    head = _first_rows(clean, span)
    sizes = head.groupBy("site_id").agg(F.count(F.lit(1)).alias("_n"))
    head = head.join(sizes.filter(F.col("_n") == span), "site_id", "left_semi")
    step = (high - low) / (length - 1) if length > 1 else 0.0
    in_ramp = F.col("position").between(start, span - 1)
    ramp = F.lit(low) + (F.col("position") - F.lit(start)) * F.lit(step)
    level = F.when(in_ramp, F.col("level_m") + ramp).otherwise(F.col("level_m"))
    planted = derive_status(head.withColumn("level_m", level), threshold)
    # At most ``span`` rows per site remain, so one time bucket per site is enough.
    flagged = add_reading_features(planted, bucket_seconds=WHOLE_HISTORY_SECONDS)
    window_rows = flagged.filter(in_ramp)
    return (window_rows.groupBy("site_id")
                       .agg(F.min_by("timestamp", "position").alias("ramp_start"),
                            F.count_if(F.col("rapid_rise_flag")).alias("rises_in_ramp"),
                            F.count_if(F.col("possible_pump_failure_flag")).alias("failures_in_ramp"))
                       .withColumn("detected", F.col("failures_in_ramp") > 0))


def expected_grid(sites: DataFrame, start: str = "2026-01-01 00:00:00", periods: int = 96,
                  step_minutes: int = 15) -> DataFrame:
    """One row per site and slot k = 0..periods-1 at ``start + k * step`` (zone-less)."""
    origin = F.lit(start).cast("timestamp_ntz")
    return (sites.select("site_id").distinct()
                 .select("site_id", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("slot"))
                 .select("site_id", F.col("slot").cast("int").alias("slot"),
                         (origin + F.make_dt_interval(mins=F.col("slot") * step_minutes))
                         .alias("slot_time")))


def missing_slots(silver: DataFrame, start: str = "2026-01-01 00:00:00", periods: int = 96,
                  step_minutes: int = 15) -> DataFrame:
    """Grid slots with no reading of that site in [slot_time, slot_time + step).

    Each reading is mapped to its slot number arithmetically, so coverage is an
    equi-join (anti-join) rather than a range join.
    """
    grid = expected_grid(silver, start, periods, step_minutes)
    origin_us = F.unix_micros(F.lit(start).cast("timestamp"))
    step_us = F.lit(step_minutes * 60 * 1_000_000)
    slot = F.floor((F.unix_micros(F.col("timestamp").cast("timestamp")) - origin_us) / step_us)
    covered = (silver.select("site_id", slot.cast("int").alias("slot"))
                     .filter(F.col("slot").between(0, periods - 1)).distinct())
    return grid.join(covered, ["site_id", "slot"], "left_anti")
