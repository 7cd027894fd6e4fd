"""Rapid-rise episodes and their check against maintenance work orders.

An episode is a maximal run of a site's consecutive flagged readings.  Only the
flagged readings, a small share of silver, are looked at: one starts an episode
unless the reading before it is the site's preceding flagged one (the skew-safe
bucketed lag).  The bucketed forward fill ties each to its episode's start, and
the episodes are then one partially aggregated group-by.  No step sorts a whole
site's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.keys import minutes_between
from sluice.operators.features import DAY_SECONDS, forward_fill, with_previous
from sluice.operators.joins import time_range_join


def episode_rows(silver: DataFrame, flag: str = "rapid_rise_flag",
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Flagged silver rows, each with the ``episode_start`` of its run."""
    flagged = with_previous(silver.filter(flag), values=(), prefix="_flagged_", bucket_seconds=bucket_seconds)
    goes_on = F.coalesce(F.col("_flagged_timestamp") == F.col("previous_timestamp"), F.lit(False))
    starts = flagged.withColumn("_start", F.when(~goes_on, F.col("timestamp")))
    filled = forward_fill(starts, "_start", "episode_start", bucket_seconds=bucket_seconds)
    return filled.drop("_start", "_flagged_timestamp")


def episode_aggregates() -> dict:
    """The published aggregates of an episode, by output column."""
    return {
        "episode_end": F.max("timestamp"),
        "readings": F.count(F.lit(1)),
        "total_rise_m": F.sum("level_change_m"),
        "peak_level_m": F.max("level_m"),
        "any_pump_failure": F.max("possible_pump_failure_flag"),
    }


def rapid_rise_episodes(silver: DataFrame, flag: str = "rapid_rise_flag",
                        bucket_seconds: int = DAY_SECONDS, extra: dict | None = None) -> DataFrame:
    """One row per episode: start, end, readings, total rise, peak level, any failure.

    ``extra`` adds named aggregate columns computed over the episode's rows.
    """
    rows = silver.select("site_id", "timestamp", "previous_timestamp", "level_m", "level_change_m", flag,
                         "possible_pump_failure_flag", "pump_status", "flow_lps",
                         "level_rate_m_per_min", "high_level_flag")
    aggs = {**episode_aggregates(), **(extra or {})}
    return (episode_rows(rows, flag, bucket_seconds)
            .groupBy("site_id", "episode_start")
            .agg(*[c.alias(n) for n, c in aggs.items()]))


def failure_work_order_match(silver: DataFrame, work_orders: DataFrame,
                             window_hours: float = 24.0) -> DataFrame:
    """Per pump-failure work order: was a possible failure flagged at the site in the
    ``window_hours`` before it was raised, the earliest such reading, and the lead time."""
    orders = (work_orders.filter(F.col("work_type") == "PUMP_FAILURE")
                         .select("order_id", "site_id", "raised_at"))
    flagged = (silver.filter("possible_pump_failure_flag")
                     .select("site_id", F.col("timestamp").alias("_reading")))
    window = F.expr(f"INTERVAL {int(window_hours * 3600)} SECONDS")
    matched = time_range_join(orders, flagged, ["site_id"],
                              F.col("raised_at") - window, F.col("raised_at"),
                              F.col("_reading").cast("timestamp"), how="left")
    first = (matched.groupBy(orders["order_id"], orders["site_id"], orders["raised_at"])
                    .agg(F.min("_reading").alias("first_detection_at")))
    return first.select(
        "order_id", "site_id", "raised_at",
        F.col("first_detection_at").isNotNull().alias("detected"),
        "first_detection_at",
        minutes_between("first_detection_at", "raised_at").alias("lead_minutes"))
