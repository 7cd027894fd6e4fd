"""Reports over the silver layer: event lists, per-site summaries and totals.

Sorts are applied only to final outputs; Catalyst removes sorts feeding an
aggregate, and partial (map-side) aggregation keeps each shuffle at one row per
group per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAPID_RISE_EVENT_COLUMNS = [
    "site_id", "timestamp", "previous_timestamp", "level_m", "previous_level_m",
    "level_change_m", "minutes_since_previous", "level_rate_m_per_min", "pump_status",
    "rapid_rise_flag",
]
PUMP_FAILURE_EVENT_COLUMNS = RAPID_RISE_EVENT_COLUMNS + ["high_level_flag", "possible_pump_failure_flag"]
PUMP_FAILURE_COMPACT_COLUMNS = [
    "site_id", "timestamp", "level_m", "previous_level_m", "level_change_m",
    "level_rate_m_per_min", "pump_status", "possible_pump_failure_flag",
]


def rapid_rise_events(silver: DataFrame) -> DataFrame:
    """Readings flagged as rapid rises, with the reading each was compared to."""
    return (silver.filter("rapid_rise_flag").select(RAPID_RISE_EVENT_COLUMNS)
                  .orderBy("site_id", "timestamp"))


def pump_failure_events(silver: DataFrame, compact: bool = False) -> DataFrame:
    """Readings flagged as possible pump failures; ``compact`` gives the 8-column view."""
    cols = PUMP_FAILURE_COMPACT_COLUMNS if compact else PUMP_FAILURE_EVENT_COLUMNS
    return (silver.filter("possible_pump_failure_flag").select(cols)
                  .orderBy("site_id", "timestamp"))


def rapid_rise_by_site(silver: DataFrame) -> DataFrame:
    """Per site with a rise: count, first and last flagged time, largest change."""
    return (silver.filter("rapid_rise_flag").groupBy("site_id")
                  .agg(F.count(F.lit(1)).alias("rapid_rise_events"),
                       F.min("timestamp").alias("first_flagged_at"),
                       F.max("timestamp").alias("last_flagged_at"),
                       F.max("level_change_m").alias("largest_level_change_m"))
                  .orderBy("site_id"))


def pump_failures_by_site(silver: DataFrame) -> DataFrame:
    """Per site with a possible failure: count, first and last, largest change, highest level."""
    return (silver.filter("possible_pump_failure_flag").groupBy("site_id")
                  .agg(F.count(F.lit(1)).alias("possible_failure_events"),
                       F.min("timestamp").alias("first_detected_at"),
                       F.max("timestamp").alias("last_detected_at"),
                       F.max("level_change_m").alias("largest_level_change_m"),
                       F.max("level_m").alias("highest_level_m"))
                  .orderBy("site_id"))


def validation_totals(silver: DataFrame) -> DataFrame:
    """One row: rows, rapid rises, possible failures and distinct sites (0 when none)."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("rapid_rise_flag")).alias("rapid_rise_events"),
        F.count_if(F.col("possible_pump_failure_flag")).alias("possible_pump_failure_events"),
        F.countDistinct("site_id").alias("site_count"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ("site_id", "timestamp"),
            columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order (planned as a top-k, not a full sort)."""
    out = df.orderBy(*order_by).limit(n)
    return out.select(*columns) if columns else out


def row_reconciliation(before: DataFrame, after: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row: rows before, rows after and their difference, with the given names.

    Both inputs are tagged and stacked, then counted in one aggregate (no join).
    """
    tagged = (before.select(F.lit(True).alias("_before"))
              .unionByName(after.select(F.lit(False).alias("_before"))))
    return (tagged.agg(F.count_if(F.col("_before")).alias(names[0]),
                       F.count_if(~F.col("_before")).alias(names[1]))
                  .withColumn(names[2], F.col(names[0]) - F.col(names[1])))


def rise_threshold_sweep(silver: DataFrame,
                         thresholds: Sequence[float] = (0.2, 0.3, 0.4, 0.5, 0.6)) -> DataFrame:
    """Rises, failures and sites each candidate rise threshold would flag, in one pass.

    Rises and failures are counted for each site and every threshold at once; totals over those
    rows also give the number of sites with any rise.
    """
    failure_ok = (F.col("pump_status") == "ON") & (F.col("level_m") > 2.0)
    above = [F.col("level_change_m") > F.lit(float(t)) for t in thresholds]
    sites = silver.groupBy("site_id").agg(*[F.count_if(a).alias(f"r{i}") for i, a in enumerate(above)],
                                          *[F.count_if(a & failure_ok).alias(f"f{i}") for i, a in enumerate(above)])
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold_m"), F.col(f"r{i}").alias("r"), F.col(f"f{i}").alias("f"))
                     for i, t in enumerate(thresholds)])
    # Totals of no rows at all are still one row for each threshold.
    none = silver.sparkSession.createDataFrame([(float(t), 0, 0) for t in thresholds], "threshold_m double, r bigint, f bigint")
    return (sites.select(F.inline(rows)).unionByName(none).groupBy("threshold_m")
            .agg(F.sum("r").cast("bigint").alias("rises"), F.sum("f").cast("bigint").alias("failures"),
                 F.count_if(F.col("r") > 0).alias("sites"))
            .orderBy("threshold_m"))


def site_daily_summary(silver: DataFrame) -> DataFrame:
    """Per site and calendar day: counts, level / flow / pressure statistics, flag counts."""
    return (silver.groupBy("site_id", F.to_date("timestamp").alias("reading_date"))
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.min("level_m").alias("min_level_m"),
                       F.max("level_m").alias("max_level_m"),
                       F.avg("level_m").alias("avg_level_m"),
                       F.avg("flow_lps").alias("avg_flow_lps"),
                       F.avg("pressure_bar").alias("avg_pressure_bar"),
                       F.count_if(F.col("rapid_rise_flag")).alias("rapid_rises"),
                       F.count_if(F.col("possible_pump_failure_flag")).alias("pump_failures")))


def site_interval_profile(silver: DataFrame, gap_minutes: float = 60.0,
                          accuracy: int = 10_000) -> DataFrame:
    """Per site: how regularly it reports.

    Readings, first and last reading time, approximate median and 95th
    percentile of the minutes between consecutive clean readings, the longest
    gap, and how many gaps exceed ``gap_minutes``.  One partially aggregated
    pass over silver (the percentiles are mergeable sketches).
    """
    minutes = F.col("minutes_since_previous")
    q = F.percentile_approx(minutes, [0.5, 0.95], accuracy)
    return (silver.groupBy("site_id")
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.min("timestamp").alias("first_reading_at"),
                       F.max("timestamp").alias("last_reading_at"),
                       q.alias("_q"),
                       F.max(minutes).alias("longest_gap_minutes"),
                       F.count_if(minutes > F.lit(float(gap_minutes))).alias("long_gaps"))
                  .select("site_id", "readings", "first_reading_at", "last_reading_at",
                          F.col("_q")[0].alias("median_interval_minutes"),
                          F.col("_q")[1].alias("p95_interval_minutes"),
                          "longest_gap_minutes", "long_gaps"))
