"""Approximate statistics: daily distinct sites and per-site level percentiles.

Both use mergeable sketches (theta sketches and the Greenwald-Khanna quantile
summary), so each task sends one small sketch per group through the shuffle
whatever the number of readings behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_site_count(silver: DataFrame, log_size: int = 13) -> DataFrame:
    """Per reading date: estimated distinct sites and exact readings.

    Up to 2^``log_size`` sites a day are counted exactly; beyond, the relative error is about
    1 / sqrt(2^``log_size``), 1.1 % by default.
    """
    return (silver.groupBy(F.to_date("timestamp").alias("reading_date"))
                  .agg(F.theta_sketch_agg("site_id", log_size).alias("_sites"), F.count(F.lit(1)).alias("readings"))
                  .select("reading_date", F.theta_sketch_estimate("_sites").alias("approx_sites"), "readings"))


def level_quantiles_by_site(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: finite-level readings and approximate p50, p95 and p99 of level_m.

    Rank error is at most n / ``accuracy``; small groups are answered exactly.
    """
    finite = silver.filter(~F.isnan("level_m") & (F.abs("level_m") != F.lit(float("inf"))))
    q = F.percentile_approx("level_m", [0.5, 0.95, 0.99], accuracy)
    return (finite.groupBy("site_id")
                  .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
                  .select("site_id", "readings", F.col("_q")[0].alias("p50_level_m"),
                          F.col("_q")[1].alias("p95_level_m"), F.col("_q")[2].alias("p99_level_m")))
