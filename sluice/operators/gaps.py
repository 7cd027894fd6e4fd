"""Telemetry outages: gaps much longer than a site's usual reading interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reading_intervals(silver: DataFrame) -> DataFrame:
    """``site_id, gap_start, gap_end, micros`` between each two consecutive readings of a site."""
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("previous_timestamp", "timestamp")]
    return (silver.filter(F.col("previous_timestamp").isNotNull())
                  .select("site_id", F.col("previous_timestamp").alias("gap_start"),
                          F.col("timestamp").alias("gap_end"), (micros[1] - micros[0]).alias("micros")))


def median_intervals(intervals: DataFrame) -> DataFrame:
    """``site_id`` and ``twice_median``: the sum of its two middle intervals, exact.

    Equal intervals are counted before they are shuffled.  The middle ones are first located by whole
    second, then within that second, so no window holds more than a site's distinct seconds or the
    distinct intervals of one second, however many readings the site has.
    """
    counts = (intervals.groupBy("site_id", "micros").agg(F.count(F.lit(1)).alias("n"))
                       .withColumn("second", F.floor(F.col("micros") / 1_000_000)))
    site = Window.partitionBy("site_id")
    shorter = site.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (counts.groupBy("site_id", "second").agg(F.sum("n").alias("_n"))
               .withColumns({"below": F.coalesce(F.sum("_n").over(shorter), F.lit(0)),
                             "total": F.sum("_n").over(site)})
               .withColumns({"low": F.expr("(total + 1) div 2"), "high": F.expr("total div 2 + 1")})
               .filter("below < high and below + _n >= low"))
    within = (Window.partitionBy("site_id", "second").orderBy("micros")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (counts.join(seconds, ["site_id", "second"])
              .withColumn("before", F.col("below") + F.coalesce(F.sum("n").over(within), F.lit(0))))
    return ranked.groupBy("site_id").agg(
        F.expr("sum(if(before < low and before + n >= low, micros, 0)"
               " + if(before < high and before + n >= high, micros, 0))").alias("twice_median"))


def site_gaps(intervals: DataFrame, multiple: float = 3) -> DataFrame:
    """Intervals longer than ``multiple`` times the site's median interval."""
    return (intervals.join(median_intervals(intervals), "site_id")
            .filter(F.col("micros") * 2 > F.col("twice_median") * F.lit(multiple))
            .select("site_id", "gap_start", "gap_end", (F.col("micros") / 60_000_000).alias("gap_minutes"),
                    (F.col("twice_median") / 120_000_000).alias("usual_interval_minutes")))
