"""Lasting level shifts: times when a site's level stays above normal, however slowly it got there.

Each reading adds its excess over the site's normal level, less an allowance, to a sum that never falls
below zero. That sum is the running total of the excesses minus the lowest running total so far, so it
needs no reading-by-reading loop: totals and lowest totals are taken within each day of a site, and
carried over from a table of one row per site and day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.features import DAY_SECONDS, forward_fill, time_bucket
from sluice.sources.files import stage

EXACT = "decimal(38,4)"


def normal_levels(levels: DataFrame) -> DataFrame:
    """``site_id`` and ``normal``: the exact median level.

    Equal levels are counted before the shuffle, so that a window holds a site's different levels only.
    """
    site = Window.partitionBy("site_id")
    counts = levels.groupBy("site_id", "level").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumns({"upto": F.sum("n").over(site.orderBy("level")), "total": F.sum("n").over(site)})
    # The first level that half of the readings don't exceed, and the first that more than half don't.
    return ranked.groupBy("site_id").agg(
        ((F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("level")))
          + F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("level")))) * F.lit(Decimal("0.5")))
        .cast(EXACT).alias("normal"))


def excess_sums(spark: SparkSession, clean: DataFrame, allowance: float, out_dir: str) -> DataFrame:
    """``site_id, timestamp, number, excess, total`` of every reading with a finite level.

    ``number`` counts a site's readings; ``total`` is the sum above. Levels over 10^30 metres, which exact
    sums can't hold, take no part.
    """
    levels = stage(spark, clean.filter(F.abs("level_m") < 1e30).select(
        "site_id", "timestamp", F.round("level_m", 3).cast(EXACT).alias("level")), f"{out_dir}/levels")
    excess = (F.col("level") - F.col("normal") - F.lit(Decimal(str(allowance)))).cast(EXACT)
    in_day = Window.partitionBy("site_id", "day").orderBy("timestamp")
    days = stage(spark, levels.join(normal_levels(levels), "site_id").withColumn("excess", excess)
                 .withColumn("day", time_bucket("timestamp", DAY_SECONDS))
                 .withColumns({"number": F.row_number().over(in_day), "sum": F.sum("excess").over(in_day)})
                 .withColumn("lowest", F.min("sum").over(in_day)), f"{out_dir}/days")
    earlier = Window.partitionBy("site_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast(EXACT)
    carried = (days.groupBy("site_id", "day").agg(F.count(F.lit(1)).alias("_n"), F.sum("excess").alias("_sum"),
                                                  F.min("lowest").alias("_lowest"))
               .withColumns({"numbers": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
                             "before": F.coalesce(F.sum("_sum").over(earlier), none)})
               .withColumn("low_before", F.least(none, F.min(F.col("before") + F.col("_lowest")).over(earlier)))
               .select("site_id", "day", "numbers", "before", "low_before"))
    running = F.col("before") + F.col("sum")
    lowest = F.least(F.col("low_before"), F.col("before") + F.col("lowest"))
    return days.join(carried, ["site_id", "day"]).select(
        "site_id", "timestamp", (F.col("numbers") + F.col("number")).alias("number"), "excess", "normal",
        (running - lowest).cast(EXACT).alias("total"))


def lasting_level_shifts(spark: SparkSession, clean: DataFrame, out_dir: str, allowance: float = 0.2,
                         threshold: float = 1.0) -> DataFrame:
    """Unbroken stretches of a site's readings with a positive sum that exceeds ``threshold`` somewhere.

    ``detected_at`` is the first reading above it and ``shift_end`` the first with the largest sum;
    ``readings`` counts up to there.
    """
    above = stage(spark, excess_sums(spark, clean, allowance, out_dir).filter("total > 0"), f"{out_dir}/above")
    # Where the sum was zero before, it equals the reading's own excess.
    begun = above.withColumn("_begins", F.when(F.col("total") == F.col("excess"), F.col("timestamp")))
    limit = F.lit(Decimal(str(threshold)))
    largest_first = F.struct((-F.col("total")).alias("t"), "timestamp")
    return (forward_fill(begun, "_begins", "shift_start").groupBy("site_id", "shift_start")
            .agg(F.min(F.when(F.col("total") > limit, F.col("timestamp"))).alias("detected_at"),
                 F.min_by(F.struct("timestamp", "number"), largest_first).alias("_end"), F.min("number").alias("_first"),
                 F.first("normal").alias("normal"), F.max("total").alias("peak"))
            .filter(F.col("detected_at").isNotNull())
            .select("site_id", "shift_start", "detected_at", F.col("_end.timestamp").alias("shift_end"),
                    F.col("normal").cast("double").alias("normal_level_m"), F.col("peak").cast("double").alias("peak_excess_m"),
                    (F.col("_end.number") - F.col("_first") + 1).cast("bigint").alias("readings")))
