"""How well the pump-failure alarm foretells real pump-failure jobs, by asset type and rise threshold.

Alarms and work orders are laid on one timeline for each site and stretch of time. Two running values
along it, the last alarm so far of each threshold and the next order from here, answer every question,
so no alarm is paired with an order, however many a site has of either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.keys import asset_prefix
from sluice.operators.features import DAY_SECONDS

THRESHOLDS = (0.2, 0.3, 0.4, 0.5, 0.6)


def _timeline(alarms: DataFrame, orders: DataFrame, window: int, width: int) -> DataFrame:
    """Alarms and orders by stretch (``_bucket``), each also in the neighbouring one that it can matter to."""
    own = F.floor(F.col("_at") / width)
    alarm = alarms.select("site_id", "_at", "level_change_m", F.lit(False).alias("_order"), own.alias("_own"),
                          F.floor((F.col("_at") + window) / width).alias("_other"))
    order = orders.select("site_id", "_at", F.lit(None).cast("double").alias("level_change_m"),
                          F.lit(True).alias("_order"), own.alias("_own"),
                          F.floor((F.col("_at") - window) / width).alias("_other"))
    return alarm.unionByName(order).withColumn("_bucket", F.explode(F.array_distinct(F.array("_own", "_other"))))


def alarm_threshold_scores(silver: DataFrame, work_orders: DataFrame, asset_classes: DataFrame,
                           thresholds: Sequence[float] = THRESHOLDS, window_hours: float = 24.0,
                           high_level: float = 2.0) -> DataFrame:
    """Alarms, orders, and how many of each have a match, for every threshold and asset type.

    An alarm of a threshold is a reading that rose by more than it, with the pump on and a high level. It
    matches the pump-failure orders raised at its site at most ``window_hours`` later. Every asset type of
    a reading or an order has a row for each threshold; sites of no known type share a null one. A ratio of
    nothing is null. ``silver`` is read twice.
    """
    window = round(window_hours * 3_600_000_000)
    width = max(window, DAY_SECONDS * 1_000_000)
    limits = [F.lit(float(t)) for t in thresholds]
    alarms = (silver.filter((F.col("pump_status") == "ON") & (F.col("level_m") > F.lit(float(high_level)))
                            & (F.col("level_change_m") > F.lit(float(min(thresholds)))))
              .select("site_id", "level_change_m", F.unix_micros(F.col("timestamp").cast("timestamp")).alias("_at")))
    orders = (work_orders.filter("work_type = 'PUMP_FAILURE'")
              .select("site_id", F.unix_micros("raised_at").alias("_at")))

    place = Window.partitionBy("site_id", "_bucket")
    past = place.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    future = place.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def last_alarm(limit: Column) -> Column:
        return F.max(F.when(F.col("level_change_m") > limit, F.col("_at"))).over(past)

    marked = (_timeline(alarms, orders, window, width)
              .withColumns({"_next": F.min(F.when(F.col("_order"), F.col("_at"))).over(future),
                            **{f"_last{i}": last_alarm(limit) for i, limit in enumerate(limits)}})
              .filter("_bucket = _own"))
    confirmed = F.col("_next") - F.col("_at") <= window
    counts = [F.count_if(F.col("_order")).alias("orders")]
    for i, limit in enumerate(limits):
        alarm = ~F.col("_order") & (F.col("level_change_m") > limit)
        counts += [F.count_if(alarm).alias(f"alarms{i}"), F.count_if(alarm & confirmed).alias(f"confirmed{i}"),
                   F.count_if(F.col("_order") & (F.col("_at") - F.col(f"_last{i}") <= window)).alias(f"detected{i}")]
    sites = (silver.select("site_id").distinct()
             .unionByName(marked.groupBy("site_id").agg(*counts), allowMissingColumns=True))

    by_threshold = F.inline(F.array(*[F.struct(
        limit.alias("threshold_m"), F.col(f"alarms{i}").alias("alarms"), F.col(f"confirmed{i}").alias("confirmed_alarms"),
        "orders", F.col(f"detected{i}").alias("detected_orders")) for i, limit in enumerate(limits)]))
    totals = ["alarms", "confirmed_alarms", "orders", "detected_orders"]
    return (sites.withColumn("asset_prefix", asset_prefix("site_id"))
            .join(asset_classes.select("asset_prefix", "asset_type"), "asset_prefix", "left")
            .select("asset_type", by_threshold)
            .groupBy("threshold_m", "asset_type").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
            .withColumns({"precision": F.try_divide("confirmed_alarms", "alarms"),
                          "recall": F.try_divide("detected_orders", "orders")})
            .orderBy("threshold_m", "asset_type"))
