"""Gold star schema: site, date and event dimensions and the reading fact table.

Surrogate keys are stable hashes of the natural keys, so the fact table gets
its keys by computing them, with no join against the dimensions; the
dimensions are joined only to check integrity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.keys import asset_prefix, date_key, surrogate_key

# Event classes of a reading, in precedence order: the first that applies wins.
EVENT_CLASSES = [
    ("PUMP_FAILURE", "Rapid rise with the pump on and a high level"),
    ("RAPID_RISE", "Level rose more than the rise threshold since the previous reading"),
    ("HIGH_LEVEL", "Level above the high-level threshold"),
    ("NORMAL", "No flag raised"),
]

FACT_COLUMNS = ["site_key", "date_key", "event_key", "timestamp", "level_m", "flow_lps",
                "pressure_bar", "pump_status", "level_change_m", "rapid_rise_flag",
                "high_level_flag", "possible_pump_failure_flag"]


def event_class():
    return (F.when(F.col("possible_pump_failure_flag"), "PUMP_FAILURE")
             .when(F.col("rapid_rise_flag"), "RAPID_RISE")
             .when(F.col("high_level_flag"), "HIGH_LEVEL")
             .otherwise("NORMAL"))


def dim_site(silver: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """One row per distinct site id as written, with its key, prefix and asset type."""
    sites = silver.select("site_id").distinct()
    classes = asset_classes.select("asset_prefix", "asset_type")
    keyed = sites.select(surrogate_key("site_id").alias("site_key"), "site_id",
                         asset_prefix("site_id").alias("asset_prefix"))
    return keyed.join(classes, "asset_prefix", "left").select(
        "site_key", "site_id", "asset_prefix", "asset_type")


def dim_date(silver: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest reading date, no gaps."""
    span = silver.agg(F.min(F.to_date("timestamp")).alias("lo"), F.max(F.to_date("timestamp")).alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    return days.select(date_key("calendar_date").alias("date_key"), "calendar_date",
                       F.year("calendar_date").alias("year"),
                       F.month("calendar_date").alias("month"),
                       F.dayofmonth("calendar_date").alias("day_of_month"),
                       (F.weekday("calendar_date") + 1).alias("iso_day_of_week"))


def dim_event(spark: SparkSession) -> DataFrame:
    """The four event classes with their keys (a fixed, four-row dimension)."""
    rows = [(i + 1, name, text) for i, (name, text) in enumerate(EVENT_CLASSES)]
    df = spark.createDataFrame(rows, "precedence int, event_class string, description string")
    return df.select(surrogate_key("event_class").alias("event_key"), "event_class",
                     "description", "precedence")


def fact_readings(silver: DataFrame) -> DataFrame:
    """One row per silver reading with its site, date and event keys (no shuffle)."""
    return silver.select(surrogate_key("site_id").alias("site_key"),
                         date_key("timestamp").alias("date_key"),
                         surrogate_key(event_class()).alias("event_key"),
                         *FACT_COLUMNS[3:])


def fact_orphans(fact: DataFrame, sites: DataFrame, dates: DataFrame,
                 events: DataFrame) -> DataFrame:
    """Distinct fact keys missing from their dimension, with the fact rows holding each."""
    def missing(dim_name, key, dim):
        counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        return (counts.join(dim.select(key).distinct(), key, "left_anti")
                      .select(F.lit(dim_name).alias("dimension"),
                              F.col(key).cast("bigint").alias("key_value"), "fact_rows"))
    return (missing("site", "site_key", sites)
            .unionByName(missing("date", "date_key", dates))
            .unionByName(missing("event", "event_key", events)))
