"""The silver layer: bronze lines -> typed -> cleaned -> features and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.cleaning import valid_reading
from sluice.operators.features import DAY_SECONDS, add_reading_features
from sluice.operators.guards import require_columns
from sluice.schemas import INPUT_ORDER, SILVER_COLUMNS, SILVER_REQUIRED
from sluice.sources.readings import typed_readings


def build_silver(bronze: DataFrame, processed_at: Column | None = None,
                 rise_threshold: float | Column = 0.4, high_level: float = 2.0,
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Silver rows from bronze lines; lazy, runs no job.

    Bronze lines carry ``ingested_at``; when absent the current time is used.
    One shuffle of the reading rows: the keep-first dedup of (site, time) and the
    previous-reading lag run in the same (site, time bucket) window pass, which
    gives exactly ``clean_readings`` followed by ``with_previous``.
    """
    return silver_from_usable(usable_readings(bronze), processed_at, rise_threshold,
                              high_level, bucket_seconds)


def usable_readings(bronze: DataFrame) -> DataFrame:
    """Typed bronze lines that silver keeps, before choosing one per site and time."""
    require_columns(bronze, SILVER_REQUIRED, "bronze readings")
    if "ingested_at" not in bronze.columns:
        bronze = bronze.withColumn("ingested_at", F.current_timestamp())
    return typed_readings(bronze).filter(valid_reading())


def silver_from_usable(usable: DataFrame, processed_at: Column | None = None,
                       rise_threshold: float | Column = 0.4, high_level: float = 2.0,
                       bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Silver rows from usable lines: first line per (site, time), features and flags."""
    silver = add_reading_features(usable, rise_threshold, high_level, bucket_seconds,
                                  processed_at, dedup_order=INPUT_ORDER)
    return silver.select(SILVER_COLUMNS)
