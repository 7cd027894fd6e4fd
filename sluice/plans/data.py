"""Loading the landed tables of a data folder, with the session pinned to UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import STATION_PAYLOADS_SCHEMA
from sluice.session import size_tasks, use_utc
from sluice.sources.files import read_parquet, table_path
from sluice.sources.readings import add_audit_columns, read_scada_readings


def scada_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed reading lines, all values as text."""
    use_utc(spark)
    size_tasks(spark)
    return read_scada_readings(spark, table_path(data_dir, "scada_readings"))


def bronze_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines stamped with this run's load time (the bronze row shape)."""
    return add_audit_columns(scada_readings(spark, data_dir))


def station_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_parquet(spark, table_path(data_dir, "station_payloads"), STATION_PAYLOADS_SCHEMA)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_parquet(spark, table_path(data_dir, name))
