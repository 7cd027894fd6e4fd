"""Station quality gate, clean station table and the current-station snapshot.

The station gate works on uncleaned items in fetch order (fetched_at, then
payload_id, then position) with five named rules; ``duplicate_station`` is
judged over all items, so a station passes at most once, at its first
appearance.  The clean table keeps the first item per station reference.  The
snapshot keeps every station's newest values, merged batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.cleaning import keep_first
from sluice.operators.guards import require_columns
from sluice.operators.rules import (count_by_rule, failed, failed_rule_names, is_first,
                                    with_first_occurrence)
from sluice.schemas import STATION_COLUMNS, STATION_REQUIRED

FETCH_ORDER = ["fetched_at", "payload_id", "position"]
STATION_RULES = ["missing_station_id", "missing_station_name", "invalid_latitude",
                 "invalid_longitude", "duplicate_station"]
GATE_COLUMNS = ["payload_id", "position"] + STATION_COLUMNS
SNAPSHOT_COLUMNS = STATION_COLUMNS + ["first_seen_at", "last_seen_at", "snapshots"]


def station_row_rules() -> dict[str, Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        "missing_station_id": F.col("station_id").isNull(),
        "missing_station_name": F.col("station_name").isNull(),
        "invalid_latitude": lat.isNull() | F.isnan(lat) | ~lat.between(-90, 90),
        "invalid_longitude": lon.isNull() | F.isnan(lon) | ~lon.between(-180, 180),
    }


def assess_items(items: DataFrame) -> DataFrame:
    """Items with their row-rule failures and whether each is its station's first."""
    require_columns(items, STATION_REQUIRED, "station items")
    marked = with_first_occurrence(items, ["station_id"], FETCH_ORDER)
    rules = station_row_rules()
    return marked.withColumns({
        "_is_first": is_first(FETCH_ORDER),
        "failed_rules": F.concat(
            failed_rule_names(rules),
            F.when(is_first(FETCH_ORDER), F.array().cast("array<string>"))
             .otherwise(F.array(F.lit("duplicate_station")))),
    })


def gate_passed(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.size("failed_rules") == 0).select(GATE_COLUMNS)


def gate_rejects(assessed: DataFrame) -> DataFrame:
    return (assessed.filter(F.size("failed_rules") > 0)
                    .select("payload_id", "position", "station_id", "station_name",
                            "latitude", "longitude", "failed_rules"))


def gate_rule_counts(assessed: DataFrame) -> DataFrame:
    rules = station_row_rules()
    contributions = {n: F.when(failed(c), 1).otherwise(0) for n, c in rules.items()}
    contributions["duplicate_station"] = F.when(F.col("_is_first"), 0).otherwise(1)
    return count_by_rule(assessed, contributions)


def gate_summary(assessed: DataFrame) -> DataFrame:
    return (assessed.agg(F.count(F.lit(1)).alias("input_rows"),
                         F.count_if(F.size("failed_rules") == 0).alias("passed_rows"))
                    .withColumn("removed_rows", F.col("input_rows") - F.col("passed_rows")))


def clean_stations(items: DataFrame) -> DataFrame:
    """One row per station reference (all null references count as one): the first item."""
    return keep_first(items, ["station_id"], FETCH_ORDER).select(STATION_COLUMNS)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where each column is null (NaN counted as missing), every column present."""
    from pyspark.sql import types as T

    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = []
    for i, c in enumerate(columns):
        missing = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return df.agg(*aggs).selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, nulls)")


def snapshot_of(items: DataFrame) -> DataFrame:
    """Per station in ``items``: newest item's fields, first/last seen, distinct payloads.

    Carries ``_newest`` (the newest item's fetch-order key) so snapshots of
    different batches can be merged.
    """
    newest_key = F.struct(*[F.col(c) for c in FETCH_ORDER])
    fields = F.struct(*[F.col(c) for c in STATION_COLUMNS if c != "station_id"])
    return (items.filter(F.col("station_id").isNotNull())
                 .groupBy("station_id")
                 .agg(F.max_by(fields, newest_key).alias("_fields"),
                      F.max(newest_key).alias("_newest"),
                      F.min("fetched_at").alias("first_seen_at"),
                      F.max("fetched_at").alias("last_seen_at"),
                      F.count_distinct("payload_id").alias("snapshots")))


def merge_snapshots(current: DataFrame, update: DataFrame) -> DataFrame:
    """Merge two snapshot tables by station: newest fields win, seen times widen,
    payload counts add (each payload is applied in exactly one batch)."""
    both = current.unionByName(update)
    return (both.groupBy("station_id")
                .agg(F.max_by("_fields", "_newest").alias("_fields"),
                     F.max("_newest").alias("_newest"),
                     F.min("first_seen_at").alias("first_seen_at"),
                     F.max("last_seen_at").alias("last_seen_at"),
                     F.sum("snapshots").cast("bigint").alias("snapshots")))


def snapshot_table(snapshot: DataFrame) -> DataFrame:
    """The published columns of a snapshot table."""
    return snapshot.select("station_id", "_fields.*", "first_seen_at", "last_seen_at",
                           "snapshots").select(SNAPSHOT_COLUMNS)


def catchment_summary(stations: DataFrame) -> DataFrame:
    """Per catchment (null is one group): stations, rivers, mean and latest reading."""
    reading = F.when(~F.isnan("latest_reading"), F.col("latest_reading"))
    return (stations.groupBy("catchment_name")
                    .agg(F.count(F.lit(1)).alias("stations"),
                         F.count_distinct("river_name").alias("rivers"),
                         F.avg(reading).alias("avg_latest_reading"),
                         F.max("latest_reading_time").alias("last_reading_at")))
