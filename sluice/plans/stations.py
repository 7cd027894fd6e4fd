"""Station jobs: landed API responses -> items, gate, clean table and live snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import station_links as links
from sluice.operators import stations as ops
from sluice.operators.inventory import field_inventory
from sluice.plans.data import station_payloads, table
from sluice.plans.silver import clean_readings
from sluice.schemas import STATION_COLUMNS
from sluice.session import new_run_dir
from sluice.sources import stations as src
from sluice.sources.files import stage, write_layer
from sluice.sources.layers import apply_batch, committed_state

log = logging.getLogger(__name__)


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.station_items(station_payloads(spark, data_dir))


def station_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _items(spark, data_dir)


def station_payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.payload_errors(station_payloads(spark, data_dir))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field the station API has sent, so that new, changed and vanished ones are noticed."""
    return field_inventory(spark, station_payloads(spark, data_dir), new_run_dir(spark, "payload_fields"))


def ingest_stations(spark: SparkSession, payloads: DataFrame, out_dir: str) -> DataFrame:
    """Station ingest job: items -> one row per station reference, written as Parquet.

    Fails when no payload yields an item.  Writes the payloads that yield
    nothing and the per-column null counts next to the station table, and
    returns the stored station table.
    """
    items = src.station_items(payloads)
    if items.isEmpty():
        raise ValueError("no station payload yielded any item")
    write_layer(src.payload_errors(payloads), f"{out_dir}/payload_errors")
    stored = stage(spark, ops.clean_stations(items), f"{out_dir}/stations")
    write_layer(ops.null_counts(stored, STATION_COLUMNS), f"{out_dir}/null_counts")
    log.info("station table %s holds %d stations", out_dir, stored.count())
    return stored


def station_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_stations(spark, station_payloads(spark, data_dir),
                           new_run_dir(spark, "station_ingest"))


def station_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.null_counts(ops.clean_stations(_items(spark, data_dir)), STATION_COLUMNS)


def run_station_gate(spark: SparkSession, items: DataFrame, out_dir: str) -> DataFrame:
    """Gate job: write passed items and quarantine rejects with their rule names."""
    assessed = ops.assess_items(items)
    write_layer(ops.gate_rejects(assessed), f"{out_dir}/quarantine")
    return stage(spark, ops.gate_passed(assessed), f"{out_dir}/passed")


def station_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_station_gate(spark, _items(spark, data_dir), new_run_dir(spark, "station_gate"))


def station_gate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gate_rejects(ops.assess_items(_items(spark, data_dir)))


def station_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gate_rule_counts(ops.assess_items(_items(spark, data_dir)))


def station_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gate_summary(ops.assess_items(_items(spark, data_dir)))


def merge_station_batch(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """New station snapshot state from the current state and a batch of responses."""
    update = ops.snapshot_of(src.station_items(rows))
    return update if state is None else ops.merge_snapshots(state, update)


def upsert_snapshots(spark: SparkSession, payloads: DataFrame, root: str,
                     cutoffs: list, stop_in_run: int | None = None) -> DataFrame:
    """Merge payloads into the stored station snapshot, one batch per fetch cutoff.

    Payloads are applied in fetch order, each exactly once (a ledger records
    them); ``stop_in_run`` simulates a stop before a batch commits.
    """
    for k, cutoff in enumerate(cutoffs):
        visible = payloads.filter(F.col("fetched_at") <= F.lit(cutoff)) if cutoff is not None else payloads
        if stop_in_run == k:
            apply_batch(spark, root, visible, "payload_id", "fetched_at", merge_station_batch,
                        mode="replace", stop_before_commit=True)
        apply_batch(spark, root, visible, "payload_id", "fetched_at", merge_station_batch, mode="replace")
    state = committed_state(spark, root)
    return ops.snapshot_table(state)


def _snapshot(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    payloads = station_payloads(spark, data_dir)
    qs = [float(i) / runs for i in range(1, runs)]
    bounds = payloads.agg(F.percentile_approx(F.unix_micros("fetched_at"), qs, 1000)).first()[0]
    cutoffs = [F.timestamp_micros(F.lit(int(b))) for b in (bounds or [])] + [None]
    return upsert_snapshots(spark, payloads, new_run_dir(spark, "station_snapshot"), cutoffs,
                            stop_in_run=1 if runs > 1 else None)


def station_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot(spark, data_dir)


def catchment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.catchment_summary(_snapshot(spark, data_dir))


def station_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's descriptions with the time each was valid."""
    return links.station_dimension_history(_items(spark, data_dir))


def station_site_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered site with the station that it refers to, or else the nearest one."""
    return links.link_stations(table(spark, data_dir, "site_register"), ops.snapshot_of(_items(spark, data_dir))
                               .select("station_id", "_fields.latitude", "_fields.longitude"))


def station_site_levels(spark: SparkSession, data_dir: str, max_age_minutes: float = 60.0) -> DataFrame:
    """Reported station levels beside the linked site's own reading at that time."""
    return links.station_site_levels(station_site_link(spark, data_dir), _items(spark, data_dir),
                                     clean_readings(spark, data_dir), max_age_minutes)
