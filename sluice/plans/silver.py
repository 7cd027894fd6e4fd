"""Silver layer jobs and the reports read from silver.

``write_silver`` replaces the stored silver layer and checks the write by
reading it back: every column is there, and the rows of each site form one
unbroken chain, so a row that was lost or stored twice would be noticed.
The check reads the stored copy; it does not recompute silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import alerts, gaps, reports, shifts
from sluice.operators.guards import require_columns, require_rows
from sluice.operators.history import silver_history
from sluice.operators.silver import build_silver, usable_readings
from sluice.plans.data import bronze_readings, scada_readings
from sluice.schemas import SILVER_COLUMNS, SILVER_REQUIRED
from sluice.session import new_run_dir
from sluice.sources.files import read_layer, stage, verify_write, write_layer

SILVER_HISTORY_COLUMNS = [c for c in SILVER_COLUMNS
                          if c not in ("source_system", "source_file", "line_no", "landed_at",
                                       "ingested_at", "silver_processed_at")]


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed from the landed lines (lazy; nothing is written)."""
    return build_silver(bronze_readings(spark, data_dir))


def sites_with_broken_chains(silver: DataFrame) -> DataFrame:
    """Sites of which rows are missing or repeated.

    Each reading but a site's last is the previous reading of exactly one other. So the hashes of all
    reading times, less those of all previous ones, leave the hash of the last. That takes one sum for each
    site; no two rows have to be brought together. A site without its latest rows looks whole.
    """
    def hashed(time: str):
        return F.xxhash64(time).cast("decimal(20,0)")

    sites = silver.groupBy("site_id").agg(
        (F.sum(hashed("timestamp")) - F.coalesce(F.sum(F.when(F.col("previous_timestamp").isNotNull(),
                                                              hashed("previous_timestamp"))), F.lit(0))).alias("left_over"),
        F.max("timestamp").alias("last"))
    return sites.filter(F.col("left_over") != hashed("last")).select("site_id")


def write_silver(spark: SparkSession, bronze: DataFrame, path: str,
                 partition_by: list[str] | None = None) -> DataFrame:
    """Build silver from bronze, replace the layer at ``path``, read it back and check it.

    Fails on empty bronze input and on missing required columns (sorted names).
    """
    require_columns(bronze, SILVER_REQUIRED, "bronze readings")
    require_rows(bronze, "bronze readings")
    silver = build_silver(bronze)
    write_layer(silver, path, partition_by=partition_by)
    missing = set(SILVER_COLUMNS) - set(read_layer(spark, path).columns)
    stored = read_layer(spark, path, schema=silver.schema)
    broken = sites_with_broken_chains(stored).take(5)
    if broken or missing:
        raise RuntimeError(f"silver write check failed: rows lost or repeated at sites {[r[0] for r in broken]}, "
                           f"columns not stored: {sorted(missing)}")
    return stored.select(SILVER_COLUMNS)


def stored_silver(spark: SparkSession, data_dir: str, job: str = "silver_build",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Run the silver job into a fresh layer folder and return the stored table."""
    return write_silver(spark, bronze_readings(spark, data_dir), new_run_dir(spark, job),
                        partition_by)


# ---- named queries over a data folder -------------------------------------------------

def silver_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Silver layer: cleaned readings with previous-reading features and flags, as stored.

    ``out`` is a layer to replace; by default each run has a fresh folder.
    """
    return write_silver(spark, bronze_readings(spark, data_dir), out or new_run_dir(spark, "silver_build"))


def silver_write_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the silver layer, read back from storage."""
    path = new_run_dir(spark, "silver_write_check")
    write_silver(spark, bronze_readings(spark, data_dir), path)
    return verify_write(spark, path)


def rapid_rise_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rapid_rise_events(silver_readings(spark, data_dir))


def rapid_rise_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rapid_rise_by_site(silver_readings(spark, data_dir))


def pump_failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pump_failure_events(silver_readings(spark, data_dir))


def pump_failure_events_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations view of possible failures, read from the stored silver layer."""
    stored = stored_silver(spark, data_dir, "silver_for_report")
    return reports.pump_failure_events(stored, compact=True)


def pump_failures_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pump_failures_by_site(silver_readings(spark, data_dir))


def silver_validation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals over silver as read back from storage."""
    stored = stored_silver(spark, data_dir, "silver_for_totals")
    return reports.validation_totals(stored)


def silver_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return reports.preview(silver_readings(spark, data_dir), n,
                           columns=["site_id", "timestamp", "level_m", "pump_status",
                                    "level_change_m", "rapid_rise_flag"])


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = scada_readings(spark, data_dir)
    silver = silver_readings(spark, data_dir)
    return reports.row_reconciliation(bronze, silver, ["bronze_rows", "silver_rows", "removed_rows"])


def rise_threshold_sweep(spark: SparkSession, data_dir: str,
                         thresholds: tuple[float, ...] = (0.2, 0.3, 0.4, 0.5, 0.6)) -> DataFrame:
    return reports.rise_threshold_sweep(silver_readings(spark, data_dir), thresholds)


def site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.site_daily_summary(silver_readings(spark, data_dir))


def site_history(spark: SparkSession, data_dir: str, site_id: str | None = None,
                 layer: str | None = None) -> DataFrame:
    """One site's silver history in time order, read from a site-partitioned silver layer.

    The filter on the partition column prunes the scan to that site's folder.
    With no ``site_id`` the site with the most silver rows is shown.  ``layer`` is an existing
    site-partitioned silver layer; by default one is written first.
    """
    from sluice.sources.layers import read_site, write_by_site

    silver = build_silver(bronze_readings(spark, data_dir))
    path = layer or new_run_dir(spark, "silver_by_site")
    if layer is None:
        write_by_site(silver, path)
    if site_id is None:
        top = (read_layer(spark, path).groupBy("site_id").count()
               .orderBy(F.desc("count"), "site_id").first())
        site_id = top["site_id"] if top else ""
    return (read_site(spark, path, silver.schema, site_id)
            .select(SILVER_HISTORY_COLUMNS).orderBy("timestamp"))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver cleaning alone: usable readings, the first line per (site, time)."""
    from sluice.operators.cleaning import clean_readings as clean
    from sluice.sources.readings import typed_readings
    return clean(typed_readings(scada_readings(spark, data_dir)))


EXPORT_COLUMNS = ["site_id", "timestamp", "level_m", "flow_lps", "pressure_bar", "pump_status",
                  "source_system"]


def export_readings_csv(spark: SparkSession, silver: DataFrame, path: str) -> DataFrame:
    """Replace the CSV export folder with silver's reading columns; return it read back
    and typed as landed lines are, which reproduces silver's values exactly."""
    from sluice.functions.parsing import parse_measure, parse_timestamp
    from sluice.sources.files import read_csv_text, write_csv

    write_csv(silver.select(EXPORT_COLUMNS), path)
    text = read_csv_text(spark, path, EXPORT_COLUMNS)
    return text.select("site_id", parse_timestamp("timestamp").alias("timestamp"),
                       *[parse_measure(c).alias(c) for c in ("level_m", "flow_lps", "pressure_bar")],
                       "pump_status", "source_system")


def readings_csv_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return export_readings_csv(spark, silver_readings(spark, data_dir),
                               out or new_run_dir(spark, "readings_csv"))


def site_interval_profile(spark: SparkSession, data_dir: str, gap_minutes: float = 60.0) -> DataFrame:
    """How regularly each site reports: typical and worst intervals between clean readings."""
    return reports.site_interval_profile(silver_readings(spark, data_dir), gap_minutes)


def site_gap_report(spark: SparkSession, data_dir: str, multiple: float = 3) -> DataFrame:
    """Telemetry outages: gaps longer than ``multiple`` times the site's usual interval."""
    intervals = gaps.reading_intervals(silver_readings(spark, data_dir))
    return gaps.site_gaps(stage(spark, intervals, new_run_dir(spark, "reading_intervals")), multiple)


def rise_rate_alerts(spark: SparkSession, data_dir: str, max_rise: float = 0.4,
                     period_minutes: float = 15.0) -> DataFrame:
    """Level rises faster than ``max_rise`` per period, whatever the site's reading interval."""
    return alerts.rise_rate_alerts(clean_readings(spark, data_dir), max_rise, period_minutes)


def correction_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that appear or vanish once later corrections of readings are applied."""
    return alerts.correction_alert_changes(usable_readings(bronze_readings(spark, data_dir)))


def lasting_level_shifts(spark: SparkSession, data_dir: str, allowance: float = 0.2,
                         threshold: float = 1.0) -> DataFrame:
    """Times when a site's level stays raised, slow rises included."""
    return shifts.lasting_level_shifts(spark, clean_readings(spark, data_dir), new_run_dir(spark, "level_shifts"),
                                       allowance, threshold)


def silver_known_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every version that a silver row has had; ``silver_known_at`` picks the state of any moment from it."""
    from sluice.sources.readings import typed_readings
    return silver_history(spark, typed_readings(scada_readings(spark, data_dir)),
                          out or new_run_dir(spark, "silver_history"))
