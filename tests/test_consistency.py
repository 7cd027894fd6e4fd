"""Cross-checks between reports that must agree with each other."""

from pyspark.sql import functions as F

from sluice.operators import bronze, reports
from sluice.plans.data import scada_readings
from sluice.plans.silver import silver_readings
from tests.conftest import data_dir


def test_sweep_at_default_threshold_equals_flags(spark):
    silver = silver_readings(spark, data_dir("sf0.001"))
    at_default = reports.rise_threshold_sweep(silver).filter(F.col("threshold_m") == 0.4).first()
    totals = reports.validation_totals(silver).first()
    assert at_default.rises == totals.rapid_rise_events
    assert at_default.failures == totals.possible_pump_failure_events


def test_level_only_screen_includes_status_screen(spark):
    raw = scada_readings(spark, data_dir("sf0.001"))
    with_status = bronze.high_level_lines(raw).count()
    level_only = bronze.high_level_lines(raw, status=None)
    assert level_only.count() >= with_status
    assert level_only.filter(~(F.col("level_m") > 2.0)).count() == 0


def test_totals_are_zero_not_null_on_empty_input(spark):
    empty = silver_readings(spark, data_dir("sf0.001")).limit(0)
    row = reports.validation_totals(empty).first()
    assert (row.total_rows, row.rapid_rise_events, row.possible_pump_failure_events,
            row.site_count) == (0, 0, 0, 0)
