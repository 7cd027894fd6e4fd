"""Hand-built lines covering the cleaners' and detectors' edge cases."""

import pytest
from pyspark.sql import functions as F
from sluice.operators.silver import build_silver
from tests.rows import raw_lines


@pytest.mark.parametrize("bucket", [60, 3600, 86_400])
def test_silver_features(spark, bucket):
    silver = build_silver(raw_lines(spark), bucket_seconds=bucket)
    got = {(r.site_id, r.line_no): (r.minutes_since_previous, r.level_change_m,
                                    r.level_rate_m_per_min, r.rapid_rise_flag,
                                    r.high_level_flag, r.possible_pump_failure_flag)
           for r in silver.collect()}
    assert got == {
        ("A", 1): (None, None, None, False, False, False),
        ("A", 2): (15.0, 0.4, 0.0267, False, False, False),
        ("A", 3): (15.0, 0.6, 0.04, True, True, True),
        ("A", 5): (15.0, -1.2, -0.08, False, False, False),
        ("A", 7): (240.0, 1.0, 0.0042, True, False, False),
        ("B", 13): (None, None, None, False, True, False),
        ("B", 14): (0.0, 0.5, None, True, True, False),
    }
    statuses = {r.line_no: r.pump_status for r in silver.collect()}
    assert statuses[3] == "ON"


def test_cleaning_is_idempotent(spark):
    from sluice.operators.cleaning import clean_readings
    from sluice.sources.readings import typed_readings

    once = clean_readings(typed_readings(raw_lines(spark)))
    twice = clean_readings(once.withColumn("raw_pump_status", F.col("pump_status")))
    assert sorted(once.collect()) == sorted(twice.collect())
