"""Per-site reporting intervals against an exact computation."""

import math

from sluice.operators.reports import site_interval_profile
from sluice.plans.silver import silver_readings
from tests.conftest import data_dir


def test_interval_profile(spark):
    silver = silver_readings(spark, data_dir("sf0.001"))
    gaps = {}
    for r in silver.select("site_id", "minutes_since_previous").collect():
        gaps.setdefault(r.site_id, []).append(r.minutes_since_previous)
    for r in site_interval_profile(silver).collect():
        values = sorted(v for v in gaps[r.site_id] if v is not None)
        assert r.readings == len(gaps[r.site_id])
        assert r.long_gaps == sum(v > 60 for v in values)
        if values:
            assert r.longest_gap_minutes == values[-1]
            assert r.median_interval_minutes == values[math.ceil(0.5 * len(values)) - 1]
        else:
            assert r.median_interval_minutes is None
