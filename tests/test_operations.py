"""Jobs over stored silver, CSV feeds and station links, on rows made up for the tests."""

from datetime import datetime

import pytest
from sluice.operators.gaps import site_gaps
from sluice.operators.station_links import link_stations
from sluice.plans.silver import silver_build

START = datetime(2026, 3, 1)


def _rows(df, columns):
    return sorted(map(str, df.select(columns).collect()))


def test_gap_median_is_exact_for_even_counts(spark):
    lengths = [("A", m) for m in (10, 20, 45, 45.5)] + [("B", 5)] + [("C", 1)] * 3 + [("C", 3), ("C", 3.5)]
    intervals = spark.createDataFrame([(s, START, START, round(m * 1e6)) for s, m in lengths],
                                      "site_id string, gap_start timestamp_ntz, gap_end timestamp_ntz, micros bigint")
    found = site_gaps(intervals, 3).collect()
    assert [(r.site_id, round(r.gap_minutes * 60, 6), round(r.usual_interval_minutes * 60, 6)) for r in found] \
        == [("C", 3.5, 1.0)]
    assert {r.site_id: round(r.usual_interval_minutes * 60, 6) for r in site_gaps(intervals, 1).collect()} \
        == {"A": 32.5, "C": 1.0}


def test_nearest_station_across_the_date_line_and_far_away(spark):
    stations = spark.createDataFrame([("east", 0.0, 179.9), ("twin b", 50.0, 0.0), ("twin a", 50.0, 0.0),
                                      ("nowhere", None, 5.0)],
                                     "station_id string, latitude double, longitude double")
    sites = spark.createDataFrame([("line", 0.0, -179.9, None), ("tie", 50.1, 0.0, "TWIN A"), ("far", -89.0, 10.0, ""),
                                   ("refers", 50.0, 0.0, "nowhere"), ("lost", float("nan"), 0.0, None)],
                                  "site_id string, latitude double, longitude double, station_reference string")
    found = {r.site_id: (r.station_id, r.link, r.distance_km and round(r.distance_km)) for r in
             link_stations(sites, stations).collect()}
    assert found == {"line": ("east", "nearest", 22), "tie": ("twin a", "nearest", 11),
                     "far": ("east", "nearest", 10117), "refers": ("nowhere", "reference", None),
                     "lost": (None, "none", None)}
