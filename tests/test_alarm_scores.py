"""Scores of the pump-failure alarm, on readings and orders made up for the test."""

from datetime import datetime, timedelta

from sluice.operators.alarm_scores import alarm_threshold_scores

START = datetime(2026, 3, 1, 23, 0)


def test_matches_reach_across_days_and_include_both_ends(spark):
    readings = [("PS1", 0, 0.45), ("PS1", 24, 0.25), ("PS1", 60, 0.9), ("XX1", 0, 0.1), ("SR1", 0, float("nan"))]
    silver = spark.createDataFrame([(s, START + timedelta(hours=h), "ON", 3.0, rise) for s, h, rise in readings],
                                   "site_id string, timestamp timestamp_ntz, pump_status string, level_m double, "
                                   "level_change_m double")
    # The first order comes 24 hours after the first reading and with the second; "ps1" is another site.
    orders = spark.createDataFrame([(s, START + timedelta(hours=h), kind) for s, h, kind in
                                    [("PS1", 24, "PUMP_FAILURE"), ("PS1", 49, "PUMP_FAILURE"), ("ps1", 60, "PUMP_FAILURE"),
                                     ("PS1", 61, "INSPECTION")]], "site_id string, raised_at timestamp, work_type string")
    classes = spark.createDataFrame([("PS", "pumps"), ("SR", "tanks")], "asset_prefix string, asset_type string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in alarm_threshold_scores(silver, orders, classes, (0.2, 0.4)).collect()}
    assert found == {
        (0.2, "pumps"): (3, 2, 2, 1, 2 / 3, 0.5), (0.4, "pumps"): (2, 1, 2, 1, 0.5, 0.5),
        (0.2, "tanks"): (1, 0, 0, 0, 0.0, None), (0.4, "tanks"): (1, 0, 0, 0, 0.0, None),
        (0.2, None): (0, 0, 1, 0, None, 0.0), (0.4, None): (0, 0, 1, 0, None, 0.0)}
    assert alarm_threshold_scores(silver.limit(0), orders.limit(0), classes).isEmpty()
