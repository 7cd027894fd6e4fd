"""Pump-failure classifier: time split, probabilities in range, held-out quality."""

import glob
from datetime import datetime

from pyspark.sql import functions as F

from sluice.plans import gold
from sluice.session import new_run_dir
from sluice.plans.data import table
from sluice.plans.silver import silver_readings
from tests.conftest import data_dir


def _run(spark, folder):
    out = new_run_dir(spark, "test_classifier")
    silver = silver_readings(spark, data_dir(folder))
    scored = gold.train_failure_classifier(spark, silver, table(spark, data_dir(folder),
                                                                "work_orders"), out)
    return silver, scored, out


def test_scores_only_held_out_episodes(spark):
    silver, scored, out = _run(spark, "sf0.01")
    last = silver.agg(F.max("timestamp")).first()[0]
    rows = scored.collect()
    assert rows
    assert all(0.0 <= r.failure_probability <= 1.0 for r in rows)
    assert all((last - r.episode_start).days < 30 or
               (last - r.episode_start).total_seconds() <= 30 * 86400 for r in rows)
    assert glob.glob(f"{out}/model/*")


def test_training_sees_no_reading_after_the_cutoff(spark):
    # Made-up readings: one episode from before the cutoff, 30 January, to after it.
    times = [datetime(2026, 1, 29, 23, 45), datetime(2026, 1, 30, 0, 15), datetime(2026, 3, 1)]
    rows = [("A", t, p, 2.5, 0.5, t != times[2], True, "ON", 30.0, 0.1, True)
            for t, p in zip(times, [None, *times])]
    silver = spark.createDataFrame(
        rows, "site_id string, timestamp timestamp_ntz, previous_timestamp timestamp_ntz, level_m double, "
              "level_change_m double, rapid_rise_flag boolean, possible_pump_failure_flag boolean, "
              "pump_status string, flow_lps double, level_rate_m_per_min double, high_level_flag boolean")
    orders = spark.createDataFrame([], "site_id string, raised_at timestamp, work_type string")
    out = new_run_dir(spark, "test_classifier_cutoff")
    assert gold.train_failure_classifier(spark, silver, orders, out).count() == 0
    assert [r.readings for r in spark.read.parquet(f"{out}/training_episodes").collect()] == [1]


def test_held_out_auc(spark):
    _, scored, out = _run(spark, "sf0.1")
    labels = spark.read.parquet(f"{out}/scores").groupBy("label").count().collect()
    counts = {r.label: r["count"] for r in labels}
    metrics = spark.read.parquet(f"{out}/metrics").first()
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) >= 30:
        assert metrics.held_out_auc >= 0.75
