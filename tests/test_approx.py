"""Approximate statistics stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from sluice.operators.approx import approx_daily_site_count, level_quantiles_by_site
from sluice.plans.silver import silver_readings
from tests.conftest import data_dir


def test_daily_site_count_within_tolerance(spark):
    silver = silver_readings(spark, data_dir("sf0.01"))
    exact = silver.groupBy(F.to_date("timestamp").alias("reading_date")).agg(
        F.countDistinct("site_id").alias("exact"))
    rows = approx_daily_site_count(silver).join(exact, "reading_date").collect()
    assert rows
    for r in rows:
        if r.exact < 10:
            assert r.approx_sites == r.exact
        else:
            assert abs(r.approx_sites - r.exact) <= 0.1 * r.exact


def test_few_sites_are_counted_exactly_and_many_closely(spark):
    # Sites and days are made up: n sites on the n-th day, and very many on the last.
    sites = spark.range(1, 40).select(F.expr("explode(sequence(1L, if(id = 39, 60000L, id)))").alias("site"), "id")
    silver = sites.select(F.col("site").cast("string").alias("site_id"),
                          F.expr("timestamp_ntz'2026-01-01' + make_dt_interval(int(id))").alias("timestamp"))
    counts = [r.approx_sites for r in approx_daily_site_count(silver.union(silver)).orderBy("reading_date").collect()]
    assert counts[:-1] == list(range(1, 39)) and abs(counts[-1] - 60000) < 6000


def test_level_quantiles_are_valid_order_statistics(spark):
    silver = silver_readings(spark, data_dir("sf0.001"))
    levels = {}
    for r in silver.select("site_id", "level_m").collect():
        if math.isfinite(r.level_m):
            levels.setdefault(r.site_id, []).append(r.level_m)
    for r in level_quantiles_by_site(silver).collect():
        values = sorted(levels[r.site_id])
        n = len(values)
        assert r.readings == n
        assert r.p50_level_m <= r.p95_level_m <= r.p99_level_m
        for q, v in ((0.5, r.p50_level_m), (0.95, r.p95_level_m), (0.99, r.p99_level_m)):
            if n < 100:
                assert v == values[math.ceil(q * n) - 1]
            else:
                assert sum(x < v for x in values) / n - 0.01 <= q <= sum(x <= v for x in values) / n + 0.01
