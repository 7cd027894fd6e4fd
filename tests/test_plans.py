"""Physical plan checks: pruning, pushdown, shuffles and no Python on the core path."""

import hashlib

from sluice.operators.silver import build_silver
from sluice.plans import silver
from sluice.plans.data import bronze_readings
from sluice.session import new_run_dir
from sluice.sources.layers import read_site, write_by_site
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_in_the_jvm_with_one_full_shuffle(spark):
    plan = _plan(silver.silver_readings(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Whole readings are shuffled once, by site and time bucket; the other exchanges carry one
    # aggregated row for each of those.
    windows = [line for line in plan.splitlines() if " Exchange hashpartitioning" in line]
    aggregated = plan.count("partial_min_by(")
    assert "_bucket" in plan and len(windows) - aggregated <= 2


def test_one_site_reads_one_folder(spark):
    stored_path = new_run_dir(spark, "test_site_layout")
    rows = build_silver(bronze_readings(spark, data_dir("sf0.001")))
    write_by_site(rows, stored_path)
    site = rows.select("site_id").first()[0]
    one = read_site(spark, stored_path, rows.schema, site)
    scan = [line for line in _plan(one).splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(site_partition" in scan
    assert "(site_partition#" in scan and hashlib.md5(site.encode()).hexdigest()[:8] in scan
    assert one.count() == rows.filter(rows.site_id == site).count()


def test_time_window_match_is_bucketed(spark):
    from sluice.plans import gold

    plan = _plan(gold.failure_work_order_match(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    join_lines = [line for line in plan.splitlines() if "Join" in line and "_jb" in line]
    assert join_lines, "the range match is an equi-join on the time bucket"


def test_fact_table_needs_no_join(spark):
    from sluice.operators.gold import fact_readings
    from sluice.operators.silver import build_silver

    silver = build_silver(bronze_readings(spark, data_dir("sf0.001")))
    silver_plan = _plan(silver)
    fact_plan = _plan(fact_readings(silver))
    assert fact_plan.count("Join") == silver_plan.count("Join")
    assert fact_plan.count("Exchange") == silver_plan.count("Exchange")
