"""Gold layer jobs: the star schema and the dashboard's risk tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import alarm_scores, approx, backtest, episodes, gold, risk
from sluice.plans.data import table
from sluice.plans.silver import silver_readings, stored_silver
from sluice.session import new_run_dir
from sluice.sources.files import stage


def _asset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "asset_classes")


def dim_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_site(silver_readings(spark, data_dir), _asset_classes(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_date(silver_readings(spark, data_dir))


def fact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fact_readings(silver_readings(spark, data_dir))


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a dimension row; facts and dimensions share one stored silver."""
    silver = stored_silver(spark, data_dir, "silver_for_orphans")
    return gold.fact_orphans(gold.fact_readings(silver),
                             gold.dim_site(silver, _asset_classes(spark, data_dir)),
                             gold.dim_date(silver), gold.dim_event(spark))


def build_gold(spark: SparkSession, silver: DataFrame, asset_classes: DataFrame,
               out_dir: str) -> DataFrame:
    """Write the three dimensions and the fact table, then check them from storage.

    Fails if any fact key is missing from its dimension or if the fact table's
    row count differs from silver's.  Returns one row per table with its
    stored row count.
    """
    tables = {
        "dim_site": gold.dim_site(silver, asset_classes),
        "dim_date": gold.dim_date(silver),
        "dim_event": gold.dim_event(spark),
        "fact_readings": gold.fact_readings(silver),
    }
    stored = {name: stage(spark, df, f"{out_dir}/{name}") for name, df in tables.items()}
    orphans = gold.fact_orphans(stored["fact_readings"], stored["dim_site"],
                                stored["dim_date"], stored["dim_event"])
    if not orphans.isEmpty():
        raise RuntimeError("gold integrity check failed: fact keys missing from dimensions")
    counts = None
    for name, df in stored.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    result = {r["table_name"]: r["rows"] for r in counts.collect()}
    silver_rows = silver.count()
    if result["fact_readings"] != silver_rows:
        raise RuntimeError(f"gold fact rows {result['fact_readings']} != silver rows {silver_rows}")
    return counts


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "gold")
    silver_path = new_run_dir(spark, "silver_for_gold")
    from sluice.plans.silver import write_silver
    from sluice.plans.data import bronze_readings
    silver = write_silver(spark, bronze_readings(spark, data_dir), silver_path)
    return build_gold(spark, silver, _asset_classes(spark, data_dir), out)


def hourly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.hourly_risk(silver_readings(spark, data_dir))


def site_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.site_risk(risk.hourly_risk(silver_readings(spark, data_dir)))


def top_risk_sites(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return risk.top_risk_sites(risk.site_risk(risk.hourly_risk(silver_readings(spark, data_dir))), k)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.daily_trend(risk.hourly_risk(silver_readings(spark, data_dir)))


def risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for the dashboard's cards and tables: network, asset types and sites, by day and overall."""
    return risk.risk_totals(risk.hourly_risk(silver_readings(spark, data_dir)), _asset_classes(spark, data_dir))


def site_freshness(spark: SparkSession, data_dir: str, as_of=None,
                   max_age_minutes: float = 30.0) -> DataFrame:
    return risk.site_freshness(silver_readings(spark, data_dir), as_of, max_age_minutes)


def rapid_rise_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    # Episodes consist of flagged readings alone: stored once, silver is computed once.
    rises = silver_readings(spark, data_dir).filter("rapid_rise_flag")
    return episodes.rapid_rise_episodes(stage(spark, rises, new_run_dir(spark, "rapid_rises")))


def failure_work_order_match(spark: SparkSession, data_dir: str,
                             window_hours: float = 24.0) -> DataFrame:
    return episodes.failure_work_order_match(silver_readings(spark, data_dir),
                                             table(spark, data_dir, "work_orders"), window_hours)


def alarm_threshold_scores(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = alarm_scores.THRESHOLDS,
                           window_hours: float = 24.0) -> DataFrame:
    """The pump-failure alarm against real pump-failure jobs, to choose each asset type's threshold by evidence."""
    silver = silver_readings(spark, data_dir).select("site_id", "timestamp", "pump_status", "level_m", "level_change_m")
    return alarm_scores.alarm_threshold_scores(stage(spark, silver, new_run_dir(spark, "alarm_scores")),
                                               table(spark, data_dir, "work_orders"), _asset_classes(spark, data_dir),
                                               thresholds, window_hours)


def injected_ramp_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    from sluice.plans.silver import clean_readings
    return backtest.inject_ramp(clean_readings(spark, data_dir))


def expected_reading_grid(spark: SparkSession, data_dir: str,
                          start: str = "2026-01-01 00:00:00", periods: int = 96,
                          step_minutes: int = 15) -> DataFrame:
    return backtest.expected_grid(silver_readings(spark, data_dir), start, periods, step_minutes)


def missing_readings(spark: SparkSession, data_dir: str, start: str = "2026-01-01 00:00:00",
                     periods: int = 96, step_minutes: int = 15) -> DataFrame:
    return backtest.missing_slots(silver_readings(spark, data_dir), start, periods, step_minutes)


def approx_daily_site_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_site_count(silver_readings(spark, data_dir))


def level_quantiles_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.level_quantiles_by_site(silver_readings(spark, data_dir))


def train_failure_classifier(spark: SparkSession, silver: DataFrame, work_orders: DataFrame,
                             out_dir: str, holdout_days: int = 30) -> DataFrame:
    """Split episodes at ``holdout_days`` before the last reading, train on the earlier
    ones with the labels known then, store the model and the held-out metrics, and
    return the scored held-out episodes."""
    from sluice.operators import classifier as clf

    last = silver.agg(F.max("timestamp")).first()[0]
    if last is None:
        raise ValueError("silver has no readings")
    # Episodes consist of rises alone: store those once so later passes do not recompute silver.
    rises = stage(spark, silver.filter("rapid_rise_flag"), f"{out_dir}/rises")
    cutoff = F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL {holdout_days} DAYS")
    # An episode that crosses the cutoff trains with its earlier readings only.
    history = clf.episode_features(rises.filter(F.col("timestamp") < cutoff))
    train_set = stage(spark, clf.label_episodes(history, work_orders, known_before=cutoff.cast("timestamp")),
                      f"{out_dir}/training_episodes")
    held_out = clf.label_episodes(
        clf.episode_features(rises).filter(F.col("episode_start") >= cutoff), work_orders)
    classes = train_set.agg(F.count_if(F.col("label") > 0).alias("p"),
                            F.count_if(F.col("label") <= 0).alias("n")).first()
    if classes["p"] and classes["n"]:
        model = clf.train(train_set)
        model.write().overwrite().save(f"{out_dir}/model")
        scored = clf.score(model, held_out)
    else:
        # One class only before the cutoff: no model can be fitted; score with the base rate.
        total = (classes["p"] or 0) + (classes["n"] or 0)
        rate = float(classes["p"] or 0) / total if total else 0.0
        scored = held_out.withColumn("failure_probability", F.lit(rate))
    stored = stage(spark, scored.select("site_id", "episode_start", "label", "failure_probability"),
                   f"{out_dir}/scores")
    auc = clf.area_under_roc(stored)
    counts = stored.agg(F.count(F.lit(1)).alias("scored")).first()["scored"]
    spark.createDataFrame([(auc, counts)], "held_out_auc double, scored_episodes bigint") \
         .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return stored.select("site_id", "episode_start", "failure_probability")


def pump_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_failure_classifier(spark, silver_readings(spark, data_dir),
                                    table(spark, data_dir, "work_orders"),
                                    new_run_dir(spark, "pump_failure_classifier"))
