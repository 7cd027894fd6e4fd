"""Pump-failure classifier over rapid-rise episodes.

Each episode is described only by its own readings (so nothing after its end
is used), labelled by whether a pump-failure work order for exactly the same
site was raised within 24 hours of its start, and split by time: episodes
starting before the cutoff train a logistic regression (Spark ML, distributed
over the episode table), episodes from the cutoff on are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.keys import epoch_seconds
from sluice.operators.episodes import rapid_rise_episodes
from sluice.operators.joins import time_range_join

def feature_aggregates() -> dict:
    """Extra per-episode aggregates used as features, by output column."""
    return {
        "failure_rows": F.count_if(F.col("possible_pump_failure_flag")),
        "high_rows": F.count_if(F.col("high_level_flag")),
        "on_rows": F.count_if(F.col("pump_status") == "ON"),
        "max_change_m": F.max("level_change_m"),
        "mean_level_m": F.avg("level_m"),
        "max_rate": F.max("level_rate_m_per_min"),
        "mean_flow": F.avg("flow_lps"),
    }

FEATURES = ["readings", "total_rise_m", "peak_level_m", "any_failure", "failure_rows",
            "high_rows", "on_share", "max_change_m", "mean_level_m", "max_rate", "mean_flow",
            "duration_minutes", "start_hour"]


def _finite(c: str):
    """The column as double, with null, NaN and infinities replaced by 0."""
    bad = F.col(c).isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.when(bad, F.lit(0.0)).otherwise(F.col(c).cast("double"))


def episode_features(silver: DataFrame) -> DataFrame:
    """Episodes with numeric features computed from their own readings only."""
    eps = rapid_rise_episodes(silver, extra=feature_aggregates())
    out = eps.withColumns({
        "any_failure": F.col("any_pump_failure").cast("double"),
        "on_share": F.col("on_rows") / F.col("readings"),
        "duration_minutes": (epoch_seconds("episode_end") - epoch_seconds("episode_start")) / 60.0,
        "start_hour": F.hour("episode_start").cast("double"),
    })
    return out.withColumns({c: _finite(c) for c in FEATURES})


def label_episodes(episodes: DataFrame, work_orders: DataFrame, known_before=None,
                   horizon_hours: int = 24) -> DataFrame:
    """``label`` 1 when a pump-failure order for the same site is raised within
    ``horizon_hours`` of the episode start (orders raised before ``known_before`` only)."""
    orders = work_orders.filter(F.col("work_type") == "PUMP_FAILURE").select(
        F.col("site_id").alias("_order_site"), F.col("raised_at").alias("_raised"))
    if known_before is not None:
        orders = orders.filter(F.col("_raised") < known_before)
    start = F.col("episode_start").cast("timestamp")
    keyed = episodes.withColumn("_order_site", F.col("site_id"))
    matched = time_range_join(keyed, orders, ["_order_site"], start,
                              start + F.expr(f"INTERVAL {horizon_hours} HOURS"),
                              F.col("_raised"), how="left")
    hits = (matched.groupBy(keyed["site_id"], keyed["episode_start"])
                   .agg(F.count("_raised").alias("_hits")))
    return (episodes.join(hits, ["site_id", "episode_start"], "left")
                    .withColumn("label", (F.coalesce("_hits", F.lit(0)) > 0).cast("double"))
                    .drop("_hits"))


def train(train_set: DataFrame) -> PipelineModel:
    """Standardised features -> logistic regression, classes weighted to balance."""
    rate = train_set.agg(F.avg("label")).first()[0] or 0.0
    pos_w = 0.5 / rate if rate > 0 else 1.0
    neg_w = 0.5 / (1.0 - rate) if rate < 1 else 1.0
    weighted = train_set.withColumn(
        "weight", F.when(F.col("label") > 0, pos_w).otherwise(neg_w))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           regParam=0.01, maxIter=100),
    ])
    return pipeline.fit(weighted)


def score(model: PipelineModel, episodes: DataFrame) -> DataFrame:
    return model.transform(episodes).withColumn(
        "failure_probability", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float | None:
    """Held-out area under the ROC curve, or None when a class is missing."""
    counts = scored.agg(F.count_if(F.col("label") > 0).alias("p"),
                        F.count_if(F.col("label") <= 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability",
                                              labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored)
