"""Reading rules given as data: names and SQL conditions, checked first and then applied in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.gate import assess_readings
from sluice.operators.rules import COPIES, expand_copies
from sluice.schemas import MEASURES, RAW_READINGS_SCHEMA, TYPED_READING_COLUMNS

DEFAULT_RULES = [
    ("missing_pressure", "pressure_bar is null or pressure_bar < 0"),
    ("high_level_on", "level_m > 2.0 and pump_status = 'ON'"),
    ("repeated_reading", "duplicate"),
]

_TYPES = {**{f.name: f.dataType for f in RAW_READINGS_SCHEMA}, **{m: T.DoubleType() for m in MEASURES},
          "timestamp": T.TimestampNTZType(), "raw_pump_status": T.StringType()}
JUDGED_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in TYPED_READING_COLUMNS]
                             + [T.StructField("duplicate", T.BooleanType())])


def checked_rules(spark: SparkSession, rules: DataFrame | Sequence[tuple[str, str]]) -> dict[str, str]:
    """Conditions by rule name, names in byte order.

    ``rules`` holds ``rule_name`` and ``condition``. A null or repeated name, and a condition that isn't a
    valid filter over a typed reading and ``duplicate``, raise a ``ValueError`` naming the rule. No
    reading is touched.
    """
    rows = rules.select("rule_name", "condition").collect() if isinstance(rules, DataFrame) else rules
    reading = spark.createDataFrame([], JUDGED_SCHEMA)
    checked: dict[str, str] = {}
    for name, condition in rows:
        if name is None:
            raise ValueError(f"rule None has no name; its condition is {condition!r}")
        if name in checked:
            raise ValueError(f"rule {name!r} is given more than once")
        if condition is None:
            raise ValueError(f"rule {name!r} has no condition")
        try:
            reading.filter(F.expr(condition)).schema  # a filter takes neither aggregates nor other types
        except PySparkException as error:
            raise ValueError(f"rule {name!r} is invalid: {error}") from error
        checked[name] = condition
    return dict(sorted(checked.items(), key=lambda rule: rule[0].encode()))


def judge_readings(raw: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Every landed line, typed, with the names of the rules it fails (conditions that are true).

    Exact copies of a line are judged together: at most one of them is no duplicate.
    """
    firsts = F.col("_is_first").cast("long")
    kinds = F.array(F.struct(F.lit(False).alias("duplicate"), firsts.alias("n")),
                    F.struct(F.lit(True).alias("duplicate"), (F.col(COPIES) - firsts).alias("n")))
    lines = (assess_readings(raw).select(*TYPED_READING_COLUMNS, F.explode(kinds).alias("_kind"))
             .select(*TYPED_READING_COLUMNS, "_kind.duplicate", "_kind.n").filter("n > 0"))
    failed = F.array_compact(F.array(*[F.when(F.expr(c), F.lit(name)) for name, c in rules.items()])
                             if rules else F.array().cast("array<string>"))
    return expand_copies(lines.withColumn("failed_rules", failed), "n").drop("n", "duplicate")


def failures_by_rule(rejects: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Failing lines per rule, zero included."""
    names = rejects.sparkSession.createDataFrame([(n,) for n in rules], "rule string")
    counts = (rejects.select(F.explode("failed_rules").alias("rule")).groupBy("rule")
              .agg(F.count(F.lit(1)).alias("n")))
    return names.join(counts, "rule", "left").select("rule", F.coalesce("n", F.lit(0)).alias("failed_rows"))
