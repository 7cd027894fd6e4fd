"""How often the readings are sorted and shuffled, which decides what a job costs on large tables."""

import pytest

from pyspark.sql import functions as F
from sluice.operators.cleaning import clean_readings
from sluice.operators.features import add_reading_features
from sluice.operators.silver import usable_readings
from sluice.schemas import INPUT_ORDER
from sluice.sources.readings import typed_readings
from tests.rows import raw_lines


def test_cleaning_sorts_only_behind_the_shuffle(spark, capsys):
    clean_readings(typed_readings(raw_lines(spark))).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "WindowGroupLimit" not in plan


def test_readings_that_lie_by_site_and_day_stay_where_they_are(spark, capsys):
    lines = usable_readings(raw_lines(spark)).withColumn("day", F.to_date("timestamp")).repartition("site_id", "day")
    add_reading_features(lines, dedup_order=INPUT_ORDER, bucket="day").explain()
    whole = capsys.readouterr().out.split("SortMergeJoin")[1].split("Exchange hashpartitioning(site_id")
    assert "REPARTITION_BY_COL" in whole[1]
