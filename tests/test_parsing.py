"""Text parsing: accepted forms parse, everything else is null."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from sluice.functions.parsing import normalise_status, parse_integer, parse_measure, parse_timestamp


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps(spark):
    got = _one(spark, parse_timestamp, [
        "2026-01-01 00:00:00", "2026-01-01T10:15:30", "2026-01-01 00:00:00.123456",
        "2026-01-01 00:00:00.1234567", "2026-13-01 00:00:00", "2026-02-30 10:00:00",
        "31/01/2026 10:15", "bad", "", " 2026-01-01 00:00:00", None])
    assert got[:3] == [datetime(2026, 1, 1), datetime(2026, 1, 1, 10, 15, 30),
                       datetime(2026, 1, 1, 0, 0, 0, 123456)]
    assert got[3:] == [None] * 8


def test_measures(spark):
    got = _one(spark, parse_measure, ["1.5", "-1", "+2", ".5", "5.", "1e9", "2.5E-3", "inf",
                                      "Infinity", "-INF", "NaN", "1,45", "n/a", "#VALUE!",
                                      "", " 1.2", None])
    assert got[:7] == [1.5, -1.0, 2.0, 0.5, 5.0, 1e9, 2.5e-3]
    assert got[7] == math.inf and got[8] == math.inf and got[9] == -math.inf
    assert got[10:] == [None] * 7


def test_status_and_integers(spark):
    assert _one(spark, normalise_status, [" on ", "Off", "AUTO ", "\ton", None]) == \
        ["ON", "OFF", "AUTO", "\tON", None]
    assert _one(spark, parse_integer, ["7", "-3", "+4", "1.5", "q", "", "99999999999"]) == \
        [7, -3, 4, None, None, None, None]
