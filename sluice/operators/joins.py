"""A bucketed time-range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_range_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    left_start: Column, left_end: Column, right_time: Column,
                    bucket_seconds: int = 86_400, how: str = "inner") -> DataFrame:
    """Rows of ``left`` and ``right`` with equal keys and ``left_start <= right_time <= left_end``.

    Each left row is repeated once per time bucket its interval touches and the
    sides are equi-joined on (keys, bucket), so only rows of the same key in the
    same bucket are ever paired: a key with many rows does not produce all
    pairs of its rows.  ``right_time`` must be a TIMESTAMP; intervals should be
    short relative to the bucket (each spans ceil(length / bucket) + 1 buckets).
    """
    width = F.lit(bucket_seconds * 1_000_000)
    first = F.floor(F.unix_micros(left_start) / width).cast("bigint")
    last = F.floor(F.unix_micros(left_end) / width).cast("bigint")
    lb = left.withColumns({"_lo": left_start, "_hi": left_end}).withColumn(
        "_jb", F.explode(F.sequence(first, last)))
    rb = right.withColumns({"_rt": right_time,
                            "_jb": F.floor(F.unix_micros(right_time) / width).cast("bigint")})
    cond = [lb[k] == rb[k] for k in keys] + [lb["_jb"] == rb["_jb"],
                                             rb["_rt"] >= lb["_lo"], rb["_rt"] <= lb["_hi"]]
    return lb.join(rb, cond, how)
