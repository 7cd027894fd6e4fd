"""Key and time expressions shared by the gold layer and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: Column | str) -> Column:
    """Stable 60-bit key: the first 15 hex digits of the MD5 of the UTF-8 text.

    Deterministic across runs and engines, so fact and dimension tables built
    in separate jobs join without a lookup table.
    """
    return F.conv(F.substring(F.md5(_col(c)), 1, 15), 16, 10).cast("bigint")


def asset_prefix(c: Column | str) -> Column:
    """Leading run of ASCII letters of a site code, empty when there is none."""
    return F.regexp_extract(_col(c), r"^[A-Za-z]*", 0)


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds (fractions cut off) of a timestamp or zone-less timestamp.

    Zone-less values are read as UTC, which the jobs pin as the session zone.
    """
    return F.unix_timestamp(_col(c).cast("timestamp"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds from ``start`` to ``end``, divided by 60."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def date_key(c: Column | str) -> Column:
    """year * 10000 + month * 100 + day of a date or timestamp."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def hour_start(c: Column | str) -> Column:
    """Zone-less timestamp cut down to the hour, kept zone-less."""
    return F.date_trunc("hour", _col(c)).cast("timestamp_ntz")
