"""Previous-reading features and the rise / high-level / pump-failure flags.

``with_previous`` is the one window of the silver layer: per site in time
order, the preceding reading's time and level.  A plain
``Window.partitionBy(site)`` sorts a site's whole history in one task, and one
high-rate logger can hold a large share of all rows.  Instead the window is
partitioned by site *and* a fixed time bucket, so each task holds at most one
bucket of one site.  The first row of each bucket takes its predecessor from a
small carry table: the last reading of the nearest earlier non-empty bucket of
the same site.  The carry table has one row per (site, bucket), so its per-site
size is bounded by time span / bucket width, independent of reading rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.keys import minutes_between

DAY_SECONDS = 86_400


def time_bucket(time: str, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``time`` (UTC epoch based)."""
    micros = F.unix_micros(F.col(time).cast("timestamp"))
    return F.floor(micros / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def with_previous(df: DataFrame, key: str = "site_id", time: str = "timestamp",
                  values: Sequence[str] = ("level_m",), prefix: str = "previous_",
                  bucket_seconds: int = DAY_SECONDS,
                  dedup_order: Sequence[str] | None = None, bucket: str | None = None) -> DataFrame:
    """Add ``previous_<time>`` and ``previous_<value>`` from the preceding row of the key.

    Rows need a non-null key and time; the first row of a key gets nulls.  With
    ``dedup_order`` the rows sharing (key, time) are first reduced to the first
    in that order, inside the same window pass, so deduplication and the lag
    share one shuffle and one sort.  Without it rows must already be unique per
    (key, time).  The carry table is pre-aggregated before it is shuffled.

    ``bucket`` names a column that holds each row's time bucket already, such as its day.  Rows that are
    partitioned by key and bucket are then not shuffled again.
    """
    own = bucket or "_bucket"
    prev_time = prefix + time
    prev_vals = {v: prefix + v for v in values}
    order = [time, *(dedup_order or [])]
    dealt = df if bucket else df.withColumn(own, time_bucket(time, bucket_seconds))
    bucketed = dealt
    w = Window.partitionBy(key, own).orderBy(*order)
    if dedup_order:
        # A repeat of (key, time) directly follows the first copy in this order.
        before = F.lag(time).over(w)
        bucketed = (bucketed.withColumn("_before", before)
                    .filter(F.col("_before").isNull() | (F.col("_before") != F.col(time)))
                    .drop("_before"))

    inner = bucketed.withColumns({prev_time: F.lag(time).over(w),
                                  **{p: F.lag(v).over(w) for v, p in prev_vals.items()}})
    # A bucket's last reading comes from the rows before the window: of its latest time, the
    # first in order.  That is aggregated within each task before it is shuffled.
    latest_first = F.struct((-F.unix_micros(F.col(time).cast("timestamp"))).alias("t"),
                            *(dedup_order or []))
    last = F.struct(F.col(time).alias("time"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    tails = (dealt.groupBy(key, own)
             .agg(F.min_by(last, latest_first).alias("_tail"))
             .select(key, own, F.col("_tail.time").alias("_tail_time"),
                     *[F.col(f"_tail.v{i}").alias(f"_tail_{i}") for i in range(len(values))]))
    wb = Window.partitionBy(key).orderBy(own)
    carry = tails.select(
        key, own, F.lag("_tail_time").over(wb).alias("_carry_time"),
        *[F.lag(f"_tail_{i}").over(wb).alias(f"_carry_{i}") for i in range(len(values))])

    joined = inner.join(carry, [key, own], "left")
    first_in_bucket = F.col(prev_time).isNull()
    out = joined.withColumns({
        prev_time: F.when(first_in_bucket, F.col("_carry_time")).otherwise(F.col(prev_time)),
        **{p: F.when(first_in_bucket, F.col(f"_carry_{i}")).otherwise(F.col(p))
           for i, p in enumerate(prev_vals.values())},
    })
    helpers = ["_carry_time", *([] if bucket else [own]), *[f"_carry_{i}" for i in range(len(values))]]
    return out.drop(*helpers)


def forward_fill(df: DataFrame, value: str, out: str, key: str = "site_id",
                 time: str = "timestamp", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``out``: the latest non-null ``value`` at or before each row of the key, in time order.

    Same layout as ``with_previous``: filled within (key, time bucket) windows,
    and across buckets from a carry table of each bucket's last non-null value.
    """
    bucketed = df.withColumn("_bucket", time_bucket(time, bucket_seconds))
    upto = (Window.partitionBy(key, "_bucket").orderBy(time)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = bucketed.withColumn(out, F.last(value, ignorenulls=True).over(upto))
    # One row per non-empty bucket; null when the bucket has no value to carry.
    known_time = F.when(F.col(value).isNotNull(), F.col(time))
    tails = bucketed.groupBy(key, "_bucket").agg(F.max_by(value, known_time).alias("_tail"))
    before = (Window.partitionBy(key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = tails.select(key, "_bucket", F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    return (inner.join(carry, [key, "_bucket"], "left")
                 .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
                 .drop("_bucket", "_carry"))


def with_elapsed_minutes(df: DataFrame) -> DataFrame:
    """``minutes_since_previous``: whole epoch seconds between the readings / 60."""
    return df.withColumn("minutes_since_previous",
                         minutes_between("previous_timestamp", "timestamp"))


def with_change(df: DataFrame, scale: int = 3) -> DataFrame:
    """``level_change_m``: signed level change, rounded half away from zero."""
    return df.withColumn("level_change_m",
                         F.round(F.col("level_m") - F.col("previous_level_m"), scale))


def with_rate(df: DataFrame, scale: int = 4) -> DataFrame:
    """``level_rate_m_per_min``: rounded change / minutes; null unless minutes > 0."""
    m = F.col("minutes_since_previous")
    return df.withColumn("level_rate_m_per_min",
                         F.when(m > 0, F.round(F.col("level_change_m") / m, scale)))


def rise_flag(threshold: float | Column = 0.4) -> Column:
    """Rounded change strictly above ``threshold`` (a number or a per-row column)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(F.col("level_change_m") > t, F.lit(False))


def high_level_flag(threshold: float = 2.0) -> Column:
    return F.coalesce(F.col("level_m") > F.lit(float(threshold)), F.lit(False))


def failure_flag(rise: Column, high: Column, status: str = "ON") -> Column:
    """Rapid rise, pump running and high level together; never null."""
    return F.coalesce(rise & (F.col("pump_status") == F.lit(status)) & high, F.lit(False))


def add_reading_features(df: DataFrame, rise_threshold: float | Column = 0.4,
                         high_level: float = 2.0,
                         bucket_seconds: int = DAY_SECONDS,
                         processed_at: Column | None = None,
                         dedup_order: Sequence[str] | None = None, bucket: str | None = None) -> DataFrame:
    """Previous-reading features and the three flags (see ``with_previous``)."""
    df = with_previous(df, bucket_seconds=bucket_seconds, dedup_order=dedup_order, bucket=bucket)
    df = with_rate(with_change(with_elapsed_minutes(df)))
    rise = rise_flag(rise_threshold)
    high = high_level_flag(high_level)
    return df.withColumns({
        "rapid_rise_flag": rise,
        "silver_processed_at": processed_at if processed_at is not None else F.current_timestamp(),
        "high_level_flag": high,
        "possible_pump_failure_flag": failure_flag(rise, high),
    })
