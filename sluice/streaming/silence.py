"""Alerts for sites that fall silent while data keeps landing, from keyed state with timers.

The stream's clock is the landing time of its lines. A site's state is its latest reading time; a timer
set to the end of the allowed silence opens an alert when other sites' data moves the clock past it, and
the site's next current reading closes it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sluice.schemas import RAW_READINGS_SCHEMA
from sluice.sources.readings import typed_readings
from sluice.streaming.jobs import landing_stream, run_available

MAX_SILENCE_MINUTES = 360.0
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
WITH_TIMERS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EVENTS = "site_id string, last_reading long, silent_until long"

# Executors need no copy of this package to run the class below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SilenceTracker(StatefulProcessor):
    """Follows one site; all times are microseconds since 1970."""

    def __init__(self, allowed: int):
        self.allowed = allowed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "reading long")

    def _timer(self, reading: int) -> int:
        """The first whole millisecond at which the site has been silent for too long."""
        return (reading + self.allowed) // 1000 + 1

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest: dict[int, int] = {}                   # latest reading of each landing
        for frame in rows:
            for landed, reading in frame.groupby("landed")["reading"].max().items():
                newest[landed] = max(reading, newest.get(landed, reading))
        known = self.latest.get()[0] if self.latest.exists() else None
        latest, closed = known, []
        for landed, reading in sorted(newest.items()):
            if latest is not None and landed > latest + self.allowed:
                closed.append((key[0], latest, landed))
            latest = reading if latest is None else max(latest, reading)
        if latest != known:
            if known is not None:
                self.handle.deleteTimer(self._timer(known))
            self.latest.update((int(latest),))
            self.handle.registerTimer(self._timer(int(latest)))
        yield pd.DataFrame(closed, columns=["site_id", "last_reading", "silent_until"]).astype(
            {"last_reading": "int64", "silent_until": "Int64"})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"site_id": [key[0]], "last_reading": [self.latest.get()[0]],
                            "silent_until": pd.array([None], "Int64")})

    def close(self) -> None:
        pass


def run_silence_stream(spark: SparkSession, landing: str, root: str, max_silence_minutes: float = MAX_SILENCE_MINUTES,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the opening and closing of alerts to ``root/events``; resumes from ``root/checkpoint``.

    Files must come in landing order: lines landed before those of an earlier micro-batch are left out.
    Lines without a site or reading time, and those read after they landed, don't count. A backfill
    of readings older than the allowed silence ends none.
    """
    allowed = round(max_silence_minutes * 60_000_000)
    lines = (landing_stream(spark, landing, RAW_READINGS_SCHEMA, max_files_per_trigger)
             .withWatermark("landed_at", "1 millisecond"))
    landed, reading = F.unix_micros("landed_at"), F.unix_micros(F.col("timestamp").cast("timestamp"))
    # One condition that needs the landing time: split up, parts of it would be checked before the clock is read.
    current = F.coalesce(F.col("site_id").isNotNull() & reading.between(landed - allowed, landed), F.lit(False))
    readings = (typed_readings(lines).filter(current)
                .select("site_id", "landed_at", landed.alias("landed"), reading.alias("reading")))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, WITH_TIMERS)
    try:
        events = readings.groupBy("site_id").transformWithStateInPandas(
            SilenceTracker(allowed), EVENTS, "Append", "EventTime")
        return run_available(events.writeStream.format("parquet").option("path", f"{root}/events")
                             .option("checkpointLocation", f"{root}/checkpoint").outputMode("append"))
    finally:
        spark.conf.set(STATE_STORE, before)


def silence_alerts(spark: SparkSession, root: str, max_silence_minutes: float = MAX_SILENCE_MINUTES) -> DataFrame:
    """One row per alert as it stands: open ones have no ``silent_until``."""
    allowed = round(max_silence_minutes * 60_000_000)
    return (spark.read.schema(EVENTS).parquet(f"{root}/events").groupBy("site_id", "last_reading")
            .agg(F.max("silent_until").alias("until"))
            .select("site_id", F.timestamp_micros("last_reading").cast("timestamp_ntz").alias("last_reading_at"),
                    F.timestamp_micros(F.col("last_reading") + allowed).alias("silent_from"),
                    F.timestamp_micros("until").alias("silent_until")))
