"""Landed SCADA reading lines: load as text, stamp, and type.

Lines arrive as CSV files; the landing table keeps one row per line with its
file and line number, all values still text.  ``typed_readings`` gives them
types without dropping or reordering anything; the cleaners and the quality
gate start from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.parsing import normalise_status, parse_measure, parse_timestamp
from sluice.schemas import (MEASURES, RAW_READING_COLUMNS, RAW_READINGS_SCHEMA,
                            TYPED_READING_COLUMNS)
from sluice.sources.files import read_parquet


def read_scada_readings(spark: SparkSession, path: str) -> DataFrame:
    """Landed reading lines as text, with those of the declared columns that the files have.

    A declared column that the files lack would read as nulls, and no check could miss it.
    """
    own = read_parquet(spark, path).columns
    return read_parquet(spark, path, T.StructType([f for f in RAW_READINGS_SCHEMA if f.name in own]))


def read_scada_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files as text lines, tagged with their file and 1-based line number.

    ``line_no`` comes from the row's position inside its file, taken at the scan
    before any shuffle: the split's start offset, then the row's position within
    the split.  The landing time is the file's modification time.
    """
    from pyspark.sql import Window

    text_cols = [f.name for f in RAW_READINGS_SCHEMA.fields
                 if f.name not in ("source_file", "line_no", "landed_at")]
    df = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
          .schema(", ".join(f"`{c}` string" for c in text_cols)).csv(path))
    df = df.withColumns({
        "source_file": F.col("_metadata.file_path"),
        "landed_at": F.col("_metadata.file_modification_time"),
        "_block": F.col("_metadata.file_block_start"),
        "_pos": F.monotonically_increasing_id(),
    })
    w = Window.partitionBy("source_file").orderBy("_block", "_pos")
    df = df.withColumn("line_no", F.row_number().over(w).cast("bigint"))
    return df.select([F.col(f.name).cast(f.dataType) for f in RAW_READINGS_SCHEMA.fields])


def add_audit_columns(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Stamp every row with ``ingested_at``, one load time shared by the whole run."""
    return df.withColumn("ingested_at", now if now is not None else F.current_timestamp())


def typed_readings(raw: DataFrame) -> DataFrame:
    """Typed view of raw lines: one row per line, repeats kept, nothing dropped.

    Reading time -> zone-less timestamp, measures -> double (NaN and junk -> null,
    'inf' -> infinity), status trimmed and upper-cased with the original text
    kept as ``raw_pump_status``.  Site ids are copied unchanged.  Columns beyond
    the landed ones (such as ``ingested_at``) are carried after the typed ones.
    """
    cols = {
        "timestamp": parse_timestamp("timestamp"),
        "pump_status": normalise_status("pump_status"),
        "raw_pump_status": F.col("pump_status"),
    }
    cols.update({m: parse_measure(m) for m in MEASURES})
    extra = [c for c in raw.columns if c not in RAW_READING_COLUMNS]
    return raw.withColumns(cols).select(*TYPED_READING_COLUMNS, *extra)
