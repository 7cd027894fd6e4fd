"""Generic reads and writes: files, catalog tables and path-based layers.

Every reader fails on a missing path rather than returning an empty table, and
every writer replaces what was at the target.  Writers never remove anything
themselves: Spark's overwrite mode replaces the target folder's contents.
A Parquet overwrite is not atomic, so a job must never overwrite a path that
the same plan reads; the layer jobs write each run to a fresh folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan; a missing path raises."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Catalog table scan."""
    return spark.table(name)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Path-based layer scan in the given format.

    Pass the written schema when the layer is partitioned, so partition values
    (such as site codes that look numeric) keep their declared type.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# Text options that make a CSV round trip exact: no white space trimmed, times
# with all six fraction digits, quotes doubled, line breaks kept inside quotes, and
# null told apart from an empty text.
CSV_EXACT = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a headered CSV folder (one header line per part file, no index column)."""
    df.write.mode("overwrite").options(**CSV_EXACT).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A headered CSV folder with every column read as text, nothing trimmed.

    ``columns`` names the columns in their order; without it the header does.
    """
    reader = spark.read.options(**CSV_EXACT)
    if columns:
        reader = reader.schema(", ".join(f"`{c}` string" for c in columns))
    return reader.csv(path)


def write_table(df: DataFrame, name: str, fmt: str = "parquet",
                partition_by: Sequence[str] | None = None, path: str | None = None) -> None:
    """Replace a catalog table, data and schema; ``path`` names the folder that is to hold its data."""
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def write_layer(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] | None = None) -> None:
    """Replace the data and schema stored at a path."""
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored copy.

    Cuts the lineage: later steps read the stored rows instead of recomputing
    ``df``.  The schema is passed back explicitly, so an empty result reads fine.
    """
    write_layer(df, path)
    return read_layer(spark, path, schema=df.schema)


def verify_write(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a written layer back: one row with its stored row and column counts."""
    stored = read_layer(spark, path, fmt)
    return stored.agg(F.count(F.lit(1)).alias("rows"),
                      F.lit(len(stored.columns)).cast("int").alias("columns"))


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return data_dir.rstrip("/") + f"/{name}.parquet"
