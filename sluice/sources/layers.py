"""Stored layers: site-partitioned writes and incremental, restartable appends.

Site partitioning.  A layer partitioned by site lets a one-site read touch only
that site's folder.  A site id can be any text: empty, longer than a file system
allows for one path component, or full of characters that folder names escape.
So the partition column ``site_partition`` is the id's MD5 for every id, and a
fixed marker for a missing one.  ``read_site`` filters on both columns, so the
scan is pruned to one folder and still returns exactly that site.

Incremental batches.  ``apply_batch`` applies input units (files, payloads)
in arrival order, exactly once each, surviving a stop at any point: each
batch's output goes to a folder named by the batch number, overwritten if the
batch is retried, and the batch counts as applied only after its entry is
written to the ledger of applied units.  Readers see only committed batches.

Compaction.  ``compact`` rewrites the appended batches that hold small files as
one new batch.  Its ledger entry names the batches it replaces, so that readers
change from the old files to the new ones with the creation of one file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

SITE_PARTITION = "site_partition"
NO_SITE = "none"
READING_DAY = "reading_date"         # partition column of layers stored by day of reading


def site_partition_key(site: Column | str) -> Column:
    """Folder name for a site id of any length and content; a null id has its own."""
    s = F.col(site) if isinstance(site, str) else site
    return F.coalesce(F.md5(s), F.lit(NO_SITE))


def cluster_for_write(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    Range partitioning on (partition columns, row hash): Spark samples the
    keys, so small partitions share a task (few files per folder) while a
    partition holding a large share of the rows is split over several tasks
    instead of one writer.
    """
    return df.repartitionByRange(*[F.col(c) for c in columns], F.xxhash64(*df.columns))


def cluster_by_site(df: DataFrame) -> DataFrame:
    """``cluster_for_write`` on ``site_partition``."""
    return cluster_for_write(df, [SITE_PARTITION])


def write_by_site(df: DataFrame, path: str, site_col: str = "site_id") -> None:
    """Replace the layer at ``path``, one folder per site."""
    keyed = df.withColumn(SITE_PARTITION, site_partition_key(site_col))
    (cluster_by_site(keyed).write.mode("overwrite")
          .partitionBy(SITE_PARTITION).parquet(path))


def read_by_site(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole site-partitioned layer with ``schema``'s columns, in that order."""
    full = T.StructType(schema.fields + [T.StructField(SITE_PARTITION, T.StringType())])
    return spark.read.schema(full).parquet(path).select(schema.fieldNames())


def read_site(spark: SparkSession, path: str, schema: T.StructType, site_id: str,
              site_col: str = "site_id") -> DataFrame:
    """One site's rows, reading only that site's partition folder."""
    full = T.StructType(schema.fields + [T.StructField(SITE_PARTITION, T.StringType())])
    own = ((F.col(SITE_PARTITION) == site_partition_key(F.lit(site_id)))
           & (F.col(site_col) == F.lit(site_id)))
    return spark.read.schema(full).parquet(path).filter(own).select(schema.fieldNames())


# ---- incremental batches ------------------------------------------------------------------

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("unit", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("replaces", T.LongType()),     # set by a compaction: a batch that readers skip from then on
])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType | str,
                 partition_by: list[str]) -> None:
    """Create ``path`` as an empty partitioned table if it does not exist yet.

    Appending no rows with ``partitionBy`` writes only the folder's success
    marker, so later partition folders are unaffected and reads of a table
    that has no batches yet return an empty frame instead of failing.
    """
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Input units (files, payloads) applied by committed batches; empty before any run."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def last_committed(spark: SparkSession, root: str) -> int | None:
    last = read_ledger(spark, root).agg(F.max("batch")).first()[0]
    return None if last is None else int(last)


def current_batches(spark: SparkSession, root: str) -> list[int]:
    """Committed batches that no compaction has replaced; there are no more than runs since the last one."""
    ledger = read_ledger(spark, root)
    replaced = ledger.select(F.col("replaces").alias("batch")).dropna()
    return [r[0] for r in ledger.select("batch").distinct().join(replaced, "batch", "left_anti").collect()]


def batch_rows(spark: SparkSession, root: str, schema: T.StructType, batches: list[int]) -> DataFrame:
    """Appended rows of some batches; the files of others stay closed."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(f"{root}/data")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows.filter(F.col("batch").isin(batches)).select(schema.fieldNames())


def committed_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Appended rows of all committed batches; a batch that never committed is ignored."""
    return batch_rows(spark, root, schema, current_batches(spark, root))


def committed_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The state table written by the last committed batch (replace mode), if any."""
    last = last_committed(spark, root)
    return None if last is None else spark.read.parquet(f"{root}/state/v={last}")


def apply_batch(spark: SparkSession, root: str, landed: DataFrame, unit_col: str,
                order_col: str, build: Callable[..., DataFrame], mode: str = "append",
                max_units: int | None = None, stop_before_commit: bool = False,
                partition_by: list[str] | None = None) -> int | None:
    """Apply the next batch of unseen input units exactly once; returns its batch number
    (None when there was nothing new, or when stopped before the commit).

    ``landed`` holds input rows; ``unit_col`` names the unit applied as a whole
    (a file, a payload) and ``order_col`` its arrival time.  Units already in
    the ledger are skipped and the rest taken in arrival order (at most
    ``max_units``).  In ``append`` mode ``build(rows)`` gives the rows to add
    under ``data/batch=N``, clustered by ``partition_by`` if that is given; in ``replace`` mode ``build(state, rows)`` gives the
    whole new state, written to ``state/v=N``.  The batch becomes visible only
    when its ledger entry, one small file, is written; a retried batch
    overwrites its own uncommitted output.  ``stop_before_commit`` simulates a
    stop between the two writes.
    """
    ledger = read_ledger(spark, root)
    units = (landed.groupBy(F.col(unit_col).alias("_unit"))
             .agg(F.min(order_col).alias("_arrived")))
    seen = ledger.select(F.col("unit").alias("_seen"))
    units = units.join(seen, units["_unit"].cast("string") == seen["_seen"], "left_anti")
    if max_units is not None:
        units = units.orderBy("_arrived", "_unit").limit(max_units)
    if units.isEmpty():
        return None
    last = ledger.agg(F.max("batch")).first()[0]
    batch = 0 if last is None else last + 1
    rows = landed.join(units.select(F.col("_unit").alias(unit_col)), unit_col, "left_semi")
    if mode == "append":
        writer = build(rows).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{root}/data/batch={batch}")
    else:
        state = committed_state(spark, root)
        build(state, rows).write.mode("overwrite").parquet(f"{root}/state/v={batch}")
    if stop_before_commit:
        return None
    # One small file per ledger entry, so the commit is a single atomic file creation.
    entries = units.select(F.col("_unit").cast("string").alias("unit"),
                           F.col("_arrived").alias("arrived_at"),
                           F.current_timestamp().alias("applied_at"),
                           F.lit(None).cast("long").alias("replaces")).coalesce(1)
    entries.write.mode("overwrite").parquet(f"{root}/ledger/batch={batch}")
    return batch


# ---- compaction ---------------------------------------------------------------------------

def data_files(spark: SparkSession, root: str, batches: list[int]) -> DataFrame:
    """``batch``, ``path`` and ``length`` of the data files of some batches; no file is opened."""
    if not batches:
        return spark.createDataFrame([], "batch long, path string, length long")
    folders = [f"{root}/data/batch={b}" for b in batches]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("basePath", f"{root}/data").load(folders))
    return files.select(F.col("batch").cast("long").alias("batch"), "path", "length")


def _contents(rows: DataFrame) -> tuple:
    """Number of rows and a checksum of them, whatever their order."""
    # Nulls leave a hash as it is, so that a value could move to the next column unseen; hence the flags.
    missing = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in rows.columns])
    hashes = [F.sum(F.xxhash64(F.lit(seed), *rows.columns, missing).cast("decimal(20,0)")) for seed in (0, 1)]
    return tuple(rows.agg(F.count(F.lit(1)), *hashes).first())


def compact(spark: SparkSession, root: str, schema: T.StructType, order_by: list[str],
            target_size: int = 128 << 20, stop_before_commit: bool = False) -> int | None:
    """Merge the small files of an appended store; returns the new batch (None if nothing was to do).

    Afterwards at most one data file has less than half of ``target_size`` bytes. Batches without such a
    file stay as they are, so a row is not written again with every compaction. The rest are stored by
    ``order_by``, whose values should differ from row to row, and compared with what was read: if a row were
    lost, repeated or changed, the store would keep its old files and an error be raised. No file is
    removed, because a reader may still be at it; the ledger's ``replaces`` lists the batches to clear away.
    """
    batches = current_batches(spark, root)
    small = F.col("length") < target_size / 2
    held = (data_files(spark, root, batches).groupBy("batch")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.count_if(small).alias("small"))
            .filter("small > 0").collect())                  # at most one row for each batch
    if sum(r["small"] for r in held) <= 1:
        return None
    merged = [r["batch"] for r in held]
    batch = last_committed(spark, root) + 1
    rows = batch_rows(spark, root, schema, merged)
    size, most = sum(r["bytes"] for r in held), sum(r["files"] for r in held)
    while True:
        parts = max(1, min(most, size // target_size))
        (rows.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
             .write.mode("overwrite").parquet(f"{root}/data/batch={batch}"))
        written = data_files(spark, root, [batch]).agg(F.sum("length").alias("bytes"), F.count_if(small).alias("small")).first()
        if parts == 1 or written["small"] <= 1:
            break
        size, most = written["bytes"], parts - 1             # large files take fewer bytes for the same rows
    before, after = _contents(rows), _contents(batch_rows(spark, root, schema, [batch]))
    if before != after:
        raise RuntimeError(f"compaction of {root} would change its rows: {before} before, {after} after")
    if stop_before_commit:
        return None
    entry = spark.createDataFrame([(batch, b) for b in merged], "batch long, replaces long").coalesce(1)
    (entry.select(F.lit(None).cast("string").alias("unit"), F.lit(None).cast("timestamp").alias("arrived_at"),
                  F.current_timestamp().alias("applied_at"), "replaces")
     .write.mode("overwrite").parquet(f"{root}/ledger/batch={batch}"))
    return batch
