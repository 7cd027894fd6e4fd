"""Lines that many documents share, cut from all but one, with a store that documents join and leave.

A store is a folder. ``references/`` holds one row for each document and line, with +1 when the document
was added and -1 when it was removed: exact counts, from which any earlier state can be had again.
``filters/`` holds cuckoo filters, one for each shard of the lines, that have each line in them once for
each document holding it, up to the number that makes it common. They tell which few lines need a look at
the exact counts. A change counts once its entry in ``changes/`` is written; one that stopped earlier is
written anew by the next.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sluice.llm import cuckoo
from sluice.llm.cluster import ship_package
from sluice.session import new_run_dir
from sluice.sources.files import read_layer, stage
from sluice.sources.layers import ensure_table

LEAST = 3
SHORTEST = 20
SHARD_LINES = 1 << 19
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHANGE = "shards int, version int"
FILTER = "shard int, buckets int, slots binary"


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """A line's 128-bit hash without outer white space and case (A-Z); null for short lines."""
    plain = F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)
    return F.when(F.length(plain) >= SHORTEST, F.unhex(F.md5(plain)))


def _shard(shards: int) -> Column:
    return F.pmod(F.hash("key"), F.lit(shards)).alias("shard")


def _last_change(spark: SparkSession, root: str) -> Row | None:
    ensure_table(spark, f"{root}/changes", CHANGE, ["version"])
    return spark.read.schema(CHANGE).parquet(f"{root}/changes").orderBy(F.desc("version")).first()


def _references(spark: SparkSession, root: str, upto: int) -> DataFrame:
    return read_layer(spark, f"{root}/references").where(F.col("version") <= upto)


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    """64 bits of each 128-bit key."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _table(filters: pa.Table) -> np.ndarray | None:
    if not filters.num_rows:
        return None
    return np.frombuffer(filters["slots"][0].as_py(), np.uint16).reshape(filters["buckets"][0].as_py(), -1).copy()


def _possible(keys: DataFrame, filters: DataFrame, shards: int, least: int) -> DataFrame:
    """Those of some different keys that may lie in a filter ``least`` times, and all that do."""
    kind = keys.schema["key"].dataType.simpleString()

    def probe(own: pa.Table, stored: pa.Table) -> pa.Table:
        table = _table(stored)
        if table is None or not own.num_rows:
            return own.select(["key"]).slice(0, 0)
        return own.select(["key"]).filter(pa.array(cuckoo.copies(table, _hashes(own["key"])) >= least))

    return (keys.select("key", _shard(shards)).groupBy("shard").cogroup(filters.groupBy("shard"))
            .applyInArrow(probe, f"key {kind}"))


def _changed(own: pa.Table, stored: pa.Table, least: int) -> pa.Table:
    """A shard's filter after its lines' document counts went from ``before`` to ``after``."""
    if own.num_rows:
        keys, before, after = _hashes(own["key"]), own["before"].to_numpy(), own["after"].to_numpy()
        if after.min() < 0:
            raise ValueError("a document to remove was not in the store")
        more = np.minimum(after, least) - np.minimum(before, least)
        table = _table(stored)
        if table is None:
            table = cuckoo.new_table(int(more.sum()))
        cuckoo.remove(table, np.repeat(keys, np.maximum(-more, 0)))
        table = cuckoo.insert(table, np.repeat(keys, np.maximum(more, 0)))
        shard = own["shard"][0].as_py()
        stored = pa.table({"shard": pa.array([shard], pa.int32()), "buckets": pa.array([len(table)], pa.int32()),
                           "slots": pa.array([table.tobytes()], pa.binary())})
    return stored.select(["shard", "buckets", "slots"])


def _change(docs: DataFrame, root: str, sign: int, id_col: str, text_col: str) -> None:
    spark = docs.sparkSession
    ship_package(spark)
    last = _last_change(spark, root)
    version = 0 if last is None else last.version + 1
    keys = F.array_distinct(F.transform(split_lines(F.col(text_col)), _line_key))
    new = stage(spark, docs.select(F.col(id_col).alias("id"), F.explode(keys).alias("key"))
                .where("key is not null").withColumn("change", F.lit(sign).cast("long")),
                f"{root}/references/version={version}")
    shards = 1 + _references(spark, root, version).count() // SHARD_LINES
    count = F.sum("change").alias("change")
    filters = spark.createDataFrame([], FILTER)
    if last is None or shards > 4 * last.shards:
        # All filters are built from the exact counts, at first and whenever the store has outgrown them.
        counts = (_references(spark, root, version).groupBy("key").agg(count)
                  .select("key", _shard(shards), F.lit(0).cast("long").alias("before"), F.col("change").alias("after")))
    else:
        shards = last.shards
        filters = read_layer(spark, f"{root}/filters/version={last.version}")
        counts = stage(spark, new.groupBy("key").agg(count), new_run_dir(spark, "line_counts"))
        known = _possible(counts, filters, shards, 1)
        before = (_references(spark, root, last.version).join(known, "key")
                  .groupBy("key").agg(F.sum("change").alias("known")))
        counts = counts.join(before, "key", "left").select(
            "key", _shard(shards), F.coalesce("known", F.lit(0)).alias("before"),
            (F.coalesce("known", F.lit(0)) + F.col("change")).alias("after"))
    stage(spark, counts.groupBy("shard").cogroup(filters.groupBy("shard"))
          .applyInArrow(partial(_changed, least=LEAST), FILTER), f"{root}/filters/version={version}")
    stage(spark, spark.range(1).select(F.lit(shards).alias("shards")), f"{root}/changes/version={version}")


def add_documents(docs: DataFrame, root: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Count the lines of some documents in the store at ``root``, which is made if there is none."""
    _change(docs, root, 1, id_col, text_col)


def remove_documents(docs: DataFrame, root: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Take documents out of the store, given as they were added; then all is as if they never had been."""
    _change(docs, root, -1, id_col, text_col)


def cut_common_lines(docs: DataFrame, root: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut lines found in at least three documents of the store, except from the one with the largest id.

    Lines count as equal without white space at their ends and without regard to the case of A-Z; lines
    under 20 characters always stay. One row per input row: the id, ``text`` without the lines cut (a null
    text stays null), ``n_lines`` before cutting and ``n_dropped``. Rows that share an id count as one
    document, as do all rows without one, which is never the largest; texts are cut row by row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    last = _last_change(spark, root)
    if last is None:
        raise ValueError(f"no documents were added to {root}")
    own = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("row"),
                      F.col(text_col).alias("text"))
    lines = stage(spark, own.select("row", F.posexplode(F.transform(split_lines(F.col("text")), _line_key)).alias("at", "key"))
                  .where("key is not null"), new_run_dir(spark, "document_lines"))
    filters = read_layer(spark, f"{root}/filters/version={last.version}")
    possible = _possible(lines.select("key").distinct(), filters, last.shards, LEAST)
    # Written down, as their number decides how they are best brought to the lines.
    common = stage(spark, _references(spark, root, last.version).join(possible, "key")
                   .groupBy("key", "id").agg(F.sum("change").alias("held")).where("held > 0")
                   .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
                   .where(F.col("n") >= LEAST).select("key", "last"), new_run_dir(spark, "common_lines"))
    cut = stage(spark, lines.join(common, "key").where("not row.id <=> last")
                .groupBy("row").agg(F.collect_set("at").alias("cut")), new_run_dir(spark, "lines_to_cut"))
    found = own.join(cut, "row", "left").withColumn("lines", split_lines(F.col("text")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    return found.select(F.col("row.id").alias(id_col),
                        F.when(F.col("cut").isNull(), F.col("text"))
                        .otherwise(F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n")).alias(text_col),
                        F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_dropped"))
