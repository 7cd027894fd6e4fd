"""Language identification that weighs a text against what is known about where it came from.

Character trigrams give each language a likelihood. The language a page declares, the last label of
its address and its host are further evidence: how often each value goes with each language is
counted over the whole table, with the text deciding, and thinly counted hosts lean on their domain
and domains on the table as a whole. All of it is added up by Bayes' rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.cluster import ship_package
from sluice.llm.words import text_buffers, text_slices
from sluice.session import new_run_dir
from sluice.sources.files import stage

SLOTS = 1 << 15
TRAINING_TEXTS = 20_000        # texts learnt from for each language, about, sampled by hash
COUNTED_TRIGRAMS = 60          # neighbouring trigrams repeat each other, so a text counts as so many
SMOOTHING = 5.0                # rows of its parent's shares that a value starts with
SURE = 0.6


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Slot of each run of three bytes, A-Z as a-z; bytes that aren't letters count as one."""
    value = np.arange(256, dtype=np.uint32)
    value[65:91] += 32
    value[[b for b in range(128) if not chr(b).isalpha()]] = 32
    code = value[data]
    return (((code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def train_trigrams(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                   most: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihood of each trigram slot, from texts of known language.

    Of each language about ``most`` texts are used, or all if it has fewer, so a rare one is learnt
    in a table of any size. Only sums by language and slot reach the driver.
    """
    ship_package(texts.sparkSession)
    known = (texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("lang"))
             .where("lang is not null and length(text) > 0"))
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)) / float(1 << 40)
    sample = known.join(F.broadcast(sizes), "lang").where(drawn * F.col("n") < most).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) > 2:
                    total[language] = total.get(language, 0) + np.bincount(_trigrams(data), minlength=SLOTS)
        for language, counts in total.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(slot)), pa.array(slot), pa.array(counts[slot])],
                                             ["lang", "slot", "n"])

    counted = sample.mapInArrow(count, "lang string, slot long, n long").groupBy("lang").agg(
        F.collect_list(F.struct("slot", "n")).alias("slots")).orderBy("lang").collect()
    table = np.full((len(counted), SLOTS), 0.1)
    for row, found in zip(table, counted):
        slot, n = np.array(found.slots).T
        np.add.at(row, slot, n)
    return [found.lang for found in counted], np.log(table / table.sum(1, keepdims=True))


def _shares(rows: DataFrame, value: str, parent: str | None, languages: int) -> DataFrame:
    """(value, ``<value>_share``): smoothed share of each language among the rows with a value."""
    counts = [F.sum((F.col("by_text") == k).cast("double")).alias(f"n{k}") for k in range(languages)]
    grouped = rows.where(F.col(value).isNotNull()).groupBy(value)
    if parent:
        # A host has one domain, and all domains have one parent.
        table = grouped.agg(*counts, F.first(parent, True).alias("parent"))
    else:
        table = grouped.agg(*counts, F.lit([1.0 / languages] * languages).alias("parent"))
    total = reduce(Column.__add__, [F.col(f"n{k}") for k in range(languages)])
    return table.select(value, F.array(*[
        (F.col(f"n{k}") + SMOOTHING * F.get("parent", F.lit(k))) / (total + SMOOTHING)
        for k in range(languages)]).alias(f"{value}_share"))


def identify_language(rows: DataFrame, languages: list[str], likelihood: np.ndarray, id_col: str, text: Column,
                      declared: Column, host: Column) -> DataFrame:
    """(id, ``language``, ``confidence``) of every row.

    ``declared`` is the language that the source states, ``host`` a dotted name or any other name of
    the source; either may be null, which is no evidence. The language is null where the text has no
    letters or no language reaches ``SURE``, and everywhere if ``languages`` is empty. Rows that
    repeat an id each get their result.
    """
    if not languages:
        return rows.select(id_col, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"))
    spark = rows.sparkSession
    ship_package(spark)
    n = len(languages)
    kind = rows.schema[id_col].dataType.simpleString()
    table = spark.sparkContext.broadcast(likelihood)              # languages x SLOTS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_slices(batch.column("text"), 2 << 20):
                offsets, data = text_buffers(batch.column("text").slice(lo, hi - lo))
                sizes = np.maximum(np.diff(offsets) - 2, 0)
                letters = np.concatenate([[0], np.cumsum((data >= 128) | (((data | 32) >= 97) & ((data | 32) <= 122)))])
                worded = letters[offsets[1:]] > letters[offsets[:-1]]
                sums = np.zeros((hi - lo, n))
                if len(data) > 2:
                    slot = _trigrams(data)
                    for k in range(n):
                        upto = np.concatenate([[0], np.cumsum(table.value[k][slot])])
                        sums[:, k] = upto[np.minimum(offsets[:-1] + sizes, len(slot))] - upto[np.minimum(offsets[:-1], len(slot))]
                sums *= (np.minimum(sizes, COUNTED_TRIGRAMS) / np.maximum(sizes, 1))[:, None]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(lo, hi - lo) for c in ("id", "declared", "host")), pa.array(worded),
                     pa.array(list(sums), pa.list_(pa.float64()))], ["id", "declared", "host", "worded", "fit"])

    best = F.array_position("fit", F.array_max("fit")).cast("int") - 1
    domain = F.substring_index("host", ".", -2)
    scored = stage(spark, rows.select(F.col(id_col).alias("id"), text.alias("text"), F.lower(declared).alias("declared"),
                                      F.lower(host).alias("host"))
                   .mapInArrow(score, f"id {kind}, declared string, host string, worded boolean, fit array<double>")
                   .withColumns({"by_text": F.when(F.col("worded"), best), "domain": domain,
                                 "suffix": F.when(F.col("host").contains("."), F.substring_index("host", ".", -1))}),
                   new_run_dir(spark, "language_scores"))

    overall = [1.0 / n] * n
    for row in scored.where("by_text is not null").groupBy("by_text").count().collect():    # one row a language
        overall[row.by_text] += row["count"]
    overall = [x / sum(overall) for x in overall]
    counted = scored.withColumn("overall", F.lit(overall))
    domains = _shares(counted, "domain", "overall", n)
    hosts = _shares(counted.join(domains, "domain"), "host", "domain_share", n)
    evidence = {"host": hosts, "declared": _shares(counted, "declared", "overall", n),
                "suffix": _shares(counted, "suffix", "overall", n)}
    joined = counted
    for name, shares in evidence.items():
        joined = joined.join(shares, name, "left")

    def added(k: int) -> Column:
        """Log-posterior of a language: its text, its host as prior, the rest as odds against the whole."""
        host_prior = F.log(F.coalesce(F.get("host_share", F.lit(k)), F.lit(overall[k])))
        odds = [F.log(F.coalesce(F.get(f"{name}_share", F.lit(k)) / overall[k], F.lit(1.0)))
                for name in ("declared", "suffix")]
        return F.get("fit", F.lit(k)) + host_prior + odds[0] + odds[1]

    posterior = joined.select("id", "worded", F.array(*[added(k) for k in range(n)]).alias("log"))
    sure = posterior.select("id", "worded", "log", F.array_max("log").alias("top")).select(
        "id", F.array_position("log", F.col("top")).cast("int").alias("at"),
        F.when(F.col("worded"), 1 / F.aggregate("log", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top"))))
        .otherwise(0.0).alias("confidence"))
    return sure.select(F.col("id").alias(id_col), F.when(
        F.col("confidence") >= SURE, F.element_at(F.lit(languages), F.col("at"))).alias("language"), "confidence")


def page_text(html: Column) -> Column:
    """What a page shows: scripts, styles and tags are left out."""
    return F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"<[^>]*+>", " ")


def declared_language(html: Column) -> Column:
    """The primary language code of the ``lang`` attribute of a page's root element."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)
    return F.when(found != "", found)


def url_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", found)
