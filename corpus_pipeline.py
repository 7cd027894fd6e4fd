"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns the same columns; the last
one returns token sequences. ``run`` writes each stage's result down and reads it again, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.language import identify_language, train_trigrams
from sluice.llm.neardup import near_duplicates
from sluice.llm.packing import pack_documents
from sluice.llm.pii import redact
from sluice.llm.queries import documents, tokenizer_file
from sluice.llm.repeats import cut_repeats
from sluice.session import new_run_dir
from sluice.sources.files import stage


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the character counts in line with the texts."""
    kind = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(kind)) if kind else docs


def _bundled(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, so that none can have the name of a working column."""
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    return docs.select("doc_id", "text", others.alias("others"))


def _unbundled(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the new texts."""
    return _counted(changed.select(*[F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns]))


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no certain language: empty ones, bare symbols and mixtures.

    If no document states its language, there is nothing to judge by, and all are kept.
    """
    languages, likelihood = train_trigrams(docs)
    if not languages:
        return docs
    # Texts that share an id are judged apart. A document stays in one column, whatever its columns' names.
    key = F.struct("doc_id", F.xxhash64("text", "lang", "source").alias("rest"))
    rows = docs.select(key.alias("row_key"), F.struct("*").alias("doc"))
    found = identify_language(rows, languages, likelihood, "row_key", F.col("doc.text"), F.col("doc.lang"),
                              F.col("doc.source"))
    return rows.join(found.where("language is null").select("row_key"), "row_key", "left_anti").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Groups are formed over id and text together: of rows equal in both, such as those of a file
    loaded twice, one stays, and different texts under one id are judged apart.
    """
    # Rows with an id come first, so that a group keeps one if it can.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    others = near_duplicates(docs.select(key.alias("row_key"), "text"), "row_key").where("not kept").select("row_key")
    rows = docs.select(key.alias("row_key"), F.struct("*").alias("doc")).dropDuplicates(["row_key"])
    return rows.join(others, "row_key", "left_anti").select("doc.*")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once."""
    return _unbundled(cut_repeats(_bundled(docs), carry=["others"]), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _unbundled(redact(_bundled(docs)), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into training sequences, token ids included."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", with_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, sf_dir), new_run_dir(spark, "pipeline_" + name.replace(" ", "_")))
    return docs
