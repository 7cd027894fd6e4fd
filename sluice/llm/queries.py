"""Named jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.codes import code_vectors
from sluice.llm.fingerprints import fingerprint_documents
from sluice.llm.language import declared_language, identify_language, page_text, train_trigrams, url_host
from sluice.llm.lines import add_documents, cut_common_lines
from sluice.llm.neardup import near_duplicates
from sluice.llm.neighbours import nearest_neighbours
from sluice.llm.packing import pack_documents
from sluice.llm.pii import KINDS as PII_KINDS
from sluice.llm.pii import find_pii
from sluice.llm.quality import held_out, score_quality, train_quality
from sluice.llm.repeats import cut_repeats
from sluice.llm.runs import find_runs
from sluice.llm.secrets import KINDS as SECRET_KINDS
from sluice.llm.secrets import find_secrets
from sluice.llm.spans import count_kind, listed
from sluice.llm.subwords import decode_ids, encode_texts
from sluice.session import new_run_dir
from sluice.sources.files import read_parquet, stage, table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document."""
    found = find_pii(documents(spark, data_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_kind(F.col("strict_pii"), k).alias(f"n_{k}") for k in PII_KINDS],
        F.sha2(listed(F.col("strict_pii")), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, access keys and hexadecimal secrets of every document."""
    found = find_secrets(documents(spark, data_dir).select("doc_id", "text"),
                         tokenizer_file("word_bpe_49k.json"))
    return found.select(
        "doc_id", *[count_kind(F.col("fixed_secrets"), k).alias(f"n_{k}") for k in SECRET_KINDS],
        F.sha2(listed(F.col("fixed_secrets")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    left = cut_repeats(documents(spark, data_dir))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+"), lambda w: w != "")
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates(documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint against those of an edited copy and of the next document."""
    marked = fingerprint_documents(documents(spark, data_dir))
    return marked.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                         "edited_fingerprint", "near_edited", "near_next")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_parquet(spark, table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, 10)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, as count and checksum, and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(documents(spark, data_dir), model), model)
    return decoded.select("doc_id", "n_ids", "ids_crc32", F.sha2("text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth id is held out from learning."""
    docs = documents(spark, data_dir)
    labels = read_parquet(spark, table_path(data_dir, "labels")).where(~held_out())
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, learnt from documents of known language."""
    languages, likelihood = train_trigrams(documents(spark, data_dir))
    html, url = F.col("html"), F.col("url")
    return identify_language(read_parquet(spark, table_path(data_dir, "pages")), languages, likelihood, "page_id",
                             page_text(html), declared_language(html), url_host(url))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's product code and error, with the total error of the vectors sharing its label."""
    vectors = read_parquet(spark, table_path(data_dir, "embeddings"))
    coded, books = code_vectors(vectors, carry=["label"])
    coded = stage(spark, coded, new_run_dir(spark, "vector_codes"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    entries = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least three share, all but the last's."""
    docs, store = documents(spark, data_dir), new_run_dir(spark, "line_store")
    add_documents(docs, store)
    return cut_common_lines(docs, store).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's repetitive runs: their number, the longest, and digests of all and of what is left.

    The longest run is the first in the text of those with most words, and of these the one with the
    smallest period.
    """
    listed_runs = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    longest = F.try_element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period")))), F.lit(1))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+"), lambda w: w != "")
    return (find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-longest.shorter * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed_runs, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(words, " "), 256).alias("collapsed_sha256")))
