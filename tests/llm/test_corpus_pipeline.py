"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, one_of_each_group, run, with_language, without_repeats
from sluice.llm.repeats import cut_repeats
from sluice.session import new_run_dir

draw = random.Random(8)


def prose(words=60):
    return " ".join(f"w{draw.randrange(900)}" for _ in range(words))


def test_one_copy_of_rows_loaded_twice_stays_whole(spark):
    first, second, other = prose(), prose(), prose()
    rows = [(1, first, "a"), (1, first, "a"), (2, first + " end", "b"), (3, second, "a"), (3, other, "a"),
            (None, second, "c"), (4, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = sorted([(1, first), (3, second), (3, other), (4, None)], key=str)
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == expected
    assert sorted([(r.doc_id, r.text) for r in without_repeats(spark, kept, "").collect()], key=str) == expected


def test_mixtures_of_languages_are_dropped_and_clean_texts_stay(spark):
    english, german = "the river rises slowly today and then it falls", "der fluss steigt heute langsam und dann sinkt er"
    mixed = " ".join(w for pair in zip(english.split(), german.split()) for w in pair)
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de", None) for i in range(40)]
    rows += [(50, "+++", None, None), (51, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in with_language(spark, docs, "").collect()) == list(range(40))
    unlabelled = docs.withColumn("lang", docs.source)
    assert with_language(spark, unlabelled, "").count() == len(rows)


@pytest.mark.parametrize("second", [prose(200), "two words", None])
def test_a_passage_is_cut_from_the_text_that_holds_it_alone(spark, second):
    passage, before = prose(50), prose(30)
    rows = [(1, f"{before} {passage}"), (1, second), (2, passage), (None, passage), (None, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted(((r.doc_id, r.text and r.text.strip()) for r in cut_repeats(docs).collect()), key=str)
    # The long text occurs twice as well, without an id the second time.
    again = "" if second and len(second) > 99 else second
    assert left == sorted([(1, before), (1, again), (2, ""), (None, ""), (None, again)], key=str)


def test_columns_of_any_name_pass_all_stages(spark):
    rows = [(k, f"the river rises slowly today {prose()}", "en", "a.example", k, k, "x") for k in range(30)]
    rows.append((40, rows[3][1], "en", "a.example", 9, 9, "y"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_key int, n_words int, "
                                       "`a.b` string")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.dtypes == [("doc_id", "bigint"), ("text", "string"), ("lang", "string"), ("source", "string"),
                               ("row_key", "int"), ("n_words", "int"), ("a.b", "string")]
    assert sorted((r.doc_id, r.row_key, r.n_words) for r in docs.collect()) == [(k, k, k) for k in range(30)]


def test_the_whole_pipeline_packs_what_is_left(spark):
    folder = new_run_dir(spark, "test_documents")
    rows = [(k, f"the river rises slowly today {prose()}", "en", "a.example", 0) for k in range(20)]
    rows += [(30, rows[0][1], "en", "a.example", 0), (31, None, None, None, None), (None, f"the river falls {prose()}", "en", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    packed = run(spark, folder)
    assert {r.doc_id for r in packed.where("doc_id is not null").collect()} == set(range(20))
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
    documents.limit(0).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).count() == 0
