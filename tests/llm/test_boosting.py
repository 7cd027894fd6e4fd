"""Calibration of tree scores and what it selects, on counts and texts made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.boosting import boosted_scores, calibrated
from sluice.llm.pii import find_pii


def test_higher_scores_are_never_less_likely():
    score = np.array([0.9, 0.2, 0.7, 0.9, 0.5])
    rates = calibrated(score, np.array([10, 99, 9, 10, 0]), np.array([8, 0, 9, 9, 0]))
    # 0.7 was right more often than 0.9, so both are taken together; 0.5 has no rows and stands for itself.
    assert np.allclose(rates, [27.6 / 31, 0.002, 27.6 / 31, 27.6 / 31, 0.5])
    assert calibrated(np.array([0.3]), np.zeros(1), np.zeros(1)) == [0.3]


def test_a_form_without_rows_of_its_own_is_judged_by_its_features():
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    score = boosted_scores(cells, np.array([500, 500, 500, 0]), np.array([500, 500, 0, 0]))
    assert score[1] > 0.95 and score[3] < 0.05


def test_planted_items_that_the_strict_rules_miss(spark):
    # Made-up numbers and addresses; the disguised ones fit no strict rule, and the dates are no personal data.
    texts = [f"call +44 20 {i:04d} {i % 899 + 100} now" for i in range(2000)]
    texts += [f"contact jo{i} [at] host [dot] example today" for i in range(40)]
    texts += [f"order 2024-{i % 12 + 1:02d}-15 came" for i in range(400)] + ["look (at) 12 of them", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    docs = docs.withColumn("text", F.when(F.col("doc_id") < 300, F.concat("text", F.lit(" or mail a.b@host.example"))).otherwise(F.col("text")))
    found = {r.doc_id: r.kinds for r in find_pii(docs).select("doc_id", F.col("pii.kind").alias("kinds")).collect()}
    assert all(found[i] == ["phone"] for i in range(300, 2000)) and all(found[i] == ["phone", "email"] for i in range(300))
    assert all(found[i] == ["address"] for i in range(2000, 2040)) and not any(found[i] for i in range(2040, 2443))
