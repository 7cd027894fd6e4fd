"""Common lines against a brute-force version, while documents join and leave; texts are made up."""

import random
import string
from collections import defaultdict

import numpy as np
import pytest

from sluice.llm import cuckoo, lines
from sluice.llm.lines import add_documents, cut_common_lines, remove_documents
from sluice.session import new_run_dir

draw = random.Random(2)
SHARED = [f"shared line number {k} of the footer" for k in range(12)]
WHITE = " \t\n\x0b\f\r"


def plain_key(line):
    return line.strip(WHITE).translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def brute(rows):
    held = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            held[plain_key(line)].add(key)

    def stays(key, line):
        k = plain_key(line)
        return len(k) < 20 or len(held[k]) < 3 or key == max(h for h in held[k] if h is not None)

    out = []
    for key, text in rows:
        own = (text or "").split("\n")
        kept = [line for line in own if stays(key, line)]
        out.append((str(key), len(own), len(own) - len(kept), text and "\n".join(kept)))
    return sorted(out, key=str)


def cut(docs, root):
    return sorted(((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in cut_common_lines(docs, root).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", "\n\n", "short", "É" + SHARED[0][1:], SHARED[1] + "\n" + SHARED[1]]
    for k in range(90):
        own = [draw.choice([line, line.upper(), f" \t{line}\r"]) for line in draw.choices(SHARED, k=draw.randint(0, 5))]
        texts.append("\n".join([*own, f"a line that only text {k} has", "end"]))
    texts.append("\n".join([SHARED[2]] * 3000 + [f"long text, line number {k:06}" for k in range(3000)]))
    return [(k, t) for k, t in enumerate(texts)] + [(4, texts[7]), (5, SHARED[3] + "\nsecond text of this id"), (None, texts[8])]


@pytest.mark.parametrize("shard_lines", [1 << 19, 200])
def test_common_lines_match_brute_force_through_all_changes(spark, rows, shard_lines, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    schema, root = "doc_id long, text string", new_run_dir(spark, "test_lines")
    batches = [rows[:8], rows[8:60], rows[60:]]
    for batch in batches:
        add_documents(spark.createDataFrame(batch, schema), root)
    assert cut(spark.createDataFrame(rows, schema), root) == brute(rows)
    remove_documents(spark.createDataFrame(batches[1], schema), root)
    left = batches[0] + batches[2]
    assert cut(spark.createDataFrame(left, schema), root) == brute(left)
    with pytest.raises(Exception, match="was not in the store"):
        remove_documents(spark.createDataFrame(batches[1], schema), root)
    # The change that failed doesn't count, and the next one takes its place.
    add_documents(spark.createDataFrame(batches[1], schema), root)
    assert cut(spark.createDataFrame(rows, schema), root) == brute(rows)


def test_an_empty_table_and_a_missing_store(spark):
    docs = spark.createDataFrame([], "doc_id string, text string, key string")
    with pytest.raises(ValueError):
        cut_common_lines(docs, new_run_dir(spark, "test_lines"))
    root = new_run_dir(spark, "test_lines")
    add_documents(docs, root)
    assert cut_common_lines(docs, root).count() == 0


def test_filters_never_forget_a_key_that_is_in():
    keys = np.random.default_rng(0).integers(0, 2 ** 64, 40000, np.uint64)
    table = cuckoo.insert(cuckoo.new_table(100), np.repeat(keys, 3))
    assert (cuckoo.copies(table, keys) >= 3).all()
    cuckoo.remove(table, np.repeat(keys[:20000], 3))
    assert (cuckoo.copies(table, keys[20000:]) >= 3).all() and (cuckoo.copies(table, keys[:20000]) > 0).mean() < 0.02
    table = cuckoo.insert(table, np.repeat(keys[:1], 1000))
    assert cuckoo.copies(table, keys[:1])[0] >= 1000
