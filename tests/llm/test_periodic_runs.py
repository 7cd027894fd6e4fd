"""Runs of repeated words against a brute-force search, on texts made up for the test."""

import random

from sluice.llm.queries import run_report
from sluice.llm.runs import find_runs, word_runs

draw = random.Random(8)


def brute_runs(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k + q < len(words):
            begin = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k > begin and k - begin + q >= max(shortest, 2 * q):
                found.setdefault((begin, k - begin + q), q)
            k += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def some_words(most):
    words = [draw.choice("abcde"[:draw.randint(1, 5)]) for _ in range(draw.randint(0, most))]
    if len(words) > 4 and draw.random() < 0.6:
        a = draw.randrange(len(words))
        p = draw.randint(1, max(1, (len(words) - a) // 2))
        words = [words[k] if k < a else words[a + (k - a) % p] for k in range(len(words))]
    return words


def test_every_run_is_found_once():
    for _ in range(1500):
        words = some_words(50)
        for shortest in (2, 5, 12):
            assert word_runs(words, shortest) == brute_runs(words, shortest)


def test_runs_of_texts(spark):
    texts = [None, "", " \n\t ", "one", "la " * 12, "la " * 11, "na " * 30000, "é 你 " * 9 + "end", "A a " * 20]
    texts += [" ".join(some_words(120)) for _ in range(150)]
    texts += [" ".join(f"w{k}" for k in range(9000)) + " x y z" * 7]
    rows = [(k if k else None, t, "kept out", 1) for k, t in enumerate(texts)] + [(5, "la " * 12, "repeated id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int")
    got = find_runs(docs).collect()
    assert len(got) == len(rows)
    by_text = {}
    for r in got:
        by_text.setdefault(r.doc_id, []).append(r)
    for key, text, _, _ in rows[:-1]:
        words = (text or "").split()
        want = brute_runs(words, 12) if len(words) < 9000 else {30000: [(0, 30000, 1)]}.get(len(words), [(9000, 21, 3)])
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        for r in by_text[key][:1] if key != 5 else []:
            assert [tuple(run) for run in r.runs] == want and r.n_words == len(words)
            assert (r.text or "").split() == [w for k, w in enumerate(words) if k not in gone]
    assert by_text[None][0].text is None
    assert sorted(len(r.runs) for r in by_text[5]) == [0, 1]
    assert find_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    text = "a b " * 7 + "| " + "c d " * 7 + "| " + "e " * 13
    docs = spark.createDataFrame([(1, text), (2, "plain words")], "doc_id long, text string")
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert tuple(report[1])[1:6] == (3, 0, 14, 2, 7000)
    assert tuple(report[2])[1:6] == (0, None, None, None, None)
