import random

import numpy as np
import pytest

from stockweave.llm.periodic import find_runs, periodic_runs, run_report


def slow_runs(words):
    """All runs by comparing the words with themselves at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(rng):
    kind = rng.random()
    if kind < 0.4:
        return [rng.randint(0, rng.choice([0, 1, 2, 5])) for _ in range(rng.randint(1, 60))]
    words = [rng.randint(0, 3) for _ in range(rng.randint(1, 8))]
    for _ in range(3):
        part = [rng.randint(0, 2) for _ in range(rng.randint(1, 6))]
        words += (part * 30)[:rng.randint(1, 30)] if kind < 0.8 else (part * rng.randint(4, 6) + [2]) * rng.randint(3, 5)
    return words


def test_runs_equal_those_of_the_slow_search():
    rng = random.Random(1)
    for _ in range(600):
        texts = [some_words(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.cumsum([0, *map(len, texts)])
        ids = np.array([10 * i + w for i, words in enumerate(texts) for w in words])
        got = [(s, e - s, p) for s, e, p in zip(*(x.tolist() for x in find_runs(ids, bounds[:-1], 6, 4)))]
        assert got == [(low + s, n, p) for low, words in zip(bounds.tolist(), texts) for s, n, p in slow_runs(words)]


def test_long_texts_take_little_time():
    assert [x.tolist() for x in find_runs(np.zeros(300_000, np.int64), np.array([0]), 6, 4)] == [[0], [300_000], [1]]
    part = np.random.default_rng(1).integers(0, 50, 7000)
    assert [x.tolist() for x in find_runs(np.tile(part, 20), np.array([0]), 100, 4)] == [[0], [140_000], [7000]]


def test_documents(spark):
    rows = [(1, "so a b a b a b a b end", {"x": 1}), (2, None, None), (3, " \n", None), (3, "one  two", None), (None, "x\tx x\nx x x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs map<string,int>").coalesce(1)
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs, group_words=3).collect()]
    assert got == [(1, [(1, 8, 2)], "so a b end"), (2, [], ""), (3, [], ""), (3, [], "one two"), (None, [(0, 6, 1)], "x")]
    assert periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, min_periods=3)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a - b b b b b b - c d c d c d"), (2, "-")], "doc_id long, text string")
    one, two = run_report(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 0, 6, 1, 6000) and two[1:6] == (0, None, None, None, None)
    assert two.runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
