"""Repeated passages against a search of every window in order."""

import random

import pytest

from stockweave.llm import passages
from stockweave.llm.passages import drop_repeated_passages


def expected(rows, length):
    first, out = {}, []
    for doc, text in sorted(rows, key=lambda r: -2**63 if r[0] is None else r[0]):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], (doc, i))
            first[data[i:i + length]] = min(first[data[i:i + length]], (doc, i), key=lambda x: (-2**63 if x[0] is None else x[0], x[1]))
    for doc, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] != (doc, i):
                gone.update(range(i, i + length))
        out.append((doc, len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out, key=repr)


def compare(docs, length, **options):
    rows = [(r[0], r[1]) for r in docs.select("doc_id", "text").collect()]
    got = drop_repeated_passages(docs, length, **options).collect()
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in got)
    assert all(a.end < b.start for r in got for a, b in zip(r.removed, r.removed[1:]))
    want = expected(rows, length)
    assert sorted([(r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), bytes(r.kept)) for r in got], key=repr) == want
    return want


@pytest.mark.parametrize("hot,spread,piece", [(20_000, 64, 1 << 22), (3, 2, 150)])
def test_bytes_equal_window_search(spark, monkeypatch, hot, spread, piece):
    """Low limits deal buckets out by window and scan texts in pieces."""
    monkeypatch.setattr(passages, "SPREAD", spread)
    monkeypatch.setattr(passages, "PIECE", piece)
    random.seed(6)
    noise = lambda n: "".join(random.choices("abcdefgh é", k=n))
    shared = [noise(random.choice([50, 90, 130, 400])) for _ in range(6)]
    rows = [(i, "".join(random.choice([noise(random.randrange(80)), random.choice(shared)]) for _ in range(6))) for i in range(60)]
    rows += [(60 + i, "start " + shared[-1] + noise(60)) for i in range(20)]
    rows += [(100, None), (101, ""), (102, "ab" * 400), (103, "x" * 350), (104, "x" * 99), (105, rows[3][1]), (105, rows[3][1]), (None, rows[5][1])]
    # A window of 100 bytes has 69 grams: its repeats may lie just inside, at or beyond that distance.
    rows += [(110 + n, "".join(random.choices("abcdefgh ", k=n)) * 5) for n in (68, 69, 70)]
    want = compare(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, removed int").repartition(5), 100, hot=hot)
    assert sum(w[2] > 0 for w in want) > 20


def test_given_documents(spark, small):
    want = compare(spark.read.parquet(f"{small}/documents.parquet"), 100)
    assert any(w[2] for w in want)


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
