"""Exact deduplication against a dictionary of whole texts."""

import hashlib
import re

import pyarrow as pa
import pytest

from stockweave.llm import exact
from stockweave.llm.exact import content_groups, exact_copies


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""), []).append(doc)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        first = True
        for doc in ids:
            out.append((doc, keep, len(ids), doc == keep and first, hashlib.sha256(text.encode()).hexdigest()))
            first = first and doc != keep
    return sorted(out, key=repr)


ODD = [(1, "Same text"), (2, "same TEXT"), (2, "same text"), (3, "É"), (4, "é"), (5, None), (6, ""), (None, "n"), (None, "N"),
       (7, "long " * 100_000), (8, "LONG " * 100_000), (9, "last")]


@pytest.mark.parametrize("table_bytes", [1 << 26, 20_000])
def test_copies_equal_whole_text_groups(spark, table_bytes):
    """A table of 20,000 bytes leaves contents over, so further levels run."""
    docs = spark.createDataFrame([(i, t, 0) for i, t in ODD + [(100 + i, f"text {i % 40}") for i in range(200)]],
                                 "doc_id bigint, text string, size int")
    got = exact_copies(docs, table_bytes=table_bytes)
    assert sorted([tuple(r) for r in got.collect()], key=repr) == expected([(r[0], r[1]) for r in docs.collect()])


@pytest.mark.parametrize("documents", [300, 6000])
def test_levels_do_not_grow_with_the_corpus(spark, monkeypatch, documents):
    levels, bucket_table = [], exact.bucket_table
    monkeypatch.setattr(exact, "bucket_table", lambda size: levels.append(size) or bucket_table(size))
    docs = spark.range(documents).selectExpr("id AS doc_id", "repeat(string(id), 50) AS text")
    assert content_groups(docs, table_bytes=50_000).count() == documents
    assert len(levels) <= 2


def test_full_table_hands_records_on():
    """What does not fit comes out whole, and nothing comes out twice."""
    docs = pa.record_batch([list(range(60)), [b"text %d" % (i % 30) for i in range(60)]], names=["id", "content"])
    rows = [r for b in exact.bucket_table(1000)(exact.combine(iter([docs]))) for r in b.to_pylist()]
    assert len({r["digest"] for r in rows}) == len(rows) == 30 and {r["size"] for r in rows} == {2}
    assert {r["keep"] for r in rows} == set(range(30, 60)) and 0 < sum(r["content"] is None for r in rows) < 30


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
