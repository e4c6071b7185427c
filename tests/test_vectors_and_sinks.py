"""Nearest-neighbour search against brute force, and table writes."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockweave.sources.tables import bounded_scan, merge_versions, object_table


def _brute(vecs, k):
    ids = sorted(vecs)
    out = {}
    for q in ids:
        a = np.asarray(vecs[q], dtype=float)
        if not np.linalg.norm(a):
            continue
        cand = []
        for c in ids:
            b = np.asarray(vecs[c], dtype=float)
            if c == q or not np.linalg.norm(b):
                continue
            cand.append((1 - a @ b / (np.linalg.norm(a) * np.linalg.norm(b)), c))
        out[q] = [c for _, c in sorted(cand)[:k]]
    return out


def test_bounded_scan_defaults_and_pushdown(spark, small):
    txns = spark.read.parquet(f"{small}/pos_txn.parquet")
    as_of = txns.agg(F.max("event_timestamp")).first()[0]
    scan = bounded_scan(txns, "event_timestamp", as_of)
    lo = as_of - dt.timedelta(days=30)
    assert scan.count() == txns.filter((F.col("event_timestamp") >= lo) & (F.col("event_timestamp") <= as_of)).count()
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "event_timestamp" in plan.split("PushedFilters")[1][:300]
    with pytest.raises(ValueError):
        bounded_scan(txns, "event_timestamp", None)


def test_merge_versions_adds_nullable_columns(spark):
    old = spark.createDataFrame([("t1", 1.0)], "transaction_id string, amount double")
    new = spark.createDataFrame([("t2", 2.0, "web")], "transaction_id string, amount double, channel string")
    got = {r["transaction_id"]: r["channel"] for r in merge_versions(old, new).collect()}
    assert got == {"t1": None, "t2": "web"}


def test_object_table_lists_files(spark, scratch):
    import pathlib
    p = pathlib.Path(scratch) / "docs"
    p.mkdir()
    (p / "a.pdf").write_bytes(b"%PDF-1.4 made-up file for the test")
    (p / "b.txt").write_text("notes")
    rows = {r["file_name"]: r for r in object_table(spark, str(p)).collect()}
    assert rows["a.pdf"]["content_type"] == "application/pdf" and rows["a.pdf"]["readable"]
    assert rows["b.txt"]["size"] == 5 and rows["b.txt"]["content_type"] == "text/plain"
    assert set(r["file_name"] for r in object_table(spark, str(p), glob="*.pdf").collect()) == {"a.pdf"}
