"""Jobs without reference SQL checked against plain Python over the same rows."""

import datetime as dt
import json
import math
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

TXN_RE = re.compile(r"^TXN-\d{8}-\d{7}$")
STORE_RE = re.compile(r"^STORE_\d{3,4}$")


def _parse_ts(s):
    if s is None:
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        pass
    try:
        return dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None


def _violations(r):
    out = set()
    if r["transaction_id"] is None or not TXN_RE.match(r["transaction_id"]):
        out.add("transaction_id")
    if r["store_id"] is None or not STORE_RE.match(r["store_id"]):
        out.add("store_id")
    if _parse_ts(r["event_timestamp"]) is None:
        out.add("event_timestamp")
    if r["business_date"] is not None:
        try:
            dt.datetime.strptime(r["business_date"], "%Y-%m-%d")
        except ValueError:
            out.add("business_date")
    amt = r["total_amount_usd"]
    if amt is None or (isinstance(amt, float) and math.isnan(amt)) or amt < 0:
        out.add("total_amount_usd")
    items = None
    if r["items"] is not None:
        try:
            items = json.loads(r["items"])
        except ValueError:
            items = None
    if not isinstance(items, list) or not items:
        out.add("items")
    if isinstance(items, list):
        if any(not isinstance(x, dict) or x.get("item_id") is None for x in items):
            out.add("item_id")
        if any(not isinstance(x, dict) or x.get("quantity") is None or x.get("quantity") < 1 for x in items):
            out.add("quantity")
    return sorted(out)


def test_column_profile_matches_pandas(spark, small):
    from stockweave.plans import quality
    got = {r["column_name"]: r for r in quality.column_profile(spark, small).collect()}
    pdf = pd.read_parquet(f"{small}/pos_txn.parquet").drop(columns=["items"])
    assert set(got) == set(pdf.columns)
    for c in pdf.columns:
        s = pdf[c]
        g = got[c]
        assert g["rows"] == len(s)
        assert g["null_ratio"] == pytest.approx(s.isna().mean())
        assert g["distinct_count"] == s.dropna().nunique()


def test_salted_keys_match_python(spark, odd):
    from stockweave.plans import serving
    rows = serving.salted_row_keys(spark, odd).collect()
    txns = {r["transaction_id"]: r for r in spark.read.parquet(f"{odd}/pos_txn.parquet").collect()}
    assert len(rows) == len(txns)
    for r in rows:
        t = txns[r["transaction_id"]]
        salt = format(zlib.crc32(t["store_id"].encode("utf-8")) % 16, "02x")
        ts = t["event_timestamp"].replace(tzinfo=dt.timezone.utc) if t["event_timestamp"].tzinfo is None else t["event_timestamp"]
        micros = int(round(ts.timestamp() * 1_000_000))
        assert r["row_key"] == f"{salt}#STORE#{t['store_id']}#TXN#{t['transaction_id']}#TS#{2**63 - 1 - micros:019d}"


def test_cells_round_trip_on_stats_rows(spark, small):
    from stockweave.operators import serving as S
    from stockweave.plans import serving as P
    rows = P.cashier_stats_rows(spark, small).dropDuplicates(["row_key"])
    enc = S.encode_cells(rows, "row_key", ["stats", "flags"])
    dec = S.decode_cells(enc, "row_key", {"stats": rows.schema["stats"].dataType, "flags": rows.schema["flags"].dataType})
    a, b = rows.select("row_key", "stats", "flags").alias("a"), dec.alias("b")
    j = a.join(b, "row_key")
    assert j.count() == rows.count()
    assert j.filter(~(F.col("a.stats").eqNullSafe(F.col("b.stats")) & F.col("a.flags").eqNullSafe(F.col("b.flags")))).count() == 0


def test_warranty_policy_flags_match_python(spark, small):
    from stockweave.plans import documents as P
    got = {r["product_id"]: r for r in P.warranty_policy_flags(spark, small).collect()}
    for r in spark.read.parquet(f"{small}/products.parquet").select("product_id", "warranty_text").collect():
        text = (r["warranty_text"] or "").lower()
        for name, (inc, exc) in P.POLICY_RULES.items():
            want = bool(re.search(inc, text)) and not (exc and re.search(exc, text))
            assert got[r["product_id"]][name] == want


def test_disruption_radius_matches_pandas(spark, small):
    from stockweave.plans import graph as P
    lots = pd.read_parquet(f"{small}/batch_lots.parquet")
    sups = pd.read_parquet(f"{small}/suppliers.parquet")
    sup = sups[sups.supplier_id.isin(lots.supplier_id)].sort_values(["risk_score", "supplier_id"],
                                                                    ascending=[False, True]).supplier_id.iloc[0]
    got = {(r["store_id"], r["item_id"]): r for r in P.disruption_radius(spark, small, supplier_id=sup, days=1e9).collect()}
    ships = pd.read_parquet(f"{small}/lot_shipments.parquet")
    served = ships.merge(lots[lots.supplier_id == sup][["batch_id", "item_id"]], left_on="source_batch_id",
                         right_on="batch_id")[["target_store_id", "item_id"]].drop_duplicates()
    txns = pd.read_parquet(f"{small}/pos_txn.parquet").drop_duplicates("transaction_id")
    txns = txns[txns.business_date.notna()]
    n_days = txns.business_date.nunique()
    sold = {}
    for store, items in zip(txns.store_id, txns["items"]):
        for ln in items:
            if ln["quantity"] is not None:
                sold[(store, ln["item_id"])] = sold.get((store, ln["item_id"]), 0) + ln["quantity"]
    want = {(s, i) for s, i in zip(served.target_store_id, served.item_id) if sold.get((s, i), 0) > 0}
    assert set(got) == want
    for key in want:
        assert got[key]["avg_daily_units"] == pytest.approx(sold[key] / n_days)
