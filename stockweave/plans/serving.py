"""Serving-table jobs: cashier stats rows, salted keys, cells, enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import alerts as R
from stockweave.operators import serving as S
from stockweave.plans.alerts import consolidated_alerts, default_as_of, routed_scores
from stockweave.plans.common import busiest, load


def cashier_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cashier_stats_rows(routed_scores(spark, data_dir))


def latest_cashier_stats(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    return S.latest_cashier_stats(cashier_stats_rows(spark, data_dir), prefix)


def row_key_prefix_scan(spark: SparkSession, data_dir: str, prefix: str | None = None,
                        n: int = 20) -> DataFrame:
    """First rows of the cashier stats table under a key prefix (default:
    the busiest store's prefix)."""
    rows = cashier_stats_rows(spark, data_dir)
    if prefix is None:
        prefix = busiest(rows, "store_id") + "#"
    return S.prefix_scan(rows, prefix, n).select(
        "row_key", F.col("stats.risk_score").alias("risk_score"),
        F.col("flags.audit_status").alias("audit_status"))


def stats_cell_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cashier_stats_rows(spark, data_dir).dropDuplicates(["row_key"])
    return S.encode_cells(rows, "row_key", ["stats", "flags"])


def salted_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.salted_keys(load(spark, data_dir, "pos_txn"))


def salt_bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.salt_balance(load(spark, data_dir, "stores"))


def enriched_transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = S.export_transactions(load(spark, data_dir, "pos_txn"))
    return S.enrich_transactions(tx, S.export_alerts(consolidated_alerts(spark, data_dir)))


def recent_flagged_transactions(spark: SparkSession, data_dir: str,
                                as_of: dt.datetime | None = None, minutes: int = 10) -> DataFrame:
    as_of = as_of or default_as_of(spark, data_dir)
    txns, scores = load(spark, data_dir, "pos_txn"), load(spark, data_dir, "txn_scores")
    # Alerts of the span depend on the hour before it at most, so older checkouts are not read.
    hour = txns.filter(R.in_period(F.col("event_timestamp"), as_of, minutes=minutes + 60))
    recent = hour.filter(R.in_period(F.col("event_timestamp"), as_of, minutes=minutes))
    abuse = R.abuse_alerts(R.route_cashier_scores(R.cashier_trailing_features(hour), scores))
    alerts = R.consolidate_alerts(R.order_anomaly_alerts(recent, scores), abuse)
    return S.recent_flagged(S.enrich_transactions(S.export_transactions(recent), S.export_alerts(alerts)), as_of, minutes)
