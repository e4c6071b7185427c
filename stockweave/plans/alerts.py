"""Checkout-risk jobs: features, scores, routing and the alert tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import alerts as R
from stockweave.functions.columns import mask_card_number
from stockweave.operators.analytics import distinct_checkouts
from stockweave.plans.common import busiest, latest_timestamp, load


def _txn(spark, data_dir):
    return load(spark, data_dir, "pos_txn")


def _scores(spark, data_dir):
    return load(spark, data_dir, "txn_scores")


def order_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_features(_txn(spark, data_dir))


def order_anomaly_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    return R.order_anomaly_alerts(_txn(spark, data_dir), _scores(spark, data_dir), threshold)


def cashier_trailing_features(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    return R.cashier_trailing_features(_txn(spark, data_dir), seconds).select(*R.FEATURE_COLUMNS)


def routed_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    feats = R.cashier_trailing_features(_txn(spark, data_dir))
    return R.route_cashier_scores(feats, _scores(spark, data_dir), threshold)


def cashier_abuse_routing(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    return routed_scores(spark, data_dir, threshold).select(
        "transaction_id", "store_id", "cashier_id", "risk_score", "predicted_label",
        "audit_status", "is_alert", "alert_id")


def consolidated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    anomaly = R.order_anomaly_alerts(_txn(spark, data_dir), _scores(spark, data_dir))
    abuse = R.abuse_alerts(routed_scores(spark, data_dir))
    return R.consolidate_alerts(anomaly, abuse)


def default_as_of(spark, data_dir) -> dt.datetime:
    return latest_timestamp(_txn(spark, data_dir), "event_timestamp")


def alert_override_rate(spark: SparkSession, data_dir: str, by: str = "store_id") -> DataFrame:
    return R.override_rate(consolidated_alerts(spark, data_dir), by)


def alert_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alert_counts(consolidated_alerts(spark, data_dir))


def offender_ranking(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                     days: int = 7, n: int = 20) -> DataFrame:
    as_of = as_of or default_as_of(spark, data_dir)
    return R.rank_offenders(consolidated_alerts(spark, data_dir), as_of, days, n)


def recent_store_alerts(spark: SparkSession, data_dir: str, store_id: str | None = None,
                        as_of: dt.datetime | None = None, hours: int = 24) -> DataFrame:
    """A store's alerts in the trailing hours, newest first (default: the
    store with the most alerts, at the newest checkout time)."""
    alerts = consolidated_alerts(spark, data_dir)
    store_id = store_id or busiest(alerts, "store_id")
    as_of = as_of or default_as_of(spark, data_dir)
    return (alerts.filter((F.col("store_id") == F.lit(store_id))
                          & R.in_period(F.col("alert_ts"), as_of, hours=hours, open_start=True))
                  .select("alert_id", "alert_type", "cashier_id", "risk_score", "alert_ts")
                  .orderBy(F.col("alert_ts").desc(), "alert_id"))


def live_vs_baseline_rates(spark: SparkSession, data_dir: str,
                           as_of: dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Each cashier's latest trailing-hour promo and override rates beside
    their share of abuse alerts over the trailing days."""
    as_of = as_of or default_as_of(spark, data_dir)
    feats = R.cashier_trailing_features(_txn(spark, data_dir)).filter(
        F.col("event_timestamp") <= F.lit(as_of))
    live = (feats.groupBy("store_id", "cashier_id")
                 .agg(F.max(F.struct("event_timestamp", "transaction_id", "promo_rate",
                                     "manual_override_count", "txn_count")).alias("_l"))
                 .select("store_id", "cashier_id",
                         F.col("_l.promo_rate").alias("live_promo_rate"),
                         (F.col("_l.manual_override_count") / F.col("_l.txn_count")).alias("live_override_rate")))
    alerts = consolidated_alerts(spark, data_dir).filter(
        R.in_period(F.col("alert_ts"), as_of, days=days))
    base = R.override_rate(alerts, "cashier_id").select(
        F.col("group_value").alias("cashier_id"), F.col("override_rate").alias("baseline_rate"))
    return (live.join(base, "cashier_id", "left")
                .select("store_id", "cashier_id", "live_promo_rate", "live_override_rate", "baseline_rate",
                        (F.lit(100.0) * (F.col("live_override_rate") - F.col("baseline_rate"))).alias("gap_pp")))


def top_offender_audit(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                       days: int = 7) -> DataFrame:
    """Checkouts of the top-ranked offender in the trailing days, cards masked."""
    as_of = as_of or default_as_of(spark, data_dir)
    top = offender_ranking(spark, data_dir, as_of, days, n=1).select("store_id", "cashier_id")
    txns = distinct_checkouts(_txn(spark, data_dir).filter(
        R.in_period(F.col("event_timestamp"), as_of, days=days)))
    cond = (txns["store_id"].eqNullSafe(top["store_id"])) & (txns["cashier_id"].eqNullSafe(top["cashier_id"]))
    return txns.join(F.broadcast(top), cond, "left_semi").select(
        "transaction_id", "store_id", "cashier_id", "event_timestamp", "total",
        mask_card_number(F.col("card_number")).alias("card_masked"))


def cashier_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sliding_windows(_txn(spark, data_dir))


def abuse_candidate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.abuse_candidates(R.sliding_windows(_txn(spark, data_dir))).select(
        "store_id", "cashier_id", "window_start", "override_count", "discount_total")


def partitioned_alert_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the alert table in daily partitions clustered by alert type and
    store (overwriting only the days written) and read it back; a filter on
    ``alert_date`` then prunes to the matching folders."""
    import uuid

    from stockweave.session import shared_folder
    from stockweave.sources.sinks import write_partitioned
    target = target or f"{shared_folder(spark)}/partitioned_alerts/{uuid.uuid4().hex}"
    alerts = consolidated_alerts(spark, data_dir).withColumn("alert_date", F.to_date("alert_ts"))
    write_partitioned(alerts, target, "alert_date", ["alert_type", "store_id"])
    return spark.read.parquet(target).select("alert_id", "alert_type", "store_id", "alert_ts", "alert_date")
