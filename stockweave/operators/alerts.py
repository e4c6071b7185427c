"""Checkout risk: per-checkout features, cashier trailing activity, sliding
windows, model scores and the alerts raised from them.

Every function here works on a batch DataFrame; the stateless ones also work
unchanged on a streaming DataFrame (see ``stockweave.streaming``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators.analytics import distinct_checkouts
from stockweave.operators.common import latest_per_key

ALERT_COLUMNS = ["alert_id", "store_id", "alert_type", "alert_source", "transaction_id",
                 "cashier_id", "discount_pct", "risk_score", "alert_ts"]

ANOMALY_TYPE, ANOMALY_SOURCE = "order_anomaly", "order_anomaly_model"
ABUSE_TYPE, ABUSE_SOURCE = "cashier_promo_abuse", "cashier_abuse_model"
UNSCORED = "FLAG_UNSCORED_PENDING_AUDIT"

HOUR_MICROS = 3_600_000_000
TRAILING_INPUTS = ["store_id", "cashier_id", "event_timestamp", "discount", "subtotal_amount",
                   "manual_discount_flag", "promo_code_applied", "total"]


def order_features(txns: DataFrame) -> DataFrame:
    """Feature row of each checkout for the order-anomaly model."""
    qty = F.aggregate(F.col("items"), F.lit(0).cast("long"),
                      lambda acc, ln: acc + F.coalesce(ln["quantity"].cast("long"), F.lit(0).cast("long")))
    return distinct_checkouts(txns).select(
        "transaction_id", "store_id", "cashier_id",
        F.upper(F.trim("customer_loyalty_tier")).alias("loyalty_tier"),
        F.size("items").cast("int").alias("line_count"),
        qty.alias("total_quantity"),
        "subtotal_amount", "discount", "tax_amount", "total")


def latest_scores(scores: DataFrame, model_name: str) -> DataFrame:
    """One score per transaction for a model: the latest ``scored_at``, ties
    by the larger risk score."""
    s = scores.filter(F.col("model_name") == F.lit(model_name))
    return latest_per_key(s.select("transaction_id", "scored_at", "risk_score", "predicted_label",
                                   "audit_label"),
                          ["transaction_id"], ["scored_at", "risk_score"],
                          ["predicted_label", "audit_label"])


def alert_id(prefix: str, ts: Column, txn: Column) -> Column:
    """Alert id from the event time in epoch milliseconds and the transaction
    id, so ids of alerts raised in the same millisecond do not collide."""
    return F.concat(F.lit(prefix), F.unix_millis(ts).cast("string"), F.lit("-"), txn)


def discount_fraction() -> Column:
    return F.when(F.col("subtotal_amount") != 0, F.col("discount") / F.col("subtotal_amount"))


def is_high_risk(threshold: float = 0.7) -> Column:
    return F.coalesce((F.col("predicted_label") == F.lit("1"))
                      & (F.col("risk_score") >= F.lit(threshold)), F.lit(False))


def order_anomaly_alerts(txns: DataFrame, scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Alerts for checkouts the order-anomaly model labels 1 with risk at
    least ``threshold``."""
    s = latest_scores(scores, ANOMALY_TYPE).select("transaction_id", "risk_score", "predicted_label")
    t = txns.select("transaction_id", "event_timestamp", "store_id", "cashier_id", "discount", "subtotal_amount")
    j = t.join(s, "transaction_id", "inner").filter(is_high_risk(threshold)).distinct()  # replays among the few that are left
    return j.select(
        alert_id("ALT-ANOMALY-", F.col("event_timestamp"), F.col("transaction_id")).alias("alert_id"),
        "store_id", F.lit(ANOMALY_TYPE).alias("alert_type"), F.lit(ANOMALY_SOURCE).alias("alert_source"),
        "transaction_id", "cashier_id", discount_fraction().alias("discount_pct"), "risk_score",
        F.col("event_timestamp").alias("alert_ts"))


def trailing_window_metrics(df: DataFrame, partition: list[str], ts_micros: str,
                            span_micros: int, metrics: dict[str, Column],
                            bucket_spans: int = 4) -> DataFrame:
    """Add trailing-window aggregates over [t - span, t] (both ends inclusive)
    per ``partition``, bounded in memory for hot keys.

    Rows are assigned to time buckets ``bucket_spans`` spans wide; rows in the
    last span of a bucket are also copied into the next bucket as context. A
    window over one partition key and bucket then sees every row its frames
    can reach, so no task holds more than ``bucket_spans + 1`` spans of one
    key however skewed the key is, and only ``1 / bucket_spans`` of the rows
    are copied. Only the original rows are returned.
    """
    width = span_micros * bucket_spans
    bucket = F.floor(F.col(ts_micros) / F.lit(width)).cast("long")
    own = df.withColumn("_bucket", bucket).withColumn("_own", F.lit(True))
    tail = F.col(ts_micros) >= (bucket + 1) * F.lit(width) - F.lit(span_micros)
    ctx = df.filter(tail).withColumn("_bucket", bucket + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(ctx)
    w = (Window.partitionBy(*partition, "_bucket").orderBy(F.col(ts_micros))
               .rangeBetween(-span_micros, 0))
    out = both.select("*", *[expr.over(w).alias(name) for name, expr in metrics.items()])
    return out.filter(F.col("_own")).drop("_bucket", "_own")


def cashier_trailing_features(txns: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each checkout with its cashier's activity over the trailing window:
    transactions, promos (discount > 0), promo rate, manual overrides,
    total discount and 100 x discount / subtotal."""
    return trailing_features(distinct_checkouts(txns.filter(F.col("cashier_id").isNotNull()), TRAILING_INPUTS), seconds)


def trailing_features(checkouts: DataFrame, seconds: int = 3600, marked: str | None = None) -> DataFrame:
    """:func:`cashier_trailing_features` of checkouts without replays. With
    ``marked``, the name of a boolean column, only of those whose trailing
    window holds a marked checkout."""
    base = (checkouts.filter(F.col("cashier_id").isNotNull())
            .select("transaction_id", *TRAILING_INPUTS, *([marked] if marked else []))
            .withColumn("_us", F.unix_micros("event_timestamp")))
    metrics = {
        "txn_count": F.count(F.lit(1)),
        "promo_count": F.count_if(F.col("discount") > 0),
        "manual_override_count": F.count_if(F.col("manual_discount_flag")),
        "_disc": F.sum(F.col("discount").cast("decimal(28,6)")),
        "_sub": F.sum(F.col("subtotal_amount").cast("decimal(28,6)")),
    }
    if marked:
        metrics["_marked"] = F.count_if(F.col(marked))
    w = trailing_window_metrics(base, ["store_id", "cashier_id"], "_us", seconds * 1_000_000, metrics)
    if marked:
        w = w.filter(F.col("_marked") > 0)
    return w.select(
        "transaction_id", "store_id", "cashier_id", "event_timestamp",
        F.col("txn_count").cast("long").alias("txn_count"),
        F.col("promo_count").cast("long").alias("promo_count"),
        F.round(F.col("promo_count") / F.col("txn_count"), 2).alias("promo_rate"),
        F.col("manual_override_count").cast("long").alias("manual_override_count"),
        F.round(F.col("_disc"), 2).cast("double").alias("total_discount_usd"),
        F.round(F.when(F.col("_sub") != 0, F.lit(100.0) * F.col("_disc").cast("double")
                       / F.col("_sub").cast("double")), 2).alias("avg_discount_pct"),
        "discount", "subtotal_amount", "manual_discount_flag", "promo_code_applied", "total")


FEATURE_COLUMNS = ["transaction_id", "store_id", "cashier_id", "event_timestamp", "txn_count",
                   "promo_count", "promo_rate", "manual_override_count", "total_discount_usd",
                   "avg_discount_pct"]


def audit_status(threshold: float = 0.7) -> Column:
    return (F.when(F.col("risk_score").isNull(), F.lit(UNSCORED))
             .when(F.col("risk_score") >= F.lit(threshold), F.lit("review"))
             .otherwise(F.lit("clear")))


def route_cashier_scores(features: DataFrame, scores: DataFrame,
                         threshold: float = 0.7) -> DataFrame:
    """Every feature row with its abuse score and review status; rows
    labelled 1 with risk at least ``threshold`` are alerts with an id."""
    s = latest_scores(scores, "cashier_abuse").select("transaction_id", "risk_score", "predicted_label")
    j = features.join(s, "transaction_id", "left")
    alert = is_high_risk(threshold)
    return j.select(
        "*", audit_status(threshold).alias("audit_status"), alert.alias("is_alert"),
        F.when(alert, alert_id("ALT-ABUSE-", F.col("event_timestamp"), F.col("transaction_id")))
         .alias("alert_id"))


def abuse_alerts(routed: DataFrame) -> DataFrame:
    """Alert rows of the routed abuse scores in the shared alert layout."""
    return routed.filter(F.col("is_alert")).select(
        "alert_id", "store_id", F.lit(ABUSE_TYPE).alias("alert_type"),
        F.lit(ABUSE_SOURCE).alias("alert_source"), "transaction_id", "cashier_id",
        discount_fraction().alias("discount_pct"), "risk_score",
        F.col("event_timestamp").alias("alert_ts"))


def consolidate_alerts(*alerts: DataFrame) -> DataFrame:
    """Alerts of all types in one nine-column table."""
    out = None
    for a in alerts:
        a = a.select(*ALERT_COLUMNS)
        out = a if out is None else out.unionByName(a)
    return out


def override_rate(alerts: DataFrame, by: str = "store_id") -> DataFrame:
    """Share of alerts that are cashier-abuse alerts per ``by`` value."""
    if by not in ("store_id", "cashier_id", "alert_source"):
        raise ValueError("by must be store_id, cashier_id or alert_source")
    return (alerts.groupBy(F.col(by).alias("group_value"))
                  .agg(F.count(F.lit(1)).alias("alerts"),
                       F.count_if(F.col("alert_type") == F.lit(ABUSE_TYPE)).alias("abuse_alerts"))
                  .withColumn("override_rate", F.col("abuse_alerts") / F.col("alerts")))


def alert_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("alert_type", "alert_source").agg(F.count(F.lit(1)).alias("alerts"))


def in_period(ts: Column, as_of: dt.datetime, days: float | None = None,
              hours: float | None = None, minutes: float | None = None,
              open_start: bool = False) -> Column:
    span = dt.timedelta(days=days or 0, hours=hours or 0, minutes=minutes or 0)
    lo = F.lit(as_of - span)
    start = ts > lo if open_start else ts >= lo
    return start & (ts <= F.lit(as_of))


def rank_offenders(alerts: DataFrame, as_of: dt.datetime, days: int = 7,
                   n: int = 20) -> DataFrame:
    """Cashiers ranked by abuse alerts in the trailing days."""
    a = alerts.filter((F.col("alert_type") == F.lit(ABUSE_TYPE))
                      & in_period(F.col("alert_ts"), as_of, days=days))
    agg = (a.groupBy("store_id", "cashier_id")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.round(F.avg("risk_score"), 4).alias("avg_risk_score"),
                 F.max("risk_score").alias("max_risk_score"),
                 F.max("alert_ts").alias("latest_alert_ts")))
    order = [F.col("alert_count").desc(), F.col("avg_risk_score").desc(),
             F.col("store_id").asc_nulls_last(), F.col("cashier_id").asc_nulls_last()]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "store_id", "cashier_id", "alert_count", "avg_risk_score",
                      "max_risk_score", "latest_alert_ts")


def sliding_windows(txns: DataFrame, window_minutes: int = 60, slide_minutes: int = 1) -> DataFrame:
    """Per store, cashier and sliding window: checkouts, manual overrides
    and discount total.

    Checkouts are first reduced per (store, cashier, slide step). The only
    shuffle after that brings each span of steps together with the steps just
    after it, and the windows that start in the span are summed there.
    """
    if window_minutes % slide_minutes:
        raise ValueError("window length must be a multiple of the slide")
    step_s, k = slide_minutes * 60, window_minutes // slide_minutes
    keys = ["store_id", "cashier_id"]
    per_step = (distinct_checkouts(txns.filter(F.col("cashier_id").isNotNull()),
                                   [*keys, "event_timestamp", "manual_discount_flag", "discount"])
                .withColumn("step", F.floor(F.unix_seconds("event_timestamp") / F.lit(step_s)).cast("long"))
                .groupBy(*keys, "step")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("manual_discount_flag")).alias("overrides"),
                     F.sum(F.col("discount").cast("decimal(28,6)")).alias("discounts")))
    # Windows of step s start at s - k + 1 .. s, so in its own span of k steps or the one before.
    span = F.floor(F.col("step") / F.lit(k))
    placed = per_step.withColumn("span", F.explode(F.array(span - 1, span)))
    first, last = F.greatest(F.col("step") - (k - 1), F.col("span") * k), F.least("step", F.col("span") * k + (k - 1))
    agg = (placed.repartition(*keys, "span").withColumn("_start", F.explode(F.when(first <= last, F.sequence(first, last))))
                 .groupBy(*keys, "span", "_start")
                 .agg(F.sum("n").cast("long").alias("txn_count"), F.sum("overrides").cast("long").alias("override_count"),
                      F.sum("discounts").cast("double").alias("discount_total")))
    start = F.timestamp_seconds(F.col("_start") * F.lit(step_s))
    return agg.select(
        "store_id", "cashier_id", start.alias("window_start"),
        (start + F.expr(f"INTERVAL {window_minutes} MINUTES")).alias("window_end"),
        "txn_count", "override_count", "discount_total",
        (F.col("override_count") * F.lit(60.0 / window_minutes)).alias("overrides_per_hour"))


def abuse_candidates(windows: DataFrame, min_overrides: int = 5,
                     min_discount: float = 500.0) -> DataFrame:
    """Windows worth scoring: more than ``min_overrides`` overrides or more
    than ``min_discount`` of discount (both strict)."""
    return windows.filter((F.col("override_count") > min_overrides)
                          | (F.col("discount_total") > F.lit(min_discount)))
