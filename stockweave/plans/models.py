"""Model jobs: order-anomaly scoring and the cashier-abuse classifier."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import alerts as R
from stockweave.operators import models as M
from stockweave.plans.common import load
from stockweave.session import shared_folder


def order_training_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(model inputs of every checkout, those with the outside service's label)."""
    txns = load(spark, data_dir, "pos_txn")
    extra = txns.select("transaction_id", "manual_discount_flag", "promo_code_applied").dropDuplicates(["transaction_id"])
    feats = M.order_model_frame(R.order_features(txns).join(extra, "transaction_id"))
    labels = (R.latest_scores(load(spark, data_dir, "txn_scores"), R.ANOMALY_TYPE)
              .filter(F.col("predicted_label").isin("0", "1"))
              .select("transaction_id", F.col("predicted_label").cast("double").alias("label")))
    return feats, feats.join(labels, "transaction_id")


def order_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every checkout's feature row with a logistic model fitted to the
    labels the outside order-anomaly service assigned (latest score per
    transaction); adds predicted_label and the probability of class 1."""
    feats, labelled = order_training_frame(spark, data_dir)
    model = M.fit(labelled, M.ORDER_FEATURES)
    return M.score(model, feats, M.ORDER_FEATURES).select(
        "transaction_id", "store_id", "cashier_id", "predicted_label", "risk_score")


def abuse_training_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(all feature rows, audited rows with a label). Training and scoring read
    the features several times, so they are worked out once and stored."""
    stored = f"{shared_folder(spark)}/abuse-features-{uuid.uuid4().hex}"
    rows = M.abuse_model_frame(R.cashier_trailing_features(load(spark, data_dir, "pos_txn")))
    rows.select("transaction_id", "cashier_id", *M.ABUSE_FEATURES).write.parquet(stored)
    feats = spark.read.parquet(stored)
    audits = (R.latest_scores(load(spark, data_dir, "txn_scores"), "cashier_abuse")
              .filter(F.col("audit_label").isNotNull())
              .select("transaction_id", F.col("audit_label").cast("double").alias("label")))
    return feats, feats.join(audits, "transaction_id")


def cashier_abuse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the abuse classifier on audited checkouts and score every
    checkout with its risk probability."""
    feats, train = abuse_training_frame(spark, data_dir)
    model = M.fit(train, M.ABUSE_FEATURES)
    return M.score(model, feats, M.ABUSE_FEATURES).select("transaction_id", "risk_score", "predicted_label")


def cashier_abuse_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> M.CrossValidation:
    """Cross-validated AUC of the abuse classifier, folds grouped by cashier."""
    _, train = abuse_training_frame(spark, data_dir)
    return M.grouped_cv_auc(train.cache(), M.ABUSE_FEATURES, "cashier_id", folds)
