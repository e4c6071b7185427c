"""Data-quality jobs: checkout profile and rule scan, embedding audit, and
parity of two reconciliation routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.operators import inventory as inv_ops
from stockweave.operators import quality as Q
from stockweave.plans.common import load
from stockweave.plans.inventory import _inputs


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile(load(spark, data_dir, "pos_txn"), exclude=("items",))


def transaction_quality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_scan(load(spark, data_dir, "pos_txn"))


def embedding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.embedding_audit(load(spark, data_dir, "embeddings"))


def run_parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status summary of the ledger by the closed-form cover route against
    the slot-by-slot route (running window per position): counts, revenue
    and mean cover per status, with a match flag per status."""
    curve = inv_ops.DemandCurve()
    pos = _inputs(spark, data_dir).positions
    closed = inv_ops.ledger_from_positions(pos, curve)
    slots = inv_ops.shape_demand(inv_ops.expand_slots(pos, curve), curve)
    windowed = inv_ops.ledger_from_curve(pos, inv_ops.depletion_curve(slots, curve, method="window"), curve)
    measures = ["positions", "revenue_usd", "avg_cover_hours"]
    rep = Q.parity_report(inv_ops.status_summary(closed), inv_ops.status_summary(windowed),
                          ["reconciliation_status"], measures)
    return rep.orderBy("reconciliation_status")


def table_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns profiled, rows and columns with nulls for the checkout,
    shopper and product tables."""
    profs = {"pos_txn": Q.profile(load(spark, data_dir, "pos_txn"), exclude=("items",)),
             "shoppers": Q.profile(load(spark, data_dir, "shoppers")),
             "products": Q.profile(load(spark, data_dir, "products"))}
    return Q.profile_summary(profs)
