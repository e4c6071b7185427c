"""Default parameters that suit the data: the newest dates and the busiest ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators.serving import iso_utc
from stockweave.plans.alerts import consolidated_alerts
from stockweave.plans.common import load


def _largest(rows: DataFrame, ids: list[str], size: Column) -> DataFrame:
    """The ids of the largest group, of equal ones the smallest; one row, null
    without groups."""
    best = rows.groupBy(*ids).agg((-size).alias("size")).agg(F.min(F.struct("size", *ids)).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in ids])


def default_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parameter with its value as text: dates and times of the
    newest data, and the busiest store, cashier, flagged lot and customer."""
    txns, sales = load(spark, data_dir, "pos_txn"), load(spark, data_dir, "lot_sales")
    lots, checkouts = load(spark, data_dir, "batch_lots"), F.count_distinct("transaction_id")
    flagged = lots.filter(F.col("qa_inspection_status") == "FLAGGED_HARMFUL_MATERIAL").select("batch_id")
    risky = lots.join(load(spark, data_dir, "suppliers").filter("risk_score >= 0.75"), "supplier_id", "left_semi").select("batch_id")
    buyers = (sales.join(risky, "batch_id", "left_semi").withColumnRenamed("target_customer_id", "customer_id")
                   .join(load(spark, data_dir, "shoppers"), "customer_id", "left_semi"))
    cashier = _largest(txns.filter("store_id IS NOT NULL AND cashier_id IS NOT NULL"), ["store_id", "cashier_id"], checkouts)
    found = [
        (txns.agg(F.max("business_date").alias("d"), F.max("event_timestamp").alias("t")),
         {"date": F.col("d").cast("string"), "as_of": iso_utc(F.col("t")), "warranty_as_of": F.add_months("d", 12).cast("string")}),
        (consolidated_alerts(spark, data_dir).agg(F.max("alert_ts").alias("t")), {"flagged_as_of": iso_utc(F.col("t"))}),
        (_largest(txns.filter("store_id IS NOT NULL"), ["store_id"], checkouts), {"store_id": F.col("store_id")}),
        (cashier, {"cashier_store_id": F.col("store_id"), "cashier_id": F.col("cashier_id"),
                   "prefix": F.concat("store_id", F.lit("#"), "cashier_id", F.lit("#"))}),
        (_largest(sales.join(flagged, "batch_id", "left_semi"), ["batch_id"], F.count("*")), {"batch_id": F.col("batch_id")}),
        (_largest(buyers, ["customer_id"], F.count("*")), {"customer_id": F.col("customer_id")}),
    ]
    rows = None
    for row, values in found:
        own = row.select(F.inline(F.array(*[F.struct(F.lit(name).alias("parameter"), value.alias("value")) for name, value in values.items()])))
        rows = own if rows is None else rows.unionByName(own)
    return rows
