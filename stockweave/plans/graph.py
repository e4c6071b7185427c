"""Supply-chain graph jobs: counts, paths, reach, recall views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import graph as G
from stockweave.plans.common import load

GRAPH_TABLES = ["suppliers", "batch_lots", "stores", "shoppers", "lot_shipments", "lot_sales"]


def supply_graph(spark: SparkSession, data_dir: str) -> G.PropertyGraph:
    t = {n: load(spark, data_dir, n) for n in GRAPH_TABLES}
    return G.supply_chain_graph(t["suppliers"], t["batch_lots"], t["stores"], t["shoppers"],
                                t["lot_shipments"], t["lot_sales"])


def graph_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.table_counts({n: load(spark, data_dir, n) for n in GRAPH_TABLES})


def lot_store_paths(spark: SparkSession, data_dir: str, min_hops: int = 1, max_hops: int = 3) -> DataFrame:
    return G.lot_paths(load(spark, data_dir, "lot_shipments"), min_hops, max_hops)


def lot_reach_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.lot_reach(load(spark, data_dir, "lot_shipments"))


def vip_recall_triage(spark: SparkSession, data_dir: str, risk: float = 0.75,
                      tiers: tuple[str, ...] = ("PLATINUM", "GOLD")) -> DataFrame:
    return G.vip_recall_triage(supply_graph(spark, data_dir), risk, tiers)


def default_exposed_customer(spark: SparkSession, data_dir: str, risk: float = 0.75) -> str | None:
    """The known customer with the most purchases of lots from suppliers at
    or above ``risk`` (ties: smallest id)."""
    sales = load(spark, data_dir, "lot_sales")
    lots = load(spark, data_dir, "batch_lots").select("batch_id", "supplier_id")
    risky = load(spark, data_dir, "suppliers").filter(F.col("risk_score") >= F.lit(risk)).select("supplier_id")
    known = load(spark, data_dir, "shoppers").select(F.col("customer_id").alias("target_customer_id"))
    row = (sales.join(lots, "batch_id").join(risky, "supplier_id", "left_semi")
                .join(known, "target_customer_id", "left_semi")
                .groupBy("target_customer_id").count()
                .orderBy(F.col("count").desc(), "target_customer_id").first())
    return None if row is None else row[0]


def supplier_co_exposure(spark: SparkSession, data_dir: str, customer_id: str | None = None,
                         risk: float = 0.75) -> DataFrame:
    customer_id = customer_id or default_exposed_customer(spark, data_dir, risk)
    return G.co_exposure(load(spark, data_dir, "lot_sales"), load(spark, data_dir, "batch_lots"),
                         load(spark, data_dir, "suppliers"), load(spark, data_dir, "shoppers"),
                         customer_id, risk)


def default_flagged_lot(spark: SparkSession, data_dir: str) -> str | None:
    """The flagged lot with the most sales (ties: smallest id)."""
    lots = load(spark, data_dir, "batch_lots").filter(
        F.col("qa_inspection_status") == "FLAGGED_HARMFUL_MATERIAL").select("batch_id")
    sales = load(spark, data_dir, "lot_sales").select("batch_id")
    row = (lots.join(sales, "batch_id", "left").groupBy("batch_id")
               .agg(F.count(sales["batch_id"]).alias("n")).orderBy(F.col("n").desc(), "batch_id").first())
    return None if row is None else row[0]


def recall_contacts(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    batch_id = batch_id or default_flagged_lot(spark, data_dir)
    return G.recall_contacts(supply_graph(spark, data_dir), batch_id)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.supplier_scorecard(load(spark, data_dir, "batch_lots"), load(spark, data_dir, "suppliers"))


def recall_360_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.recall_360(supply_graph(spark, data_dir))


def quarantine_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.quarantine_lots(recall_360_view(spark, data_dir))


def intercept_recalled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.intercept_recalled(load(spark, data_dir, "lot_sales"), quarantine_lots(spark, data_dir))


def disruption_radius(spark: SparkSession, data_dir: str, supplier_id: str | None = None,
                      days: float = 2.0) -> DataFrame:
    """Stores at risk when a supplier fails (default: the riskiest supplier
    with lots, ties by smallest id)."""
    if supplier_id is None:
        lots = load(spark, data_dir, "batch_lots").select("supplier_id").distinct()
        row = (load(spark, data_dir, "suppliers").join(lots, "supplier_id", "left_semi")
               .orderBy(F.col("risk_score").desc(), "supplier_id").first())
        supplier_id = row["supplier_id"]
    return G.disruption_radius(supplier_id, load(spark, data_dir, "batch_lots"),
                               load(spark, data_dir, "lot_shipments"), load(spark, data_dir, "store_stock"),
                               load(spark, data_dir, "pos_txn"), days)


def active_recall_dispatch(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Sales of one lot under active recall, for dispatch (default: the
    quarantined lot with the most sales)."""
    view = recall_360_view(spark, data_dir)
    if batch_id is None:
        row = (view.join(quarantine_lots(spark, data_dir), "batch_id", "left_semi")
                   .groupBy("batch_id").count().orderBy(F.col("count").desc(), "batch_id").first())
        batch_id = None if row is None else row["batch_id"]
    return G.active_recalls(view, batch_id)


def recall_pull_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of recalled lots to take off each store's shelves."""
    return G.recall_pull_list(load(spark, data_dir, "batch_lots"), load(spark, data_dir, "lot_shipments"), load(spark, data_dir, "lot_sales"))
