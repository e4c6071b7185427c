"""Moving and buying stock: transfers between the stores of a region, and orders
for what they cannot cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.operators.inventory import dedup_stock

GROUP = ["region", "item_id"]


def stock_targets(stock: DataFrame, stores: DataFrame, units: DataFrame, cover_days: int) -> DataFrame:
    """On-hand and target stock of each position of a known store. The target
    covers ``cover_days`` of the position's mean daily sales, rounded up."""
    regions = stores.groupBy("store_id").agg(F.min("region").alias("region"))
    days = units.select("business_date").distinct().agg(F.greatest(F.count("*"), F.lit(1)).alias("days"))
    sold = units.groupBy("store_id", "item_id").agg(F.sum("units").alias("sold"))
    need = F.col("sold") * cover_days
    return (dedup_stock(stock).join(F.broadcast(regions), "store_id").join(sold, ["store_id", "item_id"], "left").fillna(0, ["sold"])
            .crossJoin(F.broadcast(days))
            .select("region", "store_id", "item_id", (F.coalesce("shelf_qty", F.lit(0)) + F.coalesce("backroom_qty", F.lit(0))).cast("long").alias("on_hand"),
                    ((need + F.col("days") - 1 - (need + F.col("days") - 1) % F.col("days")) / F.col("days")).cast("long").alias("target")))


def plan_transfers(targets: DataFrame) -> DataFrame:
    """Serve the largest needs of a region and item from its largest surpluses.

    Laid end to end, needs and surpluses are two rows of ranges over the same
    units. Where a need and a surplus overlap, that many units move. Both rows
    are cut at every start of a range, and each piece knows the need and the
    surplus that began last. A region and item has a row per store at most."""
    gap = F.col("target") - F.col("on_hand")
    open_ = targets.filter(F.col("region").isNotNull() & (gap != 0)).select(*GROUP, "store_id", (gap > 0).alias("needs"), F.abs(gap).alias("size"))
    before = Window.partitionBy(*GROUP, "needs").orderBy(F.col("size").desc(), "store_id").rowsBetween(Window.unboundedPreceding, -1)
    group, along = Window.partitionBy(*GROUP), Window.partitionBy(*GROUP).orderBy("start")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    total = lambda needs: F.sum(F.when(F.col("needs") == needs, F.col("size")).otherwise(0)).over(group)
    last = lambda needs: F.last(F.when(F.col("needs") == needs, F.col("store_id")), ignorenulls=True).over(so_far)
    pieces = (open_.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
                   .withColumn("moved", F.least(total(True), total(False)))
                   .select(*GROUP, last(False).alias("from_store_id"), last(True).alias("to_store_id"),
                           (F.least(F.coalesce(F.lead("start").over(along), "moved"), "moved") - F.col("start")).alias("units")))
    return pieces.filter("units > 0").select("region", "item_id", "from_store_id", "to_store_id", F.col("units").cast("long").alias("units"))


def order_units(targets: DataFrame, transfers: DataFrame, lots: DataFrame, suppliers: DataFrame, max_risk: float = 0.75) -> DataFrame:
    """What each position still lacks after the transfers, and the least risky
    supplier with clean lots of the item (null if there is none)."""
    moved = transfers.groupBy(F.col("to_store_id").alias("store_id"), "item_id").agg(F.sum("units").alias("moved"))
    clean = lots.filter(F.col("qa_inspection_status") == "PASSED_CLEAN").select("item_id", "supplier_id").distinct()
    sound = suppliers.filter(F.col("risk_score") < max_risk).select("supplier_id", "risk_score")
    best = (clean.join(F.broadcast(sound), "supplier_id").groupBy("item_id")
                 .agg(F.min(F.struct("risk_score", "supplier_id")).alias("best")).select("item_id", "best.supplier_id"))
    lacking = targets.join(moved, ["store_id", "item_id"], "left").withColumn("units", F.col("target") - F.col("on_hand") - F.coalesce("moved", F.lit(0)))
    return lacking.filter("units > 0").join(best, "item_id", "left").select("store_id", "item_id", "supplier_id", "units")
