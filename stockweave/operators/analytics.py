"""Retail analytics over conformed checkouts, stock and the product catalogue.

Checkout tables may carry replays of a transaction (identical rows); every
metric here counts a transaction once, via :func:`distinct_checkouts`.
Money sums go through decimals so that rounding to cents is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockweave.functions.columns import (
    STATUS_CRITICAL, STATUS_MONITOR, STATUS_NORMAL, net_revenue, simple_cover_hours, total_on_hand, utc_day_start,
)
from stockweave.functions.columns import shelf_stock_ratio as shelf_stock_ratio_pct
from stockweave.operators.common import distinct_by_key, latest_per_key


def distinct_checkouts(txns: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per transaction_id; replays are identical copies.

    Because copies are identical, row filters may run before this dedup with
    the same result; callers filter first so the predicates reach the scan
    and the dedup shuffles only the rows that are kept. With ``cols`` only
    those columns (and the id) are kept and the dedup is a hash aggregate
    over them, cheaper than keeping a first value of every column."""
    if cols is None:
        return distinct_by_key(txns, "transaction_id")
    return txns.select(*dict.fromkeys(["transaction_id", *cols])).distinct()


def cents_sum(c: Column) -> Column:
    """Exact sum of money values rounded to cents, as a double."""
    return F.round(F.sum(c.cast("decimal(28,6)")), 2).cast("double")


def basket_lines(txns: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per basket line with the line fields flattened next to the
    given transaction columns."""
    cols = cols or ["transaction_id"]
    return (txns.select(*cols, F.explode("items").alias("ln"))
                .select(*cols, "ln.*"))


def warranty_lookup(txns: DataFrame, products: DataFrame,
                    transaction_id: str | None = None) -> DataFrame:
    """Warranty terms for every basket line whose item is in the catalogue."""
    if transaction_id is not None:
        txns = txns.filter(F.col("transaction_id") == F.lit(transaction_id))
    t = distinct_checkouts(txns, ["business_date", "customer_id", "store_id", "payment_method", "items"])
    lines = basket_lines(t, ["transaction_id", "business_date", "customer_id",
                             "store_id", "payment_method"])
    cat = products.select(F.col("product_id").alias("item_id"), "warranty_duration_months",
                          "coverage_type", "service_level")
    return lines.join(cat, "item_id", "inner").select(
        "transaction_id", "line_seq", "item_id", "item_name", "unit_price",
        "warranty_duration_months", "coverage_type", "service_level",
        "business_date", "customer_id", "store_id", "payment_method")


def months_between_boundaries(later: Column, earlier: Column) -> Column:
    """Calendar month boundaries crossed between two dates."""
    return (F.lit(12) * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")


def warranty_status(lookup: DataFrame, as_of: dt.date, customer_id=None,
                    store_id=None, payment_method=None) -> DataFrame:
    """COVERED while the months elapsed are within the warranty duration,
    else EXPIRED (also when the duration is unknown)."""
    df = lookup.filter(F.col("business_date").isNotNull())
    for col, val in (("customer_id", customer_id), ("store_id", store_id),
                     ("payment_method", payment_method)):
        if val is not None:
            df = df.filter(F.col(col) == F.lit(val))
    months = months_between_boundaries(F.lit(as_of), F.col("business_date"))
    return df.select(
        "transaction_id", "line_seq", "item_id", "business_date",
        months.alias("months_elapsed"), "warranty_duration_months",
        F.when(months <= F.col("warranty_duration_months"), F.lit("COVERED"))
         .otherwise(F.lit("EXPIRED")).alias("status"))


def cashier_log(txns: DataFrame, cashier: str, n: int = 10) -> DataFrame:
    """A cashier's earliest checkouts in time order."""
    cols = ["event_timestamp", "store_id", "pos_terminal_id", "cashier_id", "payment_method", "total"]
    return (distinct_checkouts(txns.filter(F.col("cashier_id") == F.lit(cashier)), cols)
            .select("transaction_id", *cols)
            .orderBy("event_timestamp", "transaction_id").limit(n))


def intraday_revenue(txns: DataFrame, date: dt.date, by: list[str] | None = None,
                     n: int | None = 20) -> DataFrame:
    """Per store (and optional extra keys) for one business date:
    transactions, net revenue (no filter on total) and units."""
    by = ["store_id"] + (by or [])
    need = by + ["subtotal_amount", "discount", "tax_amount", "total_quantity"]
    out = (distinct_checkouts(txns.filter(F.col("business_date") == F.lit(date)), need)
           .groupBy(*by)
           .agg(F.count(F.lit(1)).alias("transactions"),
                cents_sum(net_revenue(positive_only=False)).alias("net_revenue"),
                F.sum("total_quantity").cast("long").alias("units")))
    if n is not None:
        out = out.orderBy(F.col("net_revenue").desc(), *by).limit(n)
    return out


def net_revenue_by_store_day(txns: DataFrame) -> DataFrame:
    """Glossary net revenue per store and business date over checkouts with
    a positive total."""
    need = ["business_date", "store_id", "subtotal_amount", "discount", "tax_amount", "total"]
    return (distinct_checkouts(txns.filter(F.col("business_date").isNotNull() & (F.col("total") > 0)), need)
            .groupBy("business_date", "store_id")
            .agg(cents_sum(net_revenue(positive_only=True)).alias("net_revenue"),
                 F.count(F.lit(1)).alias("transactions")))


def dedup_stock_counts(stock: DataFrame) -> DataFrame:
    """One stock row per (store_id, item_id): largest shelf, backroom and
    opening counts, nulls smallest."""
    return latest_per_key(stock.select("store_id", "item_id", "shelf_qty", "backroom_qty", "opening_qty"),
                          ["store_id", "item_id"], ["shelf_qty", "backroom_qty", "opening_qty"], [])


def shelf_stock_ratio(stock: DataFrame) -> DataFrame:
    """Shelf share of on-hand stock per store and item, in percent."""
    s = dedup_stock_counts(stock)
    return s.select("store_id", "item_id", total_on_hand().cast("int").alias("total_on_hand"),
                    shelf_stock_ratio_pct().alias("shelf_pct"))


def simple_cover_status(stock: DataFrame, txns: DataFrame, date: dt.date,
                        trading_hours: float = 12.0) -> DataFrame:
    """Glossary cover per store and item on one date: on-hand over units sold
    per trading hour, with status thresholds 6 and 12."""
    s = dedup_stock_counts(stock).withColumn("on_hand", F.col("shelf_qty") + F.col("backroom_qty"))
    sold = (basket_lines(distinct_checkouts(txns.filter(F.col("business_date") == F.lit(date)),
                                            ["store_id", "items"]), ["store_id"])
            .groupBy("store_id", "item_id").agg(F.sum("quantity").cast("long").alias("units_sold")))
    j = s.join(sold, ["store_id", "item_id"], "left").withColumn(
        "units_sold", F.coalesce(F.col("units_sold"), F.lit(0)).cast("long"))
    cover = simple_cover_hours("on_hand", "units_sold", trading_hours)
    status = (F.when(F.col("cover_hours") <= 6.0, F.lit(STATUS_CRITICAL))
               .when(F.col("cover_hours") <= 12.0, F.lit(STATUS_MONITOR))
               .otherwise(F.lit(STATUS_NORMAL)))
    return (j.withColumn("cover_hours", cover.cast("double"))
             .select("store_id", "item_id", "units_sold", "cover_hours", status.alias("status")))


def gross_margin(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods and gross margin per product category; lines
    without a product or with unknown cost are left out."""
    lines = basket_lines(distinct_checkouts(txns, ["items"])).drop("category")
    cat = products.select(F.col("product_id").alias("item_id"), "category", "unit_cost_usd")
    j = lines.join(cat, "item_id", "inner").filter(F.col("unit_cost_usd").isNotNull())
    rev = F.col("quantity") * F.col("unit_price") - F.col("item_discount")
    cogs = F.col("quantity") * F.col("unit_cost_usd")
    agg = j.groupBy("category").agg(F.sum(rev).alias("revenue"), F.sum(cogs).alias("cogs"))
    return agg.select("category", "revenue", "cogs",
                      F.when(F.col("revenue") != 0,
                             (F.col("revenue") - F.col("cogs")) / F.col("revenue")).alias("gross_margin"))


def store_snapshot(txns: DataFrame, stock: DataFrame, store_id: str, item_id: str,
                   as_of: dt.datetime) -> DataFrame:
    """Exactly one row: a store's gross revenue so far on the day of
    ``as_of`` beside one item's shelf and backroom counts."""
    spark = txns.sparkSession
    rev = (distinct_checkouts(txns.filter((F.col("store_id") == F.lit(store_id))
                                          & (F.col("event_timestamp") >= utc_day_start(as_of))
                                          & (F.col("event_timestamp") <= F.lit(as_of))), ["total"])
           .agg(F.coalesce(cents_sum(F.col("total")), F.lit(0.0)).alias("gross_revenue_usd")))
    st = (latest_per_key(stock.filter((F.col("store_id") == F.lit(store_id))
                                      & (F.col("item_id") == F.lit(item_id)))
                              .select("store_id", "item_id", "shelf_qty", "backroom_qty"),
                         ["store_id", "item_id"], ["shelf_qty", "backroom_qty"], [])
          )
    key = spark.createDataFrame([(store_id, item_id)], "store_id string, item_id string")
    return (key.crossJoin(rev).join(st, ["store_id", "item_id"], "left")
               .select("store_id", "item_id", "gross_revenue_usd", "shelf_qty", "backroom_qty"))


def latest_rows(df: DataFrame, ts_col: str, tie_col: str, n: int = 20) -> DataFrame:
    """The newest ``n`` rows by ``ts_col``, ties by ``tie_col`` descending."""
    return df.orderBy(F.col(ts_col).desc(), F.col(tie_col).desc()).limit(n)


def daily_shoppers(txns: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct identified shoppers per store and business date.

    Uses mergeable HLL sketches (exact for small groups, about 0.8% relative
    error at ``lg_k=14``), so the result can be rolled up without rescanning.
    """
    return (txns.filter(F.col("customer_id").isNotNull() & F.col("business_date").isNotNull())
                .groupBy("business_date", "store_id")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("long")
                     .alias("shoppers")))


def authorization_audit(txns: DataFrame) -> DataFrame:
    """Card payments: captured ones proceed to receipt, all others are voided."""
    return (distinct_checkouts(txns.filter(F.col("payment_method") != F.lit("CASH")), ["store_id", "auth_status"])
            .select("transaction_id", "store_id", "auth_status",
                    F.when(F.col("auth_status") == F.lit("CAPTURED"), F.lit("RECEIPT"))
                     .otherwise(F.lit("VOID")).alias("action")))


def rank_rows(df: DataFrame, order: list[Column]) -> DataFrame:
    """Prefix a 1-based ``rank`` column in the given order (for short,
    already limited results)."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")



def cross_sell_partners(txns: DataFrame, partners: int = 5) -> DataFrame:
    """For each item, those most often in a basket with it among the ones that
    meet it more often than chance would have it.

    A basket is the set of items bought on a checkout; returned lines do not
    count. Pairs are formed within a basket and counted before any shuffle."""
    bought = F.transform(F.filter("items", lambda line: line["item_id"].isNotNull() & (line["quantity"] > 0)), lambda line: line["item_id"])
    baskets = distinct_checkouts(txns, ["items"]).select(F.array_distinct(bought).alias("basket")).filter(F.size("basket") > 0)
    single = baskets.select(F.explode("basket").alias("item_id")).groupBy("item_id").agg(F.count("*").cast("decimal(19,0)").alias("n"))
    pairs = (baskets.select("basket", F.explode("basket").alias("item_id")).select("item_id", F.explode("basket").alias("partner_item_id"))
                    .filter(F.col("item_id") != F.col("partner_item_id")).groupBy("item_id", "partner_item_id").agg(F.count("*").alias("baskets_together")))
    known = (pairs.join(single.withColumnRenamed("n", "n_item"), "item_id")
                  .join(single.select(F.col("item_id").alias("partner_item_id"), F.col("n").alias("n_partner")), "partner_item_id")
                  .crossJoin(F.broadcast(baskets.agg(F.count("*").cast("decimal(19,0)").alias("n_all")))))
    together = F.col("baskets_together").cast("decimal(19,0)")
    order = Window.partitionBy("item_id").orderBy(F.col("baskets_together").desc(), "partner_item_id")
    ranked = known.filter(together * F.col("n_all") > F.col("n_item") * F.col("n_partner")).withColumn("rank", F.row_number().over(order))
    n_item, n_partner, n_all = (F.col(c).cast("double") for c in ("n_item", "n_partner", "n_all"))
    return ranked.filter(F.col("rank") <= partners).select(
        "item_id", "rank", "partner_item_id", "baskets_together", (F.col("baskets_together") / n_item).alias("confidence"),
        (F.col("baskets_together") * n_all / (n_item * n_partner)).alias("lift"))
