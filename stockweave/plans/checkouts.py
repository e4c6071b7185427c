"""Checkout analytics jobs.

Jobs that take a date or time default to the newest one in the data (the
'now' of a history), and jobs that take a store or cashier default to the
busiest one, so they run over whole tables without extra arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators import analytics as A
from stockweave.plans.common import busiest, latest_date, latest_timestamp, load
from stockweave.functions.columns import utc_date
from stockweave.sources.sinks import apply_retention
from stockweave.sources.tables import bounded_scan


def _txn(spark, data_dir):
    return load(spark, data_dir, "pos_txn")


def default_date(txns: DataFrame) -> dt.date:
    return latest_date(txns, "business_date")


def default_as_of(txns: DataFrame) -> dt.datetime:
    return latest_timestamp(txns, "event_timestamp")


def warranty_lookup(spark: SparkSession, data_dir: str, transaction_id: str | None = None) -> DataFrame:
    """Warranty terms of every basket line whose item is in the catalogue."""
    out = A.warranty_lookup(_txn(spark, data_dir), load(spark, data_dir, "products"), transaction_id)
    return out.select("transaction_id", "line_seq", "item_id", "item_name", "unit_price",
                      "warranty_duration_months", "coverage_type", "service_level")


def warranty_status(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                    customer_id=None, store_id=None, payment_method=None) -> DataFrame:
    """Whether each purchased item is still under warranty on ``as_of``
    (default: the newest business date)."""
    txns = _txn(spark, data_dir)
    as_of = as_of or default_date(txns)
    lookup = A.warranty_lookup(txns, load(spark, data_dir, "products"))
    return A.warranty_status(lookup, as_of, customer_id, store_id, payment_method)


def cashier_checkout_log(spark: SparkSession, data_dir: str, cashier: str | None = None,
                         n: int = 10) -> DataFrame:
    """A cashier's earliest checkouts (default: the busiest cashier)."""
    txns = _txn(spark, data_dir)
    cashier = cashier or busiest(txns, "cashier_id", "transaction_id")
    return A.cashier_log(txns, cashier, n)


def intraday_store_revenue(spark: SparkSession, data_dir: str, date: dt.date | None = None,
                           n: int = 20) -> DataFrame:
    """Top stores by net revenue on one business date."""
    txns = _txn(spark, data_dir)
    return A.intraday_revenue(txns, date or default_date(txns), n=n)


def intraday_revenue_by_tender(spark: SparkSession, data_dir: str,
                               date: dt.date | None = None) -> DataFrame:
    """Net revenue per store and payment method on one business date."""
    txns = _txn(spark, data_dir)
    return A.intraday_revenue(txns, date or default_date(txns), by=["payment_method"], n=None).select(
        "store_id", "payment_method", "transactions", "net_revenue", "units")


def net_revenue_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.net_revenue_by_store_day(_txn(spark, data_dir))


def shelf_stock_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.shelf_stock_ratio(load(spark, data_dir, "store_stock"))


def simple_cover_status(spark: SparkSession, data_dir: str, date: dt.date | None = None) -> DataFrame:
    txns = _txn(spark, data_dir)
    return A.simple_cover_status(load(spark, data_dir, "store_stock"), txns, date or default_date(txns))


def gross_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.gross_margin(_txn(spark, data_dir), load(spark, data_dir, "products"))


def store_item_snapshot(spark: SparkSession, data_dir: str, store_id: str | None = None,
                        item_id: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """A store's gross revenue so far today beside one item's stock.
    Defaults: the busiest store, its first stocked item, the newest time."""
    txns = _txn(spark, data_dir)
    stock = load(spark, data_dir, "store_stock")
    store_id = store_id or busiest(txns, "store_id", "transaction_id")
    if item_id is None:
        row = stock.filter(F.col("store_id") == F.lit(store_id)).agg(F.min("item_id")).first()
        item_id = row[0] if row and row[0] is not None else stock.agg(F.min("item_id")).first()[0]
    return A.store_snapshot(txns, stock, store_id, item_id, as_of or default_as_of(txns))


def latest_checkouts(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    t = A.distinct_checkouts(_txn(spark, data_dir), ["event_timestamp", "store_id", "total"])
    return A.latest_rows(t, "event_timestamp", "transaction_id", n)


def approx_daily_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_shoppers(_txn(spark, data_dir))


def checkout_retention_split(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                             days: int = 7) -> DataFrame:
    """Every checkout row marked expired when its event date is before
    ``as_of - days`` (default ``as_of``: the newest event date)."""
    txns = _txn(spark, data_dir)
    if as_of is None:
        as_of = txns.agg(F.max(utc_date(F.col("event_timestamp")))).first()[0]
    return apply_retention(txns, "event_timestamp", days, as_of).select(
        "transaction_id", "event_timestamp", "expired")


def bounded_checkout_scan(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                          start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Checkouts in a time range that always has a bound (default: the 30
    days before the newest checkout)."""
    txns = _txn(spark, data_dir)
    as_of = as_of or default_as_of(txns)
    return bounded_scan(txns, "event_timestamp", as_of, start, end).select(
        "transaction_id", "event_timestamp", "store_id", "total")


def authorization_void_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.authorization_audit(_txn(spark, data_dir))


def cross_sell_partners(spark: SparkSession, data_dir: str, partners: int = 5) -> DataFrame:
    """The products most often bought with each product, beyond chance."""
    return A.cross_sell_partners(_txn(spark, data_dir), partners)
