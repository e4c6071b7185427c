"""Refreshing the stored stock ledger after late and corrected checkouts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.functions.columns import STATUS_CRITICAL
from stockweave.operators import inventory as inv_ops
from stockweave.plans.common import load, scalar
from stockweave.session import shared_folder
from stockweave.sources.commits import CommittedTables

KEY = ["business_date", "store_id", "item_id"]


def _of(date: dt.date) -> str:
    return f"ledger@{date}"


def _store(tables: CommittedTables, ledger: DataFrame) -> dict[str, list[str]]:
    """Write a ledger with one folder for each business date, not yet in effect."""
    rows = ledger.withColumn("day", F.col("business_date")).repartition("day", "store_id")
    folder = tables.write(rows, "ledger", ["day"])
    return {_of(dt.date.fromisoformat(part.split("=")[1])): [part] for part in (tables.parts(folder) if folder else [])}


def stored_ledger(tables: CommittedTables, dates: list[dt.date] | None = None) -> DataFrame | None:
    """The stored ledger, whole or of some dates."""
    current = tables.state()["tables"]
    names = [_of(date) for date in dates] if dates is not None else [name for name in current if name.startswith("ledger@")]
    return tables.read("ledger", [folder for name in names for folder in current.get(name, [])])


def _early(feed: DataFrame, last_run: dt.datetime) -> DataFrame:
    return feed.filter(F.col("_ingested_at").isNull() | (F.col("_ingested_at") < F.lit(last_run)))


def dates_to_rebuild(feed: DataFrame, last_run: dt.datetime) -> list[dt.date]:
    """Business dates of transactions that arrived since, in the version known
    before as well as the new one."""
    since = feed.filter(F.col("_ingested_at") >= F.lit(last_run)).select("transaction_id").distinct()
    touched = feed.join(since, "transaction_id", "left_semi")
    both = inv_ops.conform_transactions(touched).unionByName(inv_ops.conform_transactions(_early(touched, last_run)))
    return sorted(r[0] for r in inv_ops.business_dates(both).collect())  # a calendar's worth


def _ledger_of(feed: DataFrame, stock: DataFrame, stores: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The ledger of some dates. The versions of a transaction may differ in
    date, so dates are chosen after the newest version is."""
    sales = inv_ops.sales_by_item(inv_ops.conform_transactions(feed).filter(F.col("business_date").isin(dates)))
    return inv_ops.ledger_from_positions(inv_ops.positions_from_sales(sales, stock, stores))


def refresh_stock_ledger(spark: SparkSession, data_dir: str, last_run: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Rebuild the business dates of the stored ledger that checkouts ingested
    since ``last_run`` change, and report them.

    The first time under ``root`` (default: a new folder), the ledger as of
    ``last_run`` is stored before. ``last_run`` defaults to midnight UTC of the
    newest business date. The new dates take effect together."""
    tables = CommittedTables(spark, root or f"{shared_folder(spark)}/ledger-{uuid.uuid4().hex}")
    feed, stock, stores = (load(spark, data_dir, name) for name in ("pos_bronze", "store_stock", "stores"))
    if last_run is None:
        newest = scalar(inv_ops.conform_transactions(feed).agg(F.max("business_date"))) or dt.date.today()
        last_run = dt.datetime(newest.year, newest.month, newest.day, tzinfo=dt.timezone.utc)
    if not tables.state()["number"]:
        tables.commit(_store(tables, inv_ops.reconcile(_early(feed, last_run), stock, stores)))
    dates = dates_to_rebuild(feed, last_run)
    new_folders = _store(tables, _ledger_of(feed, stock, stores, dates)) if dates else {}
    empty = spark.createDataFrame([], inv_ops.LEDGER_SCHEMA)
    new = tables.read("ledger", [folder for folders in new_folders.values() for folder in folders])
    old = stored_ledger(tables, dates)
    new, old = (empty if x is None else x.select(*inv_ops.LEDGER_COLUMNS) for x in (new, old))
    row = F.struct(*inv_ops.LEDGER_COLUMNS)
    both = new.select(*KEY, row.alias("new")).join(old.select(*KEY, row.alias("old")), KEY, "full")
    critical = lambda side: F.coalesce(F.col(f"{side}.reconciliation_status") == STATUS_CRITICAL, F.lit(False))
    changed = ~F.col("new").eqNullSafe(F.col("old"))
    counts = (both.groupBy("business_date").agg(F.count("new").alias("positions"), F.count_if(changed).alias("changed_positions"),
                                                F.count_if(critical("new") & ~critical("old")).alias("newly_critical"))
                  .filter("changed_positions > 0"))
    report = spark.createDataFrame(counts.collect(), "business_date date, positions bigint, changed_positions bigint, newly_critical bigint")  # a row a date
    moved = [r[0] for r in report.select("business_date").collect()]
    if moved:
        tables.commit({_of(date): new_folders.get(_of(date), []) for date in moved})
    return report
