"""Inventory jobs: the nightly stock ledger and its intermediate tables."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockweave.operators import inventory as inv_ops
from stockweave.operators.inventory import DemandCurve
from stockweave.functions.columns import STATUS_CRITICAL, STATUS_MONITOR, STATUS_NORMAL
from stockweave.operators.quality import check_contract
from stockweave.plans.common import load
from stockweave.plans.maintenance import NIGHTLY_SOURCES, snapshot_sources
from stockweave.session import shared_folder
from stockweave.sources.commits import CommittedTables
from stockweave.sources.sinks import path_exists, write_table
from stockweave.sources.snapshots import read_snapshot

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, data_dir: str, start=None, until="all", snapshots: CommittedTables | None = None):
    sources = [read_snapshot(snapshots, name) if snapshots else load(spark, data_dir, name) for name in NIGHTLY_SOURCES]
    return inv_ops.prepare(*sources, start, until)


def nightly_stock_reconciliation(spark: SparkSession, data_dir: str, start=None,
                                 until="all", slot_minutes: int = 5,
                                 horizon_days: int = 1) -> DataFrame:
    """The 12-column stock ledger: one row per business date with sales x
    known stock position, with projected cover hours and a status."""
    curve = DemandCurve(slot_minutes=slot_minutes, horizon_days=horizon_days)
    inputs = _inputs(spark, data_dir, start, until)
    return inv_ops.ledger_from_positions(inputs.positions, curve)


def reconciliation_status_summary(spark: SparkSession, data_dir: str, start=None,
                                  until="all") -> DataFrame:
    """Rows, summed revenue and mean cover per ledger status."""
    return inv_ops.status_summary(nightly_stock_reconciliation(spark, data_dir, start, until))


def stockout_risk_positions(spark: SparkSession, data_dir: str, hours: float = 20.0,
                            n: int = 20) -> DataFrame:
    """Top ``n`` ledger positions with cover strictly below ``hours``, by
    revenue then cover, with total on hand (null if either count is null)."""
    led = nightly_stock_reconciliation(spark, data_dir)
    order = [F.col("intraday_gross_revenue_usd").desc(),
             F.col("est_cover_hours_remaining").asc(),
             F.col("business_date").desc(), F.col("store_id").asc(), F.col("item_id").asc()]
    top = (led.filter(F.col("est_cover_hours_remaining") < F.lit(float(hours)))
              .withColumn("total_on_hand_inventory", F.col("shelf_qty") + F.col("backroom_qty"))
              .orderBy(*order).limit(n))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "business_date", "store_id", "store_name", "city", "item_id", "shelf_qty",
        "backroom_qty", F.col("total_on_hand_inventory").cast("int").alias("total_on_hand_inventory"),
        "intraday_gross_revenue_usd", "est_cover_hours_remaining", "reconciliation_status")


def bronze_transaction_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per transaction of the raw feed with parsed basket lines."""
    bronze = load(spark, data_dir, "pos_bronze")
    return inv_ops.conform_transactions(bronze)


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross revenue and transactions per business date and store."""
    txn = bronze_transaction_conform(spark, data_dir)
    return inv_ops.daily_store_revenue(txn)


def daily_sku_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net units per business date, store and item, floored at zero."""
    txn = bronze_transaction_conform(spark, data_dir)
    return inv_ops.daily_sku_units(inv_ops.transaction_lines(txn))


def revenue_restatements(spark: SparkSession, data_dir: str, run_hour: int = 22) -> DataFrame:
    """Store revenue as each evening's run saw it, beside today's figures."""
    return inv_ops.revenue_restatements(load(spark, data_dir, "pos_bronze"), run_hour)


def stores_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store with its chosen name and city."""
    return inv_ops.store_dimension(load(spark, data_dir, "stores"))


def stock_depletion_curve(spark: SparkSession, data_dir: str, horizon_days: int = 1,
                          method: str = "closed") -> DataFrame:
    """Per position and slot: shaped demand, projected stock and out flag."""
    curve = DemandCurve(horizon_days=horizon_days)
    pos = _inputs(spark, data_dir).positions
    slots = inv_ops.shape_demand(inv_ops.expand_slots(pos, curve), curve)
    out = inv_ops.depletion_curve(slots, curve, method=method)
    return out.select("business_date", "store_id", "item_id", "slot", "hour",
                      "slot_demand", "projected_stock", "is_out")


def slot_audit_hash(spark: SparkSession, data_dir: str, passes: int = 1,
                    horizon_days: int = 1) -> DataFrame:
    """Chained SHA-256 audit hash per position and slot."""
    curve = DemandCurve(horizon_days=horizon_days)
    pos = inv_ops.spread_positions(_inputs(spark, data_dir).positions.select("pos_key"))
    slots = pos.crossJoin(F.broadcast(inv_ops.slot_table(spark, curve).select("slot")))
    return slots.select("pos_key", "slot",
                        inv_ops.audit_hash(F.col("pos_key"), F.col("slot"), passes).alias("audit_hash"))


@dataclass
class NightlyResult:
    positions: int
    rows_written: int | None
    gate_passed: bool | None
    target: str | None
    summary: DataFrame
    stale_sources: dict[str, dt.date] = field(default_factory=dict)  # read from an older snapshot, of this date


def run_nightly_job(spark: SparkSession, data_dir: str, target: str | None, start=None, until="all",
                    dry_run: bool = False, curve: DemandCurve = DemandCurve(), write_mode: str = "overwrite",
                    critical_cover_hours: float = 6.0, monitor_cover_hours: float = 12.0, snapshots: str | None = None) -> NightlyResult:
    """The nightly reconciliation as a job.

    With a folder for ``snapshots``, the sources are copied there first and read
    from the copies. A source that cannot be read is then taken from its last
    good copy, which the result and the log name.

    Builds the ledger from the tables as they are, fails on column drift, and
    writes it with one folder per business date. ``overwrite`` stages the new
    ledger and checks its rows against the positions before it replaces the
    old one; ``append``, ``ignore`` and ``error`` are Spark's. The gate compares
    the rows that this run added to the target with the business dates times the
    stock positions of known stores, counted in the sources. A dry run checks
    the ledger and writes nothing.
    """
    if snapshots:
        copies = CommittedTables(spark, snapshots)
        stale = {s.name: s.date for s in snapshot_sources(spark, data_dir, copies) if s.error}
        for name, date in stale.items():
            log.warning("%s cannot be read; using its snapshot of %s", name, date)
        run = _run_nightly(spark, _inputs(spark, data_dir, start, until, copies), target, dry_run, curve, write_mode, critical_cover_hours, monitor_cover_hours)
        return replace(run, stale_sources=stale)
    return _run_nightly(spark, _inputs(spark, data_dir, start, until), target, dry_run, curve, write_mode, critical_cover_hours, monitor_cover_hours)


def _run_nightly(spark: SparkSession, inputs: inv_ops.ReconciliationInputs, target: str | None, dry_run: bool, curve: DemandCurve,
                 write_mode: str, critical_cover_hours: float, monitor_cover_hours: float) -> NightlyResult:
    expected = inputs.dates.count() * inputs.known_stock.count()
    pos = inputs.positions.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ledger = inv_ops.ledger_from_positions(pos, curve, critical_cover_hours, monitor_cover_hours)
        check_contract(ledger, inv_ops.LEDGER_COLUMNS, expected, ledger.count())
        found = inv_ops.status_summary(ledger)
        summary = spark.createDataFrame(found.collect(), found.schema)  # a row per status
        if dry_run or target is None:
            return NightlyResult(expected, None, None, None, summary)

        def rows_in(path: str) -> int:
            return spark.read.parquet(path).select(*inv_ops.LEDGER_COLUMNS).count()

        there = path_exists(spark, target)
        if write_mode == "ignore" and there:
            return NightlyResult(expected, 0, None, target, summary)
        before = rows_in(target) if write_mode == "append" and there else 0
        # Spread over stores, so that many tasks write a busy day; sorted, so that readers can skip.
        out = ledger.repartition("business_date", "store_id").sortWithinPartitions("store_id", "item_id")
        write_table(out, target, mode=write_mode, partition_by=["business_date"],
                    validate=lambda path: check_contract(ledger, inv_ops.LEDGER_COLUMNS, expected, rows_in(path)))
        written = rows_in(target) - before
        return NightlyResult(expected, written, written == expected, target, summary)
    finally:
        pos.unpersist()


def nightly_job_report(spark: SparkSession, data_dir: str, target: str | None = None, **options) -> DataFrame:
    """Run the nightly job and report it in one row per status, so that runs
    can be compared. Without a target the ledger goes to a new folder."""
    target = target or f"{shared_folder(spark)}/ledger-{uuid.uuid4().hex}"
    run = run_nightly_job(spark, data_dir, target, **options)
    statuses = spark.createDataFrame([(s,) for s in (STATUS_CRITICAL, STATUS_MONITOR, STATUS_NORMAL)], "reconciliation_status string")
    return statuses.join(run.summary, "reconciliation_status", "left").select(
        "reconciliation_status", F.coalesce("positions", F.lit(0)).cast("long").alias("positions"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"), "avg_cover_hours",
        F.lit(run.positions).cast("long").alias("positions_in"), F.lit(run.rows_written or 0).cast("long").alias("rows_written"),
        F.lit(run.gate_passed).cast("boolean").alias("gate_passed"))


def main(argv: list[str] | None = None) -> int:
    """Command-line entry: ``python -m stockweave.plans.inventory --data DIR
    --target DIR [--start D] [--until D|all] [--dry-run]``."""
    import argparse

    from stockweave.session import get_session
    ap = argparse.ArgumentParser(description="Nightly stock reconciliation")
    ap.add_argument("--data", required=True, help="folder or catalog schema with pos_bronze, store_stock and stores")
    ap.add_argument("--target", help="ledger output folder")
    ap.add_argument("--snapshots", help="folder for dated copies of the sources, used when one cannot be read")
    ap.add_argument("--start")
    ap.add_argument("--until", default="all")
    ap.add_argument("--dry-run", action="store_true")
    ap.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "ignore", "error"])
    ap.add_argument("--critical", type=float, default=6.0, help="hours of cover up to which a position is critical")
    ap.add_argument("--monitor", type=float, default=12.0, help="hours of cover up to which it is watched")
    args = ap.parse_args(argv)
    spark = get_session("nightly-stock-reconciliation")
    res = run_nightly_job(spark, args.data, args.target, args.start, args.until, args.dry_run,
                          write_mode=args.mode, critical_cover_hours=args.critical, monitor_cover_hours=args.monitor, snapshots=args.snapshots)
    print(f"positions={res.positions} rows_written={res.rows_written} gate_passed={res.gate_passed}")
    for name, date in res.stale_sources.items():
        print(f"{name} could not be read: used its snapshot of {date}")
    res.summary.show(truncate=False)
    return 0 if res.gate_passed in (True, None) else 1


if __name__ == "__main__":
    raise SystemExit(main())


def demand_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed hour-of-day sales profile against the ledger's demand curve."""
    return inv_ops.demand_shape_check(load(spark, data_dir, "pos_txn"))
