"""Stock reconciliation: hand-worked cases, properties and both cover routes."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stockweave.functions.columns import STATUS_CRITICAL, STATUS_MONITOR, STATUS_NORMAL, stock_status


def _positions(spark, rows):
    return spark.createDataFrame(rows, "business_date date, store_id string, item_id string, on_hand double, daily_units double")


def test_status_thresholds(spark):
    df = spark.createDataFrame([(6.0,), (6.1,), (12.0,), (12.1,), (None,)], "c double")
    got = [r[0] for r in df.select(stock_status("c")).collect()]
    assert got == [STATUS_CRITICAL, STATUS_MONITOR, STATUS_MONITOR, STATUS_NORMAL, STATUS_NORMAL]


def test_iso_and_fixed_event_times(spark):
    df = spark.createDataFrame([("2026-09-10 23:30:00",), ("2026-09-10T23:30:00.250Z",), ("n/a",)], "t string")
    from stockweave.functions.columns import parse_event_time
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got[0] == dt.datetime(2026, 9, 10, 23, 30)
    assert got[1] == dt.datetime(2026, 9, 10, 23, 30, 0, 250000)
    assert got[2] is None


def test_nightly_job_writes_checks_and_replaces(spark, small, scratch):
    from stockweave.plans import inventory as P
    target = f"{scratch}/ledger"
    dry = P.run_nightly_job(spark, small, target, dry_run=True)
    assert dry.rows_written is None and not __import__("os").path.exists(target)
    first = P.run_nightly_job(spark, small, target)
    assert first.gate_passed and first.rows_written == first.positions
    second = P.run_nightly_job(spark, small, target, start="2026-09-01", until="2026-09-03")
    assert second.gate_passed and spark.read.parquet(target).count() == second.positions < first.positions
    day = spark.read.parquet(target).filter(F.col("business_date") == F.lit(dt.date(2026, 9, 2)))
    assert "PartitionFilters: [isnotnull(business_date" in day._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, small):
    from stockweave.sources.tables import scan_dates
    df = scan_dates(spark.read.parquet(f"{small}/pos_bronze.parquet"), "business_date", "2026-09-01", "2026-09-03",
                    keep_null=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "business_date" in plan.split("PushedFilters")[1][:300]


def test_ledger_plan_has_no_python_or_slot_expansion(spark, small):
    from stockweave.plans import inventory as P
    plan = P.nightly_stock_reconciliation(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan


def test_positions_are_dealt_over_all_tasks_before_they_get_slots(spark, small):
    from stockweave.plans.inventory import slot_audit_hash
    assert slot_audit_hash(spark, small).rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
