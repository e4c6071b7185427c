"""Results follow the data as it is now, in any time zone, however often a
batch or a job runs."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from stockweave.operators import graph
from stockweave.plans import documents, inventory, serving
from stockweave.streaming import jobs


def test_ledger_reads_the_feed_as_it_is(spark, small, scratch):
    for name in ("store_stock", "stores"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    feed = spark.read.parquet(f"{small}/pos_bronze.parquet")
    totals = []
    for factor in (1, 2):
        feed.withColumn("total_amount_usd", F.col("total_amount_usd") * factor).write.mode("overwrite").parquet(f"{scratch}/pos_bronze.parquet")
        ledger = inventory.nightly_stock_reconciliation(spark, scratch)
        totals.append(ledger.agg(F.sum("intraday_gross_revenue_usd")).first()[0])
    assert totals[1] == pytest.approx(2 * totals[0])
    assert "InMemoryTableScan" not in ledger._jdf.queryExecution().executedPlan().toString()


def test_reach_of_deep_chains_and_cycles(spark):
    moves = [(1, "chain", None, "s0", 1)] + [(i + 2, "chain", f"s{i}", f"s{i + 1}", 1) for i in range(50)]
    moves += [(60, "ring", None, "a", 1), (61, "ring", "a", "b", 1), (62, "ring", "b", "a", 1), (63, "ring", "b", "b", 1), (64, "other", "a", "c", 1)]
    shipments = spark.createDataFrame(moves, "edge_id long, source_batch_id string, source_store_id string, target_store_id string, quantity_shipped long")
    got = {(r.batch_id, r.store_id): r.min_hops for r in graph.lot_reach(shipments).collect()}
    assert got == {("chain", f"s{i}"): i + 1 for i in range(51)} | {("ring", "a"): 1, ("ring", "b"): 2}


def test_answers_are_complete(spark):
    """Made-up questions: one close to five chunks, one that names a product,
    and one about something else."""
    chunks = spark.createDataFrame([("prod_000001", i, "battery screen repair claims") for i in range(5)]
                                   + [("prod_000002", 0, "garden hose nozzle")], "product_id string, chunk_index int, chunk_content string")
    questions = spark.createDataFrame([(1, "battery screen repair claims"), (2, "does prod_000002 qualify"), (3, "weather tomorrow")], "query_id long, text string")
    found = documents.answer_questions(documents.D.embed(chunks, "chunk_content"), questions).collect()
    assert sorted((r.query_id, r.answer_type) for r in found) == [(1, "semantic")] * 5 + [(2, "keyword"), (3, "refusal")]


def test_replays_do_not_change_windows(spark, small, scratch):
    txns = spark.read.parquet(f"{small}/pos_txn.parquet").dropDuplicates(["transaction_id"]).limit(200)
    txns.unionAll(txns).coalesce(1).write.parquet(f"{scratch}/src")
    jobs.start_late_tolerant_windows(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    counted = jobs.latest_window_values(spark, f"{scratch}/out").agg(F.sum("txn_count")).first()[0]
    assert counted == 60 * txns.filter("cashier_id IS NOT NULL").count()


def test_times_need_a_date_and_baskets_an_array(spark):
    rows = [("12:30:45", '{"item_id":"a"}'), ("2026-09-01 12:30:45", '[{"item_id":"a"}]'), ("2026-09-01T12:30:45Z", "[]")]
    feed = spark.createDataFrame([(f"t{i}", "s", t, None, 1.0, x) for i, (t, x) in enumerate(rows)],
                                 "transaction_id string, store_id string, event_timestamp string, business_date string, total_amount_usd double, items string")
    found = {r.transaction_id: (r.event_ts is not None, len(r.lines)) for r in inventory.inv_ops.conform_transactions(feed).collect()}
    assert found == {"t0": (False, 0), "t1": (True, 1), "t2": (True, 0)}


def test_restatements_equal_a_run_on_each_evening(spark, small):
    feed = spark.read.parquet(f"{small}/pos_bronze.parquet")
    got = inventory.revenue_restatements(spark, small).persist()
    for day in (dt.date(2026, 8, 25), dt.date(2026, 9, 3), dt.date(2026, 9, 12)):
        seen = feed.filter(F.col("_ingested_at").isNull() | (F.col("_ingested_at") < F.lit(f"{day} 22:00:00").cast("timestamp")))
        run = inventory.inv_ops.daily_store_revenue(inventory.inv_ops.conform_transactions(seen)).filter(F.col("business_date") == F.lit(day))
        mine = got.filter((F.col("business_date") == F.lit(day)) & (F.col("first_transactions") > 0))
        assert sorted(map(tuple, mine.select("store_id", "first_revenue_usd", "first_transactions").collect())) == \
            sorted(map(tuple, run.select("store_id", "revenue_usd", "transactions").collect()))
    final = inventory.daily_store_revenue(spark, small).agg(F.count("*"), F.sum("transactions")).first()
    assert tuple(got.filter("final_transactions > 0").agg(F.count("*"), F.sum("final_transactions")).first()) == tuple(final)
    assert got.filter("change_usd <> 0").count()


def test_nightly_job_modes_and_catalog_tables(spark, small, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS retail_nightly")
    for name in ("pos_bronze", "store_stock", "stores"):
        spark.read.parquet(f"{small}/{name}.parquet").write.mode("overwrite").saveAsTable(f"retail_nightly.{name}")
    target, seen = f"{scratch}/ledger", []
    for mode in ("error", "append", "ignore", "overwrite"):
        report = inventory.nightly_job_report(spark, "retail_nightly", target, write_mode=mode).collect()
        assert len(report) == 3 and sum(r.positions for r in report) == report[0].positions_in
        seen.append((report[0].rows_written // report[0].positions_in, report[0].gate_passed, spark.read.parquet(target).count() // report[0].positions_in))
    assert seen == [(1, True, 1), (1, True, 2), (0, None, 2), (1, True, 1)]
    with pytest.raises(Exception, match="already exists"):
        inventory.nightly_job_report(spark, "retail_nightly", target, write_mode="error")


def test_recently_flagged_reads_the_same_from_the_whole_history(spark, small):
    whole = serving.enriched_transaction_upsert(spark, small).persist()
    for as_of in [r[0] for r in whole.filter("cashier_promo_abuse.is_cashier_promo_abuse").select("cashier_promo_abuse.cashier_promo_abuse_alert_ts").limit(2).collect()]:
        want = serving.S.recent_flagged(whole, as_of, 600).collect()
        assert want and sorted(map(tuple, serving.recent_flagged_transactions(spark, small, as_of, 600).collect())) == sorted(map(tuple, want))


def test_messages_without_text_keep_their_prompt(spark, small):
    prompts = documents.incident_prompt_assembly(spark, small).select("event_id", "prompt").collect()
    asked = spark.read.parquet(f"{small}/agent_events.parquet").filter("event_type = 'USER_MESSAGE'").select("event_id").distinct().count()
    assert len(prompts) == len({r.event_id for r in prompts}) == asked and all(r.prompt for r in prompts)
