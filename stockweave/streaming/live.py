"""One streaming job from checkouts to all live tables.

Each micro-batch brings clean checkouts, alerts, cashier statistics and enriched
transactions forward together: their rows are written first, then one commit
lets all four take effect. After a stop at any point the batch runs again and
either finds its commit or leaves the unfinished rows out of the tables.

A batch reads only the days it touches. Replays are those whose key is already
in the checkouts of their day, however late they come. A late checkout also
changes the trailing hour of its cashier's later checkouts, whose statistics are
written anew; of several rows with one key the newest version counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockweave.functions.columns import utc_date
from stockweave.operators import alerts as R
from stockweave.operators import serving as S
from stockweave.sources.commits import CommittedTables
from stockweave.streaming.jobs import _trigger, read_appends

HOUR_SECONDS = 3600
KEYS = ["store_id", "transaction_id"]
CASHIER = ["store_id", "cashier_id"]
# The order of rows in merged folders, which lets readers skip most of them.
SORTED_BY = {"checkouts": ["event_day", *KEYS], "alerts": ["alert_ts", "alert_id"], "cashier_stats": ["row_key"],
             "enriched_transactions": ["rowkey"]}


def newest_stats(rows: DataFrame) -> DataFrame:
    """One row per key of the statistics: the newest version."""
    kept = F.struct(*[c for c in rows.columns if c != "row_key"])
    return rows.groupBy("row_key").agg(F.max_by(kept, "version").alias("row")).select("row_key", "row.*")


def _on_days(rows: DataFrame | None, days: list[dt.date | None], like: DataFrame) -> DataFrame:
    if rows is None:
        return like.limit(0)
    known = F.col("event_day").isin([day for day in days if day])
    return rows.filter(known | F.col("event_day").isNull() if None in days else known)


def _around(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The fresh checkouts, marked as such, and the stored ones of their cashiers."""
    columns = ["transaction_id", *R.TRAILING_INPUTS]
    cashiers = fresh.filter("cashier_id IS NOT NULL").select(*CASHIER).distinct()
    near = stored.select(*columns).join(cashiers, CASHIER, "left_semi")
    return near.withColumn("fresh", F.lit(False)).unionByName(fresh.select(*columns).withColumn("fresh", F.lit(True)))


def _without(rows: DataFrame, known: DataFrame) -> DataFrame:
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in KEYS]
    return rows.alias("new").join(known.alias("old"), same, "left_anti")


def add_checkouts(tables: CommittedTables, arrived: DataFrame, scores: DataFrame, notes: dict | None = None, fan: int = 8) -> None:
    """Bring all live tables forward by the checkouts that arrived.

    Whole checkouts, with their baskets, are shuffled once: replays are dropped
    and alerts joined by the same key. The stored checkouts keep their alerts,
    so the enriched transactions are read off them row by row.
    """
    state = tables.state()
    arrived = arrived.withColumn("event_day", utc_date(F.col("event_timestamp")))
    days = [r[0] for r in arrived.select("event_day").distinct().collect()]  # a calendar's worth at most
    stored = tables.read("checkouts", state["tables"].get("checkouts", []))
    known = _on_days(stored, days, arrived).select(*KEYS)

    by_cashier = arrived.filter("cashier_id IS NOT NULL").select("transaction_id", *R.TRAILING_INPUTS)
    abuse = R.abuse_alerts(R.route_cashier_scores(by_cashier, scores)).distinct()
    raised = R.consolidate_alerts(R.order_anomaly_alerts(arrived, scores), abuse)
    written = {"alerts": tables.write(_without(raised, known), "alerts")}
    alerts = S.export_alerts(tables.read("alerts", [written["alerts"]]))

    once = (_without(arrived, known).withColumn("rowkey", S.transaction_key()).repartition("rowkey")
                                    .dropDuplicates(["rowkey", *KEYS]).select("rowkey", F.struct(*arrived.columns).alias("tx")))
    fresh = S.enrich_transactions(once, alerts).filter("tx IS NOT NULL").select("tx.*", *S.ALERT_KINDS)
    written["checkouts"] = tables.write(fresh, "checkouts", ["event_day"])
    if not written["checkouts"]:  # replays only
        return tables.commit({}, notes)
    fresh = tables.read("checkouts", [written["checkouts"]])
    written["enriched_transactions"] = tables.write(fresh.select(S.transaction_key(), S.transaction_struct(), *S.ALERT_KINDS), "enriched_transactions")

    near = {day + dt.timedelta(days=n) for day in days if day for n in (-1, 0, 1)}
    features = R.trailing_features(_around(fresh, _on_days(stored, [*near], arrived)), HOUR_SECONDS, "fresh")
    stats = S.cashier_stats_rows(R.route_cashier_scores(features, scores)).withColumn("version", F.lit(state["number"]))
    written["cashier_stats"] = tables.write(stats, "cashier_stats")

    after = {}
    for name, folder in written.items():
        keys = SORTED_BY[name]

        def arrange(rows: DataFrame, name: str = name, keys: list[str] = keys) -> DataFrame:
            rows = newest_stats(rows) if name == "cashier_stats" else rows
            return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
        after[name] = tables.merged(name, [*state["tables"].get(name, []), folder], arrange, fan, ["event_day"] if name == "checkouts" else None)
    tables.commit(after, notes)


def start_live_tables(spark: SparkSession, source: str, scores: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = None, fan: int = 8) -> StreamingQuery:
    """Keep the live tables under ``root`` up to date with the checkouts
    appended to ``source``."""
    tables = CommittedTables(spark, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        done = tables.state()["notes"]
        if done.get("query") != query or done.get("batch", -1) < batch_id:
            add_checkouts(tables, batch, scores, {"query": query, "batch": batch_id}, fan)
    stream = read_appends(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_live_table(tables: CommittedTables, name: str) -> DataFrame | None:
    """A live table as of its newest commit, one row per key."""
    rows = tables.read(name)
    if rows is None:
        return None
    if name == "cashier_stats":
        return newest_stats(rows).drop("version")
    return rows.drop(*S.ALERT_KINDS) if name == "checkouts" else rows


def live_table_counts(tables: CommittedTables) -> DataFrame:
    """Rows of each live table by the UTC date of their event."""
    days = {"checkouts": F.col("event_day"), "alerts": utc_date(F.col("alert_ts")),
            "cashier_stats": F.substring("stats.last_event_ts", 1, 10).cast("date"),
            "enriched_transactions": utc_date(F.col("tx.event_timestamp"))}
    counts = None
    for name, day in days.items():
        rows = tables.read(name)
        # Only the day of each version is compared, not whole rows.
        dated = newest_stats(rows.select("row_key", "version", day.alias("event_date"))) if name == "cashier_stats" else rows.select(day.alias("event_date"))
        own = dated.groupBy("event_date").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "event_date", "row_count")
        counts = own if counts is None else counts.unionByName(own)
    return counts
