"""Streaming jobs over the checkout feed, the gold checkout table and lot
sales. Each ``start_*`` function returns a started ``StreamingQuery``; pass
``available_now=True`` to process what is there and stop (backfills, tests),
or a ``processing_time`` for a continuous trigger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stockweave.operators import alerts as R
from stockweave.operators import graph as G
from stockweave.functions.columns import utc_date
from stockweave.operators import ingest as I
from stockweave.operators.common import latest_per_key
from stockweave.sources.sinks import _jvm_fs, path_exists


# ---------------------------------------------------------------- sources

def read_events(spark: SparkSession, source: str, fmt: str = "kafka", options: dict | None = None,
                schema: T.StructType | None = None) -> DataFrame:
    """Subscribe to checkout messages. With Kafka the result has string
    ``key`` and ``value`` plus topic metadata; with a file format the files
    of a landing folder are read with the declared schema."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        df = reader.option("subscribe", source).load()
        return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                         "topic", "partition", "offset", "timestamp")
    if schema is None:
        raise ValueError("file sources need a declared schema")
    return reader.schema(schema).load(source)


def read_appends(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows appended to a Parquet table folder (new files only), or
    those of a table that is a single file."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    _, fs, place = _jvm_fs(spark, path)
    if fs.exists(place) and fs.getFileStatus(place).isFile():
        path, reader = place.getParent().toString(), reader.option("pathGlobFilter", place.getName())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


# ---------------------------------------------------------------- landing

def start_bronze_landing(spark: SparkSession, source: str, target: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Land raw messages unchanged in folders by ingest day and batch. A batch
    that runs again after a failure replaces its own folders."""
    df = I.land_bronze(read_appends(spark, source, I.BRONZE_SCHEMA))

    def sink(batch: DataFrame, batch_id: int):
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("ingest_day", "batch").parquet(target))
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def read_bronze(spark: SparkSession, target: str, as_of: dt.date | None = None, days: int = 90) -> DataFrame:
    """The landed messages; with ``as_of``, only those that are not past their
    ``days`` of retention. The date decides on whole folders, so expired ones
    are not read. Messages without an ingest time never expire."""
    landed = spark.read.parquet(target).drop("batch")
    if as_of is None:
        return landed
    return landed.filter(F.col("ingest_day").isNull() | (F.col("ingest_day") >= F.lit(as_of - dt.timedelta(days=days))))


def expired_bronze_days(spark: SparkSession, target: str, as_of: dt.date, days: int = 90) -> list[dt.date]:
    """Ingest days past retention, whose folders the storage may drop; reading
    the table does not depend on them."""
    old = spark.read.parquet(target).filter(F.col("ingest_day") < F.lit(as_of - dt.timedelta(days=days)))
    return [r[0] for r in old.select("ingest_day").distinct().orderBy("ingest_day").collect()]


def _total_before(spark: SparkSession, table: str, batch_id: int, total: Column) -> int:
    """Messages in earlier batches, by an aggregate over what they wrote."""
    if not path_exists(spark, table):
        return 0
    return spark.read.parquet(table).filter(F.col("batch") < batch_id).agg(total).first()[0] or 0


def start_checkout_conform(spark: SparkSession, source: str, silver: str, gold: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Typed rows per landed message, appended to a silver table and to a
    gold table of rows with a business date; one write per batch id each.
    ``row_num`` goes on from the batches before."""
    df = spark.readStream.schema(I.BRONZE_SCHEMA).parquet(source).select("*", "_metadata")

    def sink(batch: DataFrame, batch_id: int):
        batch = I.conform_message(I.number_rows(batch, _total_before(spark, silver, batch_id, F.max("row_num") + 1))).persist()
        batch.write.mode("overwrite").parquet(f"{silver}/batch={batch_id}")
        batch.filter(F.col("business_date").isNotNull()).write.mode("overwrite").parquet(f"{gold}/batch={batch_id}")
        batch.unpersist()
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def start_feed_validation(spark: SparkSession, source: str, silver: str, dead_letters: str, report: str,
                          checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Validate each message against the feed contract: valid rows to the
    silver table, failures with the raw payload and reasons to the dead-
    letter table, and the batch's dead-letter rate (alarm above 0.1%) to a
    report table."""
    df = spark.readStream.schema(I.BRONZE_SCHEMA).parquet(source).select("*", "_metadata")

    def sink(batch: DataFrame, batch_id: int):
        batch = I.validate_feed(I.number_rows(batch, _total_before(spark, report, batch_id, F.sum("messages")))).persist()
        batch.filter("is_valid").drop("violations", "is_valid", "_metadata").write.mode("overwrite") \
            .parquet(f"{silver}/batch={batch_id}")
        (batch.filter(~F.col("is_valid"))
              .select("row_num", "transaction_id", F.to_json(F.struct(*I.BRONZE_SCHEMA.fieldNames())).alias("payload"),
                      "violations")
              .write.mode("overwrite").parquet(f"{dead_letters}/batch={batch_id}"))
        I.dead_letter_rate(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{report}/batch={batch_id}")
        batch.unpersist()
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def start_replay_dedup(spark: SparkSession, source: str, target: str, checkpoint: str, delay: str = "10 minutes",
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Gold checkouts without replays, keeping every column of the first
    arrival of each (store, transaction).

    Replays within ``delay`` are dropped by the stream's state. Later ones meet
    the checkouts already written for their event day, so no replay is too late
    and the state stays small. A batch reads the keys of its own days only."""
    keys = ["store_id", "transaction_id"]
    day = F.coalesce(utc_date(F.col("event_timestamp")), F.lit(dt.date(1970, 1, 1)))
    df = I.drop_replays(read_appends(spark, source), delay=delay).withColumn("event_day", day)

    def sink(batch: DataFrame, batch_id: int):
        if path_exists(spark, target):
            days = [r[0] for r in batch.select("event_day").distinct().collect()]  # a calendar's worth at most
            known = spark.read.parquet(target).filter((F.col("batch") < batch_id) & F.col("event_day").isin(days)).select("event_day", *keys)
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ["event_day", *keys]]
            batch = batch.alias("new").join(known.alias("known"), same, "left_anti")
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("event_day", "batch").parquet(target))
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


# ---------------------------------------------------------------- features

FEATURE_STATE_SCHEMA = "ts_us array<bigint>, discount array<double>, subtotal array<double>, manual array<boolean>"
FEATURE_OUT_SCHEMA = ("transaction_id string, store_id string, cashier_id string, event_timestamp timestamp, "
                      "txn_count bigint, promo_count bigint, promo_rate double, manual_override_count bigint, "
                      "total_discount_usd double, avg_discount_pct double, discount double, subtotal_amount double")


def _trailing_state_fn(span_us: int, lateness_us: int):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            ts, disc, sub, man = state.get
            buf = pd.DataFrame({"ts": np.asarray(ts, dtype="int64"), "discount": np.asarray(disc, dtype="float64"),
                                "subtotal": np.asarray(sub, dtype="float64"), "manual": np.asarray(man, dtype=bool)})
        else:
            buf = pd.DataFrame({"ts": np.array([], dtype="int64"), "discount": np.array([], dtype="float64"),
                                "subtotal": np.array([], dtype="float64"), "manual": np.array([], dtype=bool)})
        new = pd.concat(list(pdfs), ignore_index=True)
        if new.empty:
            return
        new = new.sort_values(["event_timestamp", "transaction_id"], kind="stable").reset_index(drop=True)
        new_ts = new["event_timestamp"].astype("datetime64[us]").astype("int64").to_numpy()
        allts = np.concatenate([buf["ts"].to_numpy(), new_ts])
        alld = np.concatenate([buf["discount"].to_numpy(), new["discount"].to_numpy(dtype="float64")])
        alls = np.concatenate([buf["subtotal"].to_numpy(), new["subtotal_amount"].to_numpy(dtype="float64")])
        allm = np.concatenate([buf["manual"].to_numpy(dtype=bool), new["manual_discount_flag"].fillna(False).to_numpy(dtype=bool)])
        order = np.argsort(allts, kind="stable")
        allts, alld, alls, allm = allts[order], alld[order], alls[order], allm[order]
        lo = np.searchsorted(allts, new_ts - span_us, side="left")
        hi = np.searchsorted(allts, new_ts, side="right")
        cd = np.concatenate([[0.0], np.cumsum(alld)])
        cs = np.concatenate([[0.0], np.cumsum(alls)])
        cp = np.concatenate([[0], np.cumsum(alld > 0)])
        cm = np.concatenate([[0], np.cumsum(allm)])
        n = hi - lo
        disc = cd[hi] - cd[lo]
        sub = cs[hi] - cs[lo]
        promo = cp[hi] - cp[lo]
        out = pd.DataFrame({
            "transaction_id": new["transaction_id"], "store_id": key[0], "cashier_id": key[1],
            "event_timestamp": new["event_timestamp"], "txn_count": n.astype("int64"),
            "promo_count": promo.astype("int64"), "promo_rate": np.round(promo / n, 2),
            "manual_override_count": (cm[hi] - cm[lo]).astype("int64"),
            "total_discount_usd": np.round(disc, 2),
            "avg_discount_pct": np.where(sub != 0, np.round(100.0 * disc / np.where(sub != 0, sub, 1.0), 2), np.nan),
            "discount": new["discount"].to_numpy(dtype="float64"),
            "subtotal_amount": new["subtotal_amount"].to_numpy(dtype="float64")})
        keep = allts >= allts.max() - span_us - lateness_us
        state.update((allts[keep].tolist(), alld[keep].tolist(), alls[keep].tolist(), allm[keep].tolist()))
        state.setTimeoutTimestamp(int(allts.max() // 1000) + (span_us + lateness_us) // 1000)
        yield out
    return fn


def trailing_features_stream(txns: DataFrame, seconds: int = 3600, lateness: str = "10 minutes") -> DataFrame:
    """Streaming trailing-hour cashier features: one hour (plus the allowed
    lateness) of each cashier's checkouts is kept as keyed state, expired by
    event-time timeout. Equals the batch form for in-order arrival."""
    late_s = int(pd.Timedelta(lateness).total_seconds())
    base = (I.drop_replays(txns, ("store_id", "transaction_id"), delay=lateness, clock="event")
            .filter(F.col("cashier_id").isNotNull())
            .select("transaction_id", "store_id", "cashier_id", "event_timestamp", "discount", "subtotal_amount",
                    "manual_discount_flag"))
    return base.groupBy("store_id", "cashier_id").applyInPandasWithState(
        _trailing_state_fn(seconds * 1_000_000, late_s * 1_000_000), FEATURE_OUT_SCHEMA, FEATURE_STATE_SCHEMA,
        "append", GroupStateTimeout.EventTimeTimeout)


def start_trailing_features(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    feats = trailing_features_stream(read_appends(spark, source))
    w = feats.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(w, available_now, processing_time).start()


def start_abuse_routing(spark: SparkSession, features_source: str, scores: DataFrame, stats_target: str,
                        alerts_target: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Route scored features: every row to the stats table, label-1 high-risk
    rows to the alert table. Both writes are keyed by batch id, so a batch
    replayed after a failure replaces its own output."""
    feats = read_appends(spark, features_source)

    def sink(batch: DataFrame, batch_id: int):
        routed = R.route_cashier_scores(batch, scores).persist()
        routed.write.mode("overwrite").parquet(f"{stats_target}/batch={batch_id}")
        R.abuse_alerts(routed).write.mode("overwrite").parquet(f"{alerts_target}/batch={batch_id}")
        routed.unpersist()
    w = feats.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def start_order_anomaly_alerts(spark: SparkSession, source: str, scores: DataFrame, target: str, checkpoint: str,
                               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Order-anomaly alerts raised as checkouts stream in (stream-static join
    with the latest model scores), appended to the alert table."""
    txns = I.drop_replays(read_appends(spark, source), ("transaction_id",))
    s = R.latest_scores(scores, R.ANOMALY_TYPE).select("transaction_id", "risk_score", "predicted_label")
    alerts = (txns.join(s, "transaction_id", "inner").filter(R.is_high_risk())
                  .select(R.alert_id("ALT-ANOMALY-", F.col("event_timestamp"), F.col("transaction_id")).alias("alert_id"),
                          "store_id", F.lit(R.ANOMALY_TYPE).alias("alert_type"),
                          F.lit(R.ANOMALY_SOURCE).alias("alert_source"), "transaction_id", "cashier_id",
                          R.discount_fraction().alias("discount_pct"), "risk_score",
                          F.col("event_timestamp").alias("alert_ts")))
    w = alerts.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(w, available_now, processing_time).start()


def sliding_window_stream(txns: DataFrame, delay: str = "6 minutes", window: str = "1 hour",
                          slide: str = "1 minute") -> DataFrame:
    """Sliding cashier windows on a stream with an event-time watermark
    (clock skew plus allowed lateness). In update mode each trigger emits the
    windows that changed - early results - and a late row within the delay
    updates its windows again; rows later than the watermark are dropped.

    A window holds the set of its checkouts, so a replay changes nothing. Over a
    table, which is complete, the same windows are summed from their minutes."""
    if not txns.isStreaming:
        minutes = [int(pd.Timedelta(span).total_seconds()) // 60 for span in (window, slide)]
        return R.sliding_windows(txns.filter(F.col("event_timestamp").isNotNull()), *minutes).drop("overrides_per_hour").fillna(0.0, ["discount_total"])
    w = F.window("event_timestamp", window, slide)
    return (txns.filter(F.col("cashier_id").isNotNull()).withWatermark("event_timestamp", delay)
                .groupBy("store_id", "cashier_id", w.alias("w"))
                .agg(F.collect_set(F.struct("transaction_id", "manual_discount_flag", "discount")).alias("checkouts"))
                .select("store_id", "cashier_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        F.size("checkouts").cast("long").alias("txn_count"),
                        F.size(F.filter("checkouts", lambda c: c["manual_discount_flag"])).cast("long").alias("override_count"),
                        F.aggregate("checkouts", F.lit(0.0), lambda total, c: total + F.coalesce(c["discount"], F.lit(0.0))).alias("discount_total")))


def start_late_tolerant_windows(spark: SparkSession, source: str, target: str, checkpoint: str,
                                delay: str = "6 minutes", available_now: bool = True,
                                processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Run :func:`sliding_window_stream` in update mode; each micro-batch's
    updated windows are written under its batch id (newest batch wins on
    read)."""
    win = sliding_window_stream(read_appends(spark, source), delay)

    def sink(batch: DataFrame, batch_id: int):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    w = win.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def latest_window_values(spark: SparkSession, target: str) -> DataFrame:
    """Resolve the update-mode output: the newest value of every window."""
    df = spark.read.parquet(target)
    keys = ["store_id", "cashier_id", "window_start"]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), "batch_id").alias("_b"))
    return best.select(*keys, "_b.*").drop("batch_id", "batch")


def start_intercept_recalled(spark: SparkSession, source: str, quarantine: DataFrame, target: str, checkpoint: str,
                             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Flag lot sales as they stream in when their lot is quarantined."""
    out = G.intercept_recalled(read_appends(spark, source), quarantine)
    w = out.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(w, available_now, processing_time).start()


def start_available_to_promise(spark: SparkSession, checkout_source: str, shipment_source: str,
                               lots: DataFrame, target: str, checkpoint: str, day: dt.date,
                               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Live signed stock movements for one day: shipments add receipts,
    checkout lines subtract sales. The running totals per store and item are
    kept as streaming aggregate state (update mode); each trigger's changed
    totals are written under its batch id and joined to the nightly on-hand
    on read by :func:`live_available_to_promise`."""
    txns = I.drop_replays(read_appends(spark, checkout_source), ("transaction_id",))
    sales = (txns.filter(utc_date(F.col("event_timestamp")) == F.lit(day))
                 .select("store_id", F.explode("items").alias("ln"))
                 .select("store_id", F.col("ln.item_id").alias("item_id"),
                         F.lit(0).cast("long").alias("receipts"), F.col("ln.quantity").cast("long").alias("sold")))
    ships = (read_appends(spark, shipment_source).filter(F.col("shipment_date") == F.lit(day))
             .join(lots.select(F.col("batch_id").alias("source_batch_id"), "item_id"), "source_batch_id")
             .select(F.col("target_store_id").alias("store_id"), "item_id",
                     F.col("quantity_shipped").cast("long").alias("receipts"), F.lit(0).cast("long").alias("sold")))
    moves = sales.unionByName(ships).groupBy("store_id", "item_id").agg(
        F.sum("receipts").alias("receipts"), F.sum("sold").alias("sold"))

    def sink(batch: DataFrame, batch_id: int):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    w = moves.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def live_available_to_promise(spark: SparkSession, target: str, stock: DataFrame, reserve: int = 0) -> DataFrame:
    """Nightly on-hand joined with the newest live totals per store and item."""
    from stockweave.operators.analytics import dedup_stock_counts
    moves = spark.read.parquet(target)
    latest = moves.groupBy("store_id", "item_id").agg(
        F.max_by(F.struct("receipts", "sold"), "batch_id").alias("_m")).select("store_id", "item_id", "_m.*")
    base = dedup_stock_counts(stock).select(
        "store_id", "item_id",
        (F.coalesce("shelf_qty", F.lit(0)) + F.coalesce("backroom_qty", F.lit(0))).cast("long").alias("on_hand"))
    j = (base.join(latest, ["store_id", "item_id"], "left")
             .withColumn("receipts", F.coalesce("receipts", F.lit(0)).cast("long"))
             .withColumn("sold", F.coalesce("sold", F.lit(0)).cast("long")))
    return j.withColumn("atp", (F.col("on_hand") + F.col("receipts") - F.col("sold") - F.lit(reserve)).cast("long"))


def start_enrichment_log(spark: SparkSession, checkout_source: str, alert_source: str, target: str,
                         checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> list[StreamingQuery]:
    """Two continuous exports into one upsert log: checkouts keyed
    store#transaction and the alerts of either type, each micro-batch under
    its batch id. :func:`read_enriched` resolves the log into one row per key,
    so either side may arrive first and one alert type never nulls another."""
    from stockweave.operators import serving as S
    tx = S.export_transactions(read_appends(spark, checkout_source))
    al = S.export_alerts(read_appends(spark, alert_source))

    def sink(kind):
        def write(batch: DataFrame, batch_id: int):
            batch.write.mode("overwrite").parquet(f"{target}/{kind}/batch={batch_id}")
        return write
    out = []
    for kind, df in (("tx", tx), ("alerts", al)):
        w = df.writeStream.foreachBatch(sink(kind)).option("checkpointLocation", f"{checkpoint}/{kind}")
        out.append(_trigger(w, available_now, processing_time).start())
    return out


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    from stockweave.operators import serving as S
    tx = spark.read.parquet(f"{target}/tx").drop("batch").dropDuplicates(["rowkey"])
    return S.enrich_transactions(tx, spark.read.parquet(f"{target}/alerts").drop("batch"))


def start_embedding_refresh(spark: SparkSession, source: str, key: str, text_col: str, store: str,
                            checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None, updated_col: str = "updated_at") -> StreamingQuery:
    """Keep stored embeddings current as document rows are appended: of several
    versions of a key in a micro-batch the last updated counts. Each batch
    embeds only rows whose text hash is not stored yet and
    appends them under its batch id; :func:`current_embeddings` reads the
    newest vector per key."""
    from stockweave.operators.documents import refresh_embeddings

    def sink(batch: DataFrame, batch_id: int):
        # A batch that runs again must not meet its own earlier output.
        existing = current_embeddings(spark, store, key, before=batch_id) if path_exists(spark, store) else None
        latest = latest_per_key(batch, [key], [updated_col, text_col], [])
        fresh = refresh_embeddings(latest, existing, key, text_col).filter("refreshed")
        fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
    w = read_appends(spark, source).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, processing_time).start()


def current_embeddings(spark: SparkSession, store: str, key: str, before: int | None = None) -> DataFrame:
    """The newest vector of each key, optionally only from batches ``before`` one."""
    df = spark.read.parquet(store)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    best = df.groupBy(key).agg(F.max_by(F.struct(*[c for c in df.columns if c != key]), "batch_id").alias("_b"))
    return best.select(key, "_b.*").drop("batch")
