"""Streaming jobs: file sources, availableNow triggers, several micro-batches
and restarts, compared with the batch twins."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from stockweave.operators import alerts as R
from stockweave.operators import graph as G
from stockweave.streaming import jobs as J


def _split_write(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src_paths, dest, upto):
    """Copy the first ``upto`` prepared files into the stream's source folder."""
    for p in src_paths[:upto]:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(dest)


def _same_rows(a, b):
    ca, ra = rows_of_spark(a)
    cb, rb = rows_of_spark(b.select(*ca))
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


def test_replay_dedup_stream_equals_batch(spark, small, scratch):
    # file order is arrival order: some checkouts arrive hours or days late
    txns = spark.read.parquet(f"{small}/pos_txn.parquet")
    ordered = txns.withColumn("_arrival", F.monotonically_increasing_id())
    parts = [p for p in _split_write(ordered, f"{scratch}/prep", 3, "_arrival")]
    for p in parts:
        spark.read.parquet(p).drop("_arrival").coalesce(1).write.parquet(p + "_clean")
    parts = [p + "_clean" for p in parts]
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _stage(spark, parts, src, 1)
    J.start_replay_dedup(spark, src, out, ck).awaitTermination()
    for p in parts[1:]:
        _stage(spark, [p], src, 1)
        J.start_replay_dedup(spark, src, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == txns.dropDuplicates(["store_id", "transaction_id"]).count()
    assert got.groupBy("store_id", "transaction_id").count().filter("count > 1").count() == 0


def test_trailing_features_stream_equals_batch(spark, small, scratch):
    txns = spark.read.parquet(f"{small}/pos_txn.parquet").dropDuplicates(["transaction_id"])
    parts = _split_write(txns, f"{scratch}/prep", 3, "event_timestamp")
    src, out, ck = f"{scratch}/src", f"{scratch}/feats", f"{scratch}/ck"
    for p in parts:
        _stage(spark, [p], src, 1)
        J.start_trailing_features(spark, src, out, ck).awaitTermination()
    stream = spark.read.parquet(out).select(*R.FEATURE_COLUMNS)
    batch = R.cashier_trailing_features(txns).select(*R.FEATURE_COLUMNS)
    assert stream.count() == batch.count()
    diff = stream.alias("s").join(batch.alias("b"), "transaction_id").filter(
        (F.col("s.txn_count") != F.col("b.txn_count")) | (F.col("s.promo_count") != F.col("b.promo_count"))
        | (F.col("s.manual_override_count") != F.col("b.manual_override_count"))
        | (F.abs(F.col("s.total_discount_usd") - F.col("b.total_discount_usd")) > 0.011))
    assert diff.count() == 0


def test_late_tolerant_windows_final_values(spark, small, scratch):
    txns = spark.read.parquet(f"{small}/pos_txn.parquet").dropDuplicates(["transaction_id"])
    parts = _split_write(txns, f"{scratch}/prep", 2, "event_timestamp")
    src, out, ck = f"{scratch}/src", f"{scratch}/win", f"{scratch}/ck"
    for p in parts:
        _stage(spark, [p], src, 1)
        J.start_late_tolerant_windows(spark, src, out, ck).awaitTermination()
    got = J.latest_window_values(spark, out)
    want = R.sliding_windows(txns)
    assert got.count() == want.count()
    bad = got.alias("g").join(want.alias("w"), ["store_id", "cashier_id", "window_start"]).filter(
        (F.col("g.override_count") != F.col("w.override_count")) | (F.col("g.txn_count") != F.col("w.txn_count")))
    assert bad.count() == 0


def test_intercept_stream_equals_batch(spark, small, scratch):
    from stockweave.plans import graph as P
    quarantine = P.quarantine_lots(spark, small)
    sales = spark.read.parquet(f"{small}/lot_sales.parquet")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    sales.coalesce(1).write.parquet(src)
    for _ in range(2):
        J.start_intercept_recalled(spark, src, quarantine, out, ck).awaitTermination()
    _same_rows(spark.read.parquet(out), G.intercept_recalled(sales, quarantine))


def test_enrichment_log_either_order(spark, small, scratch):
    from stockweave.operators import serving as S
    from stockweave.plans import alerts as PA
    txns = spark.read.parquet(f"{small}/pos_txn.parquet")
    alerts = PA.consolidated_alerts(spark, small)
    tsrc, asrc, out, ck = (f"{scratch}/{x}" for x in ("t", "a", "out", "ck"))
    alerts.coalesce(1).write.parquet(asrc)
    txns.limit(0).write.parquet(tsrc)
    for q in J.start_enrichment_log(spark, tsrc, asrc, out, ck):
        q.awaitTermination()
    txns.coalesce(1).write.mode("append").parquet(tsrc)
    for q in J.start_enrichment_log(spark, tsrc, asrc, out, ck):
        q.awaitTermination()
    got = J.read_enriched(spark, out)
    want = S.enrich_transactions(S.export_transactions(txns), S.export_alerts(alerts))
    cols = ["rowkey", "order_anomaly.is_order_anomaly", "cashier_promo_abuse.is_cashier_promo_abuse",
            "cashier_promo_abuse.cashier_promo_abuse_alert_id"]
    _same_rows(got.select(*cols), want.select(*cols))


def test_live_embedding_refresh(spark, small, scratch):
    products = spark.read.parquet(f"{small}/products.parquet").select("product_id", "warranty_text", "updated_at")
    src, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    products.coalesce(1).write.parquet(src)
    J.start_embedding_refresh(spark, src, "product_id", "warranty_text", store, ck).awaitTermination()
    first = spark.read.parquet(store).count()
    # made-up text changes for one product, appended as new rows; the last update counts
    changed = products.orderBy("product_id").limit(1).select("product_id", F.explode(F.lit([1, 2])).alias("n")).select(
        "product_id", F.when(F.col("n") == 2, "PRODUCT: Changed\nBRAND: B").otherwise("PRODUCT: Older").alias("warranty_text"),
        F.timestamp_seconds(F.lit(2_000_000_000) + F.col("n")).alias("updated_at"))
    changed.coalesce(1).write.mode("append").parquet(src)
    J.start_embedding_refresh(spark, src, "product_id", "warranty_text", store, ck).awaitTermination()
    assert spark.read.parquet(store).count() == first + 1
    cur = J.current_embeddings(spark, store, "product_id")
    assert cur.count() == products.count()
    pid = changed.first()["product_id"]
    assert cur.filter(F.col("product_id") == pid).first()["text"].startswith("PRODUCT: Changed")


def test_alert_streams_equal_batch(spark, small, scratch):
    txns = spark.read.parquet(f"{small}/pos_txn.parquet")
    scores = spark.read.parquet(f"{small}/txn_scores.parquet")
    src, out, ck = f"{scratch}/src", f"{scratch}/anomaly", f"{scratch}/ck"
    txns.coalesce(1).write.parquet(src)
    J.start_order_anomaly_alerts(spark, src, scores, out, ck).awaitTermination()
    _same_rows(spark.read.parquet(out), R.order_anomaly_alerts(txns, scores))
    feats = R.cashier_trailing_features(txns)
    fsrc, stats, alerts, ck2 = (f"{scratch}/{x}" for x in ("feats", "stats", "alerts", "ck2"))
    feats.coalesce(1).write.parquet(fsrc)
    for _ in range(2):
        J.start_abuse_routing(spark, fsrc, scores, stats, alerts, ck2).awaitTermination()
    routed = R.route_cashier_scores(feats, scores)
    assert spark.read.parquet(stats).count() == routed.count()
    _same_rows(spark.read.parquet(alerts).drop("batch"), R.abuse_alerts(routed))
