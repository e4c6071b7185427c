"""Serving tables: row keys, key-range reads and byte cells.

The rows produced here are what a wide-column key-value store would hold:
a sorted string key and column families. They are ordinary DataFrames, so
they can be written to Parquet sorted by key (prefix filters on the key are
pushed into the Parquet reader) or loaded into any key-value store.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockweave.functions.columns import reverse_micros, salt_bucket
from stockweave.operators.alerts import ABUSE_TYPE, ANOMALY_TYPE
from stockweave.operators.analytics import distinct_checkouts

STATS_FIELDS = [
    ("cashier_1h_txn_count", "txn_count", "bigint"),
    ("cashier_1h_promo_count", "promo_count", "bigint"),
    ("cashier_1h_promo_rate", "promo_rate", "double"),
    ("cashier_1h_manual_override_count", "manual_override_count", "bigint"),
    ("cashier_1h_total_discount_usd", "total_discount_usd", "double"),
    ("cashier_1h_avg_discount_pct", "avg_discount_pct", "double"),
    ("risk_score", "risk_score", "double"),
]

# The 22 checkout columns carried in the exported transaction struct.
TX_FIELDS = ["transaction_id", "event_timestamp", "business_date", "store_id", "pos_terminal_id",
             "cashier_id", "customer_id", "customer_loyalty_tier", "payment_method", "payment_network",
             "card_bin", "is_contactless", "currency", "item_count", "total_quantity", "subtotal_amount",
             "discount", "tax_amount", "total", "promo_code_applied", "manual_discount_flag", "items"]

ALERT_KINDS = [ANOMALY_TYPE, ABUSE_TYPE]


def iso_utc(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def cashier_stats_rows(routed: DataFrame) -> DataFrame:
    """Serving rows of cashier stats: key ``store#cashier#<reverse time>``
    (ascending key order is newest first within a cashier), a ``stats``
    family and a ``flags`` family."""
    stats = F.struct(*[F.col(src).cast(t).alias(name) for name, src, t in STATS_FIELDS],
                     iso_utc(F.col("event_timestamp")).alias("last_event_ts"))
    key = F.concat_ws("#", F.col("store_id"), F.col("cashier_id"), reverse_micros(F.col("event_timestamp")))
    return routed.select(key.alias("row_key"), "store_id", "cashier_id", stats.alias("stats"),
                         F.struct(F.col("audit_status")).alias("flags"))


def latest_cashier_stats(stats_rows: DataFrame, prefix: str | None = None) -> DataFrame:
    """Newest stats row per cashier: the smallest key under each
    ``store#cashier#`` prefix, found with one aggregate (no sort)."""
    df = stats_rows
    if prefix is not None:
        df = df.filter(F.col("row_key").startswith(prefix))
    best = df.groupBy("store_id", "cashier_id").agg(F.min_by(F.struct("row_key", "stats"), "row_key").alias("_b"))
    s = F.col("_b.stats")
    return best.select("store_id", "cashier_id", F.col("_b.row_key").alias("row_key"),
                       F.struct(s["cashier_1h_txn_count"].alias("cashier_1h_txn_count"),
                                s["cashier_1h_promo_rate"].alias("cashier_1h_promo_rate"),
                                s["risk_score"].alias("risk_score"),
                                s["last_event_ts"].alias("last_event_ts")).alias("stats"))


def prefix_scan(rows: DataFrame, prefix: str, n: int = 20, key: str = "row_key") -> DataFrame:
    """First ``n`` rows under a key prefix, in key order. ``startswith`` is
    pushed to the Parquet reader when the table is stored sorted by key."""
    return rows.filter(F.col(key).startswith(prefix)).orderBy(key).limit(n)


def salted_keys(txns: DataFrame, buckets: int = 16) -> DataFrame:
    """Hot-spot-safe keys: ``<salt>#STORE#<store>#TXN#<id>#TS#<reverse ts>``
    with the salt a CRC32 bucket of the store."""
    t = distinct_checkouts(txns, ["store_id", "event_timestamp"])
    salt = salt_bucket(F.col("store_id"), buckets)
    key = F.concat(salt, F.lit("#STORE#"), F.col("store_id"), F.lit("#TXN#"), F.col("transaction_id"),
                   F.lit("#TS#"), reverse_micros(F.col("event_timestamp")))
    return t.select("transaction_id", "store_id", salt.alias("salt"), key.alias("row_key"))


def salt_balance(stores: DataFrame, buckets: int = 16) -> DataFrame:
    """How evenly distinct stores spread over the salt buckets (empty buckets
    count as zero): stores, buckets used, mean, population deviation,
    extremes and the chi-square statistic."""
    spark = stores.sparkSession
    per = (stores.select("store_id").distinct()
                 .groupBy(F.pmod(F.crc32(F.col("store_id").cast("binary")), F.lit(buckets)).alias("bucket"))
                 .agg(F.count(F.lit(1)).alias("n")))
    all_b = spark.range(buckets).select(F.col("id").alias("bucket"))
    full = all_b.join(F.broadcast(per), "bucket", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    total = full.agg(F.sum("n").alias("stores"))
    mean = F.col("stores") / F.lit(float(buckets))
    per_b = full.crossJoin(F.broadcast(total)).withColumn("mean", mean)
    agg = per_b.agg(F.first("stores").alias("stores"), F.first("mean").alias("mean_per_bucket"),
                    F.count_if(F.col("n") > 0).alias("buckets_used"),
                    F.stddev_pop("n").alias("stddev_per_bucket"),
                    F.min("n").alias("min_per_bucket"), F.max("n").alias("max_per_bucket"),
                    F.sum(F.when(F.col("mean") > 0, F.pow(F.col("n") - F.col("mean"), 2) / F.col("mean")))
                     .alias("chi_square"))
    return agg.select(F.col("stores").cast("long").alias("stores"),
                      F.col("buckets_used").cast("long").alias("buckets_used"),
                      "mean_per_bucket", "stddev_per_bucket",
                      F.col("min_per_bucket").cast("long").alias("min_per_bucket"),
                      F.col("max_per_bucket").cast("long").alias("max_per_bucket"),
                      "chi_square")


# ---------------------------------------------------------------- cells

@F.pandas_udf(T.BinaryType())
def _double_to_bytes(v: pd.Series) -> pd.Series:
    arr = v.to_numpy(dtype="float64", na_value=np.nan).astype(">f8")
    out = [arr[i:i + 1].tobytes() for i in range(len(arr))]
    return pd.Series([None if pd.isna(x) else b for x, b in zip(v, out)], dtype=object)


@F.pandas_udf(T.DoubleType())
def _bytes_to_double(v: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(b, dtype=">f8")[0] if b is not None else None for b in v],
                     dtype="float64")


def encode_value(c: Column, data_type: T.DataType) -> Column:
    """One cell's bytes: bigint and int as 8-byte big-endian two's
    complement, double as 8-byte big-endian IEEE 754, string as UTF-8,
    boolean as one byte."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return F.unhex(F.lpad(F.hex(c.cast("long")), 16, "0"))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _double_to_bytes(c.cast("double"))
    if isinstance(data_type, T.BooleanType):
        return F.when(c.isNotNull(), F.unhex(F.when(c, F.lit("01")).otherwise(F.lit("00"))))
    if isinstance(data_type, T.StringType):
        return F.encode(c, "UTF-8")
    raise TypeError(f"no cell encoding for {data_type.simpleString()}")


def decode_value(b: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        return F.conv(F.hex(b), 16, -10).cast(data_type)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return _bytes_to_double(b).cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.when(b.isNotNull(), F.hex(b) == F.lit("01"))
    if isinstance(data_type, T.StringType):
        return F.decode(b, "UTF-8")
    raise TypeError(f"no cell decoding for {data_type.simpleString()}")


def encode_cells(df: DataFrame, key: str, families: list[str]) -> DataFrame:
    """Struct families to one ``cells`` map of ``family:field`` to bytes;
    null fields have no entry."""
    entries = []
    for fam in families:
        for f in df.schema[fam].dataType.fields:
            entries.append(F.struct(F.lit(f"{fam}:{f.name}").alias("k"),
                                    encode_value(F.col(fam)[f.name], f.dataType).alias("v")))
    cells = F.map_from_entries(F.filter(F.array(*entries), lambda e: e["v"].isNotNull()))
    return df.select(key, cells.alias("cells"))


def decode_cells(df: DataFrame, key: str, schema: dict[str, T.StructType]) -> DataFrame:
    """Inverse of :func:`encode_cells` for the given family schemas."""
    fams = []
    for fam, st in schema.items():
        fields = [decode_value(F.col("cells")[f"{fam}:{f.name}"], f.dataType).alias(f.name) for f in st.fields]
        fams.append(F.struct(*fields).alias(fam))
    return df.select(key, *fams)


# ---------------------------------------------------------------- enrichment

def export_transactions(txns: DataFrame) -> DataFrame:
    """Checkout export keyed ``store#transaction`` with a 22-field ``tx``
    struct; basket items travel as JSON text."""
    return distinct_checkouts(txns).select(transaction_key(), transaction_struct())


def transaction_key() -> Column:
    return F.concat_ws("#", "store_id", "transaction_id").alias("rowkey")


def transaction_struct() -> Column:
    fields = [F.to_json("items").alias("items") if c == "items" else F.col(c) for c in TX_FIELDS]
    return F.struct(*fields).alias("tx")


def export_alerts(alerts: DataFrame) -> DataFrame:
    """Per alert, the five fields of its type (flag, id, source, risk, time),
    keyed like the transaction export; fields of other types stay null."""
    cols = [F.concat_ws("#", "store_id", "transaction_id").alias("rowkey")]
    for kind in ALERT_KINDS:
        hit = F.col("alert_type") == F.lit(kind)
        cols += [F.when(hit, F.lit(True)).alias(f"is_{kind}"),
                 F.when(hit, F.col("alert_id")).alias(f"{kind}_alert_id"),
                 F.when(hit, F.col("alert_source")).alias(f"{kind}_alert_source"),
                 F.when(hit, F.col("risk_score")).alias(f"{kind}_risk_score"),
                 F.when(hit, F.col("alert_ts")).alias(f"{kind}_alert_ts")]
    return alerts.select(*cols)


def enrich_transactions(tx_export: DataFrame, alert_export: DataFrame) -> DataFrame:
    """One row per key with the transaction and every alert type that fired.

    Each alert type is resolved on its own (latest alert time wins), so one
    type never nulls another and either may arrive before the transaction.
    """
    aggs = []
    for kind in ALERT_KINDS:
        fields = F.struct(F.col(f"{kind}_alert_ts").alias("ts"), F.col(f"{kind}_alert_id").alias("id"),
                          F.col(f"{kind}_alert_source").alias("src"), F.col(f"{kind}_risk_score").alias("risk"))
        aggs.append(F.max(F.when(F.col(f"is_{kind}"), fields)).alias(f"_{kind}"))
    a = alert_export.groupBy("rowkey").agg(*aggs)
    j = tx_export.join(a, "rowkey", "full_outer")
    cols = [F.col("rowkey"), F.col("tx")]
    for kind in ALERT_KINDS:
        s = F.col(f"_{kind}")
        cols.append(F.struct(F.coalesce(s.isNotNull(), F.lit(False)).alias(f"is_{kind}"),
                             s["id"].alias(f"{kind}_alert_id"), s["src"].alias(f"{kind}_alert_source"),
                             s["risk"].alias(f"{kind}_risk_score"), s["ts"].alias(f"{kind}_alert_ts"))
                   .alias(kind))
    return j.select(*cols)


def recent_flagged(enriched: DataFrame, as_of: dt.datetime, minutes: int = 10) -> DataFrame:
    """Enriched checkouts of the trailing minutes with either alert flag."""
    ts = F.col("tx.event_timestamp")
    lo = F.lit(as_of - dt.timedelta(minutes=minutes))
    flags = [F.col(f"{k}.is_{k}") for k in ALERT_KINDS]
    return (enriched.filter(F.col("tx").isNotNull() & (ts >= lo) & (ts <= F.lit(as_of))
                            & (flags[0] | flags[1]))
                    .select("rowkey", ts.alias("event_timestamp"),
                            *[f.alias(f"is_{k}") for f, k in zip(flags, ALERT_KINDS)]))
