"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger statuses, from the most to the least urgent.
STATUS_CRITICAL = "CRITICAL BURN SPIKE - STOCKOUT RISK"
STATUS_MONITOR = "MONITOR VELOCITY"
STATUS_NORMAL = "RECONCILED NORMAL HEALTH"

# Event times arrive as 'yyyy-MM-dd HH:mm:ss' (UTC) or as ISO-8601 text.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

MAX_LONG = 9223372036854775807


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Event time from text: the fixed pattern or ISO-8601; null when neither
    parses ('n/a') or the text lacks a full date ('12:30:45')."""
    dated = F.when(col_of(c).rlike(r"^\s*\d{4}-\d{2}-\d{2}"), col_of(c))
    return F.coalesce(F.try_to_timestamp(dated, F.lit(EVENT_TIME_PATTERN)), F.try_to_timestamp(dated))


def utc_day_start(c: Column | dt.datetime) -> Column:
    """Midnight UTC of a moment, whatever the time zone of Python or of the
    session."""
    moment = F.lit(c) if isinstance(c, dt.datetime) else c
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 86_400) * 86_400)


def utc_date(c: Column | dt.datetime) -> Column:
    """The UTC date of a moment."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(utc_day_start(c)) / 86_400).cast("int"))


def parse_iso_date(c: Column | str) -> Column:
    """A 'yyyy-MM-dd' date from text, null when it does not parse."""
    return F.try_to_date(col_of(c), "yyyy-MM-dd")


def stock_status(cover: Column | str, critical: float = 6.0,
                 monitor: float = 12.0) -> Column:
    """Status of a position from its cover hours; null cover is normal."""
    cover = col_of(cover)
    return (F.when(cover <= F.lit(critical), F.lit(STATUS_CRITICAL))
             .when(cover <= F.lit(monitor), F.lit(STATUS_MONITOR))
             .otherwise(F.lit(STATUS_NORMAL)))


def net_revenue(positive_only: bool = True) -> Column:
    """Glossary net revenue of a checkout: subtotal - discount + tax.

    With ``positive_only`` the value is null unless ``total > 0``, so sums over
    it count only checkouts with a positive total."""
    value = F.col("subtotal_amount") - F.col("discount") + F.col("tax_amount")
    return F.when(F.col("total") > 0, value) if positive_only else value


def total_on_hand() -> Column:
    """Shelf plus backroom units; null when either count is null."""
    return F.col("shelf_qty") + F.col("backroom_qty")


def shelf_stock_ratio() -> Column:
    """Shelf share of on-hand stock in percent; null on zero or null stock."""
    return F.try_divide(F.lit(100.0) * F.col("shelf_qty"), total_on_hand())


def simple_cover_hours(on_hand: Column | str, units_sold: Column | str,
                       trading_hours: float = 12.0) -> Column:
    """Glossary cover: on-hand over units sold per trading hour."""
    on_hand, units_sold = col_of(on_hand), col_of(units_sold)
    return F.when(units_sold != 0, on_hand / (units_sold / F.lit(trading_hours)))


def reverse_micros(c: Column | str) -> Column:
    """(2^63 - 1) - epoch microseconds, zero-padded to 19 digits, so that
    ascending key order is newest first."""
    rev = F.lit(MAX_LONG) - F.unix_micros(col_of(c))
    return F.lpad(rev.cast("string"), 19, "0")


def salt_bucket(c: Column | str, buckets: int = 16) -> Column:
    """CRC32 of the UTF-8 text mod ``buckets``, as two lower-case hex digits."""
    return F.lower(F.format_string("%02x", F.pmod(F.crc32(col_of(c).cast("binary")), F.lit(buckets))))


# ---------------------------------------------------------------- masks

def mask_sha256(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null stays null."""
    return F.sha2(col_of(c).cast("string"), 256)


def mask_last_four(c: Column | str) -> Column:
    """'XXXXX' plus the last four characters; values of four characters or
    fewer are hashed instead, since showing them would reveal them whole."""
    c = col_of(c).cast("string")
    return F.when(F.length(c) <= 4, mask_sha256(c)).otherwise(F.concat(F.lit("XXXXX"), F.right(c, F.lit(4))))


def mask_card_number(c: Column | str) -> Column:
    """'XXXX-XXXX-XXXX-' plus the last four characters."""
    c = col_of(c).cast("string")
    return F.concat(F.lit("XXXX-XXXX-XXXX-"), F.right(c, F.lit(4)))


def mask_default(c: Column | str, data_type: str = "double") -> Column:
    """The type's default value (0.0 for amounts); null stays null."""
    c = col_of(c)
    defaults = {"double": 0.0, "float": 0.0, "int": 0, "bigint": 0, "string": "", "boolean": False}
    return F.when(c.isNotNull(), F.lit(defaults.get(data_type, None)).cast(data_type))
