"""Shared pieces of the named jobs: table loading, reference SQL, defaults."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.sources.tables import table

SQL_DIR = Path(__file__).with_name("sql")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for a job. Business dates, hours and day boundaries are
    defined in UTC, so the session time zone is pinned to UTC first."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return table(spark, data_dir, name)


def reference_sql(name: str) -> str:
    """The reference SQL stored as ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def latest_timestamp(df: DataFrame, col: str) -> dt.datetime | None:
    """The newest value of ``col``: the default 'now' of a job over history."""
    return scalar(df.agg(F.max(col)))


def latest_date(df: DataFrame, col: str) -> dt.date | None:
    return scalar(df.agg(F.max(col)))


def busiest(df: DataFrame, col: str, count_col: str | None = None):
    """The value of ``col`` with the most rows (distinct ``count_col`` values
    when given), ties by the smallest value; nulls are not candidates."""
    agg = F.count_distinct(count_col) if count_col else F.count(F.lit(1))
    row = (df.filter(F.col(col).isNotNull()).groupBy(col).agg(agg.alias("_n"))
             .orderBy(F.col("_n").desc(), F.col(col)).first())
    return None if row is None else row[0]
