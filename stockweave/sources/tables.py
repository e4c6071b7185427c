"""Reading tables in place.

Every reader returns a lazy DataFrame; filters given here are plain
``filter`` calls placed directly on the scan so Catalyst pushes them into the
Parquet reader (row-group and file skipping) or the catalog source.
"""

from __future__ import annotations

import re
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``: a catalog schema, or a folder with
    the file or folder ``<name>.parquet``."""
    if re.fullmatch(r"[\w.]+", data_dir) and spark.catalog.databaseExists(data_dir):
        return spark.table(f"{data_dir}.{name}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, candidates: str | Sequence[str],
               where: Column | str | None = None, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read the first table that loads among ``candidates``.

    Each candidate is tried as a path in ``fmt``, then as a catalog table
    name, then as a SQL query (when it starts with ``SELECT``). The optional
    ``where`` filter is applied on the scan. The last error is raised when no
    candidate loads, so a missing table fails the job instead of yielding an
    empty result.
    """
    if isinstance(candidates, str):
        candidates = [candidates]
    last_error: Exception | None = None
    for cand in candidates:
        loaders = []
        if cand.lstrip().lower().startswith("select"):
            loaders.append(lambda c=cand: spark.sql(c))
        else:
            loaders.append(lambda c=cand: spark.read.format(fmt).options(**(options or {})).load(c))
            loaders.append(lambda c=cand: spark.table(c))
        for load in loaders:
            try:
                df = load()
                df.schema  # resolve now so a bad candidate fails here
            except Exception as exc:  # try the next way of loading
                last_error = exc
                continue
            if where is not None:
                df = df.filter(where)
            return df
    assert last_error is not None
    raise last_error


def _as_date(value) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if text.lower() == "all" or not text:
        return None
    return dt.date.fromisoformat(text)


def date_range_filter(col: Column, start=None, until=None,
                      keep_null: bool = False) -> Column | None:
    """Inclusive date range on ``col``; ``until='all'`` (or None) is open."""
    lo, hi = _as_date(start), _as_date(until)
    cond = None
    if lo is not None:
        cond = col >= F.lit(lo)
    if hi is not None:
        c = col <= F.lit(hi)
        cond = c if cond is None else cond & c
    if cond is None:
        return None
    if keep_null:
        cond = col.isNull() | cond
    return cond


def scan_dates(df: DataFrame, date_col: str, start=None, until=None,
               keep_null: bool = False) -> DataFrame:
    """Keep rows with ``date_col`` in the inclusive range [start, until].

    ``date_col`` may be a date or a ``yyyy-MM-dd`` string column; for a string
    the comparison is made on the text so the predicate still reaches the
    Parquet reader. ``until='all'`` leaves the range open at the top.
    """
    field = df.schema[date_col].dataType.simpleString()
    col = F.col(date_col)
    if field == "string":
        lo, hi = _as_date(start), _as_date(until)
        cond = None
        if lo is not None:
            cond = col >= F.lit(lo.isoformat())
        if hi is not None:
            c = col <= F.lit(hi.isoformat())
            cond = c if cond is None else cond & c
        if cond is not None and keep_null:
            cond = col.isNull() | cond
    else:
        cond = date_range_filter(col, start, until, keep_null)
    return df if cond is None else df.filter(cond)


def bounded_scan(df: DataFrame, ts_col: str, as_of: dt.datetime,
                 start: dt.datetime | None = None, end: dt.datetime | None = None,
                 default_days: int = 30) -> DataFrame:
    """A scan that always carries a time bound.

    Without ``start`` the bound is the ``default_days`` before ``as_of``;
    without ``end`` it is ``as_of``. The range is inclusive and null times
    never pass. The literal bounds reach the file scan, so files and row
    groups outside the range are skipped.
    """
    if as_of is None:
        raise ValueError("bounded_scan needs an as_of time")
    lo = start if start is not None else as_of - dt.timedelta(days=default_days)
    hi = end if end is not None else as_of
    col = F.col(ts_col)
    return df.filter((col >= F.lit(lo)) & (col <= F.lit(hi)))


CONTENT_TYPES = {
    "pdf": "application/pdf",
    "txt": "text/plain",
    "md": "text/markdown",
    "html": "text/html",
    "htm": "text/html",
    "json": "application/json",
    "csv": "text/csv",
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
}


def object_table(spark: SparkSession, path: str, glob: str | None = None,
                 recursive: bool = True) -> DataFrame:
    """List the (non-empty) files under ``path`` as an object table.

    Columns: ``uri``, ``file_name``, ``readable`` (content could be read and
    is non-empty), ``content_type`` (from the extension), ``size`` and
    ``updated``. The file contents are not kept, only listed.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path)
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    mapping = F.create_map(*[x for k, v in CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return files.select(
        F.col("path").alias("uri"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        (F.col("content").isNotNull() & (F.col("length") > 0)).alias("readable"),
        F.coalesce(mapping[ext], F.lit("application/octet-stream")).alias("content_type"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("updated"),
    )


def merge_versions(*dfs: DataFrame) -> DataFrame:
    """Union old and new versions of a feed by column name.

    Columns added by newer versions appear as nulls in older rows, so readers
    of the old columns keep working and readers of new columns see nulls where
    the old feed lacked them.
    """
    if not dfs:
        raise ValueError("merge_versions needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
