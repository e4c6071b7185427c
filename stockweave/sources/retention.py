"""Retention of committed tables: expired rows move to an archive table.

Rows are written once, split into kept and expired ones, and one commit then
changes both tables. So each row is in exactly one of them at any time, also
when a run fails or is repeated, or when old rows arrive late.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.sources.commits import CommittedTables
from stockweave.sources.sinks import apply_retention


def archive_of(name: str) -> str:
    return f"{name}_archive"


@dataclass(frozen=True)
class RetentionResult:
    cutoff: dt.date
    kept: int
    expired: int


def retain(tables: CommittedTables, name: str, ts_col: str, days: int, as_of: dt.date, rows: DataFrame | None = None) -> RetentionResult:
    """Archive the rows of a table whose UTC date is over ``days`` before
    ``as_of``. A null time never expires. ``rows`` are taken into the table
    first, in the same write.

    Folders of the table without expired rows stay as they are, and those with
    nothing else are handed to the archive whole."""
    current = tables.state()["tables"]
    live, archive = current.get(name, []), current.get(archive_of(name), [])
    stay, moved, mixed = [], [], [] if rows is None else [rows]
    if live:
        marked = [apply_retention(tables.read(name, [folder]), ts_col, days, as_of)
                  .groupBy(F.lit(i).alias("i")).agg(F.count_if("expired").alias("old"), F.count("*").alias("n")) for i, folder in enumerate(live)]
        counts = {r["i"]: (r["old"], r["n"]) for r in _in_one(marked).collect()}  # a row for each folder
        for i, folder in enumerate(live):
            old, n = counts.get(i, (0, 0))
            if old == 0:
                stay.append(folder)
            elif old == n:
                moved.append(folder)
            else:
                mixed.append(tables.read(name, [folder]))
    if mixed:
        split = apply_retention(_in_one(mixed), ts_col, days, as_of)
        folder = tables.write(split, name, ["expired"])
        parts = tables.parts(folder) if folder else []
        stay += [part for part in parts if part.endswith("=false")]
        moved += [part for part in parts if part.endswith("=true")]
    if not stay:  # an empty table keeps its columns
        stay = [tables.write((rows if rows is not None else tables.read(name, live)).limit(0), name)]
    result = RetentionResult(as_of - dt.timedelta(days=days), tables.read(name, stay).count(), tables.read(name, moved).count() if moved else 0)
    if stay != live:
        tables.commit({name: stay, archive_of(name): archive + moved})
    return result


def _in_one(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
