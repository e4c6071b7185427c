"""Helpers shared by the operators: one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key for tables whose rows equal in the key are copies
    (replays): a hash aggregate on the key with map-side combine."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   keep: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values
    (compared left to right, nulls smallest), as a single aggregate.

    ``max`` over a struct is a partial-then-final aggregate, so a hot key is
    reduced on the map side before the shuffle instead of being sorted whole
    by one task.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + keep]).alias("_best")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + keep]))
