"""Data quality: contracts, row-count gates, profiles, rule scans, audits
and run-to-run parity.

Each check is one pass of aggregates over the data; nothing is collected
beyond the handful of numbers a check compares.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractError(RuntimeError):
    """A table broke its declared contract (columns or row count)."""


def check_contract(df: DataFrame, columns: list[str], expected_rows: int | None = None,
                   actual_rows: int | None = None) -> None:
    """Raise on column drift (names or order) or when the row count differs
    from the expected count."""
    if list(df.columns) != list(columns):
        raise ContractError(f"column drift: expected {columns}, got {df.columns}")
    if expected_rows is not None:
        n = actual_rows if actual_rows is not None else df.count()
        if n != expected_rows:
            raise ContractError(f"row count {n} differs from {expected_rows} positions")


def row_count_gate(df: DataFrame, expected: int) -> DataFrame:
    """One row: the count, the expected count and whether they are equal."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(expected).cast("long").alias("expected"),
        (F.col("row_count") == F.lit(expected)).alias("passed"))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Every digit that tells the number from its neighbours, without an exponent.
        s = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]*?[0-9])0+$", "$1")
        return F.when(s.cast("double") == c, s).otherwise(c.cast("string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def profile(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Per column: rows, null ratio, exact distinct count, min and max (in
    the column's own order, shown as text).

    Counts and extremes come from one wide aggregate. Distinct counts come
    from (column, value) pairs reduced map-side, so a column with a hot value
    adds one partial row per task, not one per input row.
    """
    fields = [f for f in df.schema.fields if f.name not in exclude
              and not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs += [F.count(F.col(f.name)).alias(f"n{i}"), F.min(f.name).alias(f"lo{i}"),
                 F.max(f.name).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("pos"),
                 F.col(f"n{i}").alias("non_null"),
                 _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                 _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"))
        for i, f in enumerate(fields)]))
    stats = wide.select("_rows", stack.alias("s")).select("_rows", "s.*")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"))
        for f in fields])).alias("p")).select("p.*").filter(F.col("v").isNotNull())
    distinct = (pairs.groupBy("column_name", "v").agg(F.lit(1).alias("_one"))
                     .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    out = stats.join(distinct, "column_name", "left")
    return (out.select("column_name", F.col("_rows").cast("long").alias("rows"),
                       F.when(F.col("_rows") > 0, (F.col("_rows") - F.col("non_null")) / F.col("_rows"))
                        .alias("null_ratio"),
                       F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
                       "min_value", "max_value", "pos")
               .orderBy("pos").drop("pos"))


@dataclass(frozen=True)
class Rule:
    """A named row-level check; ``passes`` builds the Column that is true
    for rows that pass."""

    name: str
    dimension: str
    passes: Callable[[], Column]


CHECKOUT_RULES = [
    Rule("transaction_id_not_null", "completeness", lambda: F.col("transaction_id").isNotNull()),
    Rule("total_reconciles", "accuracy",
         lambda: F.abs(F.col("total") - (F.col("subtotal_amount") - F.col("discount")
                                         + F.col("tax_amount"))) <= 0.01),
    Rule("item_count_le_quantity", "validity", lambda: F.col("item_count") <= F.col("total_quantity")),
]


def quality_scan(df: DataFrame, rules: list[Rule] = CHECKOUT_RULES) -> DataFrame:
    """All rules in one pass: rows evaluated and passed, percentage and
    verdict per rule. A row whose inputs are null fails the rule."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(F.coalesce(r.passes(), F.lit(False))).alias(f"_p{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.dimension).alias("rule_dimension"),
                 F.col(f"_p{i}").alias("rows_passed")) for i, r in enumerate(rules)]))
    out = wide.select(F.col("_n").alias("rows_evaluated"), rows.alias("r")).select("rows_evaluated", "r.*")
    pct = F.round(F.lit(100.0) * F.col("rows_passed") / F.col("rows_evaluated"), 2)
    return out.select("rule_name", "rule_dimension", F.col("rows_evaluated").cast("long").alias("rows_evaluated"),
                      F.col("rows_passed").cast("long").alias("rows_passed"), pct.alias("rows_passed_percent"),
                      (pct == 100.0).alias("rule_passed"))


def embedding_audit(df: DataFrame, col: str = "embedding") -> DataFrame:
    """Completed and pending vectors, widths and first/last component sums."""
    e = F.col(col)
    done = e.isNotNull() & (F.size(e) > 0)
    return df.agg(F.count(F.lit(1)).alias("vectors"),
                  F.count_if(done).alias("completed"),
                  F.count_if(~F.coalesce(done, F.lit(False))).alias("pending"),
                  F.min(F.when(done, F.size(e))).cast("int").alias("min_width"),
                  F.max(F.when(done, F.size(e))).cast("int").alias("max_width"),
                  F.sum(F.when(done, F.element_at(e, 1).cast("double"))).alias("first_component_sum"),
                  F.sum(F.when(done, F.element_at(e, -1).cast("double"))).alias("last_component_sum"))


def parity_report(actual: DataFrame, expected: DataFrame, keys: list[str],
                  measures: list[str], tolerance: float = 1e-6) -> DataFrame:
    """Compare grouped measures of two runs: a full outer join on the group
    keys, each measure side by side with a per-row match flag."""
    a = actual.select(*keys, *[F.col(m).alias(f"{m}_actual") for m in measures])
    b = expected.select(*keys, *[F.col(m).alias(f"{m}_expected") for m in measures])
    j = a.join(b, keys, "full_outer")
    ok = None
    for m in measures:
        x, y = F.col(f"{m}_actual"), F.col(f"{m}_expected")
        c = x.eqNullSafe(y) | (F.abs(x.cast("double") - y.cast("double"))
                               <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(y.cast("double"))))
        ok = c if ok is None else ok & c
    return j.withColumn("matches", F.coalesce(ok, F.lit(False)))


def profile_summary(profiles: dict[str, DataFrame]) -> DataFrame:
    """Columns profiled and rows scanned per table, from :func:`profile`
    results keyed by table name."""
    out = None
    for name, prof in profiles.items():
        s = prof.agg(F.count(F.lit(1)).alias("columns_profiled"), F.max("rows").alias("rows"),
                     F.count_if(F.col("null_ratio") > 0).alias("columns_with_nulls")).select(
            F.lit(name).alias("table_name"), "columns_profiled", "rows", "columns_with_nulls")
        out = s if out is None else out.unionByName(s)
    return out
