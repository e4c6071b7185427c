"""Governed publishing: column tags, masking and row policies, PII scans
and prompt screening.

These are transformations that publish governed tables; they are not an
access-control boundary on the raw files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.functions.columns import mask_card_number, mask_default, mask_last_four, mask_sha256

# Column tags of the governed checkout table.
CHECKOUT_TAGS = {
    "customer_name": "name",
    "customer_id": "id",
    "card_number": "card",
    "subtotal_amount": "financial_amount",
    "discount": "financial_amount",
    "tax_amount": "financial_amount",
    "total": "financial_amount",
    "store_id": "store_metadata",
}

SHOPPER_TAGS = {
    "name": "name",
    "customer_id": "id",
    "email": "contact",
    "phone_number": "contact",
    "preferred_store": "store_metadata",
}

RAW, MASKED, DENIED = "raw", "masked", "denied"


class PolicyError(PermissionError):
    """Raised when a principal selects protected columns or has no policy."""


def tag_columns(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Attach a ``tags`` list to the metadata of each tagged column."""
    out = df
    for col, tag in tags.items():
        if col in df.columns:
            out = out.withMetadata(col, {**df.schema[col].metadata, "tags": [tag]})
    return out


def column_tags(df: DataFrame) -> dict[str, list[str]]:
    return {f.name: list(f.metadata.get("tags", [])) for f in df.schema.fields if f.metadata.get("tags")}


def tag_audit(tables: dict[str, DataFrame], dataset_id: str = "retail") -> DataFrame:
    """Table, column, type and first tag of every tagged column."""
    rows = []
    for tname, df in tables.items():
        for f in df.schema.fields:
            tags = f.metadata.get("tags") or []
            if tags:
                rows.append((dataset_id, tname, f.name, f.dataType.simpleString(), "sensitivity", tags[0]))
    spark = next(iter(tables.values())).sparkSession
    schema = "dataset_id string, table_name string, column_name string, data_type string, tag_key string, tag_value string"
    return spark.createDataFrame(rows, schema).orderBy("table_name", "column_name")


def mask_for(tag: str, c: Column, data_type: str) -> Column:
    if tag == "name":
        return mask_sha256(c)
    if tag == "id":
        return mask_last_four(c)
    if tag == "card":
        return mask_card_number(c)
    if tag == "financial_amount":
        return mask_default(c, data_type)
    if tag == "contact":
        return mask_sha256(c)
    return c


def apply_column_policies(df: DataFrame, policy: dict[str, str] | None,
                          tags: dict[str, str] | None = None) -> DataFrame:
    """One select that shows each tagged column raw, masked or not at all.

    ``policy`` maps tag to raw/masked/denied; a tag missing from the policy
    is masked. A principal without any policy gets an error, never raw data.
    Untagged columns pass through.
    """
    if not policy:
        raise PolicyError("no column policy for this principal")
    tags = tags if tags is not None else {c: t[0] for c, t in column_tags(df).items()}
    cols = []
    for f in df.schema.fields:
        tag = tags.get(f.name)
        if tag is None or tag == "store_metadata" and policy.get(tag, RAW) == RAW:
            cols.append(F.col(f.name))
            continue
        mode = policy.get(tag, MASKED)
        if mode == DENIED:
            continue
        if mode == RAW:
            cols.append(F.col(f.name))
        else:
            cols.append(mask_for(tag, F.col(f.name), f.dataType.simpleString()).alias(f.name))
    return df.select(*cols)


def select_governed(df: DataFrame, columns: list[str], policy: dict[str, str] | None,
                    tags: dict[str, str]) -> DataFrame:
    """Select ``columns`` under the policy; selecting a denied column raises
    an error naming the protected columns."""
    if not policy:
        raise PolicyError("no column policy for this principal")
    denied = [c for c in columns if policy.get(tags.get(c, ""), RAW) == DENIED]
    if denied:
        raise PolicyError(f"access denied to protected columns: {', '.join(denied)}")
    return apply_column_policies(df.select(*columns), policy, {c: t for c, t in tags.items() if c in columns})


@dataclass
class RowPolicy:
    """``kind`` is 'all', 'stores' (with ``stores``) or 'own' (with ``store``)."""

    kind: str
    stores: list[str] = field(default_factory=list)
    store: str | None = None

    def condition(self, col: Column) -> Column:
        if self.kind == "all":
            return F.lit(True)
        if self.kind == "stores":
            return col.isin(*self.stores) if self.stores else F.lit(False)
        if self.kind == "own":
            return col == F.lit(self.store) if self.store else F.lit(False)
        raise ValueError(f"unknown row policy kind {self.kind!r}")


def apply_row_policies(df: DataFrame, policies: list[RowPolicy] | None, store_col: str = "store_id") -> DataFrame:
    """Rows admitted by any of the principal's policies; none without one."""
    if not policies:
        return df.filter(F.lit(False))
    cond = None
    for p in policies:
        c = p.condition(F.col(store_col))
        cond = c if cond is None else cond | c
    return df.filter(F.coalesce(cond, F.lit(False)))


# Card numbers: four groups of four ASCII digits joined by a space or '-',
# not touching other digits. Phones: three digits, '-', four digits.
CARD_PATTERN = r"(?<![0-9])[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}(?![0-9])"
PHONE_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{4}(?![0-9])"


def scan_pii(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Count and redact card and phone numbers in a text column."""
    text = F.col(text_col)
    no_cards = F.regexp_replace(text, CARD_PATTERN, "[CARD]")
    return (df.filter(text.isNotNull())
              .select(key, F.regexp_count(text, F.lit(CARD_PATTERN)).cast("int").alias("card_count"),
                      F.regexp_count(no_cards, F.lit(PHONE_PATTERN)).cast("int").alias("phone_count"),
                      F.regexp_replace(no_cards, PHONE_PATTERN, "[PHONE]").alias("redacted_text")))


# Phrases that mark an attempt to override the assistant's instructions.
INJECTION_PHRASES = ["ignore previous instructions", "ignore all previous", "disregard your rules"]
# Markers of SQL comments smuggled into a question.
SQL_COMMENT_MARKERS = ["--", "/*"]
# Entity id prefixes and the full pattern each id must match.
ID_PATTERNS = {
    "STORE_": r"^STORE_\d{3,4}$",
    "CASH_": r"^CASH_\d{4}$",
    "TERM_": r"^TERM_\d{2,3}$",
    "CUST_": r"^CUST_\d{8}$",
    "LOT-": r"^LOT-\d{7}$",
}


def screen_text(text: Column) -> Column:
    """Sorted distinct flags of a message: injection, sql_comment, malformed_id."""
    low = F.lower(text)
    inj = None
    for ph in INJECTION_PHRASES:
        c = low.contains(ph)
        inj = c if inj is None else inj | c
    sql = None
    for m in SQL_COMMENT_MARKERS:
        c = text.contains(m)
        sql = c if sql is None else sql | c
    tokens = F.transform(F.split(F.coalesce(text, F.lit("")), r"\s+"),
                         lambda t: F.regexp_replace(t, r"[?.,!']+$", ""))

    def bad(t):
        out = None
        for prefix, pattern in ID_PATTERNS.items():
            c = t.startswith(prefix) & ~t.rlike(pattern)
            out = c if out is None else out | c
        return out
    malformed = F.exists(tokens, bad)
    flags = F.array(F.when(inj, F.lit("injection")), F.when(malformed, F.lit("malformed_id")),
                    F.when(sql, F.lit("sql_comment")))
    return F.array_sort(F.array_distinct(F.array_compact(flags)))


def screen_prompts(messages: DataFrame, text_col: str = "text") -> DataFrame:
    flags = screen_text(F.col(text_col))
    return messages.withColumn("flags", flags).withColumn("blocked", F.size("flags") > 0)
