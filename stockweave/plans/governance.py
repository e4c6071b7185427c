"""Governance jobs: masked and row-filtered checkouts, tag audit, PII scan
and prompt screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockweave.operators import governance as V
from stockweave.operators.telemetry import event_view
from stockweave.plans.common import load

# Policy of an analyst who may see amounts but not identities.
DEFAULT_COLUMN_POLICY = {"name": V.MASKED, "id": V.MASKED, "card": V.MASKED, "financial_amount": V.RAW}
# Row policy of a regional manager covering two stores.
DEFAULT_ROW_POLICIES = [V.RowPolicy("stores", stores=["STORE_0007", "STORE_0001"])]

MASKED_COLUMNS = ["transaction_id", "customer_id", "customer_name", "card_number", "store_id", "total"]


def masked_checkouts(spark: SparkSession, data_dir: str, policy: dict[str, str] | None = None) -> DataFrame:
    txns = V.tag_columns(load(spark, data_dir, "pos_txn"), V.CHECKOUT_TAGS)
    policy = DEFAULT_COLUMN_POLICY if policy is None else policy
    return V.select_governed(txns, MASKED_COLUMNS, policy, V.CHECKOUT_TAGS)


def row_policy_filter(spark: SparkSession, data_dir: str,
                      policies: list[V.RowPolicy] | None = None) -> DataFrame:
    policies = DEFAULT_ROW_POLICIES if policies is None else policies
    return V.apply_row_policies(load(spark, data_dir, "pos_txn"), policies).select(
        "transaction_id", "store_id", "total")


def column_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {"pos_txn": V.tag_columns(load(spark, data_dir, "pos_txn"), V.CHECKOUT_TAGS),
              "shoppers": V.tag_columns(load(spark, data_dir, "shoppers"), V.SHOPPER_TAGS)}
    return V.tag_audit(tables)


def text_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.scan_pii(load(spark, data_dir, "products"), "product_id", "warranty_text")


def prompt_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = event_view(load(spark, data_dir, "agent_events"), "USER_MESSAGE")
    return V.screen_prompts(msgs).select("event_id", "session_id", "flags", "blocked")
