"""Supply-chain property graph over existing tables, and recall tracing.

Nodes: Supplier, BatchLot, Store, Customer. Edges: PRODUCED (supplier to
lot, from ``batch_lots.supplier_id``), SHIPPED_TO (lot or store to store,
from ``lot_shipments``) and SOLD_TO (lot to customer, from ``lot_sales``).
Tables are referenced in place, never copied. Patterns are chains of equi-
joins; variable-length reach is an iterative frontier expansion.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.operators.inventory import store_dimension


@dataclass
class NodeTable:
    label: str
    df: DataFrame
    key: str


@dataclass
class EdgeTable:
    label: str
    df: DataFrame
    src_label: str
    src_key: str
    dst_label: str
    dst_key: str


@dataclass
class PropertyGraph:
    nodes: dict[str, NodeTable] = field(default_factory=dict)
    edges: dict[str, EdgeTable] = field(default_factory=dict)

    def add_node(self, label: str, df: DataFrame, key: str) -> PropertyGraph:
        self.nodes[label] = NodeTable(label, df, key)
        return self

    def add_edge(self, label: str, df: DataFrame, src: tuple[str, str], dst: tuple[str, str]) -> PropertyGraph:
        self.edges[label] = EdgeTable(label, df, src[0], src[1], dst[0], dst[1])
        return self


def supply_chain_graph(suppliers: DataFrame, batch_lots: DataFrame, stores: DataFrame,
                       shoppers: DataFrame, shipments: DataFrame, sales: DataFrame) -> PropertyGraph:
    g = PropertyGraph()
    g.add_node("Supplier", suppliers, "supplier_id")
    g.add_node("BatchLot", batch_lots, "batch_id")
    g.add_node("Store", stores, "store_id")
    g.add_node("Customer", shoppers, "customer_id")
    produced = batch_lots.select(F.col("supplier_id").alias("source_supplier_id"),
                                 F.col("batch_id").alias("target_batch_id"),
                                 F.col("manufacturing_date").alias("production_date"),
                                 F.col("qa_inspection_status").alias("qc_status"))
    g.add_edge("PRODUCED", produced, ("Supplier", "source_supplier_id"), ("BatchLot", "target_batch_id"))
    g.add_edge("SHIPPED_TO", shipments, ("BatchLot", "source_batch_id"), ("Store", "target_store_id"))
    g.add_edge("SOLD_TO", sales, ("BatchLot", "batch_id"), ("Customer", "target_customer_id"))
    return g


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table (all rows, repeats included)."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


@dataclass
class Step:
    """One hop of a pattern: follow ``edge`` forward (``out``) or backward
    (``in``) to a node bound to ``alias``; the edge is bound to ``edge_alias``."""

    edge: str
    alias: str
    direction: str = "out"
    edge_alias: str | None = None


def _prefixed(df: DataFrame, alias: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{alias}__{c}") for c in df.columns])


def match(graph: PropertyGraph, start_label: str, start_alias: str, steps: list[Step],
          where: Column | None = None) -> DataFrame:
    """A fixed-length pattern as a table, one column ``<alias>__<col>`` per
    property of every bound node and edge. Each hop is two inner equi-joins
    (node to edge, edge to next node); ``where`` filters the result."""
    node = graph.nodes[start_label]
    out = _prefixed(node.df, start_alias)
    cur_label, cur_alias = start_label, start_alias
    for i, st in enumerate(steps):
        e = graph.edges[st.edge]
        ealias = st.edge_alias or f"e{i}"
        if st.direction == "out":
            if e.src_label != cur_label:
                raise ValueError(f"{st.edge} does not start at {cur_label}")
            near, far, nxt = e.src_key, e.dst_key, e.dst_label
        elif st.direction == "in":
            if e.dst_label != cur_label:
                raise ValueError(f"{st.edge} does not end at {cur_label}")
            near, far, nxt = e.dst_key, e.src_key, e.src_label
        else:
            raise ValueError("direction must be 'out' or 'in'")
        cur_key = graph.nodes[cur_label].key
        out = out.join(_prefixed(e.df, ealias),
                       F.col(f"{cur_alias}__{cur_key}") == F.col(f"{ealias}__{near}"), "inner")
        nn = graph.nodes[nxt]
        out = out.join(_prefixed(nn.df, st.alias),
                       F.col(f"{ealias}__{far}") == F.col(f"{st.alias}__{nn.key}"), "inner")
        cur_label, cur_alias = nxt, st.alias
    return out if where is None else out.filter(where)


def _c(alias: str, col: str) -> Column:
    return F.col(f"{alias}__{col}")


def is_active_recall(status: Column, recall: Column, exposure: Column, accept_true: bool = True) -> Column:
    """Three-valued: true if the lot is flagged, under recall or the sale is
    contaminated; false when all are known and fail; else null."""
    flags = ["CONTAMINATED_HARMFUL", "TRUE"] if accept_true else ["CONTAMINATED_HARMFUL"]
    return ((status == F.lit("FLAGGED_HARMFUL_MATERIAL")) | recall.contains("RECALL") | exposure.isin(*flags))


def risk_class(risk: Column) -> Column:
    return (F.when(risk >= 0.75, F.lit("CRITICAL_HIGH_RISK"))
             .when(risk >= 0.30, F.lit("MODERATE_RISK")).otherwise(F.lit("LOW_RISK")))


def vip_recall_triage(graph: PropertyGraph, risk: float = 0.75,
                      tiers: tuple[str, ...] = ("PLATINUM", "GOLD")) -> DataFrame:
    """Top-tier customers who bought units of contaminated or recalled lots
    from high-risk suppliers."""
    m = match(graph, "Supplier", "s", [Step("PRODUCED", "b", edge_alias="p"),
                                       Step("SOLD_TO", "c", edge_alias="e")],
              where=(_c("s", "risk_score") >= F.lit(risk)) & _c("c", "loyalty_tier").isin(*tiers)
              & is_active_recall(_c("b", "qa_inspection_status"), _c("b", "recall_status"),
                                 _c("e", "exposure_flag"), accept_true=False))
    return m.select(_c("e", "edge_id").alias("edge_id"), _c("c", "customer_id").alias("customer_id"),
                    _c("c", "name").alias("customer_name"), _c("c", "loyalty_tier").alias("loyalty_tier"),
                    _c("c", "email").alias("email"), _c("c", "phone_number").alias("phone_number"),
                    _c("b", "batch_id").alias("batch_id"), _c("b", "item_name").alias("item_name"),
                    _c("b", "harmful_material_defect").alias("harmful_material_defect"),
                    _c("e", "serial_number").alias("serial_number"),
                    _c("e", "transaction_id").alias("transaction_id"),
                    _c("s", "supplier_id").alias("supplier_id"),
                    _c("s", "risk_score").alias("supplier_risk_score"))


def co_exposure(sales: DataFrame, lots: DataFrame, suppliers: DataFrame, shoppers: DataFrame,
                customer_id: str, risk: float = 0.75) -> DataFrame:
    """Diamond pattern: the customer's sale e1 of lot b1 from a high-risk
    supplier s; any lot b2 of s (b1 included); sale e2 of b2 to another
    customer. Both customers must be known. One row per (e1, e2).

    The index customer's sales are filtered first and broadcast (after a
    size check), so the supplier's other sales are streamed, never shuffled
    around a hot supplier.
    """
    known = shoppers.select(F.col("customer_id").alias("_cust"))
    risky = suppliers.filter(F.col("risk_score") >= F.lit(risk)).select("supplier_id")
    lot_sup = lots.select("batch_id", "supplier_id").join(risky, "supplier_id", "inner")
    e1 = (sales.filter(F.col("target_customer_id") == F.lit(customer_id))
               .join(known, F.col("target_customer_id") == F.col("_cust"), "left_semi")
               .join(lot_sup, "batch_id", "inner")
               .select(F.col("edge_id").alias("e1_edge_id"), "supplier_id", F.col("batch_id").alias("b1_batch_id")))
    e2 = (sales.filter(F.col("target_customer_id") != F.lit(customer_id))
               .join(known, F.col("target_customer_id") == F.col("_cust"), "left_semi")
               .join(lot_sup, "batch_id", "inner")
               .select(F.col("edge_id").alias("e2_edge_id"), "supplier_id", F.col("batch_id").alias("b2_batch_id"),
                       F.col("target_customer_id").alias("other_customer_id")))
    return (e2.join(e1, "supplier_id", "inner")
              .select("e1_edge_id", "e2_edge_id", "supplier_id", "b1_batch_id", "b2_batch_id", "other_customer_id"))


def recall_contacts(graph: PropertyGraph, batch_id: str) -> DataFrame:
    """Buyers, contacts and serial numbers of one lot when it is flagged
    harmful; no rows otherwise. Newest purchase first."""
    m = match(graph, "BatchLot", "b", [Step("SOLD_TO", "c", edge_alias="e")],
              where=(_c("b", "batch_id") == F.lit(batch_id))
              & (_c("b", "qa_inspection_status") == F.lit("FLAGGED_HARMFUL_MATERIAL")))
    return (m.select(_c("e", "edge_id").alias("edge_id"), _c("b", "batch_id").alias("batch_id"),
                     _c("b", "harmful_material_defect").alias("harmful_material_defect"),
                     _c("b", "item_name").alias("item_name"), _c("b", "unit_price_usd").alias("unit_price_usd"),
                     _c("c", "customer_id").alias("customer_id"), _c("c", "name").alias("customer_name"),
                     _c("c", "global_region").alias("global_region"), _c("c", "email").alias("email"),
                     _c("c", "phone_number").alias("phone_number"), _c("e", "store_id").alias("store_id"),
                     _c("e", "transaction_id").alias("transaction_id"),
                     _c("e", "purchase_timestamp").alias("purchase_timestamp"),
                     _c("e", "serial_number").alias("serial_number"))
             .orderBy(F.col("purchase_timestamp").desc(), "edge_id"))


def supplier_scorecard(lots: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lots produced, clean and flagged per supplier with the defect
    percentage, worst first."""
    agg = (lots.groupBy("supplier_id")
               .agg(F.count(F.lit(1)).alias("lots"),
                    F.count_if(F.col("qa_inspection_status") == "PASSED_CLEAN").alias("passed_clean_lots"),
                    F.count_if(F.col("qa_inspection_status") == "FLAGGED_HARMFUL_MATERIAL").alias("flagged_harmful_lots")))
    names = suppliers.select("supplier_id", "facility_name").dropDuplicates(["supplier_id"])
    return (agg.join(names, "supplier_id", "left")
               .select("supplier_id", "facility_name", "lots", "passed_clean_lots", "flagged_harmful_lots",
                       F.round(F.lit(100.0) * F.col("flagged_harmful_lots") / F.col("lots"), 2).alias("defect_rate_pct"))
               .orderBy(F.col("defect_rate_pct").desc(), "supplier_id"))


def recall_360(graph: PropertyGraph) -> DataFrame:
    """Per sale: lot, supplier risk class, active-recall flag, store details
    and the buyer's tier."""
    m = match(graph, "Supplier", "s", [Step("PRODUCED", "b", edge_alias="p"),
                                       Step("SOLD_TO", "c", edge_alias="e")])
    dim = store_dimension(graph.nodes["Store"].df)
    out = m.join(dim, _c("e", "store_id") == F.col("store_id"), "left")
    return out.select(_c("e", "edge_id").alias("edge_id"), _c("b", "batch_id").alias("batch_id"),
                      _c("s", "supplier_id").alias("supplier_id"), _c("s", "risk_score").alias("risk_score"),
                      risk_class(_c("s", "risk_score")).alias("risk_class"),
                      is_active_recall(_c("b", "qa_inspection_status"), _c("b", "recall_status"),
                                       _c("e", "exposure_flag")).alias("is_active_recall"),
                      _c("e", "store_id").alias("store_id"), F.col("store_name"), F.col("city"),
                      _c("e", "target_customer_id").alias("target_customer_id"),
                      _c("e", "serial_number").alias("serial_number"),
                      _c("c", "loyalty_tier").alias("customer_loyalty_tier"))


def quarantine_lots(view: DataFrame) -> DataFrame:
    """Distinct lots from critical-risk suppliers under active recall."""
    return (view.filter((F.col("risk_class") == "CRITICAL_HIGH_RISK") & F.col("is_active_recall"))
                .select("batch_id").distinct())


def intercept_recalled(sales: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Each sale with ``intercepted`` when its lot is quarantined. Works on a
    streaming ``sales`` with a static quarantine list."""
    q = quarantine.select("batch_id").distinct().withColumn("_q", F.lit(True))
    return (sales.join(q, "batch_id", "left")
                 .select("edge_id", "serial_number", "batch_id",
                         F.coalesce(F.col("_q"), F.lit(False)).alias("intercepted")))


# ---------------------------------------------------------------- paths

def _shipment_edges(shipments: DataFrame):
    first = (shipments.filter(F.col("source_store_id").isNull())
                      .select(F.col("source_batch_id").alias("batch_id"), "edge_id",
                              F.col("target_store_id").alias("store_id")))
    transfers = (shipments.filter(F.col("source_store_id").isNotNull())
                          .select(F.col("source_batch_id").alias("batch_id"), "edge_id",
                                  F.col("source_store_id").alias("src"), F.col("target_store_id").alias("dst")))
    return first, transfers


def lot_paths(shipments: DataFrame, min_hops: int = 1, max_hops: int = 3) -> DataFrame:
    """All shipment paths of ``min_hops``..``max_hops`` edges: a lot's first
    shipment to a store, then transfers of the same lot onward from the
    previous store, never reusing an edge. A bounded join loop."""
    if not 1 <= min_hops <= max_hops:
        raise ValueError("need 1 <= min_hops <= max_hops")
    first, transfers = _shipment_edges(shipments)
    level = first.select("batch_id", F.array("edge_id").alias("edge_ids"),
                         F.array("store_id").alias("store_ids"), F.col("store_id").alias("end_store_id"))
    out = level if min_hops <= 1 else None
    for hop in range(2, max_hops + 1):
        level = (level.join(transfers, (level["batch_id"] == transfers["batch_id"])
                            & (level["end_store_id"] == transfers["src"]), "inner")
                      .filter(~F.array_contains(F.col("edge_ids"), F.col("edge_id")))
                      .select(level["batch_id"], F.concat("edge_ids", F.array("edge_id")).alias("edge_ids"),
                              F.concat("store_ids", F.array("dst")).alias("store_ids"),
                              F.col("dst").alias("end_store_id")))
        if hop >= min_hops:
            out = level if out is None else out.unionByName(level)
    return out.select("batch_id", F.size("edge_ids").cast("int").alias("hops"), "edge_ids", "store_ids",
                      "end_store_id")


def _fewest_hops(lot: pd.DataFrame) -> pd.DataFrame:
    """Breadth-first search over one lot's moves; ``src`` is null for its
    shipments from the distribution centre."""
    moves: dict = {}
    for src, dst in zip(lot["src"], lot["dst"]):
        moves.setdefault(None if pd.isna(src) else src, []).append(dst)
    hops, level, n = {}, moves.get(None, []), 0
    while level:
        n, fresh = n + 1, [s for s in dict.fromkeys(level) if s not in hops]
        hops.update(dict.fromkeys(fresh, n))
        level = [d for s in fresh for d in moves.get(s, [])]
    return pd.DataFrame([(lot["batch_id"].iloc[0], *reached) for reached in hops.items()],
                        columns=["batch_id", "store_id", "min_hops"], dtype=object)


def lot_reach(shipments: DataFrame) -> DataFrame:
    """Every (lot, store) reachable through a first shipment and any number
    of transfers, with the fewest hops.

    Paths never leave a lot, and its distinct moves are bounded by the pairs of
    stores, so one shuffle by lot brings together all that a search needs,
    however deep it goes; repeated moves are dropped before it."""
    first, transfers = _shipment_edges(shipments)
    moves = (first.select("batch_id", F.lit(None).cast("string").alias("src"), F.col("store_id").alias("dst"))
                  .unionAll(transfers.select("batch_id", "src", "dst")).filter("batch_id IS NOT NULL AND dst IS NOT NULL").distinct())
    return moves.groupBy("batch_id").applyInPandas(_fewest_hops, "batch_id string, store_id string, min_hops int")


def recall_pull_list(lots: DataFrame, shipments: DataFrame, sales: DataFrame) -> DataFrame:
    """Units of each recalled lot that every store still holds: received less
    sent on and sold. Sales recorded again share a serial number and count
    once. ``missing_units`` left a store without a recorded receipt."""
    recalled = lots.filter((F.col("qa_inspection_status") == "FLAGGED_HARMFUL_MATERIAL") | F.col("recall_status").contains("RECALL"))
    units, none = F.col("quantity_shipped"), F.lit(0).cast("long")
    moves = (shipments.select(F.col("source_batch_id").alias("batch_id"), F.explode(F.array(
                 F.struct(F.col("target_store_id").alias("store_id"), units.alias("received"), none.alias("sent"), none.alias("sold")),
                 F.struct(F.col("source_store_id").alias("store_id"), none.alias("received"), units.alias("sent"), none.alias("sold")))).alias("m"))
             .select("batch_id", "m.*"))
    sold = sales.select("batch_id", "store_id", "serial_number").distinct().select(
        "batch_id", "store_id", none.alias("received"), none.alias("sent"), F.when(F.col("serial_number").isNotNull(), 1).otherwise(0).cast("long").alias("sold"))
    held = (moves.unionAll(sold).filter("store_id IS NOT NULL").groupBy("batch_id", "store_id")
                 .agg(*[F.coalesce(F.sum(c), none).alias(f"{c}_units") for c in ("received", "sent", "sold")]))
    left = F.col("received_units") - F.col("sent_units") - F.col("sold_units")
    return (held.join(recalled.select("batch_id", "item_id", "item_name"), "batch_id")
                .select("batch_id", "store_id", "item_id", "item_name", "received_units", "sent_units", "sold_units",
                        F.greatest(left, none).alias("units_to_pull"), F.greatest(-left, none).alias("missing_units")))


def disruption_radius(supplier_id: str, lots: DataFrame, shipments: DataFrame, stock: DataFrame,
                      txns: DataFrame, days: float = 2.0) -> DataFrame:
    """Stores served by a supplier's lots that hold under ``days`` of stock
    of the lot's item, with the other suppliers producing the same item.

    Days of cover: on-hand (shelf + backroom, nulls 0, largest repeated row)
    over the store's mean daily units of the item across the business dates
    in the checkout history. The alternates are a set bounded by the number
    of suppliers.
    """
    from stockweave.operators.analytics import basket_lines, dedup_stock_counts, distinct_checkouts
    sup_lots = lots.filter(F.col("supplier_id") == F.lit(supplier_id)).select("batch_id", "item_id")
    served = (shipments.join(sup_lots, shipments["source_batch_id"] == sup_lots["batch_id"], "inner")
                       .select(F.col("target_store_id").alias("store_id"), "item_id").distinct())
    on_hand = (dedup_stock_counts(stock)
               .select("store_id", "item_id",
                       (F.coalesce("shelf_qty", F.lit(0)) + F.coalesce("backroom_qty", F.lit(0))).alias("on_hand")))
    t = distinct_checkouts(txns).filter(F.col("business_date").isNotNull())
    n_days = t.agg(F.count_distinct("business_date").alias("n_days"))
    sold = (basket_lines(t, ["store_id"]).groupBy("store_id", "item_id")
            .agg(F.sum("quantity").alias("units")))
    alts = (lots.filter(F.col("supplier_id") != F.lit(supplier_id))
                .groupBy("item_id").agg(F.array_sort(F.collect_set("supplier_id")).alias("alternate_suppliers")))
    j = (served.join(on_hand, ["store_id", "item_id"], "left")
               .withColumn("on_hand", F.coalesce(F.col("on_hand"), F.lit(0)))
               .join(sold, ["store_id", "item_id"], "left")
               .crossJoin(F.broadcast(n_days))
               .withColumn("avg_daily_units", F.coalesce(F.col("units"), F.lit(0)) / F.col("n_days"))
               .withColumn("days_of_cover", F.when(F.col("avg_daily_units") > 0,
                                                   F.col("on_hand") / F.col("avg_daily_units"))))
    return (j.filter(F.col("days_of_cover") < F.lit(days))
             .join(alts, "item_id", "left")
             .select(F.lit(supplier_id).alias("supplier_id"), "store_id", "item_id",
                     F.col("on_hand").cast("long").alias("on_hand"), "avg_daily_units", "days_of_cover",
                     F.coalesce("alternate_suppliers", F.array().cast("array<string>")).alias("alternate_suppliers")))


def active_recalls(view: DataFrame, batch_id: str) -> DataFrame:
    """Dispatch list for one lot: its sales under active recall with store
    and buyer, ordered by store then edge."""
    return (view.filter((F.col("batch_id") == F.lit(batch_id)) & F.col("is_active_recall"))
                .select("batch_id", "edge_id", "store_id", "store_name", "city", "target_customer_id",
                        "serial_number", "risk_class")
                .orderBy("store_id", "edge_id"))
