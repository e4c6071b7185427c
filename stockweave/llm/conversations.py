"""Prefix tree of conversations, for training on shared beginnings only once.

A conversation is a sequence of turns (role, text). Identical conversations
collapse into one weighted sequence. Each sequence stands for its prefixes: a
prefix is known by a digest that chains the digests of its turns, so a node of
the tree is a group of equal digests and gets its figures by aggregation.
Sequences that are no proper prefix of another one, by an anti-join, are leaves.

Sums over a subtree need no walk: a node belongs to the sequence with the
smallest id among those that pass through it, which makes the nodes of a
sequence the end of its path. What a sequence owns from some depth on is added
to the node at that depth, once for every sequence that passes.

Turns are reduced to digests before they are shuffled. Groups that many
sequences share, such as the root, are combined before each shuffle.

Defined cases: null roles and texts count as empty; turns without a place come
first, ties are ordered by content; repeated rows are turns of their own; turns
without a conversation are left out; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockweave.session import shared_folder

ROOT = b""
SALTS = 8
_LINK = pa.schema([("conv", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                   ("size", pa.int64()), ("last", pa.bool_())])
_LINK_SQL = "conv bigint, depth bigint, node binary, parent binary, size bigint, last boolean"


@dataclass
class PrefixTree:
    """``nodes``: node, depth, parent, conv_id (the smallest member's),
    parent_conv_id, n_convs, n_children, n_leaves and saved_bytes. ``members``:
    each conversation (conv) with the node it ends at."""

    nodes: DataFrame
    members: DataFrame


def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns, sorted by conversation and place, to nodes that know their parent."""
    held: tuple | None = None
    for batch in batches:
        rows = []
        for conv, digest, size in zip(*(batch[c].to_pylist() for c in ("conv", "digest", "size"))):
            same = held is not None and held[0] == conv
            if held is not None:
                rows.append((*held, not same))
            depth, parent = (held[1], held[2]) if same else (0, ROOT)
            held = (conv, depth + 1, hashlib.sha256(parent + digest).digest(), parent, size)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_LINK)
    if held is not None:
        yield pa.record_batch([[x] for x in (*held, True)], schema=_LINK)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> PrefixTree:
    """The prefix tree of all conversations. ``conversations`` names them in its
    column ``conv_col``, where some may have no turns and end at the root."""
    shared_folder(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    small = (turns.filter(F.col(conv_col).isNotNull())
                  .select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                          F.unhex(F.sha2(content, 256)).alias("digest"), F.octet_length(text).cast("long").alias("size")))
    links = (small.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "digest")
                  .select("conv", "digest", "size").mapInArrow(chain, _LINK_SQL).checkpoint())

    members = links.filter("last").select("conv", "node")
    if conversations is not None:
        named = conversations.select(F.col(conv_col).cast("long").alias("conv")).filter("conv IS NOT NULL").distinct()
        members = members.unionByName(named.join(members, "conv", "left_anti").select("conv", F.lit(ROOT).alias("node")))
    sequences = members.groupBy("node").agg(F.min("conv").alias("conv"), F.count("*").alias("weight"))

    paths = links.join(sequences.select("conv", "weight"), "conv").select("conv", "weight", "depth", "node", "parent", "size")
    leaves = sequences.join(paths.select(F.col("parent").alias("node")).distinct(), "node", "left_anti").select("conv", F.lit(1).alias("leaf"))
    root = sequences.select("conv", "weight", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
                            F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("size"))
    paths = paths.unionByName(root).join(leaves, "conv", "left").checkpoint()

    nodes = paths.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("size").alias("size"),
        F.min("conv").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves")).checkpoint()
    owned = nodes.select(F.col("conv_id").alias("conv"), "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    below = Window.partitionBy("conv").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    saved = (paths.select("conv", "depth", "node").join(owned, ["conv", "depth"], "left")
                  .select("node", F.coalesce(F.sum("saved").over(below), F.lit(0)).alias("saved"))
                  .groupBy("node").agg(F.sum("saved").alias("saved_bytes")))
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # Parents are copied, since very many nodes may have the same one.
    parents = (children.join(nodes, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    found = (nodes.withColumn("salt", F.pmod("conv_id", F.lit(SALTS)).cast("int")).join(parents, ["parent", "salt"], "left")
                  .join(children, "node", "left").join(saved, "node"))
    return PrefixTree(found.select("node", "depth", "parent", "conv_id", "parent_conv_id", "n_convs",
                                   F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_bytes"), members)


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members sorted by node and id to a digest of each node's list."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        rows = []
        for own, conv in zip(batch["node"].to_pylist(), batch["conv"].to_pylist()):
            if own == node:
                digest.update(b",%d" % conv)
            else:
                if node is not None:
                    rows.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(b"%d" % conv)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)
    if node is not None:
        yield pa.record_batch([[node], [digest.hexdigest()]], schema=schema)


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes in figures, with a digest of the conversations that end at each."""
    tree = prefix_tree(turns, conversations)
    ends = (tree.members.repartition("node").sortWithinPartitions("node", "conv").select("node", "conv")
                .mapInArrow(_list_digests, "node binary, ends_sha256 string"))
    return tree.nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
