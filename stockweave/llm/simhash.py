"""SimHash near-duplicates with bit-sliced distance counting.

A fingerprint holds, for each of 64 bits, whether most of the text's word
shingles have it set in their XXH64. Two fingerprints that differ in at most
``radius`` bits agree on all but ``radius`` of any number of bit blocks, so
every close pair meets in a bucket keyed by the blocks that agree. The more
fingerprints there are, the more blocks: keys get longer and buckets stay small.

Within buckets, fingerprints are stored as vertical bit planes: bit k of eight
rows in one byte. Comparing all rows with the rows s places further takes one
XOR per plane; carry-save counters add the differing bits of all pairs at once,
and blocks of pairs that are all beyond the radius are abandoned early. Buckets
above ``CELL`` rows are cut into parts, and every two parts meet in a task of
their own. Only a spanning set of links leaves a task, never all pairs.

Equal fingerprints are one node from the start, so exact copies cost nothing.

Defined cases: texts without words, empty or null, have fingerprint zero and
link like any other; repeated rows come back repeated; null ids are ignored as
component names unless all are null; further columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockweave.llm.components import connected_components
from stockweave.session import shared_folder

MAX_RADIUS = 5
CROWD = 64  # fingerprints of a bucket, if they were spread evenly
CELL = 4096
BATCH = 65_536
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes | None, words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text, A-Z lower-cased."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(words, len(tokens))
    starts, ends = starts[:len(tokens) - size + 1].tolist(), ends[size - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        some = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[some], ends[some])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int) -> Column:
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return of(text.cast("binary"))


class Forest:
    """Groups of row numbers; linking keeps the smallest as root."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def close_rows(planes: np.ndarray, moved: np.ndarray, same: np.ndarray, radius: int) -> np.ndarray:
    """Lanes (pairs of rows) of two sets of bit planes that differ in at most
    ``radius`` planes; ``same`` has the bits of the lanes that count.

    The counters start so that one difference beyond the radius overflows."""
    size = (radius + 1).bit_length()
    start = (1 << size) - (radius + 1)
    counters = [np.full(same.shape, 255 if start >> k & 1 else 0, np.uint8) for k in range(size)]
    beyond, lanes = ~same, np.arange(len(same))
    for k in range(0, 64, 2):
        if k % 8 == 0:
            live = np.flatnonzero(beyond != 255)
            if not len(live):
                return live
            if len(live) < 0.7 * len(lanes):  # abandon the blocks where every pair is beyond the radius
                lanes, beyond, counters = lanes[live], beyond[live], [c[live] for c in counters]
                planes, moved = planes[:, live], moved[:, live]
        x, y, low = planes[k] ^ moved[k], planes[k + 1] ^ moved[k + 1], counters[0]
        half = low ^ x
        carry = (low & x) | (half & y)
        counters[0] = half ^ y
        for c in range(1, size):
            counters[c], carry = counters[c] ^ carry, counters[c] & carry
        beyond = beyond | carry
    bits = np.unpackbits(~beyond, bitorder="little").reshape(-1, 8)
    lane, bit = np.nonzero(bits)
    return lanes[lane] * 8 + bit


def link_close(units: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by unit, the root of each row's group of rows linked
    within its unit."""
    forest, rows, shift = Forest(len(units)), np.arange(len(units)), 1
    _, sizes = np.unique(units, return_counts=True)
    sizes = np.repeat(sizes, sizes)
    keep_until = 0
    while True:
        if shift > keep_until:  # drop the units that have no rows so far apart
            further = sizes > shift
            rows, sizes = rows[further], sizes[further]
            if not len(rows):
                return forest.root
            keep_until = shift + max(1, shift // 4)
            own = units[rows]
            bits = np.unpackbits(prints[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
            phases: dict[int, np.ndarray] = {}
        if shift % 8 not in phases:
            phases[shift % 8] = np.packbits(bits[:, shift % 8:], axis=1, bitorder="little")
        if 0 not in phases:
            phases[0] = np.packbits(bits, axis=1, bitorder="little")
        same = np.packbits(own[:-shift] == own[shift:], bitorder="little")
        n, at = len(same), shift // 8
        pairs = close_rows(phases[0][:, :n], phases[shift % 8][:, at:at + n], same, radius)
        forest.link(rows[pairs], rows[pairs + shift])
        shift += 1


def links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Streams rows (unit, print) sorted by unit and gives links (a, b)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def found(units: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            root = link_close(units, prints.view(np.uint64), radius)
            linked = root != np.arange(len(root))
            return pa.record_batch([prints[linked], prints[root[linked]]], names=["a", "b"])

        for batch in batches:
            held.append((batch["unit"].to_numpy(), batch["print"].to_numpy()))
            if sum(len(u) for u, _ in held) >= BATCH:
                units, prints = (np.concatenate(x) for x in zip(*held))
                end = int(np.searchsorted(units, units[-1]))  # the last unit may go on
                if end:
                    yield found(units[:end], prints[:end])
                held = [(units[end:], prints[end:])]
        if held:
            yield found(*(np.concatenate(x) for x in zip(*held)))
    return compare


def block_count(prints: int, radius: int) -> int:
    """The fewest blocks that leave buckets at most ``CROWD`` fingerprints."""
    blocks = radius + 2
    while prints >> 64 * (blocks - radius) // blocks > CROWD:
        blocks += 1
    return blocks


def bucket_keys(radius: int, blocks: int) -> Column:
    """All keys of a fingerprint ``print``: the choice of blocks and their bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    chosen = [signed(sum(m)) for m in combinations(masks, blocks - radius)]
    return F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(chosen)])


def close_fingerprints(prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Distinct ``print`` values to links (a, b) that connect all that are
    within ``radius`` bits of each other, directly or through others."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    keys = bucket_keys(radius, blocks or block_count(prints.count(), radius))
    keyed = prints.select("print", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.xxhash64("print", "key"), F.col("parts")).cast("int")
    unit = F.when(F.col("parts") == 1, F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    units = (keyed.join(shared, "key").withColumn("parts", parts).withColumn("own", own)
                  .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
                  .select(unit.alias("unit"), "print"))
    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(links(radius), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint (bigint) and component_id, the
    smallest id among all documents it is linked to."""
    shared_folder(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("id").alias("least"))
    groups = connected_components(close_fingerprints(nodes.select("print"), radius))
    named = nodes.join(groups, nodes["print"] == groups["node"])
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = named.join(names, "component").select("print", "component_id")
    found = nodes.join(linked, "print", "left").select("print", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(found, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one that names it. Of
    repeated rows with that id, one stays."""
    groups = simhash_groups(docs, words, radius, id_col, text_col)
    stay = groups.filter(F.col("component_id").eqNullSafe(F.col(id_col))).select(F.col(id_col).alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row")).join(stay, F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")), "left_semi")
    return rows.select("row.*")
