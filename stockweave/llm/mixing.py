"""Mixing sources to target weights by Pfair scheduling.

The output order is a sequence of slots, each filled by one block of documents
of one source. Block i of a source with weight w is released at slot
floor(i / w) and due by slot ceil((i + 1) / w); each slot goes to the released
block with the earliest deadline. With weights that add up to one, every
deadline is met, so after any number of slots each source has had its share to
within less than one block.

Weights are multiples of 1 / ``cycle``, by default so fine that their rounding
moves no source by a block within billions of slots. The slots are dealt in one
pass over the blocks, which keeps one entry for each source and writes the
schedule to the shared folder piece by piece; the documents are then joined to
it. All documents stay. When a source runs out, the others keep their releases
and deadlines, so the targets hold up to the first slot that finds its source
empty.

Defined cases: a null source is a source of its own; repeated rows are separate
documents; texts are carried along unread; sources missing from given weights
share the smallest possible weight each, which puts nearly all of them last; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockweave.session import shared_folder

CYCLE = 1 << 32
PIECE = 1 << 18  # slots of the schedule that are written at once
BLOCK_DOCS = 16
RANK_ROWS = 20_000


def cycle_shares(sizes: dict[str | None, int], weights: dict[str | None, float] | None, cycle: int,
                 temperature: float) -> dict[str | None, int]:
    """Slots of each source in a cycle: at least one each, ``cycle`` in all,
    by largest remainder. Default weights: size to the power 1 / temperature."""
    if len(sizes) > cycle:
        raise ValueError(f"{len(sizes)} sources do not fit a cycle of {cycle} slots")
    want = {s: (n ** (1 / temperature) if weights is None else max(0.0, weights.get(s, 0.0))) for s, n in sizes.items()}
    total, free = sum(want.values()) or 1.0, cycle - len(want)
    exact = {s: max(0.0, w / total * cycle - 1) for s, w in want.items()}
    scale = free / (sum(exact.values()) or 1.0)
    exact = {s: x * scale for s, x in exact.items()} if sum(exact.values()) else {s: free / len(want) for s in want}
    slots = {s: 1 + int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    for s in by_rest[:cycle - sum(slots.values())]:
        slots[s] += 1
    return slots


def pfair_slots(shares: list[int], blocks: list[int], cycle: int) -> Iterator[tuple[int, int, int]]:
    """(source_no, turn, slot) of every block: each slot goes to the released
    block that is due first, and stays empty if none is released."""
    done, slot, ready = [0] * len(shares), 0, []
    waiting = [(0, i) for i, n in enumerate(blocks) if n]
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(done[i] + 1) * cycle // shares[i]), i))
        i = heapq.heappop(ready)[1]
        yield i, done[i], slot
        done[i], slot = done[i] + 1, slot + 1
        if done[i] < blocks[i]:
            heapq.heappush(waiting, (done[i] * cycle // shares[i], i))


def pfair_cycle(shares: DataFrame, cycle: int, blocks: dict[int, int] | None = None) -> DataFrame:
    """The schedule of the sources in ``shares`` (source_no, share, ...): their
    columns with turn and slot, one row for each of a source's ``blocks``. By
    default these are as many as its share, which fills one cycle."""
    spark = shares.sparkSession
    share = {r["source_no"]: r["share"] for r in shares.select("source_no", "share").collect()}
    numbers, path = sorted(share), f"{shared_folder(spark)}/mix-{uuid.uuid4().hex}"
    slots = pfair_slots([share[i] for i in numbers], [(blocks or share)[i] for i in numbers], cycle)
    full = True
    while full:
        piece = np.array(list(islice(slots, PIECE)), np.int64).reshape(-1, 3)
        full = len(piece) == PIECE
        columns = [np.array(numbers, np.int64)[piece[:, 0]], piece[:, 1], piece[:, 2]]
        spark.createDataFrame(pa.table(columns, names=["source_no", "turn", "slot"])).write.mode("append").parquet(path)
    return spark.read.parquet(path).join(F.broadcast(shares), "source_no")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_docs: int = BLOCK_DOCS, cycle: int = CYCLE,
                temperature: float = 1.5, rank_rows: int = RANK_ROWS) -> DataFrame:
    """Every document as ``row`` with its place in the mix: source, block
    (number within the source), slot, release, due and place (within the
    block). Ordering by slot and place gives the mixed corpus.

    Within a source, documents come in hashed order. Their ranks are counted in
    hashed groups of about ``rank_rows`` documents plus the sizes of the groups
    before, so no source is sorted whole."""
    spark = docs.sparkSession
    sizes = {r["s"]: r["n"] for r in docs.groupBy(F.col(source_col).cast("string").alias("s")).agg(F.count("*").alias("n")).collect()}
    shares = cycle_shares(sizes, weights, cycle, temperature) if sizes else {None: cycle}
    names = sorted(shares, key=lambda s: (s is not None, s or ""))
    sources = spark.createDataFrame([(i, s, shares[s]) for i, s in enumerate(names)], "source_no bigint, source string, share bigint")
    blocks_of = {i: -(-sizes.get(s, 0) // block_docs) for i, s in enumerate(names)}
    groups = -(-sum(sizes.values()) // rank_rows) or 1

    hashed = F.xxhash64(F.col(id_col).cast("string"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), hashed.alias("hash"))
    # Repeated ids would meet in one group; the row's own content spreads them.
    rows = rows.withColumn("group", F.pmod(F.xxhash64("hash", "row"), F.lit(groups)))
    before = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "group").agg(F.count("*").alias("n"))
                   .select("source", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    rank = F.row_number().over(Window.partitionBy("source", "group").orderBy("hash")) - 1
    ranked = rows.withColumn("rank", rank).alias("r").join(
        offsets.alias("o"), F.col("r.source").eqNullSafe(F.col("o.source")) & (F.col("r.group") == F.col("o.group")))
    place = ranked.select("r.row", "r.source", (F.col("offset") + F.col("rank")).alias("rank"))
    blocks = place.select("row", "source", F.expr(f"rank div {block_docs}").alias("block"),
                          F.pmod("rank", F.lit(block_docs)).alias("place"))
    turns = pfair_cycle(sources, cycle, blocks_of)
    return (blocks.alias("b").join(turns.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")) & (F.col("b.block") == F.col("t.turn")))
                  .select("b.row", "b.source", "b.block", "t.slot", F.expr(f"(b.block * {cycle}) div t.share").alias("release"),
                          F.expr(f"((b.block + 1) * {cycle} + t.share - 1) div t.share").alias("due"), "b.place"))
