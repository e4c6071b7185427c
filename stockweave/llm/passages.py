"""Repeated passages by a depth-limited radix sort of suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts earlier
in the corpus. That needs the order of suffixes through ``length`` bytes only,
found by most-significant-digit passes:

1. The first digit is the smallest hash of ``GRAM`` bytes within each window.
   Equal windows have it at equal places, so neighbouring windows with the same
   one are a *run* that is handled as a whole: about one in 35 windows. Runs
   with equal bytes repeat all their windows at once.
2. Runs that share the digit but not all their bytes stay in a bucket, all
   others are done. The last digit of these few is the whole window: each
   bucket's windows are compared in order, byte by byte.

Every scan combines equal runs before the shuffle, and buckets with very many
different runs are dealt out by whole windows, so a passage that a third of all
documents share does not meet in one task.

Defined cases: null counts as empty; matches never cross documents; rows with
the same id are one document in the order, so repeated rows leave each other
alone; null ids come first; other columns are not kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockweave.session import shared_folder

GRAM = 32
PIECE = 1 << 22  # bytes of a text that are scanned at once
SPREAD = 64  # different runs of a bucket in a batch from which on they are dealt out
HOT = 20_000  # runs of a bucket from which on its windows are dealt out
_NO_ID = -2**63
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX, _END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_RUN = ["route", "digit", "content", "id", "place", "width", "shared"]
_SPANS = "id bigint, place bigint, until bigint"
_PIECES = "route bigint, digit bigint, id bigint, place bigint, piece binary"


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` (a power of two) consecutive bytes, by doubling."""
    hashes, span = _BYTES[data], 1
    while span < size:
        right = hashes[span:]
        hashes, span = hashes[:-span] * _MIX + (right ^ right >> np.uint64(29)), span * 2
    hashes = hashes * _END
    return hashes ^ hashes >> np.uint64(32)


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[:len(values) - (size - span)], values[size - span:]) if size > span else values


def text_runs(text: bytes, length: int) -> np.ndarray:
    """Runs of the windows of a text: digit, content hash, start, width (number
    of windows) and whether its digit occurs twice within one window or in two
    neighbouring ones, so that a run may repeat its own windows."""
    found, size = [], length - GRAM + 1
    for at in range(0, len(text) - length + 1, PIECE):
        piece = text[at:at + PIECE + length - 1]
        grams = gram_hashes(np.frombuffer(piece, np.uint8), GRAM)
        least = sliding(grams, size, np.minimum)
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[starts[1:], len(least)]
        edge = np.zeros(size - 1, np.uint64)
        picked = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), size, np.maximum) == grams)
        twice = grams[picked[1:][(np.diff(picked) <= size) & (grams[picked[1:]] == grams[picked[:-1]])]]
        content = [xxhash.xxh64_intdigest(piece[a:b + length - 1]) for a, b in zip(starts.tolist(), ends.tolist())]
        found.append(np.array([least[starts].view(np.int64), np.array(content, np.uint64).view(np.int64), starts + at, ends - starts,
                               np.isin(least[starts], twice)], np.int64))
    return np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)


def _first_of_groups(changes: np.ndarray) -> np.ndarray:
    """For rows whose group changes where ``changes``: each row's first row."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, content) to runs. Of equal runs in a batch only the first is still
    open; the others are known to repeat it and have width below zero."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch["id"].to_pylist(), batch["content"].to_pylist()):
                own = text_runs(text or b"", length)
                if own.shape[1]:
                    low = xxhash.xxh64_intdigest(text, 42) & 0xFFFFFFFF
                    parts.append(np.vstack([own[:2], np.full(own.shape[1], _NO_ID if doc is None else doc), own[2] << 32 | low, own[3:]]))
            if not parts:
                continue
            digit, content, ids, place, width, shared = np.concatenate(parts, axis=1)
            order = np.lexsort((place, ids, content, digit))
            digit, content, ids, place, width, shared = (x[order] for x in (digit, content, ids, place, width, shared))
            bucket = np.r_[True, digit[1:] != digit[:-1]]
            fresh = bucket | np.r_[True, content[1:] != content[:-1]]
            first = _first_of_groups(fresh)
            repeats = (ids != ids[first]) | (place >> 32 != place[first] >> 32)
            number = np.cumsum(fresh)
            nth = number - number[_first_of_groups(bucket)]
            spread = (nth >= SPREAD) & ~repeats
            shared = shared | spread | np.isin(digit, digit[spread])
            route = np.where(spread | repeats, content ^ ids * 31 * repeats, digit)
            yield pa.record_batch([pa.array(x) for x in (route, digit, content, ids, place, np.where(repeats, -width, width), shared)], names=_RUN)
    return scan


def settled(found: DataFrame) -> DataFrame:
    """Runs that matter: ``repeats`` an earlier one whole, or shares its bucket
    with runs of other content."""
    bucket, same = Window.partitionBy("route", "digit"), Window.partitionBy("route", "digit", "content").orderBy("id", "place")
    at = F.struct("id", F.shiftright("place", 32).alias("start"))
    return (found.select("*", (F.min("content").over(bucket) != F.max("content").over(bucket)).alias("several"),
                         F.max("shared").over(bucket).alias("marked"), F.first(at).over(same).alias("first"), at.alias("at"))
                 .withColumn("repeats", (F.col("width") < 0) | (F.col("first") != F.col("at")))
                 .filter("repeats OR several OR marked > 0")
                 .select("digit", "id", "place", F.abs("width").alias("width"), "repeats"))


def _pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts with their open runs to one row for each run, or for each window
    where the bucket is hot. Of a hot window only the first in a batch is still
    open; the others come without a piece."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, windows = [], []
            for doc, low, text, own in zip(*(batch[c].to_pylist() for c in ("id", "low", "content", "runs"))):
                for run in own:
                    if run["hot"]:
                        windows += [(text[i:i + length], doc, i << 32 | low) for i in range(run["start"], run["start"] + run["width"])]
                    else:
                        piece = text[run["start"]:run["start"] + run["width"] - 1 + length]
                        rows.append((run["digit"], run["digit"], doc, run["start"] << 32 | low, piece))
            first: dict[bytes, tuple[int, int]] = {}
            for window, doc, place in sorted(windows):
                known = first.setdefault(window, (doc, place >> 32)) != (doc, place >> 32)
                route = xxhash.xxh64_intdigest(window) - 2**63
                rows.append((route ^ doc * 31 if known else route, route, doc, place, None if known else window))
            for i in range(0, len(rows), 50_000):
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows[i:i + 50_000]), kinds)], names=["route", "digit", "id", "place", "piece"])
    return cut


def _compared(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces sorted by bucket and place to the spans of the windows that an
    earlier piece, or an earlier place of the same one, has as well."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen = None, {}
        for batch in batches:
            spans: list[list[int]] = []
            for digit, doc, place, piece in zip(*(batch[c].to_pylist() for c in ("digit", "id", "place", "piece"))):
                if piece is None:
                    spans.append([doc, place, (place >> 32) + length])
                    continue
                if digit != bucket:
                    bucket, seen = digit, {}
                start, last = place >> 32, -2
                for i in range(len(piece) - length + 1):
                    if seen.setdefault(piece[i:i + length], (doc, start + i)) != (doc, start + i):
                        if last == i - 1:
                            spans[-1][2] += 1
                        else:
                            spans.append([doc, place + (i << 32), start + i + length])
                        last = i
            yield pa.record_batch([pa.array(x, pa.int64()) for x in (zip(*spans) if spans else ([], [], []))], names=["id", "place", "until"])
    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch["content"].to_pylist(), batch["spans"].to_pylist()):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["until"]) for s in spans or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *[x for span in merged for x in span], len(text)]
            kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            removed.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([batch["doc"], pa.array([len(t) for t in batch["content"].to_pylist()], pa.int64()), pa.array(removed, kind),
                               pa.array(kept, pa.binary())], names=["doc", "n_bytes", "removed", "kept"])


def drop_repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", hot: int = HOT) -> DataFrame:
    """One row per document: id, n_bytes, the byte ranges ``removed`` (start,
    end exclusive, in order) and the bytes ``kept``."""
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    shared_folder(docs.sparkSession)
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), content.alias("content"))
    found = settled(rows.mapInArrow(runs(length), ", ".join(f"{c} bigint" for c in _RUN))).checkpoint()

    low = F.col("place").bitwiseAND(0xFFFFFFFF).alias("low")
    start = F.shiftright("place", 32).alias("start")
    open_runs = found.filter("NOT repeats")
    crowds = open_runs.groupBy("digit").agg(F.count("*").alias("n")).filter(F.col("n") >= hot).select("digit", F.lit(True).alias("hot"))
    listed = (open_runs.join(crowds, "digit", "left")
                       .groupBy("id", low).agg(F.collect_list(F.struct("digit", start, "width", F.coalesce("hot", F.lit(False)).alias("hot"))).alias("runs")))
    # Both joins below read the texts in this one partitioning.
    texts = (rows.select(F.col("id").alias("doc"), F.coalesce("id", F.lit(_NO_ID)).alias("id"), F.xxhash64("content").bitwiseAND(0xFFFFFFFF).alias("low"), "content")
                 .repartition("id", "low"))
    pieces = texts.join(listed, ["id", "low"]).select("id", "low", "content", "runs").mapInArrow(_pieces(length), _PIECES)
    equal = pieces.repartition("route").sortWithinPartitions("route", "digit", "id", "place").drop("route").mapInArrow(_compared(length), _SPANS)
    whole = found.filter("repeats").select("id", "place", (F.shiftright("place", 32) + F.col("width") - 1 + length).alias("until"))
    spans = whole.unionAll(equal).groupBy("id", low).agg(F.collect_list(F.struct(start, "until")).alias("spans"))
    cut = texts.join(spans, ["id", "low"], "left").select("doc", "content", "spans")
    return (cut.mapInArrow(_cut, "doc bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")
               .withColumnRenamed("doc", id_col))
