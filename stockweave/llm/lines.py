"""Line deduplication by probing a sharded minimal perfect hash.

A line's key is the line without white space at its ends, A-Z lower-cased. Keys
of at least ``min_chars`` that at least ``min_docs`` documents hold keep their
lines only in the document with the largest id.

Keys are counted by 128-bit hash. Those held often enough are split into shards
by hash; each shard becomes a minimal perfect hash (levels of bits, see
``LineIndex``) over compact arrays of fingerprints, counts and largest ids.
Documents send the hashes of their lines, not the lines, to the shards, where
they are looked up in whole batches. A shard that is asked for more than
``PROBES`` lines is copied, and the documents spread over its copies.

Defined cases: null and empty texts are one empty line; every row counts as a
document of its own, also when ids repeat; with equal largest ids all of those
rows keep the line; null ids are smallest; other columns are not kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockweave.session import shared_folder

SHARD_KEYS = 500_000
PROBES = 2_000_000
LEVELS = 40
SPACE = b" \t\n\x0b\f\r"
_NO_ID = -2**63


def line_hashes(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    """Number and 128-bit key hash of every line whose key is long enough."""
    found = []
    for i, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(SPACE).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
                found.append((i, xxhash.xxh3_128_digest(key)))
    return found


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def counted(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, content) to (high, low, n, top), combined within each batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, list[int]] = {}
            for doc, text in zip(batch["id"].to_pylist(), batch["content"].to_pylist()):
                doc = _NO_ID if doc is None else doc
                for digest in {d for _, d in line_hashes(text or b"", min_chars)}:
                    entry = seen.setdefault(digest, [0, doc])
                    entry[0] += 1
                    entry[1] = max(entry[1], doc)
            both, values = _halves(list(seen)), np.array(list(seen.values()), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(x) for x in (both[:, 0], both[:, 1], values[:, 0], values[:, 1])], names=["high", "low", "n", "top"])
    return count


class LineIndex:
    """Minimal perfect hash of distinct pairs of a 64-bit key and a print.

    On each level, keys that are alone at their hashed bit take it; the others
    go on to the next level. A key's place is the number of bits set before its
    own. ``prints`` tell keys of the index from all others. Pairs with the same
    key are never alone; what is left after ``LEVELS`` (``rest``) takes the last
    places and is looked up by key and print."""

    def __init__(self, levels: list[np.ndarray], rest: np.ndarray, prints: np.ndarray, counts: np.ndarray, tops: np.ndarray):
        self.levels, self.rest, self.prints, self.counts, self.tops = levels, rest, prints, counts, tops
        first = len(prints) - len(rest)
        self.last = {pair: place for place, pair in enumerate(zip(rest.tolist(), prints[first:].tolist()), first)}
        sums = np.cumsum([0, *[int(x.sum()) for x in levels]])
        self.ranks = [np.cumsum(x, dtype=np.int64) - 1 + s for x, s in zip(levels, sums)]

    @staticmethod
    def bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)) % np.uint64(size)

    @classmethod
    def build(cls, keys: np.ndarray, prints: np.ndarray, counts: np.ndarray, tops: np.ndarray) -> LineIndex:
        levels, left = [], np.arange(len(keys))
        while len(left) and len(levels) < LEVELS:
            at = cls.bit(keys[left], len(levels), 2 * len(left))
            alone = np.bincount(at.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[at]]
        place = cls(levels, keys[:0], prints, counts, tops).places(keys)
        place[left] = np.arange(len(keys) - len(left), len(keys))
        order = np.argsort(place)
        return cls(levels, keys[left], prints[order], counts[order], tops[order])

    def places(self, keys: np.ndarray) -> np.ndarray:
        place = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = self.bit(keys[open_keys], level, len(bits))
            hit = bits[at]
            place[open_keys[hit]] = ranks[at[hit]]
            open_keys = open_keys[~hit]
        return place

    def find(self, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which keys are in the index, with their counts and largest ids."""
        place = self.places(keys)
        for i in np.flatnonzero(np.isin(keys, self.rest)) if self.last else ():
            place[i] = self.last.get((int(keys[i]), int(prints[i])), -1)
        known = (place >= 0) & (self.prints[place] == prints) if len(self.prints) else np.zeros(len(keys), bool)
        return known, self.counts[place[known]], self.tops[place[known]]

    def pack(self) -> list:
        return [[len(x) for x in self.levels], b"".join(np.packbits(x).tobytes() for x in self.levels),
                self.rest.tobytes(), self.prints.tobytes(), self.counts.tobytes(), self.tops.tobytes()]

    @classmethod
    def unpack(cls, sizes: list[int], bits: bytes, rest: bytes, prints: bytes, counts: bytes, tops: bytes) -> LineIndex:
        levels, at = [], 0
        for size in sizes:
            levels.append(np.unpackbits(np.frombuffer(bits, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels, np.frombuffer(rest, np.int64), np.frombuffer(prints, np.int64), np.frombuffer(counts, np.int32), np.frombuffer(tops, np.int64))


def _index_rows(group: pd.DataFrame) -> pd.DataFrame:
    index = LineIndex.build(*(group[c].to_numpy() for c in ("high", "low")), group["n"].clip(upper=2**31 - 1).to_numpy(np.int32), group["top"].to_numpy())
    return pd.DataFrame([[int(group["shard"].iloc[0]), *index.pack()]], columns=["shard", "sizes", "bits", "rest", "prints", "counts", "tops"])


def probing(min_chars: int, copies: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, content) to one row for each line to look up, with the copy of its
    shard that is to answer."""
    first, spread = np.cumsum([0, *copies[:-1]]), np.array(copies)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, prints, lines, digests = [], [], [], []
            for doc, text in zip(batch["id"].to_pylist(), batch["content"].to_pylist()):
                if found := line_hashes(text or b"", min_chars):
                    docs += [_NO_ID if doc is None else doc] * len(found)
                    prints += [xxhash.xxh64_intdigest(text, 42)] * len(found)
                    lines += [i for i, _ in found]
                    digests += [d for _, d in found]
            both, print_ = _halves(digests), np.array(prints, np.uint64)
            shard = both[:, 0] % len(copies)
            part = first[shard] + (print_ % spread[shard].astype(np.uint64)).astype(np.int64)
            yield pa.record_batch([pa.array(part.astype(np.int32)), pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(np.array(docs, np.int64)),
                                   pa.array(print_.view(np.int64)), pa.array(np.array(lines, np.int32))],
                                  names=["part", "high", "low", "id", "print", "line"])
    return probe


def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by part, each part's index before its lines, to the lines
    that have to go."""
    index, index_part = None, None
    for batch in batches:
        parts = batch["part"].to_numpy()
        for start, end in zip(cuts := np.flatnonzero(np.diff(parts, prepend=-1)), [*cuts[1:], len(parts)]):
            rows = batch.slice(start, end - start)
            if rows["sizes"][0].is_valid:
                index = LineIndex.unpack(*(rows[c][0].as_py() for c in ("sizes", "bits", "rest", "prints", "counts", "tops")))
                index_part, rows = parts[start], rows.slice(1)
            if index_part == parts[start] and len(rows):
                known, _, tops = index.find(rows["high"].to_numpy(), rows["low"].to_numpy())
                known = np.flatnonzero(known)[tops != rows["id"].to_numpy()[known]]
                yield pa.record_batch([rows[c].take(pa.array(known)) for c in ("id", "print", "line")], names=["id", "print", "line"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text: str, lines: np.ndarray | None) -> str:
        if lines is None:
            return text
        gone = set(lines)
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])
    return pd.Series([rest(t, d) for t, d in zip(texts, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text", shard_keys: int = SHARD_KEYS, probes: int = PROBES) -> DataFrame:
    """One row per document: id, text without the lines that repeat elsewhere,
    n_lines (before) and n_dropped."""
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("content"))
    seen = Observation()
    repeated = (rows.mapInArrow(counted(min_chars), "high bigint, low bigint, n bigint, top bigint")
                    .groupBy("high", "low").agg(F.sum("n").alias("n"), F.max("top").alias("top"))
                    .observe(seen, F.sum("n").alias("lines")).filter(F.col("n") >= min_docs).checkpoint())
    shards = -(-repeated.count() // shard_keys) or 1
    keys = repeated.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
    loads = {r["shard"]: r["n"] for r in keys.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    others = (seen.get["lines"] or 0) // shards  # lines that are not repeated ask as well
    copies = [-(-(loads.get(s, 0) + others + 1) // probes) for s in range(shards)]
    first = F.element_at(F.lit([int(x) for x in np.cumsum([0, *copies[:-1]])]), F.col("shard") + 1)
    index = (keys.groupBy("shard").applyInPandas(_index_rows, "shard int, sizes array<int>, bits binary, rest binary, prints binary, counts binary, tops binary")
                 .select("*", F.explode(F.sequence(first, first + F.element_at(F.lit(copies), F.col("shard") + 1) - 1)).alias("part")).drop("shard"))
    asked = rows.mapInArrow(probing(min_chars, copies), "part int, high bigint, low bigint, id bigint, print bigint, line int")
    dropped = (index.unionByName(asked, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("sizes").isNull())
                    .mapInArrow(answers, "id bigint, print bigint, line int")
                    .groupBy("id", "print").agg(F.collect_set("line").alias("lines")))
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    same = (F.coalesce(F.col("doc").cast("long"), F.lit(_NO_ID)) == F.col("id")) & (F.xxhash64("text") == F.col("print"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return (texts.join(dropped, same, "left")
                 .select(F.col("doc").alias(id_col), _without("text", "lines").alias(text_col), n_lines.cast("long").alias("n_lines"),
                         F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped")))
