"""Exact deduplication by recursive Grace hashing over complete contents.

Records are partitioned by a hash of their content; Spark's shuffle files are
the spill files. Each bucket streams through an open-addressing hash table (a
Python ``dict``) whose keys are the complete contents, so equal hashes never
pass for equal texts. A bucket's table stops growing at ``table_bytes``:
contents that no longer fit go, as records, to the next level, which partitions
them again by other hash digits, until nothing is left over. Each level has as
many buckets as the bytes that reach it need, with tables half full on average,
so few levels do for a corpus of any size.

Copies are combined in a first small table before the shuffle, so a content
that fills a third of the corpus arrives as a few records. What comes back is
one row per distinct content, which documents join by SHA-256.

Defined cases: null counts as empty; letters A-Z match a-z; the largest id
stays, null ids being smallest; of repeated rows with that id exactly one
stays; other columns are not needed and not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.session import shared_folder

TABLE_BYTES = 96 << 20
_RECORD = pa.schema([("digest", pa.binary()), ("content", pa.binary()), ("keep", pa.int64()), ("size", pa.int64())])
_RECORD_SQL = "digest binary, content binary, keep bigint, size bigint"
_ENTRY_BYTES = 200  # what a table entry takes besides its content


def _records(groups: dict[bytes, list], with_content: bool) -> pa.RecordBatch:
    digests = [hashlib.sha256(c).digest() for c in groups]
    return pa.record_batch([digests, list(groups) if with_content else [None] * len(groups),
                            [g[0] for g in groups.values()], [g[1] for g in groups.values()]], schema=_RECORD)


def _add(groups: dict[bytes, list], content: bytes, keep: int | None, size: int) -> None:
    entry = groups.setdefault(content, [keep, 0])
    entry[1] += size
    if keep is not None and (entry[0] is None or keep > entry[0]):
        entry[0] = keep


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, content) to one record per content of each batch."""
    for batch in batches:
        groups: dict[bytes, list] = {}
        for keep, content in zip(batch["id"].to_pylist(), batch["content"].to_pylist()):
            _add(groups, (content or b"").lower(), keep, 1)
        if groups:
            yield _records(groups, True)


def bucket_table(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list] = {}
        free = table_bytes
        for batch in batches:
            left_over: dict[bytes, list] = {}
            for content, keep, size in zip(*(batch[c].to_pylist() for c in ("content", "keep", "size"))):
                if content not in table:
                    if free < len(content) and table:
                        _add(left_over, content, keep, size)
                        continue
                    free -= len(content) + _ENTRY_BYTES
                _add(table, content, keep, size)
            if left_over:
                yield _records(left_over, True)
        entries = list(table.items())
        for i in range(0, len(entries), 10_000):
            yield _records(dict(entries[i:i + 10_000]), False)
    return fill


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct content: digest, keep (largest id) and size."""
    spark = docs.sparkSession
    shared_folder(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("content"))
    load = F.sum(F.coalesce(F.octet_length("content"), F.lit(0)) + _ENTRY_BYTES)
    records, level, done, size = rows.mapInArrow(combine, _RECORD_SQL), 0, None, rows.agg(load).first()[0] or 0
    while True:
        buckets = max(spark.sparkContext.defaultParallelism, -(-2 * size // table_bytes))
        digits = F.xxhash64(F.lit(level), "digest")
        filled = records.repartition(buckets, digits).mapInArrow(bucket_table(table_bytes), _RECORD_SQL).checkpoint()
        groups = filled.filter("content IS NULL").drop("content")
        done = groups if done is None else done.unionAll(groups)
        records, level = filled.filter("content IS NOT NULL"), level + 1
        size = records.agg(load).first()[0]
        if not size:
            return done


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256((c or b"").lower()).digest() for c in batch["content"].to_pylist()]
        yield pa.record_batch([batch["id"], pa.array(digests, pa.binary())], names=["id", "digest"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and text_sha256."""
    groups = content_groups(docs, id_col, text_col, table_bytes)
    members = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("content"))
                   .mapInArrow(_digests, "id bigint, digest binary")
                   .groupBy("id", "digest").agg(F.count("*").alias("rows")))
    return (members.join(groups, "digest")
                   .select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"))
                   .select(F.col("id").alias(id_col), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
                           (F.col("id").eqNullSafe(F.col("keep")) & (F.col("copy") == 1)).alias("kept"),
                           F.lower(F.hex("digest")).alias("text_sha256")))
