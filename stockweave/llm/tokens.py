"""Token-id output: documents to files of range-coded ids, and back.

Documents are sorted by range partitions, encoded, and packed into segments of
whole documents. A segment is one row of a Parquet table: its documents with
their lengths, how often each id occurs, and the coded blocks (see ``coder``).
A document longer than a segment has one of its own. Where a segment's ids start
within all ids follows from the sizes of those before it.

Words are encoded once and remembered: white space ends a token in the
vocabularies this is meant for, so a text's ids are those of its words.

Defined cases: null counts as empty; an empty text is just the end id; repeated
rows are repeated; rows with equal order columns follow each other by a hash of
their text; an empty table gives an empty one; other columns are not kept.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import compress, repeat
from operator import is_
from string import punctuation
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockweave.llm.coder import decode_ids, encode_ids
from stockweave.session import shared_folder

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_ID = 1
SEGMENT_IDS = 4_000_000
WORDS_KEPT = 1_000_000
GROUP_CHARS = 2_000_000
# Byte-level vocabularies write a byte as the Latin-1 character of its number,
# but number those that cannot be printed from 256 on.
BYTE_LETTERS = {**{byte: 289 + byte - 0x7F for byte in range(0x7F, 0xA1)}, 0xAD: 323}
_BLOCKS = pa.list_(pa.struct([("ids", pa.int32()), ("checksum", pa.int64()), ("code", pa.binary())]))
_SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("counts", pa.binary()), ("blocks", _BLOCKS)])
_SEGMENT_SQL = ("part int, segment int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
                "counts binary, blocks array<struct<ids:int,checksum:bigint,code:binary>>")


def _ends_in_letter(word: str) -> bool:
    """Whether the last letter stays one in lower case: that of "İ" gets a mark
    of its own, which would go with a full stop."""
    last = word[-1]
    return last.isalpha() and (last.isascii() or unicodedata.normalize("NFC", last.lower())[-1].isalpha())


def _spell(word: str) -> str | None:
    """A word of letters as the vocabulary spells it: in lower case, with a
    character for each UTF-8 byte. Other words, and those with a capital sigma,
    whose lower case depends on its place, are left to the tokenizer."""
    if not word.isalpha():
        return None
    if word.isascii():
        return word.lower()
    word = unicodedata.normalize("NFC", word)
    lower = word.lower()
    return lower.encode().decode("latin-1").translate(BYTE_LETTERS) if lower.isalpha() and "\u03a3" not in word else None


class WordEncoder:
    """Ids of a text under a vocabulary in which no token spans white space."""

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence
        from tokenizers.pre_tokenizers import WhitespaceSplit
        self.tokenizer, self.words = Tokenizer.from_file(path), {"": b""}
        self.letters = Tokenizer.from_file(path)  # for words of letters, normalised before
        self.letters.normalizer, self.letters.pre_tokenizer = Sequence([]), WhitespaceSplit()
        self.closes = np.array([self.tokenizer.id_to_token(i).endswith("</w>") for i in range(self.tokenizer.get_vocab_size())])

    @classmethod
    def load(cls, path: str) -> WordEncoder:
        """One for each worker process and vocabulary, with the words it knows."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    @staticmethod
    def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Encode words that are not known yet. Closing ASCII punctuation after
        a letter has tokens of its own, so it is encoded apart from the word.
        Words of letters are encoded together, and told apart by the tokens that
        close a word."""
        closed, stems, marks = [], [], []
        for word in new:
            if not word[-1].isalnum() and "<|" not in word:
                stem = word.rstrip(punctuation)
                if stem and len(stem) < len(word) and _ends_in_letter(stem):
                    closed.append(word)
                    stems.append(stem)
                    marks.append(word[len(stem):])
        plain = new.difference(closed).union(stems, marks) - self.words.keys()
        words, spelt, others = [], [], []
        for word in plain:
            letters = _spell(word)
            (words if letters else others).append(word)
            if letters:
                spelt.append(letters)
        groups = range(0, len(words), 100)
        for i, ids in zip(groups, self._encode(self.letters, [" ".join(spelt[i:i + 100]) for i in groups])):
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            flat = ids.tobytes()
            self.words.update((w, flat[a:b]) for w, a, b in zip(words[i:i + 100], [0, *ends], ends))
        self.words.update((w, ids.tobytes()) for w, ids in zip(others, self._encode(self.tokenizer, others)))
        self.words.update((w, self.words[stem] + self.words[mark]) for w, stem, mark in zip(closed, stems, marks))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. ASCII texts are looked up in lower case, which
        the vocabulary's normalisation gives them anyway."""
        split = []
        for text in texts:
            text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
            # What looks like a special token has a case.
            split.append((text.lower() if text.isascii() and "<|" not in text else text).split(" "))
        found = [list(map(self.words.get, words)) for words in split]
        new: set[str] = set()
        for words, ids in zip(split, found):
            new.update(compress(words, map(is_, ids, repeat(None))))
        if len(self.words) + len(new) > WORDS_KEPT:
            self.words = {"": b""}
        if new:
            self._learn(new)
        known = self.words
        return [np.frombuffer(b"".join([known[w] if i is None else i for w, i in zip(words, ids)]), "<u4")
                for words, ids in zip(split, found)]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Documents in groups of about ``GROUP_CHARS``, to look up words once."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
            docs.append(doc)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= GROUP_CHARS:
                yield docs, texts
                docs, texts, size = [], [], 0
    yield docs, texts


def segments(vocabulary: str, end_id: int, segment_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = WordEncoder.load(vocabulary), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        held: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            counts, coded = encode_ids(ids)
            blocks = [{"ids": n, "checksum": c, "code": code} for n, c, code in coded]
            return pa.RecordBatch.from_pylist([{"part": part, "segment": number, "n_ids": len(ids), "doc_ids": docs,
                                                "lengths": [len(x) for x in held], "counts": counts, "blocks": blocks}], _SEGMENT)

        size = 0
        for names, texts in _groups(batches):
            for doc, ids in zip(names, encoder.ids(texts)):
                own = np.append(ids, np.uint32(end_id))
                if held and size + len(own) > segment_ids:
                    yield segment()
                    docs, held, size, number = [], [], 0, number + 1
                docs.append(doc)
                held.append(own)
                size += len(own)
        if held:
            yield segment()
    return pack


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text", order: list[str] | None = None, segment_ids: int = SEGMENT_IDS) -> None:
    """Write the ids of all documents, in the order of ``order`` (default: the
    id), to a new folder ``path``. ``vocabulary`` is a tokenizer file that every
    executor can open."""
    keys = [F.col(c).alias(f"order_{i}") for i, c in enumerate(order or [id_col])]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *keys, F.xxhash64(text_col).alias("tie"))
    by = [f"order_{i}" for i in range(len(keys))] + ["tie"]
    (rows.repartitionByRange(*by).sortWithinPartitions(*by).select("id", "text")
         .mapInArrow(segments(vocabulary, end_id, segment_ids), _SEGMENT_SQL).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_ids(row["counts"], [(b["ids"], b["checksum"], b["code"]) for b in row["blocks"]]).astype("<u4")
            lengths = np.array(row["lengths"])
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[e - n:e].tobytes()) for n, e in zip(lengths, ends)]
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                                   pa.array(sums, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_ids(row["counts"], [(b["ids"], b["checksum"], b["code"]) for b in row["blocks"]])
            ends = np.cumsum(row["lengths"])
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["lengths"]),
                                   pa.array(np.split(ids, ends[:-1]), pa.list_(pa.int64()))], names=["id", "start", "ids"])


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Segments with the number of ids before them. Only one row for each part
    meets in a single task."""
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.join(parts, "part").select("part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start")))
    return stored.join(starts, ["part", "segment"])


def read_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode the files in ``path``: each document's first position among all
    ids, number of ids and their CRC-32 as 32-bit numbers."""
    found = _with_starts(spark, path).mapInArrow(_documents, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.withColumnRenamed("id", id_col)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Decode the files in ``path`` to one row of ids per document."""
    return _with_starts(spark, path).mapInArrow(_tokens, "id bigint, start bigint, ids array<bigint>").withColumnRenamed("id", id_col)


def new_token_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
