"""Packing documents into training sequences of several context sizes.

A document's ids fill whole windows of the largest size; what is left of it goes
to the smallest context size (tier) that holds it. Tiers are packed from the
longest down: a left-over opens a window of its tier, the gap behind it takes
the longest shorter pieces that fit, and one last piece is cut to close it.
So windows are full; only the last one of a pool is cut at powers of two instead.
Windows of a size are then dealt to steps of equal token counts so that the
steps also cost about the same attention, which grows with the squared lengths
of the pieces in a window.

Every task packs the documents of its partition in pools of bounded size, so
nothing is shuffled and a lost task is simply run again.

Defined cases: null counts as empty; an empty text is just the end id; repeated
rows are packed each; a document longer than a pool has one to itself; an empty
table gives an empty one; other columns are not read.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 1
TIERS = (256, 512, 1024, 2048)
STEP_IDS = 65_536
POOL_IDS = 8_000_000
PARTS_KEPT = 1_000_000
_TEXTS, _ROWS = 1000, 10_000  # encoded and written at a time
_PACKED = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step", pa.int64())])
_PACKED_SQL = ("id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
               "offset bigint, context int, step bigint")


class ByteEncoder:
    """Ids of a text under a byte-level vocabulary, whose tokens hold a space at
    their start only. Texts are cut before spaces, and parts seen before are
    looked up instead of encoded. Parts are kept without their space; the first
    part of a text, which has none, is kept with one."""

    _loaded: dict[str, ByteEncoder] = {}
    # A space within white space may belong to the token before it.
    _uncut = re.compile(r" (?<=\s\s)(?!\S)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([self.tokenizer.decode([i]).startswith(" ") for i in range(size)])

    @classmethod
    def load(cls, path: str) -> ByteEncoder:
        """One for each worker process and vocabulary, with the parts it knows."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Encode new parts. Words go together, as each starts with a space."""
        words = [part for part in new if part and part == part.strip()]
        others = [part for part in new if not part or part != part.strip()]
        if words:
            ids = np.concatenate(self.encode([" " + " ".join(words[i:i + 100]) for i in range(0, len(words), 100)]))
            starts, flat = (4 * np.flatnonzero(self.opens[ids])).tolist(), ids.tobytes()
            self.known.update((word, flat[a:b]) for word, a, b in zip(words, starts, [*starts[1:], len(flat)], strict=True))
        texts = [part[1:] if part.startswith(" ") else " " + part for part in others]
        self.known.update((part, ids.tobytes()) for part, ids in zip(others, self.encode(texts)))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers. Texts that may
        hold special tokens are encoded whole."""
        cut = [[] if "<|" in text or self._uncut.search(text) else (" " + text).split(" ")[1:] for text in texts]
        for parts in cut:
            parts[:1] = [" " + part for part in parts[:1]]
        new = set().union(*cut) - self.known.keys()
        if len(self.known) + len(new) > PARTS_KEPT:
            self.known, new = {}, set().union(*cut)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, parts)) if parts else self.encode([text])[0].tobytes() for parts, text in zip(cut, texts)]


@dataclass
class Piece:
    doc: int
    start: int
    length: int


def pack_tiers(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> dict[int, list[list[Piece]]]:
    """Windows of each size for documents of these lengths."""
    largest, windows = tiers[-1], {size: [] for size in tiers}
    rest: list[tuple[int, int, int]] = []  # (length, document, start), shortest first
    for doc, length in enumerate(lengths):
        full = length // largest * largest
        windows[largest] += [[Piece(doc, start, largest)] for start in range(0, full, largest)]
        if length > full:
            rest.append((length - full, doc, full))
    rest.sort()
    for below, size in reversed(list(zip((0, *tiers), tiers))):
        while rest and rest[-1][0] > below:
            window, gap = [], size
            while gap and rest:
                fits = bisect_right(rest, gap, key=lambda piece: piece[0])
                length, doc, start = rest.pop(max(fits - 1, 0))
                if length > gap:  # the shortest piece is too long: cut it
                    insort(rest, (length - gap, doc, start + gap))
                    length = gap
                window.append(Piece(doc, start, length))
                gap -= length
            if not gap:
                windows[size].append(window)
            else:
                windows.setdefault(0, []).extend(_powers_of_two(window))
    return windows


def _powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """A window that could not be filled as windows without a gap."""
    total, parts = sum(piece.length for piece in window), []
    while window:
        room, part = 1 << total.bit_length() - 1, []
        total -= room
        while room:
            piece = window.pop(0)
            if piece.length > room:
                window.insert(0, Piece(piece.doc, piece.start + room, piece.length - room))
                piece = Piece(piece.doc, piece.start, room)
            part.append(piece)
            room -= piece.length
        parts.append(part)
    return parts


def deal_steps(windows: list[list[Piece]], per_step: int) -> list[list[list[Piece]]]:
    """Windows of one size dealt to steps whose attention costs are close: the
    dearest go round first, every other round backwards."""
    order = sorted(windows, key=lambda window: -sum(piece.length ** 2 for piece in window))
    count = -(-len(order) // per_step)
    steps: list[list[list[Piece]]] = [[] for _ in range(count)]
    for i, window in enumerate(order):
        turn, place = divmod(i, count)
        steps[place if turn % 2 == 0 else count - 1 - place].append(window)
    return steps


def packed(vocabulary: str, end_id: int, tiers: tuple[int, ...], step_ids: int,
           pool_ids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.uint32(end_id).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, numbers = ByteEncoder.load(vocabulary), TaskContext.get().partitionId() << 40
        sequence = step = numbers
        for docs, ids in _pools(encoder, end, pool_ids, batches):
            rows = []
            for size, windows in pack_tiers([len(x) // 4 for x in ids], tiers).items():
                for dealt in deal_steps(windows, max(1, step_ids // (size or tiers[0]))):
                    for window in dealt:
                        offset, context = 0, size or sum(piece.length for piece in window)
                        for piece in window:
                            own = ids[piece.doc]
                            rows.append((docs[piece.doc], piece.start, piece.length, own[4 * piece.start:4 * (piece.start + piece.length)],
                                         len(own) // 4, sequence, offset, context, step))
                            offset += piece.length
                        sequence += 1
                        if len(rows) >= _ROWS:
                            yield pa.record_batch(list(zip(*rows)), schema=_PACKED)
                            rows = []
                    step += 1
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_PACKED)
    return pack


def _pools(encoder: ByteEncoder, end: bytes, pool_ids: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Documents with their ids, about ``pool_ids`` at a time."""
    docs: list[int | None] = []
    ids: list[bytes] = []
    size = 0
    for batch in batches:
        for part in (batch.slice(i, _TEXTS) for i in range(0, len(batch), _TEXTS)):
            docs += part["id"].to_pylist()
            ids += [x + end for x in encoder.ids([text or "" for text in part["text"].to_pylist()])]
            size += sum(map(len, ids[len(ids) - len(part):])) // 4
            if size >= pool_ids:
                yield docs, ids
                docs, ids, size = [], [], 0
    if docs:
        yield docs, ids


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = END_ID, tiers: tuple[int, ...] = TIERS, step_ids: int = STEP_IDS,
                   id_col: str = "doc_id", text_col: str = "text", pool_ids: int = POOL_IDS) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids,
    its length and ids (little-endian 32-bit numbers), the document's number of
    ids, and its sequence with the offset there. ``context`` is the sequence's
    size, ``step`` the group it is trained in. ``tiers`` are powers of two,
    ascending; ``vocabulary`` is a file that every executor can open."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(packed(vocabulary, end_id, tiers, step_ids, pool_ids), _PACKED_SQL).withColumnRenamed("id", id_col)
