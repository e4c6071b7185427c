"""Periodic runs of words, found in a grammar of the text.

A run is a stretch of words that repeats with a period: boilerplate pasted over
and over, or a generator stuck in a loop. Re-Pair compresses the word ids of each
document: repeated pairs of neighbouring symbols become rules, most frequent
pairs first, until no pair occurs twice. Pairs that do not touch a more frequent
one are replaced at the same time, for all documents of a group at once.

Between any two words some rule (or the document as a whole) joins its left and
its right part. A run that crosses this boundary repeats a stretch of words next
to it, which an index of repeated stretches tells. Its extent is measured in one
derivation of the rule and moved to all others. Runs seen only in part inside a
rule overlap the same run seen from further up, and merge with it.

Defined cases: null and blank texts have no words and no runs; repeated rows are
judged each; other columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import sha256_hex

GROUP_WORDS = 500_000
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FOUND = pa.schema([("id", pa.int64()), ("runs", _RUNS), ("collapsed", pa.string())])
_FOUND_SQL = "id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class Grammar:
    """The Re-Pair rules of several documents.

    ``words`` numbers the words so that no two documents share a number, and
    ``starts`` says where documents begin. For the place between the words
    ``i - 1`` and ``i``, ``rule[i]`` is the rule whose parts meet there, derived
    from the words ``low[i]`` to ``high[i]``; 0 stands for a whole document."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        n = len(words)
        doc = np.zeros(n, np.int64)
        doc[starts[1:]] = 1
        doc = np.cumsum(doc)
        self.rule, self.low, self.high = np.zeros(n, np.int64), starts[doc], np.append(starts[1:], n)[doc]
        symbols, at, ends, size = words, np.arange(n), np.arange(1, n + 1), int(words.max(initial=0)) + 1
        while len(symbols) > 1:
            pairs, kind, counts = np.unique(symbols[:-1] * size + symbols[1:], return_inverse=True, return_counts=True)
            rank = np.where(counts > 1, counts * len(pairs) + np.arange(len(pairs)), 0)[kind]
            left = np.flatnonzero(self._first(rank))
            if not len(left):
                break
            _, new = np.unique(kind[left], return_inverse=True)
            middle = at[left + 1]
            self.rule[middle], self.low[middle], self.high[middle] = size + new, at[left], ends[left + 1]
            symbols[left], ends[left], size = size + new, ends[left + 1], size + int(new.max()) + 1
            going = np.zeros(len(starts), bool)  # documents that may have more repeated pairs
            going[doc[middle]] = True
            stay = going[doc[at]]
            stay[left + 1] = False
            symbols, at, ends = symbols[stay], at[stay], ends[stay]

    @staticmethod
    def _first(rank: np.ndarray) -> np.ndarray:
        """Pairs to replace now: those ranked above both pairs they overlap.
        Where one symbol repeats, a pair overlaps itself; every other one goes."""
        opens = np.diff(rank, prepend=-1) != 0
        block, tops = np.cumsum(opens) - 1, np.concatenate([[0], rank[opens], [0]])
        wins = (tops[1:-1] > tops[:-2]) & (tops[1:-1] > tops[2:])
        return wins[block] & ((np.arange(len(rank)) - np.flatnonzero(opens)[block]) % 2 == 0)


def near_repeats(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For widths 1, 2, 4 and so on: stretches of that many words that come
    again after at most ``width`` but over half of it words, and that distance.
    Only stretches found twice are looked at again in double width."""
    at, names, width = np.arange(len(words)), words, 1
    while len(at):
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        same, gap = names[1:] == names[:-1], np.diff(at)
        near = same & (gap <= width) & (2 * gap > width)
        yield width, at[:-1][near], gap[near]
        twice = np.append(same, False) | np.insert(same, 0, False)
        name = np.zeros(len(words) + width, np.int64)
        name[at[twice]] = np.cumsum(np.insert(~same, 0, True))[twice]
        at = np.flatnonzero(name)
        at = at[name[np.minimum(at + width, len(name) - 1)] > 0]
        names, width = name[at] * (len(words) + 1) + name[at + width], 2 * width


def _reach(words: np.ndarray, at: int, period: int, stop: int, way: int) -> int:
    """How far from ``at`` words equal those a period later, up to ``stop``."""
    block = 64
    while at != stop:
        end = min(at + block, stop) if way > 0 else max(at - block, stop)
        low, high = min(at, end), max(at, end)
        other = np.flatnonzero(words[low:high] != words[low + period:high + period])
        if len(other):
            return low + int(other[0]) if way > 0 else low + int(other[-1]) + 1
        at, block = end, 2 * block
    return stop


def find_runs(words: np.ndarray, starts: np.ndarray, min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and then period."""
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    grammar = Grammar(words.copy(), starts)
    places = np.flatnonzero(grammar.rule)
    rules, order = grammar.rule[places], np.argsort(grammar.rule[places], kind="stable")
    places, rules = places[order], rules[order]
    measured = grammar.rule == 0  # one derivation of each rule, and all places outside rules
    measured[places[np.diff(rules, prepend=0) != 0]] = True
    measured[starts] = False
    found = []
    for width, at, gap in near_repeats(words):
        both = np.concatenate([at, at + gap])
        boundary = np.concatenate([both + 1, both + width - 1])
        at, gap = np.tile(at, 4), np.tile(gap, 4)
        inside = boundary < len(words)
        inside[inside] = measured[boundary[inside]]
        at, gap, boundary = at[inside], gap[inside], boundary[inside]
        low, high, rule = grammar.low[boundary], grammar.high[boundary], grammar.rule[boundary]
        inside = (at >= low) & (at + gap + width <= high)
        each = np.unique(np.stack([low, high, gap, at, rule])[:, inside], axis=1)
        last = None
        for lo, hi, period, place, own in each.T.tolist():
            if last == (lo, hi, period) and place < end:
                continue  # in the run measured last
            last, end = (lo, hi, period), _reach(words, place, period, hi - period, 1)
            start = _reach(words, place, period, lo, -1)
            if end + period - start >= max(min_length, min_periods * period):
                first, after = np.searchsorted(rules, [own, own + 1]) if own else (0, 0)
                moved = start + grammar.low[places[first:after]] - lo if own else np.array([start])
                found.append(np.stack([moved, moved + end + period - start, np.full(len(moved), period)]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    starts, ends, periods = np.concatenate(found, axis=1)
    order = np.lexsort([starts, periods])
    starts, ends, periods = starts[order], ends[order], periods[order]
    # Parts of one run share a period or more; ends are compared within a period only.
    base = np.cumsum(np.diff(periods, prepend=0) != 0) * (len(words) + 1)
    reach = np.maximum.accumulate(ends + base)
    new = np.insert(reach[:-1] < (starts + periods + base)[1:], 0, True)
    first = np.flatnonzero(new)
    starts, ends, periods = starts[first], np.maximum.reduceat(ends, first), periods[first]
    order = np.lexsort([periods, starts])
    return starts[order], ends[order], periods[order]


def _groups(batches: Iterator[pa.RecordBatch], group_words: int) -> Iterator[tuple[list[int | None], list[list[bytes]]]]:
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["id"].to_pylist(), batch["content"]):
            docs.append(doc)
            texts.append((text.as_py() or b"").split())
            size += len(texts[-1])
            if size >= group_words:
                yield docs, texts
                docs, texts, size = [], [], 0
    if docs:
        yield docs, texts


def searching(min_length: int, min_periods: int, group_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, texts in _groups(batches, group_words):
            numbers, ids = count(), []
            for words in texts:
                ids += map(defaultdict(numbers.__next__).__getitem__, words)
            bounds = np.cumsum([0, *map(len, texts)])
            filled = np.unique(bounds[:-1][np.diff(bounds) > 0])
            starts, ends, periods = find_runs(np.array(ids, np.int64), filled, min_length, min_periods)
            change = np.zeros(len(ids) + 1, np.int64)
            np.add.at(change, starts + periods, 1)
            np.add.at(change, ends, -1)
            kept, cuts = np.cumsum(change) == 0, np.searchsorted(starts, bounds)
            rows = []
            for doc, words, low, a, b in zip(docs, texts, bounds.tolist(), cuts, cuts[1:]):
                runs = [{"start": s - low, "length": e - s, "period": p} for s, e, p in zip(starts[a:b].tolist(), ends[a:b].tolist(), periods[a:b].tolist())]
                left = [w for w, k in zip(words, kept[low:low + len(words)].tolist()) if k] if runs else words
                rows.append((doc, runs, b" ".join(left).decode()))
            yield pa.record_batch(list(zip(*rows)), schema=_FOUND)
    return search


def periodic_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4, id_col: str = "doc_id", text_col: str = "text",
                  group_words: int = GROUP_WORDS) -> DataFrame:
    """One row per document: id, its runs of at least ``min_length`` words and
    ``min_periods`` periods (start, length and smallest period, in words), and
    the text with the words that a run repeats left out. Fewer than four periods
    do not always show at a boundary."""
    if min_periods < 4:
        raise ValueError("min_periods must be at least 4")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("content"))
    return rows.mapInArrow(searching(min_length, min_periods, group_words), _FOUND_SQL).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The runs of each document in figures: their number, the longest one, and
    digests of all runs and of the text without repeated words."""
    found = periodic_runs(docs, id_col=id_col)
    # The longest run; of equal ones the first, then the one of smaller period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.col3")).alias("exponent_milli"),
        sha256_hex(listed).alias("runs_sha256"), sha256_hex(F.col("collapsed")).alias("collapsed_sha256"))
