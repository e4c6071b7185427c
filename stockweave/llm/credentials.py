"""Credential scan: fixed patterns, and a character network for the rest.

Three patterns always count: assignments to names such as ``password``, access
keys that start with AKIA, and long runs of hex digits. Any other run of
credential characters with digits and letters in it is a candidate. A small
convolutional network in numpy reads each candidate with its surrounding text;
those it scores above its threshold are findings of kind ``learned``.

The network learns from ``labelled_findings``, examples generated by rule with
and without naming context. A part of them is kept out of training: it fits
the calibration of the scores, and the threshold is the highest that still
finds ``RECALL`` of its credentials.

Defined cases: null counts as empty; offsets are code points of the whole text,
end exclusive; repeated rows are repeated; other columns are not read.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "learned"]
RECALL = 0.98
BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH, FILTERS, SYMBOLS = 5, 24, 72

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

_CODES = np.full(128, 1, np.int64)  # 0: beyond the text, 1: any other character
for _i, _c in enumerate(string.ascii_letters + string.digits + "+/_=-:"):
    _CODES[ord(_c)] = _i + 2
_CODES[[ord(c) for c in " \t\n"]], _CODES[[ord(c) for c in "\"'`"]] = 70, 71


def base_findings(text: str) -> list[tuple[str, int, int]]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Symbols of a candidate and its context at fixed places. Of a longer
    candidate the middle is left out."""
    inside = text[start:end]
    if len(inside) > INSIDE:
        inside = inside[:INSIDE // 2] + inside[-(INSIDE // 2):]
    row = np.zeros(BEFORE + INSIDE + AFTER, np.int64)
    for at, part in ((BEFORE - min(start, BEFORE), text[max(0, start - BEFORE):start]), (BEFORE, inside), (BEFORE + INSIDE, text[end:end + AFTER])):
        codes = np.frombuffer(part.encode("ascii", "replace"), np.uint8)
        row[at:at + len(codes)] = _CODES[codes]
    return row


def labelled_findings(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Made-up examples: random keys and tokens against build names, file
    paths, numbered words, dates and identifiers of similar length."""
    rng = np.random.default_rng(seed)
    pick = lambda chars, size: "".join(rng.choice(list(chars), size))
    word = lambda: pick("etaoinshrdlu", rng.integers(2, 9))
    base64, rows, labels = string.ascii_letters + string.digits + "+/", [], []
    for _ in range(n):
        size, secret = int(rng.integers(20, 65)), rng.random() < 0.5
        if secret:
            value = [pick(base64, size), pick("0123456789abcdef", size), pick(string.ascii_letters + string.digits, size),
                     word()[:3] + "_" + pick(string.ascii_letters + string.digits, size), pick(base64, size) + "=="][rng.integers(5)]
            lead = ["", "key = ", "auth: ", 'credential="', "Bearer ", word() + " "][rng.integers(6)]
        else:
            parts = [word() for _ in range(rng.integers(3, 7))]
            number = str(rng.integers(1, 10 ** int(rng.integers(1, 9))))
            value = ["-".join([*parts, number]), "/".join([*parts, number]), "_".join(parts).title() + number, "".join(parts) + number,
                     f"{parts[0]}-20{rng.integers(10, 30)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}-{parts[1]}",
                     number + "=" * 12 + parts[0]][rng.integers(6)]
            lead = ["", "see ", "key = ", "file: ", 'name="', word() + " "][rng.integers(6)]
        text = f"{word()} {word()} {lead}"
        rows.append(window(text + value + " " + word(), len(text), len(text) + len(value)))
        labels.append(secret)
    return np.array(rows), np.array(labels, float)


@dataclass
class CharacterNetwork:
    """Convolution over symbols, maximum and mean over places, logistic output."""
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = rows.shape[1] - WIDTH + 1
        maps = sum(self.filters[k][rows[:, k:k + places]] for k in range(WIDTH)) + self.bias
        maps = np.maximum(maps, 0)
        pooled = np.hstack([maps.max(axis=1), maps[:, BEFORE:].mean(axis=1), np.ones((len(rows), 1))])
        return maps, pooled, pooled @ self.output

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.forward(rows)[2] + self.shift)))


@lru_cache
def train_network(examples: int = 4000, epochs: int = 12, seed: int = 7) -> CharacterNetwork:
    rng = np.random.default_rng(seed)
    net = CharacterNetwork(rng.normal(0, 0.2, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS + 1))
    rows, labels = labelled_findings(examples, seed)
    fit = np.arange(examples) < examples * 3 // 4
    weights = [net.filters, net.bias, net.output]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(np.flatnonzero(fit)), examples // 100):
            x, y = rows[batch], labels[batch]
            maps, pooled, raw = net.forward(x)
            error = (1 / (1 + np.exp(-raw)) - y) / len(x)
            back = error[:, None] * net.output[:-1]
            into = np.zeros_like(maps)
            into[:, BEFORE:] = back[:, None, FILTERS:] / (maps.shape[1] - BEFORE)
            np.put_along_axis(into, maps.argmax(axis=1)[:, None], np.take_along_axis(into, maps.argmax(axis=1)[:, None], 1) + back[:, None, :FILTERS], 1)
            into *= maps > 0
            slopes = np.zeros_like(net.filters)
            for k in range(WIDTH):
                np.add.at(slopes[k], x[:, k:k + maps.shape[1]], into)
            step += 1
            for w, g, m, v in zip(weights, (slopes, into.sum(axis=(0, 1)), pooled.T @ error), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    raw, held = net.forward(rows[~fit])[2], labels[~fit]
    for _ in range(500):  # logistic calibration on the examples kept out
        error = 1 / (1 + np.exp(-(net.slope * raw + net.shift))) - held
        net.slope, net.shift = net.slope - 0.05 * np.mean(error * raw), net.shift - 0.05 * np.mean(error)
    net.threshold = float(np.quantile(net.score(rows[~fit])[held == 1], 1 - RECALL))
    return net


def scanner(net: CharacterNetwork) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, open_spans, windows = [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                text = text or ""
                own = base_findings(text)
                found.append(own)
                for start, end in candidates(text):
                    if not any(a < end and start < b for _, a, b in own):
                        open_spans.append((i, start, end))
                        windows.append(window(text, start, end))
            for at in range(0, len(windows), 1000):
                scores = net.score(np.array(windows[at:at + 1000]))
                for (i, start, end), score in zip(open_spans[at:at + 1000], scores):
                    if score >= net.threshold:
                        found[i].append(("learned", start, end))
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(own, key=lambda f: (f[1], KINDS.index(f[0])))] for own in found]
            yield pa.record_batch([batch["id"], pa.array(rows, kind)], names=["id", "findings"])
    return scan


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", net: CharacterNetwork | None = None) -> DataFrame:
    """One row per document: id and findings (kind, start, end) in order."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(scanner(net or train_network()), "id bigint, findings array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_col)
