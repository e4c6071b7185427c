"""Quality classifier: ridge regression on random Fourier features.

Each text is reduced to ``STATISTICS`` (shares of character classes, word
lengths, repetition). Random Fourier features of these approximate a Gaussian
kernel; every partition sums its part of the normal equations, the parts are
added by matrix row, and the small system is solved once. Raw scores become
probabilities by isotonic regression on labelled rows kept out of the fit.

Only the labels are learned from: ids, languages and sources never reach a
score. All labelled rows take part.

Defined cases: null counts as empty, and empty texts get a score like any
other; an id labelled more than once counts with its mean label; without any
labels every score is 0.5; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-2
SEED = 11
STEP = 1e-3  # raw scores are rounded to this for calibration

_CLASSES = np.zeros((256, 8))
for _k, _chars in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*@^~_=+<>\\", b"!?", b"|{}[]()/", b".,;:", b"\n"]):
    _CLASSES[list(_chars), _k] = 1
_CLASSES[128:, 7] = 1
STATISTICS = ["log_length", "upper", "digit", "symbol", "exclaim", "bracket", "stop", "line", "non_ascii",
              "word_length", "distinct_words", "repeated_next", "distinct_lines"]


def statistics(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, lines = len(words) or 1, data.split(b"\n")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / n
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [np.log1p(len(data)), *np.log(0.01 + shares), len(data) / n, np.log(len(set(words)) + 1) / np.log(n + 1),
            np.log(0.01 + repeated / n), len(set(lines)) / len(lines)]


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts])


@dataclass
class QualityModel:
    """``predict`` turns rows of statistics into probabilities of label 1."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    knots: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        directions = random.normal(size=(len(self.mean), FEATURES)) / WIDTH
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(((rows - self.mean) / self.scale).clip(-8, 8) @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return (self.features(rows) @ self.weights).clip(-0.5, 1.5)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None or not len(rows):
            return np.full(len(rows), 0.5)
        raw = self.raw(rows)
        # The small second term keeps the order of scores within a flat piece.
        return 0.999 * np.interp(raw, *self.knots) + 0.001 * (raw + 0.5) / 2

    def score(self, text: Column) -> Column:
        @F.pandas_udf("double")
        def predict(texts: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.array([statistics(t) for t in texts]).reshape(-1, len(self.mean))))
        return predict(text)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit by pooling adjacent violators; returns
    the mean position and value of each pool."""
    pools: list[list[float]] = []
    for xi, yi, w in zip(x, y, weight):
        pools.append([xi * w, yi * w, w])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", calibration: Column | None = None) -> QualityModel:
    """Learn from the labelled documents. Rows where ``calibration`` (over
    ``id``) holds fit the isotonic step, the others the ridge scores."""
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), text_statistics(F.col(text_col)).alias("x")).join(known, "id")
    held = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 1 if calibration is None else calibration
    rows = rows.select("x", "label", held.alias("held")).checkpoint()
    size = len(STATISTICS)
    moments = rows.agg(*[F.avg(F.get("x", F.lit(i))) for i in range(size)], *[F.stddev_pop(F.get("x", F.lit(i))) for i in range(size)]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(size), np.ones(size))
    model = QualityModel(np.array(moments[:size]), np.maximum(moments[size:], 1e-6))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["x"]))
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"i": range(FEATURES + 1), "sums": list(total)})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"][:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})

    fitted = rows.filter("NOT held") if rows.filter("held").count() and rows.filter("NOT held").count() else rows
    sums = (fitted.select("x", "label").mapInPandas(equations, "i int, sums array<double>")
                  .groupBy("i").applyInPandas(add, "i int, sums array<double>").toPandas().sort_values("i"))
    system = np.stack(sums["sums"])
    ridge = RIDGE * max(system[-1, -2], 1) * np.eye(FEATURES + 1) / FEATURES
    ridge[-1, -1] = 1e-9
    model.weights = np.linalg.solve(system[:, :-1] + ridge, system[:, -1])

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(np.round(model.raw(np.stack(x)) / STEP) * STEP if len(x) else [], dtype=float)

    held_out = rows.filter("held") if rows.filter("held").count() else rows
    steps = (held_out.select(raw("x").alias("raw"), "label").groupBy("raw")
                     .agg(F.avg("label").alias("y"), F.count("*").alias("n")).toPandas().sort_values("raw"))
    model.knots = isotonic(steps["raw"].to_numpy(), steps["y"].to_numpy(), steps["n"].to_numpy(float))
    return model


def drop_low_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score below ``threshold``."""
    return docs.filter(model.score(F.col(text_col)) >= threshold)
