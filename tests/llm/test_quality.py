"""Quality classifier: held-out accuracy, calibration, odd rows."""

import numpy as np
from pyspark.sql import functions as F

from stockweave.llm import jobs
from stockweave.llm.quality import drop_low_quality, fit_quality, isotonic


def test_isotonic_is_the_least_squares_monotone_fit():
    x, y = np.arange(6.0), np.array([0.0, 1, 0, 1, 0.5, 1])
    at, value = isotonic(x, y, np.ones(6))
    assert np.allclose(value, [0, 0.5, 0.75, 1]) and np.allclose(at, [0, 1.5, 3.5, 5])


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    assert len(good) > 30 and len(bad) > 3
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts: plain sentences against symbol noise.
    rows = [(i, f"plain words make a sentence number {i}. " * 5 if i % 2 else "$$$ %%% ### " * (i + 1), 0.0) for i in range(60)]
    docs = spark.createDataFrame(rows + [(100, None, 1.0), (101, "", 1.0), (102, "plain words. " * 100_000, 1.0)], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1, 1), (2, None), (None, 1)], "doc_id bigint, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] > 0.5) == bool(i % 2) for i in range(60)]) > 0.9
    kept = drop_low_quality(docs, model)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    blank = fit_quality(docs, labels.limit(0))
    assert {r[0] for r in docs.select(blank.score(F.col("text"))).collect()} == {0.5}
    assert docs.limit(0).select(model.score(F.col("text"))).count() == 0
