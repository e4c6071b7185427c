"""The corpus pipeline stage by stage, on given and on odd rows."""

import os
import tempfile

import pytest

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabularies")


def run_stages(spark, docs, data_dir):
    import corpus_pipeline
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        path = tempfile.mkdtemp(prefix="stockweave-run-") + "/docs"
        out = stage(spark, docs, data_dir)
        if name != "token files":
            assert out.columns == docs.columns
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
    return docs, counts


def test_stages_shrink_and_keep_order(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    index, counts = run_stages(spark, docs, small)
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] == counts[5] > 0.6 * counts[0]
    rows = sorted(index.collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)


def test_odd_rows(spark, small):
    docs = spark.createDataFrame([(1, None, None, None, None, "x"), (2, "", "en", "a", 0, "y"), (None, "some words here", "en", "a", 0, "y"),
                                  (3, "plain words in a sentence. " * 20_000, "en", "b", 1, "z")] * 2,
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, row string")
    assert run_stages(spark, docs, small)[1][0] == 8
    assert run_stages(spark, docs.limit(0), small)[1] == [0] * 6
