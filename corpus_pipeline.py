"""From raw documents to training files, in five stages.

Low-quality documents go, then all but one of each group of near-duplicates,
then documents that hold benchmark passages. What stays is put in an order that
mixes the sources to their target weights, and is written as coded token ids in
that order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again for the next one. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.llm import jobs
from stockweave.llm.decontaminate import remove_test_passages
from stockweave.llm.mixing import mix_sources
from stockweave.llm.quality import drop_low_quality, fit_quality
from stockweave.llm.simhash import drop_near_duplicates
from stockweave.llm.tokens import new_token_folder, read_index, write_tokens
from stockweave.session import shared_folder
from stockweave.sources.tables import table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = table(spark, data_dir, "labels").filter(~jobs.held_out(F.col("doc_id")))
    return drop_low_quality(docs, fit_quality(docs, labels), jobs.QUALITY_THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.SIMHASH_RADIUS)


def documents_without_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return remove_test_passages(docs, table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in mixed order; the files written from them keep it."""
    return mix_sources(docs).orderBy("slot", "place").select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files in the order in which ``docs`` is stored, and their index.
    Documents that come from no files are ordered by id."""
    try:
        docs, order = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")), ["file", "row"]
    except AnalysisException:
        order = ["doc_id"]
    path = new_token_folder(spark)
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY), order=order)
    return read_index(spark, path)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", documents_without_tests),
    ("source mixing", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the files' index."""
    docs, folder = table(spark, data_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
