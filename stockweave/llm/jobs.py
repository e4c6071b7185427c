"""Corpus jobs: job(spark, data_dir) -> DataFrame over the whole tables
``documents``, ``benchmark``, ``labels`` and ``pages`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.llm.credentials import find_credentials
from stockweave.llm.decontaminate import contamination_report
from stockweave.llm.exact import exact_copies
from stockweave.llm.lines import drop_repeated_lines
from stockweave.llm.mixing import mix_sources
from stockweave.llm.packing import pack_documents
from stockweave.llm.passages import drop_repeated_passages
from stockweave.llm.quality import fit_quality
from stockweave.llm.simhash import simhash_groups
from stockweave.llm.text import sha256_hex
from stockweave.llm.tokens import new_token_folder, read_index, write_tokens
from stockweave.llm.urls import judge_urls
from stockweave.sources.tables import table

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, SIMHASH_RADIUS = 4, 4
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten-word passages of the benchmark, and of which items."""
    found = contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256_hex(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another, and which copy stays."""
    return exact_copies(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    mixed = mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "lang", "n_chars"))
    return mixed.select("row.doc_id", "source", "block", "slot", "place", "release", "due")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    groups = simhash_groups(table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the url rules and the pages' aliases."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def token_files(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write all documents as coded token ids and read the files' index back.
    The vocabulary's folder defaults to the environment's TOKENIZER_DIR."""
    path = new_token_folder(spark)
    write_tokens(table(spark, data_dir, "documents"), path, os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_index(spark, path)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines to drop because five documents or more hold them."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256"))


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold passwords, keys and tokens."""
    found = find_credentials(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"] != "learned")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        sha256_hex(listed(base)).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes to drop because a string of 100 bytes around them occurs earlier."""
    cut = drop_repeated_passages(table(spark, data_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where the token ids of every document lie in training sequences of up to
    2048 ids. The vocabulary's folder defaults to the environment's TOKENIZER_DIR."""
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    return pack_documents(table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")
