"""Warranty document jobs over the product catalogue, the benchmark
questions and the shared vector table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockweave.operators import documents as D
from stockweave.operators import vectors as VX
from stockweave.operators.telemetry import event_view
from stockweave.plans.common import load
from stockweave.sources.tables import CONTENT_TYPES

# Policy questions asked of every warranty document: an include pattern and
# an optional exclude pattern on the lower-cased text.
POLICY_RULES = {
    "accidental_damage_covered": (r"accidental damage", r"(not|never|no)\s+(be\s+)?cover[a-z]*\s+accidental|accidental damage[^.]*(excluded|not covered)"),
    "in_store_exchange": (r"exchange", None),
    "refurbished_replacement": (r"refurbished", None),
    "requires_original_receipt": (r"receipt|proof of purchase|original", None),
    "surge_damage_excluded": (r"power surges?|surges", None),
}

DEFAULT_QUESTION = "Is accidental damage covered by the warranty and how do I make a claim?"

PROMPT_TEMPLATE = (
    "You are a retail support assistant. Answer only from the manual below.\n"
    "Incident {event_id} (session {session_id}): {text}\n"
    "Manual for {product_id} - {product_name}:\n{manual}\n"
    "Answer:")


def _products(spark, data_dir):
    return load(spark, data_dir, "products")


def warranty_document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.document_names(_products(spark, data_dir)).select("product_id", "file_name", "stem", "is_pdf")


def warranty_object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's document references as an object table: URI, whether
    the document has readable text, content type from the extension, size
    in bytes of the text and update time. (For real folders of files,
    ``stockweave.sources.object_table`` lists them the same way.)"""
    p = _products(spark, data_dir)
    ext = F.lower(F.regexp_extract("source_uri", r"\.([^./]+)$", 1))
    mapping = F.create_map(*[x for k, v in CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    text = F.col("warranty_text")
    return p.select(F.col("source_uri").alias("uri"), "product_id",
                    (text.isNotNull() & (F.trim(text) != "")).alias("readable"),
                    F.coalesce(mapping[ext], F.lit("application/octet-stream")).alias("content_type"),
                    F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"),
                    F.col("updated_at").alias("updated"))


def warranty_field_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.extract_fields(_products(spark, data_dir))


def warranty_consolidated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _products(spark, data_dir)
    c = D.consolidate_text(D.extract_fields(p))
    return c.join(p.select("product_id", "source_uri"), "product_id").select(
        "product_id", "extracted_full_content", "source_uri")


def warranty_extraction_gate(spark: SparkSession, data_dir: str, min_chars: int = 800) -> DataFrame:
    c = D.consolidate_text(D.extract_fields(_products(spark, data_dir)))
    n = F.length("extracted_full_content")
    agg = c.agg(F.count(F.lit(1)).alias("documents"),
                F.count_if(F.col("product_name").isNull() | (F.col("product_name") == "N/A")).alias("missing_names"),
                F.count_if(F.col("retail_price_usd").isNull()).alias("missing_prices"),
                F.count_if(F.col("warranty_months").isNull()).alias("missing_durations"),
                F.round(F.avg(n), 1).alias("avg_chars"), F.min(n).cast("long").alias("min_chars_seen"),
                F.max(n).cast("long").alias("max_chars_seen"))
    ok = ((F.col("missing_names") + F.col("missing_prices") + F.col("missing_durations")) == 0) \
        & (F.coalesce(F.col("min_chars_seen") >= F.lit(min_chars), F.lit(False)))
    return agg.withColumn("passed", ok)


def warranty_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _products(spark, data_dir)
    f = D.extract_fields(p).join(p.select("product_id", "warranty_text"), "product_id")
    return f.select("product_id", "status", F.col("product_name").isNotNull().alias("has_name"),
                    F.col("warranty_months").isNotNull().alias("has_duration"),
                    F.col("retail_price_usd").isNotNull().alias("has_price"),
                    F.col("coverage_type").isNotNull().alias("has_coverage"),
                    F.substring("warranty_text", 1, 100).alias("preview"),
                    F.length("warranty_text").cast("long").alias("n_chars"))


def warranty_policy_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = D.policy_flags(_products(spark, data_dir), "warranty_text", POLICY_RULES)
    return out.select("product_id", *POLICY_RULES)


def warranty_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.chunk(_products(spark, data_dir), "product_id", "warranty_text")


def chunk_embeddings(spark: SparkSession, data_dir: str, dims: int = D.DEFAULT_DIMS) -> DataFrame:
    ch = warranty_chunks(spark, data_dir)
    return D.embed(ch, "chunk_content", "embedding", dims).filter(F.col("embedding").isNotNull()).select(
        "product_id", "chunk_index", "embedding")


def _chunk_index(spark, data_dir, category: str | None = None):
    ch = warranty_chunks(spark, data_dir)
    if category is not None:
        cats = _products(spark, data_dir).filter(F.col("category") == F.lit(category)).select("product_id")
        ch = ch.join(cats, "product_id", "left_semi")
    return D.embed(ch, "chunk_content")


def vector_knn_search(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    out = VX.exact_knn(load(spark, data_dir, "embeddings"), "vec_id", "embedding", k)
    return out.select(F.col("query_id").alias("vec_id"), "rank", "neighbor_id", "distance")


def approx_vector_search(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    out = VX.approx_knn(load(spark, data_dir, "embeddings"), "vec_id", "embedding", k)
    return out.select(F.col("query_id").alias("vec_id"), "rank", "neighbor_id", "distance")


def semantic_text_search(spark: SparkSession, data_dir: str, question: str = DEFAULT_QUESTION,
                         k: int = 5, category: str | None = None) -> DataFrame:
    """Warranty chunks nearest to a question, with product metadata, by
    distance; optionally only products of one category."""
    idx = _chunk_index(spark, data_dir, category)
    q = D.embed(spark.createDataFrame([(0, question)], "query_id long, text string"), "text")
    hits = VX.nearest_rows(idx, "embedding", ["product_id", "chunk_index", "chunk_content"], q, "query_id", "embedding", k=k)
    meta = _products(spark, data_dir).select("product_id", "product_name", "brand", "category")
    return (hits.join(meta, "product_id")
                .select("rank", "product_id", "chunk_index", "distance", "product_name", "brand", "category",
                        "chunk_content")
                .orderBy("distance", "rank"))


def stitch_chunk_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.stitch_context(warranty_chunks(spark, data_dir), "product_id")


def guarded_search(spark: SparkSession, data_dir: str, threshold: float = 0.70) -> DataFrame:
    """Answer each benchmark question with warranty chunks of similarity at
    least ``threshold``; chunks of a product named by its id in the question
    score 0.95; a question with neither gets one refusal row."""
    qs = load(spark, data_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return answer_questions(_chunk_index(spark, data_dir), qs, threshold)


def answer_questions(idx: DataFrame, qs: DataFrame, threshold: float = 0.70) -> DataFrame:
    """Answers to questions (query_id, text) from embedded chunks."""
    sem = (VX.nearest_rows(idx, "embedding", ["product_id", "chunk_index"], D.embed(qs, "text"), "query_id", "embedding", min_similarity=threshold)
             .select("query_id", "product_id", "chunk_index", (F.lit(1.0) - F.col("distance")).alias("score"), F.lit("semantic").alias("answer_type")))
    named = (qs.select("query_id", F.explode(F.regexp_extract_all("text", F.lit(r"(prod_\d{6})"), 1)).alias("product_id"))
               .distinct())
    kw = (named.join(idx.select("product_id", "chunk_index"), "product_id")
               .select("query_id", "product_id", "chunk_index", F.lit(0.95).alias("score"),
                       F.lit("keyword").alias("answer_type")))
    both = sem.unionByName(kw)
    best = both.groupBy("query_id", "product_id", "chunk_index").agg(
        F.max_by("answer_type", "score").alias("answer_type"), F.max("score").alias("score"))
    refusal = (qs.join(best, "query_id", "left_anti")
                 .select("query_id", F.lit(None).cast("string").alias("product_id"),
                         F.lit(None).cast("int").alias("chunk_index"), F.lit(None).cast("double").alias("score"),
                         F.lit("refusal").alias("answer_type")))
    out = best.select("query_id", "product_id", "chunk_index", "score", "answer_type").unionByName(refusal)
    return out.withColumn("message", F.when(F.col("answer_type") == "refusal",
                                            F.lit("No sufficiently relevant warranty passage was found.")))


def document_citations(spark: SparkSession, data_dir: str, url_prefix: str = "https://docs.example/") -> DataFrame:
    return D.citations(warranty_chunks(spark, data_dir), _products(spark, data_dir), "product_id",
                       url_prefix=url_prefix)


def product_category_classify(spark: SparkSession, data_dir: str, categories: list[str] | None = None) -> DataFrame:
    """Nearest-centroid category per warranty document. Each category's
    vector is the normalised mean embedding of the catalogue's documents of
    that category; ``categories`` restricts the list (default: every
    catalogue category)."""
    p = _products(spark, data_dir)
    docs = D.embed(p.filter(F.col("warranty_text").isNotNull()), "warranty_text").filter(
        F.col("embedding").isNotNull())
    cats = p.select("category").distinct()
    if categories is not None:
        cats = cats.filter(F.col("category").isin(*categories))
    cats = cats.withColumn("cat_id", F.dense_rank().over(Window.orderBy("category")).cast("long"))
    cells = (docs.join(cats, "category")
                 .select("cat_id", F.posexplode("embedding").alias("pos", "x"))
                 .groupBy("cat_id", "pos").agg(F.avg("x").alias("x")))
    centroids = (cells.groupBy("cat_id").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("_c"))
                      .select("cat_id", F.transform("_c", lambda e: e["x"]).alias("embedding")))
    found = VX.assign_nearest(docs, "embedding", ["product_id", "category"], centroids, "cat_id", "embedding")
    return (found.withColumnRenamed("category", "actual_category").join(cats, "cat_id")
                 .select("product_id", "category", (F.lit(1.0) - F.col("distance")).alias("similarity"), "actual_category"))


def incident_prompt_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt rows for a downstream model: each user message joined to the
    warranty manual nearest to it, filled into a fixed template. A message
    without text has no manual; its prompt says so with empty fields."""
    p = _products(spark, data_dir)
    manuals = (D.consolidate_text(D.extract_fields(p))
               .select("product_id", "product_name", F.col("extracted_full_content").alias("manual"))
               .withColumn("manual_id", F.xxhash64("product_id")))
    manuals = D.embed(manuals, "manual")
    msgs = event_view(load(spark, data_dir, "agent_events"), "USER_MESSAGE").select("event_id", "session_id", "text")
    hits = D.search(manuals, "manual_id", D.embed(msgs, "text"), "event_id", k=1)
    j = (msgs.join(hits, "event_id", "left")
             .join(manuals.select("manual_id", "product_id", "product_name", "manual"), "manual_id", "left"))
    prompt = D.fill_template(PROMPT_TEMPLATE, {c: F.col(c) for c in
                                               ["event_id", "session_id", "text", "product_id", "product_name", "manual"]})
    return j.select("event_id", "session_id", "product_id", "distance", prompt.alias("prompt"))
