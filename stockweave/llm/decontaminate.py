"""Benchmark decontamination: find and remove test passages in training text.

Every run of ``window`` consecutive words of a test item is a test n-gram; an
item with fewer words is one n-gram of its own length. The n-grams form a
broadcast hash set. Documents are read word by word, the hash of the window
that starts at each word is looked up in the set, and a hit counts only if the
window's words equal the n-gram's. No text is shuffled: only hits leave the
scan, grouped by document.

Test sets above ``max_broadcast`` n-grams are cut by hash into parts of that
size, each with its own pass over the documents.

Defined cases: null or wordless texts have no words and no hits; items without
words are ignored; an empty benchmark finds nothing; repeated rows each get
their own result row; other columns are carried through untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockweave.llm.text import ascii_lower

# Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_BROADCAST_NGRAMS = 1_000_000


def _fingerprint(text: Column) -> Column:
    return F.xxhash64(F.octet_length(text), text)


def _gram(words: Column, start: Column, size: int) -> list[Column]:
    return [F.get(words, start + k) for k in range(size)]


def _starts(rows: DataFrame, text: Column, *keep: Column) -> DataFrame:
    """One row per word of each text: its position beside all words. The outer
    form spares the optimiser's extra null filter, which would split the text
    again."""
    return (rows.select(*keep, F.split(ascii_lower(text), SEPARATORS).alias("words"))
                .select("*", F.posexplode_outer("words").alias("start", "word")).drop("word"))


def benchmark_ngrams(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct test n-grams: size, hash, text and the items that hold each."""
    words = F.array_remove(F.split(ascii_lower(F.col(text_col)), SEPARATORS), "")
    items = (benchmark.select(F.col(item_col).cast("string").alias("item"), words.alias("words"))
                      .filter(F.size("words") > 0)
                      .withColumn("size", F.least(F.size("words"), F.lit(window))))
    grams = (items.select("item", "size", "words", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("start"))
                  .select("item", "size", F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ").alias("gram")))
    return grams.groupBy("size", "gram").agg(F.sort_array(F.collect_set("item")).alias("items"))


def find_test_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       max_broadcast: int = MAX_BROADCAST_NGRAMS) -> DataFrame:
    """Documents with verified hits: id, text fingerprint, the items found and
    the hit word ranges ``spans`` (start, end exclusive, merged and sorted;
    counted over the text's split words)."""
    grams = benchmark_ngrams(benchmark, window, item_col, item_text_col)
    sizes = {r["size"]: r["n"] for r in grams.groupBy("size").agg(F.count("*").alias("n")).collect()}
    starts = _starts(docs, F.col(text_col), F.col(id_col).alias("id"), _fingerprint(F.col(text_col)).alias("fingerprint"))
    found = []
    for size, n in sorted(sizes.items()):
        hashed = (grams.filter(F.col("size") == size)
                       .withColumn("hash", F.xxhash64(*[F.get(F.split("gram", " "), F.lit(k)) for k in range(size)])))
        windows = starts.withColumn("hash", F.xxhash64(*_gram(F.col("words"), F.col("start"), size)))
        parts = -(-n // max_broadcast)
        for part in range(parts):
            some = hashed if parts == 1 else hashed.filter(F.pmod("hash", F.lit(parts)) == part)
            same = F.concat_ws(" ", *_gram(windows["words"], windows["start"], size)) == some["gram"]
            found.append(windows.join(F.broadcast(some), (windows["hash"] == some["hash"]) & same)
                                .select("id", "fingerprint", "items",
                                        F.struct("start", (F.col("start") + size).alias("end")).alias("span")))
    if not found:
        empty = "id, fingerprint, CAST(NULL AS array<string>) AS items, CAST(NULL AS array<struct<start:int,end:int>>) AS spans"
        return starts.selectExpr(*empty.split(", ")).limit(0)
    hits = reduce(DataFrame.unionAll, found).groupBy("id", "fingerprint").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.sort_array(F.collect_set("span")).alias("spans"))
    return hits.withColumn("spans", _merged(F.col("spans")))


def _merged(spans: Column) -> Column:
    """Sorted ranges with overlapping and touching ones joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))) \
                .otherwise(F.concat(done, F.array(span)))
    return F.aggregate(spans, F.expr("CAST(array() AS array<struct<start:int,end:int>>)"), add)


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document: id, words, words inside test passages, and the
    sorted ids of the items found."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    text = F.col(text_col)
    hits = find_test_passages(docs, benchmark, **options)
    n_words = F.coalesce(F.size(F.array_remove(F.split(text, SEPARATORS), "")), F.lit(0))
    rows = docs.select(F.col(id_col), F.when(text.isNull(), 0).otherwise(n_words).cast("long").alias("n_words"),
                       _fingerprint(text).alias("fingerprint"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return (rows.join(hits, rows[id_col].eqNullSafe(hits["id"]) & (rows["fingerprint"] == hits["fingerprint"]), "left")
                .select(rows[id_col], "n_words", F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce("items", F.expr("CAST(array() AS array<string>)")).alias("items")))


def remove_test_passages(docs: DataFrame, benchmark: DataFrame, spans: bool = False, **options) -> DataFrame:
    """``docs`` without the documents that hold test passages, or, with
    ``spans``, with only those passages cut out of their texts. A cut range
    takes the separators between its words along."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    hits = find_test_passages(docs, benchmark, **options).select("id", "fingerprint", "spans")
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col(f"row.`{text_col}`")
    same = F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")) & (_fingerprint(text) == F.col("fingerprint"))
    if not spans:
        return rows.join(hits, same, "left_anti").select("row.*")
    words = F.split(text, SEPARATORS)
    gaps = F.split(text, SEPARATORS.replace("[", "[^", 1))
    # A text that starts with a separator has an empty first word, and its gaps start one earlier.
    shift = F.when(F.get(words, F.lit(0)) == "", 0).otherwise(1)
    inside = lambda i: F.exists("spans", lambda s: (s["start"] <= i) & (i < s["end"]))
    within = lambda i: F.exists("spans", lambda s: (s["start"] < i) & (i < s["end"]))
    pieces = F.transform(words, lambda w, i: F.concat(
        F.when((i == 0) | within(i), "").otherwise(F.coalesce(F.get(F.col("gaps"), i - 1 + F.col("shift")), F.lit(""))),
        F.when(inside(i), "").otherwise(w)))
    cut = (rows.join(hits, same, "left").withColumns({"gaps": gaps, "shift": shift})
               .withColumn("cut", F.when(F.col("spans").isNull(), text).otherwise(F.array_join(pieces, ""))))
    return cut.select(*[F.col("cut").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
