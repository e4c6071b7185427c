"""Benchmark decontamination against a word-by-word search."""

import re

from stockweave.llm.decontaminate import contamination_report, remove_test_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, n_words string"


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected(docs, items, window):
    grams = {}
    for item, text in items:
        words = WORD.findall(ascii_lower(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            grams.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = []
    for doc, text, *_ in docs:
        words, hit, found = WORD.findall(ascii_lower(text)), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(words) - size + 1):
                if own := grams.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        out.append((doc, len(words), len(hit), tuple(sorted(found))))
    return sorted(out, key=repr)


def test_report_equals_word_search(spark):
    items = [(1, "one two three four five"), (2, "Zwölf Äpfel"), (3, None), (4, "!!"), (10, "two three four nine"), (11, "x")]
    docs = [(1, "-One two, THREE four five six", "a"), (2, "zwölf Äpfel ZWÖLF äpfel", "b"), (3, None, "c"), (4, "", "d"),
            (5, "two three two three four nine one two three", None), (6, "x", "f"), (6, "x", "f"), (6, "y x!", "f"),
            (None, "two three four five", "g"), (7, "word " * 30_000 + "one two three", "long")]
    got = contamination_report(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string"), window=3)
    assert sorted([(r[0], r[2 - 1], r[2], tuple(r[3])) for r in got.collect()], key=repr) == expected(docs, items, 3)


def test_parts_of_a_large_benchmark_find_the_same(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    items = spark.read.parquet(f"{small}/benchmark.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = expected(rows, [(r.item_id, r.text) for r in items.collect()], 10)
    for limit in (1_000_000, 300):
        got = contamination_report(docs, items, max_broadcast=limit)
        assert sorted([(r[0], r[1], r[2], tuple(r[3])) for r in got.collect()], key=repr) == want
    assert any(w[2] for w in want)


def test_removal_of_documents_and_passages(spark):
    docs = spark.createDataFrame([(1, "Say: one, two three! Done.", "x"), (2, "clean", "y"), (3, None, "z"),
                                  (4, "(one two three) one two three", "w")], DOCS)
    items = spark.createDataFrame([(1, "one two three")], "item_id bigint, text string")
    kept = remove_test_passages(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}
    cut = {r.doc_id: r.text for r in remove_test_passages(docs, items, spans=True).collect()}
    assert cut == {1: "Say: ! Done.", 2: "clean", 3: None, 4: "("}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two", "x")], DOCS)
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in contamination_report(docs, none).collect()] == [(1, 2, 0, [])]
    assert remove_test_passages(docs, none).count() == 1
    assert contamination_report(docs.limit(0), none).count() == 0
