"""SimHash groups against all-pairs distances; components against a search."""

import random
import re

import numpy as np
import pytest
import xxhash

from stockweave.llm import simhash
from stockweave.llm.components import connected_components
from stockweave.llm.simhash import close_fingerprints, drop_near_duplicates, simhash_groups


def reach(pairs):
    name = {x: x for p in pairs for x in p}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def slow_fingerprint(text, words):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    size = min(words, len(tokens))
    grams = [" ".join(tokens[i:i + size]) for i in range(len(tokens) - size + 1)] if tokens else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_cycles(spark):
    random.seed(5)
    nodes = random.sample(range(10_000), 400)
    pairs = list(zip(nodes[:100], nodes[1:101])) + [(nodes[150], n) for n in nodes[151:250]]
    pairs += [(nodes[300 + i], nodes[300 + (i + 1) % 50]) for i in range(50)] + [(nodes[399], nodes[399])] + pairs[:5]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()}
    assert got == reach([p for p in pairs if p[0] != p[1]])
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("cell, blocks", [(4096, None), (60, None), (4096, 8)])
def test_links_equal_all_pairs(spark, monkeypatch, cell, blocks):
    """Small cells cut the buckets into parts that meet in pairs."""
    monkeypatch.setattr(simhash, "CELL", cell)
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 12, dtype=np.uint64)[rng.integers(0, 12, 900)]
    for _ in range(5):
        prints ^= np.where(rng.random(900) < 0.7, np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64), np.uint64(0))
    prints = np.unique(prints.view(np.int64))
    near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 4
    want = reach([(int(prints[a]), int(prints[b])) for a, b in zip(*np.nonzero(near)) if a != b])
    table = spark.createDataFrame([(int(p),) for p in prints], "print bigint")
    got = {r.node: r.component for r in connected_components(close_fingerprints(table, 4, blocks)).collect()}
    assert got == want and len(want) > 100


def test_buckets_stay_small_in_a_large_corpus():
    counts = {n: simhash.block_count(n, 4) for n in (0, 10**6, 10**9, 10**11)}
    assert counts == {0: 6, 10**6: 6, 10**9: 7, 10**11: 8}
    assert all(n / 2 ** (64 * (b - 4) // b) < simhash.CROWD + 1 for n, b in counts.items())


def test_groups_equal_slow_version(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(300)]
    base = [random.choices(words, k=120) for _ in range(8)]
    rows = [(1, None), (2, " \n"), (3, ""), (4, "one"), (5, "ONE"), (5, "ONE"), (6, "É x"), (7, "é x"), (8, "long text " * 60_000)]
    for i in range(80):
        text = list(random.choice(base))
        text[random.randrange(len(text))] = random.choice(words)
        rows.append((100 + i, " ".join(text)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, component_id string")
    prints = [slow_fingerprint(t, 4) for _, t in rows]
    linked = reach([(i, j) for i in range(len(rows)) for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4])
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[linked[i]] = min(doc, least.get(linked[i], doc))
    want = sorted((doc, prints[i], least[linked[i]]) for i, (doc, _) in enumerate(rows))
    got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs).collect())
    assert got == want and len(set(least.values())) < len(rows) - 20
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(least.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash_groups(docs).count() == 0 and drop_near_duplicates(docs).count() == 0
