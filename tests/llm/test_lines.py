"""Line deduplication against a dictionary of lines."""

import random
import re

import numpy as np
import pytest

from stockweave.llm.lines import LineIndex, drop_repeated_lines


def expected(rows, min_chars, min_docs):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for n, (doc, text) in enumerate(rows):
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, []).append((-2**63 if doc is None else doc, n))
    gone = {k: max(h)[0] for k, h in holders.items() if len(k) >= min_chars and len(h) >= min_docs}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), doc) == (-2**63 if doc is None else doc) or key(x) not in gone]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_index_is_minimal_and_perfect():
    rng = np.random.default_rng(4)
    keys, prints = rng.integers(-2**63, 2**63 - 1, (2, 20_000))
    built = LineIndex.build(keys, prints, np.arange(20_000, dtype=np.int32), keys // 3)
    index = LineIndex.unpack(*built.pack())
    assert sorted(index.places(keys)) == list(range(20_000))
    known, counts, tops = index.find(keys, prints)
    assert known.all() and (counts == np.arange(20_000)).all() and (tops == keys // 3).all()
    assert not index.find(keys, prints + 1)[0].any()


def test_index_takes_equal_keys_with_other_prints():
    keys = np.array([7, 7, 7, 8, 9, 9], np.int64)  # as if the first halves of some hashes were equal
    prints = np.array([1, 2, 3, 1, 1, 5], np.int64)
    index = LineIndex.unpack(*LineIndex.build(keys, prints, np.arange(6, dtype=np.int32), keys * 10).pack())
    known, counts, tops = index.find(keys, prints)
    assert known.all() and counts.tolist() == [0, 1, 2, 3, 4, 5] and (tops == keys * 10).all()
    assert not index.find(np.array([7, 9, 10]), np.array([4, 2, 1]))[0].any()


@pytest.mark.parametrize("shard_keys,probes", [(500_000, 2_000_000), (5, 20)])
def test_lines_equal_dictionary(spark, shard_keys, probes):
    """Small shards and probe limits make several shards with copies."""
    random.seed(8)
    common = [f"A Shared line {i} É" for i in range(30)]
    rows = [(i, "\n".join(random.choice(["", " ", "\t\r"]) + random.choice([str.upper, str])(random.choice(common)) if random.random() < 0.6
                          else f"own line {i} {j} with words" for j in range(random.randrange(12)))) for i in range(80)]
    rows = [(i, t.replace("É".upper(), "É")) for i, t in rows] + [(None, common[0]), (90, None), (91, ""), (92, "\n\n"), (93, "x" * 30 + "\n" + "long " * 100_000)]
    rows += [(79, rows[79][1])] * 2
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, n_lines int")
    got = drop_repeated_lines(docs, 15, 4, shard_keys=shard_keys, probes=probes)
    assert sorted([tuple(r) for r in got.collect()], key=repr) == expected(rows, 15, 4)
    assert got.filter("n_dropped > 0").count() > 20


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
