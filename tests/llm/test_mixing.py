"""Pfair mixing: every deadline is met and every source keeps its share."""

import random

import pytest

from stockweave.llm.mixing import cycle_shares, mix_sources, pfair_cycle


def test_cycle_meets_releases_and_deadlines(spark):
    random.seed(3)
    for n in (1, 2, 5, 20):
        sizes = {f"s{i}": random.randint(1, 10_000) for i in range(n)}
        shares = cycle_shares(sizes, None, 100, 1.0)
        assert sum(shares.values()) == 100 and min(shares.values()) >= 1
        table = spark.createDataFrame([(i, s) for i, s in enumerate(shares.values())], "source_no int, share int")
        slots = sorted((r.slot, r.source_no, r.turn, r.share) for r in pfair_cycle(table, 100).collect())
        assert [s[0] for s in slots] == list(range(100))
        done = [0] * n
        for slot, source, turn, share in slots:
            assert turn * 100 // share <= slot < -(-(turn + 1) * 100 // share)
            done[source] += 1
            for i, s in enumerate(shares.values()):
                assert abs(done[i] - (slot + 1) * s / 100) < 1


@pytest.mark.parametrize("rank_rows", [7, 1000])
def test_mix_keeps_all_rows_and_shares(spark, rank_rows):
    rows = [(i, None if i % 50 == 0 else ("hot" if i % 3 else f"s{i % 4}"), "t", "clash") for i in range(600)] + [(1, "hot", "t", "clash")] * 5
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, slot string")
    weights = {"hot": 0.5, "s0": 0.2, "s1": 0.1, "s2": 0.1, "s3": 0.1}
    out = sorted(mix_sources(docs, weights, block_docs=4, cycle=20, rank_rows=rank_rows).collect(), key=lambda r: (r.slot, r.place))
    assert sorted([tuple(r.row) for r in out], key=repr) == sorted(rows, key=repr)
    assert len({(r.source, r.block, r.place) for r in out}) == len(out)
    assert len({r.slot for r in out}) == len({(r.source, r.block) for r in out})
    assert all(r.release <= r.slot < r.due for r in out)


@pytest.mark.parametrize("small,docs_each,big", [(19, 400, 4000), (1500, 2, 3000)])
def test_shares_follow_exact_weights(spark, small, docs_each, big):
    """Also over thousands of slots, and with more sources than a thousand."""
    names = ["big"] * big + [f"s{i % small}" for i in range(small * docs_each)]
    out = mix_sources(spark.createDataFrame(list(enumerate(names)), "doc_id bigint, source string"), block_docs=1).collect()
    assert sorted(r.row.doc_id for r in out) == list(range(len(names)))
    want = {s: (big if s == "big" else docs_each) ** (1 / 1.5) for s in set(names)}
    total = sum(want.values())
    for r in out:
        weight = want[r.source] / total
        assert abs(r.block - weight * r.slot) < 1.001 and abs(r.block + 1 - weight * (r.slot + 1)) < 1.001


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, source string")).count() == 0
