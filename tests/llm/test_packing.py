import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockweave.llm.packing import ByteEncoder, deal_steps, pack_documents, pack_tiers


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_texts_get_the_ids_of_the_tokenizer(vocabulary):
    rng, encoder, plain = random.Random(5), ByteEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    parts = [*"abZ.,'-_<|>1", " ", " ", "  ", "\n", "\t", " \n", "\xa0", "\x1c", "é", "İ", "中", "don't", "<|endoftext|>"]
    texts = ["", " ", *["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(5000)]]
    for _ in range(2):  # the second time from memory
        assert encoder.ids(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


@pytest.mark.parametrize("lengths", [[], [1], [2048], [2049], [5000, 1, 1, 300], [1000] * 50, [7] * 900, list(range(1, 3000, 13))])
def test_windows_are_full_and_hold_every_id_once(lengths):
    windows = pack_tiers(lengths)
    seen = sorted((p.doc, p.start, p.length) for size in windows.values() for window in size for p in window)
    at = {}
    for doc, start, length in seen:
        assert start == at.get(doc, 0) and length > 0
        at[doc] = start + length
    assert at == dict(enumerate(lengths))
    for size, group in windows.items():
        totals = [sum(p.length for p in window) for window in group]
        assert all(total == size for total in totals) if size else all(total & total - 1 == 0 for total in totals)
    assert len(windows.get(0, [])) <= 11


def test_steps_cost_about_the_same():
    rng = random.Random(2)
    windows = pack_tiers([int(rng.lognormvariate(6, 1)) + 1 for _ in range(5000)])[2048]
    costs = [sum(p.length ** 2 for window in step for p in window) for step in deal_steps(windows, 32)]
    assert max(costs[:-1]) < 1.1 * min(costs[:-1])


def test_pieces_make_up_the_documents(spark, vocabulary):
    texts = [None, "", "a b c", "word " * 5000, "word " * 5000, "Ünï  côdé\n\n  x", *[f"text number {i} " * (i % 60) for i in range(300)]]
    docs = spark.createDataFrame([(i, t, 1, {"x": 1}) for i, t in enumerate(texts)] + [(2, "a b c", 1, None)],
                                 "doc_id long, text string, length int, ids map<string,int>").repartition(3)
    rows = pack_documents(docs, vocabulary, pool_ids=20_000).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        if i != 2:  # there twice
            want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
            own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
            assert b"".join(r.ids for r in own) == want and {r.doc_tokens for r in own} == {len(want) // 4}
            assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length * 4 == len(r.ids)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & n - 1 == 0 for n in sequences.values())  # so nothing is padded
    assert sum(r.length for r in rows if r.doc_id == 2) == 8


def test_no_documents(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
