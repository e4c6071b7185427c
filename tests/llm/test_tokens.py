"""Token files: exact round trips against the tokenizer itself."""

import os
import random
import tempfile
import zlib

import numpy as np
import pytest

from stockweave.llm.coder import decode_ids, encode_ids
from stockweave.llm.tokens import WordEncoder, read_index, read_tokens, write_tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(65_536)), [65_535, 0] * 3000,
                                 random.Random(1).choices(range(300), k=9000), random.Random(2).choices(range(65_536), k=9000)])
def test_coder_round_trip(ids):
    assert decode_ids(*encode_ids(np.array(ids, np.int64))).tolist() == ids


def test_damage_is_noticed():
    counts, blocks = encode_ids(np.arange(3000) % 700)
    n, checksum, code = blocks[1]
    with pytest.raises(ValueError, match="block 1"):
        decode_ids(counts, [blocks[0], (n, checksum, code[:8] + bytes([code[8] ^ 1]) + code[9:])])


def test_code_is_smaller_than_that_of_general_compression():
    ids = np.random.default_rng(3).zipf(1.3, 200_000) % 20_000
    counts, blocks = encode_ids(ids)
    assert len(counts) + sum(len(code) for _, _, code in blocks) < 0.9 * len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_files_hold_the_tokenizer_s_ids(spark, small):
    if not os.path.exists(VOCABULARY):
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    from tokenizers import Tokenizer
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    rows += [(-1, None), (10_000, ""), (10_001, " \n\t "), (10_002, "It's  'quoted' <|endoftext|>x É \x1c\x85 y"),
             (10_003, "long words " * 50_000), (10_004, "same"), (10_004, "same")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, start string")
    path = tempfile.mkdtemp(prefix="stockweave-run-") + "/tokens"
    write_tokens(docs.repartition(5), path, VOCABULARY, segment_ids=20_000)
    tokenizer, start, want = Tokenizer.from_file(VOCABULARY), 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc, start, ids))
        start += len(ids)
    assert sorted((r.doc_id, r.start, r.ids) for r in read_tokens(spark, path).collect()) == want
    index = sorted(tuple(r) for r in read_index(spark, path).collect())
    assert index == [(d, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, s, i in want]


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="stockweave-run-") + "/tokens"
    write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), path, VOCABULARY)
    assert read_index(spark, path).count() == 0


def test_words_get_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer
    rng, encoder, plain = random.Random(6), WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    parts = [*"aBzé.,'-1", "İ", "İ.", "ß", "ŉ", "יִ", "中", " ", " ", " ", "\n", "don't", "it's", "<|endoftext|>", "%%%", "!", "_", "7"]
    texts = ["", "İ.", "AYDINLIĞI, İ, ", *["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(6000)]]
    for _ in range(2):  # the second time from memory
        assert [x.tolist() for x in encoder.ids(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
