import numpy as np
import pytest
from tokenizers import Tokenizer

from franchise.llm import token_files
from franchise.llm.queries import tokenizer_path
from franchise.llm.token_files import Segment, encode_segment, read_token_files, write_token_files
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("size", [1, 5, 2048, 2049, 300_000])
def test_segment_round_trip(monkeypatch, size):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 100_000)
    monkeypatch.setattr(token_files, "CHECKPOINT_STEPS", 8)
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 49_000).astype(np.uint16)
    data = encode_segment(ids)
    segment = Segment(data)
    assert (segment.ids() == ids).all()
    for number, block in enumerate(segment.blocks):
        whole = segment.block(number)
        for mark in range(block[4]):
            assert (segment.block(number, mark) == whole[mark * 8 * segment.lanes:]).all()


def test_damage_is_noticed():
    data = bytearray(encode_segment(np.arange(5000) % 700))
    data[-9] ^= 1
    with pytest.raises(ValueError):
        Segment(bytes(data)).ids()


def test_files_round_trip(spark, tmp_path):
    texts = ODD_TEXTS + [prose(i, 50) for i in range(60)]
    write_token_files(documents(spark, texts).repartition(5), f"{tmp_path}/tokens", tokenizer_path())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    at = 0
    for i, r in enumerate(sorted(read_token_files(spark, f"{tmp_path}/tokens").collect())):
        want = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, at, want)
        at += len(want)
    assert i == len(texts) - 1


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, [None]).limit(0), f"{tmp_path}/none", tokenizer_path())
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
