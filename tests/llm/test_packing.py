import os

from tokenizers import Tokenizer

from franchise.llm.packing import pack
from franchise.llm.queries import tokenizer_path
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_every_token_lies_in_one_piece_without_padding(spark):
    texts = ODD_TEXTS + [prose(i, 20 + 37 * i % 900) for i in range(80)] + [prose(5, 4000)] * 3
    rows = pack(documents(spark, texts), tokenizer_path(), window=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length > 0
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        data = b"".join(ids for _, ids in sorted(pieces[i]))
        assert data == b"".join(x.to_bytes(4, "little") for x in want)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 256 or at.bit_count() == 1
    assert os.path.exists(tokenizer_path())


def test_similar_documents_share_windows(spark):
    topics = [[prose(100 * t + i, 12) for i in range(6)] for t in range(20)]
    texts = [" ".join(topics[i % 20][(i // 20 + j) % 6] for j in range(4)) for i in range(120)]
    rows = pack(documents(spark, texts), tokenizer_path(), window=512).collect()
    together = {}
    for r in rows:
        together.setdefault(r.sequence_id, set()).add(r.doc_id % 20)
    assert sum(map(len, together.values())) / len(together) < 3


def test_empty_table(spark):
    assert pack(documents(spark, [None]).limit(0), tokenizer_path()).count() == 0
