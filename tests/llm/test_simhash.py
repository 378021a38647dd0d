import pytest
import xxhash

from franchise.llm import simhash
from franchise.llm.simhash import near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, prose


def mark(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("together", [simhash.TOGETHER, 4])
def test_equals_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(simhash, "TOGETHER", together)
    base = prose(1, 400)
    near = [base.replace(w, "other", 1) for w in base.split()[:60:2]]
    texts = ODD_TEXTS + [base, base, base.upper(), *near, *(prose(i, 3) for i in range(30)), *(prose(i, 60) for i in range(60))]
    marks = [mark(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            root[i] = min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    got = sorted(near_duplicates(documents(spark, texts)).collect())
    assert [(r.doc_id, r.mark % (1 << 64), r.component_id) for r in got] == list(zip(range(len(texts)), marks, root))


def test_chain_of_links_is_one_group(spark):
    from franchise.llm.components import connected_components
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "x long, y long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [None]).limit(0)).count() == 0
