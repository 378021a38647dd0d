import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from franchise.llm import language_model
from franchise.llm.language_model import MU, score_texts
from tests.llm.rows import ODD_TEXTS, documents, prose


def brute(texts, train):
    cut = [(t or "").encode().lower().split() + [b""] for t in texts]
    single = Counter(w for i, d in enumerate(cut) if train(i) for w in d)
    double = Counter(p for i, d in enumerate(cut) if train(i) for p in zip([None, *d], d))
    n, v = sum(single.values()), len(single)
    rare = (sum(c == 1 for c in single.values()) + 1) / (n + 2)
    rare_words = [b"\n" + w + b"\n" for w, c in single.items() if c == 1]
    pairs = Counter(p for w in rare_words for p in zip(w, w[1:]))
    after, before = Counter(), Counter()
    for (a, b), c in pairs.items():
        before[a] += c
        after[b] += c

    def spelled(w):
        flat = {b: (after[b] + MU / 225) / (sum(after.values()) + MU) for b in w}
        return math.prod((pairs[a, b] + MU * flat[b]) / (before[a] + MU) for a, b in zip(w, w[1:]))

    context = Counter(single) + Counter({None: sum(map(train, range(len(texts))))})
    out = []
    for d in cut:
        base = sum(math.log10((single[w] + 0.5) / (n + 0.5 * (v + 1))) for w in d)
        flat = {w: (1 - rare) * single[w] / n + rare * spelled(b"\n" + w + b"\n") for w in set(d)}
        score = sum(math.log10((double[a, b] + MU * flat[b]) / (context[a] + MU)) for a, b in zip([None, *d], d))
        out.append((len(d), sum(single[w] > 0 for w in d), n, base, score))
    return out


@pytest.mark.parametrize("part_bytes", [1 << 25, 1 << 14])
def test_equals_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 1000)
    texts = ODD_TEXTS + [prose(i % 30, 40 + i) for i in range(60)]
    docs = documents(spark, texts).withColumn("known", F.col("doc_id") % 5 != 1)
    got = sorted(score_texts(docs, "known").collect())
    for i, (row, want) in enumerate(zip(got, brute(texts, lambda i: i % 5 != 1), strict=True)):
        assert row[0] == i and tuple(row)[1:] == pytest.approx(want, rel=1e-9)


def test_unseen_words_share_their_probability(spark):
    unseen = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "bcdfghjklm"]
    docs = documents(spark, [f"{a}n" for a in "abcdefghijklmnopqrstuvwxyz"] + unseen + ["x" * 5000])
    rows = score_texts(docs.withColumn("known", F.col("doc_id") < 26), "known").where("doc_id >= 26").collect()
    assert all(math.isfinite(r.score) and r.n_known == 1 for r in rows)
    assert 0 < sum(10 ** r.score for r in rows) < 1


def test_no_training_text_and_empty_table(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("known", F.lit(None).cast("boolean"))
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in score_texts(docs, "known").collect())
    assert score_texts(docs.limit(0), "known").count() == 0
