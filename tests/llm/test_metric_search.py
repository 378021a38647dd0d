import numpy as np

from franchise.llm.metric_search import Tree, build_index, build_pages, search, whole_vectors


def brute(rows, top=20):
    out = {}
    for q, x in rows:
        if q % 20 == 0:
            found = sorted((-int(np.dot(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
            out[q] = [(i, -s) for s, i in found[:top]]
    return out


def test_equals_brute_force_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(700)] + [(1000 + i, [0.5] * 8) for i in range(60)]
    bad = [(2000, None), (2020, []), (2040, [None] * 8), (2060, [float("nan")] * 8), (2080, [float("inf")] + [0.0] * 7), (2100, [1.0, 2.0])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    vectors = whole_vectors(table)
    got = {}
    for r in sorted(search(vectors.where("id % 20 = 0"), build_index(vectors)).collect()):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got == brute([(i, np.floor(np.array(x) * 64).astype(int)) for i, x in rows])


def test_tree_skips_pages_that_are_too_far():
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (40, 6))
    vectors = (centres[rng.integers(0, 40, 20_000)] + rng.integers(-3, 4, (20_000, 6))).astype(np.int64)
    names = ("page", "above", "pivot", "radius", "apart", "level", "ids", "vectors", "away")
    tree = Tree([dict(zip(names, p)) for p in build_pages(np.arange(20_000), vectors)])
    opened = []
    tree.leaves = type("Counted", (dict,), {"__getitem__": lambda self, k: opened.append(k) or dict.__getitem__(self, k)})(tree.leaves)
    for q in range(0, 200, 20):
        ids, scores = tree.search(q, vectors[q], 5)
        want = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)[:5]
        assert list(zip((-scores).tolist(), ids.tolist())) == want
    assert len(opened) < 0.5 * 10 * len(tree.leaves)


def test_empty_table(spark):
    none = whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert search(none, build_index(none)).count() == 0


def test_repeated_rows_take_one_place(spark):
    rows = [(i, [100 - i, 1]) for i in range(30)] + [(1, [99, 1])] * 40
    vectors = spark.createDataFrame(rows, "id long, vector array<long>")
    got = search(vectors.where("id = 0"), build_index(vectors)).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(1, 21))
