"""Exact search for the highest inner products with an M-tree.

Vectors of one length are dealt into shards, and each shard is stored as a tree
of pages.  A page has a pivot, a covering radius and its distance to the pivot
above it; its vectors keep their distances to the pivot.  One more coordinate
gives all vectors of a shard the same norm, so that the highest inner products
are the nearest neighbours.  A search opens the most promising page first and
uses the stored distances to pass over pages and vectors by the triangle
inequality, without computing their distances.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from franchise.llm.storage import stored

TOP = 20
PAGE = 512
FANOUT = 16
# Vectors in a shard and queries in a block, on average.
SHARD_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 12

PAGE_ROW = "dim int, shard int, page int, above int, pivot binary, radius double, apart double, level double, ids binary, vectors binary, away binary"


def _split(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Cut rows into groups around evenly picked pivots; equal halves where the
    pivots can't tell them apart."""
    fanout = min(FANOUT, -(-len(rows) // PAGE))
    pivots = points[rows[np.linspace(0, len(rows) - 1, fanout).astype(int)]]
    nearest = (np.square(pivots).sum(1) - 2 * points[rows] @ pivots.T).argmin(1)
    groups = [rows[nearest == i] for i in range(fanout)]
    groups = [g for g in groups if len(g)]
    return groups if max(map(len, groups)) <= 0.9 * len(rows) else np.array_split(rows, 2)


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[tuple]:
    """Pages of one shard: ``page, above, pivot, radius, apart, level, ids,
    vectors, away``.  Only leaves hold vectors; the first page is the root."""
    norms = np.square(vectors.astype(float)).sum(1)
    level = float(norms.max())
    points = np.c_[vectors, np.sqrt(level - norms)]
    pages, number = [], count()
    todo = [(np.arange(len(ids)), -1, None)]
    while todo:
        rows, above, pivot_above = todo.pop()
        pivot = points[rows].mean(0)
        away = np.sqrt(np.square(points[rows] - pivot).sum(1))
        page = next(number)
        apart = 0.0 if pivot_above is None else float(np.sqrt(np.square(pivot - pivot_above).sum()))
        leaf = len(rows) <= PAGE
        held = (ids[rows].tobytes(), vectors[rows].tobytes(), away.tobytes()) if leaf else (None, None, None)
        pages.append((page, above, pivot.tobytes(), float(away.max()), apart, level, *held))
        if not leaf:
            todo += [(group, page, pivot) for group in _split(points, rows)]
    return pages


class Tree:
    """The pages of a shard, ready for searches."""

    def __init__(self, pages: list[dict]):
        pages = sorted(pages, key=lambda p: p["page"])
        self.level = pages[0]["level"]
        self.pivots = np.stack([np.frombuffer(p["pivot"]) for p in pages])
        self.radius = np.array([p["radius"] for p in pages])
        self.apart = np.array([p["apart"] for p in pages])
        above = np.array([p["above"] for p in pages])
        self.below = [np.flatnonzero(above == i) for i in range(len(pages))]
        self.leaves = {}
        for p in pages:
            if p["ids"] is not None:
                ids = np.frombuffer(p["ids"], np.int64)
                vectors = np.frombuffer(p["vectors"], np.int64).reshape(len(ids), -1)
                # Floating point is exact, and faster, while all sums stay below 2 ** 53.
                self.leaves[p["page"]] = ids, vectors.astype(float) if self.level < 2.0 ** 52 else vectors, np.frombuffer(p["away"])

    def search(self, own: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best vectors except those of id ``own``, ties to
        smaller ids."""
        norm = float(np.square(query.astype(float)).sum())
        # Distances are rounded, so bounds are given this much room.
        room = 1e-6 * (1 + np.sqrt(norm + self.level))
        exact = query.astype(float) if max(norm, self.level) < 2.0 ** 52 else query
        point = np.r_[query.astype(float), 0.0]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        reach = np.inf
        open_pages = [(0.0, 0, float(np.sqrt(np.square(self.pivots[0] - point).sum())))]
        while open_pages:
            bound, page, distance = heapq.heappop(open_pages)
            if bound > reach:
                break
            if page in self.leaves:
                names, vectors, away = self.leaves[page]
                near = np.abs(distance - away) <= reach
                if not near.all():
                    names, vectors = names[near], vectors[near]
                found = vectors @ exact
                if len(ids) == top:
                    good = found >= scores[-1]
                    if not good.any():
                        continue
                    names, found = names[good], found[good]
                other = names != own
                ids, scores = np.r_[ids, names[other]], np.r_[scores, found[other].astype(np.int64)]
                best = np.lexsort((ids, -scores))[:top]
                ids, scores = ids[best], scores[best]
                if len(ids) == top:
                    reach = np.sqrt(max(norm + self.level - 2.0 * float(scores[-1]), 0.0)) + room
                continue
            below = self.below[page]
            below = below[np.abs(distance - self.apart[below]) - self.radius[below] <= reach]
            distances = np.sqrt(np.square(self.pivots[below] - point).sum(1))
            for child, far, radius in zip(below.tolist(), distances.tolist(), self.radius[below].tolist()):
                if far - radius <= reach:
                    heapq.heappush(open_pages, (far - radius, child, far))
        return ids, scores


def _built(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    vectors = np.stack(table["vector"].to_numpy()).reshape(len(ids), -1)
    dim, shard = table["dim"][0].as_py(), table["shard"][0].as_py()
    rows = [(dim, shard, *p) for p in build_pages(ids, vectors)]
    types = [pa.int32()] * 4 + [pa.binary()] + [pa.float64()] * 3 + [pa.binary()] * 3
    names = [c.split()[0] for c in PAGE_ROW.split(", ")]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*rows), types)})


def build_index(vectors: DataFrame) -> DataFrame:
    """Store ``id, vector`` rows, longs and arrays of longs, as pages.  Repeated
    rows are stored once, so that they take one place in a result."""
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    dealt = vectors.select("id", "vector").distinct().select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    return stored(dealt.groupBy("dim", "shard").applyInArrow(_built, PAGE_ROW))


def search(queries: DataFrame, index: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` indexed vectors of highest inner product for each query.

    ``queries`` has ``id, vector`` like the indexed rows; vectors of other
    lengths and of the query's own id don't count.  Returns ``query_id, rank,
    vec_id, score``, ties to smaller ids.  Queries are taken in blocks; each
    block meets each shard in a task of its own, which passes on ``top`` rows a
    query.
    """
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    shards = index.select("dim", "shard").distinct().toDF("dim", "shard")
    asked = queries.select("id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    asked = asked.join(F.broadcast(shards), "dim")
    pages = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def found(wanted: pa.Table, held: pa.Table) -> pa.Table:
        rows = []
        if wanted.num_rows and held.num_rows:
            tree = Tree(held.to_pylist())
            for own, query in zip(wanted["id"].to_pylist(), wanted["vector"].to_numpy()):
                ids, scores = tree.search(own, np.asarray(query, np.int64), top)
                rows.append((np.full(len(ids), own), ids, scores))
        parts = [np.concatenate(c) for c in zip(*rows)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, parts))))

    cell = ("dim", "shard", "block")
    hits = asked.groupBy(*cell).cogroup(pages.groupBy(*cell)).applyInArrow(found, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 64) -> DataFrame:
    """``id, vector`` with each component x as floor(scale * x).  Rows without an
    id, and vectors that are null, empty or hold a null or non-finite component,
    are left out."""
    rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("x") > 0) & finite).select(
        "id", F.transform("x", lambda v: F.floor(v * scale)).alias("vector"))
