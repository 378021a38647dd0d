"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints within ``radius`` bits agree in all but ``radius`` of any more
blocks their bits are cut into.  They are therefore grouped by every choice of
the remaining blocks, and only members of a group are compared.  The comparison
is bit-sliced: 64 fingerprints form a block stored as 64 bit planes, and one
fingerprint is held against all of them at once with carry-save counters.  A
group too large for one task is cut into parts, and every two parts meet in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.llm.components import connected_components
from franchise.llm.storage import broadcast_if_small, stored

BITS = 64
SHINGLE = 4
RADIUS = 4
SEED = 42
# Average number of fingerprints in a group that the choice of blocks aims at.
GROUP = 128
# Most fingerprints of one group that a task compares, on average.
TOGETHER = 1 << 17
# Pairs of a fingerprint and a block that are compared at once.
PAIRS = 1 << 17


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text: A-Z lowered, cut at ASCII white space, a bit set where
    over half of the hashes of its word shingles, repeats included, have it.
    No words give 0; fewer words than a shingle form one."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "mark"])
    return run


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """``id, mark`` per document, the fingerprint as a signed 64-bit integer."""
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    return docs.mapInArrow(_fingerprints(shingle), f"id {docs.schema['id'].dataType.simpleString()}, mark long")


def within(marks: np.ndarray, planes: np.ndarray, query: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """For each pair of ``marks[query]`` and ``block``, a 64-bit word with a one
    for every member of the block within ``radius`` bits.

    ``planes[j, b]`` holds bit ``j`` of the 64 members of block ``b``.  Counters
    for all members are kept as bit planes too; a pair leaves the comparison
    once all members of its block exceed the radius.
    """
    depth = radius.bit_length()
    near = np.zeros(len(query), np.uint64)
    live = np.arange(len(query))
    wanted, at = marks[query], block
    counters = [np.zeros(len(query), np.uint64) for _ in range(depth)]
    over = np.zeros(len(query), np.uint64)
    for bit in range(BITS):
        carry = planes[bit, at] ^ (np.uint64(0) - ((wanted >> np.uint64(bit)) & np.uint64(1)))
        for k in range(depth):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            # Members whose counter is above the radius, read from the highest plane down.
            above, equal = np.zeros_like(over), ~np.zeros_like(over)
            for k in reversed(range(depth)):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    above |= equal & counters[k]
                    equal &= ~counters[k]
            far = over | above
            keep = np.flatnonzero(~far)
            if len(keep) < len(live):
                live, wanted, at, over, far = live[keep], wanted[keep], at[keep], over[keep], far[keep]
                counters = [c[keep] for c in counters]
            if not len(live):
                return near
    near[live] = ~far
    return near


def _forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees in ``root`` along the links ``a``-``b``."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def _linked(keys: np.ndarray, marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` bits among fingerprints of
    equal key, at most one for each fingerprint.  ``keys`` is sorted."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    blocks = -(-sizes // 64)
    start = np.r_[0, np.cumsum(blocks)]
    place = np.arange(len(keys)) - np.repeat(first, sizes)
    own = np.repeat(start[:-1], sizes) + place // 64
    member = np.full((start[-1], 64), -1, np.int64)
    member[own, place % 64] = np.arange(len(keys))
    planes = np.empty((BITS, start[-1]), np.uint64)
    filled = np.where(member >= 0, marks[member], 0)
    for bit in range(BITS):
        ones = ((filled >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
        planes[bit] = np.packbits(ones, axis=1, bitorder="little").view("<u8")[:, 0]
    root = np.arange(len(keys))
    later = np.repeat(start[1:], sizes) - own
    ends = np.cumsum(later)
    at = 0
    while at < len(keys):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
        query = np.repeat(np.arange(at, stop), later[at:stop])
        block = own[query] + np.arange(len(query)) - np.repeat(ends[at:stop] - later[at:stop] - done, later[at:stop])
        near = within(marks, planes, query, block, radius)
        hit = np.flatnonzero(near)
        for some in np.array_split(hit, len(hit) // 16384 + 1):
            bits = np.unpackbits(near[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, column = np.nonzero(bits)
            other = member[block[some][row], column]
            mine = query[some][row]
            real = other > mine
            _forest(root, mine[real], other[real])
        at = stop
    hung = np.flatnonzero(root != np.arange(len(keys)))
    return marks[hung], marks[root[hung]]


def _compared(radius: int):
    """Compare sorted rows group by group; a group that spans batches is held
    until its last row."""
    def links(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        a, b = _linked(keys, marks.view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, marks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            last = int(np.searchsorted(keys, keys[-1]))
            if held and (last or held[0][0][-1] != keys[-1]):
                head = int(np.searchsorted(keys, held[0][0][-1], "right"))
                held.append((keys[:head], marks[:head]))
                yield links(*map(np.concatenate, zip(*held)))
                held, keys, marks, last = [], keys[head:], marks[head:], last - head
            if last > 0:
                yield links(keys[:last], marks[:last])
            held.append((keys[max(last, 0):], marks[max(last, 0):]))
        if held:
            yield links(*map(np.concatenate, zip(*held)))
    return run


def _group_keys(count: int, radius: int) -> list[int]:
    """Bit masks of the block choices: the fewest blocks whose groups hold about
    ``GROUP`` of ``count`` evenly spread fingerprints."""
    for blocks in range(radius + 1, BITS + 1):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        bits = (blocks - radius) * (BITS // blocks)
        if count <= GROUP << bits or blocks >= radius + 6:
            parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
            return [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    raise ValueError("radius leaves no bits to group by")


def _in_parts(keyed: DataFrame) -> DataFrame:
    """Replace the key of each group of over ``TOGETHER`` rows ``mark, key`` by
    one key for every two of its parts, under which the members of both meet."""
    large = stored(keyed.groupBy("key").count().where(F.col("count") > TOGETHER).select(
        "key", F.ceil(2 * F.col("count") / TOGETHER).alias("parts")))
    own = F.pmod(F.xxhash64("mark"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64(
        F.col("key"), F.least(own, other), F.greatest(own, other)))
    return keyed.join(broadcast_if_small(large), "key", "left").select("mark", F.explode(
        F.when(F.col("parts").isNull(), F.array("key")).otherwise(pairs)).alias("key"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most
    ``radius`` differing bits.

    Returns ``doc_id, mark, component_id``: the fingerprint as a signed integer
    and the smallest id that can be reached.  Null and blank texts share the
    fingerprint 0.  Rows of equal id each get a row.  Equal fingerprints are
    merged before any comparison, so a group of copies costs one comparison.
    Other columns are not read.
    """
    marked = stored(fingerprints(documents, doc_id, text, shingle))
    distinct = stored(marked.groupBy("mark").agg(F.min("id").alias("first")))
    masks = _group_keys(distinct.count(), radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = distinct.select("mark", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("mark").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"))
    links = (_in_parts(keyed).repartition("key").sortWithinPartitions("key").select("key", "mark")
             .mapInArrow(_compared(radius), "a long, b long").distinct())
    roots = connected_components(links)
    named = distinct.join(roots, distinct.mark == roots.node, "left").select(
        "mark", "first", F.coalesce("component", "mark").alias("root"))
    # Stored, so that the joins can split a large group or a common fingerprint.
    named = stored(named)
    lowest = stored(named.groupBy("root").agg(F.min("first").alias("component_id")))
    groups = stored(named.join(lowest, "root").select("mark", "component_id"))
    return marked.join(groups, "mark").select(F.col("id").alias("doc_id"), "mark", "component_id")
