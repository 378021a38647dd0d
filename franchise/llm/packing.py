"""Pack documents into fixed training windows next to what they resemble.

Documents are dealt into shards of neighbours, each with an inverted BM25 index
over token ids.  A shard takes one unused document after another as a seed,
asks its index for the most similar unused ones and fills the seed's window
with them.  Document frequencies are counted over the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.llm.storage import stored
from franchise.llm.tokens import encoder

WINDOW = 2048
END = 1
K1, B = 1.2, 0.75
# Documents in a shard's index, and its most tokens unless one document has more.
SHARD_DOCS = 2048
SHARD_TOKENS = 1 << 22
# Most telling terms of a seed that its search uses.
QUERY_TERMS = 24
# Tokens a task packs, on average.
TASK_TOKENS = 1 << 23


def tokenized(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end: int = END) -> DataFrame:
    """``id, place, n, ids`` per document: ids as little-endian unsigned
    integers and ``place``, the smallest hash of adjacent ids, which documents
    with much text in common tend to share."""
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                ids = encode(some.column(1).to_pylist(), end)
                places = []
                for x in ids:
                    wide = x.astype(np.uint32)
                    pairs = (wide[:-1] * np.uint32(2654435761) ^ wide[1:]) * np.uint32(2246822519)
                    places.append(int(pairs.min()) if len(pairs) else 0)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(places, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary())], ["id", "place", "n", "ids"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, place long, n long, ids binary")


def distinct(ids: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Each of ``ids`` once, without sorting them.  ``last`` has a place for
    every possible id and is overwritten."""
    places = np.arange(len(ids))
    last[ids] = places
    return ids[last[ids] == places]


def term_documents(tokens: DataFrame, kind: str, vocabulary: int) -> np.ndarray:
    """In how many documents each token id occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[distinct(np.frombuffer(text, kind), last)] += 1
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "docs"])

    counts = np.zeros(vocabulary, np.int64)
    for term, docs in tokens.select("ids").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        counts[term] = docs
    return counts


class Index:
    """BM25 postings of one shard."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, average: float):
        lengths = np.array([len(d) for d in docs])
        keys = np.concatenate([d.astype(np.int64) * len(docs) + i for i, d in enumerate(docs)])
        keys, counts = np.unique(keys, return_counts=True)
        terms, self.docs = np.divmod(keys, len(docs))
        self.weights = idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.docs] / average))
        self.first = np.searchsorted(terms, np.arange(len(idf) + 1))
        self.idf, self.size, self.last = idf, len(docs), np.zeros(len(idf), np.int64)

    def neighbours(self, query: np.ndarray) -> np.ndarray:
        """Documents that share telling terms with the query, the best first."""
        terms = np.sort(distinct(query, self.last))
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.idf[terms], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms]
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), self.size)
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


class Packer:
    """Fill windows shard by shard; ``rows`` gets ``document, start, length,
    sequence, offset`` for each piece."""

    def __init__(self, window: int):
        self.window, self.sequence = window, 0
        self.open: list[tuple] = []
        self.space = window

    def _put(self, doc, start: int, length: int) -> Iterator[tuple]:
        self.open.append((doc, start, length))
        self.space -= length
        if not self.space:
            yield from self._close(self.window)

    def _close(self, size: int) -> Iterator[tuple]:
        """Give out the first ``size`` tokens of the open window as a sequence."""
        offset, rest = 0, []
        for doc, start, length in self.open:
            here = min(length, size - offset)
            if here:
                yield doc, start, here, self.sequence, offset
            if here < length:
                rest.append((doc, start + here, length - here))
            offset += here
        self.open, self.space = rest, self.window - sum(x[2] for x in rest)
        self.sequence += 1

    def shard(self, docs: list, ids: list[np.ndarray], idf: np.ndarray, average: float) -> Iterator[tuple]:
        """Pack all tokens of a shard; what fills no window stays open."""
        index = Index(ids, idf, average)
        start = np.zeros(len(docs), np.int64)
        left = np.array([len(x) for x in ids])
        for i in np.flatnonzero(left >= self.window):
            for _ in range(left[i] // self.window):
                yield docs[i], int(start[i]), self.window, self.sequence, 0
                self.sequence += 1
                start[i] += self.window
            left[i] -= start[i]

        def take(i: int, most: int) -> Iterator[tuple]:
            length, at = int(min(left[i], most)), int(start[i])
            start[i] += length
            left[i] -= length
            yield from self._put(docs[i], at, length)

        for seed in range(len(docs)):
            while left[seed]:
                yield from take(seed, self.space)
                if self.space == self.window:
                    continue
                near = index.neighbours(ids[seed])
                near = near[left[near] > 0]
                at = 0
                while self.space < self.window:
                    # The next best that fits as a whole.
                    fits = left[near[at:]] <= self.space
                    step = int(fits.argmax()) if len(fits) else 0
                    if not len(fits) or not fits[step]:
                        break
                    yield from take(near[at + step], self.space)
                    at += step + 1
                rest = near[left[near] > 0]
                if self.space < self.window and len(rest):
                    yield from take(rest[0], self.space)

    def finish(self) -> Iterator[tuple]:
        """Cut the last open window into powers of two, which need no padding."""
        while self.open:
            yield from self._close(1 << ((self.window - self.space).bit_length() - 1))


def pack(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
         end: int = END) -> DataFrame:
    """Pack all documents, each followed by the id ``end``, into sequences of
    ``window`` tokens; the last tokens of each task form shorter sequences whose
    lengths are powers of two.

    Returns a row per piece: ``doc_id, start, length, doc_tokens, sequence_id,
    offset`` and ``ids``, little-endian unsigned 32-bit integers.  Null and empty
    texts consist of the end id.  Rows of equal id are packed as documents of
    their own.  Other columns are not read.
    """
    coder = encoder(tokenizer)
    kind, vocabulary = coder.kind.str, max(coder.tokenizer.get_vocab_size(), end + 1)
    tokens = stored(tokenized(documents, tokenizer, doc_id, text, end))
    count, total = tokens.select(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    docs = term_documents(tokens, kind, vocabulary)
    idf = np.log1p((count - docs + 0.5) / (docs + 0.5))
    average = total / max(count, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window)
        base = TaskContext.get().partitionId() << 40

        def rows(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            some: list[tuple] = []
            for (name, ids), start, length, sequence, offset in pieces:
                some.append((name, start, length, len(ids), base + sequence, offset,
                             ids[start:start + length].astype("<u4").tobytes()))
                if len(some) == 2000:
                    yield batch_of(some)
                    some = []
            if some:
                yield batch_of(some)

        def batch_of(some: list[tuple]) -> pa.RecordBatch:
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        held: list[tuple] = []
        size = 0
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(ids.as_py(), kind)
                if held and (len(held) == SHARD_DOCS or size + len(ids) > SHARD_TOKENS):
                    yield from rows(packer.shard(held, [x[1] for x in held], idf, average))
                    held, size = [], 0
                held.append((name, ids))
                size += len(ids)
        if held:
            yield from rows(packer.shard(held, [x[1] for x in held], idf, average))
            yield from rows(packer.finish())

    id_kind = tokens.schema["id"].dataType.simpleString()
    dealt = tokens.repartitionByRange(max(1, math.ceil(total / TASK_TOKENS)), "place", "id").sortWithinPartitions("place", "id")
    return dealt.select("id", "ids").mapInArrow(
        run, f"doc_id {id_kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
