"""Compressed files of token ids, coded with static range asymmetric numerals.

A token file is a Parquet folder.  Each row is a segment: consecutive documents
in ascending id order, with one frequency table that all its blocks share.  The
blocks are coded apart from each other, each as many interleaved streams, so
they can be decoded in parallel; checkpoints let a reader start within a block,
and a checksum guards each block.

Segment bytes, little-endian: ``HEADER``; the symbols and their frequencies as
32-bit integers; a ``BLOCK`` record for each block; then the blocks.  A block
holds its checkpoints (step, position in the words, one 64-bit state for each
lane), the first at step 0, and then its 32-bit words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from franchise.llm.storage import broadcast_if_small
from franchise.llm.tokens import encoder

END = 1
MAGIC = b"TOKRANS1"
HEADER = struct.Struct("<8sQIIII")  # magic, tokens, symbols, precision bits, lanes, blocks
BLOCK = struct.Struct("<QQIII")  # first byte, bytes, tokens, CRC-32 of the tokens, checkpoints
LANES = 2048
BLOCK_TOKENS = 1 << 20
CHECKPOINT_STEPS = 256
SEGMENT_TOKENS = 1 << 22
LOW = np.uint64(1 << 31)


def frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Scale counts to frequencies of at least 1 that sum to a power of two."""
    bits = min(max(12, len(counts).bit_length() + 4), 30)
    scaled = 1 + (counts.astype(float) * ((1 << bits) - len(counts)) / counts.sum()).astype(np.int64)
    scaled[scaled.argmax()] += (1 << bits) - scaled.sum()
    return scaled, bits


def _encode_block(symbols: np.ndarray, freq: np.ndarray, first: np.ndarray, bits: int) -> tuple[bytes, int]:
    states = np.full(LANES, LOW)
    steps = -(-len(symbols) // LANES)
    words: list[np.ndarray] = []
    marks = []
    shift, down = np.uint64(63 - bits), np.uint64(32)
    for step in reversed(range(steps)):
        row = symbols[step * LANES:(step + 1) * LANES]
        x, f = states[:len(row)], freq[row]
        full = x >= f << shift
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> down, x)
        high, low = np.divmod(x, f)
        states[:len(row)] = (high << np.uint64(bits)) + low + first[row]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, len(words), states.astype("<u8").tobytes()))
    words.reverse()
    ends = np.r_[0, np.cumsum([len(w) for w in words])]
    heads = [struct.pack("<II", step, ends[steps - done]) + held for step, done, held in reversed(marks)]
    return b"".join(heads) + np.concatenate(words).tobytes(), len(heads)


def encode_segment(ids: np.ndarray) -> bytes:
    """Code at least one token id as a segment."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    places = (np.cumsum(counts > 0) - 1)[ids]
    freq, bits = frequencies(counts[symbols])
    first = np.r_[0, np.cumsum(freq)[:-1]].astype(np.uint64)
    blocks, table = [], []
    cuts = range(0, len(ids), BLOCK_TOKENS)
    at = HEADER.size + 8 * len(symbols) + BLOCK.size * len(cuts)
    for cut in cuts:
        data, marks = _encode_block(places[cut:cut + BLOCK_TOKENS], freq.astype(np.uint64), first, bits)
        some = ids[cut:cut + BLOCK_TOKENS]
        table.append(BLOCK.pack(at, len(data), len(some), zlib.crc32(some.astype("<u4").tobytes()), marks))
        blocks.append(data)
        at += len(data)
    head = HEADER.pack(MAGIC, len(ids), len(symbols), bits, LANES, len(blocks))
    return b"".join([head, symbols.astype("<u4").tobytes(), freq.astype("<u4").tobytes(), *table, *blocks])


class Segment:
    """Reads a segment as a whole, by block, or from a checkpoint on."""

    def __init__(self, data: bytes):
        magic, self.tokens, n, self.bits, self.lanes, blocks = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        self.data = data
        self.symbols = np.frombuffer(data, "<u4", n, HEADER.size)
        freq = np.frombuffer(data, "<u4", n, HEADER.size + 4 * n)
        self.owner = np.repeat(np.arange(n, dtype=np.uint32), freq)
        self.freq = freq.astype(np.uint64)
        self.first = np.cumsum(self.freq) - self.freq
        self.blocks = [BLOCK.unpack_from(data, HEADER.size + 8 * n + BLOCK.size * b) for b in range(blocks)]

    def block(self, number: int, checkpoint: int = 0) -> np.ndarray:
        """Token ids of a block from one of its checkpoints to its end.  A whole
        block is held against its checksum."""
        at, size, tokens, crc, marks = self.blocks[number]
        head = 8 + 8 * self.lanes
        step, word = struct.unpack_from("<II", self.data, at + head * checkpoint)
        states = np.frombuffer(self.data, "<u8", self.lanes, at + head * checkpoint + 8).copy()
        words = np.frombuffer(self.data, "<u4", (size - head * marks) // 4, at + head * marks).astype(np.uint64)
        out = np.empty(tokens - step * self.lanes, np.uint32)
        bits, mask, up = np.uint64(self.bits), np.uint64((1 << self.bits) - 1), np.uint64(32)
        for done in range(0, len(out), self.lanes):
            x = states[:min(self.lanes, len(out) - done)]
            slot = x & mask
            row = self.owner[slot]
            out[done:done + len(x)] = row
            x = self.freq[row] * (x >> bits) + slot - self.first[row]
            empty = np.flatnonzero(x < LOW)
            x[empty] = x[empty] << up | words[word:word + len(empty)]
            word += len(empty)
            states[:len(x)] = x
        ids = self.symbols[out]
        # Undone to the end, every stream is back where coding began.
        if (states != LOW).any() or not checkpoint and zlib.crc32(ids.tobytes()) != crc:
            raise ValueError(f"block {number} is damaged")
        return ids

    def ids(self) -> np.ndarray:
        return np.concatenate([self.block(b) for b in range(len(self.blocks))])


def write_token_files(documents: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                      end: int = END) -> None:
    """Write every document's ids, followed by ``end``, in ascending id order.

    Null and empty texts consist of ``end``.  Rows of equal id follow each other
    in text order; a null id comes first.  Other columns are not read.  ``path``
    must not exist yet.
    """
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        number = TaskContext.get().partitionId() << 32
        names: list = []
        held: list[np.ndarray] = []
        size, id_type = 0, None

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([names], pa.list_(id_type)), pa.array([[len(x) for x in held]], pa.list_(pa.int64())),
                 pa.array([size]), pa.array([encode_segment(np.concatenate(held))], pa.binary())],
                ["segment", "ids", "lengths", "tokens", "data"])

        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 2000):
                some = batch.slice(at, 2000)
                for name, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist(), end)):
                    names.append(name)
                    held.append(ids)
                    size += len(ids)
                    if size >= SEGMENT_TOKENS:
                        yield segment()
                        names, held, size, number = [], [], 0, number + 1
        if held:
            yield segment()

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id", "text")
    coded = ordered.mapInArrow(run, f"segment long, ids array<{kind}>, lengths array<long>, tokens long, data binary")
    coded.write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files: how many ids all
    documents before it have, and its own as little-endian unsigned 32-bit
    integers.  Raises an error for a damaged block."""
    files = spark.read.parquet(path)
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each few million tokens.
    starts = files.select("segment", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, lengths, data, start in zip(*batch.columns):
                ids = Segment(data.as_py()).ids()
                ends = np.cumsum(lengths.values.to_numpy())
                firsts = ends - lengths.values.to_numpy()
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    parts = [ids[a:b].tobytes() for a, b in zip(firsts[some], ends[some])]
                    yield pa.RecordBatch.from_arrays(
                        [names.values[some], pa.array(firsts[some] + start.as_py()), pa.array(parts, pa.binary())],
                        ["doc_id", "start", "ids"])

    kind = files.schema["ids"].dataType.elementType.simpleString()
    placed = files.join(broadcast_if_small(starts), "segment").select("ids", "lengths", "data", "start")
    return placed.mapInArrow(run, f"doc_id {kind}, start long, ids binary")
