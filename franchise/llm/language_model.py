"""Score texts with a smoothed word bigram model as a weighted automaton.

Words seen in training are states.  A bigram seen in training is an arc with
its smoothed log-probability; any other word is reached over the failure arc to
the root, which costs the state's backoff weight.  A text is scored in one pass
from left to right that carries the state.

Words not seen in training share the probability that is set aside for them by
their spelling, which a model of adjacent bytes learns from words seen once.

The model is as large as the corpus, so no task holds it whole.  Documents are
read in chunks.  Each chunk sends its distinct n-grams, hashed and sorted, to
the tasks that count their part of all n-grams, gets the corpus-wide counts
back and builds the automaton of its own words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from franchise.llm.storage import stored

# Weight of the less specific probability, in occurrences of the context.
MU = 5.0
CHUNK_TOKENS = 1 << 20
# Bytes of text whose n-grams one task counts, on average.
PART_BYTES = 1 << 24
# Tokens that no text can contain: the end of a text and the state before it.
END, START = b"", b" "
# The byte that closes each word where words are joined, and how many bytes can
# follow another: no capitals and no white space but this one.
GAP, LETTERS = b"\n", 256 - 26 - 6 + 1

# Texts of a chunk, and n-grams that it asks about.
CHUNK = "chunk long, tokens binary, lengths binary, train binary, words binary, ids array<{}>"
ASKED = "chunk long, level int, part long, keys binary, counts binary, once binary"


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _whole(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) ^ second
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _joined(words: Iterable[bytes]) -> bytes:
    return b"".join([w + GAP for w in words])


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


class Chunk:
    """Some documents as numbered words: ``words`` maps a word to its number,
    ``tokens`` are the words of all texts, each closed by ``END``."""

    def __init__(self) -> None:
        self.words = {END: 0, START: 1}
        self.tokens: list[np.ndarray] = []
        self.ids: list = []
        self.train: list[bool] = []
        self.size = 0

    def add(self, name, text: bytes | None, train: bool) -> None:
        number = self.words.setdefault
        found = np.array([number(w, len(self.words)) for w in (text or b"").lower().split()] + [0], np.int32)
        self.tokens.append(found)
        self.ids.append(name)
        self.train.append(train)
        self.size += len(found)

    def row(self, chunk: int, id_type: pa.DataType) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in self.tokens])
        parts = [_planes(np.concatenate(self.tokens)), _planes(lengths), np.array(self.train, bool).tobytes(), _joined(self.words)]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), *(pa.array([p], pa.binary()) for p in parts), pa.array([self.ids], pa.list_(id_type))],
            ["chunk", "tokens", "lengths", "train", "words", "ids"])


def _ask(part_bits: int):
    """Sorted n-gram keys of each chunk, with training counts, by part, and the
    words that the chunk has once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, *fields in (row for batch in batches for row in zip(*(c for c in batch.columns))):
            tokens, lengths, train, words = (f.as_py() for f in fields)
            tokens, lengths, words = _whole(tokens, "<i4"), _whole(lengths, "<i8"), words.split(GAP)[:-1]
            hashes = _hashes(words)
            train = np.frombuffer(train, bool)
            known = np.repeat(train, lengths)
            single = np.bincount(tokens[known], minlength=len(hashes))
            single[1] = train.sum()
            pairs, double = distinct_pairs(tokens, lengths, len(hashes), known)
            out = []
            for level, keys, counts in ((1, hashes, single), (2, _pair_keys(hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]), double)):
                order = np.argsort(keys)
                keys, counts = keys[order], counts[order].astype("<u4")
                parts = (keys >> np.uint64(64 - part_bits)).astype(np.int64) if part_bits else np.zeros(len(keys), np.int64)
                cuts = np.r_[0, np.flatnonzero(np.diff(parts)) + 1, len(keys)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    once = _joined(words[i] for i in order[a:b][counts[a:b] == 1].tolist()) if level == 1 else None
                    out.append((chunk.as_py(), level, int(parts[a]), _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b]), once))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             ["chunk", "level", "part", "keys", "counts", "once"])
    return run


def distinct_pairs(tokens: np.ndarray, lengths: np.ndarray, words: int, known: np.ndarray | None = None):
    """Sorted codes ``context * words + word`` of the bigrams, the first word of
    a text following ``START``, and how often each occurs where ``known``."""
    before = np.r_[1, tokens[:-1]].astype(np.int64)
    before[np.cumsum(lengths)[:-1]] = 1
    codes = before * words + tokens
    if known is None:
        return np.unique(codes), None
    pairs, place = np.unique(codes, return_inverse=True)
    return pairs, np.bincount(place[known], minlength=len(pairs))


def byte_pairs(words: bytes) -> np.ndarray:
    """Codes ``256 * byte before + byte`` of joined words, ``GAP`` before each."""
    data = np.frombuffer(words, np.uint8).astype(np.int64)
    return np.r_[ord(GAP), data[:-1]][:len(data)] * 256 + data


def spelling(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of each byte after each other, by code."""
    seen = np.zeros(1 << 16)
    seen[pairs] = counts
    seen = seen.reshape(256, 256)
    single = (seen.sum(0) + MU / LETTERS) / (seen.sum() + MU)
    return np.log10((seen + MU * single) / (seen.sum(1, keepdims=True) + MU)).ravel()


def word_scores(words: bytes, single: np.ndarray, tokens: int, once: int, spelled: np.ndarray) -> np.ndarray:
    """Log10 probability of each of the joined words, seen ``single`` times among
    ``tokens``, of which ``once`` occur once.  Over all possible words the
    probabilities add up to 1."""
    codes = byte_pairs(words)
    by_letters = np.add.reduceat(spelled[codes], np.r_[0, np.flatnonzero(codes % 256 == ord(GAP))[:-1] + 1])
    rare = (once + 1) / (tokens + 2) if tokens else 1.0
    # Long words are too improbable for anything but logarithms.
    scores = np.log10(rare) + by_letters
    seen = single > 0
    scores[seen] = np.log10((1 - rare) * single[seen] / max(tokens, 1) + 10 ** scores[seen])
    return scores


class BackoffAutomaton:
    """States are word numbers, and ``root`` where nothing is known of a word.
    ``unigram`` has log10 probabilities."""

    def __init__(self, single: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, unigram: np.ndarray, mu: float = MU):
        self.size = len(single)
        self.root = self.size
        self.unigram = unigram
        self.state = np.where(single > 0, np.arange(self.size), self.root)
        self.backoff = np.log10(np.r_[mu / (single + mu), 1.0])
        seen = pair_counts > 0
        self.arcs = np.r_[pairs[seen], np.iinfo(np.int64).max]
        context, word = np.divmod(pairs[seen], self.size)
        self.weights = np.r_[np.log10((pair_counts[seen] + mu * 10 ** unigram[word]) / (single[context] + mu)), 0.0]

    def scores(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each text; all texts advance by a word at once."""
        order = np.argsort(-lengths, kind="stable")
        first, ends = (np.cumsum(lengths) - lengths)[order], lengths[order]
        total = np.zeros(len(lengths))
        state = np.full(len(lengths), self.state[1])
        live = len(ends)
        for step in range(int(ends[0]) if len(ends) else 0):
            while ends[live - 1] <= step:
                live -= 1
            word, now = tokens[first[:live] + step], state[:live]
            code = now * self.size + word
            arc = np.searchsorted(self.arcs, code)
            follows = self.arcs[arc] == code
            total[:live] += np.where(follows, self.weights[arc], self.backoff[now] + self.unigram[word])
            state[:live] = self.state[word]
        out = np.empty(len(lengths))
        out[order] = total
        return out


def _counted(table: pa.Table) -> pa.Table:
    """Add up the counts of one part's n-grams and answer every chunk.  The first
    row also has the byte pairs of the words that training has once."""
    level, part = table["level"][0].as_py(), table["part"][0].as_py()
    asked = [np.cumsum(_whole(k.as_py(), "<u8"), dtype=np.uint64) for k in table["keys"]]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(place, np.concatenate([_whole(c.as_py(), "<u4") for c in table["counts"]])).astype(np.int64)
    ends = np.cumsum([len(a) for a in asked])
    answers = [_planes(counts[p].astype("<u8")) for p in np.split(place, ends[:-1])]
    start = np.uint64(xxhash.xxh64_intdigest(START))
    real = counts[keys != start] if level == 1 else counts[:0]
    n = len(asked)
    rare = []
    if level == 1:
        for own, p, words in zip(table["counts"], np.split(place, ends[:-1]), table["once"]):
            single = p[_whole(own.as_py(), "<u4") == 1]
            wanted = (counts[single] == 1) & (keys[single] != start)
            rare += [w for w, good in zip(words.as_py().split(GAP), wanted.tolist()) if good]
    pairs, times = np.unique(byte_pairs(_joined(rare)), return_counts=True)
    first = lambda x: pa.array([x.tolist()] + [None] * (n - 1), pa.list_(pa.int64()))
    return pa.table({"chunk": table["chunk"], "level": pa.array([level] * n, pa.int32()), "part": pa.array([part] * n, pa.int64()),
                     "counts": pa.array(answers, pa.binary()), "tokens": pa.array([int(real.sum())] * n),
                     "types": pa.array([int((real > 0).sum())] * n), "once": pa.array([int((real == 1).sum())] * n),
                     "pairs": first(pairs), "times": first(times)})


def score_texts(documents: DataFrame, train: str, doc_id: str = "doc_id", text: str = "text", mu: float = MU) -> DataFrame:
    """Score all texts with a model of those whose boolean column ``train`` is true.

    A-Z are lowered and texts are cut at ASCII white space; the end counts as a
    token.  Returns ``doc_id, n_tokens, n_known, train_tokens, base_score,
    score``: tokens seen in training, all training tokens, the log10 probability
    under additively smoothed unigrams, and under the model.  Words not seen in
    training share, by their spelling, the probability of words that training saw
    once.  Null texts are empty.  Rows of equal id each get a row.  Other columns are not read.
    """
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"),
                            F.coalesce(F.col(train), F.lit(False)).alias("train"))
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = (size // PART_BYTES).bit_length()
    kind = docs.schema["id"].dataType.simpleString()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chunk, id_type = TaskContext.get().partitionId() << 32, Chunk(), None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text, known in zip(*batch.columns):
                chunk.add(name.as_py(), text.as_py(), known.as_py())
                if chunk.size >= CHUNK_TOKENS:
                    yield chunk.row(number, id_type)
                    number, chunk = number + 1, Chunk()
        if chunk.size:
            yield chunk.row(number, id_type)

    read = stored(docs.mapInArrow(chunks, CHUNK.format(kind)))
    asked = read.select("chunk", "tokens", "lengths", "train", "words").mapInArrow(_ask(part_bits), ASKED)
    counted = stored(asked.groupBy("level", "part").applyInArrow(
        _counted, "chunk long, level int, part long, counts binary, tokens long, types long, once long, pairs array<long>, times array<long>"))
    totals = counted.where("level = 1").groupBy("part").agg(*(F.max(c).alias(c) for c in ("tokens", "types", "once")))
    tokens, types, once = (x or 0 for x in totals.select(F.sum("tokens"), F.sum("types"), F.sum("once")).first())
    letters = counted.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy("x.pairs").agg(
        F.sum("x.times")).collect()
    spelled = spelling(*np.array(letters, np.int64).reshape(-1, 2).T)

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, lengths = (_whole(texts[c][0].as_py(), kind) for c, kind in (("tokens", "<i4"), ("lengths", "<i8")))
        spellings = texts["words"][0].as_py()
        hashes = _hashes(spellings.split(GAP)[:-1])
        answers = answers.sort_by([("level", "ascending"), ("part", "ascending")])
        found = [np.concatenate([_whole(c.as_py(), "<u8") for c in answers.filter(pc.field("level") == level)["counts"]]).astype(np.int64)
                 for level in (1, 2)]
        pairs, _ = distinct_pairs(words, lengths, len(hashes))
        single, double = np.empty(len(hashes), np.int64), np.empty(len(pairs), np.int64)
        single[np.argsort(hashes)] = found[0]
        double[np.argsort(_pair_keys(hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]))] = found[1]
        unigram = word_scores(spellings, single, tokens, once, spelled)
        base = np.log10((single + 0.5) / (tokens + 0.5 * (types + 1)))
        first = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": texts["ids"][0].values, "n_tokens": pa.array(lengths),
            "n_known": pa.array(np.add.reduceat((single > 0)[words], first, dtype=np.int64)),
            "train_tokens": pa.array(np.full(len(lengths), tokens, np.int64)),
            "base_score": pa.array(np.add.reduceat(base[words], first)),
            "score": pa.array(BackoffAutomaton(single, pairs, double, unigram, mu).scores(words, lengths))})

    texts = read.select("chunk", "tokens", "lengths", "words", "ids").groupBy("chunk")
    return texts.cogroup(counted.select("chunk", "level", "part", "counts").groupBy("chunk")).applyInArrow(
        scored, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
