"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import compress
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Pieces of text whose ids a process remembers before it starts afresh.
REMEMBERED = 1_500_000
# Bytes that are cut into pieces at once, unless they hold no white space.
BLOCK = 1 << 22
# Kinds of bytes.  Pieces end where the kind changes, but not beside OTHER.
SPACE, LETTER, DIGIT, MARK, OTHER = range(5)


class WordEncoder:
    """Encode texts with a tokenizer that drops white space, ignores case, cuts
    between letters, digits and punctuation and marks the last id of a run of
    letters.

    A text's ids are then those of its pieces in order.  Each distinct piece is
    encoded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.plain = np.full(256, OTHER, np.uint8)
        # An apostrophe may belong to letters.
        for chars, kind in ((" \n", SPACE), (ascii_letters, LETTER), (digits, DIGIT), (punctuation.replace("'", ""), MARK)):
            self.plain[list(chars.encode())] = kind
        # Special tokens are found within any text, in their own case only.
        self.guarded = self.plain.copy()
        self.guarded[list(b"".join(self.special))] = OTHER
        mark = json.loads(self.tokenizer.to_str())["model"]["end_of_word_suffix"]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True
        self.pieces: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[bytes]) -> None:
        # The lower case of a letter may hold more than letters.
        letters = [text.isalpha() and (text.isascii() or text.lower().isalpha()) for text in b"\n".join(pieces).decode().split("\n")]
        runs, others = list(compress(pieces, letters)), [piece for piece, run in zip(pieces, letters) if not run]
        for at in range(0, len(runs), 200):
            # Runs of letters are encoded as one text, whose ids are cut at the marked ones.
            some = runs[at:at + 200]
            ids = self._ids([b" ".join(some).decode()])[0]
            ends = ((np.flatnonzero(self.last[ids]) + 1) * self.kind.itemsize).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                self.pieces.update(zip(some, [data[a:b] for a, b in zip([0, *ends], ends)]))
            else:
                others += some
        self.pieces.update(zip(others, [ids.tobytes() for ids in self._ids([piece.decode() for piece in others])]))

    def _block(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``data``, and how many of them lie before each of ``ends``."""
        lower = data.lower()
        marked = any(token.lower() in lower for token in self.special)
        raw = np.frombuffer(data if marked else lower, np.uint8)
        kinds = (self.guarded if marked else self.plain)[raw]
        # Latin letters with accents take two bytes, the first of them C3.
        accented = np.flatnonzero(raw == 0xC3)
        accented = accented[(raw[accented + 1] != 0x97) & (raw[accented + 1] != 0xB7)]
        kinds[accented] = kinds[accented + 1] = LETTER

        first = np.ones(len(raw), bool)
        a, b = kinds[:-1], kinds[1:]
        first[1:] = (a != b) & ((np.maximum(a, b) != OTHER) | (np.minimum(a, b) == SPACE))
        filled = kinds != SPACE
        starts = np.flatnonzero(first[filled])
        text = raw[filled]
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(text))), pa.py_buffer(text)]).dictionary_encode()
        distinct, which = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()

        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        known = list(map(self.pieces.get, distinct))
        if None in known:
            self._learn([piece for piece, ids in zip(distinct, known) if ids is None])
            known = [self.pieces[piece] if ids is None else ids for piece, ids in zip(distinct, known)]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.kind.itemsize
        counts = sizes[which]
        before = np.append(0, np.cumsum(counts))
        place = np.repeat((np.cumsum(sizes) - sizes)[which] - before[:-1], counts) + np.arange(before[-1])
        ids = np.frombuffer(b"".join(known), self.kind)[place]
        filled_before = np.cumsum([np.count_nonzero(filled[a:b]) for a, b in zip([0, *ends], ends)], dtype=np.int64)
        return ids, before[np.searchsorted(starts, filled_before)]

    def encode(self, texts: list[str | None], end: int) -> list[np.ndarray]:
        """Ids of each text followed by ``end``.  Null is an empty text."""
        texts = [(t or "").encode() + b"\n" for t in texts]
        data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
        blocks, bounds = [np.zeros(0, self.kind)], [np.zeros(1, np.int64)]
        at = total = 0
        while at < len(data):
            to = max(data.rfind(b" ", at, at + BLOCK), data.rfind(b"\n", at, at + BLOCK))
            to = (to if to >= 0 else data.index(b"\n", at)) + 1
            ids, places = self._block(data[at:to], ends[(ends > at) & (ends <= to)] - at)
            blocks.append(ids)
            bounds.append(places + total)
            at, total = to, total + len(ids)
        ids, bounds, stop = np.concatenate(blocks), np.concatenate(bounds).tolist(), np.array([end], self.kind)
        return [np.concatenate([ids[a:b], stop]) for a, b in zip(bounds, bounds[1:])]


@cache
def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
