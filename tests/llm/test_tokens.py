import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from franchise.llm import tokens
from franchise.llm.queries import tokenizer_path

# Made up for the test: characters and tokens that a cut in the wrong place would change.
PARTS = [*"abzAZ09 \n\t\r.,!?'\"<|>-_=^`~\x00", "'s", "'RE", "é", "É", "×", "÷", "Σ", "ς", "́", "̸", "̧", "İ", "ß",
         "中文", "“", "…", " ", "\u0085", "½", "٣", "😀", "한", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"]


@pytest.mark.parametrize("block", [7, 1 << 22])
def test_ids_are_those_of_the_tokenizer(monkeypatch, block):
    monkeypatch.setattr(tokens, "BLOCK", block)
    pick = random.Random(block)
    texts = ["".join(pick.choices(PARTS, k=pick.randrange(30))) for _ in range(1500)]
    coder, tokenizer = tokens.WordEncoder(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for at in range(0, len(texts), 50):
        some = texts[at:at + 50]
        for text, ids in zip(some, coder.encode(some, 1), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1], text


def test_null_is_an_empty_text():
    coder = tokens.WordEncoder(tokenizer_path())
    assert [ids.tolist() for ids in coder.encode([None, "", " "], 1)] == [[1]] * 3
    assert coder.encode([], 1) == []


def test_a_word_is_encoded_once_whatever_surrounds_it(monkeypatch):
    coder, encoded = tokens.WordEncoder(tokenizer_path()), []
    ids = coder._ids
    monkeypatch.setattr(coder, "_ids", lambda texts: encoded.extend(" ".join(texts).lower().split()) or ids(texts))
    first, second = coder.encode(["Roll, roll! (ROLL) roll.roll", "roll2roll"], 1)
    assert encoded.count("roll") == 1 and not [text for text in encoded if "roll" in text and text != "roll"]
    assert np.count_nonzero(first == second[0]) == 5
