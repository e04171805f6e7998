import hashlib
import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from telemetra.llm.bpe import Vocabulary, encode_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(json.load(open(PATH, encoding="utf-8")))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def odd_texts():
    pick = random.Random(2)
    letters = ["abcdefghijklmnopqrstuvwxyz", "aeinrst", "ab", "!?.-*", "äéßñøÅ", "日本語中文", "0123456789", "ΣΑςσ",
               "\U0001F600\U0001F1E9", "'sdlrevtm ", "é Å‍", "\t\n  \x1c\x85　﻿ x"]
    texts = ["".join(pick.choices(pick.choice(letters), k=pick.choice([1, 2, 3, 8, 20, 90]))) for _ in range(3000)]
    texts += [" ".join(pick.sample(texts, 5)) for _ in range(300)]
    return texts + ["", " ", "<|endoftext|>a<|startoftext|> B<|endoftext|", "a" * 9000, "ha" * 3000 + "!" * 3000,
                    "İSTANBUL ǅ", "don't WE'LL", "\x00\x7f�"]


def test_same_ids_and_text_as_the_library(vocabulary, library):
    for text in odd_texts():
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(vocabulary.encode(text), "<u4").tolist()
        assert ids == expected, text[:80]
        assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_every_character_class_matches(vocabulary, library):
    import unicodedata
    # Characters that newer Unicode versions added may be unassigned for one side.
    known = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cs", "Cn")]
    differ = []
    for start in range(0, len(known), 500):
        text = " ".join(f"a{c}1" for c in known[start:start + 500])
        if np.frombuffer(vocabulary.encode(text), "<u4").tolist() != library.encode(text, add_special_tokens=False).ids:
            differ += [hex(ord(c)) for c in known[start:start + 500]
                       if np.frombuffer(vocabulary.encode(f"a{c}1"), "<u4").tolist()
                       != library.encode(f"a{c}1", add_special_tokens=False).ids]
    assert not differ


def test_readable_text_round_trip(vocabulary):
    ids = np.frombuffer(vocabulary.encode("Größe\n日本 x<|endoftext|>"), "<u4").tolist()
    assert "".join(vocabulary.readable(ids)) == "größe 日本 x <|endoftext|>"


def test_tokens_leave_while_a_long_word_still_comes(vocabulary):
    taken = 0

    def symbols():
        nonlocal taken
        for taken in range(10_000):
            yield "abcdefgh"[taken % 8]

    next(vocabulary.word_tokens(symbols()))
    assert taken < 10 * vocabulary.longest


def test_documents(documents, library):
    rows = [(1, "Hello WORLD"), (1, None), (None, ""), (2, "x" * 100_000)]
    got = encode_documents(documents(rows), PATH).collect()
    assert [r.doc_id for r in got] == [1, 1, None, 2]
    for (_, text), r in zip(rows, got):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert encode_documents(documents([]), PATH).count() == 0
