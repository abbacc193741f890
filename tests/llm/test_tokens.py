"""Token automaton against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import odd_documents, odd_texts
from txnwatch.llm.tokens import TokenAutomaton, decode_tokens, encode_texts, read_vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def automaton():
    return TokenAutomaton(read_vocabulary())


def ids(tokens: bytes) -> list[int]:
    return np.frombuffer(tokens, "<u4").tolist()


def test_ids_equal_the_library(library, automaton):
    rng = random.Random(3)
    points = [c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    letters = "aaaabceehhilnnorsttuu  .,'\n\t-0123<|>éèßñ"
    texts = [t for t in odd_texts() if t] + ["a" * n for n in range(1, 70)] + ["ab" * 500, " " * 300, "=" * 999, "x<|endoftext|>y <|endoftext|>", "<|endoftext|><|endoftext|", "I'll we've 'S"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(3000)]
    texts += ["".join(map(chr, rng.choices(points[:3000] if i % 2 else points, k=30))) for i in range(2000)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(automaton.encode(text)) == want, text
        assert automaton.decode(automaton.encode(text)) == library.decode(want, skip_special_tokens=False)


def test_documents_survive_the_round_trip(spark):
    docs, vocabulary = odd_documents(spark), read_vocabulary()
    encoded = encode_texts(docs, vocabulary)
    rows = decode_tokens(encoded, vocabulary).collect()
    assert len(rows) == docs.count() and all(r.text == (r.row["row"]["text"] or "") for r in rows)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_long_words_take_one_pass(library, automaton):
    # Made-up words without any space, as in scripts that write none or in binary data.
    for word in ["=" * 20_000, "語り" * 5_000, "".join(random.Random(5).choices("abcdefgh", k=20_000))]:
        assert ids(automaton.encode(word)) == library.encode(word, add_special_tokens=False).ids
    assert not any(len(word) >= 64 for word in automaton.words)


def test_merges_out_of_order_are_refused(automaton):
    merges = [(0, 1, 2), (2, 0, 3)]
    with pytest.raises(ValueError, match="order"):
        automaton._compile(merges[::-1])
