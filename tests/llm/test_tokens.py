"""Token counts and token files against the tokenizer itself."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtally.llm.token_counts import count_tokens
from logtally.llm.token_files import pack, read_tokens, unpack, write_tokens
from logtally.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import odd_rows

import pyarrow as pa

NAMES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def ids_of(name: str, texts: list) -> list[list[int]]:
    found = Tokenizer.from_file(tokenizer_path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in found]


@pytest.mark.parametrize("name", NAMES)
def test_pieces_give_the_ids_of_whole_texts(name):
    texts = ["a  b", " ", "", None, "\n\n a", "a  b", "x <|endoftext|> y<|endoftext|>z", "it's 's 'll", "a \x1c b",
             "日本 語 テ", "e ́x", "a\r\nb \n c", "Σας ΟΔΟΣ", "ñ ñ a", " a b c", *[r[1] for r in odd_rows()]]
    encoder = Encoder(tokenizer_path(name))
    for _ in range(2):  # the second time all pieces are known
        ids, first = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == ids_of(name, texts)
    assert encoder.count(pa.array(texts)).tolist() == [len(x) for x in ids_of(name, texts)]


@pytest.mark.parametrize("name", NAMES)
def test_a_word_is_encoded_once_whatever_follows_it(name):
    encoder = Encoder(tokenizer_path(name))
    texts = ["One word, a word. a word! a word9 a word's a word", "x<|endoftext|>y <|endoftext|>, it's 'll,'ve"]
    ids, _ = encoder.encode(pa.array(texts[:1]))
    assert sorted(encoder.known.to_pylist()) == [b" a", b" word", b"!", b"'s", b",", b".", b"9", b"One"]
    assert ids.tolist() == ids_of(name, texts[:1])[0]
    ids, first = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == ids_of(name, texts)


@pytest.mark.parametrize("name", NAMES)
def test_full_memory_is_emptied(name, monkeypatch):
    monkeypatch.setattr("logtally.llm.tokens.REMEMBERED", 6)
    encoder = Encoder(tokenizer_path(name))
    for text in ("one two three", "two three four, five", "six one, two three four five seven eight", "one two", ""):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(name, [text])[0]


def test_counts(documents, nothing):
    rows = odd_rows()
    expected = Counter((r[0], len((r[1] or "").encode()), len(ids), len(ids) > 512)
                       for r, ids in zip(rows, ids_of(NAMES[0], [r[1] for r in rows])))
    assert Counter(map(tuple, count_tokens(documents, tokenizer_path(NAMES[0])).collect())) == expected
    assert count_tokens(nothing, tokenizer_path(NAMES[0])).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for start, stop in ((0, 1001), (0, 0), (13, 14), (500, 777), (1000, 1001)):
        assert unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files_round_trip(spark, documents, nothing, scratch):
    path = os.path.join(scratch, "tokens")
    write_tokens(documents, path, tokenizer_path(NAMES[1]), end_id=2)
    found = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    rows = sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    at = 0
    for row, got, ids in zip(rows, found, ids_of(NAMES[1], [r[1] for r in rows]), strict=True):
        assert (got.doc_id, got.start, got.n_tokens) == (row[0], at, len(ids) + 1)
        assert np.frombuffer(got.ids, "<u4").tolist() == [*ids, 2]
        at += len(ids) + 1
    write_tokens(nothing, path + "-none", tokenizer_path(NAMES[1]), end_id=2)
    assert read_tokens(spark, path + "-none").count() == 0
