"""Tests that the dynamic programming BPE encoder matches the ids of the ``tokenizers`` library."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stintlab.llm.arrays import TextBatch
from stintlab.llm.bpe import BpeCodec, decode_documents, encode_documents
from stintlab.llm.tokenizing import (
    DEFAULT_FILE,
    LibraryEncoder,
    PieceCache,
    TokenizerFile,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_sentences

TOKENIZER_FILES = [DEFAULT_FILE, "byte_bpe_50k.json"]
FRAGMENTS = [
    *"a aa the ing ! !!! ... 's 'S 'll ' 12 </w>".split(),
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|>".split(),
    *"É e\u0301 J\u030c İ ΟΣ ß ẞ µ ª ½ ² 語 😀 \u1112\u1161 \u212a \u00ad \ufeff".split(),
    *" \t\n\0\x1c\x85\xa0\u2003\u200b",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@cache
def codec(name: str) -> BpeCodec:
    return BpeCodec(TokenizerFile(Path(os.environ["TOKENIZER_DIR"], name).read_text()))


def assert_matches_library_encoder(name: str, texts: list[str]) -> None:
    bpe_codec = codec(name)
    tokenizer = codec(name).file.library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = bpe_codec.encode(TextBatch.of(texts))
    assert encoded.to_pylist() == expected
    assert bpe_codec.decode(encoded).to_pylist() == [
        tokenizer.decode(ids, False) for ids in expected
    ]
    assert (
        LibraryEncoder(bpe_codec.file).encode(TextBatch.of(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1))
def test_matches_library_on_arbitrary_text(name, texts):
    assert_matches_library_encoder(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_matches_library_on_repeats_concatenated_tokens_and_long_word(name):
    rng = random.Random(5)
    tokens = sorted(
        token.removesuffix("</w>") for token in codec(name).file.library.get_vocab()
    )
    repeats = [
        unit * count
        for unit in ("a", "o", "!", ".", "ha", "-", "😂")
        for count in range(70)
    ]
    concatenated = [" ".join("".join(rng.choices(tokens, k=3)) for _ in range(5000))]
    assert_matches_library_encoder(
        name, [*repeats, *concatenated, "".join(rng.choices("aehnrst", k=50_000))]
    )


def test_matches_library_on_latin_characters_in_varied_contexts():
    templates = ("{0}", "a{0}b", "!{0}?", "1{0}{0}2", "'{0}")
    texts = [
        template.format(chr(code_point))
        for code_point in range(600)
        for template in templates
    ]
    assert_matches_library_encoder(DEFAULT_FILE, texts)


def test_full_cache_evicts_entries_and_returns_correct_results():
    piece_cache = PieceCache(capacity=10, longest_piece=2)
    for start in range(0, 120, 3):
        pieces = [b"%d" % number for number in range(start, start + 5)]
        assert piece_cache.recall(pieces, lambda misses: [p * 2 for p in misses]) == [
            p * 2 for p in pieces
        ]
        assert len(piece_cache.known) <= 10


def test_encode_documents_handles_edge_case_rows(spark):
    tokenizer = codec(DEFAULT_FILE).file.library
    long_text = generate_sentences(random.Random(6), 20_000)
    pairs = [
        (1, None),
        (2, ""),
        (3, "It's 42°!"),
        (3, "It's 42°!"),
        (None, "x"),
        (4, long_text),
    ]
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in pairs
    ]
    actual = encode_documents(documents(spark, pairs), with_decoded=True)
    assert_same_rows(
        collect_rows(actual),
        [(n, ids, tokenizer.decode(ids, False)) for n, ids in expected],
    )
    assert encode_documents(documents(spark, [])).isEmpty()


def test_byte_level_round_trip_is_lossless_and_skips_unknown_ids(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[1]))
    text = "  Tabs\tand 語 stay.\r\n"
    invalid_rows = spark.sql("VALUES (2, NULL), (3, array(NULL, -5, 64, 999999))")
    encoded = encode_documents(documents(spark, [(1, text)]), path).union(invalid_rows)
    assert_same_rows(
        collect_rows(decode_documents(encoded, path)), [(1, text), (2, ""), (3, "a")]
    )
