"""Shared encoder utilities: tokenizer loading, and caching to encode each distinct word once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stintlab import files
from stintlab.llm.arrays import (
    NOT_SPACE,
    TextBatch,
    WordBatch,
    lengths_to_offsets,
    build_byte_class_table,
    list_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "word_bpe_49k.json"
TOKEN_ID = np.dtype(np.int32)

# The JSON config that identifies a tokenizer that lowercases text and drops all whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_MAX_FILE_BYTES = 64 << 20
_PLAIN_WORD = re.compile(rb"[a-z]+")
_PUNCTUATION = build_byte_class_table(rb"[!-/:-@\[-`{-~]")
# In UTF-8, no combining mark starts with a lower byte.
_COMBINING_MARK_LEAD_BYTE = 0xCC


class TokenizerFile:
    """The content of a tokenizer JSON file. Each process builds the tokenizer lazily."""

    def __init__(self, content: str) -> None:
        self.content = content
        config = json.loads(content)
        added_tokens = config["added_tokens"]
        self.added_tokens = tuple(token["content"] for token in added_tokens)
        # Whether whitespace-separated pieces can be encoded independently and concatenated.
        self.splits_at_spaces = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(token.split() == [token] for token in self.added_tokens)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> TokenizerFile:
        """Read a file from any file system. Defaults to the word BPE in ``$TOKENIZER_DIR``."""
        if path is None:
            if TOKENIZER_DIR_ENV_VAR not in os.environ:
                raise RuntimeError(
                    f"give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}"
                )
            path = f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{DEFAULT_FILE}"
        fs, hadoop_path = files.resolve(spark, path)
        if fs.getFileStatus(hadoop_path).getLen() > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        stream = fs.open(hadoop_path)
        try:
            return cls(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "library"}

    @cached_property
    def library(self) -> Tokenizer:
        """The Hugging Face ``Tokenizer`` for this file, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class PieceCache:
    """Caches the packed token ids of short text pieces, evicting the newest half when full.

    Frequent words tend to appear early, so the oldest entries are the most useful.
    """

    def __init__(self, capacity: int = 600_000, longest_piece: int = 48) -> None:
        self.capacity = capacity
        self.longest_piece = longest_piece
        self.known: dict[bytes, bytes] = {}

    def recall(
        self, pieces: Sequence[bytes], encode: Callable[[list[bytes]], Sequence[bytes]]
    ) -> list[bytes]:
        """Return the packed ids of distinct pieces, calling ``encode`` once for all cache misses."""
        ids = list(map(self.known.get, pieces))
        miss_indices = [i for i, packed in enumerate(ids) if packed is None]
        if len(self.known) + len(miss_indices) > self.capacity:
            while len(self.known) > self.capacity // 2:
                self.known.popitem()
        for i, packed in zip(miss_indices, encode([pieces[i] for i in miss_indices])):
            ids[i] = packed
            if len(pieces[i]) <= self.longest_piece:
                self.known[pieces[i]] = packed
        return ids


def to_id_lists(packed: TextBatch) -> pa.ListArray:
    """View packed token ids as an Arrow list array."""
    return list_array(
        packed.bounds // TOKEN_ID.itemsize, np.frombuffer(packed.data, TOKEN_ID)
    )


def _split_into_pieces(texts: TextBatch, added_tokens: Sequence[str]) -> WordBatch:
    """Split texts on ASCII whitespace, minimizing distinct pieces without changing the token ids.

    Also split where ASCII punctuation follows a letter, and lowercase letters up front unless a
    combining mark might follow. Neither step is safe inside an added token.
    """
    lowercased = texts.data.lower()
    if any(token.encode().lower() in lowercased for token in added_tokens):
        return texts.words(NOT_SPACE)
    original = np.frombuffer(texts.data, np.uint8)
    data = np.frombuffer(lowercased, np.uint8).copy()
    before_accents = np.flatnonzero(original[1:] >= _COMBINING_MARK_LEAD_BYTE)
    data[before_accents] = original[before_accents]
    punct_idx = np.flatnonzero(np.frombuffer(lowercased.translate(_PUNCTUATION), bool))
    split_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    return TextBatch(data.tobytes(), texts.bounds).words(NOT_SPACE, split_idx)


def encode_by_pieces(
    texts: TextBatch,
    tokenizer_file: TokenizerFile,
    cache: PieceCache,
    encode: Callable[[list[bytes]], Sequence[bytes]],
) -> pa.ListArray:
    """Encode texts by concatenating per-piece ids. Requires ``tokenizer_file.splits_at_spaces``."""
    words = _split_into_pieces(texts, tokenizer_file.added_tokens)
    indices, unique_pieces = words.numbered()
    pieces = unique_pieces.to_numpy(zero_copy_only=False).tolist()
    ids = TextBatch.of(
        pa.array(cache.recall(pieces, encode), pa.large_binary()).take(indices)
    )
    return to_id_lists(TextBatch(ids.data, ids.bounds[words.bounds]))


class LibraryEncoder:
    """Encodes text with Hugging Face ``tokenizers``, without adding special tokens."""

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        self.file = tokenizer_file
        self.memory = PieceCache()

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.file.splits_at_spaces:
            return encode_by_pieces(texts, self.file, self.memory, self._encode_pieces)
        encode = self.file.library.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.strings()]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces, skipping normalization and pre-tokenization for plain a-z words."""
        tokenize = self.file.library.model.tokenize
        matches = list(map(_PLAIN_WORD.fullmatch, pieces))
        fallback_ids = iter(
            self._encode_fully(
                [p for p, is_plain in zip(pieces, matches) if not is_plain]
            )
        )
        return [
            (
                array("i", [token.id for token in tokenize(piece.decode())]).tobytes()
                if is_plain
                else next(fallback_ids)
            )
            for piece, is_plain in zip(pieces, matches)
        ]

    def _encode_fully(self, pieces: list[bytes]) -> list[bytes]:
        words = [piece.decode(errors="replace") for piece in pieces]
        encoding = self.file.library.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        packed = np.array(encoding.ids, TOKEN_ID).tobytes()
        return list(TextBatch(packed, TOKEN_ID.itemsize * lengths_to_offsets(counts)))
