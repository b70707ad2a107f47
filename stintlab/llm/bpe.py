"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is
(Berglund and van der Merwe, 2023). So of the tokens that a prefix ends with, exactly one is
compatible with the last token of the preceding prefix. The encoder finds candidate suffixes with an
Aho-Corasick automaton, stores the compatible one, and backtracks from the end of the word. This
takes time linear in the word length.
"""

from __future__ import annotations

import json
import re
import weakref
from array import array
from collections.abc import Sequence
from functools import cached_property, lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stintlab.llm.arrays import TextBatch, lengths_to_offsets, list_array, struct_array
from stintlab.llm.tasks import apply_array_udf, apply_text_udf
from stintlab.llm.tokenizing import (
    WORD_PATTERN,
    PieceCache,
    TokenizerFile,
    encode_by_pieces,
    to_id_lists,
)

# The byte-level alphabet maps printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 32 or 127 <= byte <= 160 or byte == 173
]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
# Code point offset that distinguishes a byte's end-of-word symbol from its regular symbol.
_WORD_END = 512
_LATIN_WORD_REGEX = regex.compile(WORD_PATTERN)


class MergeTable:
    """A BPE model. Tokens are indexed with base symbols first, then merges in rank order."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence, end_of_word_suffix: str = ""
    ) -> None:
        self.end_shift = _WORD_END if end_of_word_suffix else 0
        alphabet = [_BYTE_TO_CODEPOINT.get(byte, byte) for byte in range(256)]
        symbols = {chr(symbol): chr(symbol) for symbol in alphabet}
        symbols |= {
            chr(symbol) + end_of_word_suffix: chr(symbol + self.end_shift)
            for symbol in alphabet
        }
        if not symbols.keys() <= vocabulary.keys():
            raise ValueError("the vocabulary must have a token for every byte")
        token_to_index = {name: index for index, name in enumerate(symbols)}
        patterns = list(symbols.values())
        self.n_symbols = len(symbols)
        self.parts: list[tuple[int, int] | None] = [None] * self.n_symbols
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in token_to_index or not token_to_index.keys() >= {
                left,
                right,
            }:
                raise ValueError("each merge must make a new token from two older ones")
            token_to_index[left + right] = len(token_to_index)
            self.parts.append((token_to_index[left], token_to_index[right]))
            patterns.append(
                patterns[token_to_index[left]] + patterns[token_to_index[right]]
            )
        self.merged = {pair: token for token, pair in enumerate(self.parts) if pair}
        self.ids = [vocabulary[name] for name in token_to_index]
        self.lengths = [len(pattern) for pattern in patterns]
        # Avoid a reference cycle through the cache so the table is freed as soon as it is unused.
        self.fits_after = lru_cache(1 << 16)(
            partial(MergeTable.compatible, weakref.proxy(self))
        )

        self.suffixes = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        reachable: list[bool] = []
        for token, pair in enumerate(self.parts):
            parts_reachable = not pair or all(reachable[part] for part in pair)
            reachable.append(parts_reachable and (not pair or not self._torn(*pair)))
            if reachable[token]:
                self.suffixes.add_word(patterns[token], token)
        self.suffixes.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding two concatenated tokens yields the same two tokens."""
        return (left, right) not in self.merged and not self._torn(left, right)

    def _torn(self, left: int, right: int) -> bool:
        """Return whether a merge across the token boundary applies before both are fully merged.

        Merges at the boundary are undone in reverse rank order. For merges of equal rank, the
        leftmost takes priority.
        """
        while left >= self.n_symbols or right >= self.n_symbols:
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                rank_limit = right + 1
                right = self.parts[right][0]
            if self.merged.get((left, right), rank_limit) < rank_limit:
                return True
        return False

    def encode(self, word: str) -> bytes:
        """Return the packed token ids of a non-empty word given in the byte-level alphabet."""
        lengths = self.lengths
        is_compatible = self.fits_after
        last_tokens = [-1] * len(word)
        for end, token in self.suffixes.iter(
            word[:-1] + chr(ord(word[-1]) + self.end_shift)
        ):
            if last_tokens[end] < 0:
                prev_end = end - lengths[token]
                if prev_end < 0 or is_compatible(last_tokens[prev_end], token):
                    last_tokens[end] = token
        ids, end = array("i"), len(word) - 1
        while end >= 0:
            ids.append(self.ids[last_tokens[end]])
            end -= lengths[last_tokens[end]]
        ids.reverse()
        return ids.tobytes()


class BpeCodec:
    """A byte-level BPE codec that matches the tokenizers library given the same tokenizer file.

    Only normalization and pre-tokenization, which depend on Unicode tables, are delegated to the
    library, and Latin-1 pieces bypass it entirely. Tables are built once per worker.
    """

    def __init__(self, tokenizer_file: TokenizerFile) -> None:
        config = json.loads(tokenizer_file.content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.decoder = (config["decoder"] or {}).get("type")
        unsupported = [
            model.get(o)
            for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[o]
            for token in added_tokens
            for o in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [
            token["normalized"] and config["normalizer"] for token in added_tokens
        ]
        if (
            model["type"] != "BPE"
            or self.decoder not in (None, "ByteLevel")
            or any(unsupported)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.file = tokenizer_file
        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.memory = PieceCache(capacity=300_000)
        self._unicode_steps = json.dumps(
            {**config, "model": {"vocab": {}, "merges": []}}
        )
        self._decoded = self._decoded_tokens(model["vocab"] | self.added)

    def _decoded_tokens(self, vocabulary: dict[str, int]) -> pa.Array:
        decoded: list[bytes | None] = [None] * (max(vocabulary.values()) + 1)
        char_to_byte = {
            chr(_BYTE_TO_CODEPOINT.get(byte, byte)): byte for byte in range(256)
        }
        for token, token_id in vocabulary.items():
            is_byte_level = self.decoder and char_to_byte.keys() >= set(token)
            decoded[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        return pa.array(decoded, pa.binary())

    @cached_property
    def _table(self) -> MergeTable:
        model = json.loads(self.file.content)["model"]
        return MergeTable(
            model["vocab"], model["merges"], model.get("end_of_word_suffix") or ""
        )

    @cached_property
    def _unicode(self) -> Tokenizer:
        return Tokenizer.from_str(self._unicode_steps)

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if self.file.splits_at_spaces:
            return encode_by_pieces(texts, self.file, self.memory, self._encode_pieces)
        return to_id_lists(
            TextBatch.of([self._encode_text(text) for text in texts.strings()])
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        return [self._encode_text(piece.decode(errors="replace")) for piece in pieces]

    def _encode_text(self, text: str) -> bytes:
        parts = self.added_pattern.split(text)
        if len(parts) == 1:
            return b"".join(map(self._table.encode, self._words(text)))
        return b"".join(
            (
                array("i", [self.added[part]]).tobytes()
                if index % 2
                else self._encode_text(part)
            )
            for index, part in enumerate(parts)
        )

    def _words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into words in the byte-level alphabet."""
        if self.file.splits_at_spaces and text.isprintable():
            if text.isascii():
                return (
                    [text.lower()]
                    if text.isalpha()
                    else _LATIN_WORD_REGEX.findall(text.lower())
                )
            if max(text) <= "\xff":
                words = _LATIN_WORD_REGEX.findall(text.lower())
                return [
                    word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    for word in words
                ]
        if self._unicode.normalizer is not None:
            text = self._unicode.normalizer.normalize_str(text)
        return [word for word, _ in self._unicode.pre_tokenizer.pre_tokenize_str(text)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, including special tokens. Unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._decoded.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._decoded)))
        )
        valid_indices = np.flatnonzero(tokens.is_valid())
        offsets = np.searchsorted(
            valid_indices,
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        separator = b"" if self.decoder else b" "
        joined = pc.binary_join(list_array(offsets, tokens.drop_null()), separator)
        return (
            pa.array(TextBatch.of(joined).strings())
            if self.decoder
            else joined.cast(pa.string())
        )


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, and optionally the text ``decoded`` from them.

    ``tokenizer_path`` defaults to the word BPE file in ``$TOKENIZER_DIR``. No truncation or padding
    is applied. Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Null
    and duplicate document ids pass through unchanged, and empty input yields no rows.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(
        BpeCodec(TokenizerFile.read(spark, tokenizer_path))
    )

    def encode_batch(texts: TextBatch) -> pa.Array:
        ids = codec.value.encode(texts)
        decoded = {"decoded": codec.value.decode(ids)} if with_decoded else {}
        return struct_array(ids=ids, **decoded)

    encoded = apply_text_udf(
        encode_batch, "ids array<int>" + (", decoded string" if with_decoded else "")
    )
    return docs.select("doc_id", encoded.alias("coded")).select("doc_id", "coded.*")


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from each row's ``ids``.

    A null or empty list decodes to an empty string. Null or unknown token ids are skipped.
    """
    spark = encoded.sparkSession
    codec = spark.sparkContext.broadcast(
        BpeCodec(TokenizerFile.read(spark, tokenizer_path))
    )
    decoded = apply_array_udf(
        lambda ids: codec.value.decode(ids), "string", F.col("ids")
    )
    return encoded.select("doc_id", decoded.alias("decoded"))
