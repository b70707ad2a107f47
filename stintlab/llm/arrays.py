"""Text batches as flat NumPy arrays, for vectorized processing of bytes and words."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian 64-bit integer at each byte offset of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[str | bytes | None]) -> TextBatch:
        """Build a batch from strings or bytes, treating nulls as empty strings."""
        if not isinstance(values, pa.Array):
            values = pa.array(values, pa.large_binary())
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        return [text.decode(errors="replace") for text in self]

    def lower_ascii(self) -> TextBatch:
        """Lowercase ASCII letters only."""
        return TextBatch(self.data.lower(), self.bounds)

    def words(
        self, byte_table: bytes, split_offsets: np.ndarray | None = None
    ) -> WordBatch:
        """Find maximal runs matching a ``build_byte_class_table`` table, split at ``split_offsets``."""
        word_mask = np.frombuffer(self.data.translate(byte_table), bool)
        starts, ends = find_true_runs(
            word_mask,
            self.bounds if split_offsets is None else np.r_[self.bounds, split_offsets],
        )
        return WordBatch(
            self.data, word_mask, starts, ends, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class WordBatch:
    """Word spans of a text batch: text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> TextBatch:
        """Return a text batch with one entry per word."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.inside]
        return TextBatch(
            word_bytes.tobytes(), lengths_to_offsets(self.ends - self.starts)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.spellings().to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a deterministic, platform-independent 64-bit hash of each word."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
        remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
        blocks = sliding_uint64_view(self.data)[
            np.repeat(self.starts, block_counts) + block_offsets
        ]
        blocks &= LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        block_hashes = mix64(
            mix64(blocks) + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        )
        return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])
