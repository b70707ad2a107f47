"""Exact deduplication using content-defined chunking.

Each text is split into chunks and represented by a manifest: the ordered list of its chunk IDs.
A chunk ID is a fingerprint plus a variant number. Chunks that share a fingerprint are compared byte
by byte and get distinct variants if they differ, so equal manifests guarantee equal texts. Grouping
and joins use only manifests; text is shuffled only as chunks, each once per task that contains it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintlab.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    list_array,
    mix64,
    offsets_to_segment_ids,
    struct_array,
)
from stintlab.llm.selection import (
    deduplicate_by_id,
    aggregate_by_key,
    filter_by_ids,
    exclude_ids,
)
from stintlab.llm.tasks import map_partitions, text_bytes, apply_text_udf
from stintlab.session import stage

_GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA) >> 32).astype(
    np.uint32
)
_GEAR_WINDOW = 32


@dataclass(frozen=True)
class Chunker:
    """Splits text where a 32-byte gear hash has ``cut_bits`` leading zeros, within size limits."""

    min_bytes: int = 512
    max_bytes: int = 8192
    cut_bits: int = 10
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        if not _GEAR_WINDOW <= self.min_bytes <= self.max_bytes:
            raise ValueError(f"min_bytes must lie between {_GEAR_WINDOW} and max_bytes")

    def cut(self, texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
        """Return the chunks of all texts and the offsets that delimit each text's chunks."""
        rolling_hash = _GEAR_TABLE.take(np.frombuffer(texts.data, np.uint8))
        for shift in (1, 2, 4, 8, 16):
            rolling_hash[shift:] += rolling_hash[:-shift] << shift
        candidates = (
            np.flatnonzero(rolling_hash < 1 << (32 - self.cut_bits)) + 1
        ).tolist()
        candidates.append(len(texts.data) + self.min_bytes)
        cut_points, offsets = [0], [0]
        for start, end in pairwise(texts.bounds.tolist()):
            while start < end:
                candidate = candidates[bisect_left(candidates, start + self.min_bytes)]
                start = min(candidate, start + self.max_bytes, end)
                cut_points.append(start)
            offsets.append(len(cut_points) - 1)
        return TextBatch(texts.data, np.array(cut_points)), np.array(offsets)

    def fingerprints(self, chunks: TextBatch) -> np.ndarray:
        """Hash each chunk."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        )
        return (hashes >> (64 - self.fingerprint_bits)).view(np.int64)


def exact_duplicate_groups(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared and hashed after ASCII lowercasing, and null text is treated as empty. The
    largest ID in each duplicate group is kept. Rows that share an ID count as one document, using
    the text that sorts last. A row with a null ID is kept as its own group. Empty input returns
    no rows.
    """
    return _group_duplicates(deduplicate_by_id(docs.select("doc_id", "text")), chunker)


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Keep one row per group from ``exact_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    groups = _group_duplicates(docs.select("doc_id", "text"), chunker)
    return exclude_ids(docs, stage(groups.filter("NOT kept").select("doc_id")))


def _group_duplicates(docs: DataFrame, chunker: Chunker) -> DataFrame:
    manifests = _build_chunk_manifests(
        docs.select(F.col("doc_id").cast("long"), "text"), chunker
    )
    dedup_key = F.when(
        F.col("doc_id").isNotNull(), F.struct("fingerprints", "variants")
    )
    manifests = manifests.select("doc_id", "text_sha256", dedup_key.alias("recipe"))
    groups = aggregate_by_key(
        manifests, "recipe", F.max("doc_id").alias("last"), F.count("*").alias("n")
    )
    keep_id = F.coalesce("last", "doc_id")
    return manifests.join(groups.filter("n > 1"), "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _build_chunk_manifests(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each document's ``fingerprints`` and its non-zero ``variants`` with chunk positions."""
    hashes = apply_text_udf(
        partial(_fingerprint_texts, chunker),
        "fingerprints array<long>, text_sha256 string",
    )
    hashed_docs = stage(
        docs.select("doc_id", hashes.alias("draft")).select("doc_id", "draft.*")
    )

    occurrences = hashed_docs.select(
        "doc_id", F.explode("fingerprints").alias("fingerprint")
    )
    duplicates = aggregate_by_key(
        occurrences, "fingerprint", F.count("*").alias("n")
    ).filter("n > 1")
    candidate_ids = stage(
        occurrences.join(duplicates, "fingerprint", "left_semi")
        .select("doc_id")
        .distinct()
    )
    chunks = map_partitions(
        filter_by_ids(docs, candidate_ids).select("doc_id", text_bytes().alias("text")),
        partial(_iter_chunk_rows, chunker),
        "doc_id long, place long, fingerprint long, content binary",
    )
    contents = F.sort_array(F.collect_set("content")).alias("contents")
    distinct_chunks = chunks.groupBy("fingerprint").agg(contents)
    chunk_variants = distinct_chunks.select(
        "fingerprint", F.posexplode("contents").alias("variant", "content")
    )
    collisions = stage(chunk_variants.filter("variant > 0"))
    if collisions.isEmpty():
        return hashed_docs.withColumn("variants", F.lit(None).cast("boolean"))
    variants = F.sort_array(F.collect_list(F.struct("place", "variant"))).alias(
        "variants"
    )
    doc_variants = (
        chunks.join(collisions, ["fingerprint", "content"])
        .groupBy("doc_id")
        .agg(variants)
    )
    return hashed_docs.join(stage(doc_variants), "doc_id", "left")


def _fingerprint_texts(chunker: Chunker, texts: TextBatch) -> pa.Array:
    texts = texts.lower_ascii()
    chunks, offsets = chunker.cut(texts)
    return struct_array(
        fingerprints=list_array(offsets, chunker.fingerprints(chunks)),
        text_sha256=pa.array([hashlib.sha256(text).hexdigest() for text in texts]),
    )


def _iter_chunk_rows(
    chunker: Chunker, batches: Iterator[pa.StructArray]
) -> Iterator[pa.StructArray]:
    for batch in batches:
        chunks, offsets = chunker.cut(TextBatch.of(batch.field("text")).lower_ascii())
        doc_indices = offsets_to_segment_ids(offsets)
        yield struct_array(
            doc_id=batch.field("doc_id").take(doc_indices),
            place=np.arange(len(chunks)) - offsets[doc_indices],
            fingerprint=chunker.fingerprints(chunks),
            content=chunks.to_arrow(),
        )
