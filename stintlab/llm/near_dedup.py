"""Near-duplicate clustering with LSH banding over SetSketch registers and exact edge verification.

Documents that match on a band of registers share a bucket. Buckets are never expanded into all
pairs, since a component only needs enough edges to stay connected:

1. Deduplicate documents with identical word sequences.
2. Compare each bucket's members with its center. This resolves near-duplicate groups of any size
   in linear time.
3. Pool the buckets that still span multiple components by the component of their center. In large
   pools, an exact upper bound prunes documents that overlap too little with other components,
   such as those that only share boilerplate.
4. Split the rest of each pool into tiles of bounded size. A task compares tile members from
   different components and emits only edges that merge two components.

Each comparison estimates similarity from the sketches, then verifies candidates on the full text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.llm import setsketch, shingles
from stintlab.llm.arrays import TextBatch, list_array, concat_ranges, struct_array
from stintlab.llm.components import connected_components
from stintlab.llm.selection import (
    deduplicate_by_id,
    aggregate_by_key,
    filter_by_ids,
    exclude_ids,
)
from stintlab.llm.tasks import (
    apply_array_udf,
    map_partitions,
    text_bytes,
    apply_text_udf,
)
from stintlab.session import run_concurrently, stage

_PAIRS_PER_STEP = 16_384
_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingle sets is at least ``percent``. With
    64 bands of 5 registers, LSH misses a pair at exactly 75% with probability 3e-8.
    ``crowded`` and ``tile_side`` only affect performance, never the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 64
    band_registers: int = 5
    crowded: int = 32
    tile_side: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(astuple(self)) < 1:
            raise ValueError("all numbers must be positive, and percent at most 100")

    @property
    def registers(self) -> int:
        """The number of registers per sketch."""
        return self.bands * self.band_registers

    def reached_by(self, n_common, n_first, n_second):
        """Check the Jaccard threshold given intersection and set sizes, as arrays or columns."""
        return 100 * n_common >= self.percent * (n_first + n_second - n_common)

    def links(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two full shingle sets meet the Jaccard threshold."""
        intersection = np.intersect1d(first, second, assume_unique=True)
        return self.reached_by(len(intersection), len(first), len(second))


def near_duplicate_classes(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null or blank texts have no shingles and no edges. Rows are deduplicated by id, keeping the
    text that sorts last. Rows with a null id are kept and belong to no component. Empty input
    returns no rows.
    """
    return _cluster_documents(deduplicate_by_id(docs.select("doc_id", "text")), rule)


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicate_classes`` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    clusters = _cluster_documents(docs.select("doc_id", "text"), rule)
    return exclude_ids(docs, stage(clusters.filter("NOT kept").select("doc_id")))


def _cluster_documents(docs: DataFrame, rule: NearDedupConfig) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = apply_text_udf(
        partial(_compute_sketches, rule), "n long, wording binary, registers binary"
    )
    sketches = stage(
        docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("n > 0 AND doc_id IS NOT NULL")
    duplicates = stage(_map_exact_duplicates(valid_sketches))
    labels = _find_components(docs, exclude_ids(valid_sketches, duplicates), rule).toDF(
        "original", "component_id"
    )

    canonicalized = sketches.join(duplicates, "doc_id", "left").withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    component_id = F.coalesce("component_id", "original")
    return canonicalized.join(labels, "original", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(rule: NearDedupConfig, texts: TextBatch) -> pa.Array:
    """Return the shingle count, word sequence SHA-256 and sketch of each text."""
    words = shingles.shingle_words(texts)
    hashes, offsets = shingles.hash_shingle_sets(words, rule.shingle_words)
    word_bytes = words.spellings()
    doc_bytes = TextBatch(word_bytes.data, word_bytes.bounds[words.bounds])
    word_lengths = TextBatch(
        np.diff(word_bytes.bounds).astype("<u4").tobytes(), 4 * words.bounds
    )
    digests = [
        hashlib.sha256(hashlib.sha256(lengths).digest() + text).digest()
        for lengths, text in zip(word_lengths, doc_bytes)
    ]
    registers = [
        row.tobytes() for row in setsketch.sketch(hashes, offsets, rule.registers)
    ]
    return struct_array(
        n=np.diff(offsets), wording=pa.array(digests), registers=pa.array(registers)
    )


def _map_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to the smallest id with the same word sequence."""
    groups = aggregate_by_key(
        sketches,
        "wording",
        F.min("doc_id").alias("original"),
        F.count("*").alias("size"),
    )
    joined = sketches.join(groups.filter("size > 1"), "wording")
    return joined.filter("doc_id != original").select("doc_id", "original")


def _find_components(
    docs: DataFrame, sketches: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Find connected components among documents with distinct word sequences."""
    spark = docs.sparkSession
    members = stage(_find_candidate_buckets(sketches, rule))
    centrality = stage(members.groupBy("doc_id").agg(F.sum("size").alias("reach")))
    sketches, texts, members = run_concurrently(
        spark,
        partial(stage, filter_by_ids(sketches.drop("wording"), centrality)),
        partial(
            stage,
            filter_by_ids(
                docs.select("doc_id", text_bytes().alias("text")), centrality
            ),
        ),
        partial(stage, _extract_bucket_centers(members, centrality)),
    )
    center_pairs = members.select("doc_id", "centre").distinct().toDF("first", "second")
    labels = connected_components(
        _verify_pairs(
            _filter_pairs_by_sketch(center_pairs, sketches, rule), texts, rule
        )
    )

    pools = stage(_pool_unresolved_buckets(members, labels, sketches))
    if pools.isEmpty():
        return labels
    tiles = _build_comparison_tiles(
        stage(_prune_by_overlap_bound(pools, texts, rule)), sketches, texts, rule
    )
    edges = stage(
        map_partitions(
            tiles, partial(_iter_tile_edges, rule), "first long, second long"
        )
    )
    return labels if edges.isEmpty() else connected_components(labels.union(edges))


def _find_candidate_buckets(sketches: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``size`` for LSH buckets with at least two members."""
    band_bytes = rule.band_registers * setsketch.REGISTER.itemsize
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(rule.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "doc_id")
    bucket_sizes = aggregate_by_key(members, "bucket", F.count("*").alias("size"))
    return members.join(bucket_sizes.filter("size > 1"), "bucket")


def _extract_bucket_centers(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Set ``centre`` to each bucket's member with the most LSH collisions, and drop its row."""
    center = F.max_by("doc_id", F.struct("reach", F.bitwise_not("doc_id"))).alias(
        "centre"
    )
    centers = aggregate_by_key(members.join(centrality, "doc_id"), "bucket", center)
    return members.join(centers, "bucket").filter("doc_id != centre").drop("size")


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join both documents' attributes to each pair as ``of_first`` and ``of_second``.

    The center is ``second`` and is joined last, when row size reflects processing cost, so that
    Spark detects the skew and splits the hot keys.
    """
    for side in ("first", "second"):
        side_attributes = attributes.select("doc_id", F.struct("*")).toDF(
            side, f"of_{side}"
        )
        pairs = pairs.join(side_attributes, side)
    return pairs


def _unpack_registers(sketches: pa.StructArray) -> np.ndarray:
    packed = TextBatch.of(sketches.field("registers")).data
    return np.frombuffer(packed, setsketch.REGISTER).reshape(len(sketches), -1)


def _filter_pairs_by_sketch(
    pairs: DataFrame, sketches: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Stage the pairs that may meet the similarity threshold according to their sketches.

    Without staging, verification could run in the same task and require a second Python worker.
    """

    def may_meet_threshold(pair_batch: pa.StructArray) -> pa.Array:
        sides = pair_batch.flatten()
        sizes = (side.field("n").to_numpy() for side in sides)
        comparison = setsketch.SketchComparison.of(
            *map(_unpack_registers, sides), *sizes
        )
        return pa.array(comparison.may_reach(rule.percent / 100))

    is_candidate = apply_array_udf(
        may_meet_threshold, "boolean", F.struct("of_first", "of_second")
    )
    return stage(
        _join_pair_attributes(pairs, sketches)
        .filter(is_candidate)
        .select("first", "second")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Stage the pairs whose exact Jaccard similarity meets the threshold."""

    def meets_threshold(pair_batch: pa.StructArray) -> pa.Array:
        texts = (
            text
            for side in pair_batch.flatten()
            for text in TextBatch.of(side.field("text"))
        )
        shingle_sets = shingles.encode_shingle_sets(texts, rule.shingle_words)
        return pa.array(
            map(
                rule.links,
                shingle_sets[: len(pair_batch)],
                shingle_sets[len(pair_batch) :],
            )
        )

    is_match = apply_array_udf(
        meets_threshold, "boolean", F.struct("of_first", "of_second")
    )
    return stage(
        _join_pair_attributes(pairs, texts).filter(is_match).select("first", "second")
    )


def _pool_unresolved_buckets(
    members: DataFrame, labels: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Pool the buckets whose non-center members still span multiple components.

    A near-duplicate group repeats the same documents in dozens of buckets, but in only one pool.
    """

    def with_component(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        labeled = df.join(labels.toDF(id_col, output_col), id_col, "left")
        return labeled.withColumn(output_col, F.coalesce(output_col, id_col))

    unresolved = _filter_multi_component_groups(
        with_component(members, "doc_id", "component"), "bucket"
    )
    pooled = with_component(unresolved, "centre", "pool").select(
        "pool", "doc_id", "component"
    )
    return pooled.distinct().join(sketches.select("doc_id", "n"), "doc_id")


def _filter_multi_component_groups(df: DataFrame, key: str) -> DataFrame:
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    return df.join(
        aggregate_by_key(df, key, spans_components).filter("mixed"), key, "left_semi"
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Add ``sharable``, an upper bound on a member's shingle overlap with any other component.

    Members whose bound is too low to meet the similarity threshold are dropped.
    """

    def hash_shingles(batch: TextBatch) -> pa.Array:
        hashes, offsets = shingles.hash_shingle_sets(
            shingles.shingle_words(batch), rule.shingle_words
        )
        return list_array(offsets, hashes.view(np.int64))

    members = members.join(
        aggregate_by_key(members, "pool", F.count("*").alias("size")), "pool"
    )
    in_large_pool = F.col("size") > rule.crowded
    large_pool_docs = (
        members.filter(in_large_pool)
        .select("doc_id", "component")
        .distinct()
        .join(texts, "doc_id")
    )
    shingle_sets = stage(
        large_pool_docs.withColumn(
            "set", apply_text_udf(hash_shingles, "array<long>")
        ).drop("text")
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "component", F.explode("set").alias("shingle")
    )
    shared_counts = (
        _filter_multi_component_groups(doc_shingles, "shingle")
        .groupBy("doc_id")
        .count()
    )
    max_overlap = F.when(in_large_pool, F.coalesce("count", F.lit(0))).otherwise(
        F.col("n")
    )
    joined = members.join(shared_counts, "doc_id", "left")
    return joined.filter(rule.reached_by(max_overlap, F.col("n"), max_overlap)).select(
        "pool", "doc_id", "component", "n", max_overlap.alias("sharable")
    )


def _build_comparison_tiles(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Partition each pool's comparison grid into tiles and return one row per tile.

    One axis holds all members (targets). The other holds only members outside the pool's largest
    component (probes), so a huge component with a few other members takes linear work. Long
    documents occupy multiple slots on an axis.
    """
    slots = F.sum(F.ceil(F.col("n") / _SHINGLES_PER_PLACE)).alias("places")
    grids = aggregate_by_key(
        members.groupBy("pool", "component").agg(slots),
        "pool",
        F.max_by("component", F.struct("places", "component")).alias("largest"),
        F.ceil((F.sum("places") - F.max("places")) / rule.tile_side).alias("height"),
        F.ceil(F.sum("places") / rule.tile_side).alias("width"),
    )
    joined = members.join(grids.filter("height > 0"), "pool")
    joined = joined.join(sketches.drop("n"), "doc_id").join(texts, "doc_id")

    def hash_index(size_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(size_col))

    def all_indices(size_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(size_col) - 1)

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("asks")
        )

    outside_largest = F.col("component") != F.col("largest")
    target_tiles = F.transform(
        all_indices("height"), lambda row: assign_tile(row, hash_index("width"), False)
    )
    probe_tiles = F.transform(
        all_indices("width"),
        lambda column: assign_tile(hash_index("height"), column, True),
    )
    assigned = joined.select(
        "*",
        F.inline(
            F.when(outside_largest, F.concat(target_tiles, probe_tiles)).otherwise(
                target_tiles
            )
        ),
    )
    member_cols = "doc_id", "component", "n", "sharable", "registers", "text"
    tile_members = F.collect_list(
        F.struct(*member_cols, "asks", outside_largest.alias("outsider"))
    )
    return assigned.groupBy("pool", "row", "column").agg(tile_members.alias("members"))


def _iter_tile_edges(
    rule: NearDedupConfig, batches: Iterator[pa.StructArray]
) -> Iterator[pa.StructArray]:
    """Yield verified edges between components, skipping those already connected in the batch."""
    for tiles in batches:
        members = tiles.field("members").flatten()
        labels = members.field("component").to_numpy().copy()
        shingle_sets = shingles.encode_shingle_sets(
            TextBatch.of(members.field("text")), rule.shingle_words
        )
        edges = []
        for a, b in _iter_tile_candidates(rule, tiles.field("members"), labels):
            if labels[a] != labels[b] and rule.links(shingle_sets[a], shingle_sets[b]):
                edges.append((labels[a], labels[b]))
                labels[labels == labels[a]] = labels[b]
        first, second = np.array(edges, np.int64).reshape(-1, 2).T
        yield struct_array(first=first, second=second)


def _iter_tile_candidates(
    rule: NearDedupConfig, tiles: pa.ListArray, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield index pairs from unmerged components that share a band and may meet the threshold."""
    members = tiles.flatten()
    tile_ids = np.repeat(np.arange(len(tiles)), tiles.value_lengths())
    doc_ids, n_shingles, max_overlap, is_probe, outside_largest = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("doc_id", "n", "sharable", "asks", "outsider")
    )
    registers = _unpack_registers(members)
    for a, b in _iter_pair_batches(
        tile_ids, is_probe, max(_PAIRS_PER_STEP // rule.tile_side, 1)
    ):
        eligible = (labels[a] != labels[b]) & (
            ~outside_largest[b] | (doc_ids[a] < doc_ids[b])
        )
        eligible &= rule.reached_by(
            np.minimum(max_overlap[a], max_overlap[b]), n_shingles[a], n_shingles[b]
        )
        a, b = a[eligible], b[eligible]
        register_matches = (registers[a] == registers[b]).reshape(
            -1, rule.bands, rule.band_registers
        )
        shares_band = register_matches.all(axis=2).any(axis=1)
        a, b = a[shares_band], b[shares_band]
        if len(a):
            comparison = setsketch.SketchComparison.of(
                registers[a], registers[b], n_shingles[a], n_shingles[b]
            )
            is_candidate = comparison.may_reach(rule.percent / 100)
            yield from zip(a[is_candidate], b[is_candidate])


def _iter_pair_batches(
    tile_ids: np.ndarray, is_probe: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe with every target in its tile, ``batch_size`` probes at a time."""
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)
    offsets = np.searchsorted(tile_ids[targets], np.arange(tile_ids[-1] + 2))
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        target_starts = offsets[tile_ids[batch]]
        counts = offsets[tile_ids[batch] + 1] - offsets[tile_ids[batch]]
        yield np.repeat(batch, counts), targets[concat_ranges(target_starts, counts)]
