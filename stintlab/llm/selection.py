"""Helpers for selecting documents by id without shuffling text, and for joining on skewed keys."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintlab.llm.tasks import text_bytes
from stintlab.session import stage

MAX_BROADCAST_IDS = 2_000_000


def broadcast_if_small(
    staged_df: DataFrame, max_rows: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Count a staged DataFrame of narrow rows and add a broadcast hint if within ``max_rows``."""
    return F.broadcast(staged_df) if staged_df.count() <= max_rows else staged_df


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that a join back to ``df`` can use skew join optimization.

    Spark splits skewed partitions only if both join sides come directly from a shuffle. Wrapping
    the key in a no-op function hides the aggregate's partitioning and forces that shuffle.
    """
    return df.groupBy(key).agg(*aggregates).withColumn(key, F.greatest(key, key))


def _join_on_doc_id(docs: DataFrame, staged_ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(staged_ids.select(F.col("doc_id").alias("listed_id")))
    return docs.join(ids, docs["doc_id"] == ids["listed_id"], how)


def filter_by_ids(docs: DataFrame, staged_ids: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``staged_ids``."""
    return _join_on_doc_id(docs, staged_ids, "left_semi")


def exclude_ids(docs: DataFrame, staged_ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``staged_ids``."""
    return _join_on_doc_id(docs, staged_ids, "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each ``doc_id``, and all rows with a null id."""
    counts = docs.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = stage(counts.filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    row = F.struct("*")
    last_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    deduplicated = (
        filter_by_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(last_row)
        .select("row.*")
    )
    return exclude_ids(docs, duplicate_ids).union(deduplicated)


def get_ids_by_label(labels: DataFrame, label_col: str, value: int) -> DataFrame:
    """Return the ids labeled ``value``, ignoring null labels and ids with conflicting labels."""
    label = F.col(label_col).cast("int")
    all_match = (F.min(label) == value) & (F.max(label) == value)
    return (
        labels.groupBy("doc_id")
        .agg(all_match.alias("agreed"))
        .filter("agreed")
        .select("doc_id")
    )


def sample_texts(
    docs: DataFrame, candidate_ids: DataFrame | None, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``doc_id`` and the full ``text``.

    Sampling is restricted to ``candidate_ids`` if given. It uses a hash of the id, so the result
    does not depend on row order or partitioning.
    """
    ids = docs.select("doc_id").dropna()
    if candidate_ids is not None:
        ids = ids.join(candidate_ids.select("doc_id"), "doc_id", "left_semi")
    # Prefilter to about twice the sample size to keep the top-k small for any partition count.
    (approx_count,) = ids.agg(F.approx_count_distinct("doc_id")).first()
    id_hash = F.xxhash64("doc_id", F.lit(seed))
    prefiltered = ids.filter(
        (id_hash / 2.0**64 + 0.5) * approx_count <= 2 * max_rows + 100
    ).distinct()
    sampled_ids = stage(prefiltered.orderBy(id_hash, "doc_id").limit(max_rows))
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    return sampled_docs.groupBy("doc_id").agg(F.max("text").alias("text"))


def collect_texts(sample: DataFrame, max_bytes: int) -> list[bytes]:
    """Collect full texts from a bounded sample in a fixed order, up to ``max_bytes`` in total."""
    text = F.coalesce(text_bytes(), F.lit(b"")).alias("text")
    candidates = sample.select(F.xxhash64("doc_id").alias("draw"), text)
    candidates = stage(candidates.filter(F.length("text") <= max_bytes))
    sizes = sorted(candidates.select("draw", F.length("text")).collect())
    n_selected = sum(
        total <= max_bytes for total in accumulate(size for _, size in sizes)
    )
    if not n_selected:
        return []
    selected = candidates.filter(F.col("draw") <= sizes[n_selected - 1].draw)
    return [bytes(text) for _, text in sorted(selected.collect())]
