"""Named corpus queries, each applying one operator to a folder's ``documents`` table."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    quality,
    secret_scan,
    token_store,
    toxicity,
)
from stintlab.llm.arrays import TextBatch, lengths_to_offsets
from stintlab.llm.selection import get_ids_by_label
from stintlab.llm.tasks import apply_array_udf
from stintlab.session import create_scratch_dir

END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, mod ``n_folds``, is ``fold``; false for nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have at least 75% Jaccard similarity."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the documents and predict every document's language."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = language_id.fit_languages(docs.filter(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    return exact_dedup.exact_duplicate_groups(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document, starting from an empty ledger."""
    docs = read_table(spark, folder, "documents")
    scanned = secret_scan.scan_secrets(docs, create_scratch_dir(spark, "secret-ledger"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 13-grams from ``benchmark``."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    docs = read_table(spark, folder, "documents")
    encoded = bpe.encode_documents(docs, tokenizer, with_decoded=True)
    return encoded.select("doc_id", *token_digests())


def _compute_checksums(ids: pa.ListArray) -> pa.Array:
    packed = ids.flatten().to_numpy().astype("<u4").tobytes()
    token_bytes = TextBatch(
        packed, 4 * lengths_to_offsets(ids.value_lengths().to_numpy())
    )
    return pa.array(map(zlib.crc32, token_bytes), pa.int64())


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Write a token store and return each stored document's offset, token count and checksum."""
    docs = read_table(spark, folder, "documents")
    output_dir = create_scratch_dir(spark, "tokens")
    stored = token_store.write_tokens(
        docs, output_dir, END_OF_DOCUMENT, tokenizer
    ).documents()
    checksum = apply_array_udf(_compute_checksums, "long", F.col("ids"))
    return stored.select("doc_id", "start", "n_tokens", checksum.alias("ids_crc32"))


def _build_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = scores.columns[2:]
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four fifths of ``labels`` and score every document's toxicity."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return _build_predictions(toxicity.score_toxicity(docs, model), held_out)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train on two thirds of the documents, using those with ``quality`` label 1 as positives."""
    return quality.fit_quality(
        docs.filter(~in_fold(1, 3)), get_ids_by_label(labels, "quality", 1)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality and flag the third held out by ``train_quality_model``."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return _build_predictions(
        quality.score_quality(docs, train_quality_model(docs, labels)), in_fold(1, 3)
    )
