"""Token ids stored as Parquet shards, sorted by ``doc_id`` and laid out for selective reads.

A store has two tables. ``tokens`` has one row per document, with a list column of token ids and
small position columns. ``manifest`` has one row per shard, including its global token offset, and
is written last. Small row groups and pages, together with page indexes, minimize I/O when reading
a subset of documents, a token range, or only the metadata columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.llm.arrays import TextBatch, list_array, struct_array
from stintlab.llm.tasks import map_partitions, text_bytes
from stintlab.llm.tokenizing import LibraryEncoder, TokenizerFile

MAX_SHARDS = 1_000_000

_DOCUMENT_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, start long"


@dataclass(frozen=True)
class ShardLayout:
    """Parquet settings for shards. The token id ``encoding`` is "dictionary" or "delta"."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options. The v2 writer delta-encodes integers by default."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_documents,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads an existing store as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` columns.

    ``start`` is the total token count of all preceding documents. Unused columns are pruned.
    """

    spark: SparkSession
    folder: str

    def _tokens(self) -> DataFrame:
        reader = self.spark.read.schema(f"{_DOCUMENT_SCHEMA}, shard int")
        return reader.parquet(files.join(self.folder, "tokens"))

    def manifest(self) -> DataFrame:
        """Read the per-shard metadata. A partially written store has no manifest."""
        path = files.join(self.folder, "manifest")
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(path)

    def _placed(self, tokens: DataFrame) -> DataFrame:
        df = tokens.join(F.broadcast(self.manifest().select("shard", "start")), "shard")
        start = (F.col("start") + F.col("offset")).alias("start")
        return df.select("doc_id", start, "n_tokens", "ids")

    def documents(self) -> DataFrame:
        """Read documents. Filters on ``doc_id`` push down to skip shards, row groups and pages."""
        return self._placed(self._tokens())

    def stretch(self, start: int, end: int) -> DataFrame:
        """Read the token range ``[start, end)``, trimming documents that cross its boundaries."""
        manifest = self.manifest()
        overlaps = (manifest.start < end) & (manifest.start + manifest.tokens > start)
        first, last, last_start = (
            manifest.filter(overlaps)
            .agg(F.min("shard"), F.max("shard"), F.max("start"))
            .first()
        )
        if first is None or start >= end:
            return self.documents().limit(0)
        shard = F.col("shard")
        predicate = shard.between(first, last) & (
            (shard < last) | (F.col("offset") < end - last_start)
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice("ids", slice_start - F.col("start") + 1, length)
        df = self._placed(self._tokens().filter(predicate)).filter(length > 0)
        return df.select("doc_id", slice_start, length, ids).toDF(*df.columns)


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    layout: ShardLayout = ShardLayout(),
    shards: int | None = None,
) -> TokenStore:
    """Tokenize each text in full, append ``eos_id``, and write a new store to ``output_dir``.

    An existing store is never overwritten. If ``shards`` is unset, Spark's shuffle settings
    determine the shard count, which must not exceed ``MAX_SHARDS``. A null or empty text is stored
    as just ``eos_id``. Null ``doc_id`` values sort first, rows with a duplicate ``doc_id`` are all
    kept and ordered by text, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    if (shards or int(spark.conf.get("spark.sql.shuffle.partitions"))) > MAX_SHARDS:
        raise ValueError(f"a store has at most {MAX_SHARDS} shards")
    encoder = spark.sparkContext.broadcast(
        LibraryEncoder(TokenizerFile.read(spark, tokenizer_path))
    )

    def encode_partition(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
        tokens_written = 0
        for batch in batches:
            ids = encoder.value.encode(TextBatch.of(batch.field("text")))
            offsets = ids.offsets.to_numpy()
            offsets_with_eos = offsets + np.arange(len(offsets))
            yield struct_array(
                doc_id=batch.field("doc_id"),
                offset=tokens_written + offsets_with_eos[:-1],
                n_tokens=np.diff(offsets_with_eos),
                ids=list_array(
                    offsets_with_eos,
                    np.insert(ids.values.to_numpy(), offsets[1:], eos_id),
                ),
            )
            tokens_written += offsets_with_eos[-1]

    df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    partitioned = df.repartitionByRange(*([shards] if shards else []), "doc_id")
    tokens = map_partitions(
        partitioned.sortWithinPartitions("doc_id", "text"),
        encode_partition,
        _DOCUMENT_SCHEMA,
    )
    tokens = tokens.withColumn("shard", F.spark_partition_id())
    tokens.write.options(**layout.options()).parquet(files.join(output_dir, "tokens"))

    store = TokenStore(spark, output_dir)
    _build_manifest(store._tokens()).write.parquet(files.join(output_dir, "manifest"))
    return store


def _build_manifest(tokens: DataFrame) -> DataFrame:
    """Aggregate the metadata columns by shard. The running sum covers only one row per shard."""
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    return shard_stats.withColumn(
        "start", F.expr("sum(tokens) OVER (ORDER BY shard) - tokens")
    )
