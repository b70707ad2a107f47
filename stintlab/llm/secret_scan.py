"""Incremental secret scanning over versioned files, using a ledger to skip completed work.

Each file version's content is a blob identified by its SHA-256. The ledger records the rule
versions each blob was scanned with and the match offsets, but never the secrets themselves. A run
scans only missing (blob, rule version) pairs and joins the findings to every path that references
the blob. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintlab import files
from stintlab.llm.selection import aggregate_by_key
from stintlab.session import enable_skew_join_optimization, stage

LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<long>, "
    "matches array<struct<rule_version: long, start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Leftmost, non-overlapping matches are reported if capture group ``group`` has at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A 64-bit hash that changes when any field of the rule changes."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], "big", signed=True)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, with one entry per blob and scan run. A missing ledger returns no rows."""
    if not files.exists(spark, ledger_path):
        return spark.range(0).select(
            F.inline(F.array().cast(f"array<struct<{LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    key_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return ``key_cols``, ``blob_id`` and ``findings`` for each row.

    ``key_cols`` identify a file version (e.g. path and commit), and ``text`` is its content.
    Findings are structs of ``kind``, ``start`` and ``end``, with zero-based, end-exclusive code
    point offsets, sorted by start and then by the order of ``rules``. Findings recorded for other
    rules are omitted.

    Null text is treated as empty and has no findings. Null keys and duplicate rows are preserved,
    and empty input returns no rows. Each entry records both what was scanned and what was found,
    so failed or repeated runs cannot corrupt the ledger.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    spark = file_versions.sparkSession
    enable_skew_join_optimization(spark)
    files.validate_output_folder(spark, ledger_path, "part-")
    rules = list(dict.fromkeys(rules))
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blobs = file_versions.select(
        F.struct(*key_cols).alias("path"),
        F.xxhash64(*key_cols).alias("holder"),
        F.unhex(F.sha2(content, 256)).alias("blob_id"),
        content.alias("content"),
    )
    paths = stage(blobs.drop("content"))
    unscanned = stage(
        _find_unscanned_blobs(paths, read_ledger(spark, ledger_path), rules)
    )
    if not unscanned.isEmpty():
        _scan(blobs.join(unscanned, ["holder", "blob_id"]), rules).write.mode(
            "append"
        ).parquet(ledger_path)

    path_findings = paths.join(
        _collect_findings(read_ledger(spark, ledger_path), rules), "blob_id", "left"
    )
    return path_findings.select(
        "path.*",
        F.lower(F.hex("blob_id")).alias("blob_id"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _rule_versions_array(rules: Sequence[SecretRule]) -> Column:
    return F.array(*(F.lit(rule.version).cast("long") for rule in rules))


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs with pending ``rule_versions`` and one path hash (``holder``) to read from.

    Joining content on the path hash keeps a blob with many paths from becoming a hot key. Content
    is shuffled at most once, and not at all if Spark finds the result small enough to broadcast.
    """
    scanned_versions = ledger.groupBy("blob_id").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    blobs = paths.groupBy("blob_id").agg(F.min("holder").alias("holder"))
    pending_versions = F.array_except(
        _rule_versions_array(rules), F.coalesce("seen", F.array())
    )
    joined = blobs.join(scanned_versions, "blob_id", "left").withColumn(
        "rule_versions", pending_versions
    )
    return joined.filter(F.size("rule_versions") > 0).drop("seen")


def _extract_matches(rule: SecretRule) -> Column:
    """Extract a rule's matches from ``content``, with offsets from the previous match's end."""
    content = F.col("content")
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(content, rule.pattern).alias("gap"),
        F.regexp_extract_all(content, pattern, 0).alias("whole"),
        F.regexp_extract_all(content, pattern, rule.group).alias("value"),
    )
    relative_matches = F.transform(
        segments,
        lambda segment: F.struct(
            F.lit(rule.version).cast("long").alias("rule_version"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["whole"]).alias("length"),
            (F.length(segment["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(is_pending & content.rlike(rule.pattern), relative_matches).otherwise(
        F.array()
    )


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build a ledger entry for each blob. Offsets are running sums, so the work is linear."""
    relative_matches = F.concat(*map(_extract_matches, rules)).alias("steps")
    scanned = blobs.select("blob_id", "rule_versions", relative_matches).dropDuplicates(
        ["blob_id"]
    )
    exploded = scanned.select(
        "blob_id", "rule_versions", F.posexplode_outer("steps").alias("place", "step")
    ).select("blob_id", "rule_versions", "place", "step.*")
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("place")
    exploded = exploded.withColumn("end", F.sum("advance").over(running_window))
    match = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    matches = F.collect_list(F.when(F.col("counts"), match)).alias("matches")
    return exploded.groupBy("blob_id", "rule_versions").agg(matches)


def _collect_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Aggregate each blob's findings for the given rules across all scan runs."""
    rank = F.array_position(_rule_versions_array(rules), F.col("rule_version")).cast(
        "int"
    )
    matches = ledger.select("blob_id", F.inline("matches")).withColumn("rank", rank)
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
        lambda match: F.struct(
            F.element_at(kinds, match["rank"]).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )
    return aggregate_by_key(
        matches.filter("rank > 0"), "blob_id", findings.alias("findings")
    )
