"""Read and write feed landing files in Parquet, CSV or JSON Lines, using explicit schemas.

Text formats store durations as seconds with up to six decimal places. In Parquet, and in every
DataFrame these functions take or return, they are microseconds. CSV values may contain newlines,
so each CSV file is read by a single task; split a large feed into many files. Text files are
written with gzip and can be read compressed or uncompressed.
"""

from __future__ import annotations

import csv
import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from stintlab.functions.conversions import micros_to_seconds
from stintlab.functions.timing import MICROS_PER_SECOND
from stintlab.operators.keyed import union_all
from stintlab.operators.ordering import ROW_OFFSET_BITS
from stintlab.schemas import (
    DURATION_COLUMNS,
    EVENT_KEY,
    MALFORMED_RECORDS,
    STRING,
    TableSpec,
)
from stintlab.session import stage
from stintlab.sources.table import create_empty_df

FORMATS = ("parquet", "csv", "json")

# Defaults for optional fields that are missing from a file. Other missing fields are read as null.
# A field that is present keeps its value, even if it is null or empty.
ABSENT_FIELD_DEFAULTS = {"team_name": "Unknown", "driver_number": "0"}

# RFC 4180 CSV in which null is an empty field and an empty string is a pair of quotes.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty string as null unless ``nullValue`` is overridden, so use a sentinel
# containing a Unicode noncharacter.
CSV_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": f"null{chr(0xFDD0)}",
}

_TIMESTAMP_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**CSV_DIALECT, **_TIMESTAMP_FORMAT, **_GZIP},
    "json": {"ignoreNullFields": False, **_TIMESTAMP_FORMAT, **_GZIP},
}
_TEXT_SECONDS = DecimalType(19, 6)
_SOURCE_FILE = "_metadata.file_path"
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


class LandingReadResult(NamedTuple):
    """The valid rows and malformed records read from landing files."""

    rows: DataFrame
    malformed: DataFrame


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; expected one of {FORMATS}"
        )


def to_landing_format(df: DataFrame, file_format: str) -> DataFrame:
    """Convert duration columns to the units used by ``file_format``."""
    if file_format == "parquet":
        return df
    return df.withColumns(
        {
            name: micros_to_seconds(name)
            for name in DURATION_COLUMNS
            if name in df.columns
        }
    )


def write_landing_files(df: DataFrame, path: str, file_format: str) -> None:
    """Losslessly append records, in the units of :func:`to_landing_format`, to a landing folder."""
    _check_format(file_format)
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.mode("append").save(path)


def build_file_schema(spec: TableSpec, file_format: str = "parquet") -> StructType:
    """Build the read schema for a feed's landing files.

    Optional fields carry a column default, which Spark applies to each Parquet file and each JSON
    record that lacks them. Files with different schemas can therefore share a folder.
    """
    fields = []
    for field in spec.schema:
        in_seconds = field.name in DURATION_COLUMNS and file_format != "parquet"
        default = (
            ABSENT_FIELD_DEFAULTS.get(field.name) if file_format != "csv" else None
        )
        fields.append(
            StructField(
                field.name,
                _TEXT_SECONDS if in_seconds else field.dataType,
                metadata={"EXISTS_DEFAULT": f"'{default}'"} if default else None,
            )
        )
    return StructType(fields)


def drop_column_defaults(df: DataFrame) -> DataFrame:
    """Clear the defaults set by :func:`build_file_schema` so later writes don't inherit them."""
    optional_columns = [name for name in df.columns if name in ABSENT_FIELD_DEFAULTS]
    for name in optional_columns:
        df = df.withMetadata(name, {})
    return df


def _parse_csv(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Parse CSV files grouped by header, taking each header from the file's first split."""
    # Use one partition per file, so each header is its partition's first row and no sort is needed.
    header_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or key.startswith("spark.sql.files."):
            header_session.conf.set(key, value)
    header_session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    split_size = header_session.conf.get("spark.sql.files.maxPartitionBytes")
    header_session.conf.set("spark.sql.files.openCostInBytes", split_size)
    lines = header_session.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    numbered_lines = lines.select(
        "*", _SOURCE_FILE, F.monotonically_increasing_id().alias("place")
    )
    headers = numbered_lines.filter(f"place % {1 << ROW_OFFSET_BITS} = 0")
    files_by_header = (
        headers.groupBy("value").agg(F.collect_list("file_path")).collect()
    )
    groups = [
        (
            next(csv.reader([line])),
            [_GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri)) for uri in uris],
        )
        for line, uris in files_by_header
    ]
    groups = groups or [(declared.names, [path])]
    return union_all(
        [_parse_csv_with_header(spark, *group, declared) for group in groups]
    )


def _parse_csv_with_header(
    spark: SparkSession, header: list[str], paths: list[str], declared: StructType
) -> DataFrame:
    """Parse CSV files that share a header, matching columns by name and filling in missing ones."""
    fields = [
        declared[name] if name in declared.names else StructField(name, STRING)
        for name in [*header, "raw_text"]
    ]
    reader = spark.read.schema(StructType(fields)).options(**CSV_READ_OPTIONS)
    missing_columns = {
        field.name: F.lit(ABSENT_FIELD_DEFAULTS.get(field.name)).cast(field.dataType)
        for field in declared
        if field.name not in header
    }
    records = reader.csv(paths, columnNameOfCorruptRecord="raw_text")
    return records.select("*", _SOURCE_FILE).withColumns(missing_columns)


def _parse_json(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    schema = StructType([*declared.fields, StructField("raw_text", STRING)])
    records = spark.read.schema(schema).json(path, columnNameOfCorruptRecord="raw_text")
    return records.select("*", _SOURCE_FILE)


def read_landing_files(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_format: str = "parquet",
    year: int | None = None,
) -> LandingReadResult:
    """Read a feed's rows, optionally for one ``year``. Malformed records never fail the read.

    A text record is malformed if a field cannot be parsed, or ``seq``, ``year`` or
    ``round_number`` is missing. Text is parsed once into a staging table, so later scans are
    columnar and column pruning cannot change which records count as malformed.
    """
    _check_format(file_format)
    schema = build_file_schema(spec, file_format)
    year_filter = F.lit(True) if year is None else F.col("year") == year
    if file_format == "parquet":
        df = drop_column_defaults(spark.read.schema(schema).parquet(path)).filter(
            year_filter
        )
        return LandingReadResult(
            df.select(*schema.names), create_empty_df(spark, MALFORMED_RECORDS.schema)
        )

    parse = _parse_csv if file_format == "csv" else _parse_json
    has_null_key = F.expr("seq IS NULL OR year IS NULL OR round_number IS NULL")
    raw_text = F.coalesce(
        "raw_text", F.when(has_null_key, F.to_json(F.struct(*schema.names)))
    )
    parsed_df = parse(spark, path, schema).select(
        *schema.names,
        raw_text.alias("raw_text"),
        F.col("file_path").alias("source_file"),
    )
    staged_df = stage(
        drop_column_defaults(parsed_df).filter(
            year_filter | F.col("raw_text").isNotNull()
        )
    )
    duration_micros = {
        name: (F.col(name) * MICROS_PER_SECOND).try_cast("long")
        for name in DURATION_COLUMNS
        if name in schema.names
    }
    return LandingReadResult(
        staged_df.filter("raw_text IS NULL")
        .withColumns(duration_micros)
        .select(*schema.names),
        staged_df.filter("raw_text IS NOT NULL").select(
            F.lit(spec.name).alias("feed"),
            F.lit(file_format).alias("file_format"),
            "source_file",
            *EVENT_KEY,
            "raw_text",
        ),
    )
