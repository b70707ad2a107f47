"""Read and write WARC files (ISO 28500) on any file system that Spark supports.

A records DataFrame has ``headers`` (the ordered header fields) and ``block`` (the content).
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, product
from operator import itemgetter
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintlab import files
from stintlab.llm.arrays import TextBatch
from stintlab.llm.tasks import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    apply_array_udf,
    map_partitions,
)

Headers = list[tuple[str, str]]
Record = tuple[Headers, bytes]

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"
RECORD_FIELDS = [
    ("headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
    ("block", pa.binary()),
]

BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+(?:\r\n|\Z)")
_HEADER_FOLD = re.compile(r"\n[ \t]+")
_LINE_BREAKS = re.compile(r"[\r\n]+")
# Encoding two Base32 digits at a time is several times faster than the standard library.
_BASE32_DIGIT_PAIRS = [
    "".join(pair) for pair in product(ascii_uppercase + "234567", repeat=2)
]


def parse_headers(raw_headers: bytes) -> Headers:
    """Parse WARC or HTTP headers into (name, value) pairs, unfolding continuation lines."""
    unfolded = _HEADER_FOLD.sub(
        " ", raw_headers.replace(b"\r", b"").decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def with_header_fields(records: DataFrame, **fields: str) -> DataFrame:
    """Add a column per requested header (case-insensitive) with its first value, or null."""
    lowercase_names = F.split(F.lower(F.array_join("headers.name", "\n", "")), "\n")
    indices = (
        F.array_position("field_names", field.lower()) - 1 for field in fields.values()
    )
    values = (F.get("headers.value", index.cast("int")) for index in indices)
    with_names = records.withColumn("field_names", lowercase_names)
    return with_names.withColumns(dict(zip(fields, values))).drop("field_names")


def _encode_base32(raw: bytes) -> str:
    """Encode bytes as unpadded Base32."""
    n_bits = 8 * len(raw)
    number = int.from_bytes(raw, "big") << 10
    digits = "".join(
        [_BASE32_DIGIT_PAIRS[number >> shift & 1023] for shift in range(n_bits, 0, -10)]
    )
    return digits[: (n_bits + 4) // 5]


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return a digest in the ``algorithm:base32`` format used in WARC headers."""
    return f"{algorithm}:{_encode_base32(hashlib.new(algorithm, content).digest())}"


def verify_digest(expected: str | None, content: bytes) -> bool | None:
    """Verify a labelled Base32 or hex digest; return None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (actual.hex(), _encode_base32(actual).lower())


def unpack_records(records: pa.StructArray) -> Iterator[tuple[Headers, bytes]]:
    """Yield (headers, block) per record, dropping null headers and treating null blocks as empty."""
    header_lists = records.field("headers")
    fields = zip(
        *(
            column.to_numpy(zero_copy_only=False)
            for column in header_lists.flatten().flatten()
        )
    )
    for n_headers, block in zip(
        header_lists.value_lengths().to_pylist(), records.field("block").to_pylist()
    ):
        headers = [next(fields) for _ in range(n_headers or 0)]
        yield [field for field in headers if None not in field], block or b""


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory, with a gzip member per record.

    ``Content-Length`` is always computed from the block. Null blocks are written as empty, null
    headers are dropped, and line breaks in headers become spaces. Empty input writes one empty file.
    """

    def compress_batch(batch: pa.StructArray) -> pa.Array:
        return pa.array(
            [
                gzip_member(*record, compression_level)
                for record in unpack_records(batch)
            ],
            pa.binary(),
        )

    compressed = apply_array_udf(compress_batch, "binary", F.struct("headers", "block"))
    write_members(records.select(compressed.alias("member")), output_dir)


def gzip_member(headers: Headers, block: bytes, compression_level: int = 1) -> bytes:
    """Serialize and compress one record. The result always ends with a zero byte."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if name.lower() != "content-length"
    ]
    if not "".join(lines).isprintable():
        lines = [_LINE_BREAKS.sub(" ", line) for line in lines]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    member = gzip.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, compression_level, mtime=0
    )
    # gzip ends with the size's high byte. From 16 MiB on, an empty member supplies the zero byte.
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def write_members(members: DataFrame, output_dir: str) -> None:
    """Write the ``member`` values produced by ``gzip_member`` to one new file per partition.

    Uses Spark's text writer so that failed or retried tasks leave no partial output. The writer
    appends a separator to every value, which here replaces the member's trailing zero byte.
    """
    trimmed = members.selectExpr("string(substring(member, 1, length(member) - 1))")
    trimmed.write.text(output_dir, compression="none", lineSep="\0")
    for path in files.list_paths_newest_first(
        members.sparkSession, files.join(output_dir, "part-*.txt")
    ):
        files.move_if_absent(
            members.sparkSession, path, path.removesuffix(".txt") + ".warc.gz"
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records under a path as ``file``, ``number``, ``headers``, ``block`` and ``error``.

    A ``.warc.gz`` file is streamed by one task and can be any size; an uncompressed ``.warc`` file
    is loaded fully into memory. Unparseable bytes and truncated records produce a row with
    ``error`` set, and parsing resumes at the next record. Corrupt gzip data fails the job unless
    ``spark.sql.files.ignoreCorruptFiles`` is enabled.
    """
    schema = f"file string, number long, {RECORD_SCHEMA}, error string"
    return map_partitions(_read_chunks(spark, path), _iter_record_batches, schema)


def transform_warc(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    convert: Callable[[Headers, bytes], Iterable[Record]],
    compression_level: int = 1,
) -> None:
    """Read, ``convert`` and write records in one pass. See ``read_warc`` and ``write_warc``."""

    def transform_partition(
        batches: Iterator[pa.StructArray],
    ) -> Iterator[pa.StructArray]:
        records = (
            converted
            for _, _, *record, _ in _iter_records(batches)
            for converted in convert(*record)
        )
        rows = ((gzip_member(*record, compression_level),) for record in records)
        return _batch_rows(rows, [("member", pa.binary())], itemgetter(0))

    write_members(
        map_partitions(
            _read_chunks(spark, input_path), transform_partition, "member binary"
        ),
        output_dir,
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in one task, splitting gzip files on blank lines and loading others whole."""
    gzip_reader, plain_reader = (
        spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        for pattern in ("*.warc.gz", "*.warc")
    )
    gzip_chunks = gzip_reader.text(path, lineSep=BLANK_LINE.decode())
    plain_files = (
        plain_reader.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "content")
    )
    return gzip_chunks.selectExpr(
        "_metadata.file_path", "binary(value) AS piece"
    ).union(plain_files)


def _iter_records(batches: Iterator[pa.StructArray]) -> Iterator[tuple]:
    chunks = (
        (file, chunk)
        for batch in batches
        for file, content in zip(*(TextBatch.of(column) for column in batch.flatten()))
        for chunk in content.split(BLANK_LINE)
    )
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for index, record in enumerate(parse_records(map(itemgetter(1), file_chunks))):
            yield file, index, *record


def _iter_record_batches(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
    fields = [
        ("file", pa.string()),
        ("number", pa.int64()),
        *RECORD_FIELDS,
        ("error", pa.string()),
    ]
    return _batch_rows(_iter_records(batches), fields, itemgetter(3))


def _batch_rows(
    rows: Iterable[tuple], fields: list, get_content: Callable
) -> Iterator[pa.StructArray]:
    """Batch rows into Arrow arrays, flushing at the byte or row limit."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(get_content(row))
        if buffered_bytes >= MAX_SLICE_BYTES or len(buffer) >= MAX_SLICE_ROWS:
            yield pa.array(buffer, pa.struct(fields))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, pa.struct(fields))


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[Headers, bytes, str | None]]:
    """Parse a file split on blank lines, yielding (headers, block, error) per record."""
    chunks = iter(chunks)
    remainder = b""
    while (chunk := remainder or next(chunks, None)) is not None:
        remainder = b""
        version_match = _VERSION_LINE.search(chunk)
        if invalid_bytes := chunk[
            : version_match.start() if version_match else None
        ].strip(b"\r\n"):
            yield [], invalid_bytes, "not a record"
        if not version_match:
            continue
        headers = parse_headers(chunk[version_match.end() :])
        content_length = headers_to_dict(headers).get("content-length", "")
        if not re.fullmatch("[0-9]{1,9}", content_length):
            yield headers, b"", "no valid length"
            continue
        block_size = int(content_length)
        parts = []
        bytes_read = 0
        while (
            bytes_read < block_size + len(BLANK_LINE)
            and (part := next(chunks, None)) is not None
        ):
            parts.append(part)
            bytes_read += len(part) + len(BLANK_LINE)
        content = BLANK_LINE.join(parts)
        remainder = content[block_size:]
        yield headers, content[:block_size], (
            "cut short" if len(content) < block_size else None
        )
