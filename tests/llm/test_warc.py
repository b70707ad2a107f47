"""Tests for WARC files and their derivatives. All pages and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintlab.llm import warc
from stintlab.llm.warc_derivatives import (
    build_derivatives,
    derivatives_of,
    flatten_derivatives,
)
from stintlab.llm.web_pages import Page
from tests.comparing import assert_same_rows, collect_rows

HTML = (
    "<!DOCTYPE html><html lang=fr><head><title>Caf&eacute;  bar</title><meta name=robots "
    "content='all'><script>var t='</p>';</script></head><body><!-- <p>no</p> --><h1>Un "
    '<B>ca</b>fé</h1><p title="a>b">1 < 2 &amp; <a href="/x?a=1&amp;copy=2">plus</a><br>fin'
)
EXPECTED_TEXT = "Un café\n1 < 2 & plus\nfin"


def http(payload: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def response(record_number: int, block: bytes | None, *extra_headers: tuple) -> tuple:
    headers = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", f"<urn:test:{record_number}>"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Target-URI", f"http://example.org/{record_number}"),
    ]
    return [*headers, *extra_headers], block


def serialized(block: bytes) -> bytes:
    return b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)


def parse_warc_content(content: bytes) -> list[tuple]:
    chunks = content.split(warc.BLANK_LINE)
    return [
        record[1:]
        for record in warc.parse_records(chunks if chunks[-1] else chunks[:-1])
    ]


BLOCKS = st.lists(
    st.sampled_from([b"\r", b"\n", b"\r\n", b"\r\n\r\n", b"x", serialized(b"y")])
)


@settings(deadline=None, max_examples=300)
@given(st.lists(BLOCKS.map(b"".join), max_size=4))
def test_parses_blocks_with_blank_lines_and_nested_records(blocks):
    assert parse_warc_content(b"".join(map(serialized, blocks))) == [
        (block, None) for block in blocks
    ]


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha256", "sha512"])
def test_encodes_and_verifies_base32_digests(algorithm):
    encoded = base64.b32encode(hashlib.new(algorithm, b"page").digest()).decode()
    assert warc.digest(b"page", algorithm) == f"{algorithm}:{encoded.rstrip('=')}"
    assert warc.verify_digest(f"{algorithm}:{encoded}", b"page")


def test_parser_recovers_from_corrupt_records():
    invalid_length = b"WARC/1.0\r\nContent-Length: many\r\n\r\n"
    content = (
        b"noise"
        + serialized(b"one")
        + invalid_length
        + serialized(b"two")
        + serialized(b"three")
    )
    assert parse_warc_content(content[:-5]) == [
        (b"noise", "not a record"),
        (b"one", None),
        (b"", "no valid length"),
        (b"two", None),
        (b"thre", "cut short"),
    ]


def test_files_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    blocks = [bytes(range(256)), None, b"\r\n", b"z" * (17 << 20), b"same", b"same"]
    headers = [
        ("Note", "two\r\nlines"),
        ("Unset", None),
        ("content-length", "1"),
        ("Note", "é"),
    ]
    records_df = spark.createDataFrame(
        [(headers, block) for block in blocks], warc.RECORD_SCHEMA
    )
    warc.write_warc(
        records_df.coalesce(1).withColumn("value", F.lit(1)), str(tmp_path / "crawl")
    )

    (file,) = (tmp_path / "crawl").glob("*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member[:10] for member in members if member] == [b"WARC/1.1\r\n"] * len(
        blocks
    )

    (tmp_path / "plain.warc").write_bytes(b"".join(members))
    result_df = warc.read_warc(spark, str(tmp_path)).withColumn(
        "fields", F.col("headers.value")
    )
    expected = [
        (
            record_number,
            ["two lines", "é", str(len(block or b""))],
            zlib.crc32(block or b""),
            None,
        )
        for record_number, block in enumerate(blocks)
    ]
    summary_df = result_df.select("number", "fields", F.crc32("block"), "error")
    assert_same_rows(collect_rows(summary_df), expected * 2)


def test_extracts_page_text_title_and_links():
    links = [{"element": "a", "url": "/x?a=1&copy=2"}]
    meta_tags = [{"name": "robots", "content": "all"}]
    assert Page.of(HTML) == Page(EXPECTED_TEXT, "Café bar", "fr", meta_tags, links)


@pytest.mark.parametrize(
    "opening", ["<a ", "<!--", "<script>", '<a b="', "<", "<a b= "]
)
def test_parses_unterminated_markup_in_linear_time(opening):
    assert Page.of("start" + opening * 200_000).text.startswith("start")


@pytest.mark.parametrize(
    "block",
    [
        http(HTML.encode()),
        HTML.encode(),
        http(HTML.encode("cp1252"), "Content-Type: text/html;", " charset=ISO-8859-1"),
        http(
            b"<meta charset='latin1'>" + HTML.encode("cp1252"),
            "Content-Type: text/html",
        ),
        http(HTML.encode("utf-16"), "Content-Type: text/html; charset=nonsense"),
        http(gzip.compress(HTML.encode()), "Content-Encoding: gzip"),
        http(
            b"2\r\nUn\r\n17\r\n%s\r\n0\r\n\r\n" % EXPECTED_TEXT[2:].encode(),
            "Content-Type: text/plain",
            "Transfer-Encoding: chunked",
        ),
    ],
    ids=[
        "sniffed",
        "bare",
        "header charset",
        "meta charset",
        "order mark",
        "gzip",
        "chunked",
    ],
)
def test_all_encodings_decode_to_same_text(block):
    _, (_, text) = derivatives_of(*response(1, block))
    assert text.decode() == EXPECTED_TEXT


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark, tmp_path):
    page = http(
        HTML.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    digests = ("WARC-Block-Digest", warc.digest(page, "sha256")), (
        "WARC-Payload-Digest",
        "sha1:NO",
    )
    records = [
        response(1, page, *digests),
        *[response(2, http(b"GIF89a", "Content-Type: image/gif"))] * 2,
        response(3, http(b"\x1f\x8bbroken", "Content-Encoding: gzip")),
        response(4, None),
        ([("WARC-Type", "request")], b"GET /"),
        (None, None),
    ]
    crawl_dir = str(tmp_path / "crawl")
    warc.write_warc(
        spark.createDataFrame(records, warc.RECORD_SCHEMA).coalesce(2), crawl_dir
    )
    derived_df = flatten_derivatives(
        build_derivatives(spark, crawl_dir, str(tmp_path / "derived"))
    )
    text_row, metadata_row, *other_rows = derived_df.orderBy(
        "refers_to", "warc_type"
    ).collect()

    assert (text_row.content, text_row.block_digest) == (
        EXPECTED_TEXT,
        warc.digest(EXPECTED_TEXT.encode()),
    )
    assert (text_row.concurrent_to, metadata_row.concurrent_to) == (
        metadata_row.record_id,
        text_row.record_id,
    )
    for record in (text_row, metadata_row):
        assert (record.refers_to, record.target_uri) == (
            "<urn:test:1>",
            "http://example.org/1",
        )
        assert record.source_block_digest == digests[0][1]
        assert record.source_payload_digest == "sha1:NO"
    metadata = json.loads(metadata_row.content)
    assert metadata["warc_headers"][:-1] == [list(field) for field in records[0][0]]
    assert metadata["http_headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert (metadata["block"]["claim_holds"], metadata["payload"]["claim_holds"]) == (
        True,
        False,
    )
    assert other_rows[0] == other_rows[1]
    assert [
        json.loads(record.content)["not_converted"] for record in other_rows[1:]
    ] == [
        "no text in image/gif",
        "broken gzip content",
        "no text in a payload of unknown type",
    ]


def test_empty_crawl_has_no_derivatives(spark, tmp_path):
    warc.write_warc(
        spark.createDataFrame([], warc.RECORD_SCHEMA), str(tmp_path / "crawl")
    )
    assert build_derivatives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "derived")
    ).isEmpty()
