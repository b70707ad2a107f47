"""Derive metadata and plain-text records from a crawl's response records.

Each response produces a ``metadata`` record, plus a ``conversion`` record if it is HTML or text.
Both reference the response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``. The
metadata is JSON with all of the response's WARC and HTTP headers, its declared and computed
digests, and the page's title, meta tags and links. Record IDs are derived deterministically from
the response, so they are stable across reruns.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from stintlab.llm import warc
from stintlab.llm.warc import Headers, Record
from stintlab.llm.web_pages import Page, Response, decode_text

# Maps each inherited header of a derived record to the response header it is copied from.
_INHERITED_HEADERS = {
    "WARC-Date": "warc-date",
    "WARC-Target-URI": "warc-target-uri",
    "WARC-Refers-To": "warc-record-id",
    "WARC-Truncated": "warc-truncated",
    "Source-Block-Digest": "warc-block-digest",
    "Source-Payload-Digest": "warc-payload-digest",
}
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def build_derivatives(
    spark: SparkSession, crawl_path: str, output_dir: str
) -> DataFrame:
    """Write derivatives of the WARC files in ``crawl_path`` to a new directory and read them back.

    Runs without a shuffle and skips non-response records. A non-text or undecodable payload gets
    only a metadata record stating the reason. Digest mismatches are also reported in the metadata.
    Truncated responses are converted as far as possible, and ``WARC-Refers-To`` is omitted if the
    response has no ID. Responses are not deduplicated, and empty input produces empty output.
    """
    warc.transform_warc(spark, crawl_path, output_dir, derivatives_of)
    return warc.read_warc(spark, output_dir)


def flatten_derivatives(records: DataFrame) -> DataFrame:
    """Flatten derived records into header columns, with the block as ``content``."""
    columns = {
        "warc_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "warc_date": "WARC-Date",
        "block_digest": "WARC-Block-Digest",
        "source_block_digest": "Source-Block-Digest",
        "source_payload_digest": "Source-Payload-Digest",
    }
    return warc.with_header_fields(records, **columns).selectExpr(
        *columns, "string(block) AS content"
    )


def derivatives_of(headers: Headers, block: bytes) -> Iterator[Record]:
    """Yield the records derived from a response record; other record types yield nothing."""
    source_headers = warc.headers_to_dict(headers)
    if source_headers.get("warc-type", "").lower() != "response":
        return
    response = Response.of(block)
    computed_digests = {
        "warc-block-digest": warc.digest(block),
        "warc-payload-digest": warc.digest(response.payload),
    }
    metadata = {
        "warc_headers": headers,
        "http_status": response.status,
        "http_headers": response.headers,
    }
    for part, content in (("block", block), ("payload", response.payload)):
        actual = computed_digests[f"warc-{part}-digest"]
        expected = source_headers.get(f"warc-{part}-digest")
        digest_matches = expected == actual or warc.verify_digest(expected, content)
        metadata[part] = {
            "length": len(content),
            "digest": actual,
            "claim_holds": digest_matches,
        }

    conversion = {}
    try:
        page = vars(_parse_response_page(response))
        conversion["conversion"] = page.pop("text").encode()
        metadata["page"] = page
    except ValueError as error:
        metadata["not_converted"] = str(error)
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    blocks = {"metadata": metadata_json.encode(), **conversion}

    source_headers = computed_digests | source_headers
    inherited = [
        (name, source_headers[key])
        for name, key in _INHERITED_HEADERS.items()
        if key in source_headers
    ]
    id_seed = " ".join(
        [*(value for _, value in inherited), computed_digests["warc-block-digest"]]
    )
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {id_seed}').urn}>"
        for warc_type in blocks
    }
    for warc_type, content in blocks.items():
        concurrent_headers = [
            ("WARC-Concurrent-To", record_ids[other])
            for other in record_ids
            if other != warc_type
        ]
        content_headers = [
            ("WARC-Block-Digest", warc.digest(content)),
            ("Content-Type", _CONTENT_TYPES[warc_type]),
        ]
        id_headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
        ]
        yield id_headers + inherited + concurrent_headers + content_headers, content


def _parse_response_page(response: Response) -> Page:
    """Parse the payload as HTML or plain text, or raise ValueError."""
    content_type = warc.headers_to_dict(response.headers).get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    body = response.body()
    if "html" in media_type or (not media_type and body.lstrip().startswith(b"<")):
        return Page.of(decode_text(body, content_type))
    if media_type == "text/plain":
        return Page(decode_text(body, content_type))
    raise ValueError(f"no text in {media_type or 'a payload of unknown type'}")
