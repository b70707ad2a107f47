"""Extract page text, title and links from stored HTTP responses, tolerating malformed HTML."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

from stintlab.llm.warc import Headers, headers_to_dict, parse_headers

MAX_INFLATED_BYTES = 256 << 20

_STATUS_LINE = re.compile(rb"HTTP/\d(?:\.\d)? +(\d{3})[^\r\n]*")
_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})(?:;[^\n]*)? *\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Every branch matches to its terminator or end of input, so malformed HTML parses in linear time.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|template|noscript)(?![\w-])[^>]*>?(.*?)(?:</\1[^>]*>?|\Z)"
    r"""|/?([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?"""
    r"|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# Inline elements continue the current line of text; all others start a new one.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_LINK_ATTRIBUTE = {
    "a": "href",
    "area": "href",
    "base": "href",
    "link": "href",
    "img": "src",
}


@dataclass(frozen=True)
class Response:
    """An HTTP response. With no status line, ``status`` is None and ``payload`` is the whole block."""

    status: int | None
    headers: Headers
    payload: bytes

    @classmethod
    def of(cls, block: bytes) -> Response:
        """Parse a response record's block into status, headers and payload."""
        status_match = _STATUS_LINE.match(block)
        if not status_match:
            return cls(None, [], block)
        separator = _HEAD_END.search(block, status_match.end())
        headers = parse_headers(block[status_match.end() : separator.start()])
        return cls(int(status_match[1]), headers, block[separator.end() :])

    def body(self) -> bytes:
        """Return the dechunked and decompressed payload, or raise ValueError."""
        headers = headers_to_dict(self.headers)
        body = self.payload
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = _decode_chunked(body)
        encoding = headers.get("content-encoding", "").lower()
        if encoding in ("", "identity"):
            return body
        if encoding not in ("gzip", "x-gzip", "deflate"):
            raise ValueError(f"unknown content encoding {encoding}")
        has_magic_bytes = body.startswith((b"\x1f\x8b", b"\x78"))
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if has_magic_bytes else -zlib.MAX_WBITS
        )
        try:
            body = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error as error:
            raise ValueError(f"broken {encoding} content") from error
        if decompressor.unconsumed_tail:
            raise ValueError(f"content inflates beyond {MAX_INFLATED_BYTES} bytes")
        return body


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding, returning an unchunked payload as is.

    Many crawlers store the decoded payload but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks else payload


def decode_text(body: bytes, content_type: str) -> str:
    """Decode the body, trying the BOM, the header charset, the page charset and finally UTF-8."""
    charset_matches = (
        _CHARSET.search(source) for source in (content_type.encode(), body[:1024])
    )
    bom_encodings = [
        encoding for bom, encoding in _BOM_ENCODINGS.items() if body.startswith(bom)
    ]
    for encoding in (
        *bom_encodings,
        *(match[1].decode() for match in charset_matches if match),
    ):
        try:
            codec = codecs.lookup(encoding).name
            text = body.decode(
                "cp1252" if codec in ("ascii", "iso8859-1") else codec, "replace"
            )
            return text if codec == "utf-8" else text.encode().decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


@dataclass
class Page:
    """A page's visible text (one line per block element) and its HTML metadata."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def of(cls, markup: str) -> Page:
        """Parse HTML in a single pass. Link URLs are not resolved or normalized."""
        page, parts = cls(), _MARKUP.split(markup)
        lines = [[parts[0]]]
        for hidden_tag, content, tag, attributes, tail_text in zip(
            *(parts[n::5] for n in range(1, 6))
        ):
            if tag:
                tag = tag.lower()
                if tag not in _INLINE_TAGS:
                    lines.append([])
                if attributes and (tag in _LINK_ATTRIBUTE or tag in ("html", "meta")):
                    page._note(tag, attributes)
            elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
                page.title = _normalize_text(content)
            if tail_text:
                lines[-1].append(tail_text)
        page.text = "\n".join(
            filter(None, (_normalize_text("".join(line)) for line in lines if line))
        )
        return page

    def _note(self, tag: str, attributes: str) -> None:
        matches = reversed(_ATTRIBUTE.findall(attributes))
        # Unescape only "&amp;": in a URL, "&copy=1" is a query parameter, not an HTML entity.
        values = {
            name.lower(): "".join(value).replace("&amp;", "&")
            for name, *value in matches
        }
        if tag == "html":
            self.language = values.get("lang")
        elif tag == "meta":
            self.metas.append(
                {name: html.unescape(value) for name, value in values.items()}
            )
        elif url := values.get(_LINK_ATTRIBUTE[tag]):
            self.links.append({"element": tag, "url": url})


def _normalize_text(text: str) -> str:
    """Unescape HTML entities and collapse whitespace, with a fast path as most text is clean."""
    text = html.unescape(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
