"""Parse HTTP response headers and payloads, and extract text and links from HTML."""

from __future__ import annotations

import html
import zlib
from dataclasses import dataclass

import regex

MAX_INFLATED_BYTES = 64 << 20

# Elements that start a new line of text.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
    "header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
# No pattern scans past the next "<" and then fails, so malformed markup also parses in linear time.
_ATTRIBUTES_PATTERN = r"""(?:"[^"<]*+"|'[^'<]*+'|[^<>"']++|["'])*+"""
_HIDDEN_CONTENT_PATTERN = regex.compile(
    r"(?is)<(?:!(?=--).*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))"
)
_BLOCK_TAG_PATTERN = regex.compile(
    rf"(?i)</?(?:{_BLOCK_ELEMENTS})(?=[\s/>]){_ATTRIBUTES_PATTERN}>"
)
_TAG_PATTERN = regex.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES_PATTERN}>")
_TITLE_PATTERN = regex.compile(r"(?i)<title(?=[\s>])[^<>]*+>([^<]*)")
_LINK_PATTERN = regex.compile(
    r"""(?i)<(a|area|link|img|iframe)(?=\s)[^<>]*?\s(href|src)\s*+=\s*+"""
    r"""(?|"([^"<]*)"|'([^'<]*)'|([^\s<>]+))"""
)
_CHARSET_PATTERN = regex.compile(rb"""(?i)charset\s*=\s*["']?([\w-]+)""")
_BLANK_LINE_PATTERN = regex.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER_PATTERN = regex.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        separator = _BLANK_LINE_PATTERN.search(data)
        head, body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        first_line, *lines = head.decode(errors="replace").split("\n")
        headers = []
        for line in lines:
            if line[:1] in (" ", "\t") and headers:
                headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
            elif ":" in line:
                name, _, value = line.partition(":")
                headers.append((name.strip(), value.strip()))
        return cls(first_line.strip(), headers, body)

    def header(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field, value in self.headers if field.lower() == name), None
        )


def payload(response: Message) -> bytes:
    """Return the body with any chunked transfer encoding removed.

    Crawlers often store the body already dechunked but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    if "chunked" in (response.header("Transfer-Encoding") or "").lower():
        while (match := _CHUNK_HEADER_PATTERN.match(response.body, offset)) and (
            not chunks or chunks[-1]
        ):
            offset = min(match.end() + int(match[1], 16), len(response.body))
            chunks.append(response.body[match.end() : offset])
    return b"".join(chunks) if chunks else response.body


def decode(response: Message, content: bytes) -> str:
    """Decode a payload using the header charset, falling back to the page charset, then UTF-8.

    Raises ValueError if decompression fails or its output exceeds ``MAX_INFLATED_BYTES``.
    """
    content_encoding = (response.header("Content-Encoding") or "identity").lower()
    if content_encoding != "identity":
        decompressor = zlib.decompressobj(
            _detect_window_bits(content_encoding, content)
        )
        try:
            content = decompressor.decompress(content, MAX_INFLATED_BYTES)
        except zlib.error as error:
            raise ValueError(f"unreadable {content_encoding} payload") from error
        if not decompressor.eof:
            raise ValueError(f"cut-off or oversized {content_encoding} payload")
    charset_match = _CHARSET_PATTERN.search(
        (response.header("Content-Type") or "").encode()
    )
    # The HTML standard requires the charset declaration to be within the first 1,024 bytes.
    charset_match = charset_match or _CHARSET_PATTERN.search(content, endpos=1024)
    try:
        text = content.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    return text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")


def _detect_window_bits(content_encoding: str, content: bytes) -> int:
    """Return zlib's ``wbits`` for a payload. Many servers omit the required ``deflate`` header."""
    header = int.from_bytes(content[:2], "big")
    has_header = header == 0x1F8B or (header & 0x8F00 == 0x0800 and header % 31 == 0)
    return (
        -zlib.MAX_WBITS
        if content_encoding == "deflate" and not has_header
        else zlib.MAX_WBITS | 32
    )


def parse_html(page: str) -> tuple[str, dict]:
    """Extract a page's visible text (one line per block element), title and links."""
    page = _HIDDEN_CONTENT_PATTERN.sub("", page)
    title = _TITLE_PATTERN.search(page)
    metadata = {
        "Title": title and " ".join(html.unescape(title[1]).split()),
        "Links": [
            {"path": f"{tag.upper()}@/{attribute.lower()}", "url": html.unescape(url)}
            for tag, attribute, url in _LINK_PATTERN.findall(page)
        ],
    }
    blocks = _TAG_PATTERN.sub(
        "", _BLOCK_TAG_PATTERN.sub("\n", page.replace("\n", " "))
    ).split("\n")
    lines = (" ".join(html.unescape(block).split()) for block in blocks if block)
    return "\n".join(filter(None, lines)), metadata
