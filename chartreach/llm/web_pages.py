"""Parse and decode HTTP responses, and extract the text, title and links of HTML pages."""

from __future__ import annotations

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape

from chartreach.llm.warc import GZIP_MAGIC, parse_fields

# Bodies that decompress beyond this are treated as undecodable, so a decompression bomb cannot exhaust task memory.
MAX_BODY_BYTES = 256 * 1024 * 1024

_END_OF_HEADER = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)(?:[; \t][^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Encodings that browsers decode as a superset (WHATWG Encoding Standard), keyed by Python codec name.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "tis-620": "cp874",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
# Python codecs that decode to text but are not character sets.
_NON_CHARSET_CODECS = ("punycode", "raw-unicode-escape", "unicode-escape")
_PACKED_BYTES_AT_ONCE = 16 * 1024
# Eight significant digits already exceed the maximum Unicode code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Unclosed markup matches to the end of the page, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|template|noscript)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?[a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) (?:>|\Z)
        | [!?/][^>]*(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Elements that browsers render on their own line.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th title tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}


@dataclass(frozen=True)
class Response:
    """A parsed HTTP response. ``payload`` is the raw bytes after the header, or the whole block if it is not HTTP."""

    status: int | None
    fields: list[tuple[str, str]]
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        if not block.startswith(b"HTTP/"):
            return cls(None, [], block)
        separator = _END_OF_HEADER.search(block)
        header = block[: separator.start()].decode("latin-1")
        status_match = _STATUS.match(header)
        return cls(
            status_match and int(status_match[1]),
            parse_fields(header),
            block[separator.end() :],
        )

    def value(self, name: str) -> str:
        return next(
            (value.lower() for key, value in self.fields if key.lower() == name), ""
        )

    def text(self) -> str | None:
        """Return the dechunked, decompressed body as text. Truncated bodies are decoded as far as possible.

        Undecodable bytes are replaced with U+FFFD. Return None if the compression is unsupported or corrupt.
        """
        body = (
            _decode_chunked(self.payload)
            if "chunked" in self.value("transfer-encoding")
            else self.payload
        )
        if (compression := self.value("content-encoding")) not in ("", "identity"):
            body = _decompress(body, compression)
        return (
            None
            if body is None
            else body.decode(self._encoding(body), "replace").removeprefix("\ufeff")
        )

    def _encoding(self, body: bytes) -> str:
        """Detect the encoding using browser precedence: byte order mark, header, in-page declaration, then UTF-8."""
        bom_encoding = next(
            (name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)),
            None,
        )
        if encoding := bom_encoding or _declared_encoding(
            self.value("content-type").encode()
        ):
            return encoding
        page_encoding = _declared_encoding(body[:1024])
        # If the declaration is readable as ASCII, the page cannot be UTF-16 or UTF-32, whatever it declares.
        return (
            page_encoding
            if page_encoding and not page_encoding.startswith("utf-")
            else "utf-8"
        )


@dataclass
class Page:
    """A parsed page. ``text`` has one line per block of visible text, including the title, with whitespace collapsed."""

    text: str = ""
    title: str | None = None
    lang: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> Page:
        page, parts = cls(), _MARKUP.split(html)
        lines = [[parts[0]]]
        for tag, attributes, trailing_text in zip(
            parts[2::4], parts[3::4], parts[4::4]
        ):
            name = (tag or "").lower()
            if name.removeprefix("/") in _BLOCK_ELEMENTS:
                lines.append([])
            if trailing_text:
                lines[-1].append(trailing_text)
            if name in _LINK_ATTRIBUTES:
                if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[name]):
                    page.links.append(
                        {
                            "path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}",
                            "url": url,
                        }
                    )
            elif name == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif name == "html":
                page.lang = _parse_attributes(attributes).get("lang")
            elif name == "title" and page.title is None:
                page.title = _normalize_text(trailing_text)
        page.text = "\n".join(
            filter(None, (_normalize_text("".join(line)) for line in lines if line))
        )
        return page


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(values))
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    """Unescape HTML character references, first truncating long numeric ones to stay within Python's int digit limit."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _declared_encoding(text: bytes) -> str | None:
    if (charset_match := _CHARSET.search(text)) is None:
        return None
    try:
        name = codecs.lookup(charset_match[1].decode()).name
        b"a".decode(name, "replace")
    except (LookupError, UnicodeError):
        return None
    return None if name in _NON_CHARSET_CODECS else _ENCODING_SUPERSETS.get(name, name)


def _decompress(compressed: bytes, compression: str) -> bytes | None:
    """Decompress a body, handling multi-member gzip and servers that send "deflate" without the zlib header."""
    magic = int.from_bytes(compressed[:2], "big")
    has_header = compressed.startswith(GZIP_MAGIC) or (
        magic % 31 == 0 and magic >> 8 & 0xF == zlib.DEFLATED
    )
    window_bits = (
        -zlib.MAX_WBITS
        if compression == "deflate" and not has_header
        else 32 + zlib.MAX_WBITS
    )
    decompressor = zlib.decompressobj(window_bits)
    body = bytearray()
    position = 0
    while not decompressor.eof and (
        chunk := compressed[position : position + _PACKED_BYTES_AT_ONCE]
    ):
        try:
            body += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if len(body) > MAX_BODY_BYTES:
            return None
        position += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof and compressed.startswith(GZIP_MAGIC, position):
            decompressor = zlib.decompressobj(window_bits)
    return bytes(body)


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    A payload with no chunks is returned unchanged, since some crawlers dechunk the body but keep the original header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK.match(payload, position):
        position = min(size_match.end() + int(size_match[1], 16), len(payload))
        chunks.append(payload[size_match.end() : position])
    return b"".join(chunks) if chunks else payload
