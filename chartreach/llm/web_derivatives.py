"""Derive metadata and plain-text records from the responses in a web archive.

Each response produces a ``metadata`` record, plus a ``conversion`` record if its body is HTML or plain text.
Both reference the response by record ID, and the metadata record links to the conversion via ``WARC-Concurrent-To``.
The metadata is JSON containing the response's WARC and HTTP headers, its digests, and the page title and links.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from chartreach.llm.warc import (
    RECORD_SCHEMA,
    Record,
    digest,
    header_field,
    batch_records,
    make_record,
    parse_fields,
    iter_records,
)
from chartreach.llm.web_pages import Page, Response

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def derive_records(records_df: DataFrame) -> DataFrame:
    """Return the derived records for all responses. Reads only ``header`` and ``block``, and does not shuffle.

    Other record types and rows with a null header are skipped, and null blocks are treated as empty. A response
    with an unsupported or undecodable body produces only a metadata record. Missing fields are omitted.
    Derived records reuse the source's date and have deterministic IDs, so task retries and duplicate rows
    produce identical records.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_records(
            derived
            for source in iter_records(batches)
            for derived in derive_from_response(source)
        )

    responses_df = records_df.where(lower(header_field("WARC-Type")) == "response")
    cleaned_df = responses_df.selectExpr(
        "make_valid_utf8(header) AS header", "coalesce(block, X'') AS block"
    )
    return cleaned_df.mapInArrow(derive_partition, RECORD_SCHEMA)


def derive_from_response(source: Record) -> Iterator[Record]:
    fields = parse_fields(source.header)
    source_headers = {name.lower(): value for name, value in reversed(fields)}
    response = Response.parse(source.block)
    block_digest = digest(source.block)
    page = _parse_page(response)

    def make_record_id(record_type: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {block_digest} {source.header}').urn}>"

    def make_derived_record(
        record_type: str,
        record_id: str,
        block: bytes,
        *extra_fields: tuple[str, str | None],
    ) -> Record:
        common_fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", source_headers.get("warc-date")),
            ("WARC-Target-URI", source_headers.get("warc-target-uri")),
            ("WARC-Refers-To", source_headers.get("warc-record-id")),
        ]
        return make_record([*common_fields, *extra_fields], block)

    metadata = {
        "WARC-Headers": fields,
        "Block-Digest": block_digest,
        "Block-Digest-Matches": _digest_matches(
            source_headers.get("warc-block-digest"), source.block
        ),
        "HTTP-Status": response.status,
        "HTTP-Headers": response.fields,
        "Payload-Length": len(response.payload),
        "Payload-Digest": digest(response.payload),
        "Payload-Digest-Matches": _digest_matches(
            source_headers.get("warc-payload-digest"), response.payload
        ),
        "Page": page
        and {
            "Title": page.title,
            "Language": page.lang,
            "Metas": page.metas,
            "Links": page.links,
        },
    }
    conversion_id = page and make_record_id("conversion")
    concurrent_to_field = ("WARC-Concurrent-To", conversion_id)
    json_content_type = ("Content-Type", "application/json")
    yield make_derived_record(
        "metadata",
        make_record_id("metadata"),
        json.dumps(metadata).encode(),
        concurrent_to_field,
        json_content_type,
    )
    if page:
        truncated_field = ("WARC-Truncated", source_headers.get("warc-truncated"))
        text_content_type = ("Content-Type", "text/plain; charset=utf-8")
        yield make_derived_record(
            "conversion",
            conversion_id,
            page.text.encode(errors="replace"),
            truncated_field,
            text_content_type,
        )


def _parse_page(response: Response) -> Page | None:
    media_type = response.value("content-type").partition(";")[0].strip()
    is_html = (
        media_type in _HTML_TYPES
        or not media_type
        and response.payload[:1024].lstrip().startswith(b"<")
    )
    if not (is_html or media_type == "text/plain") or (text := response.text()) is None:
        return None
    return Page.parse(text) if is_html else Page(text)


def _digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Check a Base32 or hex digest against ``content``. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")
