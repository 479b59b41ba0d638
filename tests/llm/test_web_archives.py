"""Test WARC files and their derived records. All pages, URLs and corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pytest

from chartreach.llm import web_pages
from chartreach.llm.warc import (
    RECORD_SCHEMA,
    make_record,
    parse_fields,
    read_archive,
    write_archive,
)
from chartreach.llm.web_derivatives import derive_from_response, derive_records
from chartreach.llm.web_pages import Page
from tests.helpers import assert_same_rows, tuples
from tests.llm.corpus import documents

SAMPLE_HTML = """<!DOCTYPE html><HTML lang=fr><head><meta name="a" content='b &amp; c'><title>Caf&eacute;  menu</title>
<style>p > b {}</style><script>if (a < b) write("</p>")</script></head><body><!-- <p>hidden --><p>Un <b>gr</b>and
  café<br>1 < 2 &lt;p&gt;<ul><li><a title="a > b" href="/next?x=1&amp;y=2">Suite</a><li><img src=cup.png></ul>"""
EXPECTED_TEXT = "Café menu\nUn grand café\n1 < 2 <p>\nSuite"


def compute_sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    body, http_headers=("Content-Type: text/html",), number=1, kind="response", more=()
):
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{number}>"),
        ("WARC-Date", "2020-02-02T00:00:00Z"),
    ]
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    return make_record(
        [*fields, ("WARC-Target-URI", f"https://site.example/{number}"), *more], block
    )


def test_derived_records_reference_response_and_preserve_headers_and_digests():
    extra_fields = [
        ("WARC-Payload-Digest", compute_sha1_digest(b"another body")),
        ("X-Note", "one"),
        ("X-Note", "two"),
    ]
    source = make_response_record(
        SAMPLE_HTML.encode(),
        ["Content-Type: text/html", "Link: a,", " b"],
        more=extra_fields,
    )
    metadata, conversion = derive_from_response(source)
    metadata_fields, conversion_fields = (
        dict(parse_fields(record.header)) for record in (metadata, conversion)
    )
    for record_type, fields, (_, block) in (
        ("metadata", metadata_fields, metadata),
        ("conversion", conversion_fields, conversion),
    ):
        assert (
            fields.items()
            >= {
                "WARC-Type": record_type,
                "WARC-Refers-To": "<urn:test:1>",
                "WARC-Target-URI": "https://site.example/1",
                "WARC-Date": "2020-02-02T00:00:00Z",
                "WARC-Block-Digest": compute_sha1_digest(block),
                "Content-Length": str(len(block)),
            }.items()
        )
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    assert conversion.block.decode() == EXPECTED_TEXT
    assert json.loads(metadata.block) == {
        "WARC-Headers": [
            line.split(": ", 1) for line in source.header.splitlines()[1:]
        ],
        "Block-Digest": compute_sha1_digest(source.block),
        "Block-Digest-Matches": True,
        "HTTP-Status": 200,
        "HTTP-Headers": [["Content-Type", "text/html"], ["Link", "a, b"]],
        "Payload-Length": len(SAMPLE_HTML.encode()),
        "Payload-Digest": compute_sha1_digest(SAMPLE_HTML.encode()),
        "Payload-Digest-Matches": False,
        "Page": {
            "Title": "Café menu",
            "Language": "fr",
            "Metas": [{"name": "a", "content": "b & c"}],
            "Links": [
                {"path": "A@/href", "url": "/next?x=1&y=2"},
                {"path": "IMG@/src", "url": "cup.png"},
            ],
        },
    }


@pytest.mark.parametrize(
    ("http", "body", "text"),
    [
        (["Content-Type: text/html; charset=ISO-8859-1"], b"<p>caf\xe9", "café"),
        (
            ["Content-Type: text/html"],
            '<meta charset="koi8-r">да'.encode("koi8-r"),
            "да",
        ),
        (["Content-Type: text/html; charset=nonsense"], b"\xef\xbb\xbfa\xffb", "a�b"),
        (["Content-Type: text/html; charset=latin1"], b"\x93quoted\x94", "“quoted”"),
        (
            ["Content-Type: text/html; charset=latin1"],
            "<p>marké".encode("utf-16"),
            "marké",
        ),
        (["Content-Type: text/html"], "<meta charset=utf-16>déjà".encode(), "déjà"),
        (
            ["Content-Type: text/html; charset=hex"],
            '<meta charset="koi8-r">да'.encode("koi8-r"),
            "да",
        ),
        (["Content-Type: text/plain; charset=unicode_escape"], rb"a\tb", r"a\tb"),
        (["Content-Type: text/plain; charset=punycode"], b"a-z9z9", "a-z9z9"),
        (["content-type: TEXT/plain"], b"<kept>  as is\n", "<kept>  as is\n"),
        (
            ["Content-Type: text/html", "Content-Encoding: gzip"],
            gzip.compress(b"<p>packed"),
            "packed",
        ),
        (
            ["Content-Type: text/html", "Transfer-Encoding: chunked"],
            b"4\r\n<p>c\r\n2;x\r\nut\r\n0\r\n\r\n",
            "cut",
        ),
        (
            ["Content-Type: text/html", "Transfer-Encoding: chunked"],
            b"<p>joined",
            "joined",
        ),
        ([], b" <p>untyped", "untyped"),
        (["Content-Type: text/html"], b"", ""),
        (["Content-Type: image/png"], b"\x89PNG", None),
        (["Content-Type: text/html", "Content-Encoding: gzip"], b"not packed", None),
        (
            ["Content-Type: text/html", "Content-Encoding: deflate"],
            zlib.compress(b"a" * 10**6),
            None,
        ),
    ],
)
def test_decodes_body_as_declared_or_emits_metadata_only(monkeypatch, http, body, text):
    monkeypatch.setattr(web_pages, "MAX_BODY_BYTES", 1000)
    _, *conversions = derive_from_response(make_response_record(body, http))
    assert [record.block.decode() for record in conversions] == (
        [] if text is None else [text]
    )


@pytest.mark.parametrize("at_once", [1, 7, 16 * 1024])
@pytest.mark.parametrize(
    ("compression", "packed"),
    [
        ("gzip", gzip.compress(b"one ") + gzip.compress(b"") + gzip.compress(b"two")),
        ("gzip", gzip.compress(b"one two") + b"\r\n"),
        ("gzip", gzip.compress(b"one two")[:-8]),
        ("deflate", zlib.compress(b"one two")),
        ("deflate", zlib.compress(b"one two")[2:-4]),
    ],
    ids=["members", "trailing bytes", "cut off", "zlib", "bare"],
)
def test_decompresses_entire_body(monkeypatch, at_once, compression, packed):
    monkeypatch.setattr(web_pages, "_PACKED_BYTES_AT_ONCE", at_once)
    _, conversion = derive_from_response(
        make_response_record(
            packed, ["Content-Type: text/plain", f"Content-Encoding: {compression}"]
        )
    )
    assert conversion.block == b"one two"


def test_parses_character_references_of_any_length():
    page = Page.parse(
        f"<a href='&#{'0' * 5000}66;'>&#{'0' * 5000}65; &#{'1' * 5000}; &#x{'f' * 5000};"
    )
    assert (page.text, page.links[0]["url"]) == ("A \ufffd \ufffd", "B")


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a ", '<a b="', "<a b= ", "</", "<", "&"]
)
def test_parses_repeated_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert Page.parse("seen " + opening * 200_000).text.startswith("seen")
    assert time.process_time() - start_time < 5


def test_records_derived_from_edge_case_rows_round_trip_through_archive(
    spark, tmp_path
):
    long_page = b"<p>a long page\r\n\r\nWARC/1.1\r\n" * 50_000
    responses = [
        make_response_record(body, number=number)
        for number, body in enumerate([SAMPLE_HTML.encode(), long_page, b""])
    ]
    minimal_header = "WARC/1.0\r\nwarc-type:Response \r\n"
    non_responses = [
        make_response_record(b"", kind="request"),
        (None, b"no header"),
        (None, None),
        ("", b""),
    ]
    df = documents(
        spark,
        [*responses, responses[0], (minimal_header, None), *non_responses],
        RECORD_SCHEMA,
    )
    sources = [
        *responses,
        responses[0],
        responses[0]._replace(header=minimal_header, block=b""),
    ]
    expected = [record for source in sources for record in derive_from_response(source)]

    output_dir = tmp_path / "with space"
    assert write_archive(derive_records(df), str(output_dir)) == len(expected) == 9
    assert_same_rows(tuples(read_archive(spark, str(output_dir))), expected)
    first_member = zlib.decompressobj(31).decompress(
        min(output_dir.glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member
        == expected[0].header.encode() + b"\r\n" + expected[0].block + b"\r\n\r\n"
    )


def test_corrupt_records_are_reported_or_skipped(spark, tmp_path):
    record = make_response_record(b"<p>whole")
    serialized = record.header.encode() + b"\r\n" + record.block + b"\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(serialized + serialized[:-9])
    (tmp_path / "foreign.warc.gz").write_bytes(
        gzip.compress(serialized + b"something else")
    )
    (tmp_path / "headless.warc").write_bytes(serialized + serialized[:30])
    assert tuples(read_archive(spark, str(tmp_path), skip_damage=True)) == [record] * 3
    with pytest.raises(Exception, match="cut.warc: A record is cut off"):
        read_archive(spark, str(tmp_path / "cut.warc")).count()
