"""All WARC records in this module are synthetic, and some are intentionally corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from email import message_from_bytes
from pathlib import Path

import pytest

from lastro.llm import webpages
from lastro.llm.warc import build_derivatives, read_records, write_derivatives

PAGE = """<!DOCTYPE html><title>Caf&eacute;</title><style>p{}</style><script>x="</p>"</script>
<!-- <a href=hidden> --><p>One <b>bold</b>
line &lt;p&gt;<br>1 < 2 é</p><a title="a>b">link</a>
<a href='/next?a=1&amp;b=2'></a><IMG SRC=x.png>"""
TEXT = "Café\nOne bold line <p>\n1 < 2 é\nlink"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    number: int, body: bytes, headers: str = "Content-Type: text/html", kind="response"
):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Target-URI: http://site.example/{number}\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"X-Note: folded\r\n  line\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse(record: bytes):
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = message_from_bytes(warc_header.removeprefix(b"WARC/1.1\r\n"))
    block, terminator = rest[:-4], rest[-4:]
    assert terminator == b"\r\n\r\n" and int(fields["Content-Length"]) == len(block)
    assert fields["WARC-Block-Digest"] == sha1(block)
    return fields, block.decode()


def derivatives_from_records(spark, records):
    rows = [(index, record, "other") for index, record in enumerate(records)]
    return build_derivatives(
        spark.createDataFrame(rows, "problem int, record binary, key string"), "problem"
    )


def test_derivatives_are_linked_and_preserve_source_headers(spark):
    source = response(
        1, PAGE.encode(), "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b"
    )
    rows = derivatives_from_records(spark, [source, source]).collect()
    assert [row.record for row in rows[:2]] == [row.record for row in rows[2:]]
    (metadata, content), (conversion, text) = (parse(row.record) for row in rows[:2])
    assert text == TEXT
    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for fields in (metadata, conversion):
        inherited = [
            fields[f"WARC-{name}"] for name in ("Refers-To", "Target-URI", "Date")
        ]
        assert inherited == [
            "<urn:test:1>",
            "http://site.example/1",
            "2020-02-03T04:05:06Z",
        ]

    envelope = json.loads(content)["Envelope"]
    assert ["X-Note", "folded line"] in envelope["WARC-Header-Metadata"]
    payload = envelope["Payload-Metadata"]
    assert payload["Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b"]]
    assert (
        payload["Entity-Digest"] == rows[1].source_payload_digest == sha1(PAGE.encode())
    )
    assert [link["url"] for link in payload["HTML-Metadata"]["Links"]] == [
        "/next?a=1&b=2",
        "x.png",
    ]


def test_handles_encodings_media_types_and_corrupt_records(spark):
    html = "Content-Type: text/html"
    chunks = b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    cases = [
        (
            response(0, PAGE.encode("latin-1"), f"{html}; charset=ISO-8859-1"),
            TEXT,
            None,
        ),
        (response(1, b'<meta charset="cp1252">\x80'), "€", None),
        (
            response(
                2, gzip.compress(PAGE.encode()), f"{html}\r\nContent-Encoding: gzip"
            ),
            TEXT,
            None,
        ),
        (response(3, chunks, f"{html}\r\nTransfer-Encoding: chunked"), "abc", None),
        (
            response(4, b"<b> \xff", "Content-Type: text/plain; charset=nonsense"),
            "<b> �",
            None,
        ),
        (response(5, b""), "", None),
        (response(6, b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            response(7, b"plain", f"{html}\r\nContent-Encoding: gzip"),
            None,
            "unreadable gzip payload",
        ),
        (
            response(8, b"right").replace(b"right", b"wrong"),
            "wrong",
            "wrong block digest",
        ),
        (response(9, b"cut off")[:-8], "cut", "cut-off block"),
    ]
    non_responses = [None, b"", b"\xff" * 9, response(10, b"", kind="request")]
    rows = derivatives_from_records(
        spark, [*(case[0] for case in cases), *non_responses]
    ).collect()
    for index, (_, text, error) in enumerate(cases):
        by_type = {row.warc_type: row for row in rows if row.source_key == index}
        assert by_type["metadata"].problem == error
        assert (
            parse(by_type["conversion"].record)[1] if "conversion" in by_type else None
        ) == text
    invalid_rows = [
        (row.source_key, row.record, row.problem)
        for row in rows
        if row.source_key >= len(cases)
    ]
    assert invalid_rows == [
        (index, None, "not a WARC record") for index in (10, 11, 12)
    ]


@pytest.mark.parametrize(
    "opening", ["<a ", "<a x='", "<p ", "<!--", "<script>", "<title ", "&#", " "]
)
def test_unterminated_markup_parses_in_linear_time(opening):
    webpages.parse_html("<a href" + opening * 200_000)


def test_warc_files_round_trip(spark, tmp_path):
    records = [
        response(n, b"<p>page\r\n\r\nWARC/1.0 %d" % n + b"x" * 400_000)
        for n in range(6)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:5])))
    (tmp_path / "in/b.warc").write_bytes(records[5] + records[0][:300])
    source_df = read_records(spark, str(tmp_path / "in"))
    assert [row.record for row in source_df.orderBy("path", "number").collect()] == [
        *records,
        None,
    ]

    derivatives_df = build_derivatives(source_df)
    write_derivatives(derivatives_df, str(tmp_path / "out"))
    written = [
        row.record for row in read_records(spark, str(tmp_path / "out")).collect()
    ]
    assert sorted(written) == sorted(
        filter(None, (row.record for row in derivatives_df.collect()))
    )
    assert len(written) == 12


def test_written_records_are_readable_by_offset_and_length(spark, tmp_path):
    sources = [response(n % 20, b"<p>page %d" % (n % 20)) for n in range(21)]
    derivatives_df = derivatives_from_records(spark, [*sources, None]).coalesce(2)
    index = write_derivatives(
        derivatives_df, str(tmp_path / "an archive"), 1500
    ).collect()
    records = {row.record_id: row.record for row in derivatives_df.collect()}
    assert len(index) == 42 and 4 < len({row.path for row in index}) < 42
    for row in index:
        content = Path(row.path.removeprefix("file:")).read_bytes()
        assert (
            gzip.decompress(content[row.offset :][: row.length])
            == records[row.record_id]
        )
        assert row.offset < 1500
    with pytest.raises(FileExistsError):
        write_derivatives(derivatives_df, str(tmp_path / "an archive"))


def test_output_files_are_independent_of_row_order_within_partition(spark, tmp_path):
    def write_and_read_files(name: str, sources: list) -> list[bytes]:
        write_derivatives(
            derivatives_from_records(spark, sources).coalesce(1), str(tmp_path / name)
        )
        return [file.read_bytes() for file in sorted(tmp_path.glob(f"{name}/*/*"))]

    sources = [response(n % 3, b"<p>page %d" % n) for n in range(6)]
    assert (
        write_and_read_files("first", sources)
        == write_and_read_files("second", sources[::-1])
        != []
    )


def test_custom_elements_and_empty_comments_do_not_drop_text():
    page = "<title-bar>one</title-bar> <style-guide>two</style-guide> <!-->three<style>x</style>"
    assert webpages.parse_html(page) == ("one two three", {"Title": None, "Links": []})


@pytest.mark.parametrize("window_bits", [15, -15, 31])
def test_decodes_deflate_in_zlib_raw_and_gzip_formats(window_bits):
    compressor = zlib.compressobj(wbits=window_bits)
    content = compressor.compress(PAGE.encode()) + compressor.flush()
    message = webpages.Message("", [("Content-Encoding", "deflate")], content)
    assert webpages.decode(message, content) == PAGE


def test_empty_input(spark, tmp_path):
    assert derivatives_from_records(spark, []).collect() == []
    assert (
        write_derivatives(
            derivatives_from_records(spark, []), str(tmp_path / "out")
        ).collect()
        == []
    )
