"""Read web archives (WARC, ISO 28500) and derive metadata and plain-text records from them.

Each response produces a ``metadata`` record, whose JSON includes all WARC and HTTP headers of the
source, and, if it is HTML or plain text, a ``conversion`` record. Both reference the response in
``WARC-Refers-To``, and the metadata references the conversion in ``WARC-Concurrent-To``. Ids and
dates are derived deterministically from the source, so a retried task writes identical bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import frames, webpages
from lastro.llm.webpages import Message
from lastro.runtime import materialize
from lastro.sources.files import Folder, arrow_file_system

_RECORD_TERMINATOR = "\r\n\r\n"
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_COLUMN_TYPES = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "concurrent_to": "string",
    "target_uri": "string",
    "warc_date": "string",
    "content_length": "bigint",
    "block_digest": "string",
    "source_payload_digest": "string",
    "problem": "string",
    "record": "binary",
}
_INDEX_SCHEMA = """warc_type string, record_id string, target_uri string,
    path string, offset bigint, length bigint"""
_INDEX_BATCH_SIZE = 4096


def build_derivatives(records: DataFrame, key: str | None = None) -> DataFrame:
    """Build derivative records from the complete WARC records in ``record``, without a shuffle.

    Each output row has the new ``record``, its main header fields as columns, and the value of the
    ``key`` column as ``source_key``. Non-response records are skipped, and duplicate inputs produce
    duplicate outputs. An empty page converts to an empty text. ``problem`` flags a response that is
    truncated, fails digest validation or cannot be decoded; its metadata is still emitted. A record
    that is null, is not valid WARC or has no id produces one row with only a ``problem``.
    """
    rows = records.select(key or F.lit(None).cast("string"), "record").toDF(
        "key", "record"
    )
    columns = {
        "source_key": rows.schema["key"].dataType.simpleString(),
        **_COLUMN_TYPES,
    }

    def derive_batch(keys: pa.Array, sources: pa.Array) -> list:
        derived = [
            (i, row)
            for i, data in enumerate(sources.to_pylist())
            for row in _derive_records(data)
        ]
        source_indices = pa.array([i for i, _ in derived], pa.int64())
        return [
            keys.take(source_indices),
            *([row.get(name) for _, row in derived] for name in _COLUMN_TYPES),
        ]

    return frames.map_slices(
        rows, derive_batch, ", ".join(map(" ".join, columns.items()))
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path``, ``number`` and ``record``.

    A task loads one file at a time, which Spark limits to 2 GB, and decompresses it record by
    record. If a file is corrupt, its last row has a null record.
    """
    schema = "path string, number bigint, record binary"
    build_batch = frames.make_batch_builder(schema)

    def split_files(batches):
        for batch in batches:
            for file_path, content in zip(*batch.columns, strict=True):
                rows, batch_bytes = [], 0
                for record_index, record in enumerate(
                    _iter_records(content.as_buffer())
                ):
                    if batch_bytes > frames.SLICE_BYTES:
                        yield build_batch(list(zip(*rows, strict=True)))
                        rows, batch_bytes = [], 0
                    rows.append((file_path.as_py(), record_index, record))
                    batch_bytes += len(record or b"")
                if rows:
                    yield build_batch(list(zip(*rows, strict=True)))

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(split_files, schema)


def write_derivatives(
    derivatives: DataFrame, folder: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write WARC files to a new folder, partitioned by ``warc_type``, and return a record index.

    Each record is gzipped separately, as archive tools expect, so it can be fetched using the
    ``path``, ``offset`` and ``length`` in its index row. A file rolls over after the record that
    brings it to at least ``file_bytes``. Null records are dropped, and duplicates are preserved.

    Files are committed atomically, and task retries are idempotent.
    """
    output_dir = Folder(derivatives.sparkSession, folder)
    if output_dir.exists():
        raise FileExistsError(output_dir.root)
    output_dir.make("")
    root = output_dir.root
    build_batch = frames.make_batch_builder(_INDEX_SCHEMA)

    def write_partition(batches):
        partition_id = TaskContext.get().partitionId()
        for warc_type, rows in groupby(frames.iter_rows(batches), itemgetter(0)):
            for file_index, first_row in enumerate(rows):
                location = f"{root}/warc_type={warc_type}/part-{partition_id:05}-{file_index:03}.warc.gz"
                index_entries = _write_file(
                    location, chain([first_row], rows), file_bytes
                )
                while chunk := list(islice(index_entries, _INDEX_BATCH_SIZE)):
                    yield build_batch(list(zip(*chunk, strict=True)))

    records = derivatives.select("warc_type", "record_id", "target_uri", "record")
    records = records.dropna(subset="record").sortWithinPartitions(records.columns)
    return materialize(records.mapInArrow(write_partition, _INDEX_SCHEMA))


def _write_file(
    location: str, rows: Iterable[tuple], file_bytes: int
) -> Iterator[tuple]:
    """Write records until the file reaches ``file_bytes``, yielding an index entry for each."""
    fs, path = arrow_file_system(location)
    parent, _, name = path.rpartition("/")
    fs.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    offset = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for *fields, record in rows:
            length = stream.write(gzip.compress(record, compresslevel=6, mtime=0))
            yield *fields, location, offset, length
            offset += length
            if offset >= file_bytes:
                break
    fs.move(temp_path, path)


def _iter_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in filter(bytes.strip, stream):
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            length = Message.parse(header).header("Content-Length") or ""
            if not line.startswith(b"WARC/") or not 0 <= int(length) < 2**31:
                raise ValueError("not a WARC record")
            if len(block := stream.read(int(length))) < int(length):
                raise EOFError
            yield header + block + _RECORD_TERMINATOR.encode()
    except (EOFError, OSError, ValueError, zlib.error):
        yield None


def _derive_records(data: bytes | None) -> list[dict]:
    source = Message.parse(data or b"")
    length = source.header("Content-Length") or ""
    is_warc = (
        source.first_line.startswith("WARC/")
        and length.isdecimal()
        and len(length) < 20
    )
    if not is_warc or not source.header("WARC-Record-ID"):
        return [{"problem": "not a WARC record"}]
    if source.header("WARC-Type") != "response":
        return []

    block = source.body[: int(length)]
    if block.startswith(b"HTTP/"):
        response = Message.parse(block)
    else:
        response = Message(
            "", [("Content-Type", source.header("Content-Type") or "")], block
        )
    payload = webpages.payload(response)
    expected_digest = source.header("WARC-Payload-Digest")
    problem = None
    if len(block) < int(length):
        problem = "cut-off block"
    elif not _digest_matches(source.header("WARC-Block-Digest"), block):
        problem = "wrong block digest"
    elif not (
        _digest_matches(expected_digest, payload)
        or _digest_matches(expected_digest, response.body)
    ):
        problem = "wrong payload digest"
    try:
        text, html_metadata = _extract_content(response, payload)
    except ValueError as error:
        text, html_metadata, problem = None, None, problem or str(error)

    common_fields = {
        "source_payload_digest": expected_digest or _sha1_digest(payload),
        "problem": problem,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.headers,
        "Payload-Metadata": {
            "Response-Message": response.first_line,
            "Headers": response.headers,
            "Entity-Length": len(payload),
            "Entity-Digest": common_fields["source_payload_digest"],
            "HTML-Metadata": html_metadata,
            "Problem": problem,
        },
    }
    metadata_json = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    )
    if text is None:
        return [
            _build_record(source, "metadata", "application/json", metadata_json)
            | common_fields
        ]
    conversion = _build_record(source, "conversion", "text/plain; charset=utf-8", text)
    metadata = _build_record(
        source, "metadata", "application/json", metadata_json, conversion["record_id"]
    )
    return [metadata | common_fields, conversion | common_fields]


def _extract_content(
    response: Message, payload: bytes
) -> tuple[str | None, dict | None]:
    """Return a payload's text and HTML metadata; each is None if the media type lacks it."""
    media_type = (
        (response.header("Content-Type") or "").partition(";")[0].strip().lower()
    )
    if media_type in _HTML_TYPES:
        return webpages.parse_html(webpages.decode(response, payload))
    return (
        webpages.decode(response, payload) if media_type == "text/plain" else None
    ), None


def _build_record(
    source: Message,
    warc_type: str,
    media_type: str,
    text: str,
    concurrent_to: str | None = None,
) -> dict:
    block = text.encode(errors="replace")
    refers_to = source.header("WARC-Record-ID")
    row = {
        "warc_type": warc_type,
        "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>",
        "refers_to": refers_to,
        "concurrent_to": concurrent_to,
        "target_uri": source.header("WARC-Target-URI"),
        "warc_date": source.header("WARC-Date"),
        "content_length": len(block),
        "block_digest": _sha1_digest(block),
    }
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": row["record_id"],
        "WARC-Refers-To": refers_to,
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Date": row["warc_date"],
        "WARC-Block-Digest": row["block_digest"],
        "Content-Type": media_type,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return row | {
        "record": f"WARC/1.1\r\n{header}\r\n".encode()
        + block
        + _RECORD_TERMINATOR.encode()
    }


def _sha1_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _digest_matches(expected_digest: str | None, data: bytes) -> bool:
    """Verify a hex or base32 digest. Return True if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
