"""Writing and reading WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so it can be located by archive name and offset. Tasks
access the directory through Arrow filesystems: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tremorline.session import materialize, release

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 * 2**20
UNKNOWN_TIME = datetime(1970, 1, 1)

# Format constants: the revisit profile, and the placeholder URI for a null url.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**15
_BATCH_BYTES = 8 * 2**20

_MANIFEST_SCHEMA = "archive string, records long, bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    fetched_at_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a WARC record for each row of `page_id`, `url` and `html` to a new directory.

    Among pages with the same payload of at least `min_revisit_bytes`, the smallest id gets a
    response record and the others get revisit records. `fetched_at_column` optionally names
    a column of UTC timestamps.

    Null html becomes an empty payload, a missing time becomes `UNKNOWN_TIME`, and a null url
    reads back as null; spaces and control characters in urls are percent-encoded. Duplicate rows
    are all written, a page with a null id is always a response, and other columns are ignored.
    Empty input produces no archives.

    Each task attempt writes its own files, and only those of successful attempts are committed
    to the manifest, so losing an executor neither drops nor duplicates records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    fetch_time = col(fetched_at_column) if fetched_at_column else lit(None)
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        fetch_time.cast("timestamp_ntz").alias("fetched_at"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    revisits = _find_revisits(records, min_revisit_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (gzip.compress(_format_record(row), 4, mtime=0) for row in rows)
        for first in members:
            entry = _write_archive(
                archive_dir, itertools.chain([first], members), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    with_originals = records.join(revisits, ["page_id", "digest"], "left")
    with_originals.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{archive_dir}/manifest"
    )
    release(revisits)


def read_archives(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the records written by `write_archives`, each with its archive, offset and length.

    `payload_bytes` and `payload_digest` describe the full payload, even for a revisit, whose
    own `payload` is null. A truncated archive or a digest mismatch raises an error.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            buffer, buffered_bytes = [], 0
            for record in _read_archive(
                archive_dir, entry["archive"], entry["records"]
            ):
                buffer.append(record)
                buffered_bytes += record["length"] + len(record["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{archive_dir}/manifest")
    by_archive = manifest.repartitionByRange(max(1, manifest.count()), "archive")
    return by_archive.mapInArrow(
        read_partition, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Find the `original` of each page with a duplicate payload, without shuffling payloads."""
    is_eligible = (F.length("payload") >= min_bytes) & col("page_id").isNotNull()
    digests = materialize(records.where(is_eligible).drop("payload"))
    originals = materialize(
        digests.groupBy("digest")
        .agg(
            F.min(struct("page_id", "url", "fetched_at")).alias("original"),
            F.max("page_id"),
        )
        .where(col("original.page_id") < col("max(page_id)"))
        .select("digest", "original")
    )
    revisits = materialize(
        digests.join(originals, "digest")
        .where(col("page_id") > col("original.page_id"))
        .select("page_id", "digest", "original")
        .repartition("page_id")
        .distinct()
    )
    release(digests, originals)
    return revisits


def _resolve_filesystem(archive_dir: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"\w+:/", archive_dir):
        return fs.FileSystem.from_uri(quote(archive_dir, safe=":/@"))
    return fs.LocalFileSystem(), archive_dir


def _write_archive(
    archive_dir: str, members: Iterator[bytes], target_bytes: int
) -> dict:
    """Write gzip members until the file reaches `target_bytes`, and return its manifest entry.

    The file is written under a temporary name and renamed only once it is complete.
    """
    filesystem, path = _resolve_filesystem(archive_dir)
    filesystem.create_dir(path)
    name = f"{uuid.uuid4().hex}.warc.gz"
    count = 0
    size = 0
    with filesystem.open_output_stream(
        f"{path}/{name}.open", None, buffer_size=2**20
    ) as stream:
        for member in members:
            stream.write(member)
            count, size = count + 1, size + len(member)
            if size >= target_bytes:
                break
    filesystem.move(f"{path}/{name}.open", f"{path}/{name}")
    return {"archive": name, "records": count, "bytes": size}


def _get_header_values(page: dict) -> tuple[str, str, str]:
    """Return a page's record id, target URI and date, formatted as header values."""
    url = _NO_URL if page["url"] is None else page["url"]
    urn = uuid.uuid4().urn if page["page_id"] is None else f"urn:page:{page['page_id']}"
    return (
        f"<{urn}>",
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        f"{(page['fetched_at'] or UNKNOWN_TIME).isoformat()}Z",
    )


def _format_record(page: dict) -> bytes:
    record_id, target_uri, date = _get_header_values(page)
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": target_uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if page["original"]:
        names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
        fields |= {"WARC-Profile": _REVISIT_PROFILE} | dict(
            zip(names, _get_header_values(page["original"]))
        )
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_archive(archive_dir: str, name: str, expected_records: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive_dir)
    offset = count = 0
    with filesystem.open_input_stream(
        f"{path}/{name}", None, buffer_size=2**20
    ) as stream:
        for content, length in _iter_gzip_members(stream):
            yield _parse_record(content) | {
                "archive": name,
                "offset": offset,
                "length": length,
            }
            offset, count = offset + length, count + 1
    if count != expected_records:
        raise ValueError(f"{name} holds {count} of its {expected_records} records")


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[bytes, int]]:
    """Yield each gzip member's decompressed content and compressed length."""
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError("the archive ends within a record")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield b"".join(chunks), length


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or an HTTP response into its header fields and body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in lines}, body


def _parse_page_id(record_id: str) -> int | None:
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id)
    return int(match[1]) if match else None


def _parse_record(content: bytes) -> dict:
    fields, body = _split_message(content)
    http_headers, payload = _split_message(body[: int(fields["content-length"])])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    is_revisit = fields["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    date = datetime.fromisoformat(fields["warc-date"]).astimezone(UTC)
    return {
        "page_id": _parse_page_id(fields["warc-record-id"]),
        "url": (
            None if fields["warc-target-uri"] == _NO_URL else fields["warc-target-uri"]
        ),
        "fetched_at": date.replace(tzinfo=None),
        "record_type": fields["warc-type"],
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
