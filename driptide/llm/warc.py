"""Write web pages to WARC 1.1 archives with a merged capture index, and read them back.

Each record is a separate gzip member, which allows random access by offset. Tasks write whole files
under unique names, and only files from successful tasks are indexed. Readers use the index, so they
never see partial files left by a lost executor.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from hashlib import sha1
from itertools import chain, groupby
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8

from driptide.functions.columns import quoted
from driptide.llm.capture_index import format_index_line, merge_runs
from driptide.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_column_batches,
    rebatch_by_bytes,
)
from driptide.operators.joins import lookup_join
from driptide.sources import files
from driptide.workspace import settle

# Placeholder for an unknown capture time.
_EPOCH = datetime(1970, 1, 1)
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
# WARC profile URI for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_GZIP, _GZIP_LEVEL = 16 + zlib.MAX_WBITS, 3
# Each file's index run is sorted in memory, so cap the record count as well as the file size.
_RECORDS_PER_ARCHIVE = 100_000
# Each task reads archive ranges of _READ_BYTES, up to about _TASK_BYTES in total.
_READ_BYTES, _TASK_BYTES = 2 << 20, 64 << 20
_RECORD_SCHEMA = """
    page_id bigint, url string, captured_at timestamp_ntz, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new, shared ``folder``.

    Creates ``archives``, with files of up to about ``archive_bytes``, and their ``index``. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a
    response and the rest as revisits. ``captured_at`` names a column of naive UTC timestamps.

    Null HTML and URLs are written as empty, and a null timestamp as the Unix epoch. Null IDs sort
    first. Duplicate rows each get a record, and all rows tied for the largest ID are responses.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive")
    archives_path = files.qualify_path(spark, f"{folder}/archives")
    files.make_folder(spark, archives_path)

    capture_time = col(quoted(captured_at)) if captured_at else lit(None)
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        capture_time.cast("timestamp_ntz").alias("captured_at"),
        expr("CAST(coalesce(html, '') AS binary) AS payload"),
    ).withColumn("content", expr("unhex(sha2(payload, 256))"))
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr("max(struct(page_id, url, captured_at)) AS original"),
            expr("count(*) AS n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    with_originals = lookup_join(captures, settle(originals), "content", "left").drop(
        "content"
    )
    write_partition = partial(
        _write_files, folder=archives_path, archive_bytes=archive_bytes
    )
    index_runs = settle(
        map_batches(with_originals, write_partition, "lines array<string>")
    )
    merge_runs(index_runs).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive folder's capture index, as produced by `capture_index.merge_runs`."""
    return spark.read.parquet(f"{folder}/index")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by ``captures``, any subset of the folder's index.

    Responses include their ``payload``, verified against its digest. Revisits have a null payload,
    but carry the ``payload_bytes`` and ``payload_digest`` (SHA-1) of the ``refers_to`` page.
    Characters in ``url`` that are invalid in a URI are percent-encoded.
    """
    archives_path = files.qualify_path(captures.sparkSession, f"{folder}/archives")
    # By default, Spark would size tasks by the index rows rather than the records they reference.
    total_bytes = captures.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        total_bytes // _TASK_BYTES,
        captures.sparkSession.sparkContext.defaultParallelism,
    )
    locations = (
        captures.select("archive", "offset", "length")
        .repartition(n_partitions, "archive", expr(f"offset DIV {_READ_BYTES}"))
        .sortWithinPartitions("archive", "offset")
    )
    return map_column_batches(
        locations, partial(_read_at_offsets, folder=archives_path), _RECORD_SCHEMA
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages, yielding each file's sorted index lines after closing it."""
    file_system, path = _resolve_filesystem(folder)
    pages = (page for batch in rebatch_by_bytes(batches) for page in batch.to_pylist())
    for first_page in pages:
        file_name = f"{uuid4().hex}.warc.gz"
        lines = []
        offset = 0
        with file_system.open_output_stream(
            f"{path}/{file_name}", None, 1 << 20
        ) as archive:
            for page in chain([first_page], pages):
                digest = sha1(page["payload"]).hexdigest()
                member = zlib.compress(
                    _format_record(digest=digest, **page), _GZIP_LEVEL, _GZIP
                )
                archive.write(member)
                location = {
                    "archive": file_name,
                    "offset": offset,
                    "length": len(member),
                }
                timestamp = re.sub(r"\D", "", _warc_date(page["captured_at"]))
                lines.append(
                    format_index_line(
                        page["url"],
                        timestamp,
                        page_id=page["page_id"],
                        digest=digest,
                        **location,
                    )
                )
                offset += len(member)
                if offset >= archive_bytes or len(lines) == _RECORDS_PER_ARCHIVE:
                    break
        yield pa.record_batch({"lines": [sorted(lines)]})


def _format_record(digest: str, payload: bytes, original: dict | None, **page) -> bytes:
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    block = _HTTP_HEAD % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(digest, **page),
        "WARC-Date": _warc_date(page["captured_at"]),
        "WARC-Target-URI": quote(page["url"] or "", _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Date": _warc_date(original["captured_at"]),
            "WARC-Refers-To-Target-URI": quote(original["url"] or "", _URI_CHARACTERS),
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _record_id(
    digest: str, page_id: int | None, url: str | None, captured_at: datetime | None
) -> str:
    """Build a deterministic ID, so a revisit can reference a record without reading it."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {captured_at} {url}').urn}>"


def _warc_date(timestamp: datetime | None) -> str:
    return (timestamp or _EPOCH).isoformat(timespec="seconds") + "Z"


def _read_at_offsets(*columns: pa.Array, folder: str) -> Iterator[Columns]:
    file_system, path = _resolve_filesystem(folder)
    records, n_bytes = [], 0
    locations = zip(*(column.to_pylist() for column in columns))
    for file_name, file_locations in groupby(
        locations, key=lambda location: location[0]
    ):
        with file_system.open_input_file(f"{path}/{file_name}") as archive:
            start, buffer = 0, b""
            for _, offset, length in file_locations:
                if offset + length > start + len(buffer):
                    start, buffer = offset, archive.read_at(
                        max(length, 256 << 10), offset
                    )
                record = zlib.decompress(
                    buffer[offset - start : offset - start + length], _GZIP
                )
                records.append(_parse_record(record))
                if (n_bytes := n_bytes + len(record)) >= BATCH_BYTES:
                    yield list(zip(*records))
                    records, n_bytes = [], 0
    if records:
        yield list(zip(*records))


def _parse_record(record: bytes) -> tuple:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id and int(page_id),
        headers["WARC-Target-URI"],
        datetime.fromisoformat(headers["WARC-Date"].removesuffix("Z")),
        headers["WARC-Type"],
        refers_to and int(refers_to),
        len(payload) if is_response else int(http_headers["Content-Length"]),
        digest,
        payload if is_response else None,
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve the Arrow file system for a Hadoop path, which is unescaped and may use s3a/s3n."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", folder), "/:@"))
