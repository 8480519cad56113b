"""Write web pages to Zstandard-compressed WARC archives and read them back.

Tasks stream archives through Arrow file systems, one record at a time. Pass ``filesystem`` when
the one Arrow infers from the folder's URI lacks credentials or an endpoint.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.llm.batches import arrow_schema
from parcelyard.llm.warc_format import (
    CorruptArchiveError,
    FrameReader,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from parcelyard.operators.joins import lookup
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.filesystem import qualify_path
from parcelyard.sources.scratch import keeps_only_result, materialize

SUFFIX = ".warc.zst"
PAGE_ID_HEADER = "Page-ID"
# The WARC standard's profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_STREAM_BUFFER_BYTES = 1 << 20

_MANIFEST_SCHEMA = "file_name string, records long, bytes long"
_RECORD_SCHEMA = """file_name string, offset long, length long, record_type string, record_id string,
    url string, headers map<string, string>, payload binary, error string"""


@dataclass(frozen=True)
class ArchiveSettings:
    """Write options. Each archive trains a compression dictionary on its first ``sample_bytes``."""

    min_revisit_bytes: int = 100
    archive_bytes: int = 1 << 30
    level: int = 3
    dictionary_bytes: int = 32 << 10
    sample_bytes: int = 1 << 20


@keeps_only_result
def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return a manifest of the files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the response record and the others become revisit records. Duplicates of
    that row are also written as responses. Null html is treated as empty, a null url becomes
    ``about:blank``, and null ids sort last.

    An archive becomes visible only when complete and is named by its content hash, so task retries
    are idempotent. The manifest lists each file's ``file_name``, ``records`` and ``bytes``.
    """
    uri = qualify_path(pages.sparkSession, folder)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(uri, filesystem)
        records = (
            _format_page_record(page, warc_date)
            for batch in batches
            for page in batch.to_pylist()
        )
        samples = iter(lambda: _take_records(records, settings.sample_bytes), [])
        for archive_index, sample in enumerate(samples):
            prefix = f"pages-{TaskContext.get().partitionId():05d}-{archive_index:03d}"
            manifest_entry = _write_archive(target, prefix, sample, records, settings)
            yield pa.RecordBatch.from_pylist([manifest_entry], schema)

    deduplicated_df = _deduplicate_payloads(pages, settings.min_revisit_bytes)
    return deduplicated_df.sortWithinPartitions("page_id", "digest", "url").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of every archive in a folder, for when no manifest is available."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select(F.substring_index("path", "/", -1).alias("file_name"))


def read_archives(
    files: DataFrame,
    folder: str,
    strict: bool = True,
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Read the archives listed in ``files.file_name`` from a folder, returning one row per record.

    Each row has the ``file_name``, ``offset`` and ``length`` of its frame, plus ``record_type``,
    ``record_id``, ``url``, ``headers`` keyed by lowercase name, and ``payload``. Corrupt data fails
    the job in ``strict`` mode and otherwise produces a row with ``error`` set. Reading continues
    after a corrupt record, but a corrupt frame skips the rest of its file.
    """
    uri = qualify_path(files.sparkSession, folder)
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = Folder(uri, filesystem)
        for file_name in chain.from_iterable(
            batch["file_name"].to_pylist() for batch in batches
        ):
            rows, buffered_bytes = [], 0
            for row in _read_archive(source, file_name):
                if strict and "error" in row:
                    raise CorruptArchiveError(
                        f"{file_name}, byte {row['offset']}: {row['error']}"
                    )
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 100 * len(
                    row.get("headers", ())
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    # File names are tiny relative to the read cost, so Spark must not coalesce their partitions.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    file_names_df = files.select("file_name").repartition(num_partitions, "file_name")
    return file_names_df.mapInArrow(read_partition, _RECORD_SCHEMA)


@keeps_only_result
def page_index(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, payload size, digest and file location of each response and revisit.

    A revisit takes its size and digest from the response it references, and ``refers_to`` holds
    that response's ``page_id``. All three are null if the response is missing from ``records``.
    """
    entries = materialize(
        records.filter(F.col("record_type").isin("response", "revisit")).select(
            F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias(
                "response_id"
            ),
            "record_type",
            "file_name",
            "offset",
        )
    )
    is_response = F.col("record_type") == "response"
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = entries.filter(is_response).select(
        "response_id", F.col("page_id").alias("response_page"), *payload_columns
    )
    return lookup(
        entries.drop(*payload_columns), responses.distinct(), "response_id"
    ).select(
        "page_id",
        *payload_columns,
        "record_type",
        F.when(~is_response, F.col("response_page")).alias("refers_to"),
        "file_name",
        "offset",
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` or, for revisits, the ``original`` it duplicates."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    first_page = F.min_by(F.struct("page_id", "url"), "page_id")
    originals = materialize(
        pages.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("n"))
        .filter(F.col("first").isNotNull() & (F.col("n") > 1))
        .drop("n")
    )
    is_revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("first.page_id")
    )
    return lookup(pages, originals, "digest").select(
        "page_id",
        "url",
        "size",
        "digest",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("first")).alias("original"),
    )


def _format_page_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["digest"], warc_date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    return format_record(
        headers, _HTTP_HEADER_TEMPLATE % page["size"] + (page["payload"] or b"")
    )


def _make_record_id(page: dict, digest: str, warc_date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {warc_date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _encode_target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])


def _take_records(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    for record in records:
        batch.append(record)
        if (byte_budget := byte_budget - len(record)) <= 0:
            break
    return batch


def _train_dictionary(
    sample: list[bytes], dictionary_bytes: int
) -> zstandard.ZstdCompressionDict:
    # The trainer needs several samples even when there are few records, so slice the data.
    data = b"".join(sample)
    slice_size = min(len(data) // 16, 4096)
    slices = [
        data[start : start + slice_size] for start in range(0, len(data), slice_size)
    ]
    return zstandard.train_dictionary(dictionary_bytes, slices, k=200, d=8, f=16)


def _write_archive(
    folder: Folder,
    prefix: str,
    sample: list[bytes],
    remaining_records: Iterable[bytes],
    settings: ArchiveSettings,
) -> dict:
    """Write the sample, then the remaining records until the archive reaches its target size."""
    dictionary = _train_dictionary(sample, settings.dictionary_bytes)
    compressor = zstandard.ZstdCompressor(
        settings.level, dictionary, write_checksum=True
    )
    content_hash, record_count = hashlib.sha256(), 0
    with folder.draft() as (stream, temp_name):
        stream.write(build_dictionary_frame(dictionary.as_bytes()))
        for record_count, record in enumerate(chain(sample, remaining_records), 1):
            frame = compressor.compress(record)
            stream.write(frame)
            content_hash.update(frame)
            if record_count >= len(sample) and stream.tell() >= settings.archive_bytes:
                break
        file_size = stream.tell()
    file_name = f"{prefix}-{content_hash.hexdigest()[:16]}{SUFFIX}"
    folder.rename(temp_name, file_name)
    return {"file_name": file_name, "records": record_count, "bytes": file_size}


def _read_archive(folder: Folder, file_name: str) -> Iterator[dict]:
    with pa.BufferedInputStream(folder.open(file_name), _STREAM_BUFFER_BYTES) as stream:
        reader = FrameReader(stream)
        try:
            for frame in reader:
                location = {
                    "offset": reader.offset,
                    "length": reader.position - reader.offset,
                }
                yield {"file_name": file_name, **location, **_frame_to_row(frame)}
        except CorruptArchiveError as exc:
            yield {"file_name": file_name, "offset": reader.offset, "error": str(exc)}


def _frame_to_row(frame: bytes) -> dict:
    try:
        record = parse_record(frame)
    except CorruptArchiveError as exc:
        return {"error": str(exc)}
    return {
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "payload": record.payload,
    }
