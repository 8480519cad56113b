"""Pages round-trip through WARC archives byte for byte, and corruption is detected.

The pages and the deliberately corrupted archives are synthetic test data.
"""

import base64
import hashlib
import io
import struct
from datetime import UTC, datetime
from random import Random

import pytest
import zstandard

from parcelyard.llm import warc
from parcelyard.llm.warc_format import (
    DICTIONARY_MAGIC,
    CorruptArchiveError,
    FrameReader,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
HEADERS = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2024"}
BLOCK = b"a body\r\n\r\nWARC/1.1\r\n that looks like more"
DIGEST = base64.b32encode(hashlib.sha1(BLOCK).digest()).decode()
RECORD = format_record({**HEADERS, "WARC-Block-Digest": f"sha1:{DIGEST}"}, BLOCK)
ZSTD_FRAME = zstandard.ZstdCompressor(
    dict_data=zstandard.ZstdCompressionDict(RECORD), write_checksum=True
).compress(RECORD)


def make_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_pages_round_trip_through_multiple_archives(spark, tmp_path):
    rng = Random(1)
    bodies = [*EDGE_CASE_TEXTS, BLOCK.decode()]
    bodies += [
        " ".join(generate_words(rng, num_words)) for num_words in [600_000, *range(200)]
    ]
    pages = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2)
    )
    settings = warc.ArchiveSettings(archive_bytes=20_000, sample_bytes=5_000)
    manifest_df = warc.write_archives(pages_df, str(tmp_path), NOON, settings)

    records_df = warc.read_archives(manifest_df, str(tmp_path))
    expected = [(url, (html or "").encode()) for _, url, html in pages]
    assert_same_rows(records_df.select("url", "payload"), expected)
    files = [(path.name, path.stat().st_size) for path in tmp_path.iterdir()]
    assert len(files) > 2
    assert_same_rows(manifest_df.select("file_name", "bytes"), files)

    warc.write_archives(pages_df, str(tmp_path), NOON, settings)
    assert len(list(tmp_path.iterdir())) == len(files)

    # A third-party reader needs only the dictionary and the record's frame to decompress a record.
    last_row = records_df.tail(1)[0]
    data = (tmp_path / last_row.file_name).read_bytes()
    magic, size = struct.unpack_from("<II", data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        data[last_row.offset :][: last_row.length]
    )
    assert magic == 0x184D2A5D and record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    assert record.endswith(last_row.payload + b"\r\n\r\n")


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    large_html, small_html = "é" * 50, "e" * 99
    pages = [
        (5, None, large_html),
        *[(2, "a b\r\nX: y", large_html)] * 2,
        (None, "", large_html),
        (7, "u", small_html),
    ]
    pages += [(8, "u", small_html), (9, "u", None), (10, "u", "")]
    manifest_df = warc.write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path), NOON
    )
    records_df = warc.read_archives(manifest_df, str(tmp_path))
    expected = [
        make_index_row(page_id, html, 2 if page_id in (5, None) else None)
        for page_id, _, html in pages
    ]
    assert_same_rows(warc.page_index(records_df).drop("file_name", "offset"), expected)
    assert {("about:blank",), ("a%20b%0D%0AX:%20y",)} <= set(
        collect_tuples(records_df, "url")
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    manifest_df = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), NOON
    )
    assert (
        collect_tuples(warc.page_index(warc.read_archives(manifest_df, str(tmp_path))))
        == []
    )


@pytest.mark.parametrize(
    "archive",
    [
        build_dictionary_frame(RECORD) + ZSTD_FRAME + ZSTD_FRAME,
        struct.pack("<II", DICTIONARY_MAGIC, len(RECORD))
        + RECORD
        + ZSTD_FRAME
        + ZSTD_FRAME,
        struct.pack("<II3s", 0x184D2A50, 3, b"any").join(
            [zstandard.compress(RECORD)] * 2
        ),
    ],
    ids=[
        "compressed dictionary",
        "plain dictionary",
        "no dictionary and a foreign frame",
    ],
)
def test_reads_every_archive_layout(archive):
    frames = FrameReader(io.BytesIO(archive))
    assert [parse_record(frame).payload for frame in frames] == [BLOCK] * 2


def test_truncated_or_oversized_frame_raises_corrupt_archive_error():
    dictionary_frame = build_dictionary_frame(RECORD)
    for size in set(range(1, len(dictionary_frame + ZSTD_FRAME))) - {
        len(dictionary_frame)
    }:
        with pytest.raises(CorruptArchiveError):
            list(FrameReader(io.BytesIO((dictionary_frame + ZSTD_FRAME)[:size])))
    with pytest.raises(CorruptArchiveError, match="more than 99 bytes"):
        list(FrameReader(io.BytesIO(zstandard.compress(RECORD)), max_record_bytes=99))


@pytest.mark.parametrize(
    "record, complaint",
    [
        (RECORD.replace(b"WARC/1.1", b"WARC/9", 1), "version"),
        (RECORD.replace(b"WARC-Date:", b"Date:"), "missing headers: warc-date"),
        (RECORD.replace(b"WARC-Date:", b"WARC-Date"), "no name"),
        (RECORD.replace(b"Content-Length: ", b"Content-Length: 1"), "Content-Length"),
        (RECORD[:-1] + b"x", "Content-Length"),
        (RECORD * 2, "Content-Length"),
        (RECORD.replace(b"a body", b"A body"), "warc-block-digest"),
    ],
)
def test_malformed_record_raises_descriptive_error(record, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        parse_record(record)


def test_corruption_fails_strict_read_and_is_reported_by_lenient_read(spark, tmp_path):
    valid_frame = zstandard.compress(RECORD)
    invalid_frame = zstandard.compress(b"nonsense")
    (tmp_path / "my first.warc.zst").write_bytes(
        valid_frame + invalid_frame + valid_frame + valid_frame[:-3]
    )
    files_df = warc.list_archives(spark, str(tmp_path))
    records = (
        warc.read_archives(files_df, str(tmp_path), strict=False)
        .sort("offset")
        .collect()
    )
    assert [row.error is None for row in records] == [True, False, True, False]
    with pytest.raises(Exception, match=f"byte {len(valid_frame)}: unknown version"):
        warc.read_archives(files_df, str(tmp_path)).collect()
