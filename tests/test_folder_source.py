"""Tests for folder source filter pushdown and atomic file writes."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import functions as F

from parcelyard.sources import csv_files
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.folder_source import FolderWriter
from parcelyard.sources.named_files import scan_files, write_files
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("quick_plans")

FILE_CHUNKS = [
    (f"{name}.txt", position, f"{name}{position}")
    for name in "abcdef"
    for position in (2, 1)
]


def read_folder_contents(path):
    return {
        entry.name: entry.is_file() and entry.read_text() for entry in path.iterdir()
    }


def inject_task_failures(monkeypatch, attempts):
    """Fail the first `attempts` attempts of each task after it writes one temporary file."""
    original_draft = Folder.draft

    def failing_draft(folder):
        if (
            vars(folder).get("has_drafted")
            and TaskContext.get().attemptNumber() < attempts
        ):
            raise OSError("staged failure")
        folder.has_drafted = True
        return original_draft(folder)

    monkeypatch.setattr(Folder, "draft", failing_draft)


@pytest.fixture
def pieces(spark):
    return spark.createDataFrame(
        FILE_CHUNKS, "file_name string, at int, content string"
    )


@pytest.fixture
def folder(tmp_path):
    for name, text in {
        "a 10:00.xml": "1",
        "b.xml": "22",
        "c.csv": "",
        ".hidden.xml": "3",
    }.items():
        (tmp_path / name).write_text(text)
    return Folder(tmp_path.as_uri())


def test_scan_pushes_down_name_filter_and_distributes_files(
    spark, folder, opened_files
):
    predicate = F.col("file_name").endswith(".xml") & (F.col("folder") == "sent")
    files_df = scan_files(
        spark, {"outbox": folder, "sent": folder}, predicate, with_content=True
    )
    assert "StringEndsWith(file_name,.xml)" in get_physical_plan(files_df)
    actual = sorted(
        collect_tuples(files_df, "file_name", "content", F.spark_partition_id())
    )
    assert [row[:2] for row in actual] == [("a 10:00.xml", b"1"), ("b.xml", b"22")]
    assert actual[0][2] != actual[1][2]
    assert opened_files() == ["a 10:00.xml", "b.xml"]


@pytest.mark.parametrize("pushdown", ["true", "false"])
def test_listing_opens_no_files_and_supports_different_filters_in_one_query(
    spark, folder, opened_files, configure, pushdown
):
    configure({"spark.sql.python.filterPushdown.enabled": pushdown})
    files_df = scan_files(spark, {"sent": folder}, F.col("file_name") > "b")
    union_df = files_df.union(files_df.filter("file_name = 'c.csv'")).select(
        "file_name", "size"
    )
    assert sorted(collect_tuples(union_df)) == [
        ("b.xml", 2),
        ("c.csv", 0),
        ("c.csv", 0),
    ]
    assert opened_files() == []


def test_recent_file_on_remote_filesystem_has_no_stamp(folder):
    remote_folder = Folder(
        f"other://{folder.path}", SubTreeFileSystem("/", LocalFileSystem())
    )
    assert {file.stamp for file in remote_folder.visible_files()} == {None}


@settings(suppress_health_check=[HealthCheck.function_scoped_fixture], deadline=None)
@given(st.text("ab\r\n", max_size=20).map(str.encode), st.integers(1, 8))
def test_each_line_is_read_once_for_any_block_size(folder, content, block_size):
    Path(folder.path_of("lines")).write_bytes(content)
    blocks = [
        folder.lines("lines", offset, offset + block_size)
        for offset in range(0, len(content) + 1, block_size)
    ]
    assert sum(blocks, []) == content.splitlines()


def test_read_listed_lines_matches_spark_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "BLOCK_BYTES", 500)
    (tmp_path / "long.csv").write_text(
        "\n".join(f"line {n}" * (n % 3) for n in range(900))
    )
    (tmp_path / "é +%20.csv").write_bytes("﻿a,b\r\nZoë,1\r\n".encode())
    (tmp_path / "empty.csv").touch()
    folder = Folder(tmp_path.as_uri())
    files = csv_files.list_csv_files(spark, folder, by_day=True)
    lines_df = csv_files.read_listed_lines(files, folder)
    assert_same_rows(
        lines_df, csv_files.read_csv_lines(spark, str(tmp_path), by_day=True)
    )


def test_retried_task_leaves_no_temp_files(pieces, tmp_path, monkeypatch):
    inject_task_failures(monkeypatch, attempts=1)
    write_files(pieces, Folder(tmp_path.as_uri()), "at", envelope=("<", ">"))
    assert read_folder_contents(tmp_path) == {
        f"{name}.txt": f"<{name}1{name}2>" for name in "abcdef"
    }


def test_failed_write_leaves_folder_unchanged(pieces, tmp_path, monkeypatch, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    (tmp_path / "a.txt").write_text("earlier")
    inject_task_failures(monkeypatch, attempts=9)
    with pytest.raises(Exception, match="staged failure"):
        write_files(pieces, Folder(tmp_path.as_uri()), "at")
    assert read_folder_contents(tmp_path) == {"a.txt": "earlier"}


def test_commit_discards_unreported_speculative_attempt(tmp_path):
    writer = FolderWriter(Folder(tmp_path.as_uri()))
    commit_message, _ = (
        writer.write([pa.record_batch({"file_name": ["a.txt"], "content": [content]})])
        for content in (b"reported", b"speculative")
    )
    assert not (tmp_path / "a.txt").exists()
    writer.commit([commit_message])
    assert read_folder_contents(tmp_path) == {"a.txt": "reported"}


def test_failed_copy_leaves_no_temp_files(tmp_path):
    with pytest.raises(AttributeError):
        Folder(tmp_path.as_uri()).add("a.txt", content=None)
    assert read_folder_contents(tmp_path) == {}
