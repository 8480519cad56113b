"""Order batch XML files sent to the warehouse, and the folders they move through.

Batch file names must be preserved, so Spark tasks copy and move the files directly. Each task
handles the file names in its partition, so repartition them once with ``spread`` before they are
stored or passed downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from io import BytesIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.text import column, empty_if_null
from parcelyard.sources.arrow_batches import limit_arrow_batch_size
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.filesystem import qualify_path
from parcelyard.sources.named_files import scan_files

XML_ENCODING_PATTERN = r"""\A(<\?xml[^>]*encoding\s*=\s*["'])[A-Za-z][\w.-]*"""
SAFE_FILE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"


@dataclass(frozen=True)
class BatchFolders:
    """Locations of pending, delivered, archived and quarantined (unreadable) batches.

    All except ``warehouse`` are on the same file system as the workspace. Tasks access them through
    Arrow; ``filesystems`` maps each URI scheme that needs credentials to a configured file system.
    """

    outbox: str
    warehouse: str
    sent: str
    quarantine: str
    filesystems: Mapping[str, FileSystem] = field(default_factory=dict)

    @classmethod
    def under(cls, root: str) -> BatchFolders:
        """Configure all four folders as subfolders of ``root``."""
        return cls(
            *[
                f"{root}/{name}"
                for name in ("outbox", "warehouse", "sent", "quarantine")
            ]
        )

    def for_tasks(self, spark: SparkSession, path: str) -> Folder:
        """Resolve any path to a ``Folder`` that can be used on executors."""
        uri = qualify_path(spark, path)
        return Folder(uri, self.filesystems.get(uri.partition(":")[0]))

    def labelled(self, spark: SparkSession, *labels: str) -> dict[str, Folder]:
        """Map the given labels to their ``Folder``. Tables label the warehouse as ``remote``."""
        paths = vars(self) | {"remote": self.warehouse}
        return {label: self.for_tasks(spark, paths[label]) for label in labels}


def read_batch_folders(
    spark: SparkSession, folders: BatchFolders, where: Column | bool = True
) -> DataFrame:
    """Read the folders as an ``order_batches`` table, opening only files that match ``where``."""
    content_df = scan_files(
        spark, folders.labelled(spark, "outbox", "sent"), where, with_content=True
    )
    remote_df = scan_files(spark, folders.labelled(spark, "remote"), where)
    xml_text = F.try_validate_utf8(F.col("content").cast("string"))
    return content_df.unionByName(remote_df, allowMissingColumns=True).select(
        "file_name", "folder", "written_at", xml_text.alias("xml_text")
    )


def copy_files(files_df: DataFrame, source: Folder, target: Folder) -> None:
    """Copy the listed files, skipping any that already exist in the target."""
    for_each_row(
        files_df.select("file_name"), lambda name: source.copy_to(target, name, name)
    )


def move_files(
    files_df: DataFrame, source: Folder, *targets: Folder, choice: Column | int = 0
) -> None:
    """Move each listed file to the target at index ``choice``, skipping missing files."""
    moves_df = files_df.select("file_name", F.lit(choice).cast("int").alias("choice"))
    for_each_row(
        moves_df, lambda name, index: source.move_to(targets[index], name, name)
    )


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the executors with each row's values. The action must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                action(*(value.as_py() for value in row))
        yield from ()

    limit_arrow_batch_size(df).mapInArrow(process_partition, "nothing int").collect()


def sanitize_file_name(file_name: Column | str) -> Column:
    """Return the file name if it is safe to create, otherwise a name based on its SHA-256 hash."""
    hashed_name = F.concat(F.sha2(file_name, 256), F.lit(".xml"))
    return F.when(
        column(file_name).rlike(SAFE_FILE_NAME_PATTERN), column(file_name)
    ).otherwise(hashed_name)


def restore_folders(
    batches: DataFrame,
    folders: BatchFolders,
    labels: Sequence[str] = ("outbox", "remote"),
) -> None:
    """Recreate folders (by default the outbox and warehouse) from ``order_batches`` rows.

    Files are named by ``sanitize_file_name`` and written as UTF-8, regardless of their original
    encoding. Warehouse files are created empty because only their names are known.
    """
    folders_by_label = folders.labelled(batches.sparkSession, *labels)
    xml_text = F.regexp_replace(
        empty_if_null("xml_text"), XML_ENCODING_PATTERN, "$1UTF-8"
    )
    selected_df = batches.filter(F.col("folder").isin(*folders_by_label))

    def write_file(label: str, name: str, content: bytes) -> None:
        if content:
            folders_by_label[label].add(name, BytesIO(content))
        else:
            folders_by_label[label].add_empty(name)

    files_df = selected_df.select(
        "folder", sanitize_file_name("file_name"), xml_text.cast("binary")
    )
    for_each_row(files_df.toDF("folder", "name", "content"), write_file)
