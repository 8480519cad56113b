"""A Spark data source that reads and writes files by their exact names.

Spark's built-in sources generate their own output file names and cannot read empty files or names
containing a colon. Warehouse files need all three capabilities. This module is pickled by value
and shipped to the executors, so it imports only ``file_tasks`` from this package.
"""

from __future__ import annotations

import base64
import operator
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard.sources.file_tasks import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "parcelyard_folder"
# Files are opened only if a ``content binary`` column is appended to this schema.
LISTING_SCHEMA = (
    "folder string, file_name string, size bigint, modified bigint, stamp bigint"
)

# Target bytes per partition, and the estimated cost of opening a file, expressed in bytes.
PARTITION_BYTES = 128 << 20
OPEN_COST_BYTES = 16 << 10
_COMMIT_THREADS = 16

_FILTER_OPERATORS: dict[type, Callable[[str, object], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def build_folder_options(folders: Folder | Mapping[str, Folder]) -> dict[str, str]:
    """Serialize folders, which may hold credentials, into an option whose key Spark redacts."""
    return {"secret": base64.b64encode(cloudpickle.dumps(folders)).decode()}


class FolderSource(datasource.DataSource):
    """Reads one row per file from labelled folders, and writes named files to a single folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema: StructType) -> FolderReader:
        # Spark rejects a reader that implements pushFilters unless filter pushdown is enabled.
        reader_cls = (
            PushdownFolderReader if self.options["pushdown"] == "true" else FolderReader
        )
        return reader_cls(
            self._folders(), to_arrow_schema(schema), int(self.options["parallelism"])
        )

    def writer(self, schema: StructType, overwrite: bool) -> FolderWriter:
        return FolderWriter(self._folders(), self.options["start"], self.options["end"])

    def _folders(self) -> Folder | Mapping[str, Folder]:
        return cloudpickle.loads(base64.b64decode(self.options["secret"]))


class FolderReader(datasource.DataSourceReader):
    """Lists the folders at planning time and packs their files into partitions by size."""

    def __init__(
        self, folders: Mapping[str, Folder], arrow_schema: pa.Schema, parallelism: int
    ):
        self.folders = folders
        self.layout = arrow_schema
        self.parallelism = parallelism
        self.opens_files = "content" in arrow_schema.names
        self.filters: list[datasource.Filter] = []

    def partitions(self) -> list[datasource.InputPartition]:
        files = [
            (label, file)
            for label, folder in self.folders.items()
            if self._passes("folder", label)
            for file in folder.visible_files(
                lambda name: self._passes("file_name", name)
            )
        ]
        costs = [OPEN_COST_BYTES + file.size * self.opens_files for _, file in files]
        target_bytes = PARTITION_BYTES
        if self.opens_files:
            target_bytes = min(target_bytes, sum(costs) / self.parallelism)
        file_groups, current_bytes = [[]], 0
        for (label, file), cost in zip(files, costs):
            if current_bytes >= target_bytes:
                file_groups.append([])
                current_bytes = 0
            file_groups[-1].append((label, *file))
            current_bytes += cost
        return list(map(datasource.InputPartition, file_groups))

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows = [dict(zip(self.layout.names, file)) for file in partition.value]
        if not self.opens_files:
            yield pa.RecordBatch.from_pylist(rows, self.layout)
            return
        for row in rows:
            folder = self.folders[row["folder"]]
            with suppress(FileNotFoundError), folder.open(row["file_name"]) as stream:
                yield pa.RecordBatch.from_pylist(
                    [row | {"content": stream.read()}], self.layout
                )

    def _passes(self, column: str, value: str) -> bool:
        column_filters = (f for f in self.filters if f.attribute == (column,))
        return all(_FILTER_OPERATORS[type(f)](value, f.value) for f in column_filters)


class PushdownFolderReader(FolderReader):
    """Pushes down ``folder`` and ``file_name`` filters to prune files during listing."""

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        for f in filters:
            if type(f) in _FILTER_OPERATORS and f.attribute in (
                ("folder",),
                ("file_name",),
            ):
                self.filters.append(f)
            else:
                yield f


@dataclass
class StagedFiles(datasource.WriterCommitMessage):
    """Commit message mapping the temp files written by one task attempt to their final names."""

    names: dict[str, str]


class FolderWriter(datasource.DataSourceArrowWriter):
    """Writes the ``content`` of consecutive rows with the same ``file_name`` to one file.

    Tasks write only temp files, in a hidden staging folder unique to this write. Once all tasks
    succeed, Spark reports one attempt per task, and only those files are moved to their final
    names. Files from failed or speculative attempts are deleted with the staging folder.
    """

    def __init__(self, folder: Folder, start: str = "", end: str = ""):
        self.folder = folder
        self.start = start.encode()
        self.end = end.encode()
        self.staging = folder.child(f".staging-{uuid.uuid4().hex}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        rows = (
            row for batch in iterator for row in _concat_by_file_name(*batch.columns)
        )
        final_names = {}
        for name, chunks in groupby(rows, operator.itemgetter(0)):
            with self.staging.draft() as (stream, temp_name):
                stream.write(self.start)
                stream.writelines(content for _, content in chunks)
                stream.write(self.end)
            final_names[temp_name] = name
        return StagedFiles(final_names)

    def commit(self, messages: list[StagedFiles]) -> None:
        final_names = {
            temp_name: name
            for message in messages
            for temp_name, name in message.names.items()
        }
        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            list(
                pool.map(
                    self.folder.take_in,
                    map(self.staging.path_of, final_names),
                    final_names.values(),
                )
            )
        self._drop_staging()

    def abort(self, messages: list[StagedFiles | None]) -> None:
        self._drop_staging()

    def _drop_staging(self) -> None:
        with suppress(FileNotFoundError):
            self.staging.files.delete_dir(self.staging.path)


def _concat_by_file_name(
    names: pa.Array, contents: pa.Array
) -> Iterator[tuple[str, bytes]]:
    """Yield the file name and concatenated content for each run of consecutive equal names."""
    runs = pc.run_end_encode(names)
    chunks = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], contents)
    for name, content in zip(
        runs.values, pc.binary_join(chunks, pa.scalar(b"", contents.type))
    ):
        yield name.as_py(), content.as_py()
