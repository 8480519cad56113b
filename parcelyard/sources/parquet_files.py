"""In-place Parquet rewrites, for the one case where publishing a new version is not enough."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.named_files import write_files
from parcelyard.sources.scratch import scratch_scope, materialize, materialize_and_count

# Captures the file name from a path, along with its partition directory if there is one.
_RELATIVE_PATH_PATTERN = r"/((?:[^/]+=[^/]*/)?[^/]+)\z"


@scratch_scope()
def rewrite_in_place(
    scan: DataFrame, folder: Folder, change: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite only the files of a scanned folder in which ``change`` modifies a value.

    ``change`` must keep every row and column. File names and row order are preserved, so bucketing
    stays valid, and no file is replaced until all are written. Each task holds one file in memory.
    """
    columns = scan.columns

    def serialize_file(table: pa.Table) -> pa.Table:
        buffer = pa.BufferOutputStream()
        pq.write_table(table.sort_by("_row").select(columns), buffer)
        return pa.table(
            {"file_name": table["_file"][:1], "content": [bytes(buffer.getvalue())]}
        )

    with_metadata_df = scan.withColumns(
        {
            "_file": F.regexp_extract("_metadata.file_path", _RELATIVE_PATH_PATTERN, 1),
            "_row": F.col("_metadata.row_index"),
            "_before": F.struct(*columns),
        }
    )
    is_changed = (F.struct(*columns) != F.col("_before")).alias("_differs")
    updated_df = materialize(
        change(with_metadata_df).select(*columns, "_file", "_row", is_changed)
    )
    changed_files_df, file_count = materialize_and_count(
        updated_df.filter("_differs").select("_file").distinct()
    )
    if file_count:
        rows_by_file = updated_df.join(changed_files_df, "_file", "left_semi").groupBy(
            "_file"
        )
        write_files(
            rows_by_file.applyInArrow(
                serialize_file, "file_name string, content binary"
            ),
            folder,
        )
