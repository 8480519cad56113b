"""Tests that file contents are passed to Python in Arrow batches of at most a few megabytes."""

import pytest
from pyspark.sql import functions as F

from parcelyard.sources.arrow_batches import limit_arrow_batch_size
from parcelyard.sources.batch_files import BatchFolders, restore_folders
from parcelyard.sources.named_files import write_files
from parcelyard.sources.order_xml import parse_batches
from parcelyard.sources.shop import Shop
from tests.support.memory import LARGE_BATCH_CONF, measure_max_batch_bytes


@pytest.mark.parametrize("step", ["restore", "parse", "write"])
def test_file_steps_limit_arrow_batch_size(spark, messy_dir, tmp_path, configure, step):
    configure(LARGE_BATCH_CONF)
    batches_df = Shop(spark, messy_dir).order_batches
    folders = BatchFolders.under(str(tmp_path))
    chunks_df = spark.range(1).withColumns(
        {"file_name": F.lit("a"), "content": F.lit("b")}
    )
    steps = {
        "restore": lambda: restore_folders(batches_df, folders),
        "parse": lambda: parse_batches(batches_df),
        "write": lambda: write_files(chunks_df, folders.for_tasks(spark, folders.sent)),
    }
    steps[step]()
    assert measure_max_batch_bytes(spark) < 5 << 20


def test_smaller_user_configured_batch_size_is_preserved(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1m"})
    limit_arrow_batch_size(spark.range(1))
    assert measure_max_batch_bytes(spark) < 2 << 20
