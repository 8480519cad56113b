"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelyard.sources.filesystem import resolve_hadoop_path

Arguments = ParamSpec("Arguments")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_scratch_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_scope"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A local session without one gets a temporary folder. On a cluster the executors could not see
    such a folder, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="parcelyard-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if f"{urlparse(checkpoint_dir).path}/" not in f"{sc.getCheckpointDir()}/":
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/parcelyard-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that the optimizer has accurate size statistics.

    The table is deleted when the enclosing ``scratch_scope`` exits, or kept if there is no scope.
    """
    return _write(df, _scoped_scratch_paths.get([]))


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, without running a second job."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within this scope.

    Also usable as a job decorator. DataFrames that read those tables must not outlive the scope.
    """
    scratch_paths: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for spark, path in scratch_paths:
            filesystem, hadoop_path = resolve_hadoop_path(spark, path)
            filesystem.delete(hadoop_path, True)


def keeps_only_result(
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_scratch_paths = _scoped_scratch_paths.get([])
        with scratch_scope():
            return _write(compute(*args, **kwargs), outer_scratch_paths)

    return wrapper


def _write(df: DataFrame, scratch_paths: list[tuple[SparkSession, str]]) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark)
    scratch_paths.append((spark, path))
    # Later reads use the written table, so upstream shuffle files can be cleaned up immediately.
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)
    return spark.read.schema(df.schema).parquet(path)
