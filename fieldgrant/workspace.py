"""Helpers for scratch space on shared storage and for running independent Spark jobs concurrently."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fieldgrant.sources.filesystem import FileSystem

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Compression codec for all tables and intermediate results. It produces smaller files than Snappy.
CODEC = "zstd"

# Directories created by `materialize` inside the innermost `temporary_steps` block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder. On a cluster that would strand
    files on single machines, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldgrant-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/fieldgrant/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back, so it is computed only once.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size
    statistics and column pruning for downstream queries.
    """
    return _write_and_reload(rows, _new_step_folder(rows.sparkSession), partition_by)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate results it materialized."""
    path = _new_step_folder(spark)
    with temporary_steps(spark):
        return _write_and_reload(build(), path)


def _new_step_folder(spark: SparkSession) -> str:
    path = new_folder(spark, "step")
    _temporary_folders.get([]).append(path)
    return path


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None, compression=CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `materialize` created inside the block.

    Intended for jobs that write their results to tables. DataFrames built inside the block must
    not be used after it exits.
    """
    temp_dirs: list[str] = []
    token = _temporary_folders.set(temp_dirs)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_dirs:
            FileSystem(spark, path).remove(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently and return their results in submission order.

    This lets small jobs use the task slots that a large job leaves idle. Every step runs to
    completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
