"""Scratch storage and caching for intermediate results that survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fraudloom.sources.filesystem import Folder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scratch_folder = ContextVar(
    "own_folder", default=f"fraudloom-{uuid.uuid4().hex}"
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="fraudloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the active `scratch_space`, or in the process-wide default one."""
    return join_path(
        _get_checkpoint_dir(spark),
        _current_scratch_folder.get(),
        f"{purpose}-{uuid.uuid4().hex}",
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory for the block, and delete it and its contents on exit."""
    name = f"fraudloom-{uuid.uuid4().hex}"
    folder = Folder(spark, join_path(_get_checkpoint_dir(spark), name))
    token = _current_scratch_folder.set(name)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        folder.remove()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back to truncate its lineage."""
    return _write_and_read_back(rows, scratch_dir(rows.sparkSession, "step"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete its intermediate scratch tables."""
    path = scratch_dir(spark, "result")
    with scratch_space(spark):
        return _write_and_read_back(compute(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse within the block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
