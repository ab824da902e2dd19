"""Helpers for intermediate tables and task-level file I/O on the cluster's shared storage."""

import uuid
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hustings.runtime import materialize, noting_scratch_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize an intermediate table and let Spark clean up its upstream shuffle files.

    A multi-phase job then only needs disk space for its largest phase, not for all phases combined.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it created."""
    with noting_scratch_tables() as scratch_dirs:
        df = build()
    materialized_df = store(df)
    for scratch_dir in scratch_dirs:
        scratch_dir.discard()
    return materialized_df


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Qualify a path with its scheme and host so that Spark and Arrow resolve it identically."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified location to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(location, safe="/:@"))


def task_file_name(suffix: str) -> str:
    """Return a file name that sorts by partition id and is unique to this task attempt.

    Readers use a manifest committed by Spark, so they never see files from failed attempts.
    """
    return f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}{suffix}"


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = resolve_filesystem(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_filesystem(location)
    return file_system.open_input_file(path)
