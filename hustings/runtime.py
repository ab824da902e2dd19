"""Spark runtime utilities: shared storage, intermediate tables and concurrent jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hustings.filesystem import FilePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_tracked_table_paths: ContextVar[list[FilePath]] = ContextVar("noted_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode may leave it unset,
    and falls back to a temporary directory that is deleted when the application exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = FilePath(spark, "file://" + tempfile.mkdtemp(prefix="hustings-"))
    temp_dir.discard_on_exit()
    sc.setCheckpointDir(str(temp_dir))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for ``checkpoint()`` unless a checkpoint directory is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def new_temp_path(spark: SparkSession, purpose: str) -> FilePath:
    """Return a new, unique path in the shared directory."""
    return (
        FilePath(spark, get_shared_folder(spark))
        / f"hustings-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to an intermediate Parquet table and read it back.

    The result is computed once and survives executor loss. Each table gets its own directory,
    which is deleted when the application exits.
    """
    path = new_temp_path(df.sparkSession, "scratch")
    df.write.parquet(str(path))
    path.discard_on_exit()
    _tracked_table_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


@contextmanager
def noting_scratch_tables() -> Iterator[list[FilePath]]:
    """Track the intermediate tables created in this context so they can be deleted early."""
    created_paths = []
    outer_paths = _tracked_table_paths.get([])
    token = _tracked_table_paths.set(created_paths)
    try:
        yield created_paths
    finally:
        _tracked_table_paths.reset(token)
        outer_paths += created_paths


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables created in this context.

    Intended for sessions that run many jobs. Write or collect results inside the context, since
    they may depend on those tables.
    """
    with noting_scratch_tables() as created_paths:
        try:
            yield
        finally:
            for path in created_paths:
                path.discard()


def repartition_to_cores(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` to the default parallelism if its source has fewer partitions.

    The partition count comes from ``scan_df``, the underlying file scan, or from ``df`` if omitted.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if scan_df is None else scan_df).select().rdd.getNumPartitions()
    return df if n_partitions >= n_cores else df.repartition(n_cores)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that no Python worker is needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
