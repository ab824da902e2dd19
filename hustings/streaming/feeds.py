"""Read source tables as streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.filesystem import SUCCESS_MARKER_OPTIONS, FilePath
from hustings.operators.columns import union_by_name
from hustings.sources.schemas import Schema, to_ddl
from hustings.sources.warehouse import Warehouse

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_landed_files(source_path: FilePath) -> DataFrame | None:
    """Read a source's existing files for schema validation. Return ``None`` if there are none."""
    input_files = (
        source_path.spark.read.schema("unread int")
        .parquet(str(source_path))
        .inputFiles()
    )
    return source_path.spark.read.parquet(str(source_path)) if input_files else None


def read_source_stream(
    source_path: FilePath,
    schema: Schema,
    transform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    feed_name: str,
) -> DataFrame:
    """Stream a source in multiple micro-batches using ``schema``, and apply ``transform``.

    ``transform`` validates the raw columns and may apply row-level filters.

    A directory is streamed in place. It may be empty initially; files that arrive later are picked
    up by the next run. If the first run finds too few files for multiple batches, as with a
    single-file source, they are split into smaller files staged under ``feeds/<feed_name>``.
    """
    spark = source_path.spark
    staging_path = warehouse.folder / "feeds" / feed_name
    if (landed_df := read_landed_files(source_path)) is not None:
        transform(landed_df)
    source_df = spark.read.schema(to_ddl(schema)).parquet(str(source_path))
    manifest_path = warehouse.folder / "feeds" / f"{feed_name}.json"
    if (staged_source_files := manifest_path.read_json()) is None:
        input_files = source_df.inputFiles()
        staged_source_files = input_files if len(input_files) < MIN_BATCHES else []
        if staged_source_files:
            df = transform(source_df)
            rows_per_file = max(1, math.ceil(df.count() / MIN_BATCHES))
            writer = df.write.options(
                **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=rows_per_file
            )
            writer.parquet(str(staging_path), mode="overwrite")
        manifest_path.write_json(staged_source_files)

    streams = []
    if staged_source_files:
        staged_df = spark.read.schema(transform(source_df).schema).parquet(
            str(staging_path)
        )
        streams.append(_stream_files(staged_df, staging_path))
    if source_path.is_folder():
        streams.append(
            transform(
                _stream_files(source_df, source_path, without=staged_source_files)
            )
        )
    return union_by_name(streams)


def _stream_files(
    static_df: DataFrame, input_dir: FilePath, without: Sequence[str] = ()
) -> DataFrame:
    files_per_trigger = max(
        1,
        min(MAX_FILES_PER_BATCH, math.ceil(len(static_df.inputFiles()) / MIN_BATCHES)),
    )
    reader = static_df.sparkSession.readStream.schema(static_df.schema)
    stream_df = reader.option("maxFilesPerTrigger", files_per_trigger).parquet(
        str(input_dir)
    )
    for excluded_uri in without:
        # Equivalent URIs may have one or three slashes after the scheme.
        path = excluded_uri.partition(":")[2].lstrip("/")
        stream_df = stream_df.where(~F.col("_metadata.file_path").endswith(path))
    return stream_df
