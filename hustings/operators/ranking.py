"""Skew-tolerant deduplication, ranking and row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions import ColumnOrName
from hustings.functions.numbers import sum_columns
from hustings.operators.columns import quoted
from hustings.runtime import materialize


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName = "row_id"
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key, including null keys.

    Partial aggregation means each task shuffles at most one row per key.
    """
    first_row = F.min_by(_non_key_struct(df, keys), order_by)
    return df.groupBy(*keys).agg(first_row.alias("picked")).select(*keys, "picked.*")


def last_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: ColumnOrName,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`first_row_per_key`, but return the row with the highest ``order_by`` value.

    The ``summed`` columns are summed over all rows for the key and placed last in the output.
    """
    last_row = F.max_by(_non_key_struct(df, [*keys, *summed]), order_by)
    aggregated_df = df.groupBy(*keys).agg(
        last_row.alias("picked"), *sum_columns(*summed)
    )
    return aggregated_df.select(*keys, "picked.*", *summed)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], id_col: str = "row_id"
) -> DataFrame:
    """Like :func:`first_row_per_key`, but for wide tables with non-null keys and few duplicates.

    Duplicates are identified from the keys alone and removed with an anti join. As long as there
    are few of them, the remaining columns are never shuffled.
    """
    key_stats_df = df.groupBy(*keys).agg(
        F.min(id_col).alias("_first"), F.count("*").alias("_size")
    )
    non_unique_df = df.join(key_stats_df.where(F.col("_size") > 1), list(keys))
    duplicate_ids_df = materialize(
        non_unique_df.where(F.col(id_col) > F.col("_first")).select(id_col)
    )
    return df.join(duplicate_ids_df, id_col, "left_anti").selectExpr(
        *map(quoted, df.columns)
    )


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``rang``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each task shuffles
    at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rang", row_number).where(F.col("rang") <= n)


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], bucket: Column
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group without sorting the group in one task.

    ``bucket`` splits a group into ranges small enough for one task to sort, and must be
    non-decreasing in ``order_by``. Rows are numbered within their bucket, then offset by the row
    count of the preceding buckets.
    """
    df = df.withColumn("_stretch", F.struct(F.struct(*keys).alias("group"), bucket))
    offset_window = Window.partitionBy("_stretch.group").orderBy("_stretch")
    offsets_df = (
        df.groupBy("_stretch")
        .count()
        .select(
            "_stretch",
            (F.sum("count").over(offset_window) - F.col("count")).alias("_offset"),
        )
    )
    position_in_bucket = (
        F.row_number().over(Window.partitionBy("_stretch").orderBy(*order_by)) - 1
    )
    return (
        df.withColumn("position", position_in_bucket)
        .join(offsets_df, "_stretch")
        .withColumn("position", F.col("position") + F.col("_offset"))
        .drop("_stretch", "_offset")
    )


def with_range_partitioned_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Like :func:`with_position`, but use Spark's range partitions as the buckets."""
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return with_position(
        materialize(partitioned_df), keys, order_by, F.col("_range")
    ).drop("_range")


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    non_key_cols = [quoted(name) for name in df.columns if name not in keys]
    return F.expr(f"struct({', '.join(non_key_cols)})")
