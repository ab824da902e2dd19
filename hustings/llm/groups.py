"""Group aggregates and prefix sums that tolerate heavily skewed keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.arrays import runs


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a bucket in ``[0, n_buckets)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), n_buckets).cast("int")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row, specified as ``name=(F.sum, value)``.

    Rows are salted by ``salt_cols`` and pre-aggregated per salt, so the final aggregation for a
    group reads only one row per salt. The key must not be null.
    """
    salted_df = rows.withColumn(
        "_salt", hash_bucket(shuffle_partitions(rows), *salt_cols)
    )
    window = Window.partitionBy(key)
    per_salt_df = (
        salted_df.groupBy(key, "_salt")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted_df.join(per_salt_df, [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df``, which has one row per join key.

    Each lookup row is replicated once per salt of its key, so hot keys are spread across tasks.
    """
    salted_df = rows.withColumn(
        "_salt", hash_bucket(shuffle_partitions(rows), salt_col)
    )
    per_salt_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(per_salt_df, [key, "_salt"]).drop("_salt")


def with_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` within each group.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Each bucket is summed independently,
    so the group-wide window reads only one total per bucket.
    """

    def exclusive_sum(window: Window) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(value_col)

    buckets_df = rows.groupBy(*group_cols, bucket_col).agg(
        F.sum(value_col).alias(value_col)
    )
    buckets_df = buckets_df.select(
        *group_cols,
        bucket_col,
        exclusive_sum(Window.partitionBy(*group_cols).orderBy(bucket_col)).alias(
            "_base"
        ),
    )
    local_sums_df = rows.withColumn(
        output_col,
        exclusive_sum(Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols)),
    )
    joined_df = local_sums_df.join(buckets_df, [*group_cols, bucket_col])
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_base")).drop(
        "_base"
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each group in a sorted partition, with less overhead per group than ``applyInArrow``."""
    group_batches, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, length in zip(*runs(*columns)):
            key = [column[start] for column in columns]
            if group_batches and key != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch.slice(start, length))
            current_key = key
    if group_batches:
        yield pa.Table.from_batches(group_batches)
