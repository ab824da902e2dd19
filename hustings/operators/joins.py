"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hustings.operators.columns import quoted, union_by_name
from hustings.runtime import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
TILE_ROWS = 1_000

# Any key outside the 10,000 most frequent accounts for at most 1/10,000 of the rows.
N_HEAVY_KEYS = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return a copy of ``df`` with a broadcast hint if it fits the size limits, else ``df``."""
    head = _with_running_bytes(df.limit(max_rows + 1))
    n_rows = F.count("*").over(_global_window())
    is_small = (n_rows <= max_rows) & (F.col("_bytes") <= MAX_BROADCAST_BYTES)
    # Collect row data to the driver only if the whole table is within the row and byte limits.
    collected = head.select(
        F.when(is_small, F.struct(*map(quoted, df.columns)))
    ).toArrow()[0]
    if collected.null_count:
        return df
    arrow_table = pa.table(collected.flatten(), df.columns)
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each row of ``df`` to its group's row in ``summary``.

    Spark cannot know the size of an aggregate in advance and would shuffle all rows on a
    low-cardinality key. To avoid that, the summary is measured first and broadcast if it is small.
    Otherwise, only its rows for the hottest keys are broadcast, within the same limits, and the
    remaining keys use a shuffle join.
    """
    keys = list(keys)
    if (broadcast_summary := broadcast_if_small(summary, max_rows)) is not summary:
        return df.join(broadcast_summary, keys, how)

    summary = materialize(summary)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    top_keys = key_counts.orderBy(F.desc("_size")).limit(min(max_rows, N_HEAVY_KEYS))
    with_bytes = _with_running_bytes(
        top_keys.join(summary, keys, "left"), F.desc("_size")
    )
    within_limit = with_bytes.where(F.col("_bytes") <= MAX_BROADCAST_BYTES)
    hot_keys = F.broadcast(materialize(within_limit.select(*keys)))
    hot_summary = F.broadcast(summary.join(hot_keys, keys, "left_semi"))
    hot_joined = df.join(hot_keys, keys, "left_semi").join(hot_summary, keys, how)
    return hot_joined.unionByName(
        df.join(hot_keys, keys, "left_anti").join(summary, keys, how)
    )


def left_join_with_suffixes(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join on ``keys``, adding suffixes to non-key columns present on both sides."""
    shared_cols = set(df.columns) & set(other.columns) - set(keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for side, suffix in zip((df, other), suffixes)
    )
    return left.join(right, list(keys), "left")


def merge_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that each have one row per key, using a single shuffle."""
    unioned = union_by_name(dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str = "row_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on many-to-many keys, salting both sides. ``row_id`` is dropped from the result.

    The output for such a key can overload a task long before Spark detects skew in the input. Each
    side of a key with over ``tile_rows`` rows is therefore hashed into salt buckets by ``row_id``,
    and every pair of left and right buckets (a tile) gets its own join key.
    """
    keys = list(keys)
    tagged_keys = union_by_name(
        side.select(*keys, F.lit(1).alias(name))
        for name, side in (("left", left), ("right", right))
    )
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(
            *(
                F.ceil(F.count(name) / tile_rows).alias(f"_{name}s")
                for name in ("left", "right")
            )
        )
        .where(F.col("_lefts") * F.col("_rights") > 1)
    )
    if hot_keys.isEmpty():
        return left.drop(row_id).join(right.drop(row_id), keys)

    def add_salts(side: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            join_group_summary(side, hot_keys, keys)
            .fillna(1, ["_lefts", "_rights"])
            .withColumn(salt_col, F.pmod(F.xxhash64(row_id), F.col(f"{salt_col}s")))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
            )
            .drop(row_id, "_lefts", "_rights")
            .repartition(n_partitions, *salted_keys)
        )

    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_left", "_right"]
    joined = add_salts(left, "_left", "_right").join(
        add_salts(right, "_right", "_left"), salted_keys
    )
    return joined.drop("_left", "_right")


def _with_running_bytes(small_df: DataFrame, *order_by: Column) -> DataFrame:
    """Add ``_bytes``: the cumulative JSON size of the rows, or the total if no order is given."""
    running_window = (
        _global_window().orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    return small_df.withColumn(
        "_bytes", size.over(running_window if order_by else _global_window())
    )


def _global_window() -> WindowSpec:
    return Window.partitionBy(F.struct())
