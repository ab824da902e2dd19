"""Exact medians and quantiles for groups of any size.

Spark's exact ``percentile`` collects a count for every distinct value of a group in one task,
which is fine for typical groups. For large groups, histograms first narrow down the bracket of
values that contains the quantile, and all other values are clamped to its bounds. This preserves
the quantile while leaving the group with few distinct values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.numbers import finite_or_null
from hustings.operators.columns import union_by_name
from hustings.operators.joins import join_group_summary
from hustings.runtime import materialize

MAX_GROUP_VALUES = 500_000
HISTOGRAM_BARS = 4_096

# Expected sample size for a group at the size limit; at least half as many rows is almost certain.
_PROBED_ROWS = 200


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *agg_exprs: Column,
    distinct: Mapping[str, str] | None = None,
    weight: str | None = None,
    max_values: int = MAX_GROUP_VALUES,
) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs`` along with exact quantiles of ``value_col``.

    ``quantiles`` maps output columns to fractions. Quantiles ignore nulls and use linear
    interpolation, so 0.5 is the mean of the two middle values. ``distinct`` maps output columns
    to the columns whose distinct values are counted. ``weight`` names a frequency column giving
    the number of identical rows each row represents. No task holds more than about ``max_values``
    values of one group.
    """
    value = F.col(value_col)
    frequency = F.lit(1) if weight is None else F.col(weight)
    df = df.withColumn("_group", F.struct(*keys))
    values_df = df.where(value.isNotNull()).select(
        "_group", value.cast("double").alias("value"), frequency.alias("times")
    )
    large_groups_df = (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("size"),
            F.min(finite_or_null(value)).cast("double").alias("low"),
            F.max(finite_or_null(value)).cast("double").alias("high"),
        )
        .where(F.col("size") > max_values)
        .select(F.struct(*keys).alias("_group"), "size", "low", "high")
    )

    quantile_inputs = dict.fromkeys(quantiles, value)
    has_large_groups = (
        _may_have_large_groups(df, keys, max_values) and not large_groups_df.isEmpty()
    )
    if has_large_groups:
        large_groups_df = materialize(large_groups_df)
        for name, fraction in quantiles.items():
            brackets_df = _narrow_until_small(
                values_df, large_groups_df, fraction, max_values
            )
            bounds_df = brackets_df.select(
                "_group", F.struct("low", "high").alias(f"_{name}")
            )
            df = join_group_summary(df, bounds_df, ["_group"])
            low = F.col(f"_{name}.low")
            high = F.col(f"_{name}.high")
            finite_value = finite_or_null(value)
            quantile_inputs[name] = (
                F.when(finite_value < low, low)
                .when(finite_value > high, high)
                .otherwise(value)
            )

    # collect_set avoids a shuffle, but is only safe when every group is known to be small.
    distinct_counts = [
        (
            F.count_distinct(column)
            if has_large_groups
            else F.size(F.collect_set(column))
        )
        .cast("bigint")
        .alias(name)
        for name, column in (distinct or {}).items()
    ]
    quantile_exprs = [
        F.percentile(quantile_inputs[name], fraction, frequency).alias(name)
        for name, fraction in quantiles.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs, *distinct_counts, *quantile_exprs)


def _may_have_large_groups(df: DataFrame, keys: Sequence[str], max_values: int) -> bool:
    """Check for large groups on a sample to limit the shuffle. Affects the plan, not the result."""
    sample_fraction = min(1.0, _PROBED_ROWS / max_values)
    sample_counts_df = (
        df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).count()
    )
    return not sample_counts_df.where(
        F.col("count") > sample_fraction * max_values / 2
    ).isEmpty()


def _half_distance(value: Column) -> Column:
    """Return the distance from the bracket's lower bound to ``value``, halved to avoid overflow."""
    return value / 2 - F.col("low") / 2


def _narrow_until_small(
    values_df: DataFrame, brackets_df: DataFrame, fraction: float, max_values: int
) -> DataFrame:
    """Narrow each bracket, one scan at a time, until it fits ``max_values`` or cannot be split."""
    is_splittable = F.coalesce(_half_distance(F.col("high")) > 0, F.lit(False))
    needs_narrowing = (F.col("size") > max_values) & is_splittable
    converged_dfs = []
    while not brackets_df.where(needs_narrowing).isEmpty():
        converged_dfs.append(brackets_df.where(~needs_narrowing))
        brackets_df = materialize(
            _narrow_brackets(values_df, brackets_df.where(needs_narrowing), fraction)
        )
    return union_by_name([*converged_dfs, brackets_df])


def _narrow_brackets(
    values_df: DataFrame, brackets_df: DataFrame, fraction: float
) -> DataFrame:
    """Build a histogram over each bracket and return the subrange that contains the quantile."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_index = (
        F.when(value < low, -1)
        .when(value > high, HISTOGRAM_BARS + 1)
        .otherwise(
            F.floor(_half_distance(value) / _half_distance(high) * HISTOGRAM_BARS)
        )
    )
    histogram_df = (
        join_group_summary(values_df, brackets_df, ["_group"], "inner")
        .groupBy("_group", bin_index.alias("bar"))
        .agg(
            F.count(finite_or_null(value)).alias("size"),
            F.sum("times").alias("times"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )

    group_window = Window.partitionBy("_group")
    rank = (F.sum("times").over(group_window) - 1) * fraction
    cum_count = F.sum("times").over(group_window.orderBy("bar"))
    is_quantile_bin = (cum_count > F.floor(rank)) & (
        cum_count - F.col("times") <= F.ceil(rank)
    )

    # Interpolation points in different bins are the lower bin's max and the upper bin's min.
    is_single_bin = F.count("*") == 1
    return (
        histogram_df.withColumn("holds_neighbour", is_quantile_bin)
        .where("holds_neighbour")
        .groupBy("_group")
        .agg(
            F.when(is_single_bin, F.sum("size")).otherwise(0).alias("size"),
            F.when(is_single_bin, F.min(low)).otherwise(F.min(high)).alias("low"),
            F.when(is_single_bin, F.max(high)).otherwise(F.max(low)).alias("high"),
        )
    )
