"""Data profiling: null counts, duplicate keys, distributions and correlations."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.numbers import percent, round_to_hundredths, total
from hustings.operators.columns import (
    columns_of_type,
    quoted,
    union_by_name,
    unpivot_numeric_columns,
)
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.runtime import create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Spark disables whole-stage codegen for wider aggregations, which then take three times as long.
_COLUMNS_PER_AGGREGATE = 30

_DESCRIBE_SCHEMA = (
    "column_name string, n_values bigint, n_unique bigint, top string, freq bigint, "
    "mean_value double, std double, min_value double, p25 double, p50 double, p75 double, "
    "max_value double"
)


def count_null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that counts nulls across the given columns."""
    nulls_per_row = " + ".join(f"int({quoted(name)} IS NULL)" for name in columns)
    return total(F.expr(nulls_per_row))


def null_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``n_null`` per group and column, scanning each column once."""

    def count_nulls(columns: Sequence[str]) -> DataFrame:
        counts_sql = ", ".join(f"count(*) - count({quoted(name)})" for name in columns)
        nulls_by_column = F.map_from_arrays(
            F.lit(list(columns)), F.expr(f"array({counts_sql})")
        )
        return (
            df.groupBy(*group_cols)
            .agg(F.count("*").alias("n_rows"), nulls_by_column.alias("nulls"))
            .select(
                *group_cols, "n_rows", F.explode("nulls").alias("column_name", "n_null")
            )
        )

    return union_by_name(map(count_nulls, batched(df.columns, _COLUMNS_PER_AGGREGATE)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, and non-null and null counts."""
    numeric_cols = columns_of_type(df)
    metadata_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, pos, dtype, name in numeric_cols)
            for pos, (name, dtype) in enumerate(df.dtypes, 1)
        ],
        "column_name string, position int, data_type string, is_numeric boolean",
    )
    counts_df = null_counts(df).select(
        "column_name", (F.col("n_rows") - F.col("n_null")).alias("n_filled"), "n_null"
    )
    return metadata_df.join(counts_df, "column_name")


def null_report(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rank the columns that contain nulls by descending null percentage within each group."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("pct_null"), "column_name"
    )
    return (
        null_counts(df, group_cols)
        .where(F.col("n_null") > 0)
        .withColumn("pct_null", round_to_hundredths(percent("n_null", "n_rows")))
        .withColumn("rang", F.row_number().over(rank_window))
        .drop("n_rows")
    )


def null_patterns(
    df: DataFrame, group_cols: Sequence[str], id_col: str = "row_id"
) -> DataFrame:
    """Return the row count and first row ID for each combination of null columns per group."""
    null_col_names = [F.when(F.isnull(quoted(name)), name) for name in df.columns]
    n_null = " + ".join(f"int({quoted(name)} IS NULL)" for name in df.columns)
    return df.groupBy(
        *group_cols,
        F.concat_ws(",", *null_col_names).alias("pattern"),
        F.expr(n_null).alias("n_columns"),
    ).agg(F.count("*").alias("n_rows"), F.min(id_col).alias("first_row_id"))


def summarize_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting rows, null-key rows, distinct keys, duplicate keys and extra rows."""
    has_complete_key = F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in keys)
    )
    row_count = F.col("count")
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            total(row_count).alias("n_rows"),
            total(F.when(~has_complete_key, row_count)).alias("n_null_key"),
            F.count_if(has_complete_key).alias("n_keys"),
            F.count_if(has_complete_key & (row_count > 1)).alias("n_repeated_keys"),
            total(F.when(has_complete_key, row_count - 1)).alias("n_surplus"),
        )
    )


def value_shares(
    df: DataFrame, group_cols: Sequence[str], column: str, count_col: str
) -> DataFrame:
    """Return the count and ``share`` of each non-null value of ``column`` within each group."""
    counts_df = (
        df.dropna(subset=[column])
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias(count_col))
    )
    return counts_df.withColumn(
        "share",
        F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols)),
    )


def describe(df: DataFrame) -> DataFrame:
    """Return one row of exact summary statistics per column.

    Numeric columns report the mean, sample standard deviation, min, max and quartiles. Other
    columns report the distinct count and the most frequent value.
    """
    numeric_cols = columns_of_type(df)
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    stats_dfs = [create_small_dataframe(df.sparkSession, [], _DESCRIBE_SCHEMA)]
    if numeric_cols:
        stats_dfs.append(_describe_numeric(df, numeric_cols))
    if non_numeric_cols:
        stats_dfs.append(_describe_text(df, non_numeric_cols))
    names_df = create_small_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return names_df.join(union_by_name(stats_dfs), "column_name", "left").fillna(
        0, ["n_values"]
    )


def correlation(col1: Column, col2: Column) -> Column:
    """Return an aggregate expression for the Pearson correlation over non-null pairs.

    The result is null if either column is constant, where Spark's ``corr`` fails or returns
    floating-point noise.
    """
    both_not_null = col1.isNotNull() & col2.isNotNull()
    x = F.when(both_not_null, col1)
    y = F.when(both_not_null, col2)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return F.when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), clamped)


def _describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_constant = (F.count("value") > 1) & (F.min("value") == F.max("value"))
    return aggregate_with_quantiles(
        unpivot_numeric_columns(df, [], columns, "column_name"),
        ["column_name"],
        "value",
        QUARTILES,
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.select(*(F.col(quoted(name)).cast("string").alias(name) for name in columns))
        .unpivot([], None, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_values"),
            F.count("*").alias("n_unique"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("top"),
            F.max("count").alias("freq"),
        )
    )
