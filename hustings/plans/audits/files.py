"""Data quality checks for external delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.blocks import block_columns
from hustings.operators.columns import columns_of_type, unpivot_numeric_columns
from hustings.operators.profiling import profile_columns
from hustings.plans.elections.candidates import sum_row_votes
from hustings.runtime import create_small_dataframe
from hustings.sources.delimited import TitledFiles, read_inferred
from hustings.sources.inputs import parse_result_sheet
from hustings.sources.schemas import Schema, SchemaError


def titled_sheet_totals(
    spark: SparkSession, path: str, schema: Schema, year: int, n_title_lines: int
) -> DataFrame:
    """Read result sheet exports, skipping title lines, and total candidates and votes per row."""
    files = TitledFiles(spark, path, n_title_lines)
    if (header := files.header()) and header != list(schema):
        raise SchemaError(
            f"{path}: line {n_title_lines} is not the declared header: {header}"
        )
    sheet_df = parse_result_sheet(files.read(schema), year)
    return sheet_df.select(
        *("row_id", "code_departement", "code_commune", "libelle_commune"),
        *("inscrits", "exprimes", "pct_abs_ins"),
        F.size(F.array_compact(F.array(*block_columns(sheet_df, ["nom"])))).alias(
            "n_candidates"
        ),
        sum_row_votes(sheet_df).alias("total_voix"),
    )


def inferred_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with schema inference and profile each column.

    Report the inferred type and counts for every column, plus min, mean and max for numeric ones.
    """
    df = read_inferred(spark, path)
    values_df = create_small_dataframe(spark, [], "column_name string, value double")
    if numeric_cols := columns_of_type(df):
        values_df = unpivot_numeric_columns(df, [], numeric_cols, "column_name")
    numeric_stats_df = values_df.groupBy("column_name").agg(
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )
    return profile_columns(df).join(numeric_stats_df, "column_name", "left")
