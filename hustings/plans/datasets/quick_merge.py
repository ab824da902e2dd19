"""An analysis-ready table for one election, with population and unemployment but no crime data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hustings.operators.columns import columns_of_type
from hustings.operators.joins import left_join_with_suffixes
from hustings.operators.profiling import null_counts
from hustings.operators.ranking import first_row_per_key
from hustings.plans.elections.communes import build_wide_elections
from hustings.plans.indicators.population import load_census_sheets, detailed_population
from hustings.plans.indicators.socio import SOURCE_YEARS
from hustings.plans.indicators.unemployment import (
    compute_deduplicated_unemployment_rates,
)
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import Inputs
from hustings.sources.warehouse import Warehouse

ELECTION_YEAR = 2017
READY_TABLE = f"final/ready_{ELECTION_YEAR}"
N_REPORTED_COLUMNS = 10


def quick_merge_2017(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Write the 2017 election joined with census and unemployment data, using mean imputation.

    Each source is deduplicated to its first row per commune, so the joins never fan out. Only
    measures are imputed; nulls in codes and names are preserved.
    """
    inputs = Inputs(spark, data_dir, department)
    warehouse = Warehouse(spark, out_dir)
    years = SOURCE_YEARS[ELECTION_YEAR]
    census_df = detailed_population(
        load_census_sheets(inputs, [years.population]), department
    )
    population_df = first_row_per_key(
        census_df.withColumn("code_geo", F.col("code_commune")), ["code_geo"]
    )
    unemployment_df = compute_deduplicated_unemployment_rates(
        inputs.employment(), [years.unemployment]
    )

    joined_df = build_wide_elections(inputs, [ELECTION_YEAR])
    for source_df in (population_df, unemployment_df):
        joined_df = left_join_with_suffixes(
            joined_df, source_df.drop("annee", "row_id"), ["code_geo"]
        )
    joined_df = materialize(joined_df)

    def impute_and_write() -> DataFrame:
        measure_cols = columns_of_type(joined_df, DoubleType)
        means = joined_df.agg(*map(F.avg, measure_cols)).first()
        imputed_cols = {
            name: F.coalesce(name, F.lit(mean))
            for name, mean in zip(measure_cols, means)
        }
        return warehouse.write(READY_TABLE, joined_df.withColumns(imputed_cols))

    null_counts_df = (
        null_counts(joined_df).drop("n_rows").orderBy(F.desc("n_null"), "column_name")
    )
    written_df, top_null_counts = run_concurrently(
        spark, impute_and_write, lambda: null_counts_df.take(N_REPORTED_COLUMNS)
    )
    warehouse.report(f"ready_{ELECTION_YEAR}", most_nulls=dict(top_null_counts))
    return written_df
