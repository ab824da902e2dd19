"""Data quality checks for the cleaning jobs and their outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_of
from hustings.functions.numbers import percent, total
from hustings.operators.columns import union_by_name, unpivot_numeric_columns
from hustings.operators.joins import merge_by_key
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.plans.elections.communes import (
    COMMUNE_KEY,
    MODEL_YEARS,
    get_election_communes,
)
from hustings.plans.elections.curated import curate_votes, count_station_rows_by_step
from hustings.plans.indicators.crime import (
    CRIME_KEY,
    crime_rates,
    count_crime_rows_by_step,
    filter_valid_observations,
)
from hustings.plans.indicators.population import load_populations
from hustings.plans.indicators.socio import PRIMARY_MEASURES, build_commune_indicators
from hustings.plans.indicators.unemployment import (
    count_unemployment_rates,
    compute_unemployment_rate_frequencies,
    count_unemployment_rows_by_step,
)
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import STATION_YEAR, Inputs


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each step of the three large cleaning jobs."""
    inputs = Inputs(spark, data_dir)
    stations_df = inputs.votes(STATION_YEAR)
    employment_df = inputs.employment()
    crime_df = inputs.crime()
    counts_by_job = {
        f"clean_votes_{STATION_YEAR}": [
            _count_step_rows(stations_df, "read"),
            count_station_rows_by_step(stations_df),
            _count_step_rows(curate_votes(stations_df, STATION_YEAR), "written"),
        ],
        "clean_unemployment": [
            count_unemployment_rows_by_step(employment_df),
            count_unemployment_rates(employment_df),
        ],
        "clean_crime": [
            count_crime_rows_by_step(crime_df),
            _count_step_rows(
                filter_valid_observations(crime_df).select(*CRIME_KEY).distinct(),
                "written",
            ),
        ],
    }
    return union_by_name(
        counts_df.withColumn("job", F.lit(job)).unpivot("job", None, "step", "n_rows")
        for job, step_counts in counts_by_job.items()
        for counts_df in step_counts
    )


def _count_step_rows(df: DataFrame, step: str) -> DataFrame:
    return df.agg(F.count("*").alias(step))


def curated_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each curated indicator table's main measure by year, as a pre-publication check."""
    inputs = Inputs(spark, data_dir)
    builders = {
        "taux_chomage": lambda: compute_unemployment_rate_frequencies(
            inputs.employment()
        ),
        "taux_delinquance": lambda: crime_rates(
            filter_valid_observations(inputs.crime())
        ),
        "population_municipale": lambda: load_populations(inputs),
    }
    tables = run_concurrently(spark, *builders.values())
    values_df = union_by_name(
        df.withColumns({"measure": F.lit(measure), "value": F.col(measure)})
        for measure, df in zip(builders, tables)
    ).select(
        *COMMUNE_KEY, "measure", "value", F.coalesce("times", F.lit(1)).alias("times")
    )
    frequency = F.col("times")
    weighted_sum = F.sum(F.col("value") * F.col("times"))
    return aggregate_with_quantiles(
        materialize(values_df),
        ["measure", "annee"],
        "value",
        {"median_value": 0.5},
        F.sum(frequency).alias("n_rows"),
        F.count_distinct("code_geo").alias("n_communes"),
        total(F.when(F.isnull("value"), frequency)).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (weighted_sum / F.sum(F.when(F.isnotnull("value"), frequency))).alias(
            "mean_value"
        ),
        weighted_sum.alias("sum_value"),
        weight="times",
    ).select(
        *("measure", "annee", "n_rows", "n_communes", "n_null"),
        *("min_value", "max_value", "mean_value", "median_value", "sum_value"),
    )


def indicator_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count election communes missing an indicator, and orphaned indicators, per department."""
    inputs = Inputs(spark, data_dir)
    elections_df = get_election_communes(inputs.elections(MODEL_YEARS)).withColumn(
        "voted", F.lit(True)
    )
    indicators_df = build_commune_indicators(inputs).select(
        *COMMUNE_KEY, *PRIMARY_MEASURES
    )
    communes_df = merge_by_key([elections_df, indicators_df], COMMUNE_KEY).fillna(
        False, ["voted"]
    )
    has_results = F.col("voted")
    has_indicator = F.col("value").isNotNull()
    n_communes = F.count_if(has_results)
    n_missing = F.count_if(has_results & ~has_indicator)
    return (
        unpivot_numeric_columns(communes_df, [*COMMUNE_KEY, "voted"], PRIMARY_MEASURES)
        .groupBy("annee", department_of("code_geo").alias("departement"), "measure")
        .agg(
            n_communes.alias("n_communes"),
            n_missing.alias("n_missing"),
            percent(n_missing, n_communes).alias("pct_missing"),
            F.count_if(~has_results & has_indicator).alias("n_orphans"),
        )
    )
