"""Combine unemployment, population and crime indicators for each commune and election."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_of
from hustings.operators.columns import unpivot_numeric_columns
from hustings.operators.joins import join_group_summary, merge_by_key
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.operators.ranking import first_row_per_key
from hustings.plans.elections.communes import COMMUNE_KEY
from hustings.plans.indicators.crime import crime_rates, filter_valid_observations
from hustings.plans.indicators.population import load_populations
from hustings.plans.indicators.unemployment import (
    compute_deduplicated_unemployment_rates,
)
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import Inputs


class SourceYears(NamedTuple):
    """The reference year of each source for a given election."""

    unemployment: int
    population: int
    crime: int


YearMapping = Mapping[int, SourceYears]

# The employment and crime sources have no 2021 data, so the 2022 election uses their 2022 data.
SOURCE_YEARS: YearMapping = {
    2012: SourceYears(unemployment=2011, population=2011, crime=2011),
    2017: SourceYears(unemployment=2016, population=2016, crime=2016),
    2022: SourceYears(unemployment=2022, population=2021, crime=2022),
}
MODEL_SOURCE_YEARS: YearMapping = {year: SOURCE_YEARS[year] for year in (2017, 2022)}

POPULATION_COLUMN_RENAMES = {
    "population_municipale": "population_mun",
    "population_totale": "population_tot",
}
PRIMARY_MEASURES = ("taux_chomage", "population_mun", "taux_delinquance")
MEASURES = (
    "taux_chomage",
    "nb_chomeurs",
    "nb_actifs",
    "population_mun",
    "population_tot",
    "taux_delinquance",
    "nb_faits_total",
)


def build_commune_indicators(
    inputs: Inputs,
    year_mapping: YearMapping = MODEL_SOURCE_YEARS,
    curated_crime: DataFrame | None = None,
) -> DataFrame:
    """Build one row per election and commune in any source, keeping each source's first row.

    Pass ``curated_crime`` if that table is already written, to avoid rescanning its source.
    """

    def get_years(source: str) -> list[int]:
        return sorted(
            {getattr(source_years, source) for source_years in year_mapping.values()}
        )

    def load_unemployment() -> DataFrame:
        return compute_deduplicated_unemployment_rates(
            inputs.employment(), get_years("unemployment")
        )

    def load_census() -> DataFrame:
        deduplicated = first_row_per_key(
            load_populations(inputs, get_years("population")), COMMUNE_KEY
        )
        return deduplicated.withColumnsRenamed(POPULATION_COLUMN_RENAMES)

    def load_crime() -> DataFrame:
        if curated_crime is not None:
            return curated_crime
        return crime_rates(
            filter_valid_observations(inputs.crime(), get_years("crime"))
        )

    tables = run_concurrently(inputs.spark, load_unemployment, load_census, load_crime)
    aligned_tables = [
        map_to_election_years(table, source, year_mapping).dropna(subset=["annee"])
        for source, table in zip(SourceYears._fields, tables)
    ]
    return merge_by_key(aligned_tables, COMMUNE_KEY).select(
        *COMMUNE_KEY, *MEASURES, "nb_indicateurs"
    )


def map_to_election_years(
    df: DataFrame, source: str, year_mapping: YearMapping = MODEL_SOURCE_YEARS
) -> DataFrame:
    """Map source years to election years, with one row per match. Unmapped years become null."""
    election_years = [
        F.when(F.col("annee") == getattr(source_years, source), election_year)
        for election_year, source_years in year_mapping.items()
    ]
    return df.withColumn(
        "annee", F.explode_outer(F.array_compact(F.array(*election_years)))
    )


def socio_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unemployment, population and crime per commune and election, preserving nulls."""
    return build_commune_indicators(Inputs(spark, data_dir))


def department_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commune indicators in long format, imputing nulls with the department median.

    Falls back to the overall median for the election if a department has no values. ``origin``
    records the source of each value.
    """
    indicators = materialize(build_commune_indicators(Inputs(spark, data_dir)))
    unpivoted = unpivot_numeric_columns(indicators, COMMUNE_KEY, MEASURES)
    unpivoted = unpivoted.withColumn("departement", department_of("code_geo"))

    with_medians = unpivoted.withColumnRenamed("value", "given")
    keys_by_origin = {
        "department": ["annee", "measure", "departement"],
        "overall": ["annee", "measure"],
    }
    for origin, keys in keys_by_origin.items():
        medians = aggregate_with_quantiles(unpivoted, keys, "value", {origin: 0.5})
        with_medians = join_group_summary(with_medians, medians, keys)

    origins = ["given", *keys_by_origin]
    origin_labels = [F.when(F.col(origin).isNotNull(), origin) for origin in origins]
    return with_medians.select(
        *COMMUNE_KEY,
        "measure",
        F.coalesce(*origins).alias("value"),
        F.coalesce(*origin_labels, F.lit("none")).alias("origin"),
    )
