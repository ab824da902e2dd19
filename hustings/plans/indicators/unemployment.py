"""Unemployment rates from the weighted head counts of the employment source."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_of
from hustings.functions.numbers import percent, round_to_hundredths, sum_columns
from hustings.operators.joins import tiled_join
from hustings.runtime import run_concurrently
from hustings.sources import schemas
from hustings.sources.delimited import SEMICOLONS, read_delimited
from hustings.sources.inputs import Inputs
from hustings.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Warehouse,
    collect_metrics_by_year,
)

UNEMPLOYMENT_YEARS = (2016, 2022)
UNEMPLOYMENT_TABLE = "curated/unemployment"

# The publisher's codes for a commune, all occupations, ages 15 to 64, and employment statuses.
COMMUNE_GEO_TYPE = "COM"
ALL_OCCUPATIONS = "_T"
WORKING_AGE = "Y15T64"
UNEMPLOYED = "2"
ACTIVE = "1T2"

_COUNT_COLUMN_BY_STATUS = {UNEMPLOYED: "nb_chomeurs", ACTIVE: "nb_actifs"}


def compute_unemployment_rates(
    observations: DataFrame, years: Collection[int] = UNEMPLOYMENT_YEARS
) -> DataFrame:
    """Join unemployed and active counts on commune and year, and compute a rate for each pair.

    The input is not deduplicated, so duplicate or revised rows produce a many-to-many join.
    Use :func:`compute_deduplicated_unemployment_rates` for one rate per commune and year.
    """
    filtered = observations.where(_is_working_age_total(years)).withColumnRenamed(
        "time_period", "annee"
    )
    unemployed, active = (
        filtered.where(F.col("empsta_enq") == status).select(
            "row_id", "code_geo", "annee", F.col("obs_value").alias(column)
        )
        for status, column in _COUNT_COLUMN_BY_STATUS.items()
    )
    return _with_unemployment_rate(
        tiled_join(unemployed, active, ["code_geo", "annee"])
    )


def compute_unemployment_rate_frequencies(
    observations: DataFrame, years: Collection[int] = UNEMPLOYMENT_YEARS
) -> DataFrame:
    """Return the distinct rows of :func:`compute_unemployment_rates`, with counts in ``times``."""
    value_counts = (
        observations.where(_is_working_age_total(years))
        .groupBy(
            "code_geo", F.col("time_period").alias("annee"), "empsta_enq", "obs_value"
        )
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("times"))
    )
    unemployed, active = (
        value_counts.where(F.col("empsta_enq") == status).selectExpr(
            "row_id",
            "code_geo",
            "annee",
            f"obs_value AS {column}",
            f"times AS times_{column}",
        )
        for status, column in _COUNT_COLUMN_BY_STATUS.items()
    )
    rates = _with_unemployment_rate(
        tiled_join(unemployed, active, ["code_geo", "annee"])
    )
    frequency_columns = [
        f"times_{column}" for column in _COUNT_COLUMN_BY_STATUS.values()
    ]
    return rates.withColumn("times", F.expr(" * ".join(frequency_columns))).drop(
        *frequency_columns
    )


def compute_deduplicated_unemployment_rates(
    observations: DataFrame, years: Collection[int]
) -> DataFrame:
    """Compute one rate per commune and year, using the first unemployed and first active row."""
    return _with_unemployment_rate(
        _get_first_counts_by_status(observations.where(_is_working_age_total(years)))
    )


def count_unemployment_rows_by_step(
    observations: DataFrame, years: Collection[int] = UNEMPLOYMENT_YEARS
) -> DataFrame:
    """Return one row with the input, filtered, unemployed and active row counts."""
    in_scope = _is_working_age_total(years)
    status = F.col("empsta_enq")
    return observations.agg(
        F.count("*").alias("read"),
        F.count_if(in_scope).alias("filtered"),
        F.count_if(in_scope & (status == UNEMPLOYED)).alias("unemployed"),
        F.count_if(in_scope & (status == ACTIVE)).alias("active"),
    )


def count_unemployment_rates(
    observations: DataFrame, years: Collection[int] = UNEMPLOYMENT_YEARS
) -> DataFrame:
    """Return one row with the row count of :func:`compute_unemployment_rates`, without joining."""
    n_unemployed_rows, n_active_rows = (
        F.count_if(F.col("empsta_enq") == status) for status in _COUNT_COLUMN_BY_STATUS
    )
    return (
        observations.where(_is_working_age_total(years))
        .groupBy("code_geo", "time_period")
        .agg((n_unemployed_rows * n_active_rows).alias("written"))
        .agg(*sum_columns("written"))
    )


def clean_unemployment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
    *,
    years: Sequence[int] = UNEMPLOYMENT_YEARS,
) -> DataFrame:
    """Write the unemployment rates by commune and year."""
    observations = Inputs(spark, data_dir, department).employment()
    warehouse = Warehouse(spark, out_dir)
    rates = compute_unemployment_rates(observations, years)
    stored, step_counts = run_concurrently(
        spark,
        lambda: warehouse.write(UNEMPLOYMENT_TABLE, rates, YEAR_PARTITION_COLUMNS),
        count_unemployment_rows_by_step(observations, years).first,
    )
    summary = stored.groupBy("annee").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("code_geo").alias("n_communes"),
        F.min("taux_chomage").alias("min_rate"),
        F.max("taux_chomage").alias("max_rate"),
    )
    warehouse.report(
        "unemployment",
        rows=step_counts.asDict(),
        years=collect_metrics_by_year(summary),
    )
    return stored


def unemployment_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unemployment per department, year and age band, using communes with both counts."""
    observations = Inputs(spark, data_dir).employment()
    age_band_totals = observations.where(_is_commune_total()).dropna(
        subset=["age", "time_period"]
    )
    count_columns = list(_COUNT_COLUMN_BY_STATUS.values())
    return (
        _get_first_counts_by_status(age_band_totals, "age")
        .dropna(subset=count_columns)
        .groupBy(department_of("code_geo").alias("departement"), "annee", "age")
        .agg(F.count("*").alias("n_communes"), *sum_columns(*count_columns))
        .withColumn("taux_chomage", percent(*count_columns))
    )


def read_employment_export(
    spark: SparkSession, path: str, year: int | None = None
) -> DataFrame:
    """Read an export of the employment source, limited to one partition if ``year`` is given."""
    df = read_delimited(spark, path, schemas.EMPLOYMENT).select(*schemas.EMPLOYMENT)
    return df if year is None else df.where(F.col("time_period") == year)


def employment_delimited_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the employment source as ';'-delimited files partitioned by year, and read it back."""
    observations = Inputs(spark, data_dir).employment().select(*schemas.EMPLOYMENT)
    warehouse = Warehouse(spark, out_dir)
    path = warehouse.export("employment_obs", observations, SEMICOLONS, ["time_period"])
    return read_employment_export(spark, path)


def _is_commune_total() -> Column:
    """Match commune-level totals across all occupations."""
    return (
        F.col("geo").isNotNull()
        & (F.col("geo_object") == COMMUNE_GEO_TYPE)
        & (F.col("pcs") == ALL_OCCUPATIONS)
    )


def _is_working_age_total(years: Collection[int]) -> Column:
    """Match commune-level totals for the working-age population in the given years."""
    in_years = F.col("time_period").isin(list(years))
    return _is_commune_total() & (F.col("age") == WORKING_AGE) & in_years


def _get_first_counts_by_status(observations: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the first unemployed and active counts per commune, year and ``extra_keys``.

    Rows are ordered by ``row_id``. Groups missing either status are dropped.
    """
    row_id_by_column = {
        column: F.when(F.col("empsta_enq") == status, F.col("row_id"))
        for status, column in _COUNT_COLUMN_BY_STATUS.items()
    }
    return (
        observations.where(F.col("empsta_enq").isin(*_COUNT_COLUMN_BY_STATUS))
        .groupBy("code_geo", F.col("time_period").alias("annee"), *extra_keys)
        .agg(
            *(
                F.min_by("obs_value", row_id).alias(column)
                for column, row_id in row_id_by_column.items()
            ),
            (F.least(*map(F.count, row_id_by_column.values())) > 0).alias("has_both"),
        )
        .where("has_both")
        .drop("has_both")
    )


def _with_unemployment_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "taux_chomage", round_to_hundredths(percent("nb_chomeurs", "nb_actifs"))
    )
