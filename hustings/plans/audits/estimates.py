"""Approximate statistics for the large sources, computed in one pass with fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_code
from hustings.functions.numbers import percent, sum_columns
from hustings.operators.columns import union_by_name
from hustings.operators.profiling import QUARTILES
from hustings.sources.inputs import STATION_YEAR, Inputs

# A quartile's rank error is at most the row count divided by this value.
QUARTILE_ACCURACY = 1_000

# A Theta sketch retains 2 ** 15 hashes: exact up to that cardinality, 0.6% standard error above.
HLL_LG_CONFIG_K = 15


def approx_station_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate polling-station abstention quartiles per department, within 0.1% rank error."""
    stations_df = Inputs(spark, data_dir).votes(STATION_YEAR)
    abstention_rate = percent("abstentions", "inscrits")
    quartiles = F.percentile_approx(
        abstention_rate, list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        stations_df.where(
            "code_departement IS NOT NULL AND abstentions IS NOT NULL AND inscrits > 0"
        )
        .groupBy(department_code("code_departement").alias("departement"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(abstention_rate).alias("min_rate"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(abstention_rate).alias("max_rate"),
        )
    )


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct geographic code count of each large source, per year and overall.

    The yearly sketches are merged for the 'all' period. Estimates depend only on the set of
    codes, not on their frequency or order.
    """
    inputs = Inputs(spark, data_dir)
    sources = {
        f"votes_{STATION_YEAR}": (inputs.votes(STATION_YEAR), F.lit(STATION_YEAR)),
        "employment_obs": (inputs.employment(), F.col("time_period")),
        "crime_obs": (inputs.crime(), F.col("annee")),
    }
    codes_df = union_by_name(
        df.select(F.lit(name).alias("source"), year.alias("annee"), "code_geo")
        for name, (df, year) in sources.items()
    )
    sketch = F.theta_sketch_agg("code_geo", HLL_LG_CONFIG_K)
    merged_sketch = F.theta_union_agg("sketch", HLL_LG_CONFIG_K)
    return (
        codes_df.dropna()
        .groupBy("source", "annee")
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .withColumn(
            "period", F.explode(F.array(F.col("annee").cast("string"), F.lit("all")))
        )
        .groupBy("source", "period")
        .agg(
            *sum_columns("n_rows"),
            F.theta_sketch_estimate(merged_sketch).alias("n_codes"),
        )
    )
