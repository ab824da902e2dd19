"""Analysis of indicators against election results. Missing values are excluded, never imputed."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_of
from hustings.operators.columns import unpivot_numeric_columns
from hustings.operators.profiling import correlation
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.plans.datasets.model_dataset import build_elections_with_indicators
from hustings.plans.elections.candidates import BLOC_SHARE_COLUMNS
from hustings.plans.indicators.socio import PRIMARY_MEASURES
from hustings.runtime import materialize
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import LABEL

OUTCOME_COLUMNS = (*BLOC_SHARE_COLUMNS.values(), "pct_abstention")


def indicators_by_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize commune unemployment, population and crime by election and winning bloc."""
    communes_df = build_elections_with_indicators(Inputs(spark, data_dir))
    group_cols = ["annee", LABEL]
    measures_df = materialize(communes_df.select(*group_cols, *PRIMARY_MEASURES))
    return aggregate_with_quantiles(
        unpivot_numeric_columns(measures_df, group_cols, PRIMARY_MEASURES),
        [*group_cols, "measure"],
        "value",
        {"median_value": 0.5},
        F.count("*").alias("n_communes"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).select(
        *group_cols,
        *("measure", "n_communes", "n_values"),
        *("mean_value", "median_value", "min_value", "max_value"),
    )


def indicator_vote_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with vote shares and abstention, per department and election."""
    pair_exprs = [
        f"struct('{measure}' AS measure, '{outcome}' AS outcome, {measure} AS x, {outcome} AS y)"
        for measure, outcome in product(PRIMARY_MEASURES, OUTCOME_COLUMNS)
    ]
    return (
        build_elections_with_indicators(Inputs(spark, data_dir))
        .withColumn("departement", department_of("code_geo"))
        .selectExpr("annee", "departement", f"inline(array({', '.join(pair_exprs)}))")
        .groupBy("annee", "departement", "measure", "outcome")
        .agg(
            F.regr_count("y", "x").alias("n_communes"),
            correlation(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
