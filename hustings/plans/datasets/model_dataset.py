"""Training and test sets: the wide election table joined with indicators, with nulls imputed."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.choices import lookup
from hustings.functions.numbers import percent
from hustings.operators.columns import union_by_name, unpivot_numeric_columns
from hustings.operators.profiling import count_null_cells
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.plans.elections.communes import (
    COMMUNE_KEY,
    LEADER_BLOC_COLUMNS,
    LEADER_NAME_COLUMNS,
    LEADER_SHARE_COLUMNS,
    MODEL_YEARS,
    build_wide_elections,
)
from hustings.plans.elections.trends import ABSENT
from hustings.plans.indicators.population import flag_census_rows_in_scope
from hustings.plans.indicators.socio import (
    MEASURES,
    MODEL_SOURCE_YEARS,
    YearMapping,
    build_commune_indicators,
)
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import (
    DATASET_TABLE,
    Inputs,
    area_in_department,
    result_in_department,
)
from hustings.sources.schemas import LABEL
from hustings.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Warehouse,
    collect_metrics,
)

ENCODED_LABEL = "bloc_vainqueur_encoded"

# Fixed label encoding for the blocs in the exported datasets.
BLOC_CODES = {"GAUCHE": 0, "CENTRE": 1, "DROITE": 2, "DIVERS": 3}


@dataclass(frozen=True)
class ModelDataset:
    """The final dataset and its preprocessing metadata.

    ``gaps`` has one entry per election and measure, with the number of communes missing a value
    and the median used for imputation. ``unlabelled`` holds the rows dropped for having no label.
    """

    rows: DataFrame
    gaps: list[dict[str, Any]]
    unlabelled: DataFrame


def build_elections_with_indicators(
    inputs: Inputs, pairing: YearMapping = MODEL_SOURCE_YEARS
) -> DataFrame:
    """Build the wide election table and left join commune indicators, leaving missing ones null."""
    elections_df, indicators_df = run_concurrently(
        inputs.spark,
        lambda: build_wide_elections(inputs, pairing),
        lambda: build_commune_indicators(inputs, pairing),
    )
    return join_indicators(elections_df, indicators_df)


def join_indicators(elections_df: DataFrame, indicators_df: DataFrame) -> DataFrame:
    """Left join indicators to elections. Both are unique on the join key, so there is no skew."""
    measure_cols = [name for name in indicators_df.columns if name not in COMMUNE_KEY]
    joined_df = elections_df.join(indicators_df, list(COMMUNE_KEY), "left")
    return joined_df.select(*elections_df.columns, *measure_cols)


def finalize_dataset(joined_df: DataFrame) -> ModelDataset:
    """Drop unlabelled rows, impute missing values and encode the label.

    Missing indicators are imputed with their exact median for that election. Missing leading
    candidates default to 'ABSENT', with a vote share of 0.
    """
    joined_df = materialize(joined_df)
    labelled_df = joined_df.where(F.col(LABEL).isNotNull())
    n_missing = F.count_if(F.isnull("value"))
    summary_df = aggregate_with_quantiles(
        unpivot_numeric_columns(labelled_df, YEAR_PARTITION_COLUMNS, MEASURES),
        ["annee", "measure"],
        "value",
        {"median": 0.5},
        n_missing.alias("n_missing"),
        percent(n_missing, F.count("*")).alias("pct_missing"),
    )
    imputation_stats = sorted(
        collect_metrics(summary_df), key=lambda row: (row["annee"], row["measure"])
    )

    def impute_median(measure: str) -> Column:
        medians = {
            row["annee"]: row["median"]
            for row in imputation_stats
            if row["measure"] == measure
        }
        return F.coalesce(F.col(measure), lookup(F.col("annee"), medians))

    imputed_df = (
        labelled_df.withColumns(
            {measure: impute_median(measure) for measure in MEASURES}
        )
        .fillna(0.0, list(LEADER_SHARE_COLUMNS))
        .fillna(ABSENT, [*LEADER_NAME_COLUMNS, *LEADER_BLOC_COLUMNS])
        .withColumn(ENCODED_LABEL, lookup(F.col(LABEL), BLOC_CODES))
    )
    return ModelDataset(
        imputed_df, imputation_stats, joined_df.where(F.col(LABEL).isNull())
    )


def write_dataset(
    dataset: ModelDataset, warehouse: Warehouse, exported_years: Collection[int] = ()
) -> DataFrame:
    """Write the dataset and its imputation report.

    If ``exported_years`` is non-empty, also export each of those years and the full dataset.
    """
    written_df, n_unlabelled = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(DATASET_TABLE, dataset.rows, YEAR_PARTITION_COLUMNS),
        dataset.unlabelled.count,
    )
    all_null = [
        [row["annee"], row["measure"]] for row in dataset.gaps if row["median"] is None
    ]
    warehouse.report(
        "dataset", n_unlabelled=n_unlabelled, gaps=dataset.gaps, all_null=all_null
    )
    if exported_years:
        warehouse.export("dataset", written_df)
    for year in exported_years:
        warehouse.export(f"dataset_{year}", written_df.where(F.col("annee") == year))
    return written_df


def build_model_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
    *,
    pairing: YearMapping = MODEL_SOURCE_YEARS,
    csv: bool = False,
) -> DataFrame:
    """Write the training and test sets as one table partitioned by election year.

    ``pairing`` maps each election to the year to use from each source. If ``csv`` is true, each
    election and the full table are also exported as CSV files.
    """
    inputs = Inputs(spark, data_dir, department)
    warehouse = Warehouse(spark, out_dir)
    dataset = finalize_dataset(build_elections_with_indicators(inputs, pairing))
    return write_dataset(dataset, warehouse, exported_years=pairing if csv else ())


def department_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str = "59",
    *,
    csv: bool = False,
) -> DataFrame:
    """Write the training and test sets for one department, using only that department's data."""
    warehouse = Warehouse(spark, out_dir)
    written_df, row_counts = run_concurrently(
        spark,
        lambda: build_model_dataset(
            spark, data_dir, str(warehouse.folder), department, csv=csv
        ),
        lambda: _count_source_rows(Inputs(spark, data_dir), department),
    )
    warehouse.report("department", department=department, rows=row_counts)
    return written_df


def dataset_diagnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the training and test sets: size, nulls, class counts and indicator statistics."""
    df = finalize_dataset(build_elections_with_indicators(Inputs(spark, data_dir))).rows
    split_by_year = dict(zip(MODEL_YEARS, ("train", "test")))
    class_counts = {
        f"n_{bloc.lower()}": F.count_if(F.col(LABEL) == bloc) for bloc in BLOC_CODES
    }
    return aggregate_with_quantiles(
        df,
        YEAR_PARTITION_COLUMNS,
        "taux_chomage",
        {"median_chomage": 0.5},
        F.count("*").alias("n_communes"),
        count_null_cells(df.columns).alias("n_null_cells"),
        *(count.alias(name) for name, count in class_counts.items()),
        F.avg("population_mun").alias("mean_population"),
    ).select(
        "annee",
        lookup(F.col("annee"), split_by_year).alias("role"),
        "n_communes",
        F.lit(len(df.drop(LABEL, ENCODED_LABEL).columns)).alias("n_feature_columns"),
        "n_null_cells",
        *class_counts,
        "median_chomage",
        "mean_population",
    )


def _count_source_rows(inputs: Inputs, department: str) -> dict[str, dict[str, int]]:
    """Count each source's rows before and after the department filter, in one scan of its codes."""
    census_years = [
        source_years.population for source_years in MODEL_SOURCE_YEARS.values()
    ]
    result_filter = result_in_department(department)
    area_filter = area_in_department(department)
    flags_by_source = {
        **{
            f"votes_{year}": inputs.votes(year).select(result_filter)
            for year in MODEL_SOURCE_YEARS
        },
        "population_sheets": flag_census_rows_in_scope(
            inputs, census_years, department
        ),
        "employment_obs": inputs.employment().select(area_filter),
        "crime_obs": inputs.crime().select(area_filter),
    }
    count_exprs = [F.count("*").alias("before"), F.count_if("kept").alias("after")]
    counts_df = union_by_name(
        df.toDF("kept").agg(F.lit(name).alias("source"), *count_exprs)
        for name, df in flags_by_source.items()
    )
    return {row.pop("source"): row for row in collect_metrics(counts_df)}
