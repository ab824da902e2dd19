"""Recorded offences per commune: totals, rates by offence type, trends and hotspots."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_of
from hustings.functions.numbers import (
    per_thousand,
    round_to_hundredths,
    total,
    sum_columns,
)
from hustings.functions.text import equals_ignoring_case
from hustings.operators.columns import deduplicate_names, to_snake_case
from hustings.operators.joins import join_group_summary
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.operators.ranking import top_n, with_range_partitioned_position
from hustings.runtime import run_concurrently, materialize, create_small_dataframe
from hustings.sources.inputs import Inputs
from hustings.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Warehouse,
    collect_metrics_by_year,
)

CRIME_YEARS = (2016, 2022)
CRIME_KEY = ("code_geo", "annee")
CRIME_TABLE = "curated/crime"
RATES_BY_KIND_TABLE = "curated/crime_by_kind"
WIDE_RATES_TABLE = "curated/crime_by_kind_wide"

# Value of est_diffuse for figures that are cleared for publication.
PUBLISHED_FLAG = "diff"


def is_in_scope(years: Collection[int] | None) -> Column:
    """Match rows with a commune code and a year in ``years`` (any non-null year if ``None``)."""
    year = F.col("annee")
    year_filter = year.isNotNull() if years is None else year.isin(list(years))
    return year_filter & F.col("code_geo").isNotNull()


def has_count_or_rate() -> Column:
    """Match rows with a non-null offence count or rate."""
    return F.col("nombre").isNotNull() | F.col("taux_pour_mille").isNotNull()


def is_published() -> Column:
    """Match rows flagged as published. Evaluates to null if the flag is null."""
    return equals_ignoring_case(F.col("est_diffuse"), PUBLISHED_FLAG)


def filter_published(df: DataFrame) -> DataFrame:
    """Return the published rows, or all rows if the publication flag is always null.

    The check stops at the first non-null flag, so it normally reads a single input split.
    """
    all_flags_null = df.where(F.col("est_diffuse").isNotNull()).isEmpty()
    return df if all_flags_null else df.where(is_published())


def filter_valid_observations(
    observations: DataFrame, years: Collection[int] | None = CRIME_YEARS
) -> DataFrame:
    """Return the in-scope, published observations that have a count or a rate."""
    return filter_published(
        observations.where(is_in_scope(years) & has_count_or_rate())
    )


def crime_rates(observations: DataFrame, weight: str | None = None) -> DataFrame:
    """Aggregate offences, population, offence types and rate per thousand by commune and year.

    Uses the median population because a commune's rows may have conflicting values. For
    pre-aggregated input, ``weight`` names the column holding each row's observation count.
    """
    return aggregate_with_quantiles(
        observations,
        CRIME_KEY,
        "insee_pop",
        {"population_insee": 0.5},
        total("nombre").alias("nb_faits_total"),
        distinct={"nb_indicateurs": "indicateur"},
        weight=weight,
    ).select(
        *CRIME_KEY,
        "nb_faits_total",
        "population_insee",
        "nb_indicateurs",
        round_to_hundredths(per_thousand("nb_faits_total", "population_insee")).alias(
            "taux_delinquance"
        ),
    )


def compute_rates_by_offence(observations: DataFrame) -> DataFrame:
    """Compute ``faits``, ``population`` and ``taux`` per commune, year and offence type.

    Groups with a null or zero population are dropped.
    """
    aggregated = aggregate_with_quantiles(
        observations.where(F.col("indicateur").isNotNull()),
        [*CRIME_KEY, "indicateur"],
        "insee_pop",
        {"population": 0.5},
        total("nombre").alias("faits"),
    )
    rate = round_to_hundredths(per_thousand("faits", "population"))
    return aggregated.where(F.col("population") != 0).withColumn("taux", rate)


def count_crime_rows_by_step(
    observations: DataFrame, years: Collection[int] = CRIME_YEARS
) -> DataFrame:
    """Return one row of counts before and after each step of :func:`filter_valid_observations`."""
    in_scope_with_values = is_in_scope(years) & has_count_or_rate()
    has_any_flag = F.bool_or(in_scope_with_values & F.col("est_diffuse").isNotNull())
    published_count = F.when(
        has_any_flag, F.count_if(in_scope_with_values & is_published())
    )
    return observations.agg(
        F.count("*").alias("read"),
        F.count_if(is_in_scope(years)).alias("filtered"),
        F.count_if(in_scope_with_values).alias("with_figures"),
        published_count.otherwise(F.count_if(in_scope_with_values)).alias("published"),
    )


def clean_crime(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
    *,
    years: Sequence[int] = CRIME_YEARS,
) -> DataFrame:
    """Write offence totals and rates per thousand inhabitants for each commune and year."""
    observations = Inputs(spark, data_dir, department).crime()
    warehouse = Warehouse(spark, out_dir)
    rates = crime_rates(filter_valid_observations(observations, years))
    stored, step_counts = run_concurrently(
        spark,
        lambda: warehouse.write(CRIME_TABLE, rates, YEAR_PARTITION_COLUMNS),
        count_crime_rows_by_step(observations, years).first,
    )
    summary = aggregate_with_quantiles(
        stored,
        YEAR_PARTITION_COLUMNS,
        "taux_delinquance",
        {"median_rate": 0.5},
        F.count("*").alias("n_communes"),
        F.min("taux_delinquance").alias("min_rate"),
        F.max("taux_delinquance").alias("max_rate"),
    )
    warehouse.report(
        "crime", rows=step_counts.asDict(), years=collect_metrics_by_year(summary)
    )
    return stored


def crime_indicator_pivot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Write crime rates pivoted by offence type, and return them in long format.

    Offence types are inferred from the data. Labels that normalize to the same column name
    (e.g. those differing only in case) get numbered columns, and the collisions are reported.
    """
    observations = Inputs(spark, data_dir, department).crime()
    warehouse = Warehouse(spark, out_dir)
    rates = warehouse.write(
        RATES_BY_KIND_TABLE,
        compute_rates_by_offence(filter_valid_observations(observations)),
    )
    _write_wide_rates(rates, warehouse)
    return rates.select(
        *CRIME_KEY, "indicateur", to_snake_case("indicateur").alias("colonne"), "taux"
    )


def crime_rates_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
    *,
    as_columns: bool = False,
) -> DataFrame:
    """Write and return crime rates by offence type, with one row per commune and year.

    Offence types depend on the data, so their names and rates are returned as two arrays,
    ``colonnes`` and ``taux``, ordered by label. Set ``as_columns`` to get one column per rate.
    """
    observations = Inputs(spark, data_dir, department).crime()
    warehouse = Warehouse(spark, out_dir)
    rates = warehouse.write(
        RATES_BY_KIND_TABLE,
        compute_rates_by_offence(filter_valid_observations(observations)),
    )
    wide_rates = _write_wide_rates(rates, warehouse)
    if as_columns:
        return wide_rates
    rate_columns = wide_rates.drop(*CRIME_KEY).columns
    return wide_rates.select(
        *CRIME_KEY,
        F.lit(rate_columns).cast("array<string>").alias("colonnes"),
        F.array(*rate_columns).cast("array<double>").alias("taux"),
    )


def crime_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five communes by crime rate for each department, year and offence type."""
    rates = compute_rates_by_offence(
        filter_valid_observations(Inputs(spark, data_dir).crime())
    )
    group_keys = ["departement", "annee", "indicateur"]
    with_department = rates.withColumn("departement", department_of("code_geo"))
    ranked = top_n(with_department, group_keys, [F.desc("taux"), "code_geo"], 5)
    return ranked.select(*group_keys, "rang", "code_geo", "taux")


def department_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate changes by department and offence type for communes published in both years."""
    yearly_aggregates = {
        f"{measure}_{year}": F.max(F.when(F.col("annee") == year, F.col(measure)))
        for measure in ("faits", "population")
        for year in CRIME_YEARS
    }
    department_totals = (
        compute_rates_by_offence(
            filter_valid_observations(Inputs(spark, data_dir).crime())
        )
        .groupBy("code_geo", "indicateur")
        .agg(*(expr.alias(name) for name, expr in yearly_aggregates.items()))
        .dropna(subset=list(yearly_aggregates))
        .groupBy(department_of("code_geo").alias("departement"), "indicateur")
        .agg(F.count("*").alias("n_communes"), *sum_columns(*yearly_aggregates))
    )
    rate_exprs = {
        f"taux_{year}": per_thousand(f"faits_{year}", f"population_{year}")
        for year in CRIME_YEARS
    }
    start_rate_column, end_rate_column = rate_exprs
    return (
        department_totals.withColumns(rate_exprs)
        .withColumn("ratio", F.try_divide(end_rate_column, start_rate_column))
        .drop(*(f"population_{year}" for year in CRIME_YEARS))
    )


def crime_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the crime source with row and null counts per label, unit and publication flag."""
    observations = Inputs(spark, data_dir).crime().where(is_in_scope(CRIME_YEARS))
    profiled_columns = ["indicateur", "est_diffuse", "unite_de_compte"]
    counts = materialize(
        observations.unpivot(
            ["nombre", "taux_pour_mille"], profiled_columns, "column_name", "value"
        )
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("nombre")).alias("n_null_nombre"),
            F.count_if(F.isnull("taux_pour_mille")).alias("n_null_taux"),
        )
    )
    ranked = with_range_partitioned_position(
        counts, ["column_name"], [F.desc("n_rows"), "value"]
    )
    return ranked.select(
        *counts.columns, (F.col("position") + 1).cast("int").alias("rang")
    )


def _write_wide_rates(rates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the rates pivoted to one column per label, with no limit on the number of labels.

    Only the distinct labels and their column names are collected to the driver.
    """
    labels = rates.select("indicateur").distinct()
    base_names = dict(sorted(labels.select("*", to_snake_case("indicateur")).collect()))
    column_by_label = dict(
        zip(base_names, deduplicate_names(list(base_names.values()), taken=CRIME_KEY))
    )
    collisions = {
        label: name
        for label, name in column_by_label.items()
        if name != base_names[label]
    }
    warehouse.report(
        "crime_by_kind", columns=column_by_label, clashing_labels=collisions
    )

    label_indices = create_small_dataframe(
        warehouse.spark, enumerate(column_by_label), "place int, indicateur string"
    )
    rate_map = F.map_from_entries(F.collect_list(F.struct("place", "taux"))).alias(
        "cells"
    )
    by_commune = (
        join_group_summary(rates, label_indices, ["indicateur"])
        .groupBy(*CRIME_KEY)
        .agg(rate_map)
    )
    pivot_exprs = [
        f"cells[{index}] AS `{name}`"
        for index, name in enumerate(column_by_label.values())
    ]
    return warehouse.write(
        WIDE_RATES_TABLE,
        by_commune.selectExpr(*CRIME_KEY, *pivot_exprs),
        YEAR_PARTITION_COLUMNS,
    )
