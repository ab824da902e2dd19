"""Build the wide election table and the model dataset from curated files, without raw sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import full_code, geo_code
from hustings.functions.numbers import sum_columns
from hustings.operators.columns import union_by_name
from hustings.operators.joins import merge_by_key
from hustings.operators.ranking import first_row_per_key
from hustings.plans.datasets.model_dataset import (
    finalize_dataset,
    write_dataset,
    join_indicators,
)
from hustings.plans.elections.candidates import PartyLookup
from hustings.plans.elections.communes import (
    COMMUNE_KEY,
    TURNOUT_COLUMNS,
    write_elections,
)
from hustings.plans.indicators.socio import (
    MEASURES,
    MODEL_SOURCE_YEARS,
    POPULATION_COLUMN_RENAMES,
    map_to_election_years,
)
from hustings.runtime import run_concurrently
from hustings.sources.curated import CuratedTables
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import parse_ddl
from hustings.sources.warehouse import Warehouse, collect_metrics

_VOTES_SCHEMA = parse_ddl(
    "code_departement string, code_commune string, libelle_commune string, nom string, voix bigint"
) | dict.fromkeys(TURNOUT_COLUMNS, "bigint")
_POPULATION_SCHEMA = dict.fromkeys(POPULATION_COLUMN_RENAMES, "double")
_COMMUNE_YEAR_SCHEMA = parse_ddl("code_geo string, annee bigint")
REQUIRED_COLUMNS = {
    "elections_2017": _VOTES_SCHEMA,
    "elections_2022": _VOTES_SCHEMA | parse_ddl("code_circonscription string"),
    "population_2016": parse_ddl("code_commune string") | _POPULATION_SCHEMA,
    "demographie_2021": parse_ddl("code_geo string") | _POPULATION_SCHEMA,
    "chomage": _COMMUNE_YEAR_SCHEMA
    | parse_ddl("nb_chomeurs double, nb_actifs double, taux_chomage double"),
    "delinquance": _COMMUNE_YEAR_SCHEMA
    | parse_ddl(
        "nb_faits_total double, nb_indicateurs bigint, taux_delinquance double"
    ),
}
_CONSTITUENCY_KEY = (*COMMUNE_KEY, "code_circonscription")


def dataset_from_curated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, csv: bool = False
) -> DataFrame:
    """Build and write the wide election table and the training and test sets from curated files.

    Deduplication keeps the first row per key, and stored rates are not recomputed. Malformed rows
    are quarantined with a rejection reason. Rows with a missing key or an out-of-scope year are
    counted as skipped.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    curated, party_lookup = run_concurrently(
        spark,
        lambda: CuratedTables(inputs.curated_lines(), REQUIRED_COLUMNS),
        lambda: PartyLookup(inputs),
    )
    vote_tables = _get_vote_tables(curated)
    indicator_tables = _get_indicator_tables(curated)
    candidates_df = _aggregate_constituencies(
        union_by_name(vote_tables.values()).where("usable")
    )
    elections_df, _ = run_concurrently(
        spark,
        lambda: write_elections(candidates_df, party_lookup, warehouse),
        lambda: _report_line_counts(
            vote_tables | indicator_tables, curated.rejected(), warehouse
        ),
    )
    deduped_dfs = [
        first_row_per_key(df.where("usable"), COMMUNE_KEY)
        for df in indicator_tables.values()
    ]
    indicators_df = merge_by_key(deduped_dfs, COMMUNE_KEY).select(
        *COMMUNE_KEY, *MEASURES, "nb_indicateurs"
    )
    dataset = finalize_dataset(join_indicators(elections_df, indicators_df))
    return write_dataset(
        dataset, warehouse, exported_years=MODEL_SOURCE_YEARS if csv else ()
    )


def _get_vote_tables(curated: CuratedTables) -> dict[str, DataFrame]:
    """Return both election tables with join keys. In 2017, each commune is one constituency."""
    tables = {}
    for year in MODEL_SOURCE_YEARS:
        df = curated.table(name := f"elections_{year}")
        if "code_circonscription" not in df.columns:
            df = df.withColumn("code_circonscription", F.lit(""))
        key_cols = {
            "annee": F.lit(year),
            "code_geo": geo_code("code_departement", "code_commune"),
        }
        is_valid = (
            F.isnotnull("code_geo")
            & F.isnotnull("nom")
            & F.isnotnull("code_circonscription")
        )
        tables[name] = df.withColumns(key_cols).withColumn("usable", is_valid)
    return tables


def _get_indicator_tables(curated: CuratedTables) -> dict[str, DataFrame]:
    """Return the four indicator tables with ``annee`` mapped to the matching election year."""
    census_2016_df = curated.table("population_2016").withColumnRenamed(
        "code_commune", "code_geo"
    )
    census_2021_df = curated.table("demographie_2021")
    sources = {
        "population_2016": (
            census_2016_df.withColumn("annee", F.lit(2016)),
            "population",
        ),
        "demographie_2021": (
            census_2021_df.withColumn("annee", F.lit(2021)),
            "population",
        ),
        "chomage": (curated.table("chomage"), "unemployment"),
        "delinquance": (curated.table("delinquance"), "crime"),
    }
    is_valid = F.isnotnull("code_geo") & F.isnotnull("annee")
    derived_cols = {"code_geo": full_code("code_geo"), "usable": is_valid}
    return {
        name: map_to_election_years(df, source)
        .withColumns(derived_cols)
        .withColumnsRenamed(POPULATION_COLUMN_RENAMES)
        for name, (df, source) in sources.items()
    }


def _aggregate_constituencies(df: DataFrame) -> DataFrame:
    """Sum votes per commune and candidate, taking turnout from each constituency's first row."""
    candidate_key = [*_CONSTITUENCY_KEY, "nom"]
    counts_df = df.select(
        "row_id", *_CONSTITUENCY_KEY, "libelle_commune", *TURNOUT_COLUMNS
    )
    deduped_df = first_row_per_key(
        df.select("row_id", *candidate_key, "voix"), candidate_key
    )
    votes_df = deduped_df.groupBy(*COMMUNE_KEY, "nom").agg(*sum_columns("voix"))
    turnout_df = (
        first_row_per_key(counts_df, _CONSTITUENCY_KEY)
        .groupBy(*COMMUNE_KEY)
        .agg(
            F.min_by("libelle_commune", "row_id").alias("libelle_commune"),
            *sum_columns(*TURNOUT_COLUMNS),
        )
    )
    return votes_df.join(turnout_df, list(COMMUNE_KEY))


def _report_line_counts(
    tables: Mapping[str, DataFrame], rejected_df: DataFrame, warehouse: Warehouse
) -> None:
    accepted_dfs = [
        tables[name].select(F.lit(name).alias("dossier"), "usable") for name in tables
    ]
    counts_df = (
        union_by_name([*accepted_dfs, rejected_df])
        .groupBy("dossier")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("reason").alias("n_rejected"),
            F.count_if(~F.col("usable")).alias("n_skipped"),
        )
    )
    warehouse.report_rows("rejected_curated_lines", rejected_df)
    warehouse.report(
        "curated_lines",
        **{row.pop("dossier"): row for row in collect_metrics(counts_df)},
    )
