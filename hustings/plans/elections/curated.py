"""Curated vote tables: wide result sheets unpivoted to one row per commune and candidate."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_code, full_code
from hustings.functions.numbers import percent, round_to_hundredths, sum_columns
from hustings.operators.columns import union_by_name
from hustings.operators.profiling import count_null_cells
from hustings.plans.elections.candidates import (
    compute_ballot_subtotals,
    explode_candidates,
)
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import RESULT_SHEETS
from hustings.sources.warehouse import YEAR_PARTITION_COLUMNS, Warehouse

FIRST_ROUND = 1
HISTORY_TABLE = "curated/votes"

# Maps abbreviated source column names to their curated names.
_CURATED_COLUMN_RENAMES = {
    "pct_abs_ins": "pct_abstention",
    "pct_vot_ins": "pct_votants",
    "blancs_et_nuls": "blancs_nuls",
    "pct_blnuls_ins": "pct_blancs_nuls_ins",
    "pct_blnuls_vot": "pct_blancs_nuls_vot",
    "pct_exp_ins": "pct_exprimes_ins",
    "pct_exp_vot": "pct_exprimes_vot",
}

_LOCATION_COLUMNS = (
    "code_departement",
    "libelle_departement",
    "code_circonscription",
    "libelle_circonscription",
    "code_commune",
    "libelle_commune",
)
_CANDIDATE_COLUMNS = ("nom", "prenom", "sexe", "numero_panneau")
_COUNT_COLUMNS = ("inscrits", "abstentions", "votants", "blancs", "nuls", "exprimes")

# Maps each percentage column to its (numerator, denominator).
_PERCENTAGE_OPERANDS = {
    "pct_abstention": ("abstentions", "inscrits"),
    "pct_votants": ("votants", "inscrits"),
    "pct_blancs_ins": ("blancs", "inscrits"),
    "pct_blancs_vot": ("blancs", "votants"),
    "pct_nuls_ins": ("nuls", "inscrits"),
    "pct_nuls_vot": ("nuls", "votants"),
    "pct_exprimes_ins": ("exprimes", "inscrits"),
    "pct_exprimes_vot": ("exprimes", "votants"),
    "pct_voix_ins": ("voix", "inscrits"),
    "pct_voix_exp": ("voix", "exprimes"),
}

_HISTORY_COLUMNS = (
    *("annee", "tour", "code_departement", "code_circonscription", "code_commune"),
    *(
        "libelle_commune",
        "inscrits",
        "abstentions",
        "votants",
        "blancs",
        "nuls",
        "blancs_nuls",
    ),
    *("exprimes", "numero_panneau", "sexe", "nom", "prenom", "voix", "pct_voix_exp"),
)


def get_votes_table_name(year: int) -> str:
    """Return the name of an election's curated table."""
    return f"curated/votes_{year}"


def curate_votes(sheet: DataFrame, year: int) -> DataFrame:
    """Build an election's curated table in long format.

    Commune-level sheets keep their published figures. Station-level sheets are aggregated by
    constituency, commune and candidate, and their percentages are recomputed.
    """
    layout = RESULT_SHEETS[year]
    padded_df = sheet.withColumns(
        {
            "code_departement": department_code("code_departement"),
            "code_commune": full_code("code_commune"),
        }
    )
    if layout.by_station:
        long_df = roll_up_stations(padded_df)
    else:
        exploded_df = explode_candidates(padded_df, *layout.block).select(
            *layout.fixed, *layout.block
        )
        long_df = exploded_df.withColumnsRenamed(_CURATED_COLUMN_RENAMES)
    return long_df.withColumns({"annee": F.lit(year), "tour": F.lit(FIRST_ROUND)})


def roll_up_stations(stations: DataFrame) -> DataFrame:
    """Sum station results by location and candidate, dropping rows with any null grouping key."""
    percentages = {
        name: round_to_hundredths(percent(*operands))
        for name, operands in _PERCENTAGE_OPERANDS.items()
    }
    return (
        compute_ballot_subtotals(
            stations.dropna(subset=_LOCATION_COLUMNS),
            _LOCATION_COLUMNS,
            _CANDIDATE_COLUMNS,
            _COUNT_COLUMNS,
        )
        .dropna(subset=_CANDIDATE_COLUMNS)
        .groupBy(*_LOCATION_COLUMNS, *_CANDIDATE_COLUMNS)
        .agg(*sum_columns(*_COUNT_COLUMNS, "voix"))
        .withColumns(percentages)
    )


def count_station_rows_by_step(stations: DataFrame) -> DataFrame:
    """Return one row counting the exploded candidate rows and those with no null grouping key."""
    keys_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in (*_LOCATION_COLUMNS, *_CANDIDATE_COLUMNS)
    )
    return explode_candidates(stations, *_CANDIDATE_COLUMNS).agg(
        F.count("*").alias("unfolded"), F.count_if(F.expr(keys_not_null)).alias("keyed")
    )


def clean_votes(inputs: Inputs, warehouse: Warehouse, year: int) -> DataFrame:
    """Write an election's curated table and report its row, commune and null counts."""
    curated_df = curate_votes(inputs.votes(year), year)
    write_metrics = Observation()
    observed_df = curated_df.observe(
        write_metrics,
        F.count("*").alias("n_rows"),
        count_null_cells(curated_df.columns).alias("n_missing"),
    )
    stored_df = warehouse.write(get_votes_table_name(year), observed_df)
    n_communes = (
        stored_df.select("code_departement", "code_commune").dropna().distinct().count()
    )
    warehouse.report(f"votes_{year}", **write_metrics.get, n_communes=n_communes)
    return stored_df


def clean_votes_2012(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Curate the 2012 sheet: one row per commune and candidate."""
    return clean_votes(
        Inputs(spark, data_dir, department), Warehouse(spark, out_dir), 2012
    )


def clean_votes_2017(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Curate the 2017 sheet, which has ballot positions and separate blank and invalid vote counts."""
    return clean_votes(
        Inputs(spark, data_dir, department), Warehouse(spark, out_dir), 2017
    )


def clean_votes_2022(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Curate the 2022 polling station results: one row per constituency, commune and candidate."""
    return clean_votes(
        Inputs(spark, data_dir, department), Warehouse(spark, out_dir), 2022
    )


def votes_all_years(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Write the curated votes of all elections to one history table, partitioned by year."""
    sheets = Inputs(spark, data_dir, department).elections()
    history = union_by_name(curate_votes(sheet, year) for year, sheet in sheets.items())
    warehouse = Warehouse(spark, out_dir)
    return warehouse.write(
        HISTORY_TABLE, history.select(*_HISTORY_COLUMNS), YEAR_PARTITION_COLUMNS
    )
