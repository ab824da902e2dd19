"""Results per commune: votes by candidate, bloc shares, and the wide election table."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions.choices import lookup
from hustings.functions.codes import GEO_WIDTH, extract_commune_code, department_of
from hustings.functions.numbers import percent, round_to_hundredths, sum_columns
from hustings.functions.text import zero_pad
from hustings.operators.blocks import block_columns
from hustings.operators.columns import union_by_name
from hustings.operators.profiling import count_null_cells
from hustings.operators.ranking import first_row_per_key
from hustings.plans.elections.candidates import (
    BLOC_SHARE_COLUMNS,
    BLOC_VOTE_COLUMNS,
    BLOCS,
    PartyLookup,
    compute_ballot_subtotals,
    bloc_vote_aggregates,
    winning_bloc,
    sum_votes_by_candidate,
    names_without_party,
    with_bloc_shares,
)
from hustings.runtime import run_concurrently, materialize
from hustings.sources.inputs import ELECTION_YEARS, Inputs
from hustings.sources.schemas import RESULT_SHEETS
from hustings.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Warehouse,
    collect_metrics_by_year,
)

COMMUNE_KEY = ("annee", "code_geo")
TURNOUT_COLUMNS = ("inscrits", "abstentions", "votants", "exprimes")
MODEL_YEARS = (2017, 2022)
ELECTIONS_TABLE = "final/elections"

RANKS = range(1, 6)
LEADER_NAME_COLUMNS = tuple(f"nom_cand{rank}" for rank in RANKS)
LEADER_SHARE_COLUMNS = tuple(f"pct_cand{rank}" for rank in RANKS)
LEADER_BLOC_COLUMNS = tuple(f"bloc_cand{rank}" for rank in RANKS)


def drop_missing_geo_codes(sheet: DataFrame) -> DataFrame:
    """Drop result sheet rows without a geo code. The predicate is pushed down to the file scan."""
    return sheet.where("code_departement IS NOT NULL AND code_commune IS NOT NULL")


def aggregate_commune_candidates(sheets: Mapping[int, DataFrame]) -> DataFrame:
    """Aggregate votes by election, commune and candidate name, with the commune's total turnout.

    Commune-level sheets use only each commune's first row; station-level sheets sum every row.
    """
    station_years = [year for year in sheets if RESULT_SHEETS[year].by_station]
    dfs = [_sum_station_rows(sheets[year], year) for year in station_years]
    if commune_sheets := {
        year: sheet for year, sheet in sheets.items() if year not in station_years
    }:
        dfs.append(_sum_first_rows(commune_sheets))
    return union_by_name(dfs).select(
        *COMMUNE_KEY, "libelle_commune", "nom", "voix", *TURNOUT_COLUMNS
    )


def _sum_first_rows(sheets: Mapping[int, DataFrame]) -> DataFrame:
    commune_cols = [*COMMUNE_KEY, "libelle_commune", *TURNOUT_COLUMNS]
    combined_df = union_by_name(
        drop_missing_geo_codes(sheet)
        .withColumn("annee", F.lit(year))
        .selectExpr("row_id", *commune_cols, *block_columns(sheet, ["nom", "voix"]))
        for year, sheet in sheets.items()
    )
    deduplicated_df = first_row_per_key(combined_df, COMMUNE_KEY).fillna(
        0, list(TURNOUT_COLUMNS)
    )
    return sum_votes_by_candidate(deduplicated_df).select(*commune_cols, "nom", "voix")


def _sum_station_rows(sheet: DataFrame, year: int) -> DataFrame:
    """Sum votes and turnout by commune. Map-side aggregation avoids skew from large communes."""
    stations = drop_missing_geo_codes(sheet)
    subtotals = compute_ballot_subtotals(
        stations, ["code_geo"], ["nom"], partitioned=True
    )
    # A window shares its sort with the join, whereas a groupBy would add two hash tables to the task.
    candidate_window = Window.partitionBy("code_geo", "nom").orderBy("voix")
    unbounded_window = candidate_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "voix": F.sum("voix").over(unbounded_window),
        "line": F.row_number().over(candidate_window),
    }
    votes = subtotals.withColumns(window_exprs).where(F.col("line") == 1).drop("line")
    turnout = stations.groupBy("code_geo").agg(
        F.min_by("libelle_commune", "row_id").alias("libelle_commune"),
        *sum_columns(*TURNOUT_COLUMNS),
    )
    return votes.join(turnout, "code_geo", "left").withColumn("annee", F.lit(year))


def get_election_communes(sheets: Mapping[int, DataFrame]) -> DataFrame:
    """Return the (year, commune) keys of :func:`aggregate_commune_candidates` without summing votes."""
    dfs = []
    for year, sheet in sheets.items():
        has_candidate = F.coalesce(*block_columns(sheet, ["nom"])).isNotNull()
        is_included = (
            F.bool_or(has_candidate)
            if RESULT_SHEETS[year].by_station
            else F.min_by(has_candidate, "row_id")
        )
        communes = drop_missing_geo_codes(sheet).groupBy(
            F.lit(year).alias("annee"), "code_geo"
        )
        dfs.append(
            communes.agg(is_included.alias("named")).where("named").drop("named")
        )
    return union_by_name(dfs)


def aggregate_bloc_votes(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate candidate rows with a ``bloc`` by commune: name, turnout, votes, shares and winner."""
    commune_aggs = [
        F.any_value(name).alias(name) for name in ("libelle_commune", *TURNOUT_COLUMNS)
    ]
    communes = candidates.groupBy(*COMMUNE_KEY).agg(
        *commune_aggs, *bloc_vote_aggregates(), *extra_aggs
    )
    return with_bloc_shares(communes)


def load_candidates_and_lookup(
    inputs: Inputs, years: Collection[int]
) -> tuple[DataFrame, PartyLookup]:
    """Return :func:`aggregate_commune_candidates` output for the given years, and the party lookup."""
    candidates, party_lookup = run_concurrently(
        inputs.spark,
        lambda: aggregate_commune_candidates(inputs.elections(years)),
        lambda: PartyLookup(inputs),
    )
    return candidates, party_lookup


def build_commune_blocs(
    inputs: Inputs, years: Collection[int] = ELECTION_YEARS
) -> DataFrame:
    """Compute :func:`aggregate_bloc_votes` for the given elections from the raw result sheets."""
    candidates, party_lookup = load_candidates_and_lookup(inputs, years)
    return aggregate_bloc_votes(party_lookup.with_bloc(candidates))


def pivot_candidates(candidates: DataFrame, party_lookup: PartyLookup) -> DataFrame:
    """Pivot :func:`aggregate_commune_candidates` output into the fixed-schema wide election table."""
    leader_aggs = [
        F.expr(f"max(if(rang = {rank}, {field}, NULL)) AS {field}_cand{rank}")
        for field in ("nom", "voix", "bloc")
        for rank in RANKS
    ]
    rank_window = Window.partitionBy(*COMMUNE_KEY).orderBy(F.desc("voix"), "nom")
    ranked_df = party_lookup.with_bloc(candidates).withColumn(
        "rang", F.row_number().over(rank_window)
    )
    communes = aggregate_bloc_votes(ranked_df, *leader_aggs)
    leader_shares = [
        round_to_hundredths(percent(f"voix_cand{rank}", "exprimes")).alias(name)
        for rank, name in zip(RANKS, LEADER_SHARE_COLUMNS)
    ]
    return communes.select(
        "code_geo",
        zero_pad(extract_commune_code("code_geo"), GEO_WIDTH).alias("code_commune"),
        "libelle_commune",
        "annee",
        *TURNOUT_COLUMNS,
        round_to_hundredths(percent("abstentions", "inscrits")).alias("pct_abstention"),
        *LEADER_NAME_COLUMNS,
        *leader_shares,
        *LEADER_BLOC_COLUMNS,
        *BLOC_SHARE_COLUMNS.values(),
        "bloc_vainqueur",
    )


def build_wide_elections(
    inputs: Inputs, years: Collection[int] = MODEL_YEARS
) -> DataFrame:
    """Build the wide election table for the given years from the raw result sheets."""
    return pivot_candidates(*load_candidates_and_lookup(inputs, years))


def summarize_elections(wide_df: DataFrame) -> DataFrame:
    """Summarize a wide table by election: communes, ranked candidates, nulls, wins and ties."""
    shares = F.sort_array(F.array(*BLOC_SHARE_COLUMNS.values()), asc=False)
    return wide_df.groupBy("annee").agg(
        F.count("*").alias("n_communes"),
        F.avg(sum(F.isnotnull(name).cast("int") for name in LEADER_NAME_COLUMNS)).alias(
            "mean_candidates"
        ),
        count_null_cells(wide_df.columns).alias("n_null_cells"),
        *(
            F.count_if(F.col("bloc_vainqueur") == bloc).alias(f"won_{bloc.lower()}")
            for bloc in BLOCS
        ),
        F.count_if(shares[0] == shares[1]).alias("n_tied"),
    )


def write_elections(
    candidates: DataFrame, party_lookup: PartyLookup, warehouse: Warehouse
) -> DataFrame:
    """Pivot and write :func:`aggregate_commune_candidates` output; report metrics and unmapped names."""
    candidates = materialize(candidates)
    unmapped_df = names_without_party(candidates, party_lookup).withColumnRenamed(
        "n_blocks", "n_communes"
    )
    stored_df, n_unmapped = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(
            ELECTIONS_TABLE,
            pivot_candidates(candidates, party_lookup),
            YEAR_PARTITION_COLUMNS,
        ),
        lambda: warehouse.report_rows("names_without_party", unmapped_df),
    )
    summary = collect_metrics_by_year(summarize_elections(stored_df))
    warehouse.report("elections", n_names_without_party=n_unmapped, years=summary)
    return stored_df


def commune_candidate_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return votes per commune and candidate in every election, with the commune's turnout."""
    return aggregate_commune_candidates(Inputs(spark, data_dir).elections())


def commune_bloc_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bloc votes, bloc shares and the winning bloc per commune and election."""
    return build_commune_blocs(Inputs(spark, data_dir)).select(
        *COMMUNE_KEY,
        "exprimes",
        *BLOC_VOTE_COLUMNS.values(),
        *BLOC_SHARE_COLUMNS.values(),
        "bloc_vainqueur",
    )


def pivot_elections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Write the wide election table: turnout, top five candidates, bloc shares and winner per commune."""
    inputs = Inputs(spark, data_dir, department)
    warehouse = Warehouse(spark, out_dir)
    return write_elections(*load_candidates_and_lookup(inputs, MODEL_YEARS), warehouse)


def election_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each election: communes, ranked candidates per commune, nulls and wins by bloc."""
    return summarize_elections(build_wide_elections(Inputs(spark, data_dir)))


def department_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout, bloc shares and the winning bloc per department and election."""
    win_cols = {bloc: f"won_{bloc.lower()}" for bloc in BLOCS}
    count_cols = ("inscrits", "abstentions", "exprimes")
    departments = (
        build_commune_blocs(Inputs(spark, data_dir))
        .groupBy("annee", department_of("code_geo").alias("departement"))
        .agg(
            F.count("*").alias("n_communes"),
            *sum_columns(*count_cols, *BLOC_VOTE_COLUMNS.values()),
            *(
                F.count_if(F.col("bloc_vainqueur") == bloc).alias(win_cols[bloc])
                for bloc in BLOCS
            ),
        )
        .withColumn("bloc_vainqueur", winning_bloc())
    )
    shares = [
        F.coalesce(percent(BLOC_VOTE_COLUMNS[bloc], "exprimes"), F.lit(0.0)).alias(
            BLOC_SHARE_COLUMNS[bloc]
        )
        for bloc in BLOCS
    ]
    n_communes_won = lookup(
        F.col("bloc_vainqueur"), {bloc: F.col(name) for bloc, name in win_cols.items()}
    )
    return departments.select(
        "annee",
        "departement",
        "n_communes",
        *count_cols,
        percent("abstentions", "inscrits").alias("pct_abstention"),
        *shares,
        "bloc_vainqueur",
        n_communes_won.alias("n_communes_won"),
    )
