"""Election results at the polling station and constituency grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.codes import department_code
from hustings.functions.numbers import percent, sum_columns
from hustings.functions.text import fold_name
from hustings.operators.blocks import (
    BLOCK_NUMBER,
    block_columns,
    block_numbers,
    explode_blocks,
)
from hustings.operators.ranking import top_n
from hustings.plans.elections.candidates import (
    BLOC_SHARE_COLUMNS,
    BLOC_VOTE_COLUMNS,
    UNAFFILIATED,
    PartyLookup,
    bloc_vote_aggregates,
    explode_candidates,
    with_bloc_shares,
)
from hustings.sources.inputs import STATION_YEAR, Inputs
from hustings.sources.schemas import RESULT_SHEETS


def station_votes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each polling station row to one row per candidate, leaving block values unchanged."""
    fields = list(RESULT_SHEETS[STATION_YEAR].block)
    exploded_df = explode_candidates(
        Inputs(spark, data_dir).votes(STATION_YEAR), *fields
    )
    return exploded_df.select(
        "row_id", BLOCK_NUMBER, "code_geo", "code_bureau", *fields
    )


def station_bloc_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading candidate, bloc shares and winning bloc for each station row."""
    inputs = Inputs(spark, data_dir)
    sheet = inputs.votes(STATION_YEAR)
    station_cols = ["row_id", "code_geo", "code_bureau", "nom_cand1"]
    stations = sheet.withColumn("nom_cand1", _leading_candidate_name(sheet))
    party_lookup = PartyLookup(inputs)
    if (bloc_by_name := party_lookup.bloc_by_name()) is None:
        exploded_df = explode_bloc_votes(
            stations, [*station_cols, "exprimes"], party_lookup
        )
        votes = exploded_df.groupBy(*station_cols, "exprimes").agg(
            *bloc_vote_aggregates()
        )
    else:
        votes = _with_bloc_votes(stations, bloc_by_name)
    return with_bloc_shares(votes).select(
        *station_cols, *BLOC_SHARE_COLUMNS.values(), "bloc_vainqueur"
    )


def explode_bloc_votes(
    sheet: DataFrame, keep_cols: Sequence[str], party_lookup: PartyLookup
) -> DataFrame:
    """Explode each sheet row into one row per block, with ``keep_cols``, ``bloc`` and ``voix``.

    Empty blocks are kept with null votes so that stations without candidates are not dropped.
    """
    candidate_votes = F.when(F.col("nom").isNotNull(), F.col("voix")).alias("voix")
    blocks = explode_blocks(sheet, ["nom", "voix"]).select(
        *keep_cols, BLOCK_NUMBER, "nom", candidate_votes
    )
    return party_lookup.with_bloc(blocks)


def count_stations(condition: Column | None = None) -> Column:
    """Count station rows in :func:`explode_bloc_votes` output, optionally filtered by ``condition``."""
    is_first_block = F.col(BLOCK_NUMBER) == 1
    return F.count_if(
        is_first_block if condition is None else is_first_block & condition
    )


def constituency_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five candidates per constituency, grouping spellings by normalized name."""
    constituency_key = ["code_departement", "code_circonscription"]
    sheet = (
        Inputs(spark, data_dir)
        .votes(STATION_YEAR)
        .where("code_departement IS NOT NULL AND code_circonscription IS NOT NULL")
        .withColumn("code_departement", department_code("code_departement"))
    )
    # Pre-aggregate by spelling to normalize each name once per constituency, not once per station.
    votes = (
        explode_candidates(sheet, "voix")
        .groupBy(*constituency_key, "nom")
        .agg(*sum_columns("voix"))
        .groupBy(*constituency_key, fold_name("nom").alias("nom_norm"))
        .agg(*sum_columns("voix"))
    )
    valid_votes = sheet.groupBy(*constituency_key).agg(*sum_columns("exprimes"))
    top_candidates = top_n(votes, constituency_key, [F.desc("voix"), "nom_norm"], 5)
    return top_candidates.join(valid_votes, constituency_key, "left").select(
        *constituency_key,
        "rang",
        "nom_norm",
        "voix",
        percent("voix", "exprimes").alias("pct_voix_exp"),
    )


def _with_bloc_votes(sheet: DataFrame, bloc_by_name: Column) -> DataFrame:
    """Add each ``voix_<bloc>`` column by summing blocks within the row, which avoids a shuffle."""
    names, votes = (
        F.array(*block_columns(sheet, [field])) for field in ("nom", "voix")
    )

    def get_bloc(name: Column) -> Column:
        return F.when(
            name.isNotNull(), F.nvl(bloc_by_name[fold_name(name)], F.lit(UNAFFILIATED))
        )

    def sum_bloc_votes(target_bloc: str) -> Column:
        bloc_votes = F.zip_with(
            "blocs", votes, lambda bloc, count: F.when(bloc == target_bloc, count)
        )
        return F.reduce(
            bloc_votes, F.lit(0).cast("bigint"), lambda acc, x: acc + F.zeroifnull(x)
        )

    bloc_totals = {
        name: sum_bloc_votes(bloc) for bloc, name in BLOC_VOTE_COLUMNS.items()
    }
    return sheet.withColumn("blocs", F.transform(names, get_bloc)).withColumns(
        bloc_totals
    )


def _leading_candidate_name(sheet: DataFrame) -> Column:
    """Return the name with the most votes on a sheet row, or null if the row has no candidates.

    Ties are broken by name in ascending order.
    """
    candidate_structs = [
        f"if(nom_{n} IS NULL, NULL, struct(-coalesce(voix_{n}, 0) AS behind, nom_{n} AS nom))"
        for n in block_numbers(sheet, "nom")
    ]
    return F.expr(f"array_min(array({', '.join(candidate_structs)})).nom")
