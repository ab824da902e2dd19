"""Commune-level bloc swings and winner transitions between consecutive elections."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.profiling import value_shares
from hustings.plans.elections.candidates import BLOC_SHARE_COLUMNS
from hustings.plans.elections.communes import build_commune_blocs
from hustings.sources.inputs import ELECTION_YEARS, Inputs

ABSENT = "ABSENT"


def pair_consecutive_results(inputs: Inputs) -> DataFrame:
    """Return one row per commune and pair of consecutive elections where it appears at least once.

    ``earlier`` and ``later`` hold the bloc shares and the winner, and are null if the commune is
    missing from that election.
    """
    result_struct = F.struct(*BLOC_SHARE_COLUMNS.values(), "bloc_vainqueur")
    year_aggs = [
        F.max(F.when(F.col("annee") == year, result_struct)).alias(f"in_{year}")
        for year in ELECTION_YEARS
    ]
    pairs = [
        F.struct(
            F.lit(earlier).alias("annee_from"),
            F.lit(later).alias("annee_to"),
            F.col(f"in_{earlier}").alias("earlier"),
            F.col(f"in_{later}").alias("later"),
        )
        for earlier, later in pairwise(ELECTION_YEARS)
    ]
    return (
        build_commune_blocs(inputs)
        .groupBy("code_geo")
        .agg(*year_aggs)
        .select("code_geo", F.inline(F.array(*pairs)))
        .dropna(how="all", subset=["earlier", "later"])
    )


def bloc_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's change in bloc shares between elections and flag winner changes."""
    pairs = pair_consecutive_results(Inputs(spark, data_dir)).dropna(
        subset=["earlier", "later"]
    )
    earlier, later = F.col("earlier"), F.col("later")
    return pairs.select(
        "code_geo",
        "annee_from",
        "annee_to",
        *(
            (later[share_col] - earlier[share_col]).alias(f"swing_{bloc.lower()}")
            for bloc, share_col in BLOC_SHARE_COLUMNS.items()
        ),
        earlier["bloc_vainqueur"].alias("winner_from"),
        later["bloc_vainqueur"].alias("winner_to"),
    ).withColumn("flipped", F.col("winner_from") != F.col("winner_to"))


def winner_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count communes per winning-bloc transition, using ``ABSENT`` where a commune has no result."""
    transitions = pair_consecutive_results(Inputs(spark, data_dir)).select(
        "annee_from",
        "annee_to",
        F.col("earlier.bloc_vainqueur").alias("winner_from"),
        F.col("later.bloc_vainqueur").alias("winner_to"),
    )
    group_cols = ["annee_from", "annee_to", "winner_from"]
    return value_shares(
        transitions.fillna(ABSENT), group_cols, "winner_to", "n_communes"
    )
