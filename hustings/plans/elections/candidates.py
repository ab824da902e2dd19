"""Extract candidates from result sheets and map them to parties and political blocs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions.choices import argmax_key
from hustings.functions.numbers import percent, round_to_hundredths, total, sum_columns
from hustings.functions.text import fold_name
from hustings.operators.blocks import (
    BLOCK_NUMBER,
    block_columns,
    sum_blocks,
    explode_blocks,
)
from hustings.operators.columns import union_by_name
from hustings.operators.joins import broadcast_if_small
from hustings.operators.ranking import last_row_per_key
from hustings.runtime import run_concurrently
from hustings.sources.inputs import Inputs

# In alphabetical order, which is also the tie-break order.
BLOCS = ("CENTRE", "DIVERS", "DROITE", "GAUCHE")
UNAFFILIATED = "DIVERS"

BLOC_VOTE_COLUMNS = {bloc: f"voix_{bloc.lower()}" for bloc in BLOCS}
BLOC_SHARE_COLUMNS = {bloc: f"pct_{bloc.lower()}" for bloc in BLOCS}

# Spark map lookups are linear scans, so larger lookup tables are joined instead.
MAX_NAME_MAP_SIZE = 500


class PartyLookup:
    """Map candidates to parties and blocs. Lookup tables are read once and broadcast if small."""

    def __init__(self, inputs: Inputs):
        self._spellings, self._blocs = run_concurrently(
            inputs.spark,
            lambda: broadcast_if_small(
                _deduplicate_spellings(inputs.candidate_parties())
            ),
            lambda: broadcast_if_small(inputs.party_blocs()),
        )

    def with_party(self, df: DataFrame) -> DataFrame:
        """Add ``nom_norm`` and ``parti`` to rows with a candidate's ``nom`` in any spelling.

        Normalizing a name costs more than looking it up, so exact matches reuse the normalized
        name from the lookup table.
        """
        parties = self._spellings.where("decides").select("nom_norm", "parti")
        return (
            df.join(self._spellings.select("nom", "nom_norm"), "nom", "left")
            .withColumn("nom_norm", F.coalesce("nom_norm", fold_name("nom")))
            .join(parties, "nom_norm", "left")
            .fillna(UNAFFILIATED, ["parti"])
        )

    def with_bloc(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`with_party` and add the party's ``bloc``."""
        joined_df = self.with_party(df).join(self._blocs, "parti", "left")
        return joined_df.fillna(UNAFFILIATED, ["bloc"])

    def bloc_by_name(self) -> Column | None:
        """Return a literal map from normalized name to bloc, or ``None`` if it would be too large."""
        matched_df = self._spellings.where("decides").join(self._blocs, "parti")
        entries = matched_df.select("nom_norm", "bloc")
        if (broadcast_df := broadcast_if_small(entries, MAX_NAME_MAP_SIZE)) is entries:
            return None
        literals = (F.lit(value) for entry in broadcast_df.collect() for value in entry)
        return F.create_map(*literals).cast("map<string, string>")


def explode_candidates(sheet: DataFrame, *fields: str) -> DataFrame:
    """Explode each sheet row into one row per candidate, with ``nom`` and the given block fields."""
    other_fields = [field for field in fields if field != "nom"]
    return explode_blocks(sheet, ["nom", *other_fields]).where(F.col("nom").isNotNull())


def sum_votes_by_candidate(sheet: DataFrame) -> DataFrame:
    """Return one row per sheet row and name, summing ``voix`` across blocks with that name."""
    name_cols = block_columns(sheet, ["nom"])
    vote_cols = block_columns(sheet, ["voix"])
    is_first = F.array_position(F.array(*name_cols), F.col("nom")) == F.col(
        BLOCK_NUMBER
    )
    terms = [
        f"if({name} = nom, coalesce({count}, 0L), 0L)"
        for name, count in zip(name_cols, vote_cols)
    ]
    return (
        explode_candidates(sheet)
        .where(is_first)
        .withColumn("voix", F.expr(" + ".join(terms)))
    )


def compute_ballot_subtotals(
    sheet: DataFrame,
    location_cols: Sequence[str],
    candidate_fields: Sequence[str],
    count_cols: Sequence[str] = (),
    *,
    partitioned: bool = False,
) -> DataFrame:
    """Return candidate rows with ``candidate_fields`` and subtotals of ``voix`` and ``count_cols``.

    Rows with the same location and the same ordered candidate list are pre-aggregated before
    exploding, which greatly reduces the row count. A candidate gets one row per distinct list, so
    callers must still aggregate by location and candidate.

    If ``partitioned``, the data is repartitioned by location while each list is still a single row.
    The exploded rows can then be aggregated and joined by location without another shuffle.
    """
    ballot_arrays = [
        F.array(*block_columns(sheet, [field])).alias(field)
        for field in candidate_fields
    ]
    vote_totals = F.array(*map(total, block_columns(sheet, ["voix"]))).alias("voix")
    subtotals = sheet.groupBy(*location_cols, *ballot_arrays).agg(
        *sum_columns(*count_cols), vote_totals
    )
    if partitioned:
        subtotals = subtotals.repartition(*location_cols)
    exploded_df = subtotals.select(
        *location_cols, *count_cols, F.inline(F.arrays_zip(*candidate_fields, "voix"))
    )
    return exploded_df.where(F.col("nom").isNotNull())


def sum_row_votes(sheet: DataFrame) -> Column:
    """Sum the votes of all candidates on a sheet row."""
    return sum_blocks(sheet, "voix", where_present="nom")


def bloc_vote_aggregates() -> list[Column]:
    """Return one ``voix_<bloc>`` sum expression per bloc, for rows with ``bloc`` and ``voix``."""
    return [
        total(F.when(F.col("bloc") == bloc, F.col("voix"))).alias(name)
        for bloc, name in BLOC_VOTE_COLUMNS.items()
    ]


def winning_bloc() -> Column:
    """Return the bloc with the highest ``voix_<bloc>``."""
    return argmax_key({bloc: F.col(name) for bloc, name in BLOC_VOTE_COLUMNS.items()})


def with_bloc_shares(df: DataFrame) -> DataFrame:
    """Add each bloc's rounded share of ``exprimes``, and the top bloc by share as ``bloc_vainqueur``."""
    shares = {
        BLOC_SHARE_COLUMNS[bloc]: F.coalesce(
            round_to_hundredths(percent(vote_col, "exprimes")), F.lit(0.0)
        )
        for bloc, vote_col in BLOC_VOTE_COLUMNS.items()
    }
    winner = argmax_key(
        {bloc: F.col(name) for bloc, name in BLOC_SHARE_COLUMNS.items()}
    )
    return df.withColumns(shares).withColumn("bloc_vainqueur", winner)


def candidate_bloc_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct candidate name spelling across elections, with its party and bloc."""
    inputs = Inputs(spark, data_dir)
    sheets = inputs.elections().values()
    spellings = union_by_name(
        explode_candidates(sheet).select("nom") for sheet in sheets
    ).distinct()
    return (
        PartyLookup(inputs)
        .with_bloc(spellings)
        .select("nom", "nom_norm", "parti", "bloc")
    )


def names_without_party(votes: DataFrame, party_lookup: PartyLookup) -> DataFrame:
    """Count rows and sum ``voix`` by ``annee`` and ``nom`` for candidates with no party."""
    totals = votes.groupBy("annee", "nom").agg(
        F.count("*").alias("n_blocks"), *sum_columns("voix")
    )
    return (
        party_lookup.with_party(totals)
        .where(F.col("parti") == UNAFFILIATED)
        .select(*totals.columns)
    )


def unmapped_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names missing from the party lookup, with their vote totals per election."""
    inputs = Inputs(spark, data_dir)
    candidate_votes = union_by_name(
        explode_candidates(sheet, "voix").select(
            F.lit(year).alias("annee"), "nom", "voix"
        )
        for year, sheet in inputs.elections().items()
    )
    return names_without_party(candidate_votes, PartyLookup(inputs))


def _deduplicate_spellings(candidate_parties: DataFrame) -> DataFrame:
    """Keep the last row per spelling.

    ``decides`` flags the last row per normalized name, which determines the party.
    """
    is_last = F.col("row_id") == F.max("row_id").over(Window.partitionBy("nom_norm"))
    normalized_df = candidate_parties.withColumn(
        "nom_norm", fold_name("nom")
    ).withColumn("decides", is_last)
    return last_row_per_key(normalized_df, ["nom_norm", "nom"], "row_id")
