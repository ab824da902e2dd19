"""Upsert recounts into the current polling station results and refresh commune totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators.blocks import block_columns
from hustings.operators.joins import join_group_summary
from hustings.operators.ranking import last_row_per_key, deduplicate_by_key
from hustings.plans.elections.candidates import (
    BLOC_VOTE_COLUMNS,
    PartyLookup,
    bloc_vote_aggregates,
    winning_bloc,
    sum_row_votes,
)
from hustings.plans.elections.stations import explode_bloc_votes, count_stations
from hustings.runtime import run_concurrently, materialize, repartition_to_cores
from hustings.sources.inputs import STATION_YEAR, Inputs
from hustings.sources.keyed_table import KeyedTable
from hustings.sources.warehouse import Warehouse

STATION_KEY = ("code_geo", "code_bureau")
STATIONS_TABLE = "current/stations"
STATION_VOTES_TABLE = "current/station_votes"
COMMUNE_TOTALS_TABLE = "current/commune_totals"

BASE = "base"
UPDATED = "updated"
INSERTED = "inserted"

IS_STATION = "code_departement IS NOT NULL AND code_commune IS NOT NULL AND code_bureau IS NOT NULL"

_RECENCY_COLUMNS = ("saisi_le", "source_id")


def load_stations(
    sheet: DataFrame, warehouse: Warehouse, table_name: str = STATIONS_TABLE
) -> KeyedTable:
    """Return the station table, initializing it with each station's first row if it is new."""
    base_df = sheet.where(IS_STATION).select(
        *STATION_KEY, *sheet.drop(*STATION_KEY).columns
    )
    base_df = base_df.withColumnRenamed("row_id", "source_id").withColumn(
        "origin", F.lit(BASE)
    )
    table = KeyedTable(warehouse.folder / table_name, STATION_KEY, base_df.schema)
    if table.latest_revision() is None:
        table.merge(
            repartition_to_cores(
                deduplicate_by_key(base_df, STATION_KEY, "source_id"), base_df
            )
        )
    return table


def merge_recounts(stations: KeyedTable, recounts: DataFrame) -> DataFrame:
    """Upsert each station's latest recount into the table and return the changed rows.

    Recounts are ordered by entry timestamp, then by id; a null timestamp sorts as oldest. A recount
    always replaces an initial count, but replaces a stored recount only if it is newer. The merge
    is therefore idempotent and handles out-of-order arrivals.
    """
    return _upsert_latest_recounts(stations, _get_latest_recounts(recounts))


def _get_latest_recounts(recounts: DataFrame) -> DataFrame:
    valid_df = recounts.where(IS_STATION).withColumnRenamed("update_id", "source_id")
    return materialize(
        last_row_per_key(valid_df, STATION_KEY, F.struct(*_RECENCY_COLUMNS))
    )


def _upsert_latest_recounts(
    stations: KeyedTable, latest_recounts: DataFrame
) -> DataFrame:
    recency = F.struct(*_RECENCY_COLUMNS)
    # The semi-join lets Spark filter the large table instead of shuffling it for the outer join.
    stored_df = (
        stations.read()
        .join(latest_recounts.select(*STATION_KEY), list(STATION_KEY), "left_semi")
        .select(
            *STATION_KEY, F.col("origin").alias("was"), recency.alias("stored_recency")
        )
    )
    stored_origin = F.col("was")
    changes = (
        latest_recounts.join(stored_df, list(STATION_KEY), "left")
        .where(
            stored_origin.isNull()
            | (stored_origin == BASE)
            | (recency > F.col("stored_recency"))
        )
        .withColumn(
            "origin",
            F.when(stored_origin.isin(BASE, UPDATED), UPDATED).otherwise(INSERTED),
        )
    )
    return stations.merge(changes.selectExpr(*stations.schema.names))


def commune_totals(stations: DataFrame, party_lookup: PartyLookup) -> DataFrame:
    """Aggregate stations by commune: total and recounted stations, votes by bloc and the winner."""
    return (
        explode_bloc_votes(stations, ["code_geo", "origin"], party_lookup)
        .groupBy("code_geo")
        .agg(
            count_stations().alias("n_stations"),
            count_stations(F.col("origin") != BASE).alias("n_touched"),
            *bloc_vote_aggregates(),
        )
        .withColumn("winner_after", winning_bloc())
    )


def station_results_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert recounts and new stations into the stored station table and return its current rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    sheet, recounts = run_concurrently(
        spark, lambda: inputs.votes(STATION_YEAR), inputs.recounts
    )
    stations, latest_recounts, n_skipped_counts, n_skipped_recounts = run_concurrently(
        spark,
        lambda: load_stations(sheet, warehouse),
        lambda: _get_latest_recounts(recounts),
        *(df.where(f"NOT ({IS_STATION})").count for df in (sheet, recounts)),
    )
    change_counts = dict(
        _upsert_latest_recounts(stations, latest_recounts)
        .groupBy("origin")
        .count()
        .collect()
    )
    warehouse.report(
        "recounts",
        n_updated=change_counts.get(UPDATED, 0),
        n_inserted=change_counts.get(INSERTED, 0),
        n_skipped={"first_counts": n_skipped_counts, "recounts": n_skipped_recounts},
    )
    current_df = stations.read()
    return current_df.select(
        *STATION_KEY,
        *("origin", "source_id", "saisi_le", "inscrits", "votants", "exprimes"),
        sum_row_votes(current_df).alias("total_voix"),
    )


def commune_totals_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh stored commune totals after recounts, showing where the winner changed.

    Only communes with a recounted station are recomputed. ``winner_before`` always holds the winner
    from the initial counts, even across reruns.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    sheet = inputs.votes(STATION_YEAR)
    party_lookup = PartyLookup(inputs)
    required_cols = ["saisi_le", "code_departement", "code_commune", *STATION_KEY]
    required_cols += block_columns(sheet, ["nom", "voix"])
    stations = load_stations(
        sheet.select("row_id", *required_cols), warehouse, STATION_VOTES_TABLE
    )

    initial_totals = commune_totals(stations.read(), party_lookup)
    initial_totals = initial_totals.withColumn("winner_before", F.col("winner_after"))
    totals = KeyedTable(
        warehouse.folder / COMMUNE_TOTALS_TABLE, ["code_geo"], initial_totals.schema
    )
    if totals.latest_revision() is None:
        totals.merge(initial_totals, stations.latest_revision())

    # Totals record the station revision they reflect, so a rerun catches up after an interruption.
    merge_recounts(stations, inputs.recounts().select("update_id", *required_cols))
    affected_communes = (
        stations.keys_changed_after(totals.latest_revision())
        .select("code_geo")
        .distinct()
    )
    affected_stations = join_group_summary(
        stations.read(), affected_communes, ["code_geo"], "inner"
    )
    refreshed_totals = commune_totals(affected_stations, party_lookup)
    initial_winners = totals.read().select("code_geo", "winner_before")
    totals.merge(
        refreshed_totals.join(initial_winners, "code_geo", "left"),
        stations.latest_revision(),
    )
    return totals.read().select(
        "code_geo",
        "n_stations",
        "n_touched",
        *BLOC_VOTE_COLUMNS.values(),
        "winner_before",
        "winner_after",
    )
