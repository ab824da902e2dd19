"""Maintain running election-night totals as polling stations report results.

Late rows must always be counted, so there is no watermark. The state store holds a few numbers per
output row, and each micro-batch is partially aggregated before the shuffle. For recounts, the
state store holds only the message IDs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.functions.choices import top_two_margin
from hustings.functions.codes import department_code
from hustings.functions.numbers import percent, sum_columns
from hustings.operators.blocks import block_columns
from hustings.operators.ranking import last_row_per_key
from hustings.plans.elections.candidates import (
    BLOC_VOTE_COLUMNS,
    PartyLookup,
    bloc_vote_aggregates,
    winning_bloc,
    explode_candidates,
)
from hustings.plans.elections.communes import drop_missing_geo_codes
from hustings.plans.elections.recounts import IS_STATION, STATION_KEY
from hustings.plans.elections.stations import explode_bloc_votes, count_stations
from hustings.sources.inputs import (
    STATION_YEAR,
    Inputs,
    parse_recount_sheet,
    parse_result_sheet,
)
from hustings.sources.keyed_table import KeyedTable
from hustings.sources.schemas import (
    RECOUNT_FEED,
    RESULT_SHEETS,
    STATION_FEED,
    SchemaError,
)
from hustings.sources.warehouse import Warehouse
from hustings.streaming.feeds import read_source_stream, read_landed_files
from hustings.streaming.sinks import upsert_stream

STATIONS_SOURCE = f"votes_{STATION_YEAR}"
RECOUNTS_SOURCE = f"{STATIONS_SOURCE}_updates"
PROGRESS_WINDOW = "15 minutes"

_RECOUNT_COLUMNS = ("update_id", "saisi_le", "inscrits", "votants", "exprimes")
_RECOUNTS_TABLE = "station_recounts"
_STATION_UPDATES_SCHEMA = (
    "code_geo string, code_bureau string, update_id bigint, saisi_le timestamp, "
    "inscrits bigint, votants bigint, exprimes bigint, n_updates bigint"
)


def track_commune_votes(stations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate votes by commune and candidate name.

    ``stations`` must contain ``code_geo``, ``exprimes`` and the candidate blocks.
    """
    votes = (
        explode_candidates(stations, "voix")
        .groupBy("code_geo", "nom")
        .agg(F.count("*").alias("n_blocks"), *sum_columns("voix", "exprimes"))
        .withColumn("pct_voix_exp", percent("voix", "exprimes"))
    )
    return upsert_stream(votes, ["code_geo", "nom"], warehouse, "commune_votes")


def track_department_leader(
    stations: DataFrame, party_lookup: PartyLookup, warehouse: Warehouse
) -> DataFrame:
    """Track the leading bloc per department.

    ``stations`` must contain ``departement`` and the candidate blocks.
    """
    votes_by_bloc = {bloc: F.col(name) for bloc, name in BLOC_VOTE_COLUMNS.items()}
    leaders = (
        explode_bloc_votes(stations, ["departement"], party_lookup)
        .groupBy("departement")
        .agg(count_stations().alias("n_rows"), *bloc_vote_aggregates())
        .withColumns(
            {"leader": winning_bloc(), "lead_votes": top_two_margin(votes_by_bloc)}
        )
    )
    return upsert_stream(leaders, ["departement"], warehouse, "department_leader")


def track_count_progress(stations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Track station counts and turnout per ``departement`` and 15-minute ``saisi_le`` window."""
    window_start = F.window("saisi_le", PROGRESS_WINDOW)["start"].alias("window_start")
    progress = (
        stations.groupBy("departement", window_start)
        .agg(F.count("*").alias("n_rows"), *sum_columns("inscrits", "votants"))
        .withColumn("pct_votants", percent("votants", "inscrits"))
    )
    return upsert_stream(
        progress, ["departement", "window_start"], warehouse, "count_progress"
    )


def track_station_updates(recounts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Track the latest recount per station, deduplicating by message ID in the state store.

    The keyed table merges batches by station, so the state store needs no copy of the station data.
    """
    deduplicated_df = recounts.dropDuplicates(["update_id"]).select(
        *STATION_KEY, *_RECOUNT_COLUMNS, F.lit(1).cast("bigint").alias("n_updates")
    )
    return upsert_stream(
        deduplicated_df, STATION_KEY, warehouse, _RECOUNTS_TABLE, _combine_updates
    )


def read_current_station_updates(warehouse: Warehouse) -> DataFrame:
    """Read the result of :func:`track_station_updates`. Safe to call while the stream runs."""
    table_path = warehouse.folder / "current" / _RECOUNTS_TABLE
    schema = StructType.fromDDL(_STATION_UPDATES_SCHEMA)
    return KeyedTable(table_path, STATION_KEY, schema, _combine_updates).read()


def stream_commune_votes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running vote totals per commune and candidate as station results arrive."""

    def transform(raw_df: DataFrame) -> DataFrame:
        sheet = drop_missing_geo_codes(parse_result_sheet(raw_df, STATION_YEAR))
        return sheet.select(
            "code_geo", "exprimes", *block_columns(sheet, ["nom", "voix"])
        )

    warehouse = Warehouse(spark, out_dir)
    stations = _read_station_stream(
        Inputs(spark, data_dir), STATIONS_SOURCE, transform, warehouse, "commune_votes"
    )
    return track_commune_votes(stations, warehouse)


def stream_department_leader(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each department's leading bloc and vote margin as station results arrive."""

    def transform(raw_df: DataFrame) -> DataFrame:
        sheet = _parse_stations_with_department(raw_df)
        return sheet.select("departement", *block_columns(sheet, ["nom", "voix"]))

    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    stations = _read_station_stream(
        inputs, STATIONS_SOURCE, transform, warehouse, "department_leader"
    )
    return track_department_leader(stations, PartyLookup(inputs), warehouse)


def stream_count_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track counting progress by department and 15-minute window.

    Late rows are assigned to their event-time window.
    """

    def transform(raw_df: DataFrame) -> DataFrame:
        return _parse_stations_with_department(raw_df).select(
            "departement", "saisi_le", "inscrits", "votants"
        )

    warehouse = Warehouse(spark, out_dir)
    stations = _read_station_stream(
        Inputs(spark, data_dir), STATIONS_SOURCE, transform, warehouse, "count_progress"
    )
    return track_count_progress(stations, warehouse)


def stream_station_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each station's latest recount, handling duplicate and out-of-order messages."""

    def transform(raw_df: DataFrame) -> DataFrame:
        return (
            parse_recount_sheet(raw_df)
            .where(IS_STATION)
            .select(*STATION_KEY, *_RECOUNT_COLUMNS)
        )

    warehouse = Warehouse(spark, out_dir)
    recounts = _read_station_stream(
        Inputs(spark, data_dir),
        RECOUNTS_SOURCE,
        transform,
        warehouse,
        "station_updates",
    )
    return track_station_updates(recounts, warehouse)


def _combine_updates(updates: DataFrame) -> DataFrame:
    return last_row_per_key(
        updates, STATION_KEY, F.struct("saisi_le", "update_id"), summed=["n_updates"]
    )


def _read_station_stream(
    inputs: Inputs,
    source_name: str,
    transform: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    feed_name: str,
) -> DataFrame:
    """Stream station rows. Raise ``SchemaError`` on missing columns or extra candidate blocks."""
    schema = STATION_FEED if source_name == STATIONS_SOURCE else RECOUNT_FEED
    if (landed_df := read_landed_files(inputs.path(source_name))) is not None:
        missing_columns = [
            column
            for column in schema
            if column not in [*landed_df.columns, "saisi_le"]
        ]
        extra_columns = [column for column in landed_df.columns if column not in schema]
        if missing_columns or len(extra_columns) >= len(
            RESULT_SHEETS[STATION_YEAR].block
        ):
            raise SchemaError(
                f"{source_name}: columns {missing_columns} are missing and {extra_columns} undeclared"
            )
    return read_source_stream(
        inputs.path(source_name), schema, transform, warehouse, feed_name
    )


def _parse_stations_with_department(raw_df: DataFrame) -> DataFrame:
    sheet = parse_result_sheet(raw_df, STATION_YEAR).where(
        F.col("code_departement").isNotNull()
    )
    return sheet.withColumn("departement", department_code("code_departement"))
