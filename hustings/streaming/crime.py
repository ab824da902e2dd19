"""Incrementally update the curated crime table as source data arrives.

Medians and distinct counts are not additive, so the streaming query is stateless. Each micro-batch
writes its observations to storage and recomputes the rates of only the affected communes.

Unflagged rows are included only until a publication flag is first seen anywhere in the input. Their
rates are therefore stored separately from those of published rows, which then supersede them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.operators.columns import find_column
from hustings.plans.indicators.crime import (
    CRIME_KEY,
    CRIME_YEARS,
    crime_rates,
    has_count_or_rate,
    is_in_scope,
    is_published,
)
from hustings.sources import schemas
from hustings.sources.inputs import Inputs, parse_crime_observations
from hustings.sources.keyed_table import KeyedTable
from hustings.sources.warehouse import Warehouse
from hustings.streaming.feeds import read_source_stream, read_landed_files
from hustings.streaming.sinks import merge_batch, run_available_now

_FEED_NAME = "crime_rates"
_AGGREGATION_KEY = (*CRIME_KEY, "indicateur", "insee_pop", "est_diffuse")
_RATES_SCHEMA = (
    "code_geo string, annee int, nb_faits_total double, population_insee double, "
    "nb_indicateurs bigint, taux_delinquance double"
)


def read_current_crime_rates(warehouse: Warehouse) -> DataFrame:
    """Read the stored rates for all input processed so far. Safe to call while the stream runs."""
    return _get_rates_table(warehouse, _has_seen_flag(warehouse)).read()


def track_crime_rates(observations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the stored rates with all available input and return them."""
    run_available_now(
        observations.writeStream.foreachBatch(partial(_process_batch, warehouse)),
        warehouse,
        _FEED_NAME,
    )
    return read_current_crime_rates(warehouse)


def stream_crime_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the crime source as a stream, producing the same result as the batch job."""

    def transform(raw_df: DataFrame) -> DataFrame:
        df = parse_crime_observations(raw_df).where(
            is_in_scope(CRIME_YEARS) & has_count_or_rate()
        )
        return df.select(*_AGGREGATION_KEY, "nombre")

    source_path = Inputs(spark, data_dir).path("crime_obs")
    warehouse = Warehouse(spark, out_dir)
    # Infer only the commune column name from the files, since it varies between releases.
    column_names = (
        schemas.CRIME_CODE_FRAGMENTS
        if (landed_df := read_landed_files(source_path)) is None
        else landed_df.columns
    )
    geo_code_schema = {
        find_column(column_names, schemas.CRIME_CODE_FRAGMENTS): "string"
    }
    schema = schemas.ROW_ID | geo_code_schema | schemas.CRIME_FIELDS
    return track_crime_rates(
        read_source_stream(source_path, schema, transform, warehouse, _FEED_NAME),
        warehouse,
    )


def _process_batch(warehouse: Warehouse, observations: DataFrame, batch: int) -> None:
    """Process a micro-batch idempotently: a replay overwrites its own aggregates and rates."""
    totals_path = warehouse.folder / "current" / "crime_tallies"
    totals = observations.groupBy(*_AGGREGATION_KEY).agg(
        F.sum("nombre").alias("nombre"), F.count("*").alias("n_rows")
    )
    totals.write.parquet(str(totals_path / f"batch={batch}"), mode="overwrite")
    reader = warehouse.spark.read.schema(totals.schema)
    batch_totals = reader.parquet(str(totals_path / f"batch={batch}"))
    all_totals = reader.parquet(str(totals_path))
    flagged = (
        _has_seen_flag(warehouse)
        or not batch_totals.dropna(subset=["est_diffuse"]).isEmpty()
    )
    affected_totals = all_totals.join(
        batch_totals.select(*CRIME_KEY).distinct(), list(CRIME_KEY), "left_semi"
    )
    rates = crime_rates(
        affected_totals.where(is_published()) if flagged else affected_totals,
        weight="n_rows",
    )
    merge_batch(_get_rates_table(warehouse, flagged), rates, batch)


def _has_seen_flag(warehouse: Warehouse) -> bool:
    return _get_rates_table(warehouse, flagged=True).latest_revision() is not None


def _get_rates_table(warehouse: Warehouse, flagged: bool) -> KeyedTable:
    table_path = (
        warehouse.folder
        / "current"
        / (_FEED_NAME if flagged else f"{_FEED_NAME}_unflagged")
    )
    return KeyedTable(table_path, CRIME_KEY, StructType.fromDDL(_RATES_SCHEMA))
