"""Build all curated and final tables in order, with support for resuming interrupted runs.

A stage is complete once its table is committed and its manifest is written under ``stages/``. A
later run on the same folder validates and reuses completed tables, unless their source files have
changed.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hustings.filesystem import FilePath
from hustings.plans.datasets.model_dataset import finalize_dataset, join_indicators
from hustings.plans.elections.communes import ELECTIONS_TABLE, build_wide_elections
from hustings.plans.elections.curated import curate_votes, get_votes_table_name
from hustings.plans.indicators import population
from hustings.plans.indicators.crime import (
    CRIME_TABLE,
    crime_rates,
    filter_valid_observations,
)
from hustings.plans.indicators.socio import (
    MODEL_SOURCE_YEARS,
    YearMapping,
    build_commune_indicators,
)
from hustings.plans.indicators.unemployment import (
    UNEMPLOYMENT_TABLE,
    compute_unemployment_rates,
)
from hustings.runtime import run_concurrently, create_small_dataframe
from hustings.sources.inputs import DATASET_TABLE, ELECTION_YEARS, Inputs
from hustings.sources.schemas import SchemaError
from hustings.sources.warehouse import YEAR_PARTITION_COLUMNS, Warehouse

CRIME_STAGE = "clean_crime"
ELECTIONS_STAGE = "pivot_elections"
DATASET_STAGE = "build_model_dataset"


@dataclass(frozen=True)
class Stage:
    """A step that builds one table from raw ``sources`` and the upstream stages in ``needs``.

    ``version`` returns a fingerprint of the source files.
    """

    name: str
    table: str
    build: Callable[..., DataFrame]
    sources: Sequence[DataFrame]
    needs: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    version: Callable[[], str] = str


@dataclass(frozen=True)
class CompletedStage:
    """A stage's stored output."""

    rows: DataFrame
    n_rows: int
    finished_in_run: int


def build_dataset_stages(
    inputs: Inputs,
    year_mapping: YearMapping = MODEL_SOURCE_YEARS,
    vote_years: Sequence[int] = ELECTION_YEARS,
) -> list[Stage]:
    """Return the stages that build the model dataset from the raw sources.

    Creating the stages validates the schema of every source before any rows are read.
    """
    votes = inputs.elections(sorted({*vote_years, *year_mapping}))
    lookups = [inputs.candidate_parties(), inputs.party_blocs()]
    detailed = population.load_census_sheets(inputs, population.DETAILED_YEARS)
    compact = population.load_census_sheets(inputs, [population.COMPACT_YEAR])
    employment = inputs.employment()
    crime = inputs.crime()
    source_years = year_mapping.values()

    def make_version_getter(*sources: str) -> Callable[[], str]:
        return cache(partial(inputs.version, *sources))

    def build_vote_stage(year: int) -> Stage:
        build = partial(curate_votes, votes[year], year)
        name = f"clean_votes_{year}"
        version = make_version_getter(f"votes_{year}")
        return Stage(
            name,
            get_votes_table_name(year),
            build,
            sources=[votes[year]],
            version=version,
        )

    def build_dataset(elections: DataFrame, curated_crime: DataFrame) -> DataFrame:
        indicators = build_commune_indicators(inputs, year_mapping, curated_crime)
        return finalize_dataset(join_indicators(elections, indicators)).rows

    return [
        *map(build_vote_stage, votes),
        Stage(
            "clean_population_2011_2016",
            population.DETAILED_TABLE,
            lambda: population.detailed_population(detailed, inputs.department).drop(
                "row_id"
            ),
            sources=[detailed],
            version=make_version_getter("population_sheets"),
            partition_by=YEAR_PARTITION_COLUMNS,
        ),
        Stage(
            "clean_population_2021",
            population.get_population_table_name(population.COMPACT_YEAR),
            lambda: population.parse_compact_population(
                compact, inputs.department
            ).drop("row_id"),
            sources=[compact],
            version=make_version_getter("population_sheets"),
        ),
        Stage(
            "clean_unemployment",
            UNEMPLOYMENT_TABLE,
            lambda: compute_unemployment_rates(
                employment, [years.unemployment for years in source_years]
            ),
            sources=[employment],
            version=make_version_getter("employment_obs"),
            partition_by=YEAR_PARTITION_COLUMNS,
        ),
        Stage(
            CRIME_STAGE,
            CRIME_TABLE,
            lambda: crime_rates(
                filter_valid_observations(
                    crime, [years.crime for years in source_years]
                )
            ),
            sources=[crime],
            version=make_version_getter("crime_obs"),
            partition_by=YEAR_PARTITION_COLUMNS,
        ),
        Stage(
            ELECTIONS_STAGE,
            ELECTIONS_TABLE,
            lambda: build_wide_elections(inputs, year_mapping),
            sources=[*(votes[year] for year in year_mapping), *lookups],
            version=make_version_getter(
                *map("votes_{}".format, year_mapping),
                "candidate_parties",
                "party_blocs",
            ),
            partition_by=YEAR_PARTITION_COLUMNS,
        ),
        Stage(
            DATASET_STAGE,
            DATASET_TABLE,
            build_dataset,
            sources=[detailed, compact, employment],
            version=make_version_getter("population_sheets", "employment_obs"),
            needs=[ELECTIONS_STAGE, CRIME_STAGE],
            partition_by=YEAR_PARTITION_COLUMNS,
        ),
    ]


def run_stages(
    stages: Sequence[Stage],
    warehouse: Warehouse,
    settings: Mapping[str, Any] | None = None,
    *,
    side_by_side: bool = False,
) -> dict[str, CompletedStage]:
    """Run the stages in order, reusing up-to-date outputs from earlier runs on this folder.

    ``settings`` describe the build, such as the department. If a stage was completed with different
    settings, the run fails rather than mixing outputs. With ``side_by_side``, all stages without
    dependencies run concurrently.
    """
    settings_json = json.dumps(settings or {}, sort_keys=True)
    manifests = {
        stage.name: manifest
        for stage in stages
        if (manifest := _read_manifest(stage, warehouse))
    }
    for name, manifest in manifests.items():
        if manifest["settings"] != settings_json:
            raise ValueError(
                f"{name} was built with {manifest['settings']}, not {settings_json}"
            )
    run_number = 1 + max(
        (manifest["run"] for manifest in manifests.values()), default=0
    )
    completed: dict[str, CompletedStage] = {}

    def run_stage(stage: Stage) -> None:
        dependencies = [completed[name] for name in stage.needs]
        manifest, version = manifests.get(stage.name), stage.version()
        is_current = manifest and manifest.get("version") == version
        if is_current and all(
            dep.finished_in_run <= manifest["run"] for dep in dependencies
        ):
            stored_df = _read_validated_output(stage, manifest, warehouse)
        else:
            output_df = stage.build(*(dep.rows for dep in dependencies))
            stored_df = warehouse.write(stage.table, output_df, stage.partition_by)
            provenance = {"settings": settings_json, "version": version}
            manifest = {"run": run_number, "n_rows": stored_df.count(), **provenance}
            _get_manifest_path(stage, warehouse).write_json(manifest)
        completed[stage.name] = CompletedStage(
            stored_df, manifest["n_rows"], manifest["run"]
        )

    concurrent_stages = [stage for stage in stages if side_by_side and not stage.needs]
    run_concurrently(
        warehouse.spark, *(partial(run_stage, stage) for stage in concurrent_stages)
    )
    for stage in stages:
        if stage.name not in completed:
            run_stage(stage)
    return completed


def curated_rebuild_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    department: str | None = None,
    *,
    pause_after: int = 3,
) -> DataFrame:
    """Build every curated and final table, and return each stage's run number and row count.

    The first run stops after ``pause_after`` stages, by default the vote tables; a second run
    resumes from the stored outputs. With 0, a single run builds all remaining stages in ``out_dir``.
    """
    stages = build_dataset_stages(Inputs(spark, data_dir, department))
    warehouse = Warehouse(spark, out_dir)
    settings = {
        "data": str(data_dir),
        "department": department,
        "pairing": MODEL_SOURCE_YEARS,
    }
    run_stages(stages[:pause_after], warehouse, settings)
    completed = run_stages(stages, warehouse, settings)
    return create_small_dataframe(
        spark,
        [
            (name, stage.finished_in_run, stage.n_rows)
            for name, stage in completed.items()
        ],
        "stage string, finished_in_run int, n_rows bigint",
    )


def _get_manifest_path(stage: Stage, warehouse: Warehouse) -> FilePath:
    return warehouse.folder / "stages" / f"{stage.name}.json"


def _read_manifest(stage: Stage, warehouse: Warehouse) -> dict[str, Any] | None:
    """Return a stage's manifest, or ``None`` if it or the table is missing or partially written."""
    return (
        _get_manifest_path(stage, warehouse).read_json()
        if warehouse.has(stage.table)
        else None
    )


def _read_validated_output(
    stage: Stage, manifest: dict[str, Any], warehouse: Warehouse
) -> DataFrame:
    """Read a completed stage's table and validate it against the recorded schema and row count."""
    stored_df = warehouse.read(stage.table)
    if stored_df.inputFiles():
        actual_dtypes = warehouse.spark.read.parquet(
            str(warehouse.folder / stage.table)
        ).dtypes
        if differences := sorted(set(actual_dtypes) ^ set(stored_df.dtypes)):
            raise SchemaError(
                f"{stage.table} differs from its recorded schema in {differences}"
            )
    if (n_rows := stored_df.count()) != manifest["n_rows"]:
        raise ValueError(
            f"{stage.table} has {n_rows} rows, not the recorded {manifest['n_rows']}"
        )
    return stored_df
