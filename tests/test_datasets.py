"""Tests for the model datasets and the staged table rebuild."""

import shutil
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hustings.plans.datasets.model_dataset import (
    build_model_dataset,
    department_dataset,
)
from hustings.plans.datasets.quick_merge import quick_merge_2017
from hustings.plans.datasets.rebuild import (
    DATASET_STAGE,
    Stage,
    build_dataset_stages,
    run_stages,
)
from hustings.plans.indicators.socio import SourceYears
from hustings.plans.models.features import prepare_features
from hustings.sources.delimited import COMMAS, read_delimited
from hustings.sources.inputs import Inputs
from hustings.sources.schemas import SchemaError
from hustings.sources.warehouse import Warehouse
from hustings.statements import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    get_file_mtimes,
    make_employment_row,
    make_crime_row,
    report,
    make_election_result_row,
    make_source_table,
    collect_sorted_tuples,
    write_tables,
)

# SQL predicates that restrict each source to department 59. The census needs no filter because
# rows from other departments match no commune in the join.
DEPARTMENT_59_FILTERS = {
    **dict.fromkeys(
        ["votes_2012", "votes_2017", "votes_2022"],
        r"regexp_full_match(code_departement, '[\s\pZ]*59[\s\pZ]*')",
    ),
    "employment_obs": r"regexp_full_match(geo, '[\s\pZ]*59\w{3}[\s\pZ]*')",
    "crime_obs": r"regexp_full_match(codgeo_2025, '[\s\pZ]*59\w{3}[\s\pZ]*')",
    **dict.fromkeys(["population_sheets", "candidate_parties", "party_blocs"], "true"),
}


@pytest.fixture
def three_communes(tmp_path):
    """Sources for three communes: two have unemployment data, one crime data, none census data."""
    return write_tables(
        tmp_path,
        **{
            f"votes_{year}": [
                make_election_result_row(
                    year, [("ROCHE", 9)], code_departement="1", code_commune=commune
                )
                for commune in "123"
            ]
            for year in (2017, 2022)
        },
        employment_obs=[
            make_employment_row(code, status, value)
            for code, unemployed in (("01001", 10.0), ("01002", 25.0), ("01002", 99.0))
            for status, value in (("2", unemployed), ("1T2", 100.0))
        ],
        crime_obs=[make_crime_row("01001", 3.0, 1000.0, annee=2022)],
        population_sheets=[],
    )


def test_model_dataset_imputes_and_reports_nulls_and_exports_csv(
    spark, three_communes, out_dir
):
    dataset = build_model_dataset(spark, three_communes, out_dir, csv=True)
    columns = [
        "code_geo",
        "taux_chomage",
        "nom_cand2",
        "pct_cand2",
        "bloc_vainqueur_encoded",
    ]
    assert collect_sorted_tuples(dataset.where("annee = 2017"), *columns) == [
        ("01001", 10.0, "ABSENT", 0.0, 2),
        ("01002", 25.0, "ABSENT", 0.0, 2),
        ("01003", 17.5, "ABSENT", 0.0, 2),
    ]
    dataset_report = report(out_dir, "dataset")
    expected_imputation = {
        "annee": 2017,
        "measure": "taux_chomage",
        "n_missing": 1,
        "median": 17.5,
    }
    assert (
        expected_imputation | {"pct_missing": pytest.approx(100 / 3)}
        in dataset_report["gaps"]
    )
    assert [2022, "taux_chomage"] in dataset_report["all_null"]
    assert dataset_report["n_unlabelled"] == 0

    for name, expected_df in {
        "dataset": dataset,
        "dataset_2022": dataset.where("annee = 2022"),
    }.items():
        exported_df = read_delimited(
            spark, f"{out_dir}/exports/{name}", dict(expected_df.dtypes), COMMAS
        )
        assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(expected_df)


def test_stored_dataset_and_csv_export_yield_same_features(
    spark, three_communes, out_dir
):
    build_model_dataset(spark, three_communes, out_dir, csv=True)
    shutil.copytree(
        f"{out_dir}/exports/dataset", f"{three_communes}/labelled_communes.csv"
    )
    stored_df, exported_df = (
        prepare_features(spark, data_dir) for data_dir in (out_dir, three_communes)
    )
    assert (
        collect_sorted_tuples(stored_df.where("annee = 2022"), "taux_chomage")
        == [(17.5,)] * 3
    )
    assert collect_sorted_tuples(exported_df.drop("row_id")) == collect_sorted_tuples(
        stored_df.drop("row_id")
    )


def test_model_dataset_accepts_custom_source_years(spark, three_communes):
    source_years = SourceYears(unemployment=2016, population=2016, crime=2022)
    year_mapping = {2017: source_years, 2022: source_years}
    dataset = build_model_dataset(spark, three_communes, pairing=year_mapping)
    commune_df = dataset.where("code_geo = '01001'")
    assert collect_sorted_tuples(
        commune_df, "annee", "taux_chomage", "taux_delinquance"
    ) == [
        (2017, 10.0, 3.0),
        (2022, 10.0, 3.0),
    ]


def test_quick_merge_reports_columns_with_most_nulls(spark, three_communes, out_dir):
    merged_df = quick_merge_2017(spark, three_communes, out_dir)
    assert collect_sorted_tuples(merged_df, "taux_chomage", "pct_cand2") == [
        (10.0, None),
        (17.5, None),
        (25.0, None),
    ]
    assert list(report(out_dir, "ready_2017")["most_nulls"].values()) == [3] * 10


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_department_dataset_matches_sql_on_prefiltered_sources(
    spark, request, data, tmp_path, out_dir
):
    data_dir = request.getfixturevalue(data)
    expected_counts = {}
    for name, condition in DEPARTMENT_59_FILTERS.items():
        source = duckdb.read_parquet(f"{data_dir}/{name}.parquet")
        source.filter(condition).write_parquet(str(tmp_path / f"{name}.parquet"))
        expected_counts[name] = {
            "before": len(source),
            "after": len(source.filter(condition)),
        }

    dataset = department_dataset(spark, data_dir, out_dir)
    assert_same_rows(
        dataset.toArrow(), run_sql(load_statement("build_model_dataset"), tmp_path)
    )
    reported_counts = report(out_dir, "department")["rows"]
    census_counts = reported_counts.pop("population_sheets")
    assert (
        0
        < census_counts["after"]
        < census_counts["before"]
        == expected_counts["population_sheets"]["before"]
    )
    assert reported_counts == {name: expected_counts[name] for name in reported_counts}


@pytest.fixture
def stages(spark):
    return [
        Stage("numbers", "numbers", lambda: spark.range(6, numPartitions=3), []),
        Stage(
            "even",
            "even",
            lambda numbers: numbers.where("id % 2 = 0"),
            [],
            needs=["numbers"],
        ),
    ]


def get_stage_runs_and_row_counts(stage_results):
    return {
        name: (stage.finished_in_run, stage.n_rows)
        for name, stage in stage_results.items()
    }


def test_failed_run_resumes_without_rebuilding_completed_stages(spark, stages, out_dir):
    warehouse = Warehouse(spark, out_dir)
    fail_in_last_partition = F.assert_true(F.col("id") < 4, "made-up failure").isNull()
    failing_stage = replace(
        stages[1], build=lambda numbers: numbers.where(fail_in_last_partition)
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_stages([stages[0], failing_stage], warehouse)
    original_mtimes = get_file_mtimes(Path(out_dir, "numbers"))
    assert get_stage_runs_and_row_counts(run_stages(stages, warehouse)) == {
        "numbers": (1, 6),
        "even": (2, 3),
    }
    assert get_file_mtimes(Path(out_dir, "numbers")) == original_mtimes


def test_uncommitted_table_is_rebuilt_with_downstream_stages(spark, stages, out_dir):
    warehouse = Warehouse(spark, out_dir)
    run_stages(stages, warehouse, side_by_side=True)
    Path(out_dir, "numbers", "_SUCCESS").unlink()
    assert get_stage_runs_and_row_counts(run_stages(stages, warehouse)) == {
        "numbers": (2, 6),
        "even": (2, 3),
    }


def test_source_change_rebuilds_only_downstream_stages(spark, three_communes, out_dir):
    def run_pipeline():
        stages = build_dataset_stages(Inputs(spark, three_communes), vote_years=())
        return run_stages(stages, Warehouse(spark, out_dir), side_by_side=True)

    run_pipeline()
    updated_votes = make_source_table(
        "votes_2022", [make_election_result_row(2022, [("ÉTOILE", 9)])]
    )
    pq.write_table(updated_votes, f"{three_communes}/votes_2022.parquet")
    stage_results = run_pipeline()
    rebuilt_stages = {
        name for name, stage in stage_results.items() if stage.finished_in_run == 2
    }
    assert rebuilt_stages == {"clean_votes_2022", "pivot_elections", DATASET_STAGE}
    dataset_2022 = stage_results[DATASET_STAGE].rows.where("annee = 2022")
    assert collect_sorted_tuples(dataset_2022, "code_geo", "bloc_vainqueur") == [
        ("59001", "GAUCHE")
    ]


def test_completed_table_is_validated_before_reuse(spark, stages, out_dir):
    warehouse = Warehouse(spark, out_dir)
    run_stages(stages[:1], warehouse)
    with pytest.raises(ValueError, match="was built with"):
        run_stages(stages, warehouse, {"department": "59"})

    part_file = next(Path(out_dir, "numbers").glob("part-*"))
    shutil.copy(part_file, part_file.with_name("part-copy.parquet"))
    with pytest.raises(ValueError, match="8 rows, not the recorded 6"):
        run_stages(stages, warehouse)

    pq.write_table(
        pa.table({"id": ["text"]}), part_file.with_name("a-foreign-file.parquet")
    )
    with pytest.raises(SchemaError, match="differs from its recorded schema"):
        run_stages(stages, warehouse)
