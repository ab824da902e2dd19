"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from hustings.plans.datasets.model_dataset import build_elections_with_indicators
from hustings.plans.elections.candidates import PartyLookup, compute_ballot_subtotals
from hustings.plans.elections.communes import (
    aggregate_commune_candidates,
    build_wide_elections,
    pivot_candidates,
)
from hustings.plans.elections.curated import curate_votes
from hustings.plans.elections.stations import (
    constituency_top5,
)
from hustings.plans.indicators.crime import crime_hotspots
from hustings.plans.indicators.unemployment import (
    compute_deduplicated_unemployment_rates,
)
from hustings.runtime import materialize
from hustings.sources.inputs import Inputs


@pytest.fixture
def inputs(spark, small_data):
    return Inputs(spark, small_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_vote_aggregation_prunes_blocks_to_name_and_vote_columns(inputs, plan_of):
    plan = plan_of(aggregate_commune_candidates(inputs.elections([2022])))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert {
        int(column_index) % 7
        for column_index in re.findall(r"unnamed_(\d+)", read_schemas)
    } == {2, 4}
    assert "pct_" not in read_schemas and "partial_sum" in plan


def test_wide_elections_scans_votes_and_turnout_once_each(inputs, plan_of):
    wide_df = build_wide_elections(inputs, [2022])
    wide_df.collect()
    executed_plan = plan_of(wide_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 2


def test_unemployment_rates_push_down_filters_and_shuffle_once(inputs, plan_of):
    plan = plan_of(
        compute_deduplicated_unemployment_rates(inputs.employment(), [2016, 2022])
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert all(
        name in pushed_filters
        for name in ("geo_object", "pcs", "age", "time_period", "empsta_enq")
    )
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize("job", [constituency_top5, crime_hotspots])
def test_top_n_applies_partial_group_limit_before_shuffle(
    spark, small_data, plan_of, job
):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*5, Partial", plan_of(job(spark, small_data))
    )


def test_model_dataset_avoids_python_udfs_nested_loop_joins_and_single_partition(
    inputs, plan_of
):
    plan = plan_of(build_elections_with_indicators(inputs))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_department_filter_is_pushed_down_to_all_large_sources(
    spark, small_data, plan_of
):
    inputs = Inputs(spark, small_data, department="01")
    for df in (inputs.votes(2022), inputs.employment(), inputs.crime()):
        assert re.search(r"PushedFilters: .*StringContains\(\w+,1\)", plan_of(df))


def test_pivot_candidates_ranks_and_aggregates_in_one_shuffle(inputs, plan_of):
    candidates_df = materialize(aggregate_commune_candidates(inputs.elections([2017])))
    assert (
        count_shuffles(plan_of(pivot_candidates(candidates_df, PartyLookup(inputs))))
        == 1
    )


def test_stations_are_aggregated_before_candidates_are_exploded(inputs, plan_of):
    stations_df = inputs.votes(2022)
    for df in (
        curate_votes(stations_df, 2022),
        aggregate_commune_candidates({2022: stations_df}),
    ):
        operators = re.findall(r"^\(\d+\) (\w+)", plan_of(df), re.MULTILINE)
        assert operators.index("HashAggregate") < operators.index("Generate")


@pytest.mark.parametrize("year", [2017, 2022])
def test_exploded_candidate_rows_are_aggregated_without_being_shuffled(
    inputs, plan_of, year
):
    plan = plan_of(aggregate_commune_candidates(inputs.elections([year])))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    (name_attribute,) = re.findall(
        r"^\(\d+\) Generate.*\n.*\nArguments: .*\b(nom#\d+)", plan, re.MULTILINE
    )
    assert shuffle_inputs and not any(
        name_attribute in columns for columns in shuffle_inputs
    )


def test_ballot_subtotals_combine_only_stations_with_same_candidate_order(spark):
    stations_df = spark.createDataFrame(
        [
            ("here", 10, "A", 1, "B", 2),
            ("here", None, "A", 4, "B", None),
            ("here", 30, "B", 8, "A", 16),
            ("here", 40, None, 32, "A", None),
            (None, 50, "A", 64, "A", 128),
        ],
        "place string, inscrits long, nom_1 string, voix_1 long, nom_2 string, voix_2 long",
    )
    subtotals_df = compute_ballot_subtotals(
        stations_df, ["place"], ["nom"], ["inscrits"]
    )
    assert list(map(tuple, subtotals_df.orderBy("voix").collect())) == [
        ("here", 40, "A", 0),
        ("here", 10, "B", 2),
        ("here", 10, "A", 5),
        ("here", 30, "B", 8),
        ("here", 30, "A", 16),
        (None, 50, "A", 64),
        (None, 50, "A", 128),
    ]
