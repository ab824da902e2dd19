"""Tests for DataFrame operators, using low thresholds so small inputs trigger skew handling."""

import math
import random
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hustings.operators import profiling
from hustings.operators.blocks import name_block_columns, sum_blocks, explode_blocks
from hustings.operators.columns import (
    columns_of_type,
    deduplicate_names,
    find_column,
    to_snake_case,
    union_by_name,
)
from hustings.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    left_join_with_suffixes,
    merge_by_key,
    tiled_join,
)
from hustings.operators.quantiles import aggregate_with_quantiles
from hustings.operators.ranking import (
    first_row_per_key,
    last_row_per_key,
    top_n,
    with_position,
)
from hustings.runtime import create_small_dataframe
from tests.tables import collect_sorted_tuples


def test_find_column_matches_by_substring():
    assert (
        find_column(["annee", "CodGeo_2024", "cod_geo"], ["codgeo", "cod_geo"])
        == "CodGeo_2024"
    )
    with pytest.raises(ValueError, match="annee.*zone"):
        find_column(["annee", "zone"], ["codgeo"])


def test_labels_convert_to_unique_snake_case_names(spark):
    label = F.lit(' Dépôts "sauvages"__2 ')
    assert spark.range(1).select(to_snake_case(label)).first()[0] == "d_p_ts_sauvages_2"
    names = deduplicate_names(["a", "a_2", "a", "key", ""], taken=["key"])
    assert names == ["a__1", "a_2", "a__2", "key__1", "__1"]


def test_union_by_name_aligns_columns_and_allows_missing_columns(spark):
    first_df = create_small_dataframe(spark, [(1, "x")], "a int, b string")
    second_df = create_small_dataframe(spark, [(2.5, 2)], "c double, a int")
    union_df = union_by_name([first_df, second_df])
    assert collect_sorted_tuples(union_df) == [(1, "x", None), (2, None, 2.5)]
    assert columns_of_type(union_df) == ["a", "c"]


def test_column_blocks_are_named_and_exploded_by_position(spark):
    schema = "id int, p string, q bigint, r string, s bigint, t string"
    raw_df = create_small_dataframe(spark, [(1, None, 5, "B", 7, "stray")], schema)
    renamed_df = name_block_columns(raw_df, ["id"], ["nom", "voix"])
    assert renamed_df.columns == ["id", "nom_1", "voix_1", "nom_2", "voix_2", "extra_1"]
    exploded_df = explode_blocks(renamed_df, ["nom", "voix"])
    assert collect_sorted_tuples(exploded_df, "id", "block_no", "nom", "voix") == [
        (1, 1, None, 5),
        (1, 2, "B", 7),
    ]
    assert collect_sorted_tuples(
        renamed_df.select(sum_blocks(renamed_df, "voix", where_present="nom"))
    ) == [(7,)]


@pytest.mark.parametrize("n_partitions", [1, 17])
def test_first_and_last_row_per_key_preserve_nulls_regardless_of_partitioning(
    spark, n_partitions
):
    rows = [(3, "a", "late"), (1, "a", None), (4, None, "y"), (2, None, "x")]
    schema = "row_id int, key string, value string"
    df = create_small_dataframe(spark, rows, schema).repartition(n_partitions)
    assert collect_sorted_tuples(first_row_per_key(df, ["key"])) == [
        (None, 2, "x"),
        ("a", 1, None),
    ]
    assert collect_sorted_tuples(last_row_per_key(df, ["key"], "row_id")) == [
        (None, 4, "y"),
        ("a", 3, "late"),
    ]


def test_top_n_ranks_without_gaps(spark):
    rows = [("a", "x", 5), ("a", "w", 5), ("a", "v", 1), ("b", "x", 0)]
    df = create_small_dataframe(spark, rows, "key string, name string, score int")
    ranked_df = top_n(df, ["key"], [F.desc("score"), "name"], 2)
    assert collect_sorted_tuples(ranked_df, "key", "rang", "name") == [
        ("a", 1, "w"),
        ("a", 2, "x"),
        ("b", 1, "x"),
    ]


def test_with_position_numbers_group_rows_consecutively_across_buckets(spark):
    values = sorted(random.Random(1).sample(range(-500, 500), 90))
    groups = {"a": values[::3], "b": values[1::3], None: values[2::3]}
    expected = [
        (key, value, position)
        for key in groups
        for position, value in enumerate(groups[key])
    ]
    df = create_small_dataframe(
        spark, [row[:2] for row in expected], "key string, value int"
    )
    numbered_df = with_position(df, ["key"], ["value"], F.floor(F.col("value") / 100))
    assert set(collect_sorted_tuples(numbered_df)) == set(expected)


@pytest.mark.parametrize("max_rows", [1, 100])
def test_join_group_summary_returns_same_rows_with_and_without_broadcast(
    spark, max_rows
):
    df = create_small_dataframe(spark, zip("aabcd"), "key string")
    summary_df = create_small_dataframe(
        spark, zip("abc", [1, 2, 3]), "key string, n int"
    )
    joined_df = join_group_summary(df, summary_df, ["key"], max_rows=max_rows)
    assert collect_sorted_tuples(joined_df) == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", None),
    ]


def test_broadcast_is_skipped_above_byte_limit_despite_low_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr("hustings.operators.joins.MAX_BROADCAST_BYTES", 1_500)
    summary_df = create_small_dataframe(
        spark, [(key, str(key) * 1_000) for key in range(3)], "key int, x string"
    )
    single_row_df = summary_df.limit(1)
    assert (
        broadcast_if_small(summary_df) is summary_df
        and broadcast_if_small(single_row_df) is not single_row_df
    )
    df = create_small_dataframe(spark, zip([0, 1, 1, 1, 2, 3]), "key int")
    joined_df = join_group_summary(df, summary_df, ["key"]).select(
        "key", F.substring("x", 1, 1)
    )
    assert collect_sorted_tuples(joined_df) == [
        (0, "0"),
        *[(1, "1")] * 3,
        (2, "2"),
        (3, None),
    ]


def test_left_join_adds_suffixes_to_overlapping_columns(spark):
    left_df = create_small_dataframe(
        spark, [(1, "l"), (2, "m")], "key int, name string"
    )
    right_df = create_small_dataframe(
        spark, [(1, "r", 9)], "key int, name string, n int"
    )
    joined_df = left_join_with_suffixes(left_df, right_df, ["key"])
    assert joined_df.columns == ["key", "name_x", "name_y", "n"]
    assert collect_sorted_tuples(joined_df) == [(1, "l", "r", 9), (2, "m", None, None)]


def test_merge_by_key_preserves_keys_from_all_inputs(spark):
    first_df = create_small_dataframe(spark, [(1, 1.5), (2, None)], "key int, a double")
    second_df = create_small_dataframe(spark, [(1, 7), (3, 8)], "key int, b int")
    merged_df = merge_by_key([first_df, second_df], ["key"])
    assert collect_sorted_tuples(merged_df) == [
        (1, 1.5, 7),
        (2, None, None),
        (3, None, 8),
    ]


@pytest.mark.parametrize("tile_rows", [4, 1000])
def test_tiled_join_emits_each_matching_pair_once(spark, tile_rows):
    left_keys = ["hot"] * 23 + ["long"] * 9 + ["plain", "left only", None]
    right_keys = ["hot"] * 11 + ["long", "plain", "plain", None] + ["right only"] * 9
    left_df, right_df = (
        create_small_dataframe(
            spark, zip(count(), keys, count()), f"row_id int, key string, {name} int"
        )
        for name, keys in (("a", left_keys), ("b", right_keys))
    )
    expected = [
        (left_key, a, b)
        for (a, left_key), (b, right_key) in product(
            enumerate(left_keys), enumerate(right_keys)
        )
        if left_key is not None and left_key == right_key
    ]
    assert collect_sorted_tuples(
        tiled_join(left_df, right_df, ["key"], tile_rows=tile_rows)
    ) == sorted(expected)


@pytest.mark.parametrize("max_values", [5, 10_000])
def test_quantiles_are_exact_regardless_of_distribution(spark, max_values):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tail": rng.lognormal(0, 4, 400),
        "cluster and outliers": [*(1 + rng.random(101) * 1e-6), -1e6, 1e6],
        "two far halves": [*range(20), *range(10**9, 10**9 + 20)],
        "mostly equal": [7.0] * 50 + [1.0, 9.0],
        "constant": [2.5] * 30,
        "whole range": [-1.7e308, 1.7e308, *range(9)],
        "small": [3.0, 1.0],
        None: rng.normal(size=33),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    rows += [("heavy tail", None), *[("empty", None)] * 9]
    result_df = aggregate_with_quantiles(
        create_small_dataframe(spark, rows, "key string, x double"),
        ["key"],
        "x",
        {"q1": 0.25, "median": 0.5},
        F.min("x").alias("least"),
        distinct={"n_distinct": "x"},
        max_values=max_values,
    )
    actual = {
        row.key: [row.q1, row.median, row.least, row.n_distinct]
        for row in result_df.collect()
    }
    assert actual.pop("empty") == [None, None, None, 0]
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expected = [*np.quantile(values, [0.25, 0.5]), min(values), len(set(values))]
        assert actual[key] == pytest.approx(expected, rel=1e-15)


@pytest.mark.parametrize("max_values", [3, 10_000])
def test_weighted_median_treats_weights_as_frequencies(spark, max_values):
    values = [-math.inf, *range(10), math.inf]
    weights = [1, 9, 1, 1, 2, 1, 1, 1, 1, 1, 1, 2]
    rows = [("a", float(value), weight) for value, weight in zip(values, weights)]
    df = create_small_dataframe(spark, rows, "key string, x double, n bigint")
    result_df = aggregate_with_quantiles(
        df, ["key"], "x", {"median": 0.5}, weight="n", max_values=max_values
    )
    assert collect_sorted_tuples(result_df) == [
        ("a", np.median(np.repeat(values, weights)))
    ]


def test_correlation_requires_nonzero_variance_in_both_columns(spark):
    rows = [("line", x, 1 - 2 * x) for x in (0.1, 0.7, 5.0)] + [("line", None, 99.0)]
    rows += [("flat", x, 0.1) for x in (1.0, 2.0, 4.0)] + [
        ("flat", None, 5.0),
        ("one", 1.0, 1.0),
    ]
    df = create_small_dataframe(spark, rows, "key string, x double, y double")
    result_df = df.groupBy("key").agg(profiling.correlation(F.col("x"), F.col("y")))
    assert collect_sorted_tuples(result_df) == [
        ("flat", None),
        ("line", pytest.approx(-1)),
        ("one", None),
    ]


def test_profiling_handles_empty_dataframe(spark):
    empty_df = create_small_dataframe(spark, [], "name string, x double")
    assert collect_sorted_tuples(profiling.describe(empty_df)) == [
        (name, 0, *[None] * 10) for name in ("name", "x")
    ]
    expected_profile = [
        ("name", 1, "string", False, 0, 0),
        ("x", 2, "double", True, 0, 0),
    ]
    assert (
        collect_sorted_tuples(profiling.profile_columns(empty_df)) == expected_profile
    )
    assert collect_sorted_tuples(
        profiling.summarize_duplicate_keys(empty_df, ["name"])
    ) == [(0, 0, 0, 0, 0)]
